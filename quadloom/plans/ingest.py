"""Jobs that ingest a folder of GeoTIFFs or a chunk table and write map tiles."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.functions.crs import read_crs_definitions
from quadloom.functions.grid import check_zoom_range
from quadloom.operators.coloring import render_tiles
from quadloom.operators.joins import broadcast_if_small
from quadloom.operators.pyramid import (
    build_pyramid,
    build_pyramid_tier,
    get_tier_min_zoom,
)
from quadloom.operators.tiles import drop_empty_tiles
from quadloom.operators.tiling import tile_to_layout
from quadloom.plans.file_mosaic import TARGET_SCHEMA, tile_files
from quadloom.plans.settings import DEFAULT_SETTINGS, IngestSettings, validate_settings
from quadloom.schema import PACKED_TILE_SCHEMA, TILE_KEY_SCHEMA
from quadloom.session import (
    materialize_durable,
    materialize,
    temporary_tables,
    write_and_read,
)
from quadloom.sources.catalog import Catalog
from quadloom.sources.delivery import list_files
from quadloom.sources.geotiff_layer import GeoTiffLayers
from quadloom.sources.outputs import PNG_TILE_PATH, next_version_path, write_images


def ingest(
    spark: SparkSession,
    input_folder: str,
    catalog_folder: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
    layer: str | None = None,
) -> Catalog:
    """Load, reproject, tile and mosaic a delivery folder, then build and write the pyramid.

    All levels are replaced together. Values that overflow the cell type wrap only on write, so
    means are computed from unwrapped values. Unusable files are listed in the catalog's
    ``quarantine``. If ``layer`` is given, all files are assigned to that layer.
    """
    catalog = Catalog(spark, catalog_folder)
    with temporary_tables(spark):
        files = list_files(spark, input_folder, layer)
        catalog.write(
            _build_all_levels(files, settings, _quarantine(catalog)), wrap=True
        )
    return catalog


def ingest_any_crs(
    definitions: DataFrame,
    input_folder: str,
    catalog_folder: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> Catalog:
    """Run ``ingest``, also accepting files in any CRS from the ``definitions`` table."""
    projections = {**settings.projections, **read_crs_definitions(definitions)}
    extended_settings = replace(settings, projections=projections)
    return ingest(
        definitions.sparkSession, input_folder, catalog_folder, extended_settings
    )


def ingest_from_settings(
    settings: DataFrame, input_folder: str, catalog_folder: str
) -> DataFrame:
    """Ingest all layers in one job, each configured by its own row of ``settings``.

    Returns the result of ``validate_settings``. Files in a layer with missing or invalid settings
    are never opened.
    """
    spark = settings.sparkSession
    catalog = Catalog(spark, catalog_folder)
    validated = validate_settings(settings)
    valid_settings = validated.filter("valid")
    pyramid_methods = dict(
        valid_settings.filter("pyramid").select("layer", "resample").collect()
    )
    target_expr = f"cast((nodata, resample, tile_size, max_zoom, cell_type, 1) AS {TARGET_SCHEMA}) AS target"
    targets = broadcast_if_small(
        valid_settings.selectExpr("layer", target_expr, "cell_type AS rounded_as")
    )
    with temporary_tables(spark):
        files = list_files(spark, input_folder).join(targets, "layer")
        base = materialize(tile_files(files, None).mosaic(_quarantine(catalog)))
        overviews = build_pyramid(
            base.filter(F.col("layer").isin(*pyramid_methods)), method=pyramid_methods
        )
        catalog.write(base.unionByName(drop_empty_tiles(overviews)), wrap=True)
    return validated


def ingest_resumably(
    spark: SparkSession,
    input_folder: str,
    catalog_folder: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
    min_zoom: int = 0,
) -> Catalog:
    """Ingest into a dedicated catalog in stages, resuming after the last completed stage.

    The maximum zoom is one stage, and each pyramid tier down to ``min_zoom`` is another. A stage's
    unwrapped values are checkpointed under ``stages``, and each of its levels gets an ``ingest``
    attribute that records the checkpoint and the ``run``. A restart needs no other state, and is a
    no-op on a complete catalog.
    """
    if settings.max_zoom is None:
        raise ValueError("a resumable ingest needs a fixed max_zoom")
    check_zoom_range(min_zoom, settings.max_zoom)
    catalog = Catalog(spark, catalog_folder)
    checkpoint = (
        read_ingest_progress(catalog).agg(F.expr("min((zoom, run, stage))")).first()[0]
    )
    run, zoom = (
        (checkpoint.run + 1, checkpoint.zoom) if checkpoint else (1, settings.max_zoom)
    )

    def commit_stage(tiles: DataFrame) -> DataFrame:
        stage_path = next_version_path(storage.join_path(catalog.folder, "stages"))
        unwrapped = write_and_read(drop_empty_tiles(tiles), stage_path)
        progress = json.dumps({"run": run, "stage": stage_path.rpartition("/")[2]})
        catalog.write(unwrapped, notes={"ingest": progress}, wrap=True)
        return unwrapped

    if checkpoint:
        reader = spark.read.schema(f"{TILE_KEY_SCHEMA}, tile {PACKED_TILE_SCHEMA}")
        stage = reader.parquet(
            storage.join_path(catalog.folder, "stages", checkpoint.stage)
        )
    else:
        with temporary_tables(spark):
            tiling_result = tile_files(list_files(spark, input_folder), settings)
            stage = commit_stage(tiling_result.mosaic(_quarantine(catalog)))
    while settings.pyramid and zoom > min_zoom:
        stage = commit_stage(
            build_pyramid_tier(
                stage.filter(f"zoom = {zoom}"), min_zoom, settings.resample
            )
        )
        zoom = get_tier_min_zoom(zoom, settings.tile_size)
    return catalog


def read_ingest_progress(catalog: Catalog) -> DataFrame:
    """Return the levels completed by ``ingest_resumably``, each with its ``run`` and ``stage``."""
    ingest_attributes = catalog.attributes().filter("name = 'ingest'")
    parsed = ingest_attributes.withColumn(
        "note", F.from_json("value", "run int, stage string")
    )
    return parsed.select("layer", "zoom", "note.*")


def ingest_to_png_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest directly to ``<layer>/<zoom>-<column>-<row>.png`` and return one row per file written."""
    quarantine_path = storage.join_path(output_folder, "_quarantine")
    with temporary_tables(spark):
        levels = _build_all_levels(
            list_files(spark, input_folder), settings, quarantine_path
        )
        return materialize_durable(
            write_images(render_tiles(levels), output_folder, PNG_TILE_PATH)
        )


def ingest_to_geotiffs(chunks: DataFrame, layers: GeoTiffLayers) -> DataFrame:
    """Mosaic band 0 of Web Mercator chunks into cloud-optimised GeoTIFFs and return the written keys.

    Overviews hold unrounded means, regardless of the chunks' cell type.
    """
    float64_tile = F.col("tile").withField("cell_type", F.lit("float64"))
    with temporary_tables(chunks.sparkSession):
        tiles = tile_to_layout(chunks, layers.max_zoom, all_bands=False)
        base = materialize(drop_empty_tiles(tiles).withColumn("tile", float64_tile))
        return materialize_durable(
            layers.write(base.unionByName(build_pyramid(base, layers.min_zoom)))
        )


def _build_all_levels(
    files: DataFrame, settings: IngestSettings, quarantine_path: str
) -> DataFrame:
    base = materialize(tile_files(files, settings).mosaic(quarantine_path))
    if not settings.pyramid:
        return base
    return base.unionByName(
        drop_empty_tiles(build_pyramid(base, method=settings.resample))
    )


def _quarantine(catalog: Catalog) -> str:
    return storage.join_path(catalog.folder, "quarantine")

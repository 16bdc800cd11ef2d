"""Queries that ingest imagery into catalogs, image folders and cloud-optimised GeoTIFFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom.operators.tiles import checksum_bands
from quadloom.plans import ingest as jobs
from quadloom.plans.settings import IngestSettings
from quadloom.queries.inputs import stage_input_files, resolve_output_folder
from quadloom.schema import LEVEL_KEY, TILE_KEY
from quadloom.sources.catalog import Catalog
from quadloom.sources.geotiff_layer import GeoTiffLayers
from quadloom.sources.tables import load_table


def ingest_pyramid_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the GeoTIFFs as int8 pyramids of zooms 15 to 0, and return tile checksums."""
    folders = stage_input_files(spark, tables), resolve_output_folder(
        spark, output, "catalog"
    )
    return checksum_bands(jobs.ingest(spark, *folders).read(), *TILE_KEY).drop("band")


def ingest_any_crs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest map sheets and scenes in any defined CRS, like ``ingest_pyramid_catalog``."""
    input_folder = stage_input_files(spark, tables, "scene_files")
    crs_definitions = load_table(spark, tables, "crs_definitions")
    catalog = jobs.ingest_any_crs(
        crs_definitions, input_folder, resolve_output_folder(spark, output, "catalog")
    )
    return checksum_bands(catalog.read(), *TILE_KEY).drop("band")


def ingest_multiband_native_zoom(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest all bands at each layer's native zoom and cell type, and report non-empty bands."""
    settings = IngestSettings(
        nodata=None, pyramid=False, max_zoom=None, cell_type=None, all_bands=True
    )
    folders = stage_input_files(spark, tables), resolve_output_folder(
        spark, output, "catalog"
    )
    return checksum_bands(
        jobs.ingest(spark, *folders, settings).read(), *TILE_KEY
    ).filter("n > 0")


def ingest_from_settings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest each layer as configured in ``ingest_settings``, and return per-level totals.

    A ``rejected`` or ``empty`` layer gets a single row with zoom -1.
    """
    settings = load_table(spark, tables, "ingest_settings")
    folder = resolve_output_folder(spark, output, "catalog")
    validated_settings = jobs.ingest_from_settings(
        settings, stage_input_files(spark, tables), folder
    )
    levels = validated_settings.join(
        compute_level_totals(Catalog(spark, folder)), "layer", "left"
    )
    status = "if(tiles > 0, 'stored', if(valid, 'empty', 'rejected')) AS status"
    report = levels.selectExpr(
        "layer", "coalesce(zoom, -1) AS zoom", status, "tiles", "n", "total"
    )
    return report.fillna(0)


def resumed_ingest_report(catalog: Catalog) -> DataFrame:
    """Return per-level totals of a resumable ingest, with the completing run as ``finished_in``."""
    progress = jobs.read_ingest_progress(catalog).selectExpr(
        *LEVEL_KEY, "run AS finished_in"
    )
    return progress.join(compute_level_totals(catalog), LEVEL_KEY)


def compute_level_totals(catalog: Catalog) -> DataFrame:
    """Aggregate each level's tile count (``tiles``) and band-0 count (``n``) and sum (``total``)."""
    grouped_by_level = (
        checksum_bands(catalog.read(), *LEVEL_KEY).filter("band = 0").groupBy(LEVEL_KEY)
    )
    return grouped_by_level.agg(
        F.count("*").alias("tiles"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
    )


def ingest_to_png_folder(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the GeoTIFFs as greyscale PNG tiles of zooms 15 to 0, and report every file."""
    folders = stage_input_files(spark, tables), resolve_output_folder(
        spark, output, "png-tiles"
    )
    checksum_cols = "double(red_sum) AS total", "rgb_weighted / 3 AS weighted"
    return jobs.ingest_to_png_folder(spark, *folders).selectExpr(
        *TILE_KEY, "path", "n", *checksum_cols
    )


def ingest_cloud_optimized_layer(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the chunks as GeoTIFFs of zooms 15 to 12, then read back and checksum every tile."""
    layers = GeoTiffLayers(
        resolve_output_folder(spark, output, "geotiff-layers"), min_zoom=12, max_zoom=15
    )
    keys = jobs.ingest_to_geotiffs(load_table(spark, tables, "raster_chunks"), layers)
    checksums = checksum_bands(layers.read(keys), *TILE_KEY, "path")
    return checksums.select(*TILE_KEY, "n", "total", "weighted", "path")

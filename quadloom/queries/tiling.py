"""Queries that tile, buffer, resample and reproject the untiled imagery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom.functions.crs import is_allowed_crs, is_standard_crs, read_crs_definitions
from quadloom.operators import borders, tiling, warp
from quadloom.operators.merge import merge_tiles
from quadloom.operators.metadata import chunk_footprints, covered_keys
from quadloom.operators.tiles import checksum_bands, chunk_rejection_reason
from quadloom.operators.updates import count_updates, filter_valid_updates
from quadloom.queries.inputs import load_chunks, resolve_output_folder
from quadloom.raster.projections import BUILT_IN_CRS
from quadloom.schema import CHUNK_KEY, LON_LAT, TILE_KEY, WEB_MERCATOR
from quadloom.session import materialize
from quadloom.sources.outputs import publish
from quadloom.sources.tables import load_table

_CHECKSUM_COLUMNS = ("n", "total", "weighted")
_BLOCK_COLUMNS = ("chunk_col AS block_col", "chunk_row AS block_row")


def tile_to_layout(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Mosaic band 0 into zoom-15 tiles, and count the ``sources`` that cover each tile.

    Chunks that are invalid or not in Web Mercator are listed in ``output``.
    """
    raw_chunks = load_table(spark, tables, "raster_chunks")
    crs_reason = F.when(~F.col("crs").eqNullSafe(WEB_MERCATOR), "not_web_mercator")
    reason = F.coalesce(chunk_rejection_reason(raw_chunks), crs_reason)
    footprints = materialize(chunk_footprints(raw_chunks.withColumn("reason", reason)))
    publish(
        footprints.filter("reason IS NOT NULL"),
        resolve_output_folder(spark, output, "set-aside"),
    )
    tiles = tiling.tile_to_layout(raw_chunks, zoom=15, all_bands=False)
    grouped_by_tile = covered_keys(footprints.filter("reason IS NULL"), 15, 15).groupBy(
        TILE_KEY
    )
    source_counts = grouped_by_tile.agg(F.count_distinct("source_id").alias("sources"))
    return source_counts.join(checksum_bands(tiles, *TILE_KEY), TILE_KEY).drop(
        "zoom", "band"
    )


def merge_tile_fragments(spark: SparkSession, tables: str) -> DataFrame:
    """Mosaic the change feed's patches per tile key. The lowest ``update_id`` takes precedence."""
    patches = filter_valid_updates(
        load_table(spark, tables, "tile_updates").filter("kind = 'patch'")
    )
    checksums = checksum_bands(merge_tiles(patches, TILE_KEY, ["update_id"]), *TILE_KEY)
    with_counts = checksums.join(count_updates(patches), TILE_KEY)
    return with_counts.selectExpr(
        *TILE_KEY, "band", "updates AS fragments", *_CHECKSUM_COLUMNS
    )


def buffer_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Pad every chunk with a one-cell border from its neighbours."""
    padded_chunks = borders.buffer_chunks(load_chunks(spark, tables), width=1)
    checksums = checksum_bands(
        padded_chunks, *CHUNK_KEY, "x_off", "y_off", "tile.cols", "tile.rows", "extent"
    )
    geometry_cols = "x_off", "y_off", "cols AS n_cols", "rows AS n_rows", "extent.*"
    return checksums.selectExpr(*CHUNK_KEY, "band", *geometry_cols, *_CHECKSUM_COLUMNS)


def resample_nearest(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample every source image 2x by nearest neighbour, in blocks of 256 x 256 cells."""
    downsampled = warp.resample_nearest(
        load_table(spark, tables, "raster_chunks"), factor=2
    )
    checksums = checksum_bands(
        downsampled, *CHUNK_KEY, "source_cols", "source_rows"
    ).filter("n > 0")
    size_cols = "int(source_cols) AS new_cols", "int(source_rows) AS new_rows"
    return checksums.selectExpr(
        "source_id", "band", *_BLOCK_COLUMNS, *size_cols, *_CHECKSUM_COLUMNS
    )


def resample_bilinear(spark: SparkSession, tables: str) -> DataFrame:
    """Bilinearly resample sources in a standard metric CRS to cell sizes of 256 m and 8 m."""
    is_metric_crs = is_standard_crs("crs") & (F.col("crs") != LON_LAT)
    chunks = load_table(spark, tables, "raster_chunks").filter(is_metric_crs)
    checksums = checksum_bands(
        warp.resample_bilinear(chunks, [256, 8]), *CHUNK_KEY, "cell_size"
    )
    return checksums.filter("n > 0").selectExpr(
        "source_id", "int(cell_size)", "band", *_BLOCK_COLUMNS, *_CHECKSUM_COLUMNS
    )


def reproject_to_mercator(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Reproject the geographic and UTM sources to Web Mercator at zoom 15.

    Sources with a non-standard CRS are listed in ``output``.
    """
    chunks = load_table(spark, tables, "raster_chunks")
    has_standard_crs = is_standard_crs("crs")
    rejected_sources = chunks.filter(~has_standard_crs).selectExpr(
        "source_id", "layer", "crs", "'unknown_crs' AS reason"
    )
    publish(
        rejected_sources.distinct(), resolve_output_folder(spark, output, "set-aside")
    )
    reprojected = warp.reproject(
        chunks.filter(has_standard_crs & (F.col("crs") != WEB_MERCATOR)), zoom=15
    )
    checksums = checksum_bands(reprojected, *CHUNK_KEY).filter("n > 0")
    key_cols = "chunk_col AS tile_col", "chunk_row AS tile_row"
    return checksums.selectExpr("source_id", "band", *key_cols, *_CHECKSUM_COLUMNS)


def reproject_any_crs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Reproject sources with a non-standard CRS to zoom 15, and write the chunks to ``output``.

    Return one row per source with its counts of reprojected ``chunks`` and values. ``status`` is
    ``warped``, ``unknown_crs`` if the CRS is neither built in nor in ``crs_definitions``, or
    ``no_cells`` if reprojection yields no values within the map extent.
    """
    return _reproject_custom_crs(spark, tables, "raster_chunks", output)


def reproject_national_grids(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Reproject the imagery in ``national_chunks``, like ``reproject_any_crs``."""
    return _reproject_custom_crs(spark, tables, "national_chunks", output)


def _reproject_custom_crs(
    spark: SparkSession, tables: str, table_name: str, output: str | None
) -> DataFrame:
    projections = BUILT_IN_CRS | read_crs_definitions(
        load_table(spark, tables, "crs_definitions")
    )
    chunks = load_table(spark, tables, table_name).filter(~is_standard_crs("crs"))
    folder = resolve_output_folder(spark, output, "warped")
    reprojected = publish(
        warp.reproject(chunks, zoom=15, projections=projections), folder
    )
    checksums = checksum_bands(reprojected, "source_id")
    totals = checksums.groupBy("source_id").agg(
        F.expr("count_if(band = 0) AS chunks"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
    )
    sources = chunks.groupBy("source_id", "layer").agg(F.max("crs").alias("crs"))
    status = F.when(F.col("n") > 0, "warped").when(
        is_allowed_crs("crs", projections), "no_cells"
    )
    report = sources.join(totals, "source_id", "left").fillna(0)
    return report.withColumn("status", status.otherwise("unknown_crs"))

"""Compute extents, key ranges, zooms and overlaps of untiled imagery without shuffling raster data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadloom.functions.crs import is_standard_crs, mercator_cell_size
from quadloom.functions.grid import (
    check_zoom_range,
    extent_to_keys,
    union_extent,
    key_count,
    zoom_for_resolution,
)
from quadloom.operators.joins import find_overlapping_extents
from quadloom.schema import (
    CHUNK_KEY,
    KEY_BOUNDS,
    LEVEL_KEY,
    MAX_ZOOM,
    TILE_KEY,
    WEB_MERCATOR,
)
from quadloom.session import materialize, repartition_by_keys

# One item of the layout report: zoom, first and last row, first and last column.
_REPORT_ITEM_TEMPLATE = "<li>[Level]-%s:row(%s-%s:),col(%s-%s)</li>"

_CHUNKS_PER_RUN = 4096
_KEY_ROWS_PER_SPLIT = 64


def chunk_footprints(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks and replace ``tile`` with ``n_cols``, ``n_rows`` and ``cell_type``."""
    metadata_exprs = [
        "tile.cols AS n_cols",
        "tile.rows AS n_rows",
        "tile.cell_type AS cell_type",
    ]
    return chunks.selectExpr("* EXCEPT (tile)", *metadata_exprs).dropDuplicates(
        CHUNK_KEY
    )


def number_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunk footprints with a 1-based ``ordinal`` per source, in row-major order.

    To avoid a window partition that holds a whole source, chunks are numbered within short runs
    of one chunk row, then offset by the source's running total of run lengths.
    """
    run_keys = ["source_id", "chunk_row", "run"]
    footprints = materialize(chunk_footprints(chunks))
    with_runs = footprints.withColumn(
        "run", F.floor(F.col("chunk_col") / _CHUNKS_PER_RUN)
    )
    running_total = F.sum("count").over(
        Window.partitionBy("source_id").orderBy("chunk_row", "run")
    )
    offsets = (
        with_runs.groupBy(run_keys)
        .count()
        .select(*run_keys, (running_total - F.col("count")).alias("before"))
    )
    position_in_run = F.row_number().over(
        Window.partitionBy(run_keys).orderBy("chunk_col")
    )
    numbered = with_runs.join(offsets, run_keys).withColumn(
        "ordinal", F.col("before") + position_in_run
    )
    return numbered.drop("run", "before")


def layer_metadata(chunks: DataFrame, zoom: int) -> DataFrame:
    """Return counts, combined extent, finest cell size and key bounds per layer, CRS and cell type.

    Key bounds are computed at ``zoom`` and are null for any CRS other than Web Mercator.
    """
    check_zoom_range(zoom, zoom)
    groups = chunk_footprints(chunks.filter("crs IS NOT NULL")).groupBy(
        "layer", "crs", "cell_type"
    )
    summary = groups.agg(
        F.expr("count(DISTINCT source_id) AS sources"),
        F.expr("count(*) AS chunks"),
        union_extent().alias("extent"),
        F.expr("min((extent.xmax - extent.xmin) / n_cols) AS cell_width"),
        F.expr("min((extent.ymax - extent.ymin) / n_rows) AS cell_height"),
    )
    is_mercator = F.col("crs") == WEB_MERCATOR
    return summary.withColumn(
        "bounds", F.when(is_mercator, extent_to_keys("extent", zoom))
    )


def layer_extents(chunks: DataFrame) -> DataFrame:
    """Return the combined ``extent`` of each layer's Web Mercator chunks or footprints."""
    mercator = chunks.filter(F.col("crs") == WEB_MERCATOR)
    return mercator.groupBy("layer").agg(union_extent().alias("extent"))


def with_key_bounds(df: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Explode each row by every ``zoom`` at which its ``extent`` covers keys, adding key bounds."""
    check_zoom_range(min_zoom, max_zoom)
    per_zoom = df.selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
    with_bounds = per_zoom.select(
        "*", F.inline(F.array(extent_to_keys("extent", "zoom")))
    )
    return with_bounds.filter("col_min IS NOT NULL")


def zoom_key_bounds(
    chunks: DataFrame, min_zoom: int = 0, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Return each layer's key bounds and ``n_keys`` at each zoom, using a single aggregation."""
    with_bounds = with_key_bounds(layer_extents(chunks), min_zoom, max_zoom)
    return with_bounds.select(
        *LEVEL_KEY, *KEY_BOUNDS, key_count(F.struct(KEY_BOUNDS)).alias("n_keys")
    )


def layout_report(
    chunks: DataFrame, min_zoom: int = 0, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Render each layer's tile row and column ranges at each zoom as ``html`` list items."""
    check_zoom_range(min_zoom, max_zoom)
    zooms = F.sequence(F.lit(min_zoom), F.lit(max_zoom))
    bounds = F.transform(zooms, lambda zoom: extent_to_keys("extent", zoom))

    def format_item(key_bounds, index):
        ranges = (
            key_bounds[name] for name in ("row_min", "row_max", "col_min", "col_max")
        )
        return F.when(
            key_bounds.isNotNull(),
            F.format_string(_REPORT_ITEM_TEMPLATE, index + min_zoom, *ranges),
        )

    html = F.array_join(F.transform(bounds, format_item), "")
    return layer_extents(chunks).select("layer", html.alias("html"))


def covered_keys(footprints: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Return one row per Web Mercator footprint and tile key it covers, with the ``source_id``.

    Key bounds are split into row ranges and repartitioned before being exploded, so a chunk that
    covers many keys is processed by multiple tasks.
    """
    mercator = footprints.filter(F.col("crs") == WEB_MERCATOR).select(
        "layer", *CHUNK_KEY, "extent"
    )
    row_ranges = with_key_bounds(mercator, min_zoom, max_zoom).selectExpr(
        "* EXCEPT (extent, row_min)",
        f"explode(sequence(row_min, row_max, {_KEY_ROWS_PER_SPLIT})) AS top",
    )
    tile_rows_sql = f"sequence(top, least(row_max, top + {_KEY_ROWS_PER_SPLIT - 1}))"
    return (
        repartition_by_keys(row_ranges, *CHUNK_KEY, "top")
        .selectExpr("*", f"explode({tile_rows_sql}) AS tile_row")
        .selectExpr("*", "explode(sequence(col_min, col_max)) AS tile_col")
        .select(*TILE_KEY, "source_id")
    )


def estimate_pyramid_size(chunks: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Estimate the number of ``tiles`` and chunk ``fragments`` that tiling produces per level.

    ``max_fragments`` is the largest number of chunks that contribute to a single tile.
    """
    key_counts = (
        covered_keys(chunk_footprints(chunks), min_zoom, max_zoom)
        .groupBy(TILE_KEY)
        .count()
    )
    return key_counts.groupBy(LEVEL_KEY).agg(
        F.count("*").alias("tiles"),
        F.sum("count").alias("fragments"),
        F.max("count").alias("max_fragments"),
    )


def source_zooms(chunks: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Return each source's Web Mercator ``cell_size`` and ``zoom``, based on its first chunk."""
    first_chunk = F.expr(
        "min(struct(chunk_row, chunk_col, layer, crs, extent, tile.cols)) AS first"
    )
    sources = (
        chunks.filter(is_standard_crs("crs")).groupBy("source_id").agg(first_chunk)
    )
    cell_size = mercator_cell_size("first.crs", "first.extent", "first.cols")
    resolutions = sources.select(
        "source_id", "first.layer", cell_size.alias("cell_size")
    )
    return resolutions.withColumn("zoom", zoom_for_resolution("cell_size", threshold))


def source_overlaps(chunks: DataFrame) -> DataFrame:
    """Return overlapping source pairs within a layer and CRS, with overlap area and fractions."""
    sources = chunks.filter("crs IS NOT NULL").groupBy("source_id", "layer", "crs")
    footprints = materialize(sources.agg(union_extent().alias("extent")))
    overlap_area_sql = " * ".join(
        f"(least(a.extent.{axis}max, b.extent.{axis}max)"
        f" - greatest(a.extent.{axis}min, b.extent.{axis}min))"
        for axis in "xy"
    )
    fraction_exprs = (
        f"try_divide({overlap_area_sql}, ({side}.extent.xmax - {side}.extent.xmin)"
        f" * ({side}.extent.ymax - {side}.extent.ymin)) AS share_{side}"
        for side in "ab"
    )
    return find_overlapping_extents(
        footprints, ["layer", "crs"], "source_id"
    ).selectExpr(
        "a.source_id AS source_a",
        "b.source_id AS source_b",
        "layer",
        "crs",
        f"{overlap_area_sql} AS overlap_area",
        *fraction_exprs,
    )

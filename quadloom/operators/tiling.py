"""Cut Web Mercator imagery into grid tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.batches import Row, parse_schema
from quadloom.functions.grid import (
    EDGE_OFFSETS_SQL,
    TILE_SPAN_SQL,
    Operand,
    as_column,
    extent_to_keys,
    key_count,
)
from quadloom.operators.borders import pad_chunks
from quadloom.operators.joins import join_tiles, collect_if_small, points_in_boxes
from quadloom.operators.merge import mosaic
from quadloom.operators.metadata import chunk_footprints
from quadloom.operators.tiles import (
    select_first_bands,
    is_valid_extent,
    pack_tiles,
    filter_valid_chunks,
)
from quadloom.raster.fragment import Fragment
from quadloom.raster.projections import WebMercator
from quadloom.raster.sampling import Grid, Patch
from quadloom.schema import (
    CHUNK_KEY,
    EDGE_TOLERANCE,
    KEY_BOUNDS,
    LEVEL_KEY,
    RESAMPLE_METHODS,
    TILE_KEY,
    TILE_KEY_SCHEMA,
    TILE_SIZE,
    WEB_MERCATOR,
)
from quadloom.session import materialize, repartition_by_keys

TILES_PER_PART = 256
_MAX_ESTIMATED_KEYS_PER_SIDE = 256


def tile_to_layout(
    chunks: DataFrame,
    zoom: Operand,
    tile_size: Operand = TILE_SIZE,
    method: str = "nearest",
    all_bands: bool = True,
) -> DataFrame:
    """Return one tile per layer and key covered by a chunk at ``zoom``, including empty tiles.

    Where sources overlap, the smallest ``source_id`` with a value takes precedence. Invalid chunks
    are dropped, as are chunks not in Web Mercator; convert those with ``warp.reproject``.
    ``zoom`` and ``tile_size`` may be columns. If ``all_bands`` is false, only band 0 is kept.
    """
    validate_resample_method(method)
    halo = int(method == "bilinear")

    def cut_covered_tiles(row: Row):
        if row["bounds"] is None:
            return
        patch = Patch.of_chunk(row["tile"], row["extent"], WebMercator(), halo)
        grid = Grid.for_zoom(row["zoom"], row["tile_size"])
        col_min, col_max, row_min, row_max = row["bounds"].values()
        num_cols = col_max - col_min + 1
        for index in range(
            row["part"], num_cols * (row_max - row_min + 1), row["parts"]
        ):
            tile_coords = col_min + index % num_cols, row_min + index // num_cols
            tile = patch.tile(grid, method, *tile_coords)
            fragment = Fragment(tile.rounded() if halo else tile, [(row["source_id"],)])
            yield (row["layer"], row["zoom"], *tile_coords), fragment

    chunks_with_bounds = (
        chunks.filter(F.col("crs") == WEB_MERCATOR)
        .withColumns({"zoom": as_column(zoom), "tile_size": as_column(tile_size)})
        .withColumn("bounds", extent_to_keys("extent", "zoom"))
    )
    required_cols = (
        "layer",
        "x_off",
        "y_off",
        "extent",
        "zoom",
        "tile_size",
        "bounds",
        "tile",
    )
    valid_chunks = filter_valid_chunks(chunks_with_bounds).select(
        *CHUNK_KEY, *required_cols
    )
    valid_chunks = valid_chunks if all_bands else select_first_bands(valid_chunks)
    salted = salt_large_chunks(
        pad_chunks(valid_chunks, halo) if halo else valid_chunks,
        key_count("bounds"),
        chunks_with_bounds,
    )
    target_keys = estimate_target_keys(chunks_with_bounds.filter(is_valid_extent()))
    return mosaic(
        salted, cut_covered_tiles, parse_schema(TILE_KEY_SCHEMA), target_keys
    ).select(*TILE_KEY, "tile")


def cut_tiles(
    chunks: DataFrame,
    keys: DataFrame,
    tile_size: int = TILE_SIZE,
    footprints: DataFrame | None = None,
) -> DataFrame:
    """Cut only the tiles listed in ``keys``, at any mix of zooms, using nearest-neighbour sampling.

    Keys are joined to chunks before any cells are read, so the cost scales with the number of
    requested tiles, not the size of their levels. Keys not covered by a Web Mercator chunk of
    their layer produce no row. ``keys`` should be distinct. Passing ``footprints`` from
    ``materialize_footprints`` saves one scan of the chunks.
    """
    if footprints is None:
        footprints = materialize_footprints(chunks)
    key_chunk_pairs = materialize(join_keys_to_chunks(footprints, keys, tile_size))

    def cut_requested_tile(row: Row):
        patch = Patch.of_chunk(row["tile"], row["extent"], WebMercator())
        grid = Grid.for_zoom(row["zoom"], tile_size)
        tile = patch.tile(grid, "nearest", row["tile_col"], row["tile_row"])
        yield tuple(row[name] for name in TILE_KEY), Fragment(
            tile, [(row["source_id"],)]
        )

    source_chunks = join_tiles(
        key_chunk_pairs, chunks.select(*CHUNK_KEY, "extent", "tile"), CHUNK_KEY
    )
    return mosaic(
        source_chunks,
        cut_requested_tile,
        parse_schema(TILE_KEY_SCHEMA),
        key_chunk_pairs,
    ).select(*TILE_KEY, "tile")


def materialize_footprints(chunks: DataFrame) -> DataFrame:
    """Materialise ``chunk_footprints`` with one partition per task."""
    chunk_metadata = chunks.withColumn(
        "tile", F.struct("tile.cols", "tile.rows", "tile.cell_type")
    )
    return materialize(
        chunk_footprints(repartition_by_keys(chunk_metadata, *CHUNK_KEY))
    )


def join_keys_to_chunks(
    footprints: DataFrame, keys: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Join each of the distinct ``keys`` to the Web Mercator chunks needed to cut its tile."""
    bounds = F.inline(F.array(extent_to_keys("extent", "zoom")))
    keys = keys.select(TILE_KEY)
    if (collected := collect_if_small(keys)) is None:
        keys = materialize(keys)
        collected = keys.select("zoom").distinct().toArrow()
    else:
        keys = keys.sparkSession.createDataFrame(collected, keys.schema.toNullable())
    zooms = collected["zoom"].unique().to_pylist()
    chunk_bounds = (
        footprints.filter(F.col("crs") == WEB_MERCATOR)
        .withColumn("zoom", F.explode(F.lit(zooms).cast("array<int>")))
        .select(
            *LEVEL_KEY,
            *CHUNK_KEY,
            bounds,
            _may_contain_cell_centre(tile_size).alias("sampled"),
        )
        .filter("col_min IS NOT NULL")
    )
    matches = points_in_boxes(
        keys, chunk_bounds, LEVEL_KEY, "tile_col", "tile_row", KEY_BOUNDS
    )
    matches = matches.withColumn("chunk", F.struct(CHUNK_KEY))
    # At low zooms most chunks fall between cell centres and are never sampled. Keep one of them
    # per key so the tile is still emitted, without reading the cells of every chunk it covers.
    match_groups = matches.groupBy(*TILE_KEY, F.expr("if(sampled, chunk, NULL)"))
    return match_groups.agg(F.min("chunk").alias("chunk")).select(*TILE_KEY, "chunk.*")


def estimate_target_keys(df: DataFrame) -> DataFrame:
    """Estimate the tile keys that will receive fragments, from each row's level and key ``bounds``.

    This is only used to detect hot keys, so very large bounds are clipped to their north-west corner.
    """

    def explode_axis_sql(axis: str) -> str:
        first = f"bounds.{axis}_min"
        last = f"least(bounds.{axis}_max, {first} + {_MAX_ESTIMATED_KEYS_PER_SIDE})"
        return f"explode(sequence({first}, {last})) AS tile_{axis}"

    return df.selectExpr("*", explode_axis_sql("col")).selectExpr(
        *LEVEL_KEY, "tile_col", explode_axis_sql("row")
    )


def salt_large_chunks(
    chunks: DataFrame, tile_count: Column, source_df: DataFrame
) -> DataFrame:
    """Add ``part`` and ``parts``, replicating chunks that yield many tiles across several tasks.

    This avoids skew when the imagery is much coarser than the target resolution. The shuffle is
    added only if ``source_df``, from which ``chunks`` is derived, contains such a chunk. That check
    reads no cells unless ``source_df`` already includes tile validation. ``tile_count`` may be a
    rough estimate, as it never affects the result.
    """
    num_parts = F.greatest(F.ceil(tile_count / TILES_PER_PART), F.lit(1))
    if (source_df.filter(is_valid_extent()).agg(F.max(num_parts)).first()[0] or 1) == 1:
        return chunks.selectExpr("*", "0 AS part", "1 AS parts")
    distinct_chunks = (
        pack_tiles(chunks).dropDuplicates(CHUNK_KEY).withColumn("parts", num_parts)
    )
    salted = distinct_chunks.withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    return repartition_by_keys(salted, *CHUNK_KEY, "part")


def validate_resample_method(method: str) -> None:
    """Raise ``ValueError`` for an unknown resampling method."""
    if method not in RESAMPLE_METHODS:
        raise ValueError(
            f"the method must be one of {RESAMPLE_METHODS}, got {method!r}"
        )


def _may_contain_cell_centre(tile_size: int) -> Column:
    """Return false only if the row's footprint cannot contain a cell centre at its ``zoom``."""
    west, north, east, south = EDGE_OFFSETS_SQL.values()
    cell_size = f"({TILE_SPAN_SQL} / {tile_size})"
    conditions = []
    for start, end, num_cells in ((west, east, "n_cols"), (north, south, "n_rows")):
        tolerance = (
            f"0.001D + {EDGE_TOLERANCE} * ({end} - {start}) / {num_cells} / {cell_size}"
        )
        conditions.append(
            f"ceil({start} / {cell_size} - 0.5D - ({tolerance})) <= {end} / {cell_size} - 0.5D + {tolerance}"
        )
    return F.expr(" AND ".join(conditions))

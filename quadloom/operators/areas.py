"""Bounding-box queries on stored levels. An area is a row of ``area_id``, level and ``extent``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.batches import Row, parse_schema, tile_udf
from quadloom.functions.grid import (
    EDGE_OFFSETS_SQL,
    TILE_SPAN_SQL,
    extent_to_keys,
    key_count,
)
from quadloom.functions.summaries import (
    MOMENTS_SCHEMA,
    band_moments,
    moments_of,
    pooled_statistics,
)
from quadloom.operators.joins import (
    join_tiles,
    broadcast_if_small,
    lookup_join,
    points_in_boxes,
)
from quadloom.operators.lookup import distinct_tile_keys
from quadloom.operators.merge import mosaic
from quadloom.operators.tiles import select_first_bands, is_valid_extent
from quadloom.raster.fragment import Fragment
from quadloom.raster.sampling import Grid
from quadloom.raster.tile import Tile
from quadloom.schema import (
    EDGE_TOLERANCE,
    HALF_WORLD_METRES,
    KEY_BOUNDS,
    LEVEL_KEY,
    MAX_ZOOM,
    PACKED_TILE_SCHEMA,
    TILE_KEY,
)
from quadloom.session import materialize, repartition_by_keys


def is_valid_area() -> Column:
    """Check that an area has a non-null layer, a supported zoom and a valid extent."""
    is_valid_level = F.expr(
        f"layer IS NOT NULL AND (zoom BETWEEN 0 AND {MAX_ZOOM}) IS TRUE"
    )
    return is_valid_level & is_valid_extent()


def with_area_key_bounds(areas: DataFrame) -> DataFrame:
    """Add each area's tile key ``bounds``, key count ``n_keys`` and ``status``."""
    with_bounds = areas.withColumn(
        "bounds", F.when(is_valid_area(), extent_to_keys("extent", "zoom"))
    )
    status = F.when(F.col("bounds").isNotNull(), "ok").when(is_valid_area(), "outside")
    n_keys = F.coalesce(key_count("bounds"), F.lit(0))
    return with_bounds.withColumns(
        {"status": status.otherwise("invalid"), "n_keys": n_keys}
    )


def crop_to_areas(tiles: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per valid area and intersecting tile, with cells outside the area as NoData.

    A cell counts as ``inside`` if its centre is in the area. The west and north edges are inclusive
    and the other two exclusive. ``tiles`` is scanned twice, first for its keys only.
    """

    def crop(tile: Tile, box: dict) -> Tile:
        return tile.crop(**box)

    pairs = _join_keys_to_areas(
        materialize(distinct_tile_keys(tiles)), areas.filter(is_valid_area())
    )
    area_keys = materialize(pairs.select("area_id", *TILE_KEY, "extent"))
    area_tiles = join_tiles(area_keys, tiles.select(*TILE_KEY, "tile"), TILE_KEY)
    return area_tiles.withColumn("box", _inside_cell_bounds()).select(
        "area_id",
        *TILE_KEY,
        F.expr("(box.east - box.west) * (box.south - box.north) AS inside"),
        tile_udf(crop, PACKED_TILE_SCHEMA, "tile", "box").alias("tile"),
    )


def area_statistics(tiles: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute ``pooled_statistics`` of the band-0 values inside each valid area.

    Moments are pre-aggregated up the quadtree, and each area's interior is covered by the fewest
    nodes. Only boundary tiles are read again, so the cost scales with the perimeter. Areas with the
    same level and extent after clamping to the world bounds, such as all those that span the world,
    are computed once.
    """
    window_key = [*LEVEL_KEY, "extent"]
    clamped_edges = ", ".join(
        f"least(greatest(extent.{edge}, -{HALF_WORLD_METRES}D), {HALF_WORLD_METRES}D) AS {edge}"
        for edge in ("xmin", "ymin", "xmax", "ymax")
    )
    areas = areas.filter(is_valid_area()).withColumn(
        "extent", F.expr(f"struct({clamped_edges})")
    )
    tiles = select_first_bands(tiles.select(*TILE_KEY, "tile"))
    nodes = materialize(_quadtree_moments(tiles))
    axes_sql = "stack(2, true, tile_col, tile_row, false, tile_row, tile_col) AS (upright, line, at)"
    runs = materialize(_cover_with_quadtree_runs(areas.select(window_key).distinct()))
    join_keys = [*LEVEL_KEY, "up", "upright", "line"]
    run_bounds = ["start", "stop", "0", "0"]
    pairs = points_in_boxes(
        nodes.selectExpr("*", axes_sql),
        runs,
        join_keys,
        "at",
        "0",
        run_bounds,
        "points",
    )
    pairs = materialize(pairs.select(*TILE_KEY, "extent", "outline", "moments"))

    def compute_cropped_moments(tile: Tile, box: dict) -> tuple:
        return moments_of(tile.crop(**box))[0]

    boundary_tiles = join_tiles(
        pairs.filter("outline").select(*TILE_KEY, "extent"), tiles, TILE_KEY
    )
    cropped_moments = tile_udf(
        compute_cropped_moments, MOMENTS_SCHEMA, "tile", _inside_cell_bounds()
    )
    interior_moments = pairs.filter("NOT outline").select(*window_key, "moments")
    boundary_moments = boundary_tiles.select(
        *window_key, cropped_moments.alias("moments")
    )
    all_moments = interior_moments.unionByName(
        boundary_moments, allowMissingColumns=True
    )
    window_stats = (
        all_moments.select(*window_key, "moments.*")
        .groupBy(window_key)
        .agg(*pooled_statistics())
    )
    area_stats = lookup_join(areas, materialize(window_stats), window_key, "left")
    return area_stats.drop(*window_key).fillna({"n": 0})


def stitch_areas(tiles: DataFrame, areas: DataFrame, size: int = 256) -> DataFrame:
    """Resample each valid area to one ``size`` by ``size`` ``tile`` using nearest neighbour.

    Only the tiles containing an output cell centre are fetched, at most ``size`` squared per area
    regardless of its extent. An area with no stored tiles gets a blank tile.
    """
    areas = areas.filter(is_valid_area()).select("area_id", *LEVEL_KEY, "extent")
    centres = (np.arange(size) + 0.5) / size

    def resample_tile(row: Row):
        key = (row["area_id"], row["layer"])
        tile = row["tile"]
        if tile is None:
            yield key, Fragment(Tile.blank(size, size, "float64"), [(1,)])
            return
        grid = Grid.for_zoom(row["zoom"], tile.cols)
        left, _, _, top = grid.tile_extent(row["tile_col"], row["tile_row"])
        xmin, ymin, xmax, ymax = row["extent"].values()
        offsets = xmin + centres * (xmax - xmin) - left, top - (
            ymax - centres * (ymax - ymin)
        )
        xs, ys = np.floor(np.array(offsets) / grid.cell_size + EDGE_TOLERANCE)
        west, east = xs.searchsorted([0, tile.cols]).tolist()
        north, south = ys.searchsorted([0, tile.rows]).tolist()
        cells = tile.dense().take(xs[west:east].astype(np.intp), axis=2)
        cells = cells.take(ys[north:south].astype(np.intp), axis=1)
        yield key, Fragment(Tile(size, size, tile.cell_type, cells, west, north))

    area_keys = materialize(
        _join_keys_at_cell_centres(materialize(distinct_tile_keys(tiles)), areas, size)
    )
    area_tiles = join_tiles(area_keys, tiles.select(*TILE_KEY, "tile"), TILE_KEY)
    with_blanks = area_tiles.unionByName(areas, allowMissingColumns=True)
    stitched = mosaic(
        with_blanks, resample_tile, parse_schema("area_id bigint, layer string")
    )
    return stitched.select("area_id", "layer", "tile")


def _quadtree_moments(tiles: DataFrame) -> DataFrame:
    """Compute band-0 ``moments`` for each tile and each of its ancestors, ``up`` zooms above it."""
    per_tile = tiles.select(*TILE_KEY, F.inline(band_moments("tile"))).dropDuplicates(
        TILE_KEY
    )
    ancestor_key = (
        F.expr(f"{name} >> up AS {name}") for name in ("tile_col", "tile_row")
    )
    moments = "struct(n, min_value, max_value, mean, n * stddev * stddev AS scatter) AS moments"
    return (
        per_tile.selectExpr("*", "explode(sequence(0, zoom)) AS up")
        .groupBy(*LEVEL_KEY, "up", *ancestor_key)
        .agg(*pooled_statistics())
        .selectExpr(*TILE_KEY, "up", moments)
    )


def _cover_with_quadtree_runs(windows: DataFrame) -> DataFrame:
    """Cover each window's keys exactly once with horizontal and vertical runs of quadtree nodes.

    A run spans ``start`` to ``stop`` along column ``line`` if it is vertical (``upright``), or along
    row ``line`` otherwise. The boundary (``outline``) is emitted first. Each tree level then emits
    the sides of the remaining rectangle that are not aligned with the next coarser level.
    """
    with_bounds = windows.select(
        "*", F.inline(F.array(extent_to_keys("extent", "zoom")))
    )
    steps = with_bounds.selectExpr("*", "explode(sequence(-1, zoom)) AS step")
    # Ring bounds are half-open: west and north are inclusive, east and south are exclusive.
    rings = steps.selectExpr(
        *windows.columns,
        "step < 0 AS outline",
        "greatest(step, 0) AS up",
        "(col_min >> up) + int(NOT outline) AS west",
        "(col_max >> up) + int(outline) AS east",
        "(row_min >> up) + int(NOT outline) AS north",
        "(row_max >> up) + int(outline) AS south",
    ).filter("west < east AND north < south")
    emit_side = {
        side: f"(outline OR {side} % 2 = 1)"
        for side in ("west", "east", "north", "south")
    }
    col_range = f"west + int({emit_side['west']}), east - 1 - int({emit_side['east']})"
    sides_sql = f"""stack(4,
        {emit_side["west"]}, true, west, north, south - 1,
        {emit_side["east"]} AND (east - 1 > west OR NOT outline), true, east - 1, north, south - 1,
        {emit_side["north"]}, false, north, {col_range},
        {emit_side["south"]} AND (south - 1 > north OR NOT outline), false, south - 1, {col_range}
    ) AS (peeled, upright, line, start, stop)"""
    runs = rings.selectExpr(*windows.columns, "outline", "up", sides_sql)
    return runs.filter("peeled AND start <= stop").drop("peeled")


def _join_keys_at_cell_centres(
    keys: DataFrame, areas: DataFrame, size: int
) -> DataFrame:
    """Join each area to the keys of the tiles containing its ``size`` by ``size`` cell centres."""

    def build_axis_keys_sql(axis: str, start: str, end: str) -> str:
        def build_key_sql(index: str, tolerance_sign: int) -> str:
            metres = f"{start} + ({index} + 0.5D) * ({end} - {start}) / {size}"
            return f"floor(({metres}) / {TILE_SPAN_SQL} + {tolerance_sign * EDGE_TOLERANCE})"

        # A centre on a tile edge may fall in either tile, so include both keys.
        first = f"greatest({build_key_sql('0', -1)}, {axis}_min)"
        last = f"least({build_key_sql(str(size - 1), 1)}, {axis}_max)"
        both_sides = f"array({build_key_sql('i', -1)}, {build_key_sql('i', 1)})"
        keys_per_centre = f"transform(sequence(0, {size - 1}), i -> {both_sides})"
        return f"""cast(CASE
            WHEN {last} < {first} THEN array()
            WHEN {last} - {first} < {size} THEN sequence({first}, {last})
            ELSE filter(array_distinct(flatten({keys_per_centre})), k -> k >= {axis}_min AND k <= {axis}_max)
        END AS array<int>) AS {axis}s"""

    bounds = (F.expr(f"{name[-3:]}(tile_{name[:3]}) AS {name}") for name in KEY_BOUNDS)
    west, north, east, south = EDGE_OFFSETS_SQL.values()
    cols = build_axis_keys_sql("col", west, east)
    rows = build_axis_keys_sql("row", north, south)
    return (
        repartition_by_keys(areas, "area_id")
        .join(broadcast_if_small(keys.groupBy(LEVEL_KEY).agg(*bounds)), LEVEL_KEY)
        .selectExpr(*areas.columns, cols, rows)
        .selectExpr(*areas.columns, "cols", "explode_outer(rows) AS tile_row")
        .selectExpr(*areas.columns, "tile_row", "explode_outer(cols) AS tile_col")
        .join(keys, TILE_KEY, "left_semi")
    )


def _join_keys_to_areas(keys: DataFrame, areas: DataFrame) -> DataFrame:
    boxes = areas.select("*", F.inline(F.array(extent_to_keys("extent", "zoom"))))
    boxes = boxes.filter("col_min IS NOT NULL")
    return points_in_boxes(
        keys, boxes, LEVEL_KEY, "tile_col", "tile_row", KEY_BOUNDS, "points"
    )


def _inside_cell_bounds() -> Column:
    """Return the bounds of the cells in each row's tile whose centres are inside its ``extent``."""
    edges = []
    for (name, offset), key in zip(
        EDGE_OFFSETS_SQL.items(), ["tile_col", "tile_row"] * 2
    ):
        cell_offset = f"({offset} / {TILE_SPAN_SQL} - {key}) * tile.cols"
        edges.append(
            f"least(greatest(ceil({cell_offset} - 0.5D), 0), tile.cols) AS {name}"
        )
    return F.expr(f"struct({', '.join(edges)})")

"""Look up stored tiles by key."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadloom.batches import tile_udf
from quadloom.functions.grid import in_grid, zorder_key
from quadloom.operators.joins import (
    join_tiles,
    broadcast_if_small,
    broadcast_collected,
    collect_if_small,
    lookup_join,
    split_by_key_proximity,
)
from quadloom.operators.tiles import pack_tiles
from quadloom.raster.tile import Tile
from quadloom.schema import LEVEL_KEY, PACKED_TILE_SCHEMA, TILE_KEY
from quadloom.session import materialize

_MAX_PUSHDOWN_RANGES = 32
# Large key sets are summarised as one Z-order range per block, with up to 4,096 blocks per zoom.
_BLOCK_BITS = 12


def lookup_tile(
    tiles: DataFrame, *, layer: str, zoom: int, col: int, row: int
) -> DataFrame:
    """Return the tile at a key as at most one row. The key filter is pushed down to the scan."""
    for name, value in zip(TILE_KEY, (layer, zoom, col, row)):
        tiles = tiles.filter(F.col(name) == value)
    if "zkey" in tiles.columns:
        tiles = tiles.filter(F.col("zkey") == zorder_key(col, row))
    return tiles.dropDuplicates(TILE_KEY)


def filter_tiles_by_keys(tiles: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``tiles`` that match the distinct ``keys``; see ``TileKeyFilter``."""
    return TileKeyFilter(keys).pick(tiles)


class TileKeyFilter:
    """A reusable filter that selects rows from tile tables by a set of distinct keys.

    The key set is sized once. A small set is broadcast, so no tiles are shuffled. For a large
    set, only tiles near the keys are shuffled. Z-ordered tables are also filtered by ``zkey``
    ranges, which prunes most row groups.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.select(
            *TILE_KEY, zorder_key("tile_col", "tile_row").alias("zkey")
        )
        self._few = collect_if_small(self._keys)
        if self._few is None:
            self._keys = materialize(self._keys)
            block = F.expr(
                f"shiftright(zkey, greatest(2 * zoom - {_BLOCK_BITS}, 0)) AS block"
            )
            valid_keys = self._keys.filter(in_grid("zoom", "tile_col", "tile_row"))
            block_ranges = valid_keys.groupBy("zoom", block).agg(
                F.min("zkey"), F.max("zkey")
            )
            self._runs = [row[2:] for row in block_ranges.collect()]
        else:
            self._runs = self._few["zkey"].drop_null().to_numpy().repeat(2)

    def among(self, levels: Collection[tuple[str, int]]) -> set[tuple[str, int]]:
        """Return the subset of ``levels`` that contain at least one of the filter's keys."""
        key_table = self._few
        if key_table is None:
            layer_keys = self._keys.filter(
                F.col("layer").isin(*{layer for layer, _ in levels})
            )
            key_table = layer_keys.select(LEVEL_KEY).distinct().toArrow()
        return set(
            zip(*(key_table[name].to_pylist() for name in LEVEL_KEY))
        ).intersection(levels)

    def pick(self, tiles: DataFrame) -> DataFrame:
        if "zkey" in tiles.columns:
            tiles = tiles.filter(
                _range_filter_sql(np.array(self._runs, np.int64).reshape(-1, 2))
            )
        if self._few is not None:
            return tiles.join(
                broadcast_collected(self._keys, self._few), TILE_KEY, "left_semi"
            )
        candidates, _ = split_by_key_proximity(tiles, self._keys, TILE_KEY)
        return pack_tiles(candidates).join(self._keys.drop("zkey"), TILE_KEY)


def lookup_tiles(tiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join ``requests`` to the ``tile`` at each key, which is null if none is stored."""
    return join_tiles(requests, tiles.select(*TILE_KEY, "tile"), TILE_KEY, "left")


def distinct_tile_keys(tiles: DataFrame) -> DataFrame:
    """Return the distinct keys of a tile table, including the layer."""
    return tiles.select(TILE_KEY).distinct()


def first_key_per_level(tiles: DataFrame) -> DataFrame:
    """Return each level's first tile key in Z-order, with the level's tile count in ``tiles``."""
    first_key = F.min_by(
        F.struct("tile_col", "tile_row"), zorder_key("tile_col", "tile_row")
    )
    by_level = distinct_tile_keys(tiles).groupBy(LEVEL_KEY)
    level_stats = by_level.agg(first_key.alias("first"), F.count("*").alias("tiles"))
    return level_stats.select(*LEVEL_KEY, "first.*", "tiles")


def most_requested_keys(
    request_counts: DataFrame, tiles: DataFrame, count: int
) -> DataFrame:
    """Return each layer's top ``count`` stored keys by ``requests``, with a 1-based ``rank``."""
    window = Window.partitionBy("layer").orderBy(
        F.desc("requests"), "zoom", "tile_col", "tile_row"
    )
    stored_keys = request_counts.join(distinct_tile_keys(tiles), TILE_KEY, "left_semi")
    # Spark also applies this limit before the window's shuffle, so no task gets a whole layer.
    return stored_keys.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= count
    )


def upsample_from_ancestors(tiles: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Build fallback tiles for missing keys by upsampling the nearest stored ancestor.

    ``requested_keys`` must be distinct. The result adds ``from_zoom`` and a ``tile`` resampled by
    nearest neighbour. Keys that are already stored, are outside the grid or have no ancestor are
    omitted.
    """
    stored_keys = materialize(distinct_tile_keys(tiles)).toDF(
        "layer", "from_zoom", "from_col", "from_row"
    )
    zooms = broadcast_if_small(stored_keys.select("layer", "from_zoom").distinct())
    ancestor_exprs = (
        f"tile_{axis} >> (zoom - from_zoom) AS from_{axis}" for axis in ("col", "row")
    )
    candidates = (
        requested_keys.filter(in_grid("zoom", "tile_col", "tile_row"))
        .join(zooms, "layer")
        .filter("from_zoom <= zoom")
        .selectExpr("*", *ancestor_exprs)
    )
    nearest = (
        lookup_join(candidates, stored_keys, stored_keys.columns)
        .groupBy(requested_keys.columns)
        .agg(
            *(F.max(name).alias(name) for name in ("from_zoom", "from_col", "from_row"))
        )
        .filter("from_zoom < zoom")
    )

    def upsample(tile: Tile, zoom_diff: int, col: int, row: int) -> Tile:
        xs = (col % (1 << zoom_diff) * tile.cols + np.arange(tile.cols)) >> zoom_diff
        ys = (row % (1 << zoom_diff) * tile.rows + np.arange(tile.rows)) >> zoom_diff
        region = tile.read(int(xs[0]), int(ys[0]), int(xs[-1]) + 1, int(ys[-1]) + 1)
        return Tile.of(
            region.take(xs - xs[0], axis=2).take(ys - ys[0], axis=1), tile.cell_type
        )

    ancestors = tiles.select(*TILE_KEY, "tile").toDF(*stored_keys.columns, "tile")
    zoom_diff = F.col("zoom") - F.col("from_zoom")
    upsampled = tile_udf(
        upsample, PACKED_TILE_SCHEMA, "tile", zoom_diff, "tile_col", "tile_row"
    )
    return join_tiles(materialize(nearest), ancestors, stored_keys.columns).select(
        *requested_keys.columns, "from_zoom", upsampled.alias("tile")
    )


def _range_filter_sql(key_ranges: np.ndarray) -> str:
    """Build a SQL filter covering ``key_ranges`` with a few ranges, split at the widest gaps."""
    if not len(key_ranges):
        return "false"
    starts, ends = np.sort(key_ranges, axis=0).T
    gaps = starts[1:] - ends[:-1]
    splits = np.sort(np.argsort(-gaps)[: _MAX_PUSHDOWN_RANGES - 1])
    splits = splits[gaps[splits] > 1]
    merged_ranges = zip(starts[[0, *splits + 1]], ends[[*splits, -1]])
    return " OR ".join(
        f"zkey BETWEEN {start} AND {end}" for start, end in merged_ranges
    )

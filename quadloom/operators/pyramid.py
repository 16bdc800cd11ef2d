"""Build zoom pyramids, computing several levels per shuffle.

A 2x2 block never crosses the border of a tile with an even side length. A 256x256 tile can
therefore be downsampled eight times independently, and each result is an exact fragment of one
ancestor tile. One shuffle merges those eight levels, so zooms 15 to 0 take two shuffles instead
of fifteen. The levels produced by one shuffle are called a tier.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.batches import Row, parse_schema
from quadloom.functions.grid import check_zoom_range
from quadloom.operators.joins import broadcast_if_small
from quadloom.operators.merge import mosaic
from quadloom.operators.tiles import pack_tiles
from quadloom.operators.tiling import validate_resample_method
from quadloom.raster.fragment import Fragment
from quadloom.raster.tile import Tile
from quadloom.schema import MAX_ZOOM, TILE_KEY, TILE_KEY_SCHEMA
from quadloom.session import materialize

# One resampling method for all layers, or one per layer.
ResampleMethods = str | Mapping[str, str]

# The number of times a tile's side length can be halved, and the tier of its parent tile.
_TIER_DEPTH = "greatest(bit_count((tile.cols & -tile.cols) - 1), 1)"
_PARENT_TIER = f"(zoom - 1) div {_TIER_DEPTH}"


def build_pyramid(
    tiles: DataFrame, min_zoom: int = 0, method: ResampleMethods = "bilinear"
) -> DataFrame:
    """Build all ancestors of the input tiles down to ``min_zoom``, including empty ones.

    With ``bilinear``, each cell is the mean of the non-missing values in its 2x2 source block,
    rounded at every level for integer types. With ``nearest``, which suits categorical data, it
    is the block's south-east cell. Input tiles may have different zooms as long as none is an
    ancestor of another. The input is scanned more than once, so it should be stored or materialised.
    """
    check_zoom_range(min_zoom, MAX_ZOOM)
    tiles = tiles.select(*TILE_KEY, "tile").filter(f"zoom > {min_zoom}")
    zooms_by_tier = dict(
        tiles.groupBy(F.expr(_PARENT_TIER)).agg(F.collect_set("zoom")).collect()
    )
    pyramid = tier_tiles = pack_tiles(tiles).filter("false")
    for tier in range(max(zooms_by_tier, default=-1), -1, -1):
        input_tiles = pack_tiles(
            tiles.filter(F.col("zoom").isin(zooms_by_tier.get(tier, [])))
        )
        children = input_tiles.union(tier_tiles).filter(
            f"zoom > {min_zoom} AND {_PARENT_TIER} = {tier}"
        )
        tier_tiles = materialize(build_pyramid_tier(children, min_zoom, method))
        pyramid = pyramid.union(tier_tiles)
    return pyramid


def build_pyramid_tier(
    tiles: DataFrame, min_zoom: int = 0, method: ResampleMethods = "bilinear"
) -> DataFrame:
    """Build the tiles' ancestors within their parents' tier, as one step of ``build_pyramid``."""
    default_method, layer_methods = (
        (method, {}) if isinstance(method, str) else ("bilinear", dict(method))
    )
    for name in {default_method, *layer_methods.values()}:
        validate_resample_method(name)

    def generate_ancestor_fragments(row: Row):
        tile = row["tile"]
        zoom = row["zoom"]
        size = row["tile"].cols
        if size % 2 or tile.rows != size:
            raise ValueError(
                f"layer {row['layer']!r} needs square tiles with an even side"
            )
        use_nearest = layer_methods.get(row["layer"], default_method) == "nearest"
        downsample = _downsample_nearest if use_nearest else _downsample_mean
        x = row["tile_col"] * size + tile.x
        y = row["tile_row"] * size + tile.y
        for target_zoom in range(
            zoom - 1, max(min_zoom, get_tier_min_zoom(zoom, size)) - 1, -1
        ):
            cells = tile.cells
            if cells.size:
                west, north, east, south = tile.box
                cells = downsample(
                    tile.read(west & ~1, north & ~1, east + east % 2, south + south % 2)
                )
            x, y = x // 2, y // 2
            tile = Tile(size, size, tile.cell_type, cells, x % size, y % size).rounded()
            yield (row["layer"], target_zoom, x // size, y // size), Fragment(tile)

    children = tiles.select(*TILE_KEY, "tile")
    return mosaic(
        children, generate_ancestor_fragments, parse_schema(TILE_KEY_SCHEMA)
    ).select(*TILE_KEY, "tile")


def get_tier_min_zoom(zoom: int, tile_size: int) -> int:
    """Return the lowest zoom that ``build_pyramid_tier`` produces from tiles at ``zoom``."""
    depth = (tile_size & -tile_size).bit_length() - 1
    return (zoom - 1) // depth * depth


def finest_levels(tiles: DataFrame) -> DataFrame:
    """Return the tiles at each layer's highest zoom. ``tiles`` is scanned twice."""
    max_zooms = broadcast_if_small(
        tiles.groupBy("layer").agg(F.max("zoom").alias("zoom"))
    )
    return tiles.join(max_zooms, ["layer", "zoom"], "left_semi")


def get_ancestor_keys(keys: DataFrame, min_zoom: int = 0) -> DataFrame:
    """Return the distinct ancestors of ``keys``, down to ``min_zoom``."""
    zoom_offsets = keys.filter(f"zoom > {min_zoom}").selectExpr(
        *TILE_KEY, f"explode(sequence(1, zoom - {min_zoom})) AS up"
    )
    ancestors = zoom_offsets.selectExpr(
        "layer", "zoom - up", "tile_col >> up", "tile_row >> up"
    )
    return ancestors.toDF(*TILE_KEY).distinct()


def get_child_keys(keys: DataFrame) -> DataFrame:
    """Return the four child keys of each input key."""
    quadrants = keys.selectExpr(*TILE_KEY, "explode(sequence(0, 3)) AS corner")
    return quadrants.selectExpr(
        "layer",
        "zoom + 1",
        "2 * tile_col + (corner & 1)",
        "2 * tile_row + (corner >> 1)",
    ).toDF(*TILE_KEY)


def _downsample_nearest(cells: np.ndarray) -> np.ndarray:
    return cells[:, 1::2, 1::2].copy()


def _downsample_mean(cells: np.ndarray) -> np.ndarray:
    missing = np.isnan(cells)
    if not missing.any():
        return _sum_2x2_blocks(cells) / 4
    with np.errstate(invalid="ignore"):
        return _sum_2x2_blocks(np.where(missing, 0, cells)) / (
            4 - _sum_2x2_blocks(missing.view(np.uint8))
        )


def _sum_2x2_blocks(cells: np.ndarray) -> np.ndarray:
    row_pairs = cells[:, ::2] + cells[:, 1::2]
    return row_pairs[:, :, ::2] + row_pairs[:, :, 1::2]

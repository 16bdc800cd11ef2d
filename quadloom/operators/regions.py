"""Connected components in stored levels: islands of tiles and regions of equal-valued cells."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.batches import tile_udf
from quadloom.operators.components import connected_components
from quadloom.operators.lookup import distinct_tile_keys
from quadloom.operators.tiles import select_first_bands, drop_empty_tiles
from quadloom.raster.labels import label_regions
from quadloom.raster.tile import Tile
from quadloom.schema import INTEGER_TYPES, LEVEL_KEY, TILE_KEY
from quadloom.session import materialize

_BLOCK_SIZE_TILES = 16
_LOCAL_COMPONENTS_SCHEMA = (
    "struct<first:array<bigint>,value:array<int>,cells:array<bigint>,"
    "rim_start:array<int>,rim_size:array<int>,rim:array<int>>"
)


def find_coverage_islands(tiles: DataFrame) -> DataFrame:
    """Return one row per 4-connected group of non-empty tiles.

    Each island is identified by ``first_col`` and ``first_row``, its first tile in row-major
    order. The row also holds its tile count (``tiles``) and key bounds.
    """
    keys = distinct_tile_keys(drop_empty_tiles(tiles))
    local_components = keys.selectExpr("*", "0 AS value", "sequence(0, 3) AS rim")
    islands = _label_connected_components(local_components).groupBy(*LEVEL_KEY, "shape")
    return islands.agg(
        F.expr("min(struct(tile_row, tile_col)).tile_col AS first_col"),
        F.min("tile_row").alias("first_row"),
        F.count("*").alias("tiles"),
        F.min("tile_col").alias("col_min"),
        F.max("tile_col").alias("col_max"),
        F.min("tile_row").alias("row_min"),
        F.max("tile_row").alias("row_max"),
    ).drop("shape")


def find_class_regions(tiles: DataFrame) -> DataFrame:
    """Return one row per 4-connected region of equal band-0 cells in integer layers.

    Each region is identified by ``first_x`` and ``first_y``, the global position of its first cell
    in row-major order. The row also holds its ``value`` and its counts of ``cells`` and ``tiles``.
    Each tile is labelled independently, and only its border cells are shuffled.
    """

    def label_tile(tile: Tile) -> dict:
        band = tile.dense()[0]
        labels, first_indices = label_regions(band)
        border_labels = np.stack(
            [labels[:, 0], labels[:, -1], labels[0], labels[-1]], axis=1
        ).ravel()
        border_indices = np.flatnonzero(border_labels >= 0)
        border_counts = np.bincount(
            border_labels[border_indices], minlength=len(first_indices)
        )
        return {
            "first": first_indices,
            "value": band.ravel()[first_indices].astype(np.int32),
            "cells": np.bincount(labels.ravel() + 1)[1:],
            "rim_start": (border_counts.cumsum() - border_counts + 1).astype(np.int32),
            "rim_size": border_counts.astype(np.int32),
            "rim": border_indices[
                np.argsort(border_labels[border_indices], kind="stable")
            ].astype(np.int32),
        }

    class_tiles = select_first_bands(
        tiles.filter(F.col("tile.cell_type").isin(*INTEGER_TYPES))
    )
    components_col = tile_udf(label_tile, _LOCAL_COMPONENTS_SCHEMA, "tile").alias(
        "pieces"
    )
    local_components = (
        class_tiles.select(*TILE_KEY, "tile.cols", components_col)
        .dropDuplicates(TILE_KEY)
        .select(*TILE_KEY, "cols", "pieces.*")
        .selectExpr(
            *TILE_KEY,
            "cols",
            "rim",
            "inline(arrays_zip(first, value, cells, rim_start, rim_size))",
        )
        .selectExpr(
            *TILE_KEY,
            "bigint(tile_col) * cols + first % cols AS x",
            "bigint(tile_row) * cols + first div cols AS y",
            "value",
            "cells",
            "slice(rim, rim_start, rim_size) AS rim",
        )
    )
    regions = _label_connected_components(local_components).groupBy(
        *LEVEL_KEY, "value", "shape"
    )
    return regions.agg(
        F.expr("min(struct(y, x)).x AS first_x"),
        F.min("y").alias("first_y"),
        F.sum("cells").alias("cells"),
        F.count_distinct("tile_col", "tile_row").alias("tiles"),
    ).select(*LEVEL_KEY, "first_x", "first_y", "value", "cells", "tiles")


def _label_connected_components(local_components: DataFrame) -> DataFrame:
    """Add a ``shape`` ID shared by components with equal ``value`` that touch across tile borders.

    ``rim`` lists where a component touches its tile's border, encoded as 4 * position + side, with
    sides ordered west, east, north, south. At most two components share a border position.
    """
    # Materialise the nondeterministic IDs so that a task retry cannot change them later.
    local_components = materialize(
        local_components.withColumn("node", F.monotonically_increasing_id())
    )
    border_cells = local_components.selectExpr("*", "explode(rim) AS slot").selectExpr(
        *LEVEL_KEY,
        "value",
        "slot >> 1 AS place",
        "tile_col + int(slot % 4 = 1) AS seam_col",
        "tile_row + int(slot % 4 = 3) AS seam_row",
        "node",
    )
    border_groups = border_cells.groupBy(border_cells.columns[:-1])
    pairs = border_groups.agg(
        F.min("node").alias("src"), F.max("node").alias("dst")
    ).filter("src < dst")
    block_key_sql = f"layer, zoom, seam_col div {_BLOCK_SIZE_TILES}, seam_row div {_BLOCK_SIZE_TILES}"
    edges = pairs.selectExpr(f"xxhash64({block_key_sql}) AS district", "src", "dst")
    labelled = local_components.drop("rim").join(
        connected_components(edges), "node", "left"
    )
    return labelled.selectExpr(
        "* EXCEPT (node, label)", "coalesce(label, node) AS shape"
    )

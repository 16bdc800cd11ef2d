"""Sample imagery at points given as rows of ``point_id``, ``layer``, ``lon`` and ``lat``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.batches import tile_udf
from quadloom.functions.crs import is_standard_crs, project_point
from quadloom.operators.joins import (
    join_tiles,
    broadcast_if_small,
    points_in_boxes,
    salted_join,
)
from quadloom.operators.metadata import chunk_footprints
from quadloom.operators.tiles import band_count
from quadloom.raster.tile import Tile
from quadloom.schema import CHUNK_KEY, EDGE_TOLERANCE, LON_LAT
from quadloom.session import materialize


def is_located() -> Column:
    """Return whether a point's coordinates are non-null and within web map bounds."""
    return F.expr("(abs(lon) <= 180 AND abs(lat) <= 85) IS TRUE")


def sample_chunks_at_points(
    chunks: DataFrame, points: DataFrame, bands_needed: int = 1
) -> DataFrame:
    """Return the ``source_id``, image ``x`` and ``y``, and band ``values`` at each valid point.

    Each point is projected into every standard CRS that its layer uses. Among the sources whose
    cell has values in the first ``bands_needed`` bands, the one with the smallest ``source_id``
    is used. Points without such a source are omitted.
    """
    chunks = chunks.filter(
        is_standard_crs("crs") & (band_count(chunks) >= bands_needed)
    )
    matches = materialize(
        _join_points_to_cells(materialize(chunk_footprints(chunks)), points)
    )

    def read_cells(tile: Tile, cell_indexes: np.ndarray) -> list[tuple]:
        values = tile.dense().reshape(tile.band_count, -1)[:, cell_indexes].T
        return list(
            zip(
                cell_indexes.tolist(), np.where(np.isnan(values), None, values).tolist()
            )
        )

    # Deduplicate cells so that each chunk's list stays bounded regardless of its point count.
    requests = matches.groupBy(CHUNK_KEY).agg(
        F.sort_array(F.collect_set("cell")).alias("cells")
    )
    samples = tile_udf(
        read_cells, "array<struct<cell:bigint,values:array<double>>>", "tile", "cells"
    )
    cell_values = (
        join_tiles(requests, chunks.select(*CHUNK_KEY, "tile"), CHUNK_KEY)
        .select(*CHUNK_KEY, F.inline(samples))
        .filter(
            " AND ".join(f"values[{band}] IS NOT NULL" for band in range(bands_needed))
        )
    )
    first_source = F.expr("min(struct(source_id, x, y, values)) AS first")
    point_values = salted_join(matches, cell_values, [*CHUNK_KEY, "cell"])
    return (
        point_values.groupBy("point_id").agg(first_source).select("point_id", "first.*")
    )


def _join_points_to_cells(footprints: DataFrame, points: DataFrame) -> DataFrame:
    """Join each point to the chunks containing it, with the ``cell`` index and image position."""
    layer_crs = broadcast_if_small(footprints.select("layer", "crs").distinct())
    valid_points = (
        points.filter(is_located()).select("point_id", "layer", "lon", "lat").distinct()
    )
    coords = project_point(F.col("lon"), F.col("lat"), F.lit(LON_LAT), F.col("crs"))
    projected = materialize(
        valid_points.join(layer_crs, "layer").select("*", F.inline(F.array(coords)))
    )
    cell_width = "(extent.xmax - extent.xmin) / n_cols"
    cell_height = "(extent.ymax - extent.ymin) / n_rows"
    box = [
        f"(extent.xmin - {cell_width})",
        "extent.xmax",
        "extent.ymin",
        f"(extent.ymax + {cell_height})",
    ]
    return (
        points_in_boxes(
            projected, footprints, ["layer", "crs"], "x", "y", box, "points"
        )
        .selectExpr(
            "*",
            f"floor(try_divide(x - extent.xmin, {cell_width}) + {EDGE_TOLERANCE}) AS col",
            f"floor(try_divide(extent.ymax - y, {cell_height}) + {EDGE_TOLERANCE}) AS row",
        )
        .filter("col >= 0 AND col < n_cols AND row >= 0 AND row < n_rows")
        .selectExpr(
            "point_id",
            *CHUNK_KEY,
            "row * n_cols + col AS cell",
            "int(x_off + col) AS x",
            "int(y_off + row) AS y",
        )
    )

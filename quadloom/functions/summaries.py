"""Per-tile checksums and summary statistics, so reports avoid transferring raw cell data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadloom.batches import tile_udf
from quadloom.raster.tile import Tile

CHECKSUMS_SCHEMA = "struct<band:int,n:bigint,total:double,weighted:double>"
MOMENTS_SCHEMA = (
    "struct<band:int,n:bigint,n_missing:bigint,min_value:double,max_value:double,"
    "mean:double,scatter:double>"
)


def band_checksums(tile: Column | str) -> Column:
    """Compute each band's value count ``n``, ``total`` and position-``weighted`` sum.

    Positions are 1-based in row-major order from the north-west, so the weighted sum changes when
    a tile is flipped or shifted. All three are 0 for a band without values.
    """

    def compute_checksums(tile: Tile) -> list[tuple]:
        valid = ~np.isnan(tile.cells)
        values = tile.cells if valid.all() else np.where(valid, tile.cells, 0)
        col_sums = values.sum(axis=1)
        row_sums = values.sum(axis=2)
        west, north, east, south = tile.box
        weighted = (col_sums * np.arange(west + 1, east + 1)).sum(axis=1)
        weighted += (row_sums * (np.arange(north, south) * tile.cols)).sum(axis=1)
        counts = map(np.count_nonzero, valid)
        totals = row_sums.sum(axis=1).tolist()
        return list(zip(range(tile.band_count), counts, totals, weighted.tolist()))

    return tile_udf(compute_checksums, f"array<{CHECKSUMS_SCHEMA}>", tile)


def band_moments(tile: Column | str) -> Column:
    """Compute per-band counts, min, max, ``mean`` and ``scatter`` (sum of squared deviations)."""
    return tile_udf(moments_of, f"array<{MOMENTS_SCHEMA}>", tile)


def moments_of(tile: Tile) -> list[tuple]:
    """Compute ``band_moments`` for a single in-memory tile, for use inside a task."""
    moments = []
    for band, cells in enumerate(tile.cells):
        values = cells[~np.isnan(cells)]
        stats = (None,) * 4
        if values.size:
            mean = values.mean()
            stats = values.min(), values.max(), mean, np.square(values - mean).sum()
        moments.append((band, values.size, tile.cols * tile.rows - values.size, *stats))
    return moments


def pooled_statistics() -> list[Column]:
    """Return aggregates that pool moments into ``n``, min, max, ``mean`` and population ``stddev``.

    The between-group sum of squares is derived from two covariances. This takes a single pass and
    is numerically stable for large values with low variance, unlike a naive sum of squares.
    """
    mean = "try_divide(sum(n * mean), sum(n))"
    between_scatter = (
        f"count(mean) * (covar_pop(n * mean, mean) - {mean} * covar_pop(n, mean))"
    )
    stddev = f"sqrt(try_divide(sum(scatter) + greatest({between_scatter}, 0), sum(n)))"
    is_constant = "min(min_value) = max(max_value)"
    return [
        F.expr("coalesce(sum(n), 0) AS n"),
        F.expr("min(min_value) AS min_value"),
        F.expr("max(max_value) AS max_value"),
        F.expr(f"if({is_constant}, min(min_value), {mean}) AS mean"),
        F.expr(f"if({is_constant}, 0, {stddev}) AS stddev"),
    ]

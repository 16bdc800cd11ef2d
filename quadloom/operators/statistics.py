"""Cell value distributions. Each task pre-aggregates its tiles, and Spark merges the results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadloom.batches import (
    Row,
    build_schema,
    parse_schema,
    map_groups,
    map_partitions,
    tile_udf,
)
from quadloom.functions.summaries import band_moments, pooled_statistics
from quadloom.operators.joins import broadcast_if_small
from quadloom.operators.tiles import deduplicate_tiles, select_first_bands
from quadloom.raster.tile import Tile
from quadloom.schema import CHUNK_KEY, LEVEL_KEY, TILE_KEY
from quadloom.session import materialize, task_count

_BUCKETS_SCHEMA = (
    "bucket array<bigint>, cells array<bigint>, low array<double>, high array<double>"
)
_MAX_BATCH_CELLS = 1 << 22

# Bits resolved per pass of ``compute_level_quantiles``. The first pass covers the sign, exponent
# and eight mantissa bits, enough for 8-bit imagery; a second resolves 16-bit and float32 data.
_FIRST_PASS_BITS, _LATER_PASS_BITS = 20, 15


def compute_band_statistics(chunks: DataFrame) -> DataFrame:
    """Compute ``pooled_statistics`` and ``n_missing`` per source and band."""
    chunk_moments = chunks.select(*CHUNK_KEY, F.inline(band_moments("tile")))
    band_groups = chunk_moments.dropDuplicates([*CHUNK_KEY, "band"]).groupBy(
        "source_id", "band"
    )
    return band_groups.agg(*pooled_statistics(), F.sum("n_missing").alias("n_missing"))


def compute_histogram(tiles: DataFrame, bins: int = 256) -> DataFrame:
    """Compute an equal-width histogram over each level and band's range, omitting empty bins.

    Each bin has its count of ``cells``, their min and max, and their ``share`` of the band's values.
    """
    band_key = [*LEVEL_KEY, "band"]
    band_ranges = (
        tiles.select(*LEVEL_KEY, F.inline(band_moments("tile")))
        .groupBy(band_key)
        .agg(
            F.expr(
                "struct(band, min(min_value) AS low, max(max_value) AS high) AS range"
            )
        )
    )
    level_ranges = band_ranges.groupBy(LEVEL_KEY).agg(
        F.sort_array(F.collect_list("range")).alias("ranges")
    )

    def count_bins(tile: Tile, lows: np.ndarray, highs: np.ndarray) -> list[Row]:
        histograms = []
        for cells, low, high in zip(tile.cells, lows, highs):
            values = np.sort(cells[~np.isnan(cells)])
            bin_indices = np.floor(bins * (values - low) / (high - low or 1))
            histograms.append(
                _summarize_buckets(values, np.minimum(bins - 1, bin_indices))
            )
        return histograms

    return_type = f"array<struct<{_BUCKETS_SCHEMA}>>"
    bin_counts = tile_udf(count_bins, return_type, "tile", "ranges.low", "ranges.high")
    tile_histograms = (
        tiles.join(broadcast_if_small(level_ranges), LEVEL_KEY)
        .select(*TILE_KEY, bin_counts.alias("bands"))
        .dropDuplicates(TILE_KEY)
        .selectExpr(*LEVEL_KEY, "posexplode(bands) AS (band, counts)")
        .select(*band_key, "counts.*")
    )
    share = F.col("cells") / F.sum("cells").over(Window.partitionBy(band_key))
    merged = _merge_buckets(tile_histograms, band_key).withColumn("share", share)
    return merged.selectExpr(
        *band_key,
        "int(bucket) AS bin",
        "cells",
        "low AS min_value",
        "high AS max_value",
        "share",
    )


def compute_level_quantiles(tiles: DataFrame, stops: int) -> DataFrame:
    """Compute the exact band-0 quantiles 1/``stops`` to 1 per non-empty level, as ``breaks``.

    Break k is the smallest value with at least k/``stops`` of the values at or below it. No global
    sort is needed. Each pass counts values in a bounded number of buckets, and the next refines
    only the buckets that contain a break and more than one distinct value. ``tiles`` must have
    unique keys and is scanned once per pass, at most four times.
    """
    interval_key = [*LEVEL_KEY, "start", "below", "total"]
    full_range_sql = "double('-inf') AS start, double('inf') AS end, 0L AS below, bigint(NULL) AS total"
    search_tiles = tiles.selectExpr(
        *LEVEL_KEY, "tile", f"array(struct({full_range_sql})) AS intervals"
    )
    schema = build_schema(
        tiles, LEVEL_KEY, f"start double, below bigint, total bigint, {_BUCKETS_SCHEMA}"
    )
    window_sql = "PARTITION BY layer, zoom, start"
    resolved = []
    while True:
        buckets = _merge_buckets(
            map_partitions(search_tiles, _count_intervals, schema), interval_key
        )
        ranked = buckets.selectExpr(
            *LEVEL_KEY,
            "low",
            "high",
            "cells",
            f"below + sum(cells) OVER ({window_sql} ORDER BY bucket) - cells AS below",
            f"coalesce(total, sum(cells) OVER ({window_sql})) AS total",
        ).selectExpr(
            "*",
            f"{stops} * below div total + 1 AS first_stop",
            f"{stops} * (below + cells) div total AS last_stop",
        )
        break_buckets = materialize(ranked.filter("first_stop <= last_stop"))
        resolved.append(break_buckets.filter("low = high"))
        unresolved = break_buckets.filter("low < high")
        if unresolved.isEmpty():
            break
        intervals_col = F.expr(
            "collect_list(struct(low AS start, high AS end, below, total))"
        )
        intervals = unresolved.groupBy(LEVEL_KEY).agg(intervals_col.alias("intervals"))
        search_tiles = tiles.select(*LEVEL_KEY, "tile").join(
            broadcast_if_small(intervals), LEVEL_KEY
        )
    breaks_sql = "sort_array(flatten(collect_list(array_repeat(low, int(last_stop - first_stop + 1)))))"
    return (
        reduce(DataFrame.union, resolved)
        .groupBy(LEVEL_KEY)
        .agg(F.expr(breaks_sql).alias("breaks"))
    )


def approximate_quantiles(
    chunks: DataFrame, stops: int, error: float = 0.002
) -> DataFrame:
    """Estimate the stop/``stops`` quantile of band 0 per layer and ``stop``, as ``break_value``.

    Runs in one pass with a rank error of at most ``error`` times the value count ``n``; the last
    stop is the exact maximum. Values are compressed into fixed-size weighted summaries in four
    stages: per batch, per task, per group of tasks and per layer. Each stage contributes at most
    a quarter of the error.
    """
    summary_size = math.ceil(4 / error / stops) * stops

    def merge_summaries(key: Row, summaries: Iterator[Row]) -> Iterator[Row]:
        parts = [(summary["values"], summary["weights"]) for summary in summaries]
        values, weights = map(np.concatenate, zip(*parts))
        order = values.argsort()
        yield key | _build_quantile_summary(
            values[order], weights[order].cumsum(), summary_size
        )

    def summarize_partition(rows: Iterator[Row]) -> Iterator[Row]:
        batches = batch_values_by_key(rows, ["layer"], _get_valid_band_values)
        for layer, group in groupby(batches, lambda batch: batch[0]["layer"]):
            summaries = (
                _build_quantile_summary(
                    np.sort(batch), np.arange(1, len(batch) + 1), summary_size
                )
                for _, batch in group
            )
            yield from merge_summaries({"layer": layer}, summaries)

    key_cols = ["layer", *CHUNK_KEY]
    distinct_chunks = deduplicate_tiles(
        select_first_bands(chunks.select(*key_cols, "tile")), key_cols
    )
    schema = parse_schema("layer string, values array<double>, weights array<bigint>")
    num_salts = math.isqrt(task_count(chunks.sparkSession))
    task_summaries = map_partitions(
        distinct_chunks.sortWithinPartitions("layer"), summarize_partition, schema
    )
    salted = task_summaries.withColumn(
        "salt", F.expr(f"pmod(xxhash64(values, weights), {num_salts})")
    )
    group_summaries = map_groups(salted, ["layer", "salt"], merge_summaries, schema)
    return (
        map_groups(group_summaries, ["layer"], merge_summaries, schema)
        .selectExpr("*", "aggregate(weights, 0L, (n, weight) -> n + weight) AS n")
        .selectExpr("*", f"explode(sequence(1, {stops})) AS stop")
        .selectExpr(
            "layer",
            "stop",
            "n",
            f"values[stop * {summary_size // stops} - 1] AS break_value",
        )
    )


def batch_values_by_key(
    rows: Iterator[Row],
    keys: Sequence[str],
    extract_values: Callable[[Tile], np.ndarray],
) -> Iterator[tuple[Row, np.ndarray]]:
    """Batch the values of a task's consecutive tiles with equal keys, a few million at a time."""
    for _, group in groupby(rows, lambda row: [row[name] for name in keys]):
        parts, size = [], 0
        for row in group:
            parts.append(extract_values(row["tile"]))
            size += parts[-1].size
            if size >= _MAX_BATCH_CELLS:
                yield row, np.concatenate(parts)
                parts, size = [], 0
        if size:
            yield row, np.concatenate(parts)


def _get_valid_band_values(tile: Tile) -> np.ndarray:
    # Adding zero normalises -0.0 to 0.0, as their bit patterns differ.
    return tile.cells[0][~np.isnan(tile.cells[0])] + 0.0


def _build_quantile_summary(values: np.ndarray, ranks: np.ndarray, size: int) -> Row:
    """Sample sorted values at ``size`` evenly spaced ranks, weighting each by its rank increment."""
    step, remainder = divmod(int(ranks[-1]), size)
    indices = np.arange(size + 1)
    target_ranks = indices * step - (indices * -remainder) // size
    return {
        "values": values[ranks.searchsorted(target_ranks[1:])],
        "weights": np.diff(target_ranks),
    }


def _count_intervals(rows: Iterator[Row]) -> Iterator[Row]:
    for row, values in batch_values_by_key(rows, LEVEL_KEY, _get_valid_band_values):
        values.sort()
        for interval in row["intervals"]:
            start, end = interval["start"], interval["end"]
            in_range = values[
                values.searchsorted(start) : values.searchsorted(end, "right")
            ]
            start_bits, end_bits = _to_sortable_bits(np.array([start, end])).tolist()
            num_bits = (
                _FIRST_PASS_BITS if interval["total"] is None else _LATER_PASS_BITS
            )
            shift = max(0, (end_bits - start_bits).bit_length() - num_bits)
            yield row | interval | _summarize_buckets(
                in_range, (_to_sortable_bits(in_range) - start_bits) >> shift
            )


def _to_sortable_bits(values: np.ndarray) -> np.ndarray:
    """Encode doubles as unsigned integers, preserving sort order."""
    bits = values.view(np.uint64)
    return np.where(values < 0, ~bits, bits | np.uint64(1 << 63))


def _summarize_buckets(values: np.ndarray, buckets: np.ndarray) -> Row:
    """Return the count, min and max of the sorted ``values`` per bucket."""
    change_indices = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
    edges = np.r_[0, change_indices, len(values)] if len(values) else np.zeros(1, int)
    return {
        "bucket": buckets[edges[:-1]].astype(np.int64),
        "cells": np.diff(edges),
        "low": values[edges[:-1]],
        "high": values[edges[1:] - 1],
    }


def _merge_buckets(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    buckets = summaries.selectExpr(
        *keys, "inline(arrays_zip(bucket, cells, low, high))"
    )
    return buckets.groupBy(*keys, "bucket").agg(
        F.sum("cells").alias("cells"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )

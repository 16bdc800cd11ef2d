"""Skew-resistant joins and grid-indexed spatial joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from quadloom.operators.tiles import pack_tiles
from quadloom.session import materialize, repartition_by_keys, task_count

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20
ROWS_PER_COPY = 256

_SPLITS_PER_TASK = 8
_GRID_SHIFTS = (*range(10), 12, 16, 31)
_SQUARES_PER_WORD = 4
_PROBE_SHIFTS = (0, 6, 12, 18)
_BUCKET_COLUMNS = ("scale", "bucket_x", "bucket_y")


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the broadcast limits.

    ``df`` must not contain raster data. Row sizes are estimated on the executors. Rows too small
    to add up to the byte limit are collected along with their sizes; larger rows are fetched only
    after the total size is known to fit.
    """
    size_sql = _estimate_bytes_sql("row", df.schema)
    small_row_sql = (
        f"if({size_sql} <= {BROADCAST_BYTES // (BROADCAST_ROWS + 1)}, row, NULL) AS row"
    )
    structs = df.select(F.struct("*").cast(df.schema.toNullable()).alias("row"))
    sizes, rows = (
        structs.selectExpr(f"{size_sql} AS size", small_row_sql)
        .limit(BROADCAST_ROWS + 1)
        .toArrow()
    )
    if len(rows) > BROADCAST_ROWS or sizes.to_numpy().sum() > BROADCAST_BYTES:
        return None
    return df.toArrow() if rows.null_count else pa.table(rows.flatten(), df.columns)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Return ``df`` with a broadcast hint if it fits the broadcast limits, otherwise unchanged.

    A broadcast join avoids shuffling the other side's raster data and hot keys. Above the limits
    the join falls back to a shuffle, and adaptive query execution handles skew.
    """
    table = collect_if_small(df)
    return df if table is None else broadcast_collected(df, table)


def broadcast_collected(df: DataFrame, table: pa.Table) -> DataFrame:
    """Build a broadcast DataFrame from the result of ``collect_if_small(df)``."""
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema.toNullable()))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a non-raster lookup table, by broadcast if small, else salted."""
    table = collect_if_small(lookup)
    if table is None:
        return salted_join(rows, lookup, keys, how, counts)
    return rows.join(broadcast_collected(lookup, table), list(keys), how)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys to balance ``rows`` across tasks.

    Matching rows of ``other`` are replicated once per salt value. ``rows`` is scanned twice,
    unless ``counts`` provides its row ``count`` for every frequent key.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys = broadcast_collected(
        counts.selectExpr(*keys, "0L AS copies"), find_hot_keys(counts, keys)
    )
    replicated = _replicate_for_salts(other.join(hot_keys, list(keys), "left")).hint(
        "merge"
    )
    return (
        _salt(rows, hot_keys, keys).join(replicated, [*keys, "salt"], how).drop("salt")
    )


def join_tiles(
    requests: DataFrame, tiles: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join lightweight ``requests`` rows to their tiles, salting hot keys as in ``salted_join``.

    The last two ``keys`` must be the grid column and row. Only requested or nearby tiles are
    packed, deduplicated and shuffled, in a single shuffle. ``requests`` is scanned several times,
    so it should be materialized.
    """
    payload = [F.first(name).alias(name) for name in tiles.columns if name not in keys]
    counts = requests.groupBy(*keys).count()
    max_copies = _SPLITS_PER_TASK * task_count(requests.sparkSession)
    copies = counts.selectExpr(
        *keys, f"least(ceil(count / {ROWS_PER_COPY}), {max_copies}) AS copies"
    )
    table = collect_if_small(copies)
    if table is None:
        counts = materialize(counts)
        copies = broadcast_collected(copies, find_hot_keys(counts, keys))
        tiles = split_by_key_proximity(tiles, counts, keys)[0].join(
            copies, list(keys), "left"
        )
    else:
        copies = broadcast_collected(copies, table)
        bounds = (
            [agg_fn(table[name]).as_py() for name in keys]
            for agg_fn in (pc.min, pc.max)
        )
        tiles = tiles.filter(_key_range_predicate(keys, *bounds)).join(
            copies, list(keys)
        )
    # Group in join key order so that deduplication reuses the join's shuffle.
    replicated = (
        _replicate_for_salts(pack_tiles(tiles))
        .groupBy(*keys, "salt")
        .agg(*payload)
        .hint("merge")
    )
    return (
        _salt(requests, copies, keys)
        .join(replicated, [*keys, "salt"], how)
        .drop("salt")
    )


def split_by_key_proximity(
    rows: DataFrame, target_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible ``target_keys`` matches and the rest.

    The last two ``keys`` must be the grid column and row. Target keys are coarsened to larger
    grid squares until they fit a Bloom filter of one word per broadcast row, so any number of
    keys is supported. Their bounds are also pushed down to the scan. ``target_keys`` is scanned
    twice.
    """
    *group_keys, col, row = keys

    def grid_hash_sql(shift: int) -> str:
        return f"xxhash64({', '.join(group_keys)}, bigint({col}) >> {shift}, bigint({row}) >> {shift})"

    square_counts, lower_bounds, upper_bounds = target_keys.agg(
        F.array(
            *(
                F.expr(f"approx_count_distinct({grid_hash_sql(shift)})")
                for shift in _GRID_SHIFTS
            )
        ),
        F.struct(*map(F.min, keys)),
        F.struct(*map(F.max, keys)),
    ).first()
    capacity = max(_SQUARES_PER_WORD * BROADCAST_ROWS, square_counts[-1])
    shift, count = next(
        choice for choice in zip(_GRID_SHIFTS, square_counts) if choice[1] <= capacity
    )
    word_index = F.expr(
        f"({grid_hash_sql(shift)} >>> 24) % {max(1, min(count, BROADCAST_ROWS))}"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({grid_hash_sql(shift)} >> {bit} & 63))"
            for bit in _PROBE_SHIFTS
        )
    )
    bloom_filter = target_keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    probed = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    may_match = _key_range_predicate(keys, lower_bounds, upper_bounds) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    predicates = may_match, ~F.coalesce(may_match, F.lit(False))
    return tuple(
        probed.filter(predicate).drop(*bloom_filter.columns) for predicate in predicates
    )


def points_in_boxes(
    points: DataFrame,
    boxes: DataFrame,
    on: Sequence[str],
    x: str,
    y: str,
    box: Sequence[str],
    crowded: Literal["points", "boxes"] = "boxes",
) -> DataFrame:
    """Join points to the boxes that contain them (edges included) and match on the ``on`` keys.

    ``box`` names the xmin, xmax, ymin and ymax columns. Each box is indexed by the few buckets it
    intersects in a grid matching its size, and each point probes one bucket per grid in use, so
    the number of index rows per box is bounded regardless of its size. ``crowded`` names the side
    that may be skewed towards one bucket; that side is either left unshuffled or salted. Both
    inputs are scanned several times.
    """
    scaled_boxes = _with_scale(boxes, box)
    scales = broadcast_if_small(scaled_boxes.select(*on, "scale").distinct())
    probes = points.join(scales, list(on)).selectExpr(
        "*",
        f"{_bucket_index_sql(x)} AS bucket_x",
        f"{_bucket_index_sql(y)} AS bucket_y",
    )
    indexed_boxes = _explode_to_buckets(scaled_boxes, box)
    join_sides = (
        (probes, indexed_boxes) if crowded == "points" else (indexed_boxes, probes)
    )
    x0, x1, y0, y1 = box
    return (
        lookup_join(*join_sides, [*on, *_BUCKET_COLUMNS])
        .filter(f"{x} >= {x0} AND {x} <= {x1} AND {y} >= {y0} AND {y} <= {y1}")
        .drop(*_BUCKET_COLUMNS)
    )


def find_overlapping_extents(
    boxes: DataFrame, on: Sequence[str], id_col: str
) -> DataFrame:
    """Return each pair of rows that match on ``on`` and whose extents overlap with positive area.

    The result has the ``on`` columns and structs ``a`` and ``b`` of ``id_col`` and ``extent``,
    with the smaller ID in ``a``. To avoid duplicates, a pair is matched in the grid of its larger
    box, and only in the bucket containing the intersection's south-west corner. ``boxes`` is
    scanned several times.
    """
    box = ["extent.xmin", "extent.xmax", "extent.ymin", "extent.ymax"]
    join_keys = [*on, *_BUCKET_COLUMNS]
    struct_sql = f"struct({id_col}, extent)"
    scaled_boxes = _with_scale(boxes, box)
    scales = broadcast_if_small(scaled_boxes.select(*on, "scale").distinct())
    indexed_boxes = _explode_to_buckets(scaled_boxes, box).selectExpr(
        *join_keys, f"{struct_sql} AS a"
    )
    boxes_per_scale = scaled_boxes.withColumnRenamed("scale", "own_scale").join(
        scales, list(on)
    )
    probes = _explode_to_buckets(boxes_per_scale.filter("scale >= own_scale"), box)
    pairs = salted_join(
        probes.selectExpr(*join_keys, "own_scale", f"{struct_sql} AS b"),
        indexed_boxes,
        join_keys,
    )
    pairs = pairs.filter(f"own_scale < scale OR a.{id_col} < b.{id_col}")
    for axis in "xy":
        start = f"greatest(a.extent.{axis}min, b.extent.{axis}min)"
        end = f"least(a.extent.{axis}max, b.extent.{axis}max)"
        pairs = pairs.filter(
            f"{start} < {end} AND {_bucket_index_sql(start)} = bucket_{axis}"
        )
    return pairs.selectExpr(*on, "least(a, b) AS a", "greatest(a, b) AS b")


def find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Return the keys whose ``count`` requires salting, with the number of ``copies`` for each.

    A hot key accounts for a sizeable fraction of a task's rows, so there are only a few per task.
    """
    num_splits = _SPLITS_PER_TASK * task_count(counts.sparkSession)
    rows_per_split = F.greatest(
        counts.select(F.sum("count")).scalar() / num_splits, F.lit(ROWS_PER_COPY)
    )
    copies = F.ceil(F.col("count") / rows_per_split).alias("copies")
    return counts.select(*keys, copies).filter("copies > 1").toArrow()


def _key_range_predicate(
    keys: Sequence[str], lower_bounds: Sequence, upper_bounds: Sequence
) -> Column:
    """Build a range predicate on each key column that Spark can push down to the scan."""
    bounds = zip(keys, lower_bounds, upper_bounds, strict=True)
    return reduce(and_, (F.col(name).between(low, high) for name, low, high in bounds))


def _estimate_bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``value`` in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        element_size_sql = _estimate_bytes_sql("item", kind.elementType)
        return f"8 + coalesce(aggregate({value}, 0L, (total, item) -> total + {element_size_sql}), 0)"
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    return "8L"


def _salt(rows: DataFrame, copies: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_hash = F.xxhash64(*rows.columns)
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in keys))
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.expr("coalesce(copies, 1)"))
    )
    salted = (
        rows.join(copies, list(keys), "left").withColumn("salt", salt).drop("copies")
    )
    return repartition_by_keys(salted, *keys, "salt")


def _replicate_for_salts(df: DataFrame) -> DataFrame:
    salt_sql = "explode(sequence(0, coalesce(copies, 1) - 1)) AS salt"
    return df.selectExpr("* EXCEPT (copies)", salt_sql)


def _with_scale(boxes: DataFrame, box: Sequence[str]) -> DataFrame:
    """Add ``scale``, the smallest integer such that the box's longer side is at most 4^scale."""
    x0, x1, y0, y1 = box
    length = f"greatest({x1} - {x0}, {y1} - {y0})"
    return boxes.withColumn("scale", F.expr(f"coalesce(ceil(log2({length}) / 2), 0)"))


def _bucket_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} / pow(4, scale))"


def _explode_to_buckets(boxes: DataFrame, box: Sequence[str]) -> DataFrame:
    x0, x1, y0, y1 = map(_bucket_index_sql, box)
    with_bucket_x = boxes.selectExpr("*", f"explode(sequence({x0}, {x1})) AS bucket_x")
    return with_bucket_x.selectExpr("*", f"explode(sequence({y0}, {y1})) AS bucket_y")

"""Global row numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.llm.expressions import unique_column_name
from quadloom.session import materialize


def with_rank(df: DataFrame, rank_col: str, *order_by: str | Column) -> DataFrame:
    """Add ``rank_col``, a zero-based row number in ``order_by`` order, breaking ties arbitrarily.

    Each task numbers and materializes one sorted range partition. The per-partition row counts
    then give each partition's global offset.
    """
    partition_col = unique_column_name(df, f"{rank_col.lower()}_task")
    id_cols = {
        partition_col: F.spark_partition_id(),
        rank_col: F.monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = (
        numbered.groupBy(partition_col).agg(F.min(rank_col), F.count("*")).collect()
    )
    offsets, running_count = {}, 0
    for partition_id, min_id, count in sorted(partition_stats):
        offsets[partition_id] = running_count - min_id
        running_count += count
    offset_list = [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)]
    offset = F.from_json(F.lit(str(offset_list)), "array<bigint>")[F.col(partition_col)]
    return numbered.withColumn(rank_col, F.col(rank_col) + offset).drop(partition_col)

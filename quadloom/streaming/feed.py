"""Helpers for running streaming jobs on available data and backfilling them from a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadloom import storage
from quadloom.session import configure_session, set_defaults, temporary_tables

# State grows with the total number of requests or chunks seen, so keep it on disk in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    job_dir: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` per micro-batch and checkpoints under ``job_dir``."""
    set_defaults(stream.sparkSession, _STATE_SETTINGS)

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            handler(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        handle_with_cleanup
    )
    return writer.option("checkpointLocation", storage.join_path(job_dir, "checkpoint"))


def drop_nearby_duplicates(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate rows within each Arrow batch on ``keys``, which must be non-null integers.

    Streaming deduplication has no map-side step, so without this every duplicate of a
    hot key would be shuffled to the same task.
    """
    configure_session(stream.sparkSession)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_values = np.array([batch[name].to_numpy() for name in keys])
            order = np.lexsort(key_values)
            is_duplicate = (key_values[:, order[1:]] == key_values[:, order[:-1]]).all(
                axis=0
            )
            yield batch.take(np.delete(np.arange(len(batch)), order[1:][is_duplicate]))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized batches, in ID or timestamp order."""
    order_col = F.col(order_by)
    data_type = df.schema[order_by].dataType
    quantiles = F.percentile_approx(
        order_col, [i / num_batches for i in range(1, num_batches)], 100
    )
    boundaries = (
        df.agg(F.array_distinct(quantiles).cast("array<string>")).first()[0] or []
    )
    for boundary in (F.lit(value).cast(data_type) for value in boundaries):
        yield df.filter(order_col <= boundary)
        df = df.filter((order_col > boundary) | order_col.isNull())
    yield df


def backfill(
    df: DataFrame,
    order_by: str,
    job_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay a table through a streaming job, staging one batch at a time in ``<job_dir>/feed``.

    The job is stopped after each batch and resumed from its checkpoint for the next, as it
    would be under a scheduler.
    """
    feed_dir = storage.join_path(job_dir, "feed")
    writer = None
    for batch in split_into_batches(df, order_by):
        batch.write.mode("append").parquet(feed_dir)
        writer = writer or build_writer(
            df.sparkSession.readStream.schema(df.schema).parquet(feed_dir)
        )
        run_available_now(writer)

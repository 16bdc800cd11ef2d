"""Streaming jobs that serve tile requests and aggregate traffic from the map server's log.

Both jobs deduplicate on ``request_id``. There is no watermark, so all IDs stay in state and late
requests are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quadloom import storage
from quadloom.operators.coloring import render_tiles
from quadloom.operators.joins import broadcast_if_small
from quadloom.operators.lookup import distinct_tile_keys, filter_tiles_by_keys
from quadloom.operators.requests import (
    parse_requests,
    get_requested_keys,
    parse_valid_requests,
)
from quadloom.plans.serving import answer_requests
from quadloom.schema import LEVEL_KEY, TILE_KEY, TILE_KEY_SCHEMA
from quadloom.session import materialize
from quadloom.sources.outputs import append_batch, read_batches
from quadloom.streaming.feed import for_each_batch

_IMAGE_METADATA_SCHEMA = f"{TILE_KEY_SCHEMA}, width int, color_sum bigint"
_HOUR_KEY = ["hour_start", *LEVEL_KEY]


def serve_requests(
    request_log: DataFrame, tiles: DataFrame, palettes: DataFrame, job_dir: str
) -> DataStreamWriter:
    """Append one response per request to ``<job_dir>/answers`` and PNGs to ``<job_dir>/images``.

    A tile is rendered only in the first batch that requests it. Pass tiles from a ``Catalog``
    so that each batch can prune the scan to the data around its new keys.
    """
    image_dir = storage.join_path(job_dir, "images")

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        def read_rendered_tiles() -> DataFrame:
            return read_batches(
                tiles.sparkSession, image_dir, _IMAGE_METADATA_SCHEMA
            ).drop("batch")

        requests = materialize(batch)
        requested_keys = get_requested_keys(requests.filter("status = 'valid'"))
        new_keys = requested_keys.join(read_rendered_tiles(), TILE_KEY, "left_anti")
        new_tiles = filter_tiles_by_keys(tiles, new_keys).select(*TILE_KEY, "tile")
        images = render_tiles(new_tiles, palettes).dropDuplicates(TILE_KEY)
        append_batch(images, image_dir, batch_id, TILE_KEY)
        responses = answer_requests(
            requests, read_rendered_tiles().join(requested_keys, TILE_KEY, "left_semi")
        )
        append_batch(
            responses, storage.join_path(job_dir, "answers"), batch_id, ["request_id"]
        )

    requests = _deduplicate_by_request_id(parse_requests(request_log)).select(
        "request_id", "status", *TILE_KEY
    )
    return for_each_batch(requests, serve_batch, job_dir)


def read_answers(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the responses from ``serve_requests``. Each ``ok`` row has an image with its key."""
    schema = f"request_id bigint, status string, {_IMAGE_METADATA_SCHEMA}"
    return read_batches(spark, storage.join_path(job_dir, "answers"), schema)


def count_traffic(
    request_log: DataFrame, tiles: DataFrame, job_dir: str
) -> DataStreamWriter:
    """Count ``requests`` and ``misses`` per event-time hour and level, including late rows.

    Each batch appends partial counts to ``<job_dir>/traffic``, and ``read_traffic`` sums them.
    Requests are pre-aggregated per key before the join to stored keys, so hot tiles cause no skew.
    """
    stored_keys = broadcast_if_small(
        materialize(distinct_tile_keys(tiles)).withColumn("stored", F.lit(True))
    )

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        key_counts = (
            batch.groupBy("hour_start", *TILE_KEY)
            .count()
            .join(stored_keys, TILE_KEY, "left")
        )
        hourly_counts = key_counts.groupBy(_HOUR_KEY).agg(
            F.expr("sum(count) AS requests"),
            F.expr("sum(if(stored, 0, count)) AS misses"),
        )
        append_batch(
            hourly_counts, storage.join_path(job_dir, "traffic"), batch_id, _HOUR_KEY
        )

    valid_requests = parse_valid_requests(request_log).filter(
        "layer IS NOT NULL AND requested_at IS NOT NULL"
    )
    hour_expr = "cast(date(requested_at) AS timestamp_ntz) + make_dt_interval(0, hour(requested_at))"
    requests = _deduplicate_by_request_id(valid_requests).selectExpr(
        f"{hour_expr} AS hour_start", *TILE_KEY
    )
    return for_each_batch(requests, count_batch, job_dir)


def read_traffic(spark: SparkSession, job_dir: str) -> DataFrame:
    """Sum the partial counts written by ``count_traffic`` into hourly totals."""
    schema = "hour_start timestamp_ntz, layer string, zoom int, requests bigint, misses bigint"
    by_hour = read_batches(
        spark, storage.join_path(job_dir, "traffic"), schema
    ).groupBy(_HOUR_KEY)
    return by_hour.agg(
        F.sum("requests").alias("requests"), F.sum("misses").alias("misses")
    )


def _deduplicate_by_request_id(requests: DataFrame) -> DataFrame:
    return requests.drop("path", "viewer_id").dropDuplicates(["request_id"])

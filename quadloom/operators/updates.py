"""Convert a change feed of puts, patches and deletes into fragments that merge in any order.

Updates are ranked by ``issued_at`` and then ``update_id``, latest first. A put or a delete also
supersedes all earlier updates. Because stored tiles keep the rank of each cell, late or duplicate
updates are applied correctly without replaying earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.batches import Row, parse_schema
from quadloom.operators.merge import cut_fragments
from quadloom.operators.tiles import get_rejected_rows, tile_rejection_reason
from quadloom.raster.fragment import Fragment
from quadloom.schema import TILE_KEY, TILE_KEY_SCHEMA


def update_rejection_reason(updates: DataFrame) -> Column:
    """Return the rejection reason for each update, or null if it is valid."""
    tile_reason = F.when(
        F.col("kind").isin("put", "patch"), tile_rejection_reason(updates)
    )
    return tile_reason.when(~F.col("kind").eqNullSafe("delete"), "unknown_kind")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep all deletes, plus the puts and patches that have a valid tile."""
    return updates.filter(update_rejection_reason(updates).isNull())


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates with their ``reason``, deduplicated by ``update_id``."""
    return get_rejected_rows(updates, update_rejection_reason(updates), ["update_id"])


def count_updates(updates: DataFrame) -> DataFrame:
    """Count distinct ``updates`` per layer and tile key."""
    return updates.groupBy(TILE_KEY).agg(F.count_distinct("update_id").alias("updates"))


def updates_to_fragments(updates: DataFrame) -> DataFrame:
    """Convert valid updates into input for ``merge.merge_fragments``."""

    def to_fragment(row: Row):
        rank = (~row["micros"], ~row["update_id"])
        floor = None if row["kind"] == "patch" else rank
        yield tuple(row[name] for name in TILE_KEY), Fragment(
            row["tile"], [rank], floor=floor
        )

    timestamped = updates.selectExpr(
        *TILE_KEY,
        "kind",
        "update_id",
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', issued_at) AS micros",
        "if(kind = 'delete', NULL, tile) AS tile",
    )
    return cut_fragments(timestamped, to_fragment, parse_schema(TILE_KEY_SCHEMA))


def last_update_id() -> Column:
    """Return the ID of the latest update recorded in a merged tile's ``origin``."""
    return F.expr("~origin.ranks[0][1]")

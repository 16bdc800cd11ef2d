"""Queries on an attribute table, where each row holds a layer, a zoom, a name and a JSON value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadloom.functions.attributes import (
    HEADER_SCHEMA,
    METADATA,
    is_json_object,
    parse_attribute,
)
from quadloom.operators.joins import broadcast_if_small
from quadloom.schema import LEVEL_KEY


def list_attributes(attributes: DataFrame) -> DataFrame:
    """Add each attribute's ``ordinal`` within its level, ordered by name, and a ``readable`` flag."""
    ordinal = F.row_number().over(Window.partitionBy(LEVEL_KEY).orderBy("name"))
    readable = is_json_object("value").alias("readable")
    return attributes.select(
        *LEVEL_KEY, "name", ordinal.alias("ordinal"), "value", readable
    )


def level_headers(attributes: DataFrame) -> DataFrame:
    """Return each level's parsed ``header``, header ``status`` and sorted attribute ``names``."""
    levels = attributes.groupBy(LEVEL_KEY).agg(
        F.expr("max(if(name = 'header', value, NULL)) AS text"),
        F.expr("sort_array(collect_set(name)) AS names"),
    )
    status = """CASE WHEN header IS NOT NULL THEN 'ok'
                     WHEN array_contains(names, 'header') THEN 'unreadable' ELSE 'absent' END"""
    parsed = levels.withColumn("header", parse_attribute("text", HEADER_SCHEMA))
    return parsed.selectExpr(*LEVEL_KEY, f"{status} AS status", "header", "names")


def level_metadata(attributes: DataFrame) -> DataFrame:
    """Parse the ``metadata`` attribute of each level that has one. Malformed values become null."""
    metadata_rows = attributes.filter("name = 'metadata'")
    return metadata_rows.select(
        *LEVEL_KEY, parse_attribute("value", METADATA).alias("metadata")
    )


def with_metadata(tiles: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join each level's ``metadata`` to its tiles, broadcasting it if small to avoid a shuffle."""
    return tiles.join(broadcast_if_small(level_metadata(attributes)), LEVEL_KEY, "left")


def select_level(
    tiles: DataFrame, attributes: DataFrame, zoom: int, layers: list[str] | None = None
) -> DataFrame:
    """Filter tiles to ``zoom`` and ``layers`` (all by default), and add their level's ``metadata``."""
    predicate = F.col("zoom") == zoom
    if layers is not None:
        predicate &= F.col("layer").isin(layers)
    return with_metadata(tiles.filter(predicate), attributes.filter(predicate))

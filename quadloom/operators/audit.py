"""Data quality checks to run on unvalidated chunk and tile tables before using them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.functions.attributes import is_json_object
from quadloom.functions.crs import is_standard_crs
from quadloom.functions.grid import within_bounds
from quadloom.operators.attributes import level_metadata, with_metadata
from quadloom.operators.tiles import (
    chunk_rejection_reason,
    has_value,
    tile_rejection_reason,
)
from quadloom.schema import CHUNK_KEY, KEY_BOUNDS, LEVEL_KEY, TILE_KEY


def validate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks, adding the number of ``copies`` and a rejection ``reason`` if invalid.

    Only invalid chunks keep their ``tile``. Valid chunks keep just the number of ``cells``.
    """
    validated = chunks.withColumn("reason", chunk_rejection_reason(chunks)).selectExpr(
        "* EXCEPT (tile)",
        "if(reason IS NULL, bigint(tile.cols) * tile.rows, 0) AS cells",
        "if(reason IS NULL, NULL, tile) AS tile",
    )
    first_values = (
        F.first(name).alias(name) for name in validated.columns if name not in CHUNK_KEY
    )
    return validated.groupBy(CHUNK_KEY).agg(*first_values, F.count("*").alias("copies"))


def audit_sources(validated_chunks: DataFrame) -> DataFrame:
    """Summarize ``validate_chunks`` per source: duplicate, invalid and missing data, and ``status``."""
    source_counts = validated_chunks.groupBy("source_id").agg(
        F.expr("count(*) AS chunks"),
        F.expr("sum(copies - 1) AS repeats"),
        F.expr("count(reason) AS not_sound"),
        F.expr("sum(cells) AS cells_present"),
        F.expr("max(bigint(source_cols) * source_rows) AS cells_expected"),
        F.bool_or(F.col("reason").isNull() & is_standard_crs("crs")).alias("placed"),
    )
    status = """CASE WHEN not_sound = chunks THEN 'unusable' WHEN NOT placed THEN 'unknown_crs'
                     WHEN cells_present < cells_expected THEN 'incomplete' ELSE 'ok' END"""
    return source_counts.selectExpr("* EXCEPT (placed)", f"{status} AS status")


def audit_catalog(tiles: DataFrame, attributes: DataFrame) -> DataFrame:
    """Report tile counts and mismatches with the attributes for each level in either table.

    ``out_of_bounds`` and ``wrong_type`` are null if the metadata lacks the bounds or the cell type,
    respectively.
    """
    is_valid = tile_rejection_reason(tiles).isNull()
    flagged = tiles.select(
        *TILE_KEY,
        "tile.cell_type",
        is_valid.alias("sound"),
        has_value(tiles).alias("valued"),
    )
    key_counts = with_metadata(flagged.groupBy(flagged.columns).count(), attributes)
    is_out_of_bounds = F.col("sound") & ~within_bounds(
        "metadata", "tile_col", "tile_row"
    )
    level_counts = key_counts.groupBy(LEVEL_KEY).agg(
        F.expr("count(*) AS tiles"),
        F.expr("sum(count - 1) AS repeats"),
        F.expr("count_if(NOT sound) AS damaged"),
        F.expr("count_if(sound AND NOT valued) AS blank"),
        F.count_if(is_out_of_bounds).alias("outside"),
        F.expr("count_if(sound AND cell_type <> metadata.cell_type) AS mistyped"),
    )
    has_header = F.bool_or((F.col("name") == "header") & is_json_object("value"))
    level_attributes = attributes.groupBy(LEVEL_KEY).agg(has_header.alias("has_header"))
    has_bounds = " AND ".join(f"metadata.{name} IS NOT NULL" for name in KEY_BOUNDS)
    level_attributes = level_attributes.join(
        level_metadata(attributes), LEVEL_KEY, "left"
    )
    return level_counts.join(level_attributes, LEVEL_KEY, "full").selectExpr(
        *LEVEL_KEY,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("tiles", "repeats", "damaged", "blank")
        ),
        "coalesce(has_header, false) AS has_header",
        "metadata IS NOT NULL AS has_metadata",
        f"if({has_bounds}, coalesce(outside, 0), NULL) AS out_of_bounds",
        "if(metadata.cell_type IS NOT NULL, coalesce(mistyped, 0), NULL) AS wrong_type",
    )

"""Queries on the spatial coverage and completeness of the untiled imagery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadloom.operators import audit, metadata
from quadloom.queries.inputs import load_chunks, resolve_output_folder
from quadloom.schema import CHUNK_KEY, WEB_MERCATOR
from quadloom.session import materialize
from quadloom.sources.outputs import publish
from quadloom.sources.tables import load_table


def chunk_extents(spark: SparkSession, tables: str) -> DataFrame:
    """Return each source's chunks, numbered in row-major order, with their extents and sizes."""
    chunks = load_chunks(spark, tables).select(*CHUNK_KEY, "extent", "tile")
    numbered_chunks = metadata.number_chunks(chunks)
    return numbered_chunks.select(*CHUNK_KEY, "ordinal", "extent.*", "n_cols", "n_rows")


def layer_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Return the extent, finest cell size and zoom-15 key bounds per layer, CRS and cell type."""
    return metadata.layer_metadata(load_chunks(spark, tables), zoom=15).select(
        "layer",
        "crs",
        "cell_type",
        "sources",
        "chunks",
        "extent.*",
        "cell_width",
        "cell_height",
        "bounds.*",
    )


def zoom_key_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Return each layer's range of tile columns and rows at every zoom."""
    return metadata.zoom_key_bounds(load_chunks(spark, tables))


def layout_report(
    spark: SparkSession, tables: str, min_zoom: int = 15, max_zoom: int = 18
) -> DataFrame:
    """Format each layer's tile rows and columns over a zoom range as HTML list items."""
    return metadata.layout_report(load_chunks(spark, tables), min_zoom, max_zoom)


def zoom_for_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the zoom level that matches each source's resolution."""
    return metadata.source_zooms(load_chunks(spark, tables), threshold=0.1)


def plan_pyramid_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each layer's tile count at zooms 0 to 18 without generating any tiles."""
    return metadata.estimate_pyramid_size(
        load_chunks(spark, tables, WEB_MERCATOR), 0, 18
    )


def source_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pairs of sources that overlap within a layer."""
    return metadata.source_overlaps(load_chunks(spark, tables))


def audit_source_chunks(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report duplicate, corrupt and missing chunks per source. Write invalid ones to ``output``."""
    validated_chunks = materialize(
        audit.validate_chunks(load_table(spark, tables, "raster_chunks"))
    )
    publish(
        validated_chunks.filter("reason IS NOT NULL"),
        resolve_output_folder(spark, output, "quarantine"),
    )
    return audit.audit_sources(validated_chunks)

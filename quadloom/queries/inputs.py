"""Shared query helpers for loading validated inputs and resolving output folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from quadloom import storage
from quadloom.operators.tiles import filter_valid_chunks, filter_valid_tiles
from quadloom.session import qualify_path, new_scratch_folder
from quadloom.sources.delivery import deliver_files, list_files
from quadloom.sources.geotiff import filter_usable_files
from quadloom.sources.tables import load_table


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """The given folder, or else a new one in the shared scratch space."""
    return (
        new_scratch_folder(spark, name)
        if output is None
        else qualify_path(spark, output)
    )


def load_chunks(spark: SparkSession, tables: str, crs: str | None = None) -> DataFrame:
    """Load the valid chunks, optionally filtered by ``crs``. Duplicates are not removed."""
    return filter_valid_chunks(
        load_table(spark, tables, "raster_chunks").drop("decoded_at"), crs
    )


def load_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Load the valid stored tiles. Duplicates are not removed."""
    return filter_valid_tiles(load_table(spark, tables, "layer_tiles"))


def load_palettes(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "layer_palettes")


def load_request_log(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "tile_requests")


def load_areas(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "query_areas")


def stage_input_files(
    spark: SparkSession, tables: str, table_name: str = "geotiff_files"
) -> str:
    """Write a table's files to a new scratch folder for byte-range reads, and return its path."""
    return deliver_files(
        load_table(spark, tables, table_name), new_scratch_folder(spark, "delivery")
    )


def load_files(spark: SparkSession, tables: str) -> DataFrame:
    return list_files(spark, stage_input_files(spark, tables))


def load_usable_files(
    spark: SparkSession, tables: str, folder: str, condition: Column | None = None
) -> DataFrame:
    """Load GeoTIFFs that pass ``filter_usable_files``; list rejects in ``<folder>/_quarantine``."""
    return filter_usable_files(
        load_files(spark, tables), storage.join_path(folder, "_quarantine"), condition
    )

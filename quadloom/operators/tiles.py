"""Validate and reshape DataFrames that have a ``tile`` column.

Unless documented otherwise, operators expect input that has passed ``filter_valid_chunks`` or
``filter_valid_tiles``. The input may contain duplicates. Operators that combine rows deduplicate
after aggregating the cells, or in a shuffle they already need; row-wise operators keep duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadloom.batches import build_schema, flat_map, is_packed
from quadloom.functions.cells import pack, select_bands
from quadloom.functions.summaries import band_checksums
from quadloom.raster.tile import EMPTY_TILE_BYTES
from quadloom.schema import ARRAY_TILE_SCHEMA, CELL_TYPES, PACKED_TILE_SCHEMA, TILE_KEY
from quadloom.session import configure_session


def is_valid_extent(extent: str = "extent") -> Column:
    """Return whether the extent has four finite bounds and a positive area."""
    condition_sql = " AND ".join(
        f"double('-inf') < {extent}.{axis}min AND {extent}.{axis}min < {extent}.{axis}max"
        f" AND {extent}.{axis}max < double('inf')"
        for axis in "xy"
    )
    return F.expr(f"coalesce({condition_sql}, false)")


def tile_rejection_reason(df: DataFrame) -> Column:
    """Return the rejection reason for each row's tile, or null if it is valid."""
    configure_session(df.sparkSession)
    band_checks_sql = ""
    if not is_packed(df):
        band_checks_sql = """
            WHEN NOT coalesce(size(tile.bands) > 0, false) THEN 'no_bands'
            WHEN exists(tile.bands, band -> NOT size(band) <=> bigint(tile.cols) * tile.rows)
                THEN 'wrong_cell_count'"""
    return F.expr(f"""CASE
            WHEN NOT coalesce(tile.cols > 0 AND tile.rows > 0, false) THEN 'no_size'
            WHEN NOT coalesce(tile.cell_type IN {CELL_TYPES}, false) THEN 'unknown_cell_type'
            {band_checks_sql} END""")


def chunk_rejection_reason(chunks: DataFrame) -> Column:
    """Return the rejection reason for each chunk, or null if its tile and extent are valid."""
    return F.coalesce(
        tile_rejection_reason(chunks), F.when(~is_valid_extent(), "improper_extent")
    )


def filter_valid_tiles(tiles: DataFrame) -> DataFrame:
    """Keep rows whose tile has positive dimensions, a known cell type and bands of matching size."""
    return tiles.filter(tile_rejection_reason(tiles).isNull())


def filter_valid_chunks(chunks: DataFrame, crs: str | None = None) -> DataFrame:
    """Keep chunks with a valid tile and extent, optionally restricted to ``crs``.

    Any ``nodata`` column is moved into the tile struct. It is applied once, when the cells are
    first read, so it never masks computed values.
    """
    if crs is not None:
        chunks = chunks.filter(F.col("crs") == crs)
    chunks = chunks.filter(chunk_rejection_reason(chunks).isNull())
    if "nodata" in chunks.columns and not is_packed(chunks):
        chunks = chunks.withColumn(
            "tile", F.col("tile").withField("nodata", F.col("nodata"))
        )
    return chunks.drop("nodata")


def get_rejected_rows(df: DataFrame, reason: Column, keys: Sequence[str]) -> DataFrame:
    """Add a ``reason`` column and return the rows where it is not null, deduplicated by ``keys``."""
    return (
        df.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .dropDuplicates(list(keys))
    )


def band_count(df: DataFrame) -> Column:
    """Return the number of bands in each row's tile, whether packed or in array form."""
    return F.col("tile.band_count") if is_packed(df) else F.size("tile.bands")


def is_value_sql(df: DataFrame, cell: str) -> str:
    """Return a SQL predicate that ``cell``, from an array-form tile of ``df``, is not missing."""
    is_finite_sql = f"abs({cell}) < double('inf')"
    if "nodata" in df.schema["tile"].dataType.names:
        return f"{is_finite_sql} AND NOT {cell} <=> tile.nodata"
    return is_finite_sql


def has_value(df: DataFrame) -> Column:
    """Return whether each row's tile has a non-missing cell in any band. Runs entirely in the JVM."""
    if is_packed(df):
        return F.length("tile.cells") > EMPTY_TILE_BYTES
    band_has_value_sql = f"exists(band, cell -> {is_value_sql(df, 'cell')})"
    return F.expr(f"exists(tile.bands, band -> {band_has_value_sql}) IS TRUE")


def drop_empty_tiles(df: DataFrame) -> DataFrame:
    """Drop rows whose tile contains only missing cells."""
    return df.filter(has_value(df))


def select_first_bands(df: DataFrame, count: int = 1) -> DataFrame:
    """Select the first ``count`` bands of each tile, dropping rows with fewer bands."""
    if count > 1:
        df = df.filter(band_count(df) >= count)
    if is_packed(df):
        return df.withColumn("tile", select_bands("tile", range(count)))
    return df.withColumn(
        "tile", F.col("tile").withField("bands", F.slice("tile.bands", 1, count))
    )


def split_bands(df: DataFrame) -> DataFrame:
    """Return one row per band, with a zero-based ``band`` index and a single-band tile."""

    def split_row(row):
        tile = row["tile"]
        for band in range(tile.band_count):
            yield row | {
                "band": band,
                "tile": tile.with_cells(tile.cells[band : band + 1]),
            }

    return flat_map(
        df, split_row, _replace_tile_field(df, f"band int, tile {PACKED_TILE_SCHEMA}")
    )


def pack_tiles(df: DataFrame) -> DataFrame:
    """Convert tiles to packed form, which is the cheapest to shuffle or store."""
    return df if is_packed(df) else df.withColumn("tile", pack("tile"))


def unpack_tiles(df: DataFrame) -> DataFrame:
    """Convert tiles to arrays of doubles, with nulls for missing cells."""

    def unpack_row(row):
        tile = row["tile"]
        if tile is not None:
            bands = tile.dense().reshape(tile.band_count, -1)
            row["tile"] = {
                "cols": tile.cols,
                "rows": tile.rows,
                "cell_type": tile.cell_type,
                "bands": [pa.array(band, mask=np.isnan(band)) for band in bands],
            }
        yield row

    return flat_map(
        df, unpack_row, _replace_tile_field(df, f"tile {ARRAY_TILE_SCHEMA}")
    ).select(df.columns)


def explode_cells(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per cell: ``columns``, ``band``, ``x``, ``y`` and ``value`` (null if missing)."""
    df = unpack_tiles(df) if is_packed(df) else df
    bands = df.selectExpr("*", "posexplode(tile.bands) AS (band, cells)")
    return bands.selectExpr("*", "posexplode(cells) AS (position, cell)").selectExpr(
        *columns,
        "band",
        "position % tile.cols AS x",
        "int(position div tile.cols) AS y",
        f"if({is_value_sql(df, 'cell')}, cell, NULL) AS value",
    )


def deduplicate_tiles(df: DataFrame, keys: Sequence[str] = TILE_KEY) -> DataFrame:
    """Return one packed tile per key, assuming that rows with equal keys are exact duplicates."""
    return pack_tiles(df).dropDuplicates(list(keys))


def checksum_bands(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per band with ``columns`` and the ``band_checksums`` instead of the cells."""
    return df.select(*columns, F.inline(band_checksums("tile")))


def _replace_tile_field(df: DataFrame, replacement: str) -> StructType:
    return build_schema(
        df, [name for name in df.columns if name != "tile"], replacement
    )

"""Cell-wise chunk and tile transforms. Deduplication follows checksums to avoid shuffling cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom.functions import cells
from quadloom.functions.summaries import band_checksums, band_moments
from quadloom.operators import tiles
from quadloom.queries.inputs import load_chunks, load_tiles
from quadloom.schema import CHUNK_KEY, TILE_KEY


def set_nodata(spark: SparkSession, tables: str) -> DataFrame:
    """Treat the fill value 0 as NoData, and count the newly ``masked`` cells."""
    before = band_checksums("tile")
    after = band_checksums(cells.set_nodata("tile", 0))
    zipped = F.arrays_zip(before.alias("before"), after.alias("after"))
    checksum_cols = (
        "before.n - after.n AS masked",
        "after.n",
        "after.total",
        "after.weighted",
    )
    bands = load_chunks(spark, tables).select(*CHUNK_KEY, F.inline(zipped))
    return bands.selectExpr(*CHUNK_KEY, "after.band", *checksum_cols).dropDuplicates(
        [*CHUNK_KEY, "band"]
    )


def convert_cell_type(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the chunks to int8 under both overflow modes, and count the out-of-range cells."""
    results_by_mode = (
        F.struct(
            F.lit(mode).alias("overflow"),
            band_checksums(cells.convert_cell_type("tile", "int8", mode)).alias(
                "bands"
            ),
        )
        for mode in cells.OVERFLOW_MODES
    )
    out_of_range_counts = cells.count_out_of_range("tile", "int8").alias("misfits")
    return (
        load_chunks(spark, tables)
        .select(
            *CHUNK_KEY, out_of_range_counts, F.array(*results_by_mode).alias("outcomes")
        )
        .dropDuplicates(CHUNK_KEY)
        .selectExpr("*", "inline(outcomes)")
        .selectExpr("*", "inline(bands)")
        .selectExpr(
            *CHUNK_KEY,
            "band",
            "overflow",
            "misfits[band] AS out_of_range",
            "n",
            "bigint(total) AS total",
            "bigint(weighted) AS weighted",
        )
    )


def map_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the linear calibration ``0.5 * v + 10`` to every stored cell value."""
    calibrated = cells.map_cells("tile", lambda values: 0.5 * values + 10)
    checksums = band_checksums(calibrated)
    moments = band_moments(calibrated)
    zipped = F.arrays_zip(checksums.alias("sums"), moments.alias("moments"))
    bands = load_tiles(spark, tables).select(*TILE_KEY, F.inline(zipped))
    report = bands.select(*TILE_KEY, "sums.*", "moments.min_value", "moments.max_value")
    return report.dropDuplicates([*TILE_KEY, "band"])


def split_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Split each stored tile into single-band tiles and return their checksums."""
    single_band_tiles = tiles.split_bands(load_tiles(spark, tables))
    checksums = single_band_tiles.select(
        *TILE_KEY, "band", band_checksums("tile")[0].alias("sums")
    )
    report = checksums.select(
        *TILE_KEY, "band", "sums.n", "sums.total", "sums.weighted"
    )
    return report.dropDuplicates([*TILE_KEY, "band"])

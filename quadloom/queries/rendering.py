"""Queries that colour and render the stored tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadloom.functions import color
from quadloom.operators import coloring
from quadloom.operators.palettes import as_palette_table, learn_palettes
from quadloom.operators.tiles import band_count
from quadloom.queries.inputs import load_palettes, load_tiles, resolve_output_folder
from quadloom.schema import TILE_KEY
from quadloom.sources.outputs import publish


def rgb_composite(spark: SparkSession, tables: str) -> DataFrame:
    """Pack tiles with at least three bands into RGBA, convert to ARGB, and checksum both."""
    tiles = load_tiles(spark, tables)
    rgba = color.rgb_composite("tile")
    checksums = tiles.filter(band_count(tiles) >= 3).select(
        *TILE_KEY,
        color.color_checksums(rgba).alias("rgba"),
        color.color_checksums(color.rgba_to_argb(rgba)).alias("argb"),
    )
    checksum_cols = (
        "rgba.color_sum AS rgba_sum",
        "argb.color_sum AS argb_sum",
        "argb.weighted",
    )
    return checksums.selectExpr(
        *TILE_KEY, *checksum_cols, "rgba.transparent"
    ).dropDuplicates(TILE_KEY)


def apply_color_map(spark: SparkSession, tables: str) -> DataFrame:
    """Colour the tiles of the layers that have a palette."""
    colored_tiles = coloring.apply_color_map(
        load_tiles(spark, tables), load_palettes(spark, tables)
    )
    return _checksum_colors(
        colored_tiles, "listed", "unlisted", "missing"
    ).dropDuplicates(TILE_KEY)


def apply_color_ramp(spark: SparkSession, tables: str) -> DataFrame:
    """Colour each level with a white-to-black ramp of 16 stops at approximate quantiles."""
    return _checksum_colors(
        coloring.apply_color_ramp(load_tiles(spark, tables)), "n", "stops_used"
    )


def render_png(spark: SparkSession, tables: str) -> DataFrame:
    """Render every stored tile as a PNG image."""
    images = coloring.render_tiles(
        load_tiles(spark, tables), load_palettes(spark, tables)
    )
    checksum_cols = "transparent", "color_sum", "color_weighted AS weighted"
    report = images.selectExpr(
        *TILE_KEY, "media_type", "width", *checksum_cols, "content"
    )
    return report.dropDuplicates(TILE_KEY)


def render_jpeg(spark: SparkSession, tables: str) -> DataFrame:
    """Render every stored tile as a JPEG image."""
    tiles = load_tiles(spark, tables)
    palettes = load_palettes(spark, tables)
    images = coloring.render_tiles(tiles, palettes, color.render_jpeg)
    checksum_cols = "red_sum", "green_sum", "blue_sum", "rgb_weighted AS weighted"
    report = images.selectExpr(
        *TILE_KEY, "media_type", "width", *checksum_cols, "content"
    )
    return report.dropDuplicates(TILE_KEY)


def learn_palette(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Learn a 16-colour palette per true-colour layer and write the palette table to ``output``."""
    palettes = learn_palettes(load_tiles(spark, tables), size=16)
    publish(
        as_palette_table(palettes), resolve_output_folder(spark, output, "palettes")
    )
    return palettes


def _checksum_colors(colored_tiles: DataFrame, *columns: str) -> DataFrame:
    with_checksums = colored_tiles.withColumn("sums", color.color_checksums("colors"))
    return with_checksums.select(*TILE_KEY, *columns, "sums.color_sum", "sums.weighted")

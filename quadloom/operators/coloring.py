"""Colour mapping and rendering for tables of tiles.

A palette table has one row per ``layer`` and cell ``value``, with its packed colour in ``rgba``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.functions.color import (
    palette_lookup,
    ramp_colors,
    ramp_lookup,
    render_png,
)
from quadloom.operators.joins import broadcast_if_small, collect_if_small
from quadloom.operators.statistics import compute_level_quantiles
from quadloom.operators.tiles import deduplicate_tiles, select_first_bands
from quadloom.schema import LEVEL_KEY, TILE_KEY
from quadloom.session import materialize

WHITE, BLACK = 0xFFFFFFFF, 0x000000FF


def with_palette(tiles: DataFrame, palettes: DataFrame, how: str = "left") -> DataFrame:
    """Join each layer's ``palette`` to its tiles, in the format the colour functions expect."""
    entries = "sort_array(collect_set((value, rgba)))"
    palette = F.expr(
        f"struct({entries}.value AS values, {entries}.rgba AS colors) AS palette"
    )
    palettes = palettes.select("layer", "value", "rgba")
    if (collected := collect_if_small(palettes)) is None:
        return tiles.join(palettes.groupBy("layer").agg(palette), "layer", how)
    local_palettes = tiles.sparkSession.createDataFrame(
        collected, palettes.schema.toNullable()
    ).coalesce(1)
    return tiles.join(
        F.broadcast(local_palettes.groupBy("layer").agg(palette)), "layer", how
    )


def apply_color_map(tiles: DataFrame, palettes: DataFrame) -> DataFrame:
    """Replace each ``tile`` with its ``palette_lookup`` result, dropping layers with no palette."""
    joined = with_palette(select_first_bands(tiles), palettes, "inner")
    with_lookup = joined.withColumn("lookup", palette_lookup("tile", "palette"))
    return with_lookup.selectExpr("* EXCEPT (tile, palette, lookup)", "lookup.*")


def apply_color_ramp(
    tiles: DataFrame, start_color: int = WHITE, end_color: int = BLACK, stops: int = 16
) -> DataFrame:
    """Deduplicate tiles by key and apply ``ramp_lookup`` from ``start_color`` to ``end_color``.

    The breaks are quantiles of the whole level, so colours are consistent across neighbouring tiles.
    """
    tiles = materialize(
        deduplicate_tiles(select_first_bands(tiles.select(*TILE_KEY, "tile")))
    )
    with_breaks = tiles.join(
        broadcast_if_small(compute_level_quantiles(tiles, stops)), LEVEL_KEY, "left"
    )
    lookup = ramp_lookup("tile", "breaks", ramp_colors(start_color, end_color, stops))
    return with_breaks.withColumn("lookup", lookup).select(*TILE_KEY, "lookup.*")


def render_tiles(
    tiles: DataFrame,
    palettes: DataFrame | None = None,
    render: Callable[..., Column] = render_png,
) -> DataFrame:
    """Replace each ``tile`` with its image columns, using a ``render`` from ``functions.color``."""
    if palettes is None:
        rendered = tiles.withColumn("image", render("tile"))
    else:
        rendered = with_palette(tiles, palettes).withColumn(
            "image", render("tile", "palette")
        )
    return rendered.select(
        *(name for name in tiles.columns if name != "tile"), "image.*"
    )

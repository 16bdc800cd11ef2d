"""Colour mapping and image rendering for tile columns.

A colour tile is a single-band tile of cell type ``color`` that holds one packed colour per cell,
in cell order; ``operators.tiles.unpack_tiles`` converts it to an array. A palette column holds
``values`` in ascending order with their ``colors``, or null where there is no palette.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadloom.batches import tile_udf
from quadloom.formats import jpeg, png
from quadloom.functions.grid import as_column
from quadloom.raster import pixels as px
from quadloom.raster.tile import Tile
from quadloom.schema import PACKED_TILE_SCHEMA

IMAGE_SCHEMA = (
    "struct<media_type:string,width:int,height:int,n:bigint,transparent:bigint,"
    "color_sum:bigint,color_weighted:double,red_sum:bigint,green_sum:bigint,blue_sum:bigint,"
    "rgb_weighted:bigint,content:binary>"
)

# Names of the TIFF photometric interpretations 0 to 6.
_COLOR_SPACES = (
    "WhiteIsZero",
    "BlackIsZero",
    "RGB",
    "Palette",
    "TransparencyMask",
    "CMYK",
    "YCbCr",
)


def color_space_name(code: Column | str) -> Column:
    """Return the name of a TIFF colour space code, or ``Other`` if it is unknown."""
    name = F.get(F.lit(list(_COLOR_SPACES)), as_column(code).try_cast("int"))
    return F.coalesce(name, F.lit("Other"))


def color_tile(colors: np.ndarray) -> Tile:
    """Build a colour tile from a 2D array of packed colours."""
    return Tile.of(colors[None].astype(np.float64), "color")


def rgb_composite(tile: Column | str) -> Column:
    """Pack bands 0 to 2 (RGB) and 3 (alpha) into a colour tile; null with fewer than 3 bands."""

    def composite(tile: Tile) -> Tile | None:
        if tile.band_count < 3:
            return None
        return color_tile(px.pack_colors(px.render_true_color(tile.dense())))

    return tile_udf(composite, PACKED_TILE_SCHEMA, tile)


def rgba_to_argb(colors: Column | str) -> Column:
    """Move alpha from the low byte of each colour to the high byte, as image writers expect."""

    def rotate_alpha(tile: Tile) -> Tile:
        rgba = tile.dense()[0].astype(np.uint32)
        return color_tile(rgba >> 8 | rgba << 24)

    return tile_udf(rotate_alpha, PACKED_TILE_SCHEMA, colors)


def palette_lookup(tile: Column | str, palette: Column | str) -> Column:
    """Map band 0 to colours using a palette.

    Returns the colour tile ``colors`` and counts of ``listed``, ``unlisted`` and ``missing`` cells.
    A cell is listed if it equals a palette value exactly; all others get colour 0.
    """

    def apply_palette(
        tile: Tile, values: np.ndarray | None, colors: np.ndarray | None
    ) -> dict:
        band = tile.dense()[0]
        cell_colors, listed = px.lookup_palette_colors(
            band, ((), ()) if values is None else (values, colors)
        )
        counts = {"listed": listed.sum(), "missing": np.isnan(band).sum()}
        return {
            "colors": color_tile(cell_colors),
            "unlisted": band.size - sum(counts.values()),
            **counts,
        }

    schema = f"struct<colors:{PACKED_TILE_SCHEMA},listed:bigint,unlisted:bigint,missing:bigint>"
    return tile_udf(apply_palette, schema, tile, *_palette_arrays(palette))


def ramp_colors(start: int, end: int, num_stops: int) -> np.ndarray:
    """Interpolate ``num_stops`` packed colours from ``start`` to ``end``, linearly per channel."""
    endpoints = px.unpack_colors(np.array([start, end], np.uint32))
    return px.pack_colors(
        np.rint(np.linspace(endpoints[:, 0], endpoints[:, 1], num_stops, axis=1))
    )


def ramp_lookup(tile: Column | str, breaks: Column | str, colors: np.ndarray) -> Column:
    """Map band 0 to colours using a colour ramp.

    Returns the colour tile ``colors``, the value count ``n`` and the number of ``stops_used``.
    A value takes the colour of the first break at or above it; missing cells get colour 0.
    """

    def classify(tile: Tile, upper_bounds: np.ndarray | None) -> dict:
        band = tile.dense()[0]
        valid = ~np.isnan(band)
        stop_indices = np.searchsorted(
            [] if upper_bounds is None else upper_bounds[:-1], band[valid]
        )
        cell_colors = np.zeros(band.shape, np.uint32)
        cell_colors[valid] = colors[stop_indices]
        stops_used = np.count_nonzero(np.bincount(stop_indices))
        return {
            "colors": color_tile(cell_colors),
            "n": stop_indices.size,
            "stops_used": stops_used,
        }

    return tile_udf(
        classify,
        f"struct<colors:{PACKED_TILE_SCHEMA},n:bigint,stops_used:int>",
        tile,
        breaks,
    )


def color_checksums(colors: Column | str) -> Column:
    """Compute ``color_sum``, the position-``weighted`` sum and the ``transparent`` cell count."""

    def compute_checksums(tile: Tile) -> tuple:
        pixels = px.unpack_colors(tile.dense()[0].astype(np.uint32))
        sums = px.compute_pixel_checksums(pixels, tile.cols)
        return (
            sums["color_sum"],
            float(sums["color_weighted"]),
            np.count_nonzero(pixels[3] == 0),
        )

    schema = "struct<color_sum:bigint,weighted:double,transparent:bigint>"
    return tile_udf(compute_checksums, schema, colors)


def render_png(tile: Column | str, palette: Column | str | None = None) -> Column:
    """Render a tile as a PNG in an ``IMAGE_SCHEMA`` struct.

    Uses the palette if there is one, otherwise true colour or greyscale depending on band count.
    """
    return _render(tile, palette, png.MEDIA_TYPE, png.MEDIA_TYPE)


def render_jpeg(tile: Column | str, palette: Column | str | None = None) -> Column:
    """Render a tile as a JPEG in an ``IMAGE_SCHEMA`` struct.

    Colours are chosen as in ``render_png``, but missing cells are black.
    """
    return _render(tile, palette, jpeg.MEDIA_TYPE, jpeg.MEDIA_TYPE)


def render_for_web(tile: Column | str, palette: Column | str) -> Column:
    """Render tiles with a palette as PNG, to keep class colours exact, and all others as JPEG."""
    return _render(tile, palette, png.MEDIA_TYPE, jpeg.MEDIA_TYPE)


def _render(
    tile: Column | str,
    palette: Column | str | None,
    palette_media_type: str,
    default_media_type: str,
) -> Column:
    """Render a tile to an ``IMAGE_SCHEMA`` struct.

    The struct includes the encoded ``content``, the band 0 value count ``n`` and pixel checksums.
    """

    def render(
        tile: Tile, values: np.ndarray | None = None, colors: np.ndarray | None = None
    ):
        if tile.cell_type == "color":
            rgba = px.unpack_colors(np.nan_to_num(tile.cells[0]).astype(np.uint32))
        else:
            rgba = px.render_pixels(
                tile.cells, None if values is None else (values, colors)
            )
        west, north, east, south = tile.box
        pixels = np.zeros((4, tile.rows, tile.cols), np.uint8)
        pixels[:, north:south, west:east] = rgba
        media_type = default_media_type if values is None else palette_media_type
        if media_type == png.MEDIA_TYPE:
            content = png.encode(pixels)
        else:
            content = jpeg.encode(
                pixels[:1] if (rgba[:2] == rgba[1:3]).all() else pixels[:3]
            )
        sums = px.compute_pixel_checksums(rgba, tile.cols, west, north)
        return sums | {
            "media_type": media_type,
            "width": tile.cols,
            "height": tile.rows,
            "n": np.count_nonzero(~np.isnan(tile.cells[0])),
            "transparent": tile.cols * tile.rows - np.count_nonzero(rgba[3]),
            "color_weighted": float(sums["color_weighted"]),
            "content": content,
        }

    return tile_udf(
        render,
        IMAGE_SCHEMA,
        tile,
        *(() if palette is None else _palette_arrays(palette)),
    )


def _palette_arrays(palette: Column | str) -> tuple[Column, Column]:
    return as_column(palette)["values"], as_column(palette)["colors"]

"""Writer for single-band, tiled Web Mercator GeoTIFFs with overviews, optimized for range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np

from quadloom.formats.tiff import FIELD_TYPES, Tag
from quadloom.raster.tile import Tile

_ASCII, _SHORT, _LONG, _DOUBLE = 2, 3, 4, 12
# GeoKey directory with three keys: projected model type, PixelIsArea raster type, EPSG:3857.
_WEB_MERCATOR_KEYS = (1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, 3857)

_Tags = dict[Tag, tuple[int, Sequence]]


def encode_tiff(
    images: Sequence[Mapping[tuple[int, int], Tile]],
    tile_size: int,
    xmin: float,
    ymax: float,
    cell_size: float,
) -> bytes:
    """Encode a square tile grid and its overviews, each half as wide as the previous image.

    Each image maps (column, row) to a tile, and the last image is a single tile. Cells are stored
    losslessly as doubles with NaN for nodata. All IFDs come first, followed by the blocks from
    the lowest resolution to the highest. Missing tiles share a single nodata block.
    """
    grid_sizes = [1 << depth for depth in reversed(range(len(images)))]
    pixel_data = bytearray(_nodata_block(tile_size))
    block_tables = [
        np.tile([0, len(pixel_data)], (grid_size * grid_size, 1))
        for grid_size in grid_sizes
    ]
    for tiles, grid_size, block_table in reversed(
        list(zip(images, grid_sizes, block_tables))
    ):
        for col, row in sorted(tiles, key=lambda key: key[::-1]):
            block = _compress(tiles[col, row].dense()[0])
            block_table[row * grid_size + col] = len(pixel_data), len(block)
            pixel_data += block

    def encode_header(data_offset: int) -> bytes:
        output = b"II*\0" + struct.pack("<I", 8)
        for index, (grid_size, block_table) in enumerate(zip(grid_sizes, block_tables)):
            tags = _image_tags(grid_size * tile_size, tile_size, overview=index > 0)
            tags[Tag.TILE_OFFSETS] = _LONG, block_table[:, 0] + data_offset
            tags[Tag.TILE_SIZES] = _LONG, block_table[:, 1]
            if index == 0:
                tags[Tag.PIXEL_SCALE] = _DOUBLE, (cell_size, cell_size, 0)
                tags[Tag.TIE_POINT] = _DOUBLE, (0, 0, 0, xmin, ymax, 0)
                tags[Tag.GEO_KEYS] = _SHORT, _WEB_MERCATOR_KEYS
            output += _encode_directory(tags, len(output), last=grid_size == 1)
        return output

    return encode_header(len(encode_header(0))) + pixel_data


def _compress(cells: np.ndarray) -> bytes:
    return zlib.compress(cells.astype("<f8").tobytes(), 1)


@cache
def _nodata_block(tile_size: int) -> bytes:
    return zlib.compress(np.full(tile_size * tile_size, np.nan, "<f8").tobytes())


def _image_tags(size: int, tile_size: int, overview: bool) -> _Tags:
    return {
        Tag.SUBFILE_TYPE: (_LONG, [int(overview)]),
        Tag.COLS: (_LONG, [size]),
        Tag.ROWS: (_LONG, [size]),
        Tag.BITS_PER_SAMPLE: (_SHORT, [64]),
        Tag.COMPRESSION: (_SHORT, [8]),
        Tag.COLOR_SPACE: (_SHORT, [1]),
        Tag.BAND_COUNT: (_SHORT, [1]),
        Tag.PLANAR: (_SHORT, [1]),
        Tag.TILE_COLS: (_LONG, [tile_size]),
        Tag.TILE_ROWS: (_LONG, [tile_size]),
        Tag.SAMPLE_FORMAT: (_SHORT, [3]),
        Tag.NODATA: (_ASCII, list(b"nan\0")),
    }


def _encode_directory(tags: _Tags, offset: int, last: bool) -> bytes:
    """Encode an IFD located at ``offset``, followed by the values too large to store inline."""
    values_offset = offset + 2 + 12 * len(tags) + 4
    entries = struct.pack("<H", len(tags))
    values = b""
    for tag, (field_type, tag_values) in sorted(tags.items()):
        data = np.asarray(tag_values, "<" + FIELD_TYPES[field_type]).tobytes()
        if len(data) > 4:
            data, values = struct.pack("<I", values_offset + len(values)), values + data
        entries += struct.pack("<HHI4s", tag, field_type, len(tag_values), data)
    return (
        entries + struct.pack("<I", 0 if last else values_offset + len(values)) + values
    )

"""Byte-range reader for image file directories (IFDs) and pixel windows of TIFF/BigTIFF files."""

from __future__ import annotations

import struct
from collections.abc import Callable
from enum import IntEnum
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa

from quadloom.formats.compression import DECOMPRESSORS, UNCOMPRESSED
from quadloom.schema import CELL_TYPES


class Tag(IntEnum):
    """Tag numbers of TIFF 6.0, GeoTIFF and the common metadata and nodata extensions."""

    SUBFILE_TYPE = 254
    COLS = 256
    ROWS = 257
    BITS_PER_SAMPLE = 258
    COMPRESSION = 259
    COLOR_SPACE = 262
    STRIP_OFFSETS = 273
    BAND_COUNT = 277
    ROWS_PER_STRIP = 278
    STRIP_SIZES = 279
    PLANAR = 284
    PREDICTOR = 317
    COLOR_MAP = 320
    TILE_COLS = 322
    TILE_ROWS = 323
    TILE_OFFSETS = 324
    TILE_SIZES = 325
    SAMPLE_FORMAT = 339
    PIXEL_SCALE = 33550
    TIE_POINT = 33922
    TRANSFORMATION = 34264
    GEO_KEYS = 34735
    METADATA = 42112
    NODATA = 42113


# Maps each file signature to (byte order, is BigTIFF).
_SIGNATURES = {
    b"II*\0": ("<", False),
    b"MM\0*": (">", False),
    b"II+\0": ("<", True),
    b"MM\0+": (">", True),
}
# NumPy dtype codes for the TIFF field types; a rational is a pair of integers.
FIELD_TYPES = {
    1: "u1",
    2: "u1",
    3: "u2",
    4: "u4",
    5: "2u4",
    6: "i1",
    7: "u1",
    8: "i2",
    9: "i4",
    10: "2i4",
    11: "f4",
    12: "f8",
    13: "u4",
    16: "u8",
    17: "i8",
    18: "u8",
}
_SAMPLE_KINDS = {1: "uint", 2: "int", 3: "float"}
_BLOCK_TABLES = (Tag.STRIP_OFFSETS, Tag.STRIP_SIZES, Tag.TILE_OFFSETS, Tag.TILE_SIZES)
_HEADER_READ_BYTES = 16384
_PAGE_ENTRIES = 2048


class NotTiffError(ValueError):
    """The data does not start with a valid TIFF header."""


class MalformedTiffError(ValueError):
    """An IFD, tag value or pixel block is missing or out of bounds."""


class _PagedTable:
    """A large table of block offsets or sizes, loaded lazily one page at a time."""

    def __init__(
        self,
        read: Callable[[int, int], bytes],
        offset: int,
        dtype: np.dtype,
        count: int,
    ):
        self._read = read
        self._offset = offset
        self._dtype = dtype
        self._count = count
        self._pages: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        page_start = index - index % _PAGE_ENTRIES
        itemsize = self._dtype.itemsize
        if page_start not in self._pages:
            length = min(_PAGE_ENTRIES, self._count - page_start) * itemsize
            data = self._read(self._offset + page_start * itemsize, length)
            self._pages[page_start] = np.frombuffer(data, self._dtype)
        return self._pages[page_start][index - page_start]


class Image:
    """A single IFD, describing the full-resolution image or an overview."""

    def __init__(
        self, tags: dict[int, np.ndarray], paged_tables: dict[int, _PagedTable]
    ):
        self.tags = tags
        self.cols, self.rows = self.number(Tag.COLS, 0), self.number(Tag.ROWS, 0)
        self.band_count = self.number(Tag.BAND_COUNT, 1)
        self.compression = self.number(Tag.COMPRESSION, UNCOMPRESSED)
        self.predictor = self.number(Tag.PREDICTOR, 1)
        self.planar = self.number(Tag.PLANAR, 1) == 2
        self.tiled = Tag.TILE_OFFSETS in tags
        if self.tiled:
            self.block_cols = self.number(Tag.TILE_COLS, 0)
            self.block_rows = self.number(Tag.TILE_ROWS, 0)
            block_tags = Tag.TILE_OFFSETS, Tag.TILE_SIZES
        else:
            self.block_cols = self.cols
            self.block_rows = min(self.number(Tag.ROWS_PER_STRIP, self.rows), self.rows)
            block_tags = Tag.STRIP_OFFSETS, Tag.STRIP_SIZES
        self.offsets, self.sizes = (
            paged_tables.get(tag) or self.integers(tag) for tag in block_tags
        )
        dimensions = (
            self.cols,
            self.rows,
            self.band_count,
            self.block_cols,
            self.block_rows,
        )
        if not all(0 < dim < 2**31 for dim in dimensions):
            raise MalformedTiffError("a directory gives no image size")
        if not 0 < len(self.offsets) == len(self.sizes):
            raise MalformedTiffError("a directory does not locate its pixel blocks")
        self.blocks_across = -(-self.cols // self.block_cols)
        self.blocks_down = -(-self.rows // self.block_rows)
        planes = self.band_count if self.planar else 1
        self.block_count = planes * self.blocks_down * self.blocks_across
        self.block_bands = self.band_count // planes
        dtypes = {
            f"{_SAMPLE_KINDS.get(sample_format)}{bits}"
            for sample_format in set(self.integers(Tag.SAMPLE_FORMAT).tolist()) or {1}
            for bits in set(self.integers(Tag.BITS_PER_SAMPLE).tolist())
        }
        self.cell_type = (
            dtypes.pop() if len(dtypes) == 1 and dtypes <= set(CELL_TYPES) else None
        )

    def integers(self, tag: Tag) -> np.ndarray:
        values = self.tags.get(tag)
        is_integer = values is not None and values.dtype.kind in "iu"
        return values.astype(np.int64) if is_integer else np.empty(0, np.int64)

    def number(self, tag: Tag, default: int | None = None) -> int | None:
        values = self.integers(tag)
        return int(values[0]) if values.size else default

    def reals(self, tag: Tag) -> list[float] | None:
        return self.tags[tag].astype(np.float64).tolist() if tag in self.tags else None

    def text(self, tag: Tag) -> bytes:
        return self.tags[tag].tobytes().rstrip(b"\0") if tag in self.tags else b""

    def geo_keys(self) -> dict[int, int]:
        """Return the GeoKeys whose values are stored inline as integers."""
        keys = self.integers(Tag.GEO_KEYS)[4:]
        entries = keys[: len(keys) // 4 * 4].reshape(-1, 4).tolist()
        return {key: value for key, location, _, value in entries if location == 0}

    def nodata(self) -> float | None:
        try:
            value = float(self.text(Tag.NODATA))
        except ValueError:
            return None
        with np.errstate(over="ignore"):
            return float(np.float32(value)) if self.cell_type == "float32" else value

    def color_map(self) -> np.ndarray | None:
        """Return the palette as opaque packed RGBA values, using each channel's high byte."""
        if Tag.COLOR_MAP not in self.tags:
            return None
        channels = self.integers(Tag.COLOR_MAP) >> 8 & 255
        red, green, blue = np.split(channels[: len(channels) // 3 * 3], 3)
        return red << 24 | green << 16 | blue << 8 | 255

    def items(self) -> dict[tuple[int | None, str], str]:
        """Return metadata items keyed by (band, name); band is None for file-level items."""
        try:
            root = ElementTree.fromstring(self.text(Tag.METADATA).decode())
        except (ElementTree.ParseError, ValueError):
            return {}
        items = {}
        for item in root.iter("Item"):
            name, band = item.get("name"), item.get("sample")
            if name is not None and (
                band is None or band.isdecimal() and len(band) < 10
            ):
                items[band and int(band), name] = "".join(item.itertext())
        return items


class TiffFile:
    """An open TIFF file with its IFDs parsed. Pixels are read on demand.

    Set ``checked`` for a previously validated file to skip block bounds checks, which makes the
    cost of opening it independent of its size. ``read_ahead`` is the minimum number of bytes to
    fetch per request, which reduces requests when reading many adjacent blocks.
    """

    def __init__(
        self, source: pa.NativeFile, checked: bool = False, read_ahead: int = 0
    ):
        self._source, self.size = source, source.size()
        self._checked = checked
        self._read_ahead = read_ahead
        self._buffer_start, self._buffer = 0, source.read_at(
            min(self.size, _HEADER_READ_BYTES), 0
        )
        if self.size < 8 or self._buffer[:4] not in _SIGNATURES:
            raise NotTiffError("no TIFF signature")
        self._order, self.big = _SIGNATURES[self._buffer[:4]]
        self._word = "Q" if self.big else "I"
        self.images: list[Image] = []
        offset = self._unpack(self._word, 8 if self.big else 4)
        seen = set()
        while offset:
            if offset in seen:
                raise MalformedTiffError("the directories form a loop")
            seen.add(offset)
            offset = self._read_directory(offset)
        if not self.images:
            raise MalformedTiffError("there is no directory")

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length > self.size:
            raise MalformedTiffError("the file is cut off")
        if (
            length
            and not 0 <= offset - self._buffer_start <= len(self._buffer) - length
        ):
            fetch_size = min(max(length, self._read_ahead), self.size - offset)
            self._buffer_start, self._buffer = offset, self._source.read_at(
                fetch_size, offset
            )
        start = offset - self._buffer_start
        return self._buffer[start : start + length]

    def _unpack(self, format_code: str, offset: int) -> int:
        layout = struct.Struct(self._order + format_code)
        return layout.unpack(self._read(offset, layout.size))[0]

    def _read_directory(self, offset: int) -> int:
        """Parse the IFD at ``offset``, append it to ``images`` and return the next IFD's offset."""
        word = struct.Struct(self._order + self._word)
        entry = struct.Struct(f"{self._order}HH{self._word}{word.size}s")
        length = entry.size * self._unpack("Q" if self.big else "H", offset)
        offset += 8 if self.big else 2
        tags, paged_tables = {}, {}
        for tag, field_type, count, value in entry.iter_unpack(
            self._read(offset, length)
        ):
            if field_type not in FIELD_TYPES:
                continue
            dtype = np.dtype(self._order + FIELD_TYPES[field_type])
            size, (value_offset,) = count * dtype.itemsize, word.unpack(value)
            if self._checked and tag in _BLOCK_TABLES and count > _PAGE_ENTRIES:
                paged_tables[tag] = _PagedTable(self._read, value_offset, dtype, count)
            else:
                data = (
                    value[:size]
                    if size <= word.size
                    else self._read(value_offset, size)
                )
                tags[tag] = np.frombuffer(data, dtype.base)
        image = Image(tags, paged_tables)
        if not self._checked:
            remaining_bytes = self.size - image.offsets
            if (
                (image.offsets < 0)
                | (image.sizes < 0)
                | (image.sizes > remaining_bytes)
            ).any():
                raise MalformedTiffError("a pixel block lies outside the file")
        self.images.append(image)
        return self._unpack(self._word, offset + length)

    def read_block(
        self, image: Image, index: int, start_row: int, end_row: int
    ) -> np.ndarray:
        """Read rows ``[start_row, end_row)`` of a block as a (rows, cols, bands) array.

        Raises ``ValueError`` if any part of the block fails to decode, even outside those rows.
        """
        dtype = np.dtype(image.cell_type).newbyteorder(self._order)
        row_bytes = image.block_cols * image.block_bands * dtype.itemsize
        rows = image.block_rows
        if not image.tiled:
            rows = min(rows, image.rows - index % image.blocks_down * rows)
        if index >= len(image.offsets) or image.predictor not in (1, 2, 3):
            raise ValueError("the block is absent or has an unknown predictor")
        offset = int(image.offsets[index])
        size = int(image.sizes[index])
        start = start_row * row_bytes
        stop = end_row * row_bytes
        if image.compression == UNCOMPRESSED:
            data = self._read(offset + start, stop - start)
        else:
            data = DECOMPRESSORS[image.compression](
                self._read(offset, size), rows * row_bytes
            )
            size = len(data)
            data = memoryview(data)[start:stop]
        if size < rows * row_bytes:
            raise ValueError("the block holds too few bytes")
        shape = (end_row - start_row, image.block_cols, image.block_bands)
        return _undo_predictor(data, dtype, shape, image.predictor)

    def read_window(
        self,
        image: Image,
        bands: list[int],
        west: int,
        north: int,
        east: int,
        south: int,
    ) -> np.ndarray:
        """Read a pixel window within the image bounds as a (bands, rows, cols) array."""
        bounds = west, north, east, south
        if image.planar:
            return np.concatenate(
                [self._read_plane(image, band, [0], *bounds) for band in bands]
            )
        return self._read_plane(image, 0, bands, *bounds)

    def _read_plane(
        self, image: Image, plane: int, bands: list[int], *bounds: int
    ) -> np.ndarray:
        (west, north, east, south), width, height = (
            bounds,
            image.block_cols,
            image.block_rows,
        )
        window = np.empty((len(bands), south - north, east - west), image.cell_type)
        for top in range(north // height * height, south, height):
            first_block = (
                plane * image.blocks_down + top // height
            ) * image.blocks_across
            y0, y1 = max(north, top), min(south, top + height)
            for left in range(west // width * width, east, width):
                x0, x1 = max(west, left), min(east, left + width)
                block = self.read_block(
                    image, first_block + left // width, y0 - top, y1 - top
                )
                cropped = block[:, x0 - left : x1 - left, bands].transpose(2, 0, 1)
                window[:, y0 - north : y1 - north, x0 - west : x1 - west] = cropped
        return window


def _undo_predictor(
    data, dtype: np.dtype, shape: tuple[int, ...], predictor: int
) -> np.ndarray:
    rows, cols, bands = shape
    if predictor == 2:
        deltas = np.frombuffer(data, f"{dtype.str[0]}u{dtype.itemsize}").reshape(shape)
        return deltas.cumsum(axis=1, dtype=f"u{dtype.itemsize}").view(
            dtype.newbyteorder("=")
        )
    if predictor == 3:
        # Floating-point predictor: each row holds delta-encoded byte planes, most significant first.
        deltas = np.frombuffer(data, np.uint8).reshape(
            rows, cols * dtype.itemsize, bands
        )
        planes = deltas.cumsum(axis=1, dtype=np.uint8).reshape(
            rows, dtype.itemsize, cols * bands
        )
        data = planes.transpose(0, 2, 1).tobytes()
        dtype = dtype.newbyteorder(">")
    return np.frombuffer(data, dtype).reshape(shape)

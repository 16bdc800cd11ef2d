"""A simple TIFF writer, independent of the library, for building test files in many layouts."""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

_STRUCT_FORMAT_CODES = {2: "B", 3: "H", 4: "I", 12: "d", 16: "Q"}


@dataclass
class Tiff:
    """A (bands, rows, cols) image with its georeferencing and TIFF encoding options."""

    samples: np.ndarray
    xmin: float = 1000.3
    ymax: float = 2000.7
    cell_width: float = 5.0
    cell_height: float = 5.0
    epsg: int | None = 3857
    nodata: float | None = None
    placement: str | None = "tie"
    cell_centres: bool = False
    order: str = "<"
    big: bool = False
    compression: int = 1
    predictor: int = 1
    planar: bool = False
    tile: int | None = None
    strip_rows: int = 7
    color_space: int = 1
    color_map: list[tuple[int, int, int]] | None = None
    xml: str | None = None
    overviews: list[np.ndarray] = field(default_factory=list)
    garbled_image: int | None = None

    @property
    def crs(self) -> str:
        return f"EPSG:{self.epsg}"

    def cells(self, image_index: int = 0) -> np.ndarray:
        """Return the base image or an overview as float64, with NaN for nodata."""
        cells = [self.samples, *self.overviews][image_index].astype(float)
        return np.where(np.isfinite(cells) & (cells != self.nodata), cells, np.nan)

    def encode(self) -> bytes:
        """Encode the file with each IFD after its pixel data, the worst case for range reads."""
        offset_format = self.order + ("Q" if self.big else "I")
        version = struct.pack(self.order + "HHH", 43, 8, 0) if self.big else None
        output = bytearray(b"II" if self.order == "<" else b"MM")
        output += version or struct.pack(self.order + "H", 42)
        ifd_pointer_pos = len(output)
        output += struct.pack(offset_format, 0)
        for index, samples in enumerate([self.samples, *self.overviews]):
            offsets, sizes = [], []
            for block in self._blocks(samples):
                offsets.append(len(output))
                sizes.append(len(block))
                output += block
            if index == self.garbled_image:
                output[offsets[-1] :] = b"\xff" * sizes[-1]
            tags = self._image_tags(samples, offsets, sizes) | (
                {} if index else self._file_tags()
            )
            entries = b"".join(
                self._entry(output, tag, *tags[tag]) for tag in sorted(tags)
            )
            struct.pack_into(offset_format, output, ifd_pointer_pos, len(output))
            output += (
                struct.pack(self.order + ("Q" if self.big else "H"), len(tags))
                + entries
            )
            ifd_pointer_pos = len(output)
            output += struct.pack(offset_format, 0)
        return bytes(output)

    def _entry(self, output: bytearray, tag: int, field_type: int, values) -> bytes:
        offset_code, width = ("Q", 8) if self.big else ("I", 4)
        data = struct.pack(
            f"{self.order}{len(values)}{_STRUCT_FORMAT_CODES[field_type]}", *values
        )
        if len(data) > width:
            offset = len(output)
            output += data
            data = struct.pack(self.order + offset_code, offset)
        return struct.pack(
            f"{self.order}HH{offset_code}{width}s", tag, field_type, len(values), data
        )

    def _image_tags(
        self, samples: np.ndarray, offsets: list[int], sizes: list[int]
    ) -> dict:
        bands, rows, cols = samples.shape
        long_type = 16 if self.big else 4
        tags = {
            256: (4, [cols]),
            257: (4, [rows]),
            258: (3, [8 * samples.itemsize] * bands),
            259: (3, [self.compression]),
            262: (3, [self.color_space]),
            277: (3, [bands]),
            284: (3, [2 if self.planar else 1]),
            317: (3, [self.predictor]),
            339: (3, ["uif".index(samples.dtype.kind) + 1] * bands),
        }
        if self.tile:
            tile_size = 3, [self.tile]
            return tags | {
                322: tile_size,
                323: tile_size,
                324: (long_type, offsets),
                325: (long_type, sizes),
            }
        return tags | {
            273: (long_type, offsets),
            278: (4, [self.strip_rows]),
            279: (long_type, sizes),
        }

    def _file_tags(self) -> dict:
        width = self.cell_width
        height = self.cell_height
        tags = {}
        x = self.xmin + self.cell_centres * width / 2
        y = self.ymax - self.cell_centres * height / 2
        if self.placement == "tie":
            tags |= {33550: (12, [width, height, 0]), 33922: (12, [0, 0, 0, x, y, 0])}
        elif self.placement == "inner tie":
            tiepoint = [2, 3, 0, x + 2 * width, y - 3 * height, 0]
            tags |= {33550: (12, [width, height, 0]), 33922: (12, tiepoint)}
        elif self.placement:
            rotation = 0.5 * (self.placement == "rotated")
            tags[34264] = 12, [
                width,
                rotation,
                0,
                x,
                rotation,
                -height,
                0,
                y,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                1,
            ]
        if self.epsg:
            geo_keys = [
                1025,
                0,
                1,
                1 + self.cell_centres,
                2048 if self.epsg == 4326 else 3072,
                0,
                1,
            ]
            tags[34735] = 3, [1, 1, 0, 2, *geo_keys, self.epsg]
        if self.nodata is not None:
            tags[42113] = 2, f"{self.nodata}\0".encode()
        if self.xml is not None:
            tags[42112] = 2, f"{self.xml}\0".encode()
        if self.color_map:
            tags[320] = 3, [
                256 * level + 77
                for channel in zip(*self.color_map)
                for level in channel
            ]
        return tags

    def _blocks(self, samples: np.ndarray):
        _, rows, cols = samples.shape
        pixels = samples.transpose(1, 2, 0)
        height, width = (self.tile, self.tile) if self.tile else (self.strip_rows, cols)
        if self.tile:
            pixels = np.pad(pixels, ((0, -rows % height), (0, -cols % width), (0, 0)))
        compressors = {5: lzw, 8: zlib.compress, 32946: zlib.compress, 32773: packbits}
        for plane in np.split(pixels, len(samples) if self.planar else 1, axis=2):
            for top in range(0, rows, height):
                for left in range(0, cols, width):
                    scanlines = plane[top : top + height, left : left + width]
                    data = b"".join(map(self._line_bytes, scanlines))
                    yield compressors.get(self.compression, bytes)(data)

    def _line_bytes(self, scanline: np.ndarray) -> bytes:
        bands = scanline.shape[1]
        if self.predictor == 3:
            raw_bytes = np.frombuffer(
                scanline.astype(scanline.dtype.newbyteorder(">")).tobytes(), np.uint8
            )
            scanline = raw_bytes.reshape(-1, scanline.itemsize).T.reshape(-1, bands)
        if self.predictor > 1:
            scanline = np.concatenate([scanline[:1], scanline[1:] - scanline[:-1]])
        return scanline.astype(scanline.dtype.newbyteorder(self.order)).tobytes()


def lzw(data: bytes) -> bytes:
    table, bits, prefix = {}, [f"{256:09b}"], b""

    def emit(code: int) -> None:
        bits.append(f"{code:0{(258 + len(table)).bit_length()}b}")

    for byte in data:
        candidate = prefix + bytes([byte])
        if len(candidate) == 1 or candidate in table:
            prefix = candidate
            continue
        emit(table.get(prefix, prefix[0]))
        table[candidate] = 258 + len(table)
        if 258 + len(table) == 4094:
            emit(256)
            table.clear()
        prefix = bytes([byte])
    emit(table.get(prefix, prefix[0]))
    table[b""] = 0
    emit(257)
    bit_string = "".join(bits)
    bit_string += "0" * (-len(bit_string) % 8)
    return int(bit_string, 2).to_bytes(len(bit_string) // 8)


def packbits(data: bytes) -> bytes:
    output = bytearray()
    for start in range(0, len(data), 128):
        chunk = data[start : start + 128]
        runs = [(byte, len(list(run))) for byte, run in groupby(chunk)]
        if len(runs) > len(chunk) // 2:
            output += bytes([len(chunk) - 1]) + chunk
        else:
            output += b"".join(
                bytes([(257 - count) % 256, byte]) for byte, count in runs
            )
    return bytes(output)

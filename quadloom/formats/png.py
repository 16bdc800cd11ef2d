"""RGBA PNG encoding from independently compressed horizontal strips."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

MEDIA_TYPE = "image/png"
MAX_SIDE = 2**31 - 1

# A strip starts with the Adler-32 checksum and the length of its uncompressed scanlines.
_STRIP_HEADER = struct.Struct(">HHQ")
_ADLER_MODULUS = 65521
_FILTER_SUB = 1


def encode_strip(pixels: np.ndarray) -> bytes:
    """Compress full rows of RGBA pixels into a strip for ``assemble_png``."""
    _, rows, cols = pixels.shape
    scanlines = np.full((rows, 1 + 4 * cols), _FILTER_SUB, np.uint8)
    for index, channel in enumerate(pixels):
        scanlines[:, 1 + index] = channel[:, 0]
        scanlines[:, 5 + index :: 4] = channel[:, 1:] - channel[:, :-1]
    compressor = zlib.compressobj(1, wbits=-15)
    header = _STRIP_HEADER.pack(
        *divmod(zlib.adler32(scanlines), 1 << 16), scanlines.size
    )
    return header + compressor.compress(scanlines) + compressor.flush(zlib.Z_SYNC_FLUSH)


def assemble_png(strips: Sequence[bytes], width: int, height: int) -> bytes:
    """Assemble a PNG from encoded strips ordered top to bottom."""
    adler_high, adler_low, parts = 0, 1, [b"\x78\x01"]
    for strip in strips:
        strip_high, strip_low, length = _STRIP_HEADER.unpack_from(strip)
        adler_high = (
            adler_high + strip_high + length * (adler_low - 1)
        ) % _ADLER_MODULUS
        adler_low = (adler_low + strip_low - 1) % _ADLER_MODULUS
        parts.append(strip[_STRIP_HEADER.size :])
    # An empty final block ends the Deflate stream.
    parts.append(b"\x03\x00" + struct.pack(">HH", adler_high, adler_low))
    header = _encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + _encode_chunk(b"IDAT", b"".join(parts))
        + _encode_chunk(b"IEND", b"")
    )


def encode(pixels: np.ndarray) -> bytes:
    """Encode RGBA pixels as a complete PNG."""
    return assemble_png([encode_strip(pixels)], pixels.shape[2], pixels.shape[1])


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    checksum = zlib.crc32(data, zlib.crc32(chunk_type))
    return (
        struct.pack(">I", len(data)) + chunk_type + data + struct.pack(">I", checksum)
    )

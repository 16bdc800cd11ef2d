"""TIFF block decompressors. Each function raises ``ValueError`` on corrupt data."""

from __future__ import annotations

import zlib

import numpy as np

_CLEAR, _END = 256, 257

# After a clear code, LZW codes widen at fixed positions, so a whole run can be unpacked at once.
_CODE_WIDTHS = np.repeat([9, 10, 11, 12], [254, 512, 1024, 3072])
_CODE_ENDS = np.cumsum(_CODE_WIDTHS)


def inflate(data: bytes, size: int) -> bytes:
    """Decompress Deflate data, discarding output beyond ``size`` but verifying the checksum."""
    decompressor = zlib.decompressobj()
    try:
        output = decompressor.decompress(data, size)
        while not decompressor.eof and decompressor.decompress(
            decompressor.unconsumed_tail, 1 << 20
        ):
            pass
    except zlib.error as error:
        raise ValueError(str(error)) from error
    if not decompressor.eof:
        raise ValueError("the Deflate stream is cut off")
    return output


def expand_lzw(data: bytes, size: int) -> bytes:
    """Decompress LZW data (TIFF 6.0, section 13)."""
    buffer = np.frombuffer(data + b"\0\0", np.uint8)
    output, bit_position = bytearray(), 0
    while len(output) < size:
        count = np.searchsorted(_CODE_ENDS, 8 * len(data) - bit_position, side="right")
        widths = _CODE_WIDTHS[:count]
        byte_offsets, bit_offsets = np.divmod(
            bit_position + _CODE_ENDS[:count] - widths, 8
        )
        words = sum(
            buffer[byte_offsets + i].astype(np.int64) << (16 - 8 * i) for i in range(3)
        )
        codes = (words >> (24 - bit_offsets - widths)) & ((1 << widths) - 1)
        stop_indices = np.flatnonzero((codes == _CLEAR) | (codes == _END))
        output += _decode_lzw_codes(
            codes[: stop_indices[0] if stop_indices.size else count]
        )
        if not stop_indices.size or codes[stop_indices[0]] == _END:
            break
        bit_position += int(_CODE_ENDS[stop_indices[0]])
    return bytes(output)


def _decode_lzw_codes(codes: np.ndarray) -> bytes:
    """Decode the run of LZW codes that follows a clear code.

    The k-th new code represents the run's k-th string plus the next byte. Every output byte is thus
    a literal or a back-reference, and pointer jumping resolves all back-references at once.
    """
    indices = np.arange(len(codes))
    is_reference = codes > _END
    parents = np.where(is_reference, codes - _END - 1, indices)
    if (is_reference & (parents >= indices)).any():
        raise ValueError("an LZW code is used before it is defined")
    depths = is_reference.astype(np.int64)
    ancestors = parents
    while is_reference[ancestors].any():
        depths = depths + depths[ancestors]
        ancestors = ancestors[ancestors]
    lengths = depths + 1
    starts = lengths.cumsum() - lengths
    sources = np.arange(lengths.sum()) + np.repeat(starts[parents] - starts, lengths)
    for _ in range(int(2 * depths.max(initial=0)).bit_length()):
        sources = sources[sources]
    return np.repeat(codes.astype(np.uint8), lengths)[sources].tobytes()


def expand_packbits(data: bytes, size: int) -> bytes:
    """Decompress PackBits data (TIFF 6.0, section 9)."""
    output, position = bytearray(), 0
    while position < len(data) and len(output) < size:
        control = data[position]
        position += 1
        if control < 128:
            output += data[position : position + control + 1]
            position += control + 1
        elif control > 128:
            output += data[position : position + 1] * (257 - control)
            position += 1
    return bytes(output)


# TIFF compression codes.
UNCOMPRESSED = 1
DECOMPRESSORS = {5: expand_lzw, 8: inflate, 32773: expand_packbits, 32946: inflate}

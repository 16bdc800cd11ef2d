"""Test TIFF decoding against an independent writer, and the encoders against the JDK's decoders."""

import io
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadloom.formats import compression, png
from quadloom.formats.tiff import MalformedTiffError, NotTiffError, TiffFile
from quadloom.formats.tiff_writer import encode_tiff
from quadloom.raster.tile import Tile
from quadloom.schema import CELL_TYPES
from tests.support.java_images import decode_image
from tests.support.tiff_builder import Tiff, lzw, packbits


def make_random_array(shape, cell_type="uint8", seed=0):
    num_bytes = int(np.prod(shape)) * np.dtype(cell_type).itemsize
    return np.frombuffer(
        np.random.default_rng(seed).bytes(num_bytes), cell_type
    ).reshape(shape)


def open_tiff_bytes(content: bytes) -> TiffFile:
    return TiffFile(pa.BufferReader(content))


@st.composite
def stored_images(draw):
    cell_type = draw(st.sampled_from(CELL_TYPES))
    shape = (
        draw(st.sampled_from([1, 3, 4])),
        draw(st.integers(1, 40)),
        draw(st.integers(1, 40)),
    )
    return Tiff(
        make_random_array(shape, cell_type),
        order=draw(st.sampled_from("<>")),
        big=draw(st.booleans()),
        compression=draw(st.sampled_from([1, 5, 8, 32773, 32946])),
        predictor=draw(st.sampled_from([1, 3 if cell_type.startswith("float") else 2])),
        planar=draw(st.booleans()),
        tile=draw(st.sampled_from([None, 16])),
        strip_rows=draw(st.sampled_from([1, 7, 2**32 - 1])),
    )


@given(stored_images(), st.data())
@settings(max_examples=300, deadline=None)
def test_read_window_round_trips_for_any_layout(source_image, data):
    bands, rows, cols = source_image.samples.shape
    left = data.draw(st.integers(0, cols - 1))
    top = data.draw(st.integers(0, rows - 1))
    right = data.draw(st.integers(left + 1, cols))
    bottom = data.draw(st.integers(top + 1, rows))
    band_indices = data.draw(
        st.lists(st.integers(0, bands - 1), min_size=1, max_size=4)
    )
    tiff = open_tiff_bytes(source_image.encode())
    window = tiff.read_window(tiff.images[0], band_indices, left, top, right, bottom)
    assert (
        window.tobytes()
        == source_image.samples[band_indices, top:bottom, left:right].tobytes()
    )


@pytest.mark.parametrize(
    "code, predictor", [(1, 1), (5, 1), (5, 2), (8, 2), (32773, 1)]
)
def test_jdk_decodes_tiff_builder_output(spark, code, predictor):
    samples = make_random_array((3, 90, 128)) // 64
    source_image = Tiff(
        samples, compression=code, predictor=predictor, strip_rows=90, color_space=2
    )
    np.testing.assert_array_equal(decode_image(spark, source_image.encode()), samples)


@pytest.mark.parametrize(
    "data",
    [b"a", b"a" * 90_000, make_random_array(40_000).tobytes(), b"abcabd" * 9000],
    ids=len,
)
def test_decompresses_long_streams(data):
    assert compression.expand_lzw(lzw(data), len(data)) == data
    assert compression.expand_packbits(packbits(data), len(data)) == data
    assert compression.inflate(zlib.compress(data + b"padding"), len(data)) == data


def test_packbits_skips_noop_byte():
    assert compression.expand_packbits(b"\x80\x01ab\x80\xfec", 5) == b"abccc"


def test_inflate_rejects_truncated_or_corrupt_stream():
    stream = zlib.compress(b"abc" * 100)
    for invalid_stream in (stream[:-2], stream[:-1] + bytes([stream[-1] ^ 1])):
        with pytest.raises(ValueError):
            compression.inflate(invalid_stream, 300)


@given(
    st.booleans(),
    st.lists(st.tuples(st.integers(0, 9999), st.integers(0, 255)), max_size=6),
)
@settings(max_examples=500, deadline=None)
def test_corrupt_ifds_raise_only_declared_errors(is_bigtiff, mutations):
    # Simulate corruption by overwriting a few bytes of a small file.
    content = bytearray(
        Tiff(
            make_random_array((1, 3, 3)), big=is_bigtiff, nodata=0, xml="<a/>"
        ).encode()
    )
    for position, value in mutations:
        content[position % len(content)] = value
    try:
        image = open_tiff_bytes(bytes(content)).images[0]
    except (NotTiffError, MalformedTiffError):
        return
    assert image.cols > 0 and isinstance(image.geo_keys() | image.items(), dict)
    assert image.nodata() is None or isinstance(image.nodata(), float)


def test_read_window_fetches_small_fraction_of_file_with_many_blocks():
    class CountingBytesIO(io.BytesIO):
        fetched = 0

        def read(self, size=-1):
            self.fetched += size
            return super().read(size)

    samples = make_random_array((1, 60_000, 3))
    source = CountingBytesIO(Tiff(samples, strip_rows=1, big=True).encode())
    tiff = TiffFile(pa.PythonFile(source, "r"), checked=True, read_ahead=256)
    for top in (2040, 59_980):
        window = tiff.read_window(tiff.images[0], [0], 0, top, 3, top + 20)
        np.testing.assert_array_equal(window, samples[:, top : top + 20])
    assert 0 < source.fetched < tiff.size / 10


def test_rejects_cyclic_ifd_chain():
    content = Tiff(make_random_array((1, 3, 3))).encode()
    with pytest.raises(MalformedTiffError, match="loop"):
        open_tiff_bytes(content[:-4] + content[4:8])


@pytest.mark.parametrize("shape", [(4, 1, 1), (4, 5, 3), (4, 70, 130)])
def test_png_round_trips_whole_or_in_strips(spark, shape):
    pixels = make_random_array(shape)
    strips = [
        png.encode_strip(pixels[:, top : top + 3]) for top in range(0, shape[1], 3)
    ]
    for content in (png.encode(pixels), png.assemble_png(strips, shape[2], shape[1])):
        np.testing.assert_array_equal(decode_image(spark, content), pixels)
        assert len(zlib.decompress(content[41:-16])) == pixels.size + shape[1]


def test_encode_tiff_round_trips_and_writes_ifds_first(spark):
    cells = np.random.default_rng(0).normal(size=(1, 16, 16))
    images = [{(1, 0): Tile.of(cells, "float64")}, {(0, 0): Tile.of(-cells, "float64")}]
    content = encode_tiff(images, 16, 100.0, 200.0, 2.5)
    expected = np.full((1, 32, 32), np.nan)
    expected[:, :16, 16:] = cells
    np.testing.assert_array_equal(decode_image(spark, content), expected)
    tiff = open_tiff_bytes(content)
    np.testing.assert_array_equal(
        tiff.read_window(tiff.images[1], [0], 0, 0, 16, 16), -cells
    )
    assert np.isnan(tiff.images[0].nodata()) and tiff.images[0].geo_keys()[3072] == 3857
    first_block_offset = min(image.offsets.min() for image in tiff.images)
    assert content.rindex(struct.pack("<HHI", 42113, 2, 4)) < first_block_offset

"""Test the GeoTIFF reader on synthetic input files."""

from pathlib import Path

import numpy as np
import pytest
from quadloom.queries.requests import serve_tiles_from_geotiffs
from quadloom.schema import CHUNK_KEY
from quadloom.sources import geotiff
from quadloom.sources.delivery import list_files
from tests.support.awkward import delivery
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.rows import assert_tiles_equal, collect_tiles
from tests.support.tiff_builder import Tiff


def get_well_formed_tiffs():
    return [(file.file_id, file.tiff) for file in delivery() if file.tiff]


def select_overview(tiff, factor):
    rows, cols = (max(1, side // factor) for side in tiff.samples.shape[1:])
    images = enumerate([tiff.samples, *tiff.overviews])
    candidates = [
        (image[0].size, i, image)
        for i, image in images
        if image.shape[1] >= rows and image.shape[2] >= cols
    ]
    return min(candidates)[1], rows, cols


def read_half_resolution(tiff):
    index, rows, cols = select_overview(tiff, 2)
    cells = tiff.cells(index)
    ys = [(2 * j + 1) * cells.shape[1] // (2 * rows) for j in range(rows)]
    xs = [(2 * i + 1) * cells.shape[2] // (2 * cols) for i in range(cols)]
    return cells[:, ys][:, :, xs]


@pytest.mark.parametrize(
    "layout", [{"tile": 16}, {"strip_rows": 5}, {"strip_rows": 999, "compression": 1}]
)
def test_large_file_is_validated_and_read_in_windows(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(geotiff, "WINDOW_SIDE", 20)
    monkeypatch.setattr(geotiff, "CELLS_PER_CHECK", 1000)
    samples = np.random.default_rng(0).integers(0, 999, (2, 70, 55)).astype("uint16")
    tiff_options = {"compression": 8} | layout
    (tmp_path / "my layer").mkdir()
    (tmp_path / "my layer" / "good ü%20.tif").write_bytes(
        Tiff(samples, **tiff_options).encode()
    )
    (tmp_path / "my layer" / "bad.tif").write_bytes(
        Tiff(samples, compression=8, garbled_image=0).encode()
    )
    validation_df = geotiff.validate_files(list_files(spark, tmp_path))
    assert_rows_equal(
        validation_df.select("layer", "path", "status").collect(),
        [
            ("my layer", "my layer/good ü%20.tif", "ok"),
            ("my layer", "my layer/bad.tif", "bad_pixels"),
        ],
    )
    valid_df = validation_df.filter("status = 'ok'")
    assert geotiff.explode_windows(valid_df, 12).count() >= 4
    chunks_df = geotiff.read_geotiffs(
        spark, tmp_path, tmp_path / "_bad", bands=[1], chunk_size=12
    )
    chunks = collect_tiles(chunks_df, CHUNK_KEY[1:])
    expected = {
        (i, j): samples[1, 12 * j :, 12 * i :][:12, :12]
        for i in range(5)
        for j in range(6)
    }
    assert_tiles_equal(chunks, expected)

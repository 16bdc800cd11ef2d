"""Tests for hot tiles with nodata cells and more fragments than fit in one merge batch."""

import numpy as np
import pytest

from quadloom.queries import catalog, requests, streams, tiling
from quadloom.schema import HALF_WORLD_METRES
from tests.support.compare import run_sql
from tests.support.plans import session_settings
from tests.support.rows import START_TIME, make_chunk_rows, tile_row, write_tables
from tests.support.tiff_builder import Tiff

# A 256x256 tile is merged every few fragments, so this many images takes several merge passes.
IMAGE_COUNT = 24
HOT_TILE_KEY = ("plain", 15, 16384, 16384)
CELL_SIZE = HALF_WORLD_METRES / 2**22
TILE_REQUEST = {"request_id": 1, "layer": "plain", "path": "/tms/15/16384/16384"}
# The merged diagonal holds 1 to IMAGE_COUNT; the top-priority fragment sets the bottom-right cell.
EXPECTED_TOTAL = sum(range(1, IMAGE_COUNT + 1))
EXPECTED_WEIGHTED_SUM = sum(
    (index + 1) * (257 * index + 1) for index in range(IMAGE_COUNT)
)
CORNER_WEIGHT = 256 * 256


def make_sparse_image(index):
    """Build a nodata image with only a unique diagonal cell and the shared bottom-right cell set."""
    cells = np.full((1, 256, 256), np.nan)
    cells[0, index, index] = cells[0, -1, -1] = index + 1
    return cells


@pytest.fixture(autouse=True)
def fragments_meet_in_one_task(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        yield


@pytest.fixture(scope="module")
def overlapping(spark, tmp_path_factory):
    chunks = [
        chunk
        for index in range(IMAGE_COUNT)
        for chunk in make_chunk_rows(
            make_sparse_image(index), 256, (0, 0), CELL_SIZE, source_id=index
        )
    ]
    tables_dir = tmp_path_factory.mktemp("overlapping")
    return write_tables(tables_dir, raster_chunks=chunks, tile_requests=[TILE_REQUEST])


def test_exports_tile_with_many_overlapping_sources(spark, overlapping):
    (row,) = requests.export_tiles_jpeg(spark, overlapping).collect()
    assert (*row[:4], row.grey_sum, row.weighted) == (
        *HOT_TILE_KEY,
        EXPECTED_TOTAL + 1,
        EXPECTED_WEIGHTED_SUM + CORNER_WEIGHT,
    )


def expected_grey_response():
    values = {257 * index + 1: index + 1 for index in range(IMAGE_COUNT)} | {
        CORNER_WEIGHT: 1
    }
    colors = {position: value * 0x01010100 + 255 for position, value in values.items()}
    weighted = sum(position * color for position, color in colors.items())
    return 1, "ok", "image/jpeg", IMAGE_COUNT + 1, sum(colors.values()), weighted


def test_serves_tile_with_many_overlapping_geotiffs(spark, tmp_path):
    files = [
        {
            "file_id": index,
            "path": f"plain/{index}.tif",
            "layer": "plain",
            "modified_at": START_TIME,
            "content": Tiff(
                make_sparse_image(index).astype("float32"), 0, 0, CELL_SIZE, CELL_SIZE
            ).encode(),
        }
        for index in range(IMAGE_COUNT)
    ]
    tables_dir = write_tables(
        tmp_path, geotiff_files=files, tile_requests=[TILE_REQUEST]
    )
    assert requests.serve_tiles_from_geotiffs(spark, tables_dir).collect() == [
        expected_grey_response()
    ]


@pytest.fixture(scope="module")
def burst(spark, tmp_path_factory):
    """Write patches for one key, each sent three times, and a stored tile with 100 at position 3."""
    patches = [
        tile_row(*HOT_TILE_KEY, make_sparse_image(index))
        | {"update_id": index, "kind": "patch", "issued_at": START_TIME}
        for index in range(IMAGE_COUNT)
    ]
    stored_cells = np.full((256, 256), np.nan)
    stored_cells[0, 0] = stored_cells[0, 2] = 100
    tables_dir = tmp_path_factory.mktemp("burst")
    return write_tables(
        tables_dir,
        layer_tiles=[tile_row(*HOT_TILE_KEY, stored_cells)],
        tile_updates=patches * 3,
    )


def test_merges_many_patches_for_one_key(spark, burst):
    merged_rows = tiling.merge_tile_fragments(spark, burst).collect()
    assert merged_rows == [
        (
            *HOT_TILE_KEY,
            0,
            IMAGE_COUNT,
            IMAGE_COUNT + 1,
            EXPECTED_TOTAL + 1,
            EXPECTED_WEIGHTED_SUM + CORNER_WEIGHT,
        )
    ]


def test_serves_tile_with_many_overlapping_sources(spark, overlapping):
    assert requests.serve_tiles_on_demand(spark, overlapping).collect() == [
        expected_grey_response()
    ]


EXPECTED_PATCHED_CHECKSUMS = (
    IMAGE_COUNT + 2,
    EXPECTED_TOTAL + IMAGE_COUNT + 100,
    EXPECTED_WEIGHTED_SUM + IMAGE_COUNT * CORNER_WEIGHT + 100 * 3,
)


def test_upserts_many_patches_for_one_key(spark, burst):
    assert catalog.upsert_tile_updates(spark, burst).collect() == [
        (*HOT_TILE_KEY, 0, IMAGE_COUNT, *EXPECTED_PATCHED_CHECKSUMS)
    ]


def test_streams_many_patches_for_one_key(spark, burst):
    streamed_rows = streams.stream_tile_updates(spark, burst).collect()
    assert streamed_rows == [
        (*HOT_TILE_KEY, 0, IMAGE_COUNT - 1, *EXPECTED_PATCHED_CHECKSUMS)
    ]

"""Tests for report queries on a small dataset with hand-computed expected results."""

import numpy as np
import pytest

from quadloom.queries import analysis, catalog, coverage, requests
from quadloom.schema import HALF_WORLD_METRES
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_chunk_rows, make_extent, tile_row, write_tables

# At zoom 2 with 2x2-cell tiles, the world grid is 8x8 cells.
CELL_SIZE = HALF_WORLD_METRES / 4


def window(area_id, west, north, east, south, layer="a"):
    bounds = np.array([west - 4, 4 - south, east - 4, 4 - north]) * CELL_SIZE
    return {
        "area_id": area_id,
        "layer": layer,
        "zoom": 2,
        "extent": make_extent(*bounds),
    }


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    tiles = [
        *[tile_row("a", 2, 0, 0, [[1, 2], [3, 4]])] * 2,
        tile_row("a", 2, 1, 0, [[5, None], [9, 9]]),
        tile_row("a", 2, 3, 3, None),
    ]
    image = np.ones((1, 4, 4))
    source_chunks = make_chunk_rows(image, 2, (0, 40), 10)
    chunks = [
        source_chunks[0],
        source_chunks[0],
        source_chunks[1],
        source_chunks[2] | {"tile": None},
    ]
    chunks += make_chunk_rows(image, 4, (30, 70), 10, source_id=2)
    chunks += make_chunk_rows(image, 4, (-40, 40), 10, source_id=3)
    paths = [
        "/tms/2/0/1",
        "/tms/2/0/1",
        "/tms/2/0/0",
        "/tms/3/1/0",
        "/tms/3/1/0",
        "/tms/3/7/7",
    ]
    request_log = [
        {"request_id": i, "layer": "a", "path": path} for i, path in enumerate(paths)
    ]
    metadata = (
        '{"crs": "EPSG:3857", "cell_type": "int8", "tile_size": 2,'
        ' "col_min": 0, "col_max": 0, "row_min": 0, "row_max": 0}'
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        layer_tiles=tiles,
        raster_chunks=chunks,
        tile_requests=request_log + [request_log[2]] * 5,
        query_areas=[
            window(1, 1, 0, 3, 2),
            window(2, 0, 1, 1, 2),
            window(3, 0, 0, 8, 8, "b"),
        ],
        catalog_attributes=[
            {"layer": "a", "zoom": 2, "name": "metadata", "value": metadata}
        ],
    )


def test_extent_query_crops_intersecting_tiles(spark, worked):
    cropped = analysis.query_layer_by_extent(spark, worked)
    assert_rows_equal(
        cropped.select("area_id", "tile_col", "n", "total", "weighted").collect(),
        [
            (1, 0, 2, 6.0, 2 * 2 + 4 * 4.0),
            (1, 1, 2, 14.0, 5 + 9 * 3.0),
            (2, 0, 1, 3.0, 9.0),
        ],
    )


def test_area_statistics_aggregate_across_tile_boundaries(spark, worked):
    assert_rows_equal(
        analysis.area_statistics(spark, worked).collect(),
        [
            (1, 4, 2.0, 9.0, 5.0, 6.5**0.5),
            (2, 1, 3.0, 3.0, 3.0, 0.0),
            (3, 0, *[None] * 4),
        ],
    )


def test_histogram_bins_span_the_value_range_of_the_zoom_level(spark, worked):
    bins = (
        analysis.layer_value_histogram(spark, worked).select("bin", "cells").collect()
    )
    assert_rows_equal(bins, [(0, 1), (32, 1), (64, 1), (96, 1), (128, 1), (255, 2)])


def test_missing_tile_is_upsampled_from_its_parent_quadrant(spark, worked):
    upsampled = requests.serve_ancestor_tiles(spark, worked).collect()
    assert upsampled == [("a", 3, 0, 1, 2, 2, 4, 4 * 3.0, 10 * 3.0)]


def test_hot_tiles_are_ranked_by_distinct_requests(spark, worked):
    hot_tiles = requests.prerender_hot_tiles(spark, worked)
    grey = 0x01010100
    assert_rows_equal(
        hot_tiles.select("rank", "requests", "path", "color_sum").collect(),
        [
            (1, 2, "a/2-1-0.png", 23 * grey + 3 * 255),
            (2, 1, "a/2-0-0.png", 10 * grey + 4 * 255),
        ],
    )


def test_source_overlaps_require_a_positive_intersection_area(spark, worked):
    (overlap,) = coverage.source_overlaps(spark, worked).collect()
    assert overlap == (
        1,
        2,
        "plain",
        "EPSG:3857",
        10 * 10,
        100 / (40 * 20),
        100 / (40 * 40),
    )


def test_imagery_spanning_the_prime_meridian_needs_two_tiles(spark, worked):
    estimates = coverage.plan_pyramid_size(spark, worked).filter("zoom <= 15")
    assert dict(estimates.select("zoom", "tiles").collect()) == {
        z: 1 + (z > 0) for z in range(16)
    }


def test_chunk_audit_distinguishes_duplicate_corrupt_and_missing_chunks(spark, worked):
    complete_source = 1, 0, 0, 16, 16, "ok"
    assert_rows_equal(
        coverage.audit_source_chunks(spark, worked).collect(),
        [
            (1, 3, 1, 1, 8, 16, "incomplete"),
            (2, *complete_source),
            (3, *complete_source),
        ],
    )


def test_catalog_audit_detects_stale_metadata(spark, worked):
    (audit_row,) = catalog.audit_catalog(spark, worked).collect()
    assert audit_row == ("a", 2, 3, 1, 1, 0, False, True, 1, 2)

"""Tests for reprojecting, resampling, buffering and tiling chunks."""

from collections import defaultdict

import numpy as np
import pytest

from quadloom.operators import borders, tiling, warp
from quadloom.operators.tiles import filter_valid_chunks
from quadloom.queries import coverage
from quadloom.queries import tiling as queries
from quadloom.schema import CHUNK_KEY, TILE_KEY_SCHEMA
from quadloom.sources.outputs import read_published
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    assert_tiles_equal,
    tile_to_array,
    make_chunk_rows,
    collect_tiles,
    read_rows,
    make_dataframe,
)

REPROJECTED_CRS_CODES = ("EPSG:4326", "EPSG:32720", "EPSG:32660", "EPSG:32601")


def read_valid_chunks_by_source(tables, crs_codes):
    """Return each source's deduplicated valid chunks in row-major order, with decoded ``cells``."""
    sources = defaultdict(dict)
    for row in read_rows(tables, "raster_chunks"):
        row["cells"] = tile_to_array(row["tile"], row["nodata"])
        xmin, ymin, xmax, ymax = bounds = np.array(
            [*(row["extent"] or {}).values()] or [None] * 4, float
        )
        has_valid_extent = np.isfinite(bounds).all() and xmin < xmax and ymin < ymax
        if has_valid_extent and row["cells"] is not None and row["crs"] in crs_codes:
            sources[row["source_id"]][row["chunk_row"], row["chunk_col"]] = row
    return {
        source_id: [chunks[key] for key in sorted(chunks)]
        for source_id, chunks in sources.items()
    }


def make_image(rows=37, cols=41):
    cells = np.random.default_rng(0).integers(1, 256, (2, rows, cols)).astype(float)
    cells[0, 5:9, 10:20] = np.nan
    return cells


def make_valid_chunks(spark, cells, side, **placement):
    return filter_valid_chunks(
        make_dataframe(
            spark, "raster_chunks", make_chunk_rows(cells, side, **placement)
        )
    )


def test_reprojection_matches_brute_force_sampling(spark, awkward, tmp_path):
    expected = []
    for source_id, chunks in read_valid_chunks_by_source(
        awkward, REPROJECTED_CRS_CODES
    ).items():
        first = chunks[0]
        cell_size = (first["extent"]["xmax"] - first["extent"]["xmin"]) / first["tile"][
            "cols"
        ]
        xmin = first["extent"]["xmin"] - first["x_off"] * cell_size
        ymax = first["extent"]["ymax"] + first["y_off"] * cell_size
        for band in range(len(first["cells"])):
            grid, covered_cells = {}, set()
            for chunk in chunks:
                cells = chunk["cells"][band]
                offset = (chunk["x_off"], chunk["y_off"])
                grid |= brute_force.band_to_grid(cells, *offset)
                covered_cells |= brute_force.band_to_grid(
                    np.ones_like(cells), *offset
                ).keys()
            source = brute_force.SourceBand(
                grid, covered_cells, first["crs"], xmin, ymax, cell_size, cell_size
            )
            checksums = brute_force.compute_tile_checksums(
                source.warp(15, 256, "bilinear")
            )
            expected += [(source_id, band, *key, *checksums[key]) for key in checksums]
    assert {0, 2**15 - 1} <= {
        row[2] for row in expected
    }, "a source crosses the antimeridian"
    assert_rows_equal(
        queries.reproject_to_mercator(spark, awkward, tmp_path).collect(),
        expected,
        1e-6,
    )
    unsupported_crs = {row.crs for row in read_published(spark, tmp_path).collect()}
    assert unsupported_crs == {None, "EPSG:3035", "EPSG:32661", "EPSG:4326\n"}


def test_zoom_is_selected_from_projected_cell_size(spark, awkward):
    expected = []
    for source_id, (first, *_) in read_valid_chunks_by_source(
        awkward, (*REPROJECTED_CRS_CODES, "EPSG:3857")
    ).items():
        xmin, _, xmax, ymax = first["extent"].values()
        cell_size = brute_force.mercator_cell_size(
            first["crs"], xmin, xmax, ymax, first["tile"]["cols"]
        )
        expected.append(
            (
                source_id,
                first["layer"],
                cell_size,
                brute_force.select_zoom_level(cell_size),
            )
        )
    assert_rows_equal(coverage.zoom_for_resolution(spark, awkward).collect(), expected)


def test_reproject_any_crs_produces_tileable_chunks(spark, awkward, tmp_path):
    report = {
        row.crs: row
        for row in queries.reproject_any_crs(spark, awkward, tmp_path).collect()
    }
    unknown_statuses = dict.fromkeys([None, "EPSG:32661", "EPSG:4326\n"], "unknown_crs")
    assert {crs: row.status for crs, row in report.items()} == unknown_statuses | {
        "EPSG:3035": "warped"
    }
    tiles = collect_tiles(tiling.tile_to_layout(read_published(spark, tmp_path), 15))
    assert (
        "classes",
        15,
        16839,
        11113,
    ) in tiles, "the tile at 5 degrees east, 50 north"
    assert (
        sum(np.isfinite(cells).sum() for cells in tiles.values())
        == report["EPSG:3035"].n
    )


@pytest.mark.parametrize(
    "operate, keys",
    [
        (lambda chunks: warp.resample_nearest(chunks, 3, chunk_size=8), CHUNK_KEY),
        (lambda chunks: warp.resample_bilinear(chunks, 3.5, chunk_size=16), CHUNK_KEY),
        (lambda chunks: warp.reproject(chunks, 16, "nearest"), CHUNK_KEY),
        (
            lambda chunks: tiling.tile_to_layout(chunks, 19, 32, "bilinear"),
            ["tile_col", "tile_row"],
        ),
    ],
    ids=["shrink", "interpolate", "reproject", "tile"],
)
def test_results_are_independent_of_chunk_size_and_splitting(
    spark, monkeypatch, operate, keys
):
    expected = collect_tiles(operate(make_valid_chunks(spark, make_image(), 64)), keys)
    assert_tiles_equal(
        collect_tiles(operate(make_valid_chunks(spark, make_image(), 4)), keys),
        expected,
    )
    monkeypatch.setattr(tiling, "TILES_PER_PART", 0.03)
    assert_tiles_equal(
        collect_tiles(operate(make_valid_chunks(spark, make_image(), 30)), keys),
        expected,
    )


def test_cell_centre_on_the_edge_of_a_narrow_chunk_is_sampled(spark):
    placement = {"corner": (17000000.1, 5000000.0), "cell_size": 1.5025}
    chunks = make_valid_chunks(spark, np.full((1, 8, 1601), 7.0), 64, **placement)
    resampled = collect_tiles(warp.resample_bilinear(chunks, 8), CHUNK_KEY)
    assert sum((cells == 7).sum() for cells in resampled.values()) == 602


def test_warping_preserves_a_constant_image(spark):
    placement = {
        "corner": (219598.0, 6394444.0),
        "crs": "EPSG:32720",
        "cell_type": "float64",
    }
    chunks = make_valid_chunks(spark, np.full((1, 30, 30), 0.1), 7, **placement)
    warped = warp.reproject(chunks, 15)
    chained = warp.resample_nearest(
        warp.reproject(warp.resample_bilinear(chunks, 3), 16)
    )
    for result in (warped, warp.resample_bilinear(warped, 3), chained):
        values = np.concatenate(list(collect_tiles(result, CHUNK_KEY).values()))
        assert set(values[~np.isnan(values)]) == {0.1}


def test_downsampling_preserves_extent_and_returns_valid_chunks(spark):
    downsampled = warp.resample_nearest(
        make_valid_chunks(spark, make_image(9, 9), 4, corner=(0, 45)), chunk_size=4
    )
    (row,) = downsampled.drop("tile").collect()
    assert (*row.extent, row.crs, row.source_cols) == (0, 0, 45, 45, "EPSG:3857", 4)
    assert tiling.tile_to_layout(filter_valid_chunks(downsampled), 15).count() == 1


def test_buffer_width_can_exceed_chunk_size(spark):
    buffered = collect_tiles(
        borders.buffer_chunks(make_valid_chunks(spark, make_image(20, 19), 2), width=5),
        CHUNK_KEY,
    )
    padded_image = np.pad(
        make_image(20, 19), ((0, 0), (5, 5), (5, 5)), constant_values=np.nan
    )
    expected = {
        (1, i, j): padded_image[:, 2 * j :, 2 * i :][:, :12, :12]
        for i, j in np.ndindex(10, 10)
    }
    assert_tiles_equal(buffered, expected)


def test_cut_tiles_by_key_matches_tiling_full_zoom_levels(spark):
    chunks = make_valid_chunks(spark, make_image(), 10)
    expected = {}
    for zoom in (0, 12, 19):
        expected |= collect_tiles(tiling.tile_to_layout(chunks, zoom, 16))
    keys = spark.createDataFrame(
        [*expected, ("plain", 19, 0, 0), ("other", 0, 0, 0)], TILE_KEY_SCHEMA
    )
    assert_tiles_equal(collect_tiles(tiling.cut_tiles(chunks, keys, 16)), expected)

"""Test ingest jobs against a brute-force reference mosaic of synthetic input files."""

import json
from pathlib import Path

import numpy as np
import pytest

from quadloom.operators.pyramid import build_pyramid_tier
from quadloom.operators.tiles import checksum_bands, select_first_bands
from quadloom.operators.tiling import tile_to_layout
from quadloom.plans import file_mosaic
from quadloom.plans.ingest import ingest, ingest_resumably
from quadloom.plans.settings import IngestSettings
from quadloom.queries import ingest as queries
from quadloom.queries.inputs import stage_input_files, load_chunks
from quadloom.queries.streams import stream_ingest_files
from quadloom.schema import TILE_KEY, TILE_KEY_SCHEMA
from quadloom.sources import geotiff
from quadloom.sources.delivery import list_files
from quadloom.sources.geotiff_layer import GeoTiffLayers
from quadloom.sources.outputs import read_published
from tests.support import brute_force
from tests.support.awkward import delivery, get_valid_input_files
from tests.support.compare import assert_rows_equal
from tests.support.java_images import decode_image
from tests.support.rows import collect_tiles

LAYERS = sorted({file.layer for file in get_valid_input_files()})


def warp_tiff_band(tiff, band, zoom, size=256, method="bilinear", nodata=None):
    cells = tiff.cells()[band]
    cell_grid = brute_force.band_to_grid(np.where(cells == nodata, np.nan, cells))
    georeference = tiff.crs, tiff.xmin, tiff.ymax, tiff.cell_width, tiff.cell_height
    source = brute_force.SourceBand(
        cell_grid, set(np.ndindex(cells.T.shape)), *georeference
    )
    return source.warp(zoom, size, method)


def expected_levels(layer, settings=IngestSettings()):
    """Yield each zoom level and its cell grid, rounded for integer types but not overflow-wrapped."""
    cell_grid = {}
    warp_args = (settings.tile_size, settings.resample, settings.nodata)
    for file in get_valid_input_files():
        if file.layer == layer:
            cell_grid = (
                warp_tiff_band(file.tiff, 0, settings.max_zoom, *warp_args) | cell_grid
            )
    for zoom in range(
        settings.max_zoom, -1 if settings.pyramid else settings.max_zoom - 1, -1
    ):
        cell_grid = (
            cell_grid
            if settings.cell_type.startswith("float")
            else brute_force.rounded(cell_grid)
        )
        yield zoom, cell_grid
        cell_grid = brute_force.downsample_by_two(cell_grid, settings.resample)


@pytest.fixture(scope="module")
def default_tiles():
    return [
        (layer, zoom, *key, *checksums)
        for layer in LAYERS
        for zoom, cell_grid in expected_levels(layer)
        for key, checksums in brute_force.compute_tile_checksums(
            brute_force.wrap_to_cell_type(cell_grid, "int8")
        ).items()
    ]


def collect_catalog_checksums(catalog):
    return checksum_bands(catalog.read(), *TILE_KEY).drop("band").collect()


def get_modification_times(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_pyramid_catalog_ingest_is_idempotent(spark, awkward, default_tiles, tmp_path):
    queries.ingest_pyramid_catalog(spark, awkward, tmp_path)
    assert_rows_equal(
        queries.ingest_pyramid_catalog(spark, awkward, tmp_path).collect(),
        default_tiles,
    )
    quarantined_count = read_published(spark, tmp_path / "quarantine").count()
    assert quarantined_count == len(delivery()) - len(get_valid_input_files())


def test_window_and_partition_sizes_do_not_affect_output(
    spark, awkward, default_tiles, tmp_path, monkeypatch
):
    monkeypatch.setattr(geotiff, "WINDOW_SIDE", 5)
    monkeypatch.setattr(file_mosaic, "TILES_PER_PART", 0.001)
    catalog = ingest(
        spark,
        stage_input_files(spark, awkward),
        tmp_path,
        IngestSettings(pyramid=False),
    )
    assert_rows_equal(
        collect_catalog_checksums(catalog),
        [row for row in default_tiles if row[1] == 15],
    )


def test_streaming_ingest_handles_out_of_order_files(
    spark, awkward, default_tiles, tmp_path
):
    expected = [(layer, *rest) for layer, zoom, *rest in default_tiles if zoom == 15]
    assert_rows_equal(stream_ingest_files(spark, awkward, tmp_path).collect(), expected)
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected_df.count() == len(delivery()) - len(get_valid_input_files())
    assert rejected_df.select("batch").distinct().count() == 3


def test_resumed_ingest_skips_completed_levels(spark, awkward, default_tiles, tmp_path):
    catalog = ingest_resumably(
        spark, stage_input_files(spark, awkward), tmp_path, min_zoom=13
    )
    catalog.write_tiles(build_pyramid_tier(catalog.read(["grey"], 13), min_zoom=12))
    assert_rows_equal(
        collect_catalog_checksums(catalog),
        [row for row in default_tiles if row[1] >= 13],
    )
    initial_mtimes = get_modification_times(tmp_path)

    ingest_resumably(spark, "the input is not needed again", tmp_path)
    assert_rows_equal(collect_catalog_checksums(catalog), default_tiles)
    final_mtimes = get_modification_times(tmp_path)
    assert initial_mtimes.items() < final_mtimes.items()
    report = queries.resumed_ingest_report(catalog).collect()
    assert {(row.zoom, row.finished_in) for row in report} == {
        (z, 1 + (z < 13)) for z in range(16)
    }

    ingest_resumably(spark, "the input is not needed again", tmp_path)
    assert get_modification_times(tmp_path) == final_mtimes


def test_ingest_applies_per_layer_settings(spark, awkward):
    settings_by_layer = {
        "grey": IngestSettings(),
        "a b+ç=1%": IngestSettings(7, "nearest", 24, cell_type="uint8"),
        "mixed": IngestSettings(None, tile_size=64, max_zoom=14, cell_type="float32"),
        "": IngestSettings(
            tile_size=1024, pyramid=False, max_zoom=16, cell_type="int16"
        ),
    }
    rejected_layers = ("edge", "misspelt", "too fine", "odd type")
    expected = [(layer, -1, "rejected", 0, 0, 0.0) for layer in rejected_layers]
    expected.append(("broken", -1, "empty", 0, 0, 0.0))
    for layer, settings in settings_by_layer.items():
        for zoom, cell_grid in expected_levels(layer, settings):
            tile_count = len(
                brute_force.compute_tile_checksums(cell_grid, settings.tile_size)
            )
            total = sum(
                brute_force.wrap_to_cell_type(cell_grid, settings.cell_type).values()
            )
            expected += (
                [(layer, zoom, "stored", tile_count, len(cell_grid), total)]
                if cell_grid
                else []
            )
    assert_rows_equal(queries.ingest_from_settings(spark, awkward).collect(), expected)


def test_multiband_ingest_at_native_zoom(spark, awkward, tmp_path):
    expected = []
    for layer in LAYERS:
        tiffs = [file.tiff for file in get_valid_input_files() if file.layer == layer]
        cell_sizes = [
            brute_force.mercator_cell_size(
                tiff.crs, tiff.xmin, tiff.xmin + cols * tiff.cell_width, tiff.ymax, cols
            )
            for tiff in tiffs
            for cols in tiff.samples.shape[2:]
        ]
        zoom = brute_force.select_zoom_level(min(cell_sizes))
        for band in range(4):
            cell_grid = {}
            for tiff in (tiff for tiff in tiffs if band < len(tiff.samples)):
                warped = warp_tiff_band(tiff, band, zoom)
                cell_grid = (
                    warped
                    if tiff.samples.dtype.kind == "f"
                    else brute_force.rounded(warped)
                ) | cell_grid
            checksums = brute_force.compute_tile_checksums(cell_grid)
            expected += [
                (layer, zoom, *key, band, *checksums[key]) for key in checksums
            ]
    assert_rows_equal(
        queries.ingest_multiband_native_zoom(spark, awkward, tmp_path).collect(),
        expected,
    )
    (level,) = (
        read_published(spark, tmp_path / "levels").filter("layer = 'mixed'").collect()
    )
    metadata = json.loads(level.attributes["metadata"])
    assert (metadata["cell_type"], metadata["band_count"]) == ("float64", 4)


def test_ingest_to_png_folder(spark, awkward, tmp_path):
    expected = [
        (layer, zoom, col, row, f"{layer}/{zoom}-{col}-{row}.png", *checksums)
        for layer in LAYERS
        for zoom, cell_grid in expected_levels(layer)
        for (col, row), checksums in brute_force.compute_tile_checksums(
            {cell: min(max(value, 0.0), 255.0) for cell, value in cell_grid.items()}
        ).items()
    ]
    rows = queries.ingest_to_png_folder(spark, awkward, tmp_path).collect()
    assert_rows_equal(rows, expected)
    assert len(list(tmp_path.rglob("*.png"))) == len(rows)
    for row in rows[::10]:
        red, _, _, alpha = decode_image(
            spark, Path(f"{tmp_path}/{row.path}").read_bytes()
        )
        assert ((alpha == 255).sum(), red.sum(), brute_force.weighted_sum(red)) == row[
            -3:
        ]


def test_cloud_optimized_geotiffs_contain_mosaic_and_averaged_overviews(
    spark, awkward, tmp_path
):
    grids_by_layer, expected = {}, []
    mosaic = collect_tiles(
        tile_to_layout(select_first_bands(load_chunks(spark, awkward)), 15)
    )
    for (layer, _, col, row), cells in mosaic.items():
        grids_by_layer.setdefault(layer, {}).update(
            brute_force.band_to_grid(cells[0], 256 * col, 256 * row)
        )
    for layer, cell_grid in grids_by_layer.items():
        for zoom in (15, 14, 13, 12):
            expected += [
                (layer, zoom, *key, *checksums)
                for key, checksums in brute_force.compute_tile_checksums(
                    cell_grid
                ).items()
            ]
            cell_grid = brute_force.downsample_by_two(cell_grid)
    rows = queries.ingest_cloud_optimized_layer(spark, awkward, tmp_path).collect()
    assert_rows_equal([row[:-1] for row in rows], expected)

    files = geotiff.validate_files(list_files(spark, tmp_path)).collect()
    assert {file.path for file in files} == {row.path.lstrip("/") for row in rows}
    for file in files:
        col, row = map(int, file.path.removesuffix(".tif").split("-")[-2:])
        top_left = brute_force.H * (col / 2048 - 1), brute_force.H * (1 - row / 2048)
        assert (
            file.status,
            [image.n_cols for image in file.images],
        ) == ("ok", [2048, 1024, 512, 256])
        assert (file.extent.xmin, file.extent.ymax) == pytest.approx(top_left, abs=1e-6)

    missing_keys = [
        ("classes", 15, 1, 1),
        ("classes", 15, 16391, 16391),
        ("classes", 3, 4, 4),
        ("?", 12, 0, 0),
    ]
    keys_df = spark.createDataFrame([rows[0][:4], *missing_keys], TILE_KEY_SCHEMA)
    assert GeoTiffLayers(str(tmp_path), 12, 15).read(keys_df).count() == 1


@pytest.mark.parametrize(
    "wrong",
    [
        {"tile_size": 255},
        {"max_zoom": 31},
        {"resample": "cubic"},
        {"cell_type": "int24"},
    ],
)
def test_invalid_settings_raise_on_construction(wrong):
    with pytest.raises(ValueError):
        IngestSettings(**wrong)

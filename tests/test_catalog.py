"""Tests for the catalog and its maintenance jobs."""

import json
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from quadloom.operators.pyramid import build_pyramid
from quadloom.plans import maintenance
from quadloom.schema import HALF_WORLD_METRES, TILE_KEY_SCHEMA
from quadloom.sources.catalog import Catalog, LevelNotStored
from quadloom.sources.outputs import read_published
from quadloom.sources.windows import Extent, KeyRange
from tests.support.rows import (
    START_TIME,
    assert_tiles_equal,
    make_chunk_rows,
    collect_tiles,
    make_dataframe,
    tile_row,
)


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, tmp_path / "my catalog")


def make_constant_tiles(spark, *entries):
    """Build constant 2x2 tiles from ``(*key, value)`` entries; a None value gives a null tile."""
    rows = [tile_row(*key, value and np.full((2, 2), value)) for *key, value in entries]
    return make_dataframe(spark, "layer_tiles", rows)


def values(tiles_df):
    return {key: cells[0, 0, 0] for key, cells in collect_tiles(tiles_df).items()}


def read_attribute(catalog, level, name):
    (value,) = (
        row.value for row in catalog.attributes().collect() if row[:3] == (*level, name)
    )
    return json.loads(value)


def update(update_id, kind, key, cells=None, hours=0):
    return tile_row(*key, cells) | {
        "update_id": update_id,
        "kind": kind,
        "issued_at": START_TIME + timedelta(hours=hours),
    }


def test_write_overwrites_only_written_levels(spark, catalog):
    catalog.write(
        make_constant_tiles(
            spark,
            ("a/*{,}", 2, 0, 0, 1),
            ("a/*{,}", 2, 1, 0, 2),
            ("a/*{,}", 1, 0, 0, 3),
            ("b", 2, 0, 0, 4),
        )
    )
    snapshot_df = catalog.read()
    catalog.write(
        make_constant_tiles(spark, ("a/*{,}", 2, 3, 2, 5)),
        notes={"why": '{"test": true}'},
    )
    reopened = Catalog(spark, catalog.folder)
    assert values(reopened.read()) == {
        ("a/*{,}", 2, 3, 2): 5,
        ("a/*{,}", 1, 0, 0): 3,
        ("b", 2, 0, 0): 4,
    }
    assert snapshot_df.count() == 4
    assert read_attribute(reopened, ("a/*{,}", 2), "metadata") == {
        "crs": "EPSG:3857",
        "cell_type": "uint8",
        "tile_size": 2,
        "band_count": 1,
        "extent": pytest.approx(
            {
                "xmin": HALF_WORLD_METRES / 2,
                "ymin": -HALF_WORLD_METRES / 2,
                "xmax": HALF_WORLD_METRES,
                "ymax": 0,
            }
        ),
        "col_min": 3,
        "col_max": 3,
        "row_min": 2,
        "row_max": 2,
    }
    assert (
        read_attribute(reopened, ("b", 2), "header")["path"]
        == "tiles/version=1/layer=b/zoom=2"
    )
    assert read_attribute(reopened, ("a/*{,}", 2), "why") == {"test": True}


def test_read_prunes_partitions_and_reports_missing_level(spark, catalog):
    catalog.write(
        make_constant_tiles(
            spark, ("a", 2, 0, 0, 1), ("a", 1, 0, 0, 3), ("b", 2, 0, 0, 4)
        )
    )
    (file,) = catalog.read(["a"], 2).inputFiles()
    assert "layer=a/zoom=2" in file
    with pytest.raises(LevelNotStored, match="'b' is not stored at zoom 1"):
        catalog.read(["a", "b"], 1)


def test_level_is_z_ordered_across_files(spark, catalog, tmp_path):
    catalog.write(
        make_constant_tiles(
            spark, *(("a", 4, col, row, 1) for col in range(16) for row in range(16))
        )
    )
    files = sorted(tmp_path.glob("*/tiles/**/*.parquet"))
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["zkey"].to_pylist()
    ] == list(range(256))


def test_amend_writes_only_deltas_and_compaction_preserves_data(spark, catalog):
    catalog.write(
        make_constant_tiles(
            spark, ("a", 2, 0, 0, 1), ("a", 2, 1, 0, 2), ("a", 2, 1, 1, 3)
        ),
        {"why": "{}"},
    )
    catalog.amend(
        make_constant_tiles(
            spark, ("a", 2, 0, 0, 7), ("a", 2, 3, 3, 8), ("b", 0, 0, 0, 9)
        )
    )
    catalog.amend(make_constant_tiles(spark, ("a", 2, 0, 0, None), ("a", 2, 1, 0, 6)))
    expected = {
        ("a", 2, 1, 0): 6,
        ("a", 2, 1, 1): 3,
        ("a", 2, 3, 3): 8,
        ("b", 0, 0, 0): 9,
    }
    assert spark.read.parquet(f"{catalog.folder}/tiles").count() == 8
    keys_df = spark.createDataFrame(
        [("a", 2, 1, 0), ("a", 2, 2, 2), ("c", 0, 0, 0)], TILE_KEY_SCHEMA
    )
    for run_compaction, col_min, unused_folder_count in (
        (lambda: None, 0, 0),
        (lambda: catalog.fold_amendments(1), 0, 1),
        (catalog.compact, 1, 3),
    ):
        run_compaction()
        assert values(catalog.read()) == expected
        assert values(catalog.fetch(keys_df)) == {("a", 2, 1, 0): 6}
        metadata = read_attribute(catalog, ("a", 2), "metadata")
        assert (
            metadata["col_min"],
            metadata["col_max"],
            len(catalog.unused_folders()),
        ) == (col_min, 3, unused_folder_count)
        assert read_attribute(catalog, ("a", 2), "why") == {}


def test_apply_updates_handles_late_duplicate_and_partial_batches(
    spark, catalog, tmp_path
):
    first_key = ("a", 1, 0, 0)
    second_key = ("a", 1, 1, 0)
    maintenance.store_layers(
        catalog,
        make_constant_tiles(
            spark,
            (*first_key, 1),
            (*first_key, 1),
            (*second_key, 1),
            ("a", 1, 1, 1, None),
        ),
    )
    on_time_updates = [
        update(1, "patch", first_key, [[5, None], [None, None]], hours=5),
        update(2, "delete", second_key, hours=5),
    ]
    late_updates = [
        update(3, "put", first_key, [[2, 2], [2, None]], hours=2),
        update(4, "patch", first_key, [[3, 3], [None, None]], hours=2),
        update(5, "patch", first_key, [[9, 9], [9, 9]], hours=1),
        update(6, "put", second_key, [[9, 9], [9, 9]], hours=4),
        update(7, "PUT", second_key, [[9, 9], [9, 9]], hours=9),
    ]
    for batch in (on_time_updates, late_updates, late_updates + on_time_updates):
        maintenance.apply_updates(catalog, make_dataframe(spark, "tile_updates", batch))
        expected = [[5, 1], [1, 1]] if batch is on_time_updates else [[5, 3], [2, None]]
        assert_tiles_equal(collect_tiles(catalog.read()), {first_key: expected})
    rejected_df = read_published(spark, f"{catalog.folder}/rejected_updates")
    assert rejected_df.first().reason == "unknown_kind"
    malformed_df = read_published(spark, f"{catalog.folder}/damaged_tiles")
    assert malformed_df.collect() == [("a", 1, 1, 1, None, "no_size")]


def test_incremental_pyramid_refresh_matches_full_rebuild(spark, catalog):
    rng = np.random.default_rng(0)

    def make_random_cells():
        return np.where(rng.random((4, 4)) < 0.3, np.nan, rng.integers(0, 256, (4, 4)))

    tile_coords = [(0, 0), (1, 0), (2, 1), (5, 6), (9, 9), (17, 3), (31, 31)]
    maintenance.store_pyramid(
        catalog,
        make_dataframe(
            spark,
            "layer_tiles",
            [tile_row("a", 5, *coord, make_random_cells()) for coord in tile_coords],
        ),
    )
    updates = [
        update(1, "patch", ("a", 5, 0, 0), make_random_cells()),
        update(2, "put", ("a", 5, 4, 20), make_random_cells()),
        update(3, "delete", ("a", 5, 31, 31)),
        update(4, "delete", ("a", 3, 4, 0)),
    ]
    stale_df = maintenance.refresh_pyramid(
        catalog, make_dataframe(spark, "tile_updates", updates), zoom=5
    )
    rebuilt_tiles = collect_tiles(build_pyramid(catalog.read(zoom=5)))
    assert ("a", 1, 1, 1) not in rebuilt_tiles
    assert_tiles_equal(collect_tiles(catalog.read().filter("zoom < 5")), rebuilt_tiles)
    rewritten_df = spark.read.parquet(f"{catalog.folder}/tiles/version=2")
    assert rewritten_df.count() == 3 + stale_df.count() == 16


def test_build_pyramid_rejects_odd_tile_size(spark):
    with pytest.raises(Exception, match="even side"):
        build_pyramid(
            make_dataframe(
                spark, "layer_tiles", [tile_row("a", 1, 0, 0, np.ones((3, 3)))]
            )
        )


def test_append_imagery_is_idempotent_and_extends_bounds(spark, catalog):
    catalog.write(
        make_constant_tiles(spark, ("plain", 1, 0, 0, 1), ("plain", 0, 0, 0, 2))
    )
    georeference = {
        "corner": (-HALF_WORLD_METRES / 2, HALF_WORLD_METRES),
        "cell_size": HALF_WORLD_METRES / 2,
    }
    chunks_df = make_dataframe(
        spark,
        "raster_chunks",
        make_chunk_rows(np.array([[[7, 8], [np.nan, 9]]]), 2, **georeference),
    )
    expected = {
        ("plain", 1, 0, 0): [[1, 7], [1, 1]],
        ("plain", 1, 1, 0): [[8, None], [9, None]],
        ("plain", 0, 0, 0): [[2, 2], [2, 2]],
    }
    for second_tile_change in ("inserted", "updated"):
        changes = sorted(maintenance.append_imagery(catalog, chunks_df).collect())
        assert [row.change for row in changes] == ["updated", second_tile_change]
        assert_tiles_equal(collect_tiles(catalog.read()), expected)
        assert read_attribute(catalog, ("plain", 1), "metadata")["col_max"] == 1


def test_reading_level_with_only_attributes_raises(spark, catalog):
    attribute_rows = [
        {"layer": "a", "zoom": zoom, "name": "header", "value": "{}"} for zoom in (0, 2)
    ]
    catalog.restore(
        make_constant_tiles(spark, ("a", 2, 0, 0, 1)),
        make_dataframe(spark, "catalog_attributes", attribute_rows),
    )
    with pytest.raises(LevelNotStored, match="'a' is not stored at zoom 0"):
        catalog.read(["a"], 0)
    with pytest.raises(LevelNotStored, match="'a' is not stored at zoom 0"):
        catalog.read_window("a", 0, KeyRange(0, 0, 0, 0))
    with pytest.raises(LevelNotStored, match="at zoom 3"):
        catalog.read(zoom=3)


def test_read_window_pushes_down_filters_and_clips_metadata(spark, catalog, capsys):
    catalog.write(
        make_constant_tiles(
            spark, *(("a", 3, col, row, 1) for col, row in np.ndindex(6, 6))
        )
    )
    tile_span = HALF_WORLD_METRES / 4
    for window in (KeyRange(4, 7, 2, 3), Extent(0, 0, 9 * tile_span, 2 * tile_span)):
        tiles_df = catalog.read_window("a", 3, window)
        assert set(values(tiles_df)) == {
            ("a", 3, col, row) for col in (4, 5) for row in (2, 3)
        }
        metadata = tiles_df.first().metadata
        assert metadata[-4:] == (4, 5, 2, 3)
        assert metadata.extent == pytest.approx((0, 0, 2 * tile_span, 2 * tile_span))
        tiles_df.explain("formatted")
        assert "GreaterThanOrEqual(tile_col,4)" in capsys.readouterr().out

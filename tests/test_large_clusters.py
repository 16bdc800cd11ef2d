"""Test large-scale code paths on small inputs by lowering the thresholds that trigger them."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quadloom.formats.tiff import TiffFile
from quadloom.operators import areas, components, joins, lookup, merge, points, tiling
from quadloom.operators.tiles import filter_valid_chunks
from quadloom.plans import file_mosaic
from quadloom.plans.serving import serve_from_files
from quadloom.plans.settings import DEFAULT_SETTINGS
from quadloom.queries import catalog as catalog_queries
from quadloom.queries import ingest as ingest_queries
from quadloom.schema import HALF_WORLD_METRES, TILE_KEY, TILE_KEY_SCHEMA
from quadloom.session import materialize
from quadloom.sources import geotiff
from quadloom.sources.catalog import Catalog
from quadloom.sources.delivery import list_files
from quadloom.sources.outputs import read_published
from tests.support.plans import session_settings, count_shuffled_tiles
from tests.support.rows import (
    make_chunk_rows,
    collect_tiles,
    make_extent,
    make_dataframe,
)
from tests.support.tiff_builder import Tiff

TILE_SIZE = 128
SAMPLES = np.random.default_rng(0).integers(1, 99, (2, 48, 48)).astype("uint8")


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="module")
def level(spark):
    """Return all of zoom level 7 as single-cell tiles, each holding its row-major index."""
    key_exprs = (
        "'a' AS layer",
        "7 AS zoom",
        f"int(id % {TILE_SIZE})",
        f"int(id div {TILE_SIZE})",
    )
    tile_expr = "(1 AS cols, 1 AS rows, 'int32' AS cell_type, array(array(double(id))) AS bands)"
    return materialize(
        spark.range(TILE_SIZE**2)
        .selectExpr(*key_exprs, tile_expr)
        .toDF(*TILE_KEY, "tile")
    )


@pytest.fixture
def salted_sides(monkeypatch):
    """Record the largest partition size and total row count of the salted side of each join."""
    partition_stats, original_salt = [], joins._salt

    def salt_spy(df, *args):
        salted_df = original_salt(df, *args)
        partition_sizes = Counter(
            row[0] for row in salted_df.select(F.spark_partition_id()).collect()
        )
        partition_stats.append(
            (max(partition_sizes.values(), default=0), partition_sizes.total())
        )
        return salted_df

    monkeypatch.setattr(joins, "_salt", salt_spy)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_COPY", 16)
    return partition_stats


def assert_no_join_skew(partition_stats, expected_joins):
    large_joins = [
        (max_size, total) for max_size, total in partition_stats if total >= 2000
    ]
    assert len(large_joins) >= expected_joins and all(
        max_size < total / 3 for max_size, total in large_joins
    )


@pytest.mark.parametrize(
    "wanted, count",
    [("tile_col < 30 AND tile_row < 30", 900), ("tile_col = tile_row", 128)],
)
def test_only_tiles_near_requested_keys_are_shuffled(
    spark, level, tmp_path, monkeypatch, wanted, count
):
    keys_df = materialize(level.filter(wanted).select(TILE_KEY))
    catalog = Catalog(spark, tmp_path)
    catalog.write(level)
    expected = collect_tiles(level.filter(wanted))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    for result_df in (
        joins.join_tiles(keys_df, level, TILE_KEY),
        lookup.filter_tiles_by_keys(level, keys_df),
        catalog.fetch(keys_df),
    ):
        assert (
            count <= count_shuffled_tiles(result_df) < 1.5 * count
            and collect_tiles(result_df) == expected
        )
    catalog.amend(level.filter(wanted))
    assert (
        count_shuffled_tiles(catalog.read()) < 3 * count
        and catalog.read().count() == TILE_SIZE**2
    )


def test_only_hot_keys_use_two_stage_merge(spark, level, monkeypatch):
    group_counts = []
    original_map_groups = merge.map_groups

    def map_groups_spy(fragments, keys, *args):
        group_counts.append(
            fragments.select(keys).distinct().groupBy("tile_col").count().collect()
        )
        return original_map_groups(fragments, keys, *args)

    monkeypatch.setattr(merge, "map_groups", map_groups_spy)
    rank = F.col("tile_row") * TILE_SIZE + F.col("tile_col")
    skewed_key = F.when(rank < 50, rank).otherwise(-1)
    fragments_df = level.withColumns(
        {"rank": rank, "tile_col": skewed_key}
    ).repartition(16, "rank")
    with session_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        monkeypatch.setattr(merge, "task_count", lambda _: 1024)
        tiles = collect_tiles(
            merge.merge_tiles(fragments_df, ["tile_col"], ["rank"]), ["tile_col"]
        )
    merged_values = {key: cells.item() for (key,), cells in tiles.items()}
    assert merged_values == {n: n for n in range(50)} | {-1: 50}
    first_stage, second_stage = map(dict, group_counts)
    assert (
        first_stage.pop(-1) > 1
        and set(first_stage.values()) == {1}
        and second_stage == {-1: 1}
    )


def test_chunks_in_one_low_zoom_tile_do_not_skew_join(spark, salted_sides):
    chunks_df = make_dataframe(
        spark, "raster_chunks", make_chunk_rows(np.ones((1, 50, 50)), 1)
    )
    key_df = spark.createDataFrame([("plain", 0, 0, 0)], TILE_KEY_SCHEMA)
    assert (
        tiling.join_keys_to_chunks(
            tiling.materialize_footprints(chunks_df), key_df
        ).count()
        == 1
    )
    assert_no_join_skew(salted_sides, 1)


def test_keys_with_one_ancestor_do_not_skew_joins(level, salted_sides):
    root_df = level.filter("tile_col + tile_row = 0").withColumn("zoom", F.lit(0))
    assert (
        lookup.upsample_from_ancestors(root_df, level.select(TILE_KEY)).count()
        == TILE_SIZE**2
    )
    assert_no_join_skew(salted_sides, 2)


def test_points_in_one_cell_do_not_skew_joins(spark, salted_sides):
    rows = make_chunk_rows(np.ones((1, 2, 2)), 2, (0, 2), 1, crs="EPSG:4326")
    points_df = spark.range(4000).selectExpr(
        "id AS point_id", "'plain' AS layer", ".5D lon", ".5D lat"
    )
    chunks_df = filter_valid_chunks(make_dataframe(spark, "raster_chunks", rows))
    assert points.sample_chunks_at_points(chunks_df, points_df).count() == 4000
    assert_no_join_skew(salted_sides, 2)


def test_high_degree_vertex_and_component_label_do_not_skew_joins(spark, salted_sides):
    star_edges_df = spark.range(1, 4001).selectExpr("id AS src", "0L AS dst")
    labels_df = components.connected_components(star_edges_df, local_edges=10)
    assert labels_df.groupBy("label").count().first()["count"] == 4001
    assert_no_join_skew(salted_sides, 3)


def test_area_statistics_join_size_scales_with_window_perimeter(
    spark, level, monkeypatch
):
    joined_dfs = []
    original_points_in_boxes = areas.points_in_boxes

    def points_in_boxes_spy(*args):
        joined_dfs.append(original_points_in_boxes(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(areas, "points_in_boxes", points_in_boxes_spy)
    boxes = [
        (3, 6, 120, 125),
        (0, 0, TILE_SIZE, TILE_SIZE),
        (7, 9, 8, 10),
        (5, 2, 7, 99),
        (8, 15, 12, 18),
    ]
    windows = [
        {
            "area_id": n,
            "layer": "a",
            "zoom": 7,
            "extent": make_extent(*edges * 2 * HALF_WORLD_METRES / TILE_SIZE),
        }
        for n, (west, north, east, south) in enumerate(boxes)
        for edges in [np.array([west, -south, east, -north]) + [-64, 64, -64, 64]]
    ]
    for row in areas.area_statistics(
        level, make_dataframe(spark, "query_areas", windows)
    ).collect():
        west, north, east, south = boxes[row.area_id]
        cells = np.arange(TILE_SIZE**2).reshape(TILE_SIZE, TILE_SIZE)[
            north:south, west:east
        ]
        expected = cells.size, cells.min(), cells.max(), cells.mean(), cells.std()
        assert row[1:] == pytest.approx(expected)
    assert joined_dfs[0].count() < 2 * 3 * 4 * TILE_SIZE


def test_ingest_decodes_every_block_once(spark, tmp_path, monkeypatch):
    tiff = Tiff(
        SAMPLES, tile=16, planar=True, compression=8, overviews=[SAMPLES[:, ::2, ::2]]
    )
    (tmp_path / "one.tif").write_bytes(tiff.encode())
    windows = geotiff.explode_windows(
        geotiff.validate_headers(list_files(spark, tmp_path))
    ).collect()
    decode_counts = Counter()
    original_read_block = TiffFile.read_block

    def read_block_spy(self, image, index, *rows):
        decode_counts[image.cols, index] += 1
        return original_read_block(self, image, index, *rows)

    monkeypatch.setattr(TiffFile, "read_block", read_block_spy)
    for window in windows:
        geotiff.read_and_validate_window(window.asDict(), [0], window.box)
    assert len(decode_counts) == 2 * (9 + 4) and set(decode_counts.values()) == {1}
    monkeypatch.delattr(geotiff, "check_pixels")
    assert not file_mosaic.tile_files(
        list_files(spark, tmp_path), DEFAULT_SETTINGS
    ).fragments.isEmpty()


@pytest.mark.parametrize("window_side", [16, 2048])
def test_partially_corrupt_file_produces_no_fragments(
    spark, tmp_path, monkeypatch, window_side
):
    monkeypatch.setattr(geotiff, "WINDOW_SIDE", window_side)
    layout = {"tile": 16, "compression": 8, "overviews": [SAMPLES[:, ::2, ::2]]}
    for name, planar, image_index in [
        ("last", False, 0),
        ("band", True, 0),
        ("overview", False, 1),
    ]:
        tiff = Tiff(SAMPLES, planar=planar, garbled_image=image_index, **layout)
        (tmp_path / f"{name}.tif").write_bytes(tiff.encode())
    result = file_mosaic.tile_files(list_files(spark, tmp_path), DEFAULT_SETTINGS)
    assert result.fragments.isEmpty()
    assert [row.reason for row in result.unusable.collect()] == ["bad_pixels"] * 3


def test_pruned_files_are_not_decoded(spark, tmp_path):
    (layer_dir := tmp_path / "files" / "a").mkdir(parents=True)
    (layer_dir / "good.tif").write_bytes(Tiff(SAMPLES[:1], 10, -10).encode())
    for name, xmin in (("near", 20), ("far", -1e6)):
        tiff = Tiff(SAMPLES, xmin, -10, compression=8, garbled_image=0)
        (layer_dir / f"{name}.tif").write_bytes(tiff.encode())
    files_df = list_files(spark, layer_dir.parent)
    assert (
        geotiff.filter_usable_files(
            files_df, tmp_path / "aside", F.col("band_count") == 1
        ).count()
        == 1
    )
    assert read_published(spark, tmp_path / "aside").isEmpty()
    request = {"request_id": 1, "layer": "a", "path": "/tms/15/16384/16384"}
    requests_df = make_dataframe(spark, "tile_requests", [request])
    (response,) = serve_from_files(
        files_df, requests_df, str(tmp_path / "images")
    ).collect()
    assert (response.status, response.n) == ("ok", 50 * 50)
    quarantined_df = read_published(spark, tmp_path / "images" / "_quarantine")
    assert [row.path for row in quarantined_df.collect()] == ["a/near.tif"]


@pytest.mark.parametrize(
    "job",
    [
        ingest_queries.ingest_to_png_folder,
        ingest_queries.ingest_cloud_optimized_layer,
        catalog_queries.append_imagery_to_catalog,
    ],
)
def test_write_jobs_leave_no_tile_data_in_checkpoint_dir(spark, awkward, tmp_path, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert job(spark, awkward, tmp_path).count() > 0
    leftover_files = [
        file
        for path in set(checkpoint_dir.iterdir()) - existing_paths
        for file in path.rglob("part-*.parquet")
    ]
    assert not any("tile" in pq.read_schema(file).names for file in leftover_files)


def test_materialize_on_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(spark.range(1))

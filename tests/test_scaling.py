"""Tests for large or skewed input: query plans, salting and fallbacks when size limits are hit."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadloom.batches import build_schema
from quadloom.operators import joins, merge
from quadloom.operators.lookup import lookup_tile, distinct_tile_keys
from quadloom.operators.points import sample_chunks_at_points
from quadloom.operators.tiles import filter_valid_chunks
from quadloom.queries import analysis, catalog, cells, coverage, rendering, requests
from quadloom.raster.fragment import Fragment
from quadloom.raster.tile import Tile
from quadloom.schema import TILE_KEY
from quadloom.session import materialize
from tests.support.compare import run_sql
from tests.support.rows import (
    assert_tiles_equal,
    make_chunk_rows,
    collect_tiles,
    make_dataframe,
    tile_row,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_partition_sizes(df):
    return [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    ]


@pytest.mark.parametrize(
    "query",
    [
        cells.set_nodata,
        cells.convert_cell_type,
        cells.map_cells,
        rendering.rgb_composite,
        rendering.render_png,
        analysis.band_statistics,
        analysis.layer_value_histogram,
        catalog.read_layer_level,
    ],
)
def test_cell_queries_use_one_python_operator_and_do_not_shuffle_tiles(
    spark, sample, capsys, query
):
    plan = get_query_plan(query(spark, sample), capsys)
    assert (
        len(re.findall(r"\(\d+\) (ArrowEvalPython|MapInArrow|BatchEvalPython)", plan))
        == 1
    )
    exchanges = re.findall(r"\(\d+\) Exchange\nInput.*", plan)
    assert exchanges and not any(
        re.search(r"\btile#", exchange) for exchange in exchanges
    )


@pytest.mark.parametrize(
    "query",
    [
        coverage.layer_metadata,
        coverage.layout_report,
        coverage.plan_pyramid_size,
        coverage.source_overlaps,
        analysis.extent_to_keys,
        catalog.audit_catalog,
        requests.requests_in_bounds,
        requests.approx_tile_demand,
    ],
)
def test_key_queries_avoid_python_cross_joins_and_single_partitions(
    spark, sample, capsys, query
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
        get_query_plan(query(spark, sample), capsys),
    )


def test_lookup_pushes_down_filters_and_key_scan_prunes_cells(spark, sample, capsys):
    catalog_df = catalog.copy_catalog(spark, sample).read()
    plan = get_query_plan(
        lookup_tile(catalog_df, layer="a", zoom=3, col=3, row=5), capsys
    )
    assert "EqualTo(zkey,39)" in plan and re.search(
        r"PartitionFilters: .*layer.*zoom", plan
    )
    assert "cells" not in get_query_plan(distinct_tile_keys(catalog_df), capsys)


@pytest.mark.parametrize("tasks_per_salt", [8, 2])
def test_hot_key_is_combined_into_one_fragment_per_task(
    spark, monkeypatch, tasks_per_salt
):
    monkeypatch.setattr(merge, "_TASKS_PER_SALT", tasks_per_salt)
    monkeypatch.setattr(merge, "_COMBINER_BYTES", 6 << 20)

    def generate_fragments(row):
        cell = np.full((1, 1, 1), float(row["id"]))
        is_hot_key = row["id"] % 3 == 0
        yield (-1 if is_hot_key else row["id"],), Fragment(
            Tile(4, 1, "int32", cell, row["id"] % 4), [(row["id"],)]
        )

    df = spark.range(0, 30_000, numPartitions=3)
    fragments = merge.cut_fragments(
        df, generate_fragments, build_schema(df, ["id"])
    ).filter("id < 2")
    assert fragments.filter("id = -1").count() == 3
    target_keys = df.selectExpr("if(id % 3 = 0, -1, id) AS id")
    merged = collect_tiles(
        merge.merge_fragments(fragments, ["id"], target_keys), ["id"]
    )
    assert_tiles_equal(merged, {(-1,): [0, 9, 6, 3], (1,): [None, 1, None, None]})


@pytest.mark.parametrize("limit", [10, joins.BROADCAST_ROWS])
def test_join_balances_hot_and_null_keys_across_partitions(
    spark, monkeypatch, capsys, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    tiles = make_dataframe(
        spark,
        "layer_tiles",
        [tile_row("a", 9, col, 0, [col]) for col in range(200)] * 2,
    )
    col = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id % 400) END AS tile_col"
    skewed_df = spark.range(24_000).selectExpr(
        "id", "'a' AS layer", "9 AS zoom", col, "0 AS tile_row"
    )
    joined_df = joins.join_tiles(materialize(skewed_df), tiles, TILE_KEY, "left")
    assert joined_df.agg(F.count("*"), F.count("tile")).first() == (24_000, 12_000)
    assert max(get_partition_sizes(joined_df)) < 2 * 24_000 / 8
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput.*", get_query_plan(joined_df, capsys)
    )
    assert len([exchange for exchange in exchanges if "tile_col" in exchange]) == 2


def test_only_tables_within_row_and_byte_limits_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.collect_if_small(spark.range(100)).num_rows == 100
    assert joins.collect_if_small(spark.range(101)) is None
    assert joins.collect_if_small(spark.range(2).selectExpr("repeat('x', 999)")) is None


def test_samples_points_on_every_cell_of_one_chunk(spark):
    image = np.arange(3 * 256 * 256.0).reshape(3, 256, 256)
    rows = make_chunk_rows(image, 256, (0, 64), 0.25, "int32", crs="EPSG:4326")
    coord_exprs = "(id % 256 + 0.5D) / 4 AS lon", "64 - (id div 256 + 0.5D) / 4 AS lat"
    points = spark.range(256 * 256).selectExpr(
        "id AS point_id", "'plain' AS layer", *coord_exprs
    )
    samples = sample_chunks_at_points(
        filter_valid_chunks(make_dataframe(spark, "raster_chunks", rows)), points
    )
    assert (
        samples.filter("values[0] = point_id AND point_id = y * 256 + x").count()
        == 256 * 256
    )


def test_reader_batch_size_is_reduced_only_after_reading_a_raster_table(spark, tiny):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    requests.approx_tile_demand(session, tiny)
    assert session.conf.get(conf_key) == "4096"
    coverage.layer_metadata(session, tiny)
    assert session.conf.get(conf_key) == "32"

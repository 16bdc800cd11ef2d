"""Tests for streaming jobs, including checkpoint recovery and replay of the last micro-batch."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from quadloom.operators.tiles import filter_valid_chunks
from quadloom.plans.settings import IngestSettings
from quadloom.sources.catalog import Catalog
from quadloom.sources.delivery import watch_files
from quadloom.sources.tables import SCHEMAS
from quadloom.streaming import chunks, requests
from quadloom.streaming.catalog import (
    stream_files_to_catalog,
    stream_updates_to_catalog,
)
from quadloom.streaming.feed import run_available_now, split_into_batches
from tests.support.rows import (
    START_TIME,
    make_arrow_table,
    assert_tiles_equal,
    make_chunk_rows,
    collect_tiles,
    make_dataframe,
    tile_row,
)
from tests.support.tiff_builder import Tiff


class ParquetStreamSource:
    """A streaming source backed by a directory that tests append Parquet files to."""

    def __init__(self, spark, base_dir, name):
        self.name, self.folder = name, base_dir / "feed"
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self.folder))

    def deliver(self, rows, job):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.name, rows), self.folder / f"{file_index}.parquet"
        )
        run_available_now(job)


def replay_last_batch(base_dir, job):
    """Restart the job as if it had crashed between writing and committing its last batch."""
    commits_dir = base_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink()
    run_available_now(job)
    assert (commits_dir / str(last_batch_id)).exists()


def make_request(request_id, path, hours=0):
    return {
        "request_id": request_id,
        "layer": "a",
        "path": path,
        "requested_at": START_TIME + timedelta(hours=hours),
    }


@pytest.fixture
def tiles(spark):
    return make_dataframe(
        spark,
        "layer_tiles",
        [tile_row("a", 1, col, 0, [[col, None], [None, None]]) for col in (0, 1)],
    )


def test_requests_are_served_and_tiles_rendered_exactly_once(spark, tmp_path, tiles):
    source = ParquetStreamSource(spark, tmp_path, "tile_requests")
    job = requests.serve_requests(
        source.stream, tiles, make_dataframe(spark, "layer_palettes", []), str(tmp_path)
    )
    source.deliver([make_request(1, "/tms/1/0/0"), make_request(2, "/")], job)
    new_requests = [
        make_request(3, "/tms/1/0/0"),
        make_request(4, "/tms/1/0/1"),
        make_request(5, "/tms/1/1/1"),
    ]
    source.deliver([make_request(1, "/tms/1/0/0"), *new_requests, *new_requests], job)
    replay_last_batch(tmp_path, job)
    responses = requests.read_answers(spark, str(tmp_path)).select(
        "request_id", "batch", "status", "color_sum"
    )
    assert sorted(responses.collect()) == [
        (1, 0, "ok", 0xFF),
        (2, 0, "invalid", None),
        (3, 1, "ok", 0xFF),
        (4, 1, "ok", 0x010101FF),
        (5, 1, "missing", None),
    ]
    images = spark.read.parquet(str(tmp_path / "images"))
    assert sorted(images.select("tile_col", "batch").collect()) == [(0, 0), (1, 1)]


def test_late_requests_are_counted_in_their_event_time_hour(spark, tmp_path, tiles):
    source = ParquetStreamSource(spark, tmp_path, "tile_requests")
    job = requests.count_traffic(source.stream, tiles, str(tmp_path))
    source.deliver(
        [make_request(1, "/tms/1/0/0"), make_request(2, "/tms/1/0/0", hours=900)], job
    )
    source.deliver([make_request(1, "/tms/1/0/0"), make_request(3, "/tms/1/1/1")], job)
    replay_last_batch(tmp_path, job)
    hour = START_TIME.replace(minute=0)
    expected = [(hour, "a", 1, 2, 1), (hour + timedelta(hours=900), "a", 1, 1, 0)]
    assert sorted(requests.read_traffic(spark, str(tmp_path)).collect()) == expected


def test_source_is_emitted_once_in_the_batch_that_completes_it(spark, tmp_path):
    first, second = (
        make_chunk_rows(np.ones((1, 2, 4)), 2, source_id=source_id)
        for source_id in (1, 2)
    )
    source = ParquetStreamSource(spark, tmp_path, "raster_chunks")
    job = chunks.emit_complete_sources(
        filter_valid_chunks(source.stream), str(tmp_path)
    )
    source.deliver([*first, second[0], second[0]], job)
    source.deliver([first[1], *second], job)
    replay_last_batch(tmp_path, job)
    complete_sources = chunks.read_complete_sources(spark, str(tmp_path))
    rows = sorted(
        complete_sources.select("source_id", "batch", "chunks", "n").collect()
    )
    assert rows == [(1, 0, 2, 8), (2, 1, 2, 8)]


def test_layer_bounds_are_updated_after_each_batch(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "raster_chunks")
    job = chunks.track_layer_bounds(
        filter_valid_chunks(source.stream), str(tmp_path), 15, 15
    )
    for x, col_max in ((10, 16384), (5000, 16388), (2000, 16388)):
        source.deliver(make_chunk_rows(np.ones((1, 2, 2)), 2, corner=(x, 0)), job)
        (bounds,) = chunks.read_layer_bounds(spark, str(tmp_path)).collect()
        assert (bounds.col_min, bounds.col_max) == (16384, col_max)


def test_replaying_an_update_batch_is_idempotent(spark, tmp_path):
    def make_update(update_id, cells, kind="patch"):
        return tile_row("a", 0, 0, 0, cells) | {
            "update_id": update_id,
            "kind": kind,
            "issued_at": START_TIME,
        }

    source = ParquetStreamSource(spark, tmp_path, "tile_updates")
    catalog = Catalog(spark, tmp_path)
    job = stream_updates_to_catalog(source.stream, catalog, str(tmp_path))
    source.deliver([make_update(9, [9, None, None])], job)
    source.deliver(
        [make_update(2, [2, 2, None]), make_update(3, [3, 3, 3], kind=None)], job
    )
    replay_last_batch(tmp_path, job)
    assert_tiles_equal(collect_tiles(catalog.read()), {("a", 0, 0, 0): [9, 2, None]})
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 1


def test_ingests_files_from_a_watched_directory(spark, tmp_path):
    (layer_dir := tmp_path / "incoming" / "a").mkdir(parents=True)
    catalog = Catalog(spark, tmp_path)
    settings = IngestSettings(cell_type="uint8")
    job = stream_files_to_catalog(
        watch_files(spark, layer_dir.parent), catalog, str(tmp_path), settings
    )
    for value in (10, 200):
        (layer_dir / f"{value}.tif").write_bytes(
            Tiff(np.full((1, 9, 9), value, "uint8"), xmin=value).encode()
        )
        run_available_now(job)
    replay_last_batch(tmp_path, job)
    (cells,) = collect_tiles(catalog.read(["a"], 15)).values()
    assert set(cells[~np.isnan(cells)]) == {10, 200}


def test_split_into_batches_includes_every_row_exactly_once(spark):
    df = spark.range(100).selectExpr("id", "nullif(id div 2, 7) AS arrival")
    batches = [
        [row.id for row in batch_df.collect()]
        for batch_df in split_into_batches(df, "arrival")
    ]
    assert len(batches) == 3 and min(map(len, batches)) > 25
    assert sorted(sum(batches, [])) == list(range(100))

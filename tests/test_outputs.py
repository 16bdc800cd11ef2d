"""Writing files and tables, and the shared scratch space."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark import TaskContext

from quadloom.batches import flat_map
from quadloom.session import materialize, temporary_tables
from quadloom.sources.outputs import publish, read_published, write_files


def test_write_files_prevents_path_traversal(spark, tmp_path):
    rows = [
        ("../up.bin", b"1"),
        ("/root.gz", b"2"),
        ("a b/ü.bin", b"3"),
        ("none.bin", None),
    ]
    write_files(
        spark.createDataFrame(rows, "path string, content binary"), tmp_path / "out"
    )
    written = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*.*")
    }
    assert written == {
        "out/%2E%2E/up.bin": b"1",
        "out/root.gz": b"2",
        "out/a b/ü.bin": b"3",
    }


def test_failed_write_removes_temp_files_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    (tmp_path / "taken" / "mine.txt").write_text("kept")
    with pytest.raises(Exception, match="taken"):
        write_files(
            spark.createDataFrame([("taken", b"1")], "path string, content binary"),
            tmp_path,
        )
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["mine.txt", "taken"]


def test_task_retries_leave_no_duplicate_or_partial_files(spark, tmp_path):
    def fail_on_first_attempt(row):
        if row["id"] % 20 == 15 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")
        yield row

    content_expr = "binary(repeat(chr(id), 1 << 20)) AS content"
    files_df = spark.range(0, 40, numPartitions=2).selectExpr(
        "id", "string(id) AS path", content_expr
    )
    assert (
        write_files(
            flat_map(files_df, fail_on_first_attempt, files_df.schema), tmp_path
        ).count()
        == 40
    )
    written = {int(path.name): path.read_bytes() for path in tmp_path.iterdir()}
    assert written == {file_id: bytes([file_id]) * (1 << 20) for file_id in range(40)}


def test_read_published_returns_latest_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, tmp_path)
    publish(spark.range(1), tmp_path)
    (tmp_path / "version=9").mkdir()
    assert read_published(spark, tmp_path).count() == 1
    publish(spark.range(2), tmp_path)
    assert read_published(spark, tmp_path).count() == 2


def test_materialize_uses_checkpoint_dir_and_temporary_tables_are_deleted(spark):
    def get_first_input_file(df):
        return Path(unquote(urlparse(df.inputFiles()[0]).path))

    with temporary_tables(spark):
        temporary_file = get_first_input_file(materialize(spark.range(3)))
        assert temporary_file.exists()
    persistent_file = get_first_input_file(materialize(spark.range(3)))
    assert persistent_file.exists() and not temporary_file.exists()
    assert persistent_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))

"""Tests for the table store, published output, scratch directories and text file I/O."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from searoom.session import overridden
from searoom.storage import store as store_module
from searoom.storage.folders import Folder
from searoom.storage.named_files import TaskFolder, read_lines, write_lines
from searoom.storage.scratch import materialize, scratch_folder, scratch_scope
from searoom.storage.store import Store
from tests.fleet import values

FIRST = date(2021, 12, 1)
SECOND = date(2021, 12, 2)


def make_daily_df(spark, *rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([{"n": n, "day": day} for n, day in rows])
    )


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_load_overwrites_only_matching_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.load("first") as load:
        load.append(
            "numbers", make_daily_df(spark, (1, FIRST), (2, SECOND)), by=["day"]
        )
    snapshot_df = store.read("numbers")
    with store.load("second") as load:
        load.replace(
            "numbers",
            make_daily_df(spark, (3, SECOND)),
            ["day"],
            lambda partition: partition["day"] == SECOND,
        )
    assert values(store.read("numbers"), "n", "day") == [(1, FIRST), (3, SECOND)]
    assert values(snapshot_df, "n") == [(1,), (2,)]
    assert store.has_load("first") and not store.has_load("third")


def test_failed_load_is_not_committed(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.load("first") as load:
        load.append("numbers", make_daily_df(spark, (1, FIRST)))
    with pytest.raises(InterruptedError), store.load("second") as load:
        load.append("numbers", make_daily_df(spark, (2, FIRST)))
        assert load.read("numbers").count() == 2
        raise InterruptedError
    assert values(store.read("numbers"), "n") == [(1,)]
    assert not store.has_load("second")


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.load("slow"), store.load("fast"):
        pass
    assert store.has_load("fast") and not store.has_load("slow")


def test_reading_missing_table_raises_unless_template_is_given(spark, tmp_path):
    snapshot = Store(spark, tmp_path).snapshot()
    template_df = make_daily_df(spark, (1, FIRST))
    assert values(snapshot.read("numbers", like=template_df), "n", "day") == []
    with pytest.raises(FileNotFoundError):
        snapshot.read("numbers")


def test_compaction_limits_directory_count_after_appends(spark, tmp_path, monkeypatch):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n")).select(df.columns)

    monkeypatch.setattr(store_module, "FOLDERS_PER_COMPACTION", 3)
    store, dir_counts = Store(spark, tmp_path), []
    for n in range(10):
        with store.load() as load:
            load.append("sums", make_daily_df(spark, (n, FIRST)), merge=sum_by_day)
        dir_counts.append(
            len({Path(file).parent for file in store.read("sums").inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert values(store.read("sums"), "n") == [(9,), (36,)]


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert local(scratch_dir).parent == local(checkpoint_dir)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "test")
    with scratch_scope():
        scoped_dir = scratch_folder(spark, "test")
        assert local(scoped_dir).exists()
    assert not local(scoped_dir).exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("block_bytes", ["1000", "100000"])
def test_round_trip_preserves_line_order_and_numbers(spark, tmp_path, block_bytes):
    lines = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "a b+%20.txt")
        .otherwise("ø.txt")
        .alias("file_name"),
        (-F.col("id")).alias("place"),
        F.when(F.col("id") % 100 == 1, "")
        .otherwise(F.col("id").cast("string"))
        .alias("line_text"),
    )
    write_lines(lines, ["place"], Folder(spark, tmp_path), header="top")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        numbered_df = read_lines(spark, str(tmp_path))
        actual = values(numbered_df, "file_name", "line_no", "line_text")
    assert (tmp_path / "a b+%20.txt").read_text().startswith("top\n2997\n2994\n")
    assert actual == [
        (file.name, *line)
        for file in sorted(tmp_path.iterdir())
        for line in enumerate(file.read_text().splitlines(), start=1)
    ]


def test_read_lines_splits_only_on_line_feed(spark, tmp_path):
    (tmp_path / "text").write_bytes(b"a\rb\r\n\nc")
    assert values(read_lines(spark, str(tmp_path)), "line_no", "line_text") == [
        (1, "a\rb"),
        (2, ""),
        (3, "c"),
    ]


def test_task_folder_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="bare file name"):
        TaskFolder.of(Folder(spark, tmp_path)).has("../elsewhere.csv")

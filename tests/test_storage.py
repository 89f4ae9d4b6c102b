"""Test stored tables, partition layouts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetwatt.errors import InvalidLocationError
from fleetwatt.sources.filesystem import Journal
from fleetwatt.sources.layouts import serial_block, week_in_id
from fleetwatt.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    scratch_root,
)
from fleetwatt.sources.stored import BatchLog, StoredTable
from tests.support import assert_same_rows, collect_tuples, stopping


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "shelf string, n int")


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, str(tmp_path), F.col("shelf"))
    stored_table.replace(rows(("a", 1), ("b: 5%", 2), (None, 3), ("", 4)))
    return stored_table


def test_upsert_does_not_rewrite_unaffected_partitions(table, rows):
    original_files = table.read({"a"}).inputFiles()
    table.upsert(rows(("b: 5%", 20), ("c", 30)), ["shelf"])
    assert_same_rows(
        table.read(), [("a", 1), ("b: 5%", 20), ("c", 30), (None, 3), ("", 4)]
    )
    assert table.read({"a"}).inputFiles() == original_files


def test_replace_drops_empty_partitions(table, rows):
    table.replace(rows(), {"a", "other"})
    assert collect_tuples(table.read()) == [("b: 5%", 2)]


def test_replace_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(rows(("a", 10)), {"c"})
    assert table.read().count() == 4


def test_interrupted_write_is_not_visible_and_can_be_retried(table, rows):
    original_rows = collect_tuples(table.read())
    with stopping(Journal, "append"):
        table.replace(rows(("a", 10), ("lost", 11)))
    assert_same_rows(table.read(), original_rows)
    table.replace(rows(("a", 10)))
    assert collect_tuples(table.read()) == [("a", 10)]


def test_merge_is_idempotent_for_replayed_batches(table, rows):
    for batch_id in (0, 0, 1, 1):
        table.merge(
            rows(("a", 1)),
            ["shelf"],
            lambda existing_df, new_df: existing_df.union(new_df),
            batch_id,
        )
    assert table.read({"a"}).count() == 3


def test_file_cleanup_keeps_previous_snapshot_readable(table, rows, tmp_path):
    for n in range(5):
        snapshot_df = table.read()
        expected = collect_tuples(table.read())
        table.replace(rows(("a", n)))
        assert_same_rows(snapshot_df, expected)
    assert len(list(tmp_path.glob("files-*"))) == 3


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_journal_detects_concurrent_write_conflict(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    base_entry = journal.append({"by": "first"}, after={})
    journal.append({"by": "second"}, after=base_entry)
    with pytest.raises(FileExistsError):
        journal.append({"by": "first"}, after=base_entry)


def test_batch_log_ignores_uncommitted_append(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), rows().schema, F.col("shelf"))
    assert log.read().isEmpty()
    log.append(rows(("a", 1), ("b", 2)), 0)
    with stopping(Journal, "append"):
        log.append(rows(("a", 3)), 1)
    assert collect_tuples(log.read({"a"})) == [("a", 1)]
    for _ in range(2):
        log.append(rows(("a", 3), ("a", 4)), 1)
    assert_same_rows(log.read(), [("a", 1), ("b", 2), ("a", 3), ("a", 4)])


def test_batch_log_compacts_files_and_prunes_journal_entries(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), rows().schema, merge_every=3)
    for batch_id in range(13):
        log.append(rows(("a", batch_id)), batch_id)
    assert_same_rows(log.read(), [("a", batch_id) for batch_id in range(13)])
    assert len({Path(path).parent for path in log.read().inputFiles()}) == 3
    assert len(list(tmp_path.glob("files-*"))) <= 6
    assert len(list(tmp_path.glob("_journal/*.json"))) == Journal.KEPT_NOTES


def test_journal_retains_entries_from_previous_runs(spark, tmp_path):
    stale_entry = Journal(spark, str(tmp_path)).append({}, after={})
    journal = Journal(spark, str(tmp_path))
    for _ in range(10):
        journal.append({}, after=journal.latest())
    assert [entry["number"] for entry in journal.recent(99)] == [11, 10, 9, 8, 1]
    with pytest.raises(FileExistsError):
        journal.append({}, after=stale_entry)


@pytest.mark.parametrize(
    ("layout", "identifier", "partition"),
    [
        (week_in_id, "WTG-007-20230131", "2023-01-30"),
        (week_in_id, "WTG-20221101-20240229-17", "2024-02-26"),
        (week_in_id, "WTG-007-20230231", "odd5"),
        (serial_block, "MNT-0042", "0"),
        (serial_block, "MNT-25000", "2"),
        (serial_block, "MNT-1000000000000", "1381"),
        (serial_block, "unusual", "odd11"),
    ],
)
def test_layout_derives_partition_from_id(spark, layout, identifier, partition):
    assert collect_tuples(
        spark.range(1).select(F.lit(identifier).alias("id")).select(layout("id"))
    ) == [(partition,)]


def test_materialize_writes_to_scratch_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    materialized_df = materialize(input_df)
    release(input_df, materialized_df)
    assert input_df.count() == 3
    assert not any(
        Path(path.removeprefix("file:")).exists()
        for path in materialized_df.inputFiles()
    )


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        scratch_root(make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(InvalidLocationError, match=CHECKPOINT_SETTING):
        scratch_root(make_fake_session("yarn", {}))


def test_checkpoint_dir_is_optional_in_local_mode():
    session = make_fake_session("local[2]", {})
    assert Path(scratch_root(session)).is_dir()
    assert scratch_root(session) == scratch_root(session)

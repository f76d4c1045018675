"""Tests for output tables and intermediate tables."""

import pytest
from pyspark.sql.functions import assert_true, col, lit

from storepulse.storage import journal, scratch
from storepulse.storage.paths import FolderTracker, SharedPath
from storepulse.storage.tables import AppendTable, PartitionedTable, Table
from tests.support import assert_rows


def test_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    assert [
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        for batch_id in (0, 1, 1)
    ] == [True, True, False]
    assert_rows(spark.read.parquet(str(tmp_path)).select("id"), [(0,), (1,)])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "broken").isNull())
        )
    assert_rows(table.read(), [(0,)])


def test_table_is_readable_when_replace_is_interrupted_between_renames(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "table"))
    original_rename = SharedPath.rename
    table.replace(spark.range(1))
    monkeypatch.setattr(
        SharedPath,
        "rename",
        lambda path, target: target.name == "table" or original_rename(path, target),
    )
    assert_rows(table.replace(spark.range(5)), [(0,)])


def test_journal_stores_each_row_once_and_evicts_expired_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "SMALL_BYTES", 0)
    event_journal = journal.Journal(SharedPath(spark, str(tmp_path)))
    for batch_id in (0, 1, 2, 3, 4, 4):
        assert_rows(
            event_journal.read(batch_id, "epoch_s bigint", -9),
            [(epoch_s,) for epoch_s in range(max(batch_id - 2, 0), batch_id)],
        )
        event_journal.append(
            batch_id,
            spark.range(batch_id, batch_id + 1).toDF("epoch_s"),
            batch_id - 1,
            batch_id,
            step=batch_id,
        )
    assert event_journal.progress(5) == {"step": 4}
    assert_rows(spark.read.parquet(str(tmp_path)), [(2, 2), (3, 3), (4, 4)])


def test_folder_tracker_removes_only_tracked_folders(spark, tmp_path):
    tracked_dir, untracked_dir = (
        SharedPath(spark, str(tmp_path)) / name for name in ("ours", "theirs")
    )
    tracker = FolderTracker()
    tracker.add(tracked_dir)
    for folder in (tracked_dir, untracked_dir):
        folder.make_folder()
        tracker.release(folder)
    assert not tracked_dir.exists() and untracked_dir.exists()


def test_prune_retains_required_versions_and_versions_from_other_runs(spark, tmp_path):
    previous_run, current_run = (
        PartitionedTable(spark, str(tmp_path), "id bigint, part string", "part")
        for _ in "12"
    )
    writes = [
        (previous_run, "a"),
        (current_run, "a"),
        (current_run, "b"),
        (current_run, "a"),
        (current_run, "a"),
    ]
    for version, (table, partition) in enumerate(writes, start=1):
        table.replace_partitions(
            spark.range(version, version + 1).withColumn("part", lit(partition)),
            "label",
        )
        table.prune(keep=2)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"version={version}" for version in (1, 3, 4, 5)
    ]
    assert_rows(current_run.read(), [(3, "b"), (5, "a")])


def test_scratch_scope_removes_only_tables_saved_in_scope(spark):
    unscoped_table = scratch.save(spark.range(1), "outside")
    with scratch.scratch_scope():
        scoped_table = scratch.save(spark.range(1), "inside")
    assert unscoped_table.folder.exists() and not scoped_table.folder.exists()


def test_is_small_uses_uncompressed_size(spark):
    assert scratch.save(spark.range(1000), "narrow").is_small
    assert not scratch.save(
        spark.range(1000).withColumn("text", lit("x" * 50_000)), "wide"
    ).is_small


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "anything")

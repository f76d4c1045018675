"""Tests for compacting a streaming output, including concurrent appends and crash recovery."""

from datetime import date

import pyarrow as pa
import pytest

from storepulse.jobs import compaction
from storepulse.jobs.compaction import compact_output
from storepulse.storage.paths import SharedPath
from storepulse.storage.tables import AppendTable
from tests.support import assert_rows, recorded_tasks, collect_rows

FIRST = date(2024, 2, 29)
SECOND = date(2024, 3, 1)


def add(table: AppendTable, batch_id: int, *days: date | None) -> bool:
    rows = pa.table(
        {"id": [batch_id] * 2 * len(days), "day": pa.array(days * 2, pa.date32())}
    )
    return table.append(
        table.folder.spark.createDataFrame(rows).coalesce(1),
        batch_id,
        partition_by=["day"],
    )


@pytest.fixture
def table(spark, tmp_path) -> AppendTable:
    archive = AppendTable(spark, str(tmp_path / "archive"))
    for batch_id in range(2):
        add(archive, batch_id, FIRST, SECOND, None)
    return archive


def test_compacts_only_partitions_with_new_files(spark, tmp_path, table):
    rows = collect_rows(table.read())
    assert_rows(
        compact_output(spark, str(table.folder)),
        [(day, 4, 2, 4, 1) for day in (FIRST, SECOND, None)],
    )
    unchanged_files = list(tmp_path.glob(f"archive/*/day={SECOND}/*.parquet"))
    assert not add(table, 1, FIRST) and add(table, 2, FIRST)
    report = compact_output(spark, str(table.folder))
    assert_rows(report, [(FIRST, 6, 2, 6, 1), (SECOND, 4, 1, 4, 1), (None, 4, 1, 4, 1)])
    assert list(tmp_path.glob(f"archive/*/day={SECOND}/*.parquet")) == unchanged_files
    assert_rows(
        spark.read.parquet(str(table.folder)).drop("batch"), rows + [(2, FIRST)] * 2
    )


def test_compacts_unpartitioned_output_to_target_file_size(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "rankings"))
    for batch_id in range(3):
        table.append(
            spark.range(batch_id * 1000, (batch_id + 1) * 1000, numPartitions=2),
            batch_id,
        )
    total_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("rankings/*/*.parquet")
    )
    assert_rows(
        compact_output(spark, str(table.folder), target_bytes=total_bytes * 2 // 3),
        [(None, 3000, 6, 3000, 2)],
    )
    assert table.batches() == ["compacted-1"]
    assert_rows(table.read(), [(row_id,) for row_id in range(3000)])


def test_compaction_does_not_buffer_rows_or_modify_session_conf(spark, table):
    original_conf = spark.conf.getAll
    with recorded_tasks(spark) as tasks:
        compact_output(spark, str(table.folder))
    assert [
        task.peakExecutionMemory()
        for task in tasks
        if task.outputMetrics().recordsWritten()
    ] == [0, 0, 0]
    assert spark.conf.getAll == original_conf


def test_compacted_files_are_written_with_session_conf(spark, tmp_path, table):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    compact_output(session, str(table.folder))
    assert len(list(tmp_path.glob("archive/*/*/*.gz.parquet"))) == 3


def test_preserves_batch_appended_during_compaction(spark, table, monkeypatch):
    rows = collect_rows(table.read())
    original_merge = compaction._merge
    monkeypatch.setattr(
        compaction,
        "_merge",
        lambda *args: add(table, 2, FIRST) and original_merge(*args),
    )
    compact_output(spark, str(table.folder))
    assert_rows(table.read(), rows + [(2, FIRST)] * 2)


@pytest.mark.parametrize("renames", [1, 2, 3])
def test_crash_during_rename_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch, renames
):
    rows = collect_rows(table.read())
    original_rename = SharedPath.rename
    completed_renames = []

    def rename_or_fail(path, target):
        if len(completed_renames) == renames:
            raise OSError("the job was killed")
        completed_renames.append(original_rename(path, target))

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the job was killed"
    ):
        patch.setattr(SharedPath, "rename", rename_or_fail)
        compact_output(spark, str(table.folder))
    assert_rows(table.read(), rows)
    assert_rows(
        compact_output(spark, str(table.folder)).select("rows_after", "files_after"),
        [(4, 1)] * 3,
    )
    assert_rows(spark.read.parquet(str(table.folder)).drop("batch"), rows)

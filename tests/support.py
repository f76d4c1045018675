"""Test helpers for building small logs and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from storepulse.operators import (
    coincidences,
    copies,
    graphs,
    joins,
    ranking,
    scans,
    sequences,
    windows,
)
from storepulse.plans import disorder
from storepulse.sources.logs import Log
from storepulse.storage import scratch

# 2024-02-29 00:00:00 UTC
MIDNIGHT = 1_709_164_800

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


@contextmanager
def tiny_thresholds(spark: SparkSession) -> Iterator[None]:
    """Lower all block sizes and thresholds so small inputs exercise the code paths for hot keys and large tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sequences, "BLOCK_S", 7)
        patch.setattr(scans, "BLOCK_S", 4)
        patch.setattr(scans, "CHUNK", 3)
        patch.setattr(ranking, "PRUNE_ABOVE_ROWS", 0)
        patch.setattr(windows, "WINDOW_LENGTHS_PER_BLOCK", 1)
        patch.setattr(copies, "COPIES_PER_CHUNK", 2)
        patch.setattr(joins, "ROWS_PER_SALT", 3)
        patch.setattr(coincidences, "CROWD", 3)
        patch.setattr(graphs, "SINGLE_HOPS", 2)
        patch.setattr(disorder, "ARRIVAL_BLOCK_MS", 5_000)
        patch.setattr(scratch, "BROADCAST_BYTES", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every Spark task run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    task_metrics = []

    def run_marker_stage() -> int:
        job_group = uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        (job_id,) = tracker.getJobIdsForGroup(job_group)
        return max(tracker.getJobInfo(job_id).stageIds)

    tracker = spark.sparkContext.statusTracker()
    first_stage_id = run_marker_stage() + 1
    yield task_metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000)
        task_metrics.extend(
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        )


def run_concurrently(
    request: pytest.FixtureRequest, param_name: str, func: Callable
) -> dict[object, Future]:
    """Call ``func`` with the ``param_name`` value of each selected test that uses the requesting fixture.

    Calls run in a thread pool because small jobs leave most cores idle.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            value: pool.submit(func, value)
            for value in (test.callspec.params[param_name] for test in tests)
        }


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. A log's trailing ``arrival_ms`` column defaults to 0 when omitted."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [{"arrival_ms": 0} | dict(zip(arrow_schema.names, row)) for row in rows],
        arrow_schema,
    )


def make_df(spark: SparkSession, log: Log | str, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from rows, given a log source or a schema string."""
    return spark.createDataFrame(
        make_arrow_table(log.schema if isinstance(log, Log) else log, rows)
    ).repartition(3)


def append_log_file(data_dir: Path, log: Log, rows: Iterable[tuple]) -> str:
    """Add a Parquet file to a log under ``data_dir`` and return the log's path."""
    path = Path(log.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(log.schema, rows), path / f"{uuid4().hex}.parquet")
    return str(path)


def make_request_line(offset_s: int, url: str, ip: str = "192.0.2.1") -> str:
    """Build a synthetic access log line for a request ``offset_s`` seconds after ``MIDNIGHT``."""
    return f"{ip} - - {datetime.fromtimestamp(MIDNIGHT + offset_s, UTC):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"


def collect_rows(df: DataFrame, origin_s: int = 0) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to seconds since ``origin_s``."""
    columns = [
        unix_seconds(name) - origin_s if dtype == "timestamp" else col(name)
        for name, dtype in df.dtypes
    ]
    return [tuple(row) for row in df.select(columns).collect()]


def assert_rows(df: DataFrame, expected: Iterable[tuple], origin_s: int = 0) -> None:
    actual = Counter(collect_rows(df, origin_s))
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"surplus: {str(actual - expected)[:500]}\nmissing: {str(expected - actual)[:500]}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each log in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the logs in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def register(
    connection: duckdb.DuckDBPyConnection, df: DataFrame, name: str = "actual"
) -> None:
    """Register a DataFrame as a DuckDB view, with timestamps in UTC."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    connection.register(name, table.cast(pa.schema(zip(table.column_names, types))))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows (including duplicates) match ``query``, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        register(connection, df)
        connection.sql(f"CREATE TABLE expected AS {query}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        surplus = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL LIMIT 5"
        ).fetchall()
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL LIMIT 5"
        ).fetchall()
        assert not surplus and not missing, f"surplus: {surplus}\nmissing: {missing}"
        return len(expected)

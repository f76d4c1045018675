"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from storepulse.session import is_local
from storepulse.storage.paths import FolderTracker, SharedPath

BROADCAST_BYTES = 32 * 2**20

_scratch_folders = FolderTracker()
_scoped_scratch_paths: ContextVar[list[SharedPath]] = ContextVar("saved_in_scope")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing has used yet, under ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="storepulse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(temp_dir)
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid4().hex}"


@dataclass
class ScratchTable:
    """A materialized intermediate table."""

    rows: DataFrame
    folder: SharedPath

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    @cached_property
    def is_small(self) -> bool:
        """Whether the uncompressed table is small enough to broadcast. Assumes no nested columns."""
        if self.folder.size_bytes() > BROADCAST_BYTES:
            return False
        fixed_row_bytes = 8 * (len(self.rows.columns) + 1)
        string_sizes = [
            coalesce(octet_length(c), lit(0))
            for c, dtype in self.rows.dtypes
            if dtype == "string"
        ]
        if not string_sizes:
            return self.count * fixed_row_bytes <= BROADCAST_BYTES
        return (
            self.rows.agg(F.sum(sum(string_sizes) + fixed_row_bytes)).first()[0] or 0
        ) <= BROADCAST_BYTES

    def release(self) -> None:
        """Delete the table's files. Call only after the last read."""
        _scratch_folders.release(self.folder)


def save(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> ScratchTable:
    """Materialize ``rows`` as a scratch table, truncating the lineage."""
    spark = rows.sparkSession
    folder = SharedPath(spark, new_scratch_path(spark, purpose))
    _scratch_folders.add(folder)
    _scoped_scratch_paths.get([]).append(folder)
    rows.write.partitionBy(*partition_by).parquet(str(folder))
    return ScratchTable(spark.read.schema(rows.schema).parquet(str(folder)), folder)


@contextmanager
def scratch_scope() -> Iterator[list[SharedPath]]:
    """Delete the scratch tables saved inside a block or decorated function when it exits.

    To keep a result, write it elsewhere or remove its path from the yielded list.
    """
    token = _scoped_scratch_paths.set([])
    try:
        yield _scoped_scratch_paths.get()
    finally:
        for folder in _scoped_scratch_paths.get():
            _scratch_folders.release(folder)
        _scoped_scratch_paths.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

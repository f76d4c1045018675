"""Parquet output tables that failed or retried runs cannot corrupt.

Rows are written to a hidden staging directory and committed by renaming it. Data published by an earlier run is never
deleted: once superseded, it is archived in ``_history`` next to the table, where table reads do not pick it up. This
requires a file system with atomic directory renames and a single writer per table at a time.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct
from pyspark.sql.types import StructField, StructType

from storepulse.storage.paths import FolderTracker, SharedPath

COMPACTED_PREFIX = "compacted-"
REPLACES_FILE = "_replaces.json"
WITHDRAWN = "withdrawn"


@contextmanager
def publishing(parent: SharedPath, name: str) -> Iterator[SharedPath]:
    """Yield a hidden staging path and rename it to ``parent/name`` if the block succeeds."""
    staging_path = parent / f"_draft-{uuid4().hex}"
    yield staging_path
    staging_path.rename(parent / name)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def get_history_path(table_path: SharedPath) -> SharedPath:
    """Return the directory where a table's superseded files are archived."""
    return table_path.parent / "_history" / table_path.name


class AppendTable:
    """An append-only table with one ``batch=<id>`` directory per batch, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = SharedPath(spark, path)
        self._schema_file = self.folder / "_schema.json"

    def declare(self, schema: StructType | str) -> None:
        """Save the schema if none is stored yet, so the table can be read while it is empty."""
        if not self._schema_file.exists():
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._schema_file.write_text(
                StructType([StructField(f.name, f.dataType) for f in fields]).json()
            )

    def append(
        self, rows: DataFrame, batch_id: int | str, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append ``rows`` idempotently. Return ``True`` if written, or ``False`` if ``batch_id`` already exists."""
        if self.batch_folder(batch_id).exists():
            return False
        self.declare(rows.schema)
        with publishing(self.folder, f"batch={batch_id}") as staging_path:
            rows.write.partitionBy(*partition_by).parquet(str(staging_path))
        return True

    def batch_folder(self, batch_id: int | str) -> SharedPath:
        """Return a batch's path, which may not exist yet. After compaction, this is in the table's history."""
        archived_path = get_history_path(self.folder) / f"batch={batch_id}"
        return (
            archived_path
            if archived_path.exists()
            else self.folder / archived_path.name
        )

    def batches(self) -> list[str]:
        return self.folder.partition_values("batch")

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._schema_file.read_text()))

    def compactions(self) -> int:
        """Return the number of compactions. Each one adds a batch of merged files."""
        return sum(batch_id.startswith(COMPACTED_PREFIX) for batch_id in self.batches())

    def last_compaction(self) -> SharedPath:
        return self.folder / f"batch={COMPACTED_PREFIX}{self.compactions()}"

    def superseded(self) -> list[str]:
        """List the directories merged by the latest compaction, if it has not finished archiving them."""
        manifest_path = self.last_compaction() / REPLACES_FILE
        return json.loads(manifest_path.read_text()) if manifest_path.exists() else []

    def read_parts(self) -> DataFrame:
        """Read all rows, adding each row's partition directory (``_part``) and source file metadata (``_file``)."""
        schema = self.schema()
        part_col = regexp_extract(
            "_metadata.file_path", r".*/(batch=.*)/[^/]+$", 1
        ).alias("_part")
        file_col = struct("_metadata.file_path", "_metadata.file_size").alias("_file")
        df = (
            self.folder.spark.read.schema(schema)
            .parquet(str(self.folder))
            .select(*schema.names, part_col, file_col)
        )
        superseded = self.superseded()
        return df.filter(~col("_part").isin(superseded)) if superseded else df

    def read(self) -> DataFrame:
        return self.read_parts().drop("_part", "_file")

    def read_without(self, retractions: "AppendTable") -> DataFrame:
        """Read the table, excluding rows that match a row of ``retractions`` with a higher batch number."""
        batch_number = regexp_extract("_part", r"^batch=\D*(\d+)", 1).cast("bigint")
        join_keys = retractions.schema().names
        retractions_df = (
            retractions.read_parts()
            .groupBy(join_keys)
            .agg(F.max(batch_number).alias("_withdrawn_in"))
        )
        joined_df = self.read_parts().join(retractions_df, join_keys, "left")
        return joined_df.filter(
            batch_number >= coalesce("_withdrawn_in", lit(0))
        ).select(self.schema().names)

    def read_batch(self, batch_id: int | str) -> DataFrame:
        return self.folder.spark.read.schema(self.schema()).parquet(
            str(self.batch_folder(batch_id))
        )

    def expose(self, view: str) -> None:
        """Register the table as a temp view. The view lists files at query time, so it includes later batches."""
        columns = ", ".join(f"`{name}`" for name in self.schema().names)
        self.folder.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW `{view}` AS SELECT {columns} FROM parquet.`{self.folder}`"
        )


class VersionStore:
    """Manages the ``version=<n>`` directories of a table, report or model. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = SharedPath(spark, path)

    def numbers(self) -> list[int]:
        return list(map(int, self.folder.partition_values("version")))

    def latest(self) -> int:
        """Return the current version number, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def path(self, version: int) -> SharedPath:
        return self.folder / f"version={version}"

    def current(self) -> SharedPath:
        version = self.latest()
        if not version:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return self.path(version)

    @contextmanager
    def publishing_next(self) -> Iterator[SharedPath]:
        with publishing(self.folder, self.path(self.latest() + 1).name) as staging_path:
            yield staging_path


@contextmanager
def replacing(folder: SharedPath) -> Iterator[SharedPath]:
    """Yield a hidden staging path that replaces ``folder`` if the block succeeds. The old contents are archived."""
    with publishing(folder.parent, folder.name) as staging_path:
        yield staging_path
        if folder.exists():
            history = VersionStore(folder.spark, str(get_history_path(folder)))
            folder.rename(history.path(history.latest() + 1))


class Table:
    """A table that is fully overwritten on each write. Its directory holds only the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedPath(spark, path)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return the result read back from storage."""
        with replacing(self._folder) as staging_path:
            rows.write.partitionBy(*partition_by).parquet(str(staging_path))
            AppendTable(self._spark, str(staging_path)).declare(rows.schema)
        return self.read()

    def read(self) -> DataFrame:
        """Read the table, or its latest archived version if an overwrite was interrupted between its two renames."""
        history = VersionStore(self._spark, str(get_history_path(self._folder)))
        folder = self._folder if self._folder.exists() else history.current()
        schema = AppendTable(self._spark, str(folder)).schema()
        return self._spark.read.schema(schema).parquet(str(folder)).select(schema.names)


def replace_tables(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the named tables under ``output``, partitioning by ``day`` if present. Return the stored tables."""
    return {
        name: Table(df.sparkSession, f"{output}/{name}").replace(
            df, ["day"] if "day" in df.columns else []
        )
        for name, df in tables.items()
    }


class PartitionedTable:
    """A table where each write atomically overwrites some partitions and leaves the rest unchanged.

    Each version stores only the partitions it overwrote, plus a manifest that points to the others. Every
    write has a label, such as a load ID, so a restarted job can identify work that is already committed.
    """

    MANIFEST = "_manifest.json"

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._column = partition_by
        self._written = FolderTracker()

    def _manifest(self, version: int) -> dict:
        if not version:
            return {"label": None, "partitions": {}}
        return json.loads((self._versions.path(version) / self.MANIFEST).read_text())

    def _base(self, undo_last: bool) -> int:
        latest_version = self._versions.latest()
        return self._manifest(latest_version)["base"] if undo_last else latest_version

    def last_label(self) -> str | None:
        """Return the label of the latest write."""
        return self._manifest(self._versions.latest())["label"]

    def labels(self, undo_last: bool = False) -> dict[str, str]:
        """Map each partition value to the label of the write that produced it."""
        partitions = self._manifest(self._base(undo_last))["partitions"]
        return {value: entry["label"] for value, entry in partitions.items()}

    def read(
        self, partitions: Iterable | None = None, undo_last: bool = False
    ) -> DataFrame:
        """Read the given partitions (all by default). With ``undo_last``, read the snapshot before the latest write."""
        entries = self._manifest(self._base(undo_last))["partitions"]
        selected = (
            entries.keys()
            if partitions is None
            else entries.keys() & set(map(str, partitions))
        )
        paths = [
            str(
                self._versions.path(entries[value]["version"])
                / f"{self._column}={value}"
            )
            for value in selected
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", str(self._versions.folder)
        )
        return reader.parquet(*paths).select(self._schema.names)

    def replace_partitions(
        self,
        rows: DataFrame,
        label: str,
        covering: Iterable = (),
        undo_last: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``. Partitions in ``covering`` that receive no rows are truncated.

        With ``undo_last``, this write replaces the latest write instead of being applied on top of it.
        """
        version = self._versions.latest() + 1
        base = self._base(undo_last)
        entries = self._manifest(base)["partitions"]
        with publishing(
            self._versions.folder, self._versions.path(version).name
        ) as staging_path:
            rows.select(self._schema.names).write.partitionBy(self._column).parquet(
                str(staging_path)
            )
            for value in covering:
                (staging_path / f"{self._column}={value}").make_folder()
            for value in staging_path.partition_values(self._column):
                entries[value] = {"version": version, "label": label}
            (staging_path / self.MANIFEST).write_text(
                json.dumps({"label": label, "base": base, "partitions": entries})
            )
        self._written.add(self._versions.path(version))

    def prune(self, keep: int) -> None:
        """Delete versions written by this instance that are not referenced by the latest ``keep`` versions."""
        min_retained_version = max(self._versions.latest() - keep + 1, 0)
        referenced = {
            entry["version"]
            for entry in self._manifest(min_retained_version)["partitions"].values()
        }
        for version in self._versions.numbers():
            if version < min_retained_version and version not in referenced:
                self._written.release(self._versions.path(version))

"""Small-file compaction for the outputs of streaming jobs.

Compacted files are written as a new batch, along with a manifest of the directories they replace. A single rename
commits the batch: from then on the table's reader skips those directories, which are then moved to the table's history.
Batches that arrive during compaction are not in the manifest and are unaffected.
"""

import json
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
)

from storepulse.jobs.ingest import ControlTotalMismatchError
from storepulse.session import clone_session
from storepulse.storage.tables import (
    COMPACTED_PREFIX,
    REPLACES_FILE,
    WITHDRAWN,
    AppendTable,
    get_history_path,
    publishing,
)

REPORT_SCHEMA = "day string, rows_before bigint, files_before bigint, rows_after bigint, files_after bigint"
# Spark sorts a task's rows by day before writing, unless the concurrent writer limit exceeds the task's number of days.
# Each compaction task handles a single day, so this setting avoids the sort regardless of the target file size.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def _is_compacted(partition_path: str) -> bool:
    return partition_path.startswith(f"batch={COMPACTED_PREFIX}")


def _extract_partition_day(path: str) -> Column:
    """Extract the ``day`` partition value from a file path, or an empty string if the table is not partitioned by day."""
    return regexp_extract(path, r"/day=([^/]+)/[^/]+$", 1).alias("day")


def _archive_superseded(table: AppendTable) -> None:
    if parts := table.superseded():
        history_dir = get_history_path(table.folder)
        batch_dir = table.last_compaction()
        # All day partitions of a streaming batch are compacted together, so move its entire directory.
        for relative_dir in {
            part if _is_compacted(part) else part.partition("/")[0] for part in parts
        }:
            if (table.folder / relative_dir).exists():
                (table.folder / relative_dir).rename(history_dir / relative_dir)
        (batch_dir / REPLACES_FILE).rename(history_dir / batch_dir.name / REPLACES_FILE)


def _collect_partition_stats(table: AppendTable) -> list[Row]:
    """Collect ``day``, ``rows``, ``files`` and ``bytes`` for each ``part`` (one day partition of one batch)."""
    file_row_counts_df = (
        table.read_parts().groupBy(col("_part").alias("part"), "_file").count()
    )
    agg_exprs = (
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.sum("_file.file_size").alias("bytes"),
    )
    return (
        file_row_counts_df.groupBy("part", _extract_partition_day("_file.file_path"))
        .agg(*agg_exprs)
        .collect()
    )


def _sum_by_day(parts: list[Row], metric: str) -> Counter:
    totals = Counter()
    for part in parts:
        totals[part.day] += part[metric]
    return totals


def _merge(table: AppendTable, parts: list[Row], target_bytes: int) -> list[Row]:
    """Compact ``parts`` into a batch with as few files as ``target_bytes`` allows. Return its row and file counts by day."""
    spark = clone_session(table.folder.spark, CONCURRENT_WRITER_CONF)
    schema = table.schema()
    part_names = [part.part for part in parts]
    files_per_day = {
        day: -(-total_bytes // target_bytes)
        for day, total_bytes in _sum_by_day(parts, "bytes").items()
    }
    day_col = _extract_partition_day("_metadata.file_path")

    def lookup_by_day(values: list[int]) -> Column:
        return map_from_arrays(lit(list(files_per_day)), lit(values))[day_col]

    source_paths = (str(table.folder / name) for name in part_names)
    source_df = (
        spark.read.schema(schema)
        .option("basePath", str(table.folder))
        .parquet(*source_paths)
    )
    hash_bucket = pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"),
        lookup_by_day(list(files_per_day.values())),
    )
    output_df = source_df.withColumn(
        "_file",
        lookup_by_day(list(accumulate(files_per_day.values()))) - 1 - hash_bucket,
    )
    output_df = output_df.repartitionById(sum(files_per_day.values()), "_file").select(
        schema.names
    )
    with publishing(
        table.folder, f"batch={COMPACTED_PREFIX}{table.compactions() + 1}"
    ) as staging_dir:
        output_df.write.partitionBy([] if "" in files_per_day else ["day"]).parquet(
            str(staging_dir)
        )
        agg_exprs = (
            count("*").alias("rows"),
            count_distinct("_metadata.file_name").alias("files"),
        )
        output_stats = (
            spark.read.schema(schema)
            .parquet(str(staging_dir))
            .groupBy(day_col)
            .agg(*agg_exprs)
            .collect()
        )
        if _sum_by_day(output_stats, "rows") != _sum_by_day(parts, "rows"):
            raise ControlTotalMismatchError(
                f"the merged files of {table.folder} do not hold the rows of those they replace"
            )
        (staging_dir / REPLACES_FILE).write_text(json.dumps(part_names))
    return output_stats


def compact_output(
    spark: SparkSession, output: str, target_bytes: int = 128 * 2**20
) -> DataFrame:
    """Compact the small files for each event day in a streaming job's ``output``, such as ``<job folder>/archive``.

    Skip days with no new files and compacted partitions whose files average over half the target size. An output not
    partitioned by day is treated as one day with a null date. Return row and file counts by day, before and after.
    """
    table = AppendTable(spark, output)
    if (table.folder.parent / WITHDRAWN).exists():
        raise ValueError(
            f"rows of {output} are withdrawn by batch number, which merging would lose"
        )
    _archive_superseded(table)
    parts = _collect_partition_stats(table)
    new_parts = {part for part in parts if not _is_compacted(part.part)}
    affected_days = {part.day for part in new_parts}
    parts_to_compact = new_parts | {
        part
        for part in parts
        if part.day in affected_days and 2 * part.bytes <= part.files * target_bytes
    }
    parts_after = [
        *set(parts) - parts_to_compact,
        *(
            _merge(table, list(parts_to_compact), target_bytes)
            if parts_to_compact
            else []
        ),
    ]
    _archive_superseded(table)
    totals = [
        _sum_by_day(stats, metric)
        for stats in (parts, parts_after)
        for metric in ("rows", "files")
    ]
    report_df = spark.createDataFrame(
        [(day, *(total[day] for total in totals)) for day in totals[0]], REPORT_SCHEMA
    )
    return report_df.withColumn("day", col("day").try_cast("date"))

"""Streaming jobs that ingest raw records into a topic, typed tables or the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    greatest,
    lit,
    timestamp_seconds,
    unix_date,
)

from storepulse.functions.columns import all_not_null, is_valid_event
from storepulse.functions.time import DAY, utc_day
from storepulse.sources import csv_lines
from storepulse.sources.logs import CSV_LINES, USER_BEHAVIOR, Source
from storepulse.sources.topics import Topic
from storepulse.storage.scratch import cached
from storepulse.streaming.job import MIN_EVENT_TIME_S, StreamJob
from storepulse.streaming.settling import (
    MAX_EVENT_TIME_COLUMN,
    FinalizedRange,
    process_micro_batches,
    mark_invalid_records,
)

BEHAVIOR_TOPIC = "hotItems"


def publish_lines(
    spark: SparkSession,
    source: Source | str,
    output: str,
    destination: str,
    topic: str = BEHAVIOR_TOPIC,
    feed: str = "user_behavior",
) -> StreamJob:
    """Publish every raw line of a feed, unchanged, as a message without a key.

    The checkpoint in ``output`` tracks which files were published, so a rerun sends only new files.
    """
    job = StreamJob(spark, output)
    lines = job.read(CSV_LINES, source).filter(
        (col("feed") == feed) & all_not_null("line")
    )
    job.add("publish", Topic(destination, topic).writer(lines, col("line")))
    return job


def ingest_csv(spark: SparkSession, source: Source | str, output: str) -> StreamJob:
    """Append each raw line to its feed's typed table, or to ``quarantine`` with a rejection reason.

    A retried batch skips the outputs it already completed, so every line is written exactly once.
    """
    job = StreamJob(spark, output)

    def route_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            for feed in csv_lines.LAYOUTS:
                job.append(feed, csv_lines.build_feed_table(parsed, feed), batch_id)
            job.append("quarantine", csv_lines.rejected(parsed), batch_id)

    job.for_each_batch(
        "ingest", csv_lines.parse_lines(job.read(CSV_LINES, source)), route_batch
    )
    return job


def archive_behavior(
    spark: SparkSession,
    source: Source | str,
    output: str,
    delay_s: int | None = 2 * DAY,
) -> StreamJob:
    """Deduplicate behavior records and append each to ``archive`` on first arrival, partitioned by event day.

    Spark's state store holds the records from the last ``delay_s`` of event time. Older records are checked against
    their archive partitions instead, so deduplication works however late a record or its duplicate arrives.
    """
    job = StreamJob(spark, output, delay_s)
    records = job.read(USER_BEHAVIOR, source)
    key_columns = ["user_id", "item_id", "category_id", "behavior"]
    archive_columns = [
        *key_columns,
        timestamp_seconds("epoch_s").alias("ts"),
        utc_day().alias("day"),
    ]
    # Unlike dropDuplicates, an aggregation merges duplicates before the shuffle. A record is new if it has appeared in
    # only one batch. The current timestamp identifies the batch, because a retried batch keeps its original timestamp.
    new_records = (
        job.expiring(records.filter(is_valid_event()))
        .withColumn("batch_time", current_timestamp())
        .groupBy("event_time", "epoch_s", *key_columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("event_time")
    )
    clamped_epoch_s = greatest("epoch_s", lit(MIN_EVENT_TIME_S))

    def select_candidates(batch_df: DataFrame, max_event_time_s: int) -> DataFrame:
        """Keep deduplicated rows for recent records, and raw rows for records whose state may have been evicted."""
        is_recent = clamped_epoch_s > max_event_time_s - job.delay_s
        candidates = batch_df.filter(
            col("epoch_s").isNull() | (col("is_new").isNotNull() == is_recent)
        )
        return candidates.withColumn(MAX_EVENT_TIME_COLUMN, clamped_epoch_s)

    def write_batch(batch_df: DataFrame, finalized: FinalizedRange) -> None:
        new_df, late_df = (
            batch_df.filter(condition).select(archive_columns)
            for condition in ("is_new", "is_new IS NULL")
        )
        if days := late_df.agg(collect_set(unix_date("day"))).first()[0]:
            new_df = new_df.union(
                late_df.subtract(
                    job.result("archive").filter(unix_date("day").isin(days))
                )
            )
        job.append("archive", new_df, finalized.batch_id, partition_by=["day"])

    job.table("archive").declare(records.select(archive_columns).schema)
    raw_records = mark_invalid_records(records, is_valid_event()).drop("arrival_ms")
    process_micro_batches(
        job,
        "archive",
        new_records.unionByName(raw_records, allowMissingColumns=True),
        select_candidates,
        write_batch,
    )
    return job

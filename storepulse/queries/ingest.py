"""Queries that ingest, archive and merge raw records."""

from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from storepulse.functions.time import HOUR, floor_div, is_valid_epoch_s, utc_day
from storepulse.jobs import incremental, ingest
from storepulse.jobs.compaction import compact_output
from storepulse.queries import sql
from storepulse.sources import csv_lines
from storepulse.sources.logs import ACCESS_LOG, CSV_LINES, ORDER_EVENTS, USER_BEHAVIOR
from storepulse.sources.topics import Topic
from storepulse.storage.paths import SharedPath
from storepulse.storage.scratch import new_scratch_path
from storepulse.storage.tables import AppendTable
from storepulse.streaming import ingest as live
from storepulse.streaming.replay import replay

ACCEPTED_LINES_SQL = f"""
    SELECT line_id, feed,
        CASE WHEN feed IN ('user_behavior', 'ad_clicks', 'logins') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
        CASE feed WHEN 'user_behavior' THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
        CASE feed WHEN 'user_behavior' THEN TRY_CAST(f[3] AS INT) END AS category_id,
        CASE feed WHEN 'user_behavior' THEN f[4] END AS behavior,
        CASE feed WHEN 'ad_clicks' THEN TRY_CAST(f[2] AS BIGINT) END AS ad_id,
        CASE feed WHEN 'ad_clicks' THEN f[3] END AS province,
        CASE feed WHEN 'ad_clicks' THEN f[4] END AS city,
        CASE feed WHEN 'logins' THEN f[2] END AS ip,
        CASE feed WHEN 'logins' THEN f[3] WHEN 'order_events' THEN f[2] END AS event_type,
        CASE feed WHEN 'order_events' THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
        CASE feed WHEN 'order_events' THEN f[3] WHEN 'receipts' THEN f[1] END AS tx_id,
        CASE feed WHEN 'receipts' THEN f[2] END AS pay_channel,
        {sql.ts()} AS ts
    FROM {sql.VALIDATED_LINES}
    WHERE reason IS NULL
"""


def read_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five CSV logs in non-strict mode and union the typed tables into one wide table."""
    tables = ingest.load_csv_logs(
        spark,
        CSV_LINES.path(data_dir),
        new_scratch_path(spark, "csv-logs"),
        strict=False,
    )
    wide_table = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (tables[feed] for feed in csv_lines.LAYOUTS),
    )
    return wide_table.select(
        "line_id",
        "feed",
        *(name for name in csv_lines.FIELDS if name != "epoch_s"),
        "ts",
    )


REJECTED_LINES_SQL = f"SELECT line_id, feed, line, reason FROM {sql.VALIDATED_LINES} WHERE reason IS NOT NULL"


def csv_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines quarantined by streaming ingestion, each with its rejection reason."""
    job = live.ingest_csv(
        spark, CSV_LINES.path(data_dir), new_scratch_path(spark, "csv-ingestion")
    )
    return job.catch_up().result("quarantine")


PARSED_ACCESS_LOG_SQL = f"""
    SELECT line_id, url IS NOT NULL AS is_valid, ip, user_id, {sql.ts()} AS ts, method, url
    FROM access_log LEFT JOIN {sql.REQUESTS} USING (line_id)
"""


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each access log line into a typed request, flagging malformed lines as invalid."""
    tables = ingest.load_access_log(
        spark, ACCESS_LOG.path(data_dir), new_scratch_path(spark, "access-log")
    )
    valid = tables["requests"].select(
        "line_id", lit(True).alias("is_valid"), "ip", "user_id", "ts", "method", "url"
    )
    invalid = tables["quarantine"].select("line_id", lit(False).alias("is_valid"))
    return valid.unionByName(invalid, allowMissingColumns=True)


TOPIC_MESSAGES_SQL = """
    SELECT 'hotItems' AS topic, CAST(NULL AS VARCHAR) AS message_key, line AS message_value
    FROM csv_lines
    WHERE feed = 'user_behavior' AND line IS NOT NULL
"""


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw behavior lines to a topic and read the messages back."""
    scratch_dir = new_scratch_path(spark, "topic")
    topic = Topic(f"{scratch_dir}/topics", live.BEHAVIOR_TOPIC)
    live.publish_lines(
        spark,
        CSV_LINES.path(data_dir),
        f"{scratch_dir}/publisher",
        topic.destination,
        topic.name,
    ).catch_up()
    return topic.read(spark).toDF("topic", "message_key", "message_value")


DISTINCT_BEHAVIOR_SQL = f"""
    SELECT DISTINCT user_id, item_id, category_id, behavior, {sql.ts()} AS ts FROM user_behavior WHERE {sql.HAS_VALID_TIME}
"""


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of the behavior stream, with redelivered records deduplicated."""
    return (
        replay(live.archive_behavior, spark, data_dir, USER_BEHAVIOR)
        .result("archive")
        .drop("day")
    )


ARCHIVED_BEHAVIOR_SQL = f"""
    SELECT {sql.day("second")} AS day, user_id, item_id, category_id, behavior, {sql.ts("second")} AS ts, arrival_ms
    FROM (SELECT *, if({sql.HAS_VALID_TIME}, epoch_s, NULL) AS second FROM user_behavior)
"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the behavior log in hourly batches, compact after each day's last batch, and read the archive back."""
    scratch_dir = SharedPath(spark, new_scratch_path(spark, "compaction"))
    valid_epoch_s = when(is_valid_epoch_s(), col("epoch_s"))
    batched_events = USER_BEHAVIOR.load(spark, data_dir).select(
        utc_day(valid_epoch_s).alias("day"),
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        timestamp_seconds(valid_epoch_s).alias("ts"),
        "arrival_ms",
        floor_div("arrival_ms", HOUR * 1000).alias("batch"),
    )
    staging = AppendTable(spark, str(scratch_dir / "waiting"))
    archive = AppendTable(spark, str(scratch_dir / "archive"))
    batched_events.hint("rebalance", "batch", "day").write.partitionBy(
        "batch", "day"
    ).parquet(str(staging.folder))
    archive.declare(batched_events.drop("batch").schema)
    for _, hours in groupby(
        sorted(map(int, staging.batches())), lambda hour: hour // 24
    ):
        for hour in hours:
            staging.batch_folder(hour).rename(archive.batch_folder(hour))
        compact_output(spark, str(archive.folder))
    return archive.read()


ARRIVAL_DAY = sql.day("arrival_ms / 1000")

ORDER_STATE_SQL = f"""
    SELECT order_id, {sql.ts("create_s")} AS create_ts, {sql.ts("pay_s")} AS pay_ts, status, first_status, first_load,
        last_load
    FROM {sql.ORDERS}
    JOIN (
        SELECT order_id, arg_min({sql.ORDER_STATUS}, arrived) AS first_status, min(arrived) AS first_load,
            max(arrived) AS last_load
        FROM (SELECT order_id, {ARRIVAL_DAY} AS arrived, {sql.ORDER_TIMES} FROM {sql.VALID_ORDER_EVENTS} GROUP BY ALL)
        GROUP BY order_id
    ) USING (order_id)
"""


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order events one arrival day at a time and return the stored state of each order."""
    return incremental.upsert_order_state(
        spark, ORDER_EVENTS.path(data_dir), new_scratch_path(spark, "order-state")
    )


ITEM_DAILY_VIEWS_SQL = f"""
    SELECT day, item_id, count(*) AS views, count(*) FILTER (arrived > day) AS late_views, max(arrived) AS last_load
    FROM (SELECT item_id, {sql.day()} AS day, {ARRIVAL_DAY} AS arrived FROM {sql.ITEM_VIEWS})
    GROUP BY day, item_id
"""


def item_daily_views_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge views one arrival day at a time and return the stored view counts per day and item."""
    return incremental.merge_item_daily_views(
        spark, USER_BEHAVIOR.path(data_dir), new_scratch_path(spark, "daily-views")
    )

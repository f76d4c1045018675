"""Queries for the app's marketing channels."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import reports
from storepulse.plans import marketing
from storepulse.queries import sql
from storepulse.sources.logs import APP_EVENTS
from storepulse.storage.scratch import new_scratch_path
from storepulse.streaming import traffic as live
from storepulse.streaming.replay import replay

COUNTED_EVENTS = f"""(
    SELECT behavior, channel, {sql.floor_to("epoch_ms", 1000)} // 1000 AS epoch_s
    FROM app_events
    WHERE behavior != 'UNINSTALL' AND {sql.HAS_VALID_TIME_MS}
)"""

CHANNEL_COUNTS_SQL = f"""
    SELECT {sql.ts("end_s - 3600")} AS window_start, {sql.ts("end_s")} AS window_end, behavior, channel,
        count(*) AS events
    FROM {sql.explode_windows(COUNTED_EVENTS, 3600, 10)}
    GROUP BY end_s, behavior, channel
"""


def channel_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming app event counts by behavior and channel, in one-hour windows sliding every ten seconds."""
    return replay(live.channel_counts, spark, data_dir, APP_EVENTS).result("counts")


CHANNEL_REPORT_SQL = f"""
    SELECT strftime(counts.window_start, '%Y-%m-%d %H:%M:%S.0') AS window_start,
        strftime(counts.window_end, '%Y-%m-%d %H:%M:%S.0') AS window_end,
        CAST(epoch_ms(counts.window_start) AS VARCHAR) AS window_start_ms,
        CAST(epoch_ms(counts.window_end) AS VARCHAR) AS window_end_ms,
        behavior, channel, events
    FROM ({CHANNEL_COUNTS_SQL}) counts
"""


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report app event counts by behavior, channel and one-hour sliding window, with window bounds as strings."""
    return reports.channel_report(
        spark, APP_EVENTS.path(data_dir), new_scratch_path(spark, "channel-report")
    )


CHANNEL_FUNNEL_SQL = f"""
    WITH steps AS (SELECT * FROM app_events WHERE user_id IS NOT NULL AND {sql.HAS_VALID_TIME_MS}),
        first_clicks AS (
            SELECT user_id, channel, epoch_ms AS click_ms FROM steps WHERE behavior = 'CLICK'
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, channel NULLS LAST) = 1
        )
    SELECT channel, count(*) AS clicked, count(download_ms) AS downloaded, count(install_ms) AS installed,
        count(uninstall_ms) AS uninstalled
    FROM first_clicks device,
        (SELECT min(epoch_ms) AS download_ms FROM steps
            WHERE user_id = device.user_id AND behavior = 'DOWNLOAD' AND epoch_ms >= click_ms),
        (SELECT min(epoch_ms) AS install_ms FROM steps
            WHERE user_id = device.user_id AND behavior = 'INSTALL' AND epoch_ms >= download_ms),
        (SELECT min(epoch_ms) AS uninstall_ms FROM steps
            WHERE user_id = device.user_id AND behavior = 'UNINSTALL' AND epoch_ms >= install_ms)
    GROUP BY channel
"""


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that click, download, install and uninstall per channel, using first-click attribution."""
    return marketing.channel_funnel(APP_EVENTS.load(spark, data_dir))

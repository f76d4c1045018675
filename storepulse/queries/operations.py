"""Queries across multiple logs: the daily report, account profiles, the alert feed and late-data metrics."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import reports
from storepulse.jobs.backfill import backfill_daily_report
from storepulse.plans import disorder
from storepulse.queries import sql
from storepulse.queries.ads import AD_BLACKLIST_SQL
from storepulse.queries.logins import LOGIN_FAIL_PAIRS_SQL
from storepulse.sources.logs import (
    AD_CLICKS,
    APP_EVENTS,
    LOGINS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)
from storepulse.storage.scratch import new_scratch_path
from storepulse.streaming.alerts import alert_feed
from storepulse.streaming.replay import replay

DAILY_REPORT_SQL = f"""
    SELECT {sql.day()} AS day, metric, count(*) AS total
    FROM (
        SELECT epoch_s, 'views' AS metric FROM {sql.VIEWS}
        UNION ALL SELECT min(epoch_s), 'visitors' FROM {sql.USER_VIEWS} GROUP BY user_id, {sql.day()}
        UNION ALL SELECT {sql.floor_to("epoch_ms", 1000)} // 1000, 'installs' FROM app_events
            WHERE behavior = 'INSTALL' AND {sql.HAS_VALID_TIME_MS}
        UNION ALL SELECT epoch_s, if(ordinal = 101, 'blacklisted', 'kept_clicks') FROM {sql.NUMBERED_CLICKS}
            WHERE ordinal <= 101
        UNION ALL SELECT epoch_s, 'failed_logins' FROM logins WHERE event_type = 'fail' AND {sql.HAS_VALID_TIME}
        UNION ALL SELECT create_s, 'orders' FROM {sql.ORDERS} WHERE create_s IS NOT NULL
        UNION ALL SELECT create_s, 'timeouts' FROM {sql.ORDERS} WHERE status = 'timeout'
    )
    GROUP BY day, metric
"""


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily traffic, marketing, fraud and order metrics from all stored logs."""
    input_paths = (
        log.path(data_dir)
        for log in (USER_BEHAVIOR, APP_EVENTS, AD_CLICKS, LOGINS, ORDER_EVENTS)
    )
    return backfill_daily_report(
        spark, *input_paths, new_scratch_path(spark, "daily-report")
    )


ACCOUNT_PROFILES_SQL = f"""
    WITH events AS (
            FROM (FROM user_behavior UNION ALL BY NAME FROM ad_clicks UNION ALL BY NAME FROM logins)
            WHERE user_id IS NOT NULL AND {sql.HAS_VALID_TIME}
        ),
        favourites AS (
            SELECT user_id, category_id AS favourite FROM events WHERE behavior = 'pv' AND category_id IS NOT NULL
            GROUP BY user_id, category_id
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
        ),
        clicks AS (
            SELECT user_id, count(*) FILTER (ordinal <= 100) AS kept, count(*) FILTER (ordinal > 100) AS blocked
            FROM {sql.NUMBERED_CLICKS} GROUP BY user_id
        )
    SELECT user_id, {sql.ts("min(epoch_s)")} AS first_seen, {sql.ts("max(epoch_s)")} AS last_seen,
        count(DISTINCT {sql.day()}) AS active_days, count(*) FILTER (behavior = 'pv') AS views,
        count(*) FILTER (behavior = 'cart') AS carts, count(*) FILTER (behavior = 'buy') AS buys,
        min(favourite) AS top_category_id, coalesce(min(kept), 0) AS kept_clicks,
        coalesce(min(blocked), 0) AS blocked_clicks, count(*) FILTER (event_type = 'fail') AS failed_logins,
        first(ip ORDER BY epoch_s DESC, ip) FILTER (event_type = 'success' AND ip != '') AS last_ip
    FROM events LEFT JOIN favourites USING (user_id) LEFT JOIN clicks USING (user_id)
    GROUP BY user_id
"""


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one profile per account from the behavior, ad click and login logs."""
    input_paths = (log.path(data_dir) for log in (USER_BEHAVIOR, AD_CLICKS, LOGINS))
    return reports.account_profiles(
        spark, *input_paths, new_scratch_path(spark, "profiles")
    )


ALERT_FEED_SQL = f"""
    SELECT 'click_limit' AS kind, user_id AS subject_id, flagged_at AS alert_ts FROM ({AD_BLACKLIST_SQL})
    UNION SELECT 'login_failures', user_id, last_fail_ts FROM ({LOGIN_FAIL_PAIRS_SQL})
    UNION SELECT 'order_timeout', order_id, {sql.ts("create_s + 900")} FROM {sql.ORDERS} WHERE status = 'timeout'
    UNION SELECT status, order_id, {sql.ts("pay_s")} FROM {sql.ORDERS} WHERE status = 'pay_without_create'
"""


def alert_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined alerts from the streaming click, login and order detectors."""
    return replay(alert_feed, spark, data_dir, AD_CLICKS, LOGINS, ORDER_EVENTS).result(
        "feed"
    )


TYPED_LOGS = (USER_BEHAVIOR, APP_EVENTS, AD_CLICKS, LOGINS, ORDER_EVENTS, RECEIPTS)
EVENT_MS_FROM_MILLIS = f"if({sql.HAS_VALID_TIME_MS}, epoch_ms, NULL)"
EVENT_MS_FROM_SECONDS = f"if({sql.HAS_VALID_TIME}, epoch_s, NULL) * 1000"

LAGS = {log.name: f"""(
        SELECT {EVENT_MS_FROM_MILLIS if log is APP_EVENTS else EVENT_MS_FROM_SECONDS} AS event_ms,
            max(event_ms) OVER (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front,
            greatest(front, event_ms) - event_ms AS lag_ms
        FROM {log.name}
    )""" for log in TYPED_LOGS}

DISORDER_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS log_name, count(*) AS records, count(*) - count(event_ms) AS untimed,
        count(*) FILTER (lag_ms > 0) AS behind, count(*) FILTER (lag_ms > 5000) AS over_5s,
        count(*) FILTER (lag_ms > 10000) AS over_10s, count(*) FILTER (lag_ms > 60000) AS over_60s,
        max(lag_ms) AS max_lag_ms
    FROM {lag_subquery}
    """ for name, lag_subquery in LAGS.items())


def disorder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise out-of-order records and their event-time lag for each log."""
    return disorder.disorder_audit(
        {log.name: log.load(spark, data_dir) for log in TYPED_LOGS}
    )


REQUIRED_DELAYS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS log_name, len(delays) AS records, {sql.percentiles("delays", 95, 98, 99, 100)}
    FROM (SELECT list_sort(list((lag_ms + 999) // 1000)) AS delays FROM {lag_subquery} WHERE lag_ms IS NOT NULL)
    """ for name, lag_subquery in LAGS.items())


def delays_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watermark delays needed to retain 95%, 98%, 99% and 100% of each log's records."""
    return disorder.delays_needed(
        {log.name: log.load(spark, data_dir) for log in TYPED_LOGS}
    )


LATE_LOGINS_SQL = f"""
    SELECT user_id, ip, event_type, {sql.ts()} AS ts, arrival_ms,
        max(epoch_s) OVER (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_s AS behind_s
    FROM logins
    WHERE {sql.HAS_VALID_TIME}
    QUALIFY behind_s > 5
"""


def late_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login records whose lateness exceeds the streaming detectors' five-second watermark delay."""
    return disorder.late_logins(LOGINS.load(spark, data_dir))

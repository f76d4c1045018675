"""Queries that detect attacks on user accounts."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import logins
from storepulse.queries import sql
from storepulse.sources.logs import LOGINS
from storepulse.streaming import logins as live
from storepulse.streaming.replay import replay

ATTEMPTS = f"""(
    SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed FROM logins WHERE user_id IS NOT NULL AND {sql.HAS_VALID_TIME}
)"""
ATTEMPT_WINDOW_SPEC = (
    "PARTITION BY user_id ORDER BY epoch_s, failed DESC, ip NULLS LAST"
)

LOGIN_FAIL_BURSTS_SQL = f"""
    WITH RECURSIVE attempts AS MATERIALIZED {ATTEMPTS},
        possible AS MATERIALIZED (
            SELECT user_id, opened_s, min(epoch_s) FILTER (NOT failed) AS cancelled_s,
                coalesce(cancelled_s, opened_s + 2) AS closed_s,
                max(epoch_s) AS last_s, count(*) AS fails, count(DISTINCT ip) AS ips
            FROM (
                SELECT DISTINCT user_id, epoch_s AS opened_s, unnest(range(epoch_s, epoch_s + 3)) AS epoch_s
                FROM attempts WHERE failed
            ) JOIN attempts USING (user_id, epoch_s)
            GROUP BY user_id, opened_s
        ),
        linked AS MATERIALIZED (
            SELECT this.*, following.opened_s AS next_s FROM possible this
            ASOF LEFT JOIN possible following ON this.user_id = following.user_id AND this.closed_s < following.opened_s
        ),
        opened AS (
            SELECT user_id, min(opened_s) AS opened_s FROM linked GROUP BY user_id
            UNION ALL
            SELECT user_id, next_s FROM opened JOIN linked USING (user_id, opened_s)
        )
    SELECT user_id, {sql.ts("opened_s")} AS first_fail_ts, {sql.ts("last_s")} AS last_fail_ts, fails, ips
    FROM opened JOIN linked USING (user_id, opened_s)
    WHERE cancelled_s IS NULL AND fails >= 2
"""


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of two or more failed logins within two seconds, with distinct IP counts.

    Any non-failed login on the account within that interval cancels the burst.
    """
    logins_df = LOGINS.load(spark, data_dir)
    return logins.with_address_counts(logins.login_fail_bursts(logins_df), logins_df)


BURST_ALERTS_SQL = f"SELECT * EXCLUDE (ips) FROM ({LOGIN_FAIL_BURSTS_SQL})"


def login_fail_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`login_fail_bursts`, which omits IP counts."""
    return replay(live.login_fail_bursts, spark, data_dir, LOGINS).result("alerts")


LOGIN_WARNINGS_SQL = f"""
    SELECT user_id, first_fail_ts, printf(
        'Warning(%d,%d,%d,2秒内登录失败次数为%d)',
        user_id, CAST(epoch(first_fail_ts) AS BIGINT), CAST(epoch(last_fail_ts) AS BIGINT), fails
    ) AS line
    FROM ({LOGIN_FAIL_BURSTS_SQL})
"""


def login_alert_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's warning message for each burst in :func:`login_fail_bursts`."""
    return replay(live.login_alert_text, spark, data_dir, LOGINS).result("lines")


LOGIN_FAIL_PAIRS_SQL = f"""
    SELECT user_id, {sql.ts()} AS first_fail_ts, ip AS first_ip,
        {sql.ts("lead(epoch_s) OVER in_order")} AS last_fail_ts, lead(ip) OVER in_order AS last_ip
    FROM {ATTEMPTS}
    WINDOW in_order AS ({ATTEMPT_WINDOW_SPEC})
    QUALIFY failed AND lead(failed) OVER in_order AND lead(epoch_s) OVER in_order < epoch_s + 2
"""


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's pairs of consecutive failed logins less than two seconds apart."""
    return logins.login_fail_pairs(LOGINS.load(spark, data_dir))


PAIR_ALERTS_SQL = f"SELECT * EXCLUDE (first_ip, last_ip) FROM ({LOGIN_FAIL_PAIRS_SQL})"


def login_fail_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`login_fail_pairs`, which omits IP addresses."""
    return replay(live.login_fail_pairs, spark, data_dir, LOGINS).result("alerts")


PASSWORD_SPRAY_SQL = f"""
    SELECT {sql.ts("end_s")} AS window_end, ip, count(DISTINCT user_id) AS users, count(*) AS fails
    FROM {sql.explode_windows(ATTEMPTS, 600, 60)}
    WHERE failed AND ip != ''
    GROUP BY end_s, ip
    HAVING users >= 10
"""


def password_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses with failed logins on ten or more accounts within ten minutes."""
    return logins.password_spray(
        logins.filter_valid_failures(LOGINS.load(spark, data_dir))
    )


def password_spray_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`password_spray`."""
    return replay(live.password_spray, spark, data_dir, LOGINS).result("alerts")


ACCOUNT_TAKEOVER_SUSPECTS_SQL = f"""
    WITH runs AS MATERIALIZED (
        SELECT *,
            count(*) FILTER (NOT failed) OVER ({ATTEMPT_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run,
            min(epoch_s) FILTER (NOT failed) OVER (PARTITION BY user_id, ip) AS known_since_s
        FROM {ATTEMPTS}
        WHERE event_type IN ('fail', 'success')
    )
    SELECT user_id, {sql.ts()} AS success_ts, ip, {sql.ts("first_s")} AS first_fail_ts, fails,
        CASE WHEN ip IS NOT NULL THEN known_since_s = epoch_s END AS new_ip
    FROM runs
    JOIN (
        SELECT user_id, run, min(epoch_s) AS first_s, max(epoch_s) AS last_s, count(*) AS fails
        FROM runs WHERE failed GROUP BY ALL
    ) USING (user_id, run)
    WHERE NOT failed AND fails >= 5 AND epoch_s - last_s <= 60
"""


def account_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins directly after five or more failures, flagging IP addresses new to the account."""
    return logins.account_takeover_suspects(LOGINS.load(spark, data_dir))

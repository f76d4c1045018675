"""Account attack detection, based on the login log.

Each user's logins are ordered by event time. Ties within a second are sorted with failures first, then by IP.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from storepulse.functions.columns import count_where, has_text, is_valid_event
from storepulse.functions.time import MINUTE
from storepulse.operators.copies import (
    COPIES,
    copies,
    expand_duplicates,
    count_duplicates,
)
from storepulse.operators.scans import select_non_overlapping_intervals
from storepulse.operators.sequences import with_bounded_window, running, with_next_event
from storepulse.operators.windows import Sliding

WITHIN_S = 2
MIN_FAILS = 2
SPRAY_WINDOWS = Sliding(10 * MINUTE, MINUTE)
SPRAY_USERS = 10


def failed() -> Column:
    """Return whether a login failed. False for all other event types, including null."""
    return col("event_type").eqNullSafe("fail")


def should_alert(min_fails: int) -> Column:
    """Return whether a :func:`detect_failure_bursts` row is not cancelled and has at least ``min_fails`` failures."""
    return ~col("cancelled") & (col("fails") >= min_fails)


def detect_failure_bursts(
    logins: DataFrame, within_s: int, predicate: Column
) -> DataFrame:
    """Detect bursts of failed logins and return those that match ``predicate``.

    A failure starts a burst if none is active. The burst includes all failures up to and including a fixed deadline,
    ``within_s`` after its start. Any other event in that interval cancels it. Returns ``user_id``, ``epoch_s`` (burst
    start), ``last_fail_s``, ``closed_s``, ``fails`` and ``cancelled``.
    """
    per_second = (
        logins.filter(is_valid_event("user_id"))
        .groupBy("user_id", "epoch_s")
        .agg(
            count_where(failed(), copies(logins)).alias("_fails"),
            bool_or(~failed()).alias("_other"),
        )
    )

    def aggregate_burst(window: WindowSpec) -> dict[str, Column]:
        burst_window = window.orderBy("epoch_s").rangeBetween(0, within_s)
        return {
            "fails": F.sum("_fails").over(burst_window),
            "last_fail_s": F.max(when(col("_fails") > 0, col("epoch_s"))).over(
                burst_window
            ),
            "_cancelled_s": F.min(when(col("_other"), col("epoch_s"))).over(
                burst_window
            ),
        }

    candidates = (
        with_bounded_window(per_second, ["user_id"], aggregate_burst, after_s=within_s)
        .filter("_fails > 0")
        .select(
            "user_id",
            "epoch_s",
            "last_fail_s",
            coalesce("_cancelled_s", col("epoch_s") + within_s).alias("closed_s"),
            "fails",
            col("_cancelled_s").isNotNull().alias("cancelled"),
        )
    )
    # Most candidates contain no later failure, so they cannot suppress another burst. Prune them before the scan
    # unless they match the predicate.
    pruned = candidates.filter(predicate | (col("last_fail_s") > col("epoch_s")))
    return select_non_overlapping_intervals(
        pruned, ["user_id"], "closed_s", within_s
    ).filter(predicate)


def burst_alerts(bursts: DataFrame, min_fails: int = MIN_FAILS) -> DataFrame:
    """Build an alert for each burst from :func:`detect_failure_bursts` that satisfies :func:`should_alert`."""
    return bursts.filter(should_alert(min_fails)).select(
        "user_id",
        timestamp_seconds("epoch_s").alias("first_fail_ts"),
        timestamp_seconds("last_fail_s").alias("last_fail_ts"),
        "fails",
    )


def login_fail_bursts(
    logins: DataFrame, min_fails: int = MIN_FAILS, within_s: int = WITHIN_S
) -> DataFrame:
    """Detect failure bursts in a login log and return their :func:`burst_alerts`."""
    return burst_alerts(
        detect_failure_bursts(logins, within_s, should_alert(min_fails)), min_fails
    )


def with_address_counts(bursts: DataFrame, logins: DataFrame) -> DataFrame:
    """Add ``ips``, the number of distinct source IPs per burst, to the output of :func:`login_fail_bursts`."""
    failures = (
        logins.filter(failed() & is_valid_event("user_id"))
        .select("user_id", "epoch_s", "ip")
        .distinct()
    )
    burst_seconds = sequence(
        unix_seconds("first_fail_ts"), unix_seconds("last_fail_ts")
    )
    return (
        bursts.withColumn("epoch_s", explode(burst_seconds))
        .join(failures, ["user_id", "epoch_s"])
        .groupBy(bursts.columns)
        .agg(count_distinct("ip").alias("ips"))
    )


def login_fail_pairs(logins: DataFrame, within_s: int = WITHIN_S) -> DataFrame:
    """Find each user's pairs of consecutive failed logins less than ``within_s`` apart. Pairs may overlap."""
    if within_s < 1:
        raise ValueError("the time limit must be at least one second")
    attempts = count_duplicates(
        logins.filter(is_valid_event("user_id")),
        "user_id",
        "epoch_s",
        failed().alias("failed"),
        when(failed(), col("ip")).alias("ip"),
    )
    with_next = with_next_event(
        attempts, ["user_id"], [desc("failed"), asc_nulls_last("ip")], within_s - 1
    )
    # Duplicate failures are consecutive: n duplicates form n - 1 pairs, and the last can pair with the next event.
    duplicate_pair = struct("epoch_s", "ip", (col(COPIES) - 1).alias(COPIES))
    next_event_pair = struct(
        "next.epoch_s", "next.ip", col("next.failed").cast("bigint").alias(COPIES)
    )
    pairs = with_next.filter("failed").withColumn(
        "later", explode(array(duplicate_pair, next_event_pair))
    )
    return expand_duplicates(
        pairs.select(
            "user_id",
            timestamp_seconds("epoch_s").alias("first_fail_ts"),
            col("ip").alias("first_ip"),
            timestamp_seconds("later.epoch_s").alias("last_fail_ts"),
            col("later.ip").alias("last_ip"),
            col("later")[COPIES].alias(COPIES),
        )
    )


def filter_valid_failures(logins: DataFrame) -> DataFrame:
    """Filter to failed logins with a user ID, an IP and a valid timestamp."""
    return logins.filter(failed() & is_valid_event("user_id") & has_text("ip"))


def password_spray(
    failures: DataFrame, windows: Sliding = SPRAY_WINDOWS, min_users: int = SPRAY_USERS
) -> DataFrame:
    """Find, per sliding window, the IPs with failed logins against at least ``min_users`` distinct accounts.

    ``failures`` is the output of :func:`filter_valid_failures`.
    """
    counts = windows.count_distinct(failures, ["ip"], "user_id").toDF(
        "window_end", "ip", "users", "fails"
    )
    return counts.filter(col("users") >= min_users)


def account_takeover_suspects(
    logins: DataFrame, min_fails: int = 5, within_s: int = MINUTE
) -> DataFrame:
    """Find successful logins that end a run of at least ``min_fails`` failures, at most ``within_s`` after the last.

    ``new_ip`` is true if the account had no earlier successful login from that IP.
    """
    attempts = logins.filter(
        is_valid_event("user_id") & col("event_type").isin("fail", "success")
    )
    event_time = col("epoch_s")
    per_second = attempts.groupBy("user_id", "epoch_s").agg(
        count_where(failed(), copies(logins)).alias("fails"),
        F.min(when(~failed(), event_time)).alias("success_s"),
        F.min(when(~failed(), col("ip"))).alias("ip"),
    )
    failure_time = when(col("fails") > 0, event_time)
    # Key each run of consecutive failures by the timestamp of the success that ends it.
    failure_runs = (
        running(
            per_second, ["user_id"], after={"next_success_s": (F.min, col("success_s"))}
        )
        .groupBy("user_id", coalesce("success_s", "next_success_s").alias("success_s"))
        .agg(
            F.min("ip").alias("ip"),
            F.min(failure_time).alias("first_fail_s"),
            F.max(failure_time).alias("last_fail_s"),
            F.sum("fails").alias("fails"),
        )
        .filter(
            (col("fails") >= min_fails)
            & (col("success_s") - col("last_fail_s") <= within_s)
        )
    )
    known_ips = (
        attempts.filter(~failed())
        .groupBy("user_id", "ip")
        .agg(F.min("epoch_s").alias("known_since_s"))
    )
    return failure_runs.join(known_ips, ["user_id", "ip"], "left").select(
        "user_id",
        timestamp_seconds("success_s").alias("success_ts"),
        "ip",
        timestamp_seconds("first_fail_s").alias("first_fail_ts"),
        "fails",
        (col("known_since_s") == col("success_s")).alias("new_ip"),
    )

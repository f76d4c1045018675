"""Streaming alerts for repeated login failures on an account and password spraying from an IP address."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from storepulse.functions.columns import is_valid_event
from storepulse.functions.reports import render_login_warnings
from storepulse.operators.windows import Sliding
from storepulse.plans import logins
from storepulse.sources.logs import LOGINS, Source
from storepulse.storage.journal import Journal
from storepulse.streaming.job import StreamJob
from storepulse.streaming.settling import (
    FinalizedRange,
    on_finalized,
    mark_invalid_records,
    write_closed_windows,
)

DELAY_S = 5


def _watch_attempts(
    job: StreamJob,
    query_name: str,
    source: Source | str,
    within_s: int,
    handler: Callable[[DataFrame, FinalizedRange], None],
) -> None:
    attempts = mark_invalid_records(
        job.read(LOGINS, source), is_valid_event("user_id"), "set_aside_logins"
    )
    on_finalized(
        job,
        query_name,
        attempts,
        ["user_id", "event_type"],
        within_s,
        handler,
        late="late_logins",
    )


def _watch_bursts(
    job: StreamJob,
    source: Source | str,
    min_fails: int,
    within_s: int,
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``handler(bursts, batch_id)`` with the failure bursts whose deadline is in each batch's finalized range."""
    # A burst's start depends on the previous burst, so each batch persists the bursts that are still open.
    burst_journal = Journal(job.state / "recent" / "open_bursts")

    def process_batch(attempts: DataFrame, finalized: FinalizedRange) -> None:
        epoch_s = col("epoch_s")
        batch_id = finalized.batch_id
        open_bursts = burst_journal.read(
            batch_id,
            "user_id bigint, opened_s bigint, epoch_s bigint",
            finalized.start_s,
        )
        carryover = attempts.filter(epoch_s < finalized.start_s).join(
            open_bursts.drop("epoch_s"), "user_id"
        )
        carryover = carryover.filter("epoch_s >= opened_s").select(attempts.columns)
        is_alert_or_open = logins.should_alert(min_fails) | (
            col("closed_s") >= finalized.end_s
        )
        bursts = logins.detect_failure_bursts(
            attempts.filter(epoch_s >= finalized.start_s).union(carryover),
            within_s,
            is_alert_or_open,
        )
        handler(
            logins.burst_alerts(
                bursts.filter(finalized.decides(col("closed_s"))), min_fails
            ),
            batch_id,
        )
        burst_state = bursts.selectExpr(
            "user_id", "epoch_s AS opened_s", "closed_s AS epoch_s"
        )
        burst_journal.append(
            batch_id, burst_state, finalized.end_s, finalized.newest_s + within_s
        )

    _watch_attempts(job, "bursts", source, within_s, process_batch)


def login_fail_bursts(
    spark: SparkSession,
    source: Source | str,
    output: str,
    min_fails: int = logins.MIN_FAILS,
    within_s: int = logins.WITHIN_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each burst of failed logins to ``alerts`` if it reaches its deadline without being cancelled."""
    job = StreamJob(spark, output, delay_s)
    _watch_bursts(job, source, min_fails, within_s, partial(job.append, "alerts"))
    return job


def login_alert_text(
    spark: SparkSession,
    source: Source | str,
    output: str,
    min_fails: int = logins.MIN_FAILS,
    within_s: int = logins.WITHIN_S,
    console: bool = False,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append a text warning to ``lines`` for each burst of failed logins, and print it if ``console`` is set."""
    job = StreamJob(spark, output, delay_s)

    def write_warnings(bursts: DataFrame, batch_id: int) -> None:
        job.append("lines", render_login_warnings(bursts, within_s), batch_id)

    _watch_bursts(job, source, min_fails, within_s, write_warnings)
    return job.print_text("lines", "line") if console else job


def watch_fail_pairs(
    job: StreamJob,
    source: Source | str,
    within_s: int,
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``handler(pairs, batch_id)`` with the pairs of consecutive login failures finalized by each batch."""

    def process_batch(attempts: DataFrame, finalized: FinalizedRange) -> None:
        pairs = logins.login_fail_pairs(
            attempts.withColumn("ip", lit(None).cast("string")), within_s
        )
        finalized_pairs = pairs.filter(finalized.decides(unix_seconds("last_fail_ts")))
        handler(finalized_pairs.drop("first_ip", "last_ip"), finalized.batch_id)

    _watch_attempts(job, "fail_pairs", source, within_s, process_batch)


def login_fail_pairs(
    spark: SparkSession,
    source: Source | str,
    output: str,
    within_s: int = logins.WITHIN_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append a row to ``alerts`` whenever a user has two consecutive failed logins less than ``within_s`` apart."""
    job = StreamJob(spark, output, delay_s)
    watch_fail_pairs(job, source, within_s, partial(job.append, "alerts"))
    return job


def password_spray(
    spark: SparkSession,
    source: Source | str,
    output: str,
    min_users: int = logins.SPRAY_USERS,
    size_s: int = logins.SPRAY_WINDOWS.size_s,
    slide_s: int = logins.SPRAY_WINDOWS.slide_s,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append a row to ``alerts`` when an IP has failed logins on at least ``min_users`` accounts in a closed window."""
    job = StreamJob(spark, output, delay_s)
    failures = logins.filter_valid_failures(job.read(LOGINS, source))
    detect_spray = partial(logins.password_spray, min_users=min_users)
    write_closed_windows(
        job,
        "alerts",
        failures,
        ["ip", "user_id"],
        Sliding(size_s, slide_s),
        detect_spray,
    )
    return job

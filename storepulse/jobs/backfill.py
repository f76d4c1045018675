"""Backfill the daily report over a date range."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from storepulse.functions.time import DAY, to_epoch_seconds, floor_div, utc_day
from storepulse.plans.daily import compute_daily_metrics
from storepulse.sources.logs import (
    AD_CLICKS,
    APP_EVENTS,
    LOGINS,
    ORDER_EVENTS,
    USER_BEHAVIOR,
    Source,
)
from storepulse.storage.tables import PartitionedTable


def _filter_date_range(log: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Filter a log to an inclusive date range, using a predicate that can be pushed down to the scan."""
    time_col, units_per_second = (
        ("epoch_ms", 1000) if "epoch_ms" in log.columns else ("epoch_s", 1)
    )
    start = to_epoch_seconds(first_day) * units_per_second
    end = (to_epoch_seconds(last_day) + DAY) * units_per_second
    return log.filter(col(time_col).between(start, end - 1))


def _days_with_records(
    logs: Sequence[DataFrame], first_day: date, last_day: date
) -> set[date]:
    def select_event_days(log: DataFrame) -> DataFrame:
        epoch_s = (
            floor_div("epoch_ms", 1000) if "epoch_ms" in log.columns else "epoch_s"
        )
        return _filter_date_range(log, first_day, last_day).select(
            utc_day(epoch_s).alias("day")
        )

    return set(
        reduce(DataFrame.union, map(select_event_days, logs))
        .distinct()
        .agg(collect_set("day"))
        .first()[0]
    )


def backfill_daily_report(
    spark: SparkSession,
    behavior_source: Source | str,
    app_source: Source | str,
    clicks_source: Source | str,
    logins_source: Source | str,
    orders_source: Source | str,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
    run_id: str | None = None,
    days_per_step: int = 31,
) -> DataFrame:
    """Rebuild the ``daily_report`` partitions from ``first_day`` to ``last_day``, leaving all others unchanged.

    Partitions are committed in batches of ``days_per_step``. Rerunning with the same ``run_id`` resumes with the
    unfinished days; a new or omitted ``run_id`` rebuilds the whole range.
    """
    sources = {
        USER_BEHAVIOR: behavior_source,
        APP_EVENTS: app_source,
        AD_CLICKS: clicks_source,
        LOGINS: logins_source,
        ORDER_EVENTS: orders_source,
    }
    for log, source in sources.items():
        log.check_schema(spark, source)
    logs = [log.read(spark, source) for log, source in sources.items()]
    *day_logs, order_events = logs

    report = PartitionedTable(
        spark, f"{output}/daily_report", "day date, metric string, total bigint", "day"
    )
    run_id = run_id or uuid4().hex
    run_by_day = {
        date.fromisoformat(day): label for day, label in report.labels().items()
    }
    # Rebuild existing partitions too, so that a day whose source records were deleted is cleared.
    days = _days_with_records(logs, first_day, last_day) | {
        day for day in run_by_day if first_day <= day <= last_day
    }
    pending_days = sorted(day for day in days if run_by_day.get(day) != run_id)
    for start in range(0, len(pending_days), days_per_step):
        batch = pending_days[start : start + days_per_step]
        # An order's earliest create event and its payment can fall on any day, so the order log is not filtered.
        metrics = compute_daily_metrics(
            *(_filter_date_range(log, batch[0], batch[-1]) for log in day_logs),
            order_events,
        )
        metrics = metrics.filter(
            col("day").isin([lit(day.isoformat()).cast("date") for day in batch])
        )
        report.replace_partitions(metrics.repartition("day"), run_id, covering=batch)
    return report.read()

"""Streaming counts of page views, visitors and marketing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate

from storepulse.functions.columns import all_not_null, is_valid_event
from storepulse.functions.time import HOUR, floor_div, is_valid_epoch_ms
from storepulse.operators.windows import Sliding
from storepulse.plans import marketing
from storepulse.plans.traffic import VISITOR_SKETCH_BITS
from storepulse.sources.logs import APP_EVENTS, USER_BEHAVIOR, Source
from storepulse.streaming.job import DELAY_S, StreamJob, tumbling_window_keys
from storepulse.streaming.settling import (
    mark_invalid_records,
    filter_valid_records,
    write_closed_windows,
)


def _read_views(
    job: StreamJob, source: Source | str, size_s: int, *required_columns: str
) -> DataFrame:
    views = job.read(USER_BEHAVIOR, source).filter(col("behavior") == "pv")
    return job.watermark(
        filter_valid_records(job, views, is_valid_event(*required_columns), size_s)
    )


def page_views(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = HOUR,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each tumbling window's page view count to ``views`` when the window closes."""
    job = StreamJob(spark, output, delay_s)
    totals = (
        _read_views(job, source, size_s)
        .groupBy(*tumbling_window_keys(size_s))
        .agg(count("*").alias("views"))
    )
    job.write("views", totals.drop("window"))
    return job


def unique_visitors(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = HOUR,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each tumbling window's exact distinct visitor count to ``visitors`` when the window closes.

    State holds one row per open window and user, spread over all partitions, rather than one set of users per window.
    """
    job = StreamJob(spark, output, delay_s)
    views_per_user = (
        _read_views(job, source, size_s, "user_id")
        .groupBy(*tumbling_window_keys(size_s), "user_id")
        .count()
    )
    job.write(
        "visitors",
        views_per_user.groupBy("window", "window_end")
        .agg(count("*").alias("visitors"))
        .drop("window"),
    )
    return job


def unique_visitors_approx(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = HOUR,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each window's approximate visitor count to ``visitors``, keeping only a HyperLogLog sketch per window."""
    job = StreamJob(spark, output, delay_s)
    estimate = hll_sketch_estimate(hll_sketch_agg("user_id", VISITOR_SKETCH_BITS))
    totals = (
        _read_views(job, source, size_s, "user_id")
        .groupBy(*tumbling_window_keys(size_s))
        .agg(estimate.alias("visitors"))
    )
    job.write("visitors", totals.drop("window"))
    return job


def channel_counts(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = marketing.WINDOWS.size_s,
    slide_s: int = marketing.WINDOWS.slide_s,
    excluded: str = marketing.EXCLUDED_BEHAVIOR,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Maintain the ``counts`` table of app events, with one row per sliding window, behavior and channel.

    Rows are appended when a window closes, which happens once per slide, so the latest rows are the rolling totals.
    """
    job = StreamJob(spark, output, delay_s)
    records = mark_invalid_records(
        job.read(APP_EVENTS, source), is_valid_epoch_ms() & all_not_null("behavior")
    )
    events = records.filter(~col("behavior").eqNullSafe(excluded)).withColumn(
        "epoch_s", floor_div("epoch_ms", 1000)
    )
    windows = Sliding(size_s, slide_s)
    write_closed_windows(
        job,
        "counts",
        events,
        ["behavior", "channel"],
        windows,
        marketing.channel_counts,
    )
    return job

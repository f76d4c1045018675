"""Streaming jobs for the daily click limit and ad clicks per province.

Click counts per user, ad and day are kept in Spark's state store. A batch updates only the keys it has clicks for, and
a day's state is evicted once the day ends. Clicks are buffered outside the store only until the allowed lateness passes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, window

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import DAY, floor_to, utc_day
from storepulse.operators.copies import COPIES, count_duplicates
from storepulse.operators.windows import Sliding
from storepulse.plans import ads
from storepulse.sources.logs import AD_CLICKS, Source
from storepulse.storage.journal import Journal
from storepulse.storage.scratch import save
from storepulse.streaming.job import DELAY_S, StreamJob
from storepulse.streaming.settling import (
    FinalizedRange,
    count_panes,
    process_micro_batches,
    mark_invalid_records,
)

LOCATION_COLUMNS = ["province", "city"]


def number_clicks(
    job: StreamJob,
    source: Source | str,
    max_ordinal: int,
    handler: Callable[[DataFrame, FinalizedRange], object],
) -> None:
    """Call ``handler(ranked_clicks, finalized)`` with the clicks finalized by each batch, limited to the first
    ``max_ordinal`` per user, ad and day.

    A late click is written to ``late_clicks``. It is assigned the next available ``ordinal`` unless its day has ended.
    """
    clicks = job.read(AD_CLICKS, source)
    is_valid = is_valid_event("user_id", "ad_id")
    daily_totals = (
        job.expiring(clicks.filter(is_valid))
        .groupBy(window("event_time", "1 day"), utc_day(), "user_id", "ad_id")
        .agg(F.max("epoch_s").alias("epoch_s"), count("*").alias("day_total"))
        .select("user_id", "ad_id", "epoch_s", "day_total")
    )
    stream = mark_invalid_records(clicks, is_valid, "set_aside_clicks").unionByName(
        daily_totals, allowMissingColumns=True
    )
    is_click = col("day_total").isNull()
    epoch_s = col("epoch_s")

    def process_batch(batch_df: DataFrame, finalized: FinalizedRange) -> DataFrame:
        has_late_rows = not batch_df.filter(epoch_s < finalized.start_s).isEmpty()
        if has_late_rows:
            late_clicks = batch_df.filter(is_click & (epoch_s < finalized.start_s))
            job.append("late_clicks", late_clicks.drop("day_total"), finalized.batch_id)
        if has_late_rows or not finalized.is_empty:
            rows = batch_df.filter(epoch_s >= finalized.start_s // DAY * DAY).union(
                finalized.earlier(batch_df.schema)
            )
            # The daily total minus the pending clicks is the number of clicks ranked by earlier batches.
            prior_count = F.max("day_total") - F.sum(when(is_click, col(COPIES)))
            offsets = (
                rows.withColumn("day", utc_day())
                .groupBy(*ads.CLICK_LIMIT_KEYS)
                .agg(prior_count.alias("taken"))
            )
            ranked = ads.rank_clicks(
                rows.filter(is_click & (epoch_s < finalized.end_s)).drop("day_total"),
                max_ordinal,
            )
            ordinal = col("ordinal") + col("taken")
            ranked = ranked.join(offsets, list(ads.CLICK_LIMIT_KEYS)).filter(
                ordinal <= max_ordinal
            )
            handler(
                ranked.withColumn("ordinal", ordinal.cast("int")).drop("taken"),
                finalized,
            )
        return batch_df

    def pre_aggregate(batch_df: DataFrame, _: int) -> DataFrame:
        return count_panes(
            batch_df, ["user_id", "ad_id", *LOCATION_COLUMNS, "day_total"]
        )

    job.table("late_clicks").declare(
        count_duplicates(
            clicks, "user_id", "ad_id", *LOCATION_COLUMNS, "epoch_s"
        ).schema
    )
    process_micro_batches(job, "click_limit", stream, pre_aggregate, process_batch)


def ad_blacklist(
    spark: SparkSession,
    source: Source | str,
    output: str,
    max_clicks: int = ads.MAX_CLICKS,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append a warning to ``blacklist`` when a user clicks one ad more than ``max_clicks`` times in a UTC day."""
    job = StreamJob(spark, output, delay_s)

    def write_batch(ranked_clicks: DataFrame, finalized: FinalizedRange) -> None:
        job.append(
            "blacklist", ads.warnings(ranked_clicks, max_clicks), finalized.batch_id
        )

    number_clicks(job, source, max_clicks + 1, write_batch)
    return job


def cap_ad_clicks(
    spark: SparkSession,
    source: Source | str,
    output: str,
    max_clicks: int = ads.MAX_CLICKS,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append the first ``max_clicks`` per user, ad and day to ``clicks``, and a warning to ``blacklist`` if exceeded."""
    job = StreamJob(spark, output, delay_s)

    def write_batch(ranked_clicks: DataFrame, finalized: FinalizedRange) -> None:
        ranked_clicks = save(ranked_clicks, "clicks").rows
        job.append(
            "clicks",
            ads.filter_billable_clicks(ranked_clicks, max_clicks),
            finalized.batch_id,
        )
        job.append(
            "blacklist", ads.warnings(ranked_clicks, max_clicks), finalized.batch_id
        )

    number_clicks(job, source, max_clicks + 1, write_batch)
    return job


def ad_clicks_by_province(
    spark: SparkSession,
    source: Source | str,
    output: str,
    max_clicks: int = ads.MAX_CLICKS,
    size_s: int = ads.WINDOWS.size_s,
    slide_s: int = ads.WINDOWS.slide_s,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each closed window's billable clicks per province to ``counts``, and warnings to ``blacklist``."""
    job = StreamJob(spark, output, delay_s)
    windows = Sliding(size_s, slide_s)
    pane_journal = Journal(job.state / "recent" / "provinces")

    def write_batch(ranked_clicks: DataFrame, finalized: FinalizedRange) -> None:
        ranked_clicks = save(ranked_clicks, "clicks").rows
        batch_id = finalized.batch_id
        job.append("blacklist", ads.warnings(ranked_clicks, max_clicks), batch_id)
        pane_start = floor_to("epoch_s", windows.pane_s).alias("epoch_s")
        new_panes = count_duplicates(
            ranked_clicks.filter(col("ordinal") <= max_clicks), "province", pane_start
        )
        all_panes = new_panes.union(
            pane_journal.read(batch_id, new_panes.schema, finalized.start_s - size_s)
        )
        closed_windows = windows.ending_between(finalized.start_s, finalized.end_s)
        job.append(
            "counts", closed_windows.count(all_panes, ["province"], "clicks"), batch_id
        )
        pane_journal.append(
            batch_id, new_panes, finalized.end_s - size_s, finalized.newest_s
        )

    number_clicks(job, source, max_clicks + 1, write_batch)
    return job

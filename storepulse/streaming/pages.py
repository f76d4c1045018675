"""Streaming page rankings and counts from the raw web server log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    unix_seconds,
    when,
)

from storepulse.functions.reports import PAGE_LEADERBOARD_LAYOUT, render_leaderboards
from storepulse.functions.time import floor_to
from storepulse.operators.copies import count_duplicates
from storepulse.operators.ranking import leaders
from storepulse.operators.windows import Sliding
from storepulse.plans import pages
from storepulse.plans.disorder import with_high_watermark
from storepulse.sources.access_log import parse_requests
from storepulse.sources.logs import ACCESS_LOG, Source
from storepulse.storage.scratch import save
from storepulse.storage.tables import PartitionedTable
from storepulse.streaming.job import StreamJob, tumbling_window_keys
from storepulse.streaming.settling import (
    MAX_EVENT_TIME_COLUMN,
    FinalizedRange,
    get_side_output_columns,
    process_micro_batches,
    mark_invalid_records,
    filter_valid_records,
    write_closed_windows,
)

# One minute for normal out-of-order arrival, plus one minute of allowed lateness.
DELAY_S = pages.DELAY_S + pages.LATENESS_S
# Readers of the counts table have this many micro-batches to finish before their files may be removed.
RETAINED_VERSIONS = 100


def _read_requests(job: StreamJob, source: Source | str) -> DataFrame:
    lines = job.read(ACCESS_LOG, source)
    requests = mark_invalid_records(
        parse_requests(lines), col("is_valid"), "quarantine", shown=lines.columns
    )
    return requests.select(
        "url", "epoch_s", "arrival_ms", *get_side_output_columns(requests)
    )


def hot_pages(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = pages.WINDOWS.size_s,
    slide_s: int = pages.WINDOWS.slide_s,
    places: int = pages.PLACES,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append the most requested URLs of each sliding window to ``rankings``, once no late request can change them.

    Lines that cannot be parsed as requests go to ``quarantine``.
    """
    job = StreamJob(spark, output, delay_s)
    rank_urls = partial(leaders, key="url", n=places)
    write_closed_windows(
        job,
        "rankings",
        _read_requests(job, source),
        ["url"],
        Sliding(size_s, slide_s),
        rank_urls,
    )
    return job


def page_leaderboard_text(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = pages.WINDOWS.size_s,
    slide_s: int = pages.WINDOWS.slide_s,
    places: int = pages.PLACES,
    console: bool = False,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each closed window's top URLs to ``reports`` as a text block, and print it if ``console`` is set."""
    job = StreamJob(spark, output, delay_s)

    def render(df: DataFrame, closed_windows: Sliding) -> DataFrame:
        return render_leaderboards(
            leaders(df, closed_windows, "url", places), PAGE_LEADERBOARD_LAYOUT
        )

    write_closed_windows(
        job,
        "reports",
        _read_requests(job, source),
        ["url"],
        Sliding(size_s, slide_s),
        render,
    )
    return job.print_text("reports", "report") if console else job


def hot_pages_revisions(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = pages.WINDOWS.size_s,
    slide_s: int = pages.WINDOWS.slide_s,
    places: int = pages.PLACES,
    delay_s: int = pages.DELAY_S,
    lateness_s: int = pages.LATENESS_S,
) -> StreamJob:
    """Append each URL ranking to ``rankings`` after ``delay_s``, then any revisions for another ``lateness_s``.

    Lateness is evaluated per request in ``arrival_ms`` order, so the result is independent of batch boundaries as long
    as batches are in arrival order. Requests that missed any of their windows go to ``late``.
    """
    job = StreamJob(spark, output, delay_s)
    windows = Sliding(size_s, slide_s)
    epoch_s = col("epoch_s")

    def preprocess(batch: DataFrame, high_watermark_s: int) -> DataFrame:
        watermarked = with_high_watermark(save(batch, "requests").rows, "epoch_s")
        return watermarked.withColumns(
            {
                "front": greatest("front", lit(high_watermark_s)),
                MAX_EVENT_TIME_COLUMN: epoch_s,
            }
        )

    def publish_revisions(new_rows: DataFrame, finalized: FinalizedRange) -> DataFrame:
        overdue_s = col("front") - delay_s - (windows.first(epoch_s) * slide_s + size_s)
        job.append("late", new_rows.filter(overdue_s >= lateness_s), finalized.batch_id)
        # Requests that are on time for all their windows need no arrival metadata.
        step = struct(
            lit(finalized.batch_id).cast("bigint").alias("batch_id"), "arrival_ms"
        )
        arrival_columns = (
            when(overdue_s >= 0, col("front")).alias("front"),
            when(overdue_s >= 0, step).alias("step"),
        )
        panes = save(
            count_duplicates(
                new_rows,
                "url",
                floor_to(epoch_s, windows.pane_s).alias("epoch_s"),
                *arrival_columns,
            ),
            "panes",
        ).rows

        revisable_windows = windows.ending_between(
            finalized.start_s - lateness_s, finalized.end_s
        )
        all_panes = panes.union(finalized.earlier(panes.schema))
        rankings = pages.ranking_revisions(
            all_panes, revisable_windows, places, delay_s, lateness_s
        )
        is_new = coalesce(
            col("step.batch_id") == finalized.batch_id,
            unix_seconds("window_end") > finalized.start_s,
        )
        job.append("rankings", rankings.filter(is_new).drop("step"), finalized.batch_id)
        return panes

    process_micro_batches(
        job,
        "revisions",
        _read_requests(job, source),
        preprocess,
        publish_revisions,
        reach_s=size_s + lateness_s,
    )
    return job


def page_counts_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table maintained by :func:`page_counts`, partitioned by event-time period."""
    schema = "window_end timestamp, url string, views bigint, period bigint"
    return PartitionedTable(spark, f"{output}/counts", schema, "period")


def page_counts(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = pages.WINDOWS.size_s,
    period_s: int | None = None,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Upsert request counts per tumbling window and URL into the ``counts`` table, updating them for late requests.

    A window's state is evicted ``delay_s`` after it ends, and further requests for it are dropped. Each batch rewrites
    the period partitions it affects. A period defaults to one window; use a longer ``period_s`` if batches span many.
    """
    job = StreamJob(spark, output, delay_s)
    table = page_counts_table(spark, output)
    lines = job.read(ACCESS_LOG, source)
    requests = filter_valid_records(
        job, parse_requests(lines), col("is_valid"), size_s, "quarantine", lines.columns
    )
    counts = (
        job.watermark(requests.select("url", "epoch_s"))
        .groupBy(*tumbling_window_keys(size_s), "url")
        .agg(count("*").alias("views"))
        .drop("window")
        .withColumn(
            "period", floor_to(unix_seconds("window_end") - 1, period_s or size_s)
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = save(batch, "revised-counts", partition_by=["period"])
        periods = updates.folder.partition_values("period")
        if periods and table.last_label() != str(batch_id):
            unchanged = table.read(periods).join(
                updates.rows, ["window_end", "url"], "anti"
            )
            table.replace_partitions(
                unchanged.unionByName(updates.rows).hint("rebalance", "period"),
                str(batch_id),
            )
            table.prune(RETAINED_VERSIONS)

    job.for_each_batch("counts", counts, upsert, mode="update")
    return job

"""Streaming jobs that rank trending items."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from storepulse.functions.columns import is_valid_event
from storepulse.functions.reports import ITEM_LEADERBOARD_LAYOUT, render_leaderboards
from storepulse.operators.ranking import (
    compute_changelog,
    prune_top_n_candidates,
    leaders,
    net_changes,
)
from storepulse.operators.windows import Sliding
from storepulse.plans.items import PLACES, WINDOWS, rank_counts_sql
from storepulse.sources import csv_lines
from storepulse.sources.logs import USER_BEHAVIOR, Source
from storepulse.sources.topics import Topic
from storepulse.streaming.ingest import BEHAVIOR_TOPIC
from storepulse.streaming.job import DELAY_S, StreamJob
from storepulse.streaming.settling import (
    MAX_EVENT_TIME_COLUMN,
    FinalizedRange,
    process_micro_batches,
    on_closed_windows,
    mark_invalid_records,
    filter_valid_records,
    write_closed_windows,
)

# Consecutive windows are aggregated together as a *run*, so a view updates one or two rows instead of one per window.
MAX_WINDOWS_PER_RUN = 24

# In the results of the next two statements, epoch_s is the start of a run, i.e. the start of its first window.
ASSIGN_WINDOW_RUNS_SQL = """
    SELECT item_id, start_s AS epoch_s, epoch_s - start_s AS offset_s
    FROM (
        SELECT item_id, epoch_s, epoch_s - :size_s + :slide_s AS earliest_s
        FROM {events}
        WHERE behavior = 'pv' AND pmod(epoch_s, :slide_s) < :size_s
    )
    LATERAL VIEW explode(sequence(earliest_s - pmod(earliest_s, :run_s), epoch_s, :run_s)) AS start_s
"""
COUNT_VIEWS_SQL = "SELECT epoch_s, item_id, array({counts}) AS counts FROM {{views}} GROUP BY event_time, epoch_s, item_id"
COUNT_IN_WINDOW_EXPR = (
    "count_if(offset_s >= {start_s:d} AND offset_s < {start_s:d} + :size_s)"
)

# Among items tied in every window of a run, only those with the lowest IDs can reach the top N. The end-of-input marker
# has no counts and is passed through.
CANDIDATE_COUNTS_SQL = """
    SELECT epoch_s + step * bigint(:slide_s) + :size_s AS epoch_s, item_id, views
    FROM (
        SELECT epoch_s, item_id, counts,
            row_number() OVER (PARTITION BY xxhash64(epoch_s, counts), epoch_s, counts ORDER BY item_id) AS place
        FROM {runs}
    )
    LATERAL VIEW OUTER posexplode(counts) AS step, views
    WHERE place <= :places AND views IS DISTINCT FROM 0
"""


def _read_item_views(job: StreamJob, source: Source | str) -> DataFrame:
    return mark_invalid_records(
        job.read(USER_BEHAVIOR, source).filter(col("behavior") == "pv"),
        is_valid_event("item_id"),
    )


def _write_rankings(
    job: StreamJob, views: DataFrame, windows: Sliding, places: int
) -> None:
    write_closed_windows(
        job,
        "rankings",
        views,
        ["item_id"],
        windows,
        partial(leaders, key="item_id", n=places),
    )


def hot_items(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = WINDOWS.size_s,
    slide_s: int = WINDOWS.slide_s,
    places: int = PLACES,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append the most viewed items of each sliding window to ``rankings`` when the window closes."""
    job = StreamJob(spark, output, delay_s)
    _write_rankings(
        job, _read_item_views(job, source), Sliding(size_s, slide_s), places
    )
    return job


def leaderboard_text(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = WINDOWS.size_s,
    slide_s: int = WINDOWS.slide_s,
    places: int = PLACES,
    console: bool = False,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each closed window's most viewed items to ``reports`` as text, and print them if ``console`` is set."""
    job = StreamJob(spark, output, delay_s)

    def render(pane_counts: DataFrame, closed_windows: Sliding) -> DataFrame:
        return render_leaderboards(
            leaders(pane_counts, closed_windows, "item_id", places),
            ITEM_LEADERBOARD_LAYOUT,
        )

    write_closed_windows(
        job,
        "reports",
        _read_item_views(job, source),
        ["item_id"],
        Sliding(size_s, slide_s),
        render,
    )
    return job.print_text("reports", "report") if console else job


def hot_items_from_topic(
    spark: SparkSession,
    destination: str,
    output: str,
    topic: str = BEHAVIOR_TOPIC,
    size_s: int = WINDOWS.size_s,
    slide_s: int = WINDOWS.slide_s,
    places: int = PLACES,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Rank trending items from raw behavior lines on a topic, and write malformed messages to ``quarantine``."""
    job = StreamJob(spark, output, delay_s)
    lines = Topic(destination, topic).stream(spark).select(col("value").alias("line"))
    parsed = csv_lines.parse_lines(lines.withColumn("feed", lit(USER_BEHAVIOR.name)))
    validated = mark_invalid_records(
        parsed, col("reason").isNull(), "quarantine", shown=["line", "reason"]
    )
    _write_rankings(
        job,
        validated.filter("behavior = 'pv' OR epoch_s IS NULL"),
        Sliding(size_s, slide_s),
        places,
    )
    return job


def item_view_counts(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = WINDOWS.size_s,
    slide_s: int = WINDOWS.slide_s,
    places: int = PLACES,
    view: str = "item_view_counts",
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each closed window's view counts per item to ``counts``, and its top items to ``rankings``.

    All counts written so far can be queried with SQL in the same session under the name ``view``.
    """
    job = StreamJob(spark, output, delay_s)
    job.keep_tasks_small(source)
    windows = Sliding(size_s, slide_s)
    counts_table = job.table("counts")
    if counts_table.batches():
        counts_table.expose(view)

    def write_batch(
        pane_counts: DataFrame, closed_windows: Sliding, batch_id: int
    ) -> None:
        # The input is already aggregated by pane. Two panes share a span only when it is clipped to a few windows.
        job.append(
            "counts",
            closed_windows.count(
                pane_counts, ["item_id"], "views", merge=closed_windows.are_few
            ),
            batch_id,
        )
        counts_table.expose(view)
        candidates = prune_top_n_candidates(
            counts_table.read_batch(batch_id), "item_id", places
        )
        job.append("rankings", rank_counts_sql(candidates, places), batch_id)

    on_closed_windows(
        job, "counts", _read_item_views(job, source), ["item_id"], windows, write_batch
    )
    return job


def _stream_run_count_updates(
    job: StreamJob, events: DataFrame, windows: Sliding
) -> DataFrame:
    """Return a stream of per-window ``counts`` for each item and run, emitted whenever a batch updates any of them."""
    run_s = min(windows.overlap, MAX_WINDOWS_PER_RUN) * windows.slide_s
    offsets = range(0, run_s, windows.slide_s)
    sql_args = {"size_s": windows.size_s, "slide_s": windows.slide_s, "run_s": run_s}
    views = job.spark.sql(ASSIGN_WINDOW_RUNS_SQL, args=sql_args, events=events)
    statement = COUNT_VIEWS_SQL.format(
        counts=", ".join(
            COUNT_IN_WINDOW_EXPR.format(start_s=start_s) for start_s in offsets
        )
    )
    return job.spark.sql(
        statement,
        args=sql_args,
        views=job.expiring(views, more_s=offsets[-1] + windows.size_s),
    )


def _write_changelog(
    job: StreamJob, events: DataFrame, windows: Sliding, places: int
) -> None:
    """Append changes in the open windows' leaderboards to ``changelog`` after every batch.

    Item counts for the open windows are kept in Spark's state store, which emits only the runs that a batch updated.
    Counts never decrease, so the new leaderboard is the top N of the previous leaderboard and the updated counts.
    """
    end_s = col("epoch_s")
    count_updates = _stream_run_count_updates(job, events, windows)
    sql_args = {"size_s": windows.size_s, "slide_s": windows.slide_s, "places": places}

    def rank_top_items(counts: DataFrame) -> DataFrame:
        return rank_counts_sql(
            counts.withColumn("window_end", timestamp_seconds(end_s)), places
        )

    def select_candidates(batch_df: DataFrame, _: int) -> DataFrame:
        counts = batch_df.sparkSession.sql(
            CANDIDATE_COUNTS_SQL, args=sql_args, runs=batch_df
        )
        candidates = rank_top_items(counts).select(
            unix_seconds("window_end").alias("epoch_s"), "item_id", "views"
        )
        return candidates.withColumns(
            {MAX_EVENT_TIME_COLUMN: end_s - windows.size_s, "is_end": end_s.isNull()}
        )

    def update_rankings(candidates: DataFrame, finalized: FinalizedRange) -> DataFrame:
        candidates, prior_candidates = candidates.filter(
            end_s > finalized.start_s
        ), finalized.earlier(candidates.schema)
        affected_candidates = prior_candidates.join(
            candidates.select("epoch_s"), "epoch_s", "semi"
        )
        previous, current = (
            rank_top_items(
                counts.groupBy("epoch_s", "item_id").agg(F.max("views").alias("views"))
            )
            for counts in (affected_candidates, candidates.union(affected_candidates))
        )
        batch_id = lit(finalized.batch_id).cast("bigint")
        job.append(
            "changelog",
            compute_changelog(previous, current).withColumn("batch_id", batch_id),
            finalized.batch_id,
        )
        return candidates

    leaderboard_schema = "window_end timestamp, item_id bigint, views bigint, rank int"
    job.table("changelog").declare(
        f"{leaderboard_schema}, is_add boolean, batch_id bigint"
    )
    process_micro_batches(
        job,
        "changelog",
        count_updates,
        select_candidates,
        update_rankings,
        lead_s=windows.size_s,
    )


def provisional_hot_items(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = WINDOWS.size_s,
    slide_s: int = WINDOWS.slide_s,
    places: int = PLACES,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Maintain provisional leaderboards for open windows, and log each change to ``changelog``.

    A row adds an entry to a window's leaderboard or, if ``is_add`` is false, retracts one added by an earlier batch.
    """
    job = StreamJob(spark, output, delay_s)
    job.keep_tasks_small(source, rows_per_record=2)
    views = job.read(USER_BEHAVIOR, source).filter(col("behavior") == "pv")
    _write_changelog(
        job,
        filter_valid_records(job, views, is_valid_event("item_id"), slide_s),
        Sliding(size_s, slide_s),
        places,
    )
    return job


def hot_items_sql(
    spark: SparkSession,
    source: Source | str,
    output: str,
    view: str = "live_behavior",
    size_s: int = WINDOWS.size_s,
    slide_s: int = WINDOWS.slide_s,
    places: int = PLACES,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Register the event stream as ``view``, rank trending items from it in SQL, and log each change to ``changelog``.

    Produces the same changelog as :func:`provisional_hot_items`.
    """
    job = StreamJob(spark, output, delay_s)
    job.keep_tasks_small(source, rows_per_record=2)
    events = filter_valid_records(
        job, job.read(USER_BEHAVIOR, source), is_valid_event("item_id"), slide_s
    )
    event_time = timestamp_seconds("epoch_s").alias("event_time")
    events.select("item_id", "behavior", "epoch_s", event_time).createOrReplaceTempView(
        view
    )
    _write_changelog(job, spark.table(view), Sliding(size_s, slide_s), places)
    return job


def get_current_leaderboards(changelog: DataFrame) -> DataFrame:
    """Return the leaderboard entries that remain after applying all additions and retractions in a changelog."""
    return net_changes(changelog.drop("batch_id")).filter("is_add").drop("is_add")

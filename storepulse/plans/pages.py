"""Popular pages, late requests and request floods. The input is the parsed web server log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    posexplode,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from storepulse.functions.time import MINUTE, utc_day
from storepulse.operators.copies import COPIES, count_duplicates
from storepulse.operators.graphs import page_rank
from storepulse.operators.ranking import leaders, top_n
from storepulse.operators.scans import with_states
from storepulse.operators.sequences import with_bounded_window, with_next_event
from storepulse.operators.windows import Sliding
from storepulse.plans.disorder import with_high_watermark
from storepulse.storage.scratch import save

WINDOWS = Sliding(10 * MINUTE, 5)
PLACES = 5
DELAY_S = MINUTE
LATENESS_S = MINUTE


def hot_pages(
    requests: DataFrame, windows: Sliding = WINDOWS, places: int = PLACES
) -> DataFrame:
    """Return the most requested URLs per sliding window as ``window_end``, ``url``, ``views`` and ``rank``."""
    return leaders(
        _materialise_columns(requests, "url", "epoch_s"), windows, "url", places
    )


def _materialise_columns(requests: DataFrame, *columns: str) -> DataFrame:
    """Materialise the given columns, since rereading them is much cheaper than reparsing the log lines."""
    return save(requests.select(*columns), "requests").rows


def _with_request_watermark(requests: DataFrame) -> DataFrame:
    return with_high_watermark(
        _materialise_columns(requests, "url", "epoch_s", "arrival_ms"), "epoch_s"
    ).drop("arrival_ms")


def hot_pages_allowed_lateness(
    requests: DataFrame,
    windows: Sliding = WINDOWS,
    places: int = PLACES,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Compute the final rankings that a record-at-a-time streaming job would produce.

    A window is emitted ``delay_s`` after its end and accepts late requests for another ``lateness_s``, both measured
    by the high watermark. A request is counted only in the windows that still accept it on arrival.
    """
    watermarked = save(_with_request_watermark(requests), "arrivals").rows
    return leaders(
        watermarked, windows, "url", places, after=col("front") - delay_s - lateness_s
    )


def _classify_by_lateness(
    watermarked: DataFrame, windows: Sliding, delay_s: int, lateness_s: int
) -> DataFrame:
    """Count requests per URL and window span as ``dropped``, ``accepted`` (late) or ``first_views`` (on time)."""
    event_time = col("epoch_s")
    watermark = col("front")
    # A request can be too late for its oldest windows, revise the next ones, and be on time for the newest.
    bounds = count_duplicates(
        watermarked,
        "url",
        windows.first(event_time).alias("oldest"),
        windows.first(greatest(event_time, watermark - delay_s - lateness_s)).alias(
            "revisable"
        ),
        windows.first(greatest(event_time, watermark - delay_s)).alias("unpublished"),
        (windows.last(event_time) + 1).alias("beyond"),
    )
    categories = {
        "dropped": ("oldest", "revisable"),
        "accepted": ("revisable", "unpublished"),
        "first_views": ("unpublished", "beyond"),
    }

    def build_span(category: str) -> Column:
        start, stop = categories[category]
        counts = (
            (col(COPIES) * int(name == category)).alias(name) for name in categories
        )
        return struct(
            col(start).alias("first"),
            (least(stop, "beyond") - 1).alias("last"),
            *counts
        )

    return windows.add_up(
        bounds.select("url", inline(array(*map(build_span, categories)))),
        ["url"],
        list(categories),
    )


def page_count_revisions(
    requests: DataFrame,
    windows: Sliding = WINDOWS,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Return the counts with accepted or dropped late requests, under the rules of :func:`hot_pages_allowed_lateness`.

    ``first_views`` is the count as first emitted, ``final_views`` the count after all revisions, and ``dropped``
    the number of requests that exceeded the allowed lateness.
    """
    totals = _classify_by_lateness(
        _with_request_watermark(requests), windows, delay_s, lateness_s
    )
    return windows.each_window(totals.filter("accepted + dropped > 0")).select(
        "window_end",
        "url",
        "first_views",
        expr("first_views + accepted AS final_views"),
        "dropped",
    )


def _late_count_updates(
    watermarked: DataFrame, windows: Sliding, delay_s: int, lateness_s: int
) -> DataFrame:
    """Return the cumulative ``views`` per ``url`` and emitted window after each ``step`` that adds late requests."""
    late_requests = watermarked.dropna(subset=["step"])
    watermark = col("front")
    spans = windows.spans(
        late_requests,
        ["url", "step", "front"],
        "views",
        after=watermark - delay_s - lateness_s,
    )
    spans = spans.withColumn(
        "last", least("last", windows.first(watermark - delay_s) - 1)
    ).filter("first <= last")
    increments = (
        windows.each_window(spans)
        .groupBy("window_end", "url", "step")
        .agg(F.sum("views").alias("views"))
    )
    revised = windows.each_window(
        _classify_by_lateness(watermarked, windows, delay_s, lateness_s).filter(
            "accepted > 0"
        )
    )
    running_total = F.sum("views").over(
        Window.partitionBy("window_end", "url").orderBy("step")
    )
    return increments.join(revised, ["window_end", "url"]).select(
        "window_end", "step", "url", (col("first_views") + running_total).alias("views")
    )


def ranking_revisions(
    watermarked: DataFrame,
    windows: Sliding = WINDOWS,
    places: int = PLACES,
    delay_s: int = DELAY_S,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Return each window's initial ranking (``revision`` 0) and a new revision for every ``step`` that changes it.

    ``watermarked`` has ``url``, ``epoch_s``, ``front`` (high watermark) and ``step`` (arrival order). The last two may
    be null for a request that is on time for all its windows. Counts never decrease, so each step's ranking is the
    top N of the previous ranking merged with that step's highest updated counts.
    """

    def update_ranking(ranking: Column, step: Column) -> Column:
        unchanged = F.filter(
            ranking, lambda entry: ~array_contains(step["entries"]["url"], entry["url"])
        )
        return F.slice(sort_array(concat(unchanged, step["entries"])), 1, places)

    initial_rankings = leaders(
        watermarked, windows, "url", places, after=col("front") - delay_s
    )
    count_updates = _late_count_updates(watermarked, windows, delay_s, lateness_s)
    entry = struct((-col("views")).alias("minus_views"), "url")
    # A window has at most one step per millisecond of allowed lateness. The initial ranking's null step sorts first.
    histories = (
        top_n(count_updates, ["window_end", "step"], [desc("views"), "url"], places)
        .unionByName(initial_rankings, allowMissingColumns=True)
        .groupBy("window_end", "step")
        .agg(collect_list(entry).alias("entries"))
        .groupBy("window_end")
        .agg(sort_array(collect_list(struct("step", "entries"))).alias("steps"))
    )
    empty_ranking = array().cast("array<struct<minus_views: bigint, url: string>>")
    revision = (
        count("step").over(Window.partitionBy("window_end").orderBy("step")).cast("int")
    )
    return (
        with_states(
            histories, ["window_end"], col("steps"), empty_ranking, update_ranking
        )
        .select(
            "window_end",
            "_step.step",
            "_state",
            update_ranking(col("_state"), col("_step")).alias("board"),
        )
        .filter("board != _state")
        .withColumn("revision", revision)
        .select(
            "window_end",
            "revision",
            "step",
            posexplode("board").alias("place", "entry"),
        )
        .selectExpr(
            "window_end",
            "revision",
            "place + 1 AS rank",
            "entry.url",
            "-entry.minus_views AS views",
            "step",
        )
    )


def request_floods(
    requests: DataFrame, max_requests: int = 30, within_s: int = MINUTE
) -> DataFrame:
    """Find, per day, the IPs that sent more than ``max_requests`` requests within any ``within_s`` seconds."""
    rolling_counts = with_bounded_window(
        count_duplicates(requests, "ip", "epoch_s"),
        ["ip"],
        lambda window: {
            "load": F.sum(COPIES).over(
                window.orderBy("epoch_s").rangeBetween(1 - within_s, 0)
            )
        },
        before_s=within_s,
    )
    return (
        rolling_counts.groupBy("ip", utc_day().alias("day"))
        .agg(
            timestamp_seconds(
                F.min(when(col("load") > max_requests, col("epoch_s")))
            ).alias("flagged_at"),
            F.max("load").alias("peak"),
            F.sum(COPIES).alias("requests"),
        )
        .filter(col("peak") > max_requests)
    )


def page_importance(
    requests: DataFrame,
    within_s: int = 30 * MINUTE,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each URL's PageRank ``score``, where an edge is an IP's direct transition from one URL to another."""
    visits = save(requests.select("ip", "epoch_s", "url").distinct(), "visits")
    edges = (
        with_next_event(visits.rows, ["ip"], ["url"], within_s)
        .filter(col("next.url") != col("url"))
        .groupBy(col("url").alias("node"), col("next.url").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = visits.rows.select(col("url").alias("node")).distinct()
    scores = page_rank(nodes, edges, iterations, damping, hub="")
    visits.release()
    return scores.withColumnRenamed("node", "url")

"""Trending item rankings, computed from the behavior log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import HOUR, MINUTE, floor_to, utc_day, window_end
from storepulse.operators.joins import lookup_join
from storepulse.operators.ranking import leaders, net_changes, top_n
from storepulse.operators.sequences import with_bounded_window
from storepulse.operators.windows import Sliding
from storepulse.plans.ads import MAX_CLICKS, find_click_limit_violations
from storepulse.storage.scratch import save

WINDOWS = Sliding(HOUR, 5 * MINUTE)
PLACES = 5

# Compute each sliding window's top-N candidates from view counts per item and pane. A pane's count is added at its
# first window and subtracted after its last, so an item has at most two delta rows per pane. Among counts that span
# exactly the same range of windows, only the top N need to be exploded into one row per window.
COUNT_CANDIDATES_SQL = """
    WITH changes AS (
        SELECT item_id, stack(
            2,
            epoch_s - pmod(epoch_s - :size_s, :slide_s) + :slide_s, copies,
            epoch_s - pmod(epoch_s, :slide_s) + :size_s + :slide_s, -copies
        ) AS (from_s, change)
        FROM {panes}
    ),
    runs AS (
        SELECT item_id, from_s, lead(from_s) OVER in_order AS until_s, sum(change) OVER in_order AS views
        FROM changes
        WINDOW in_order AS (PARTITION BY item_id ORDER BY from_s)
    ),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY from_s, until_s ORDER BY views DESC, item_id) AS place
        FROM runs
        WHERE views > 0 AND from_s < until_s
    )
    SELECT timestamp_seconds(end_s) AS window_end, item_id, views
    FROM placed LATERAL VIEW explode(sequence(from_s, until_s - 1, :slide_s)) AS end_s
    WHERE place <= :places
"""

RANK_COUNTS_SQL = """
    SELECT window_end, item_id, views, rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS rank
        FROM {counts}
    )
    WHERE rank <= :places
"""


def views(behavior: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to page views with a valid timestamp and non-null ``required_cols``."""
    return behavior.filter((col("behavior") == "pv") & is_valid_event(*required_cols))


def item_view_counts(behavior: DataFrame, windows: Sliding = WINDOWS) -> DataFrame:
    """Count ``views`` per item and sliding window."""
    return windows.count(views(behavior, "item_id"), ["item_id"], "views")


def hot_items(
    behavior: DataFrame, windows: Sliding = WINDOWS, places: int = PLACES
) -> DataFrame:
    """Return the most viewed items per sliding window as ``window_end``, ``item_id``, ``views`` and ``rank``."""
    return leaders(views(behavior, "item_id"), windows, "item_id", places)


def rank_counts_sql(counts: DataFrame, places: int = PLACES) -> DataFrame:
    """Rank the output of :func:`item_view_counts` in SQL."""
    return counts.sparkSession.sql(
        RANK_COUNTS_SQL, args={"places": places}, counts=counts
    )


def rank_panes_sql(
    panes: DataFrame, windows: Sliding = WINDOWS, places: int = PLACES
) -> DataFrame:
    """Aggregate and rank pane counts in SQL, given ``item_id``, ``epoch_s`` (pane start) and ``copies`` (views)."""
    sql_args = {"size_s": windows.size_s, "slide_s": windows.slide_s, "places": places}
    return rank_counts_sql(
        panes.sparkSession.sql(COUNT_CANDIDATES_SQL, args=sql_args, panes=panes), places
    )


def hot_items_sql(
    behavior: DataFrame, windows: Sliding = WINDOWS, places: int = PLACES
) -> DataFrame:
    """Compute :func:`hot_items` in plain SQL, as a starting point for analysts."""
    panes = behavior.sparkSession.sql(
        """
        SELECT item_id, epoch_s - pmod(epoch_s, :pane_s) AS epoch_s, count(*) AS copies
        FROM {events}
        WHERE behavior = 'pv'
        GROUP BY ALL
        """,
        args={"pane_s": windows.pane_s},
        events=behavior.filter(is_valid_event("item_id")),
    )
    return rank_panes_sql(panes, windows, places)


def hot_items_per_category(
    behavior: DataFrame, windows: Sliding = WINDOWS, places: int = PLACES
) -> DataFrame:
    """Rank items within each category. A view is attributed to the item's category at event time."""
    return leaders(
        views(behavior, "item_id", "category_id"),
        windows,
        "item_id",
        places,
        groups=["category_id"],
    )


def hot_items_without_fraud(
    behavior: DataFrame,
    clicks: DataFrame,
    windows: Sliding = WINDOWS,
    places: int = PLACES,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Compute :func:`hot_items`, excluding views from users who exceeded the ad-click limit on the same day."""
    blacklist = save(
        find_click_limit_violations(clicks, max_clicks)
        .select("user_id", "day")
        .distinct(),
        "blacklist",
    )
    item_views = views(behavior, "item_id").select(
        "user_id", utc_day().alias("day"), "item_id", "epoch_s"
    )
    filtered_views = lookup_join(
        item_views, blacklist.rows, ["user_id", "day"], "anti", blacklist.is_small
    )
    if not blacklist.is_small:
        filtered_views = save(
            filtered_views.select("item_id", "epoch_s"), "honest-views"
        ).rows
    return leaders(filtered_views, windows, "item_id", places)


def rising_items(
    behavior: DataFrame, size_s: int = HOUR, places: int = PLACES
) -> DataFrame:
    """Return the items with the largest increase in views over the previous tumbling window."""
    counts = (
        views(behavior, "item_id")
        .groupBy("item_id", floor_to("epoch_s", size_s).alias("epoch_s"))
        .agg(count("*").alias("views"))
    )
    with_previous = with_bounded_window(
        counts,
        ["item_id"],
        lambda window: {
            "previous_views": F.sum("views").over(
                window.orderBy("epoch_s").rangeBetween(-size_s, -1)
            )
        },
        before_s=size_s,
    ).fillna(0, ["previous_views"])
    gains = with_previous.select(
        window_end(size_s),
        "item_id",
        "views",
        "previous_views",
        expr("views - previous_views AS gain"),
    )
    return top_n(
        gains.filter("gain > 0"), ["window_end"], [desc("gain"), "item_id"], places
    )


def dominant_items(
    behavior: DataFrame, size_s: int = HOUR, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all items with at least ``share`` of a tumbling window's views, and none below half that.

    Uses a fixed-size frequent-items sketch instead of exact per-item counts. The sketch tracks enough items to keep
    its error below ``share / 4``, so a threshold of ``0.75 * share`` guarantees both bounds.
    """
    num_candidates = int(2 / share)
    top_k = call_function(
        "approx_top_k", col("item_id"), lit(num_candidates), lit(10 * num_candidates)
    )
    return (
        views(behavior, "item_id")
        .groupBy(window_end(size_s))
        .agg(top_k.alias("frequent"), count("*").alias("window_views"))
        .select(
            "window_end", inline("frequent").alias("item_id", "views"), "window_views"
        )
        .filter(col("views") >= col("window_views") * (0.75 * share))
    )


def ranking_changelog(rankings: DataFrame, slide_s: int = WINDOWS.slide_s) -> DataFrame:
    """Build a changelog of additions and retractions between the rankings of consecutive windows.

    Each entry is added in its own window and retracted in the next, unless it appears there unchanged.
    """
    addition = struct("window_end", lit(True).alias("is_add"))
    next_end = timestamp_seconds(unix_seconds("window_end") + slide_s)
    retraction = struct(next_end.alias("window_end"), lit(False).alias("is_add"))
    entry_cols = ["rank", "item_id", "views"]
    return net_changes(
        rankings.select(inline(array(addition, retraction)), *entry_cols)
    ).select("window_end", "is_add", *entry_cols)

"""Sequence analysis of shopper events: views, cart additions and purchases."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    timestamp_seconds,
    when,
)

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import HOUR, MINUTE, floor_div
from storepulse.operators.ranking import top_n
from storepulse.operators.sequences import (
    as_of,
    with_bounded_window,
    running,
    split_hot_keys,
    with_next_event,
)
from storepulse.plans.items import views
from storepulse.session import get_fanout_partition_count

# Behavior types, in the order used to break ties between events in the same second.
BEHAVIORS = ("pv", "fav", "cart", "buy")
CART_TIMEOUT_S = HOUR
SESSION_GAP_S = 30 * MINUTE
FUNNEL_ROWS_PER_TASK = 500_000


def filter_actions(behavior: DataFrame, *kinds: str) -> DataFrame:
    """Return the rows with one of the given behaviors that have a user, an item and a valid event time."""
    return behavior.filter(
        col("behavior").isin(*kinds) & is_valid_event("user_id", "item_id")
    )


def get_distinct_actions(behavior: DataFrame, kind: str) -> DataFrame:
    """Return the distinct ``user_id``, ``item_id`` and ``epoch_s`` combinations for the given behavior."""
    return (
        filter_actions(behavior, kind)
        .select("user_id", "item_id", "epoch_s")
        .distinct()
    )


def _when_behavior(kind: str, column: str) -> Column:
    return when(col("behavior") == kind, col(column))


def quick_purchases(behavior: DataFrame, within_s: int = 15 * MINUTE) -> DataFrame:
    """Find consecutive view, cart and buy events for one item, with the buy less than ``within_s`` after the view.

    Events in the same second are ordered by behavior, then item. A cart's neighbours therefore depend only on the min
    and max item of each behavior in its own and the adjacent seconds, so only those rows are sorted for hot keys.
    """
    kinds = lit(list(BEHAVIORS))
    item_id = col("item_id")
    stage = array_position(kinds, col("behavior")).cast("int").alias("stage")
    regular_events, hot_key_events = split_hot_keys(
        filter_actions(behavior, *BEHAVIORS).select(
            "user_id", "epoch_s", stage, item_id
        ),
        "user_id",
    )
    boundary_events = (
        hot_key_events.groupBy("user_id", "epoch_s", "stage")
        .agg(F.min(item_id).alias("lowest"), F.max(item_id).alias("highest"))
        .withColumn("item_id", explode(array_distinct(array("lowest", "highest"))))
    )

    def get_view_and_buy_times(window: WindowSpec) -> dict[str, Column]:
        ordered = window.orderBy("epoch_s", "stage", "item_id")
        view_s = when(
            lag(_when_behavior("pv", "item_id")).over(ordered) == item_id,
            lag("epoch_s").over(ordered),
        )
        buy_s = when(
            lead(_when_behavior("buy", "item_id")).over(ordered) == item_id,
            lead("epoch_s").over(ordered),
        )
        # Of duplicate cart rows, only the first follows the view. Its frame ends at the last, which precedes the buy.
        return {"view_s": view_s, "buy_s": last(buy_s).over(ordered)}

    def find_purchases(events: DataFrame) -> DataFrame:
        with_behavior = events.withColumn("behavior", element_at(kinds, col("stage")))
        return (
            with_bounded_window(
                with_behavior,
                ["user_id"],
                get_view_and_buy_times,
                before_s=within_s,
                after_s=within_s,
            )
            .filter(
                (col("behavior") == "cart") & (col("buy_s") - col("view_s") < within_s)
            )
            .select(
                "user_id",
                "item_id",
                timestamp_seconds("view_s").alias("view_ts"),
                timestamp_seconds("epoch_s").alias("cart_ts"),
                timestamp_seconds("buy_s").alias("buy_ts"),
            )
        )

    return find_purchases(regular_events).union(find_purchases(boundary_events))


def cart_outcomes(behavior: DataFrame, within_s: int = CART_TIMEOUT_S) -> DataFrame:
    """Label each cart addition ``bought`` if the user buys the item in under ``within_s``, otherwise ``abandoned``."""
    carts, buys = (get_distinct_actions(behavior, kind) for kind in ("cart", "buy"))
    return as_of(
        carts, buys, ["user_id", "item_id"], within_s - 1, forward=True
    ).select(
        "user_id",
        "item_id",
        timestamp_seconds("epoch_s").alias("cart_ts"),
        timestamp_seconds("match.epoch_s").alias("buy_ts"),
        when(col("match").isNull(), "abandoned").otherwise("bought").alias("status"),
    )


def session_count_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that count a session's events, views and buys."""
    behavior = col("behavior")
    return {
        "events": count("*"),
        "views": count_if(behavior == "pv"),
        "buys": count_if(behavior == "buy"),
    }


def user_sessions(behavior: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessionize and aggregate each user's events. Only an inactivity gap longer than ``gap_s`` ends a session."""
    counts = session_count_aggregates()
    epoch_s = col("epoch_s")
    # Events in one bucket of gap_s seconds always share a session, so pre-aggregate each bucket before sorting.
    buckets = (
        behavior.filter(is_valid_event("user_id"))
        .groupBy("user_id", floor_div(epoch_s, gap_s).alias("stretch"))
        .agg(
            F.min(epoch_s).alias("epoch_s"),
            F.max(epoch_s).alias("last_s"),
            *(counts[name].alias(name) for name in counts),
        )
    )

    def mark_session_start(window: WindowSpec) -> dict[str, Column]:
        is_same_session = epoch_s - lag("last_s").over(window.orderBy(epoch_s)) <= gap_s
        return {"start_s": when(is_same_session, None).otherwise(epoch_s)}

    with_session_starts = with_bounded_window(
        buckets, ["user_id"], mark_session_start, before_s=2 * gap_s
    )
    return (
        running(
            with_session_starts,
            ["user_id"],
            before={"earlier_start_s": (F.max, col("start_s"))},
        )
        .groupBy(
            "user_id",
            timestamp_seconds(coalesce("start_s", "earlier_start_s")).alias("first_ts"),
        )
        .agg(
            timestamp_seconds(F.max("last_s")).alias("last_ts"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count, per item, the users who viewed it, those who then added it to their cart, and those who then bought it."""
    # Most rows are a unique user-item pair that a task must hold, so scale the partition count with the input size.
    num_partitions = max(
        get_fanout_partition_count(behavior.sparkSession),
        -(-behavior.count() // FUNNEL_ROWS_PER_TASK),
    )
    user_item_window = Window.partitionBy("user_id", "item_id")
    cart_s = col("cart_s")
    return (
        filter_actions(behavior, "pv", "cart", "buy")
        .repartition(num_partitions, "user_id", "item_id")
        # Before sorting, reduce each user-item pair to one row for its views and buys and one per distinct cart time.
        .groupBy(
            "user_id", "item_id", _when_behavior("cart", "epoch_s").alias("cart_s")
        )
        .agg(
            F.min(_when_behavior("pv", "epoch_s")).alias("view_s"),
            F.max(_when_behavior("buy", "epoch_s")).alias("last_buy"),
        )
        .withColumn("first_view", F.min("view_s").over(user_item_window))
        .withColumn(
            "first_cart",
            F.min(when(cart_s >= col("first_view"), cart_s)).over(user_item_window),
        )
        .filter(col("view_s").isNotNull())
        .groupBy("item_id")
        .agg(
            count("*").alias("viewers"),
            count("first_cart").alias("carters"),
            count_if(col("first_cart") <= col("last_buy")).alias("buyers"),
        )
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def next_viewed_items(
    behavior: DataFrame, within_s: int = SESSION_GAP_S, places: int = 5
) -> DataFrame:
    """For each item, return the top items viewed next, at most ``within_s`` later, ranked by distinct ``users``."""
    transition_window = Window.partitionBy(
        "item_id", "next_item_id", "user_id"
    ).orderBy("user_id")

    def get_distinct_transitions(events: DataFrame, may_be_hot: bool) -> DataFrame:
        return (
            with_next_event(events, ["user_id"], ["item_id"], within_s, may_be_hot)
            .filter(col("next.item_id") != col("item_id"))
            .select("user_id", "item_id", col("next.item_id").alias("next_item_id"))
            # Deduplicate with one sort; distinct() would hold the transitions in two hash tables in the same task.
            .withColumn("occurrence", row_number().over(transition_window))
            .filter(col("occurrence") == 1)
        )

    item_views = views(behavior, "user_id", "item_id").select(
        "user_id", "epoch_s", "item_id"
    )
    regular_views, hot_key_views = split_hot_keys(item_views, "user_id")
    # Duplicate views are adjacent and add no transitions, so drop them only for hot keys, which could overload a task.
    transitions = get_distinct_transitions(regular_views, may_be_hot=False).union(
        get_distinct_transitions(hot_key_views.distinct(), may_be_hot=True)
    )
    user_counts = transitions.groupBy("item_id", "next_item_id").agg(
        count("*").alias("users")
    )
    return top_n(user_counts, ["item_id"], [desc("users"), "next_item_id"], places)

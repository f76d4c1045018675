"""Page view and visitor metrics from the behavior log."""

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from storepulse.functions.columns import all_not_null
from storepulse.functions.time import HOUR, floor_to, utc_day, window_end
from storepulse.operators.windows import Sliding
from storepulse.plans.items import WINDOWS, views
from storepulse.session import get_fanout_partition_count
from storepulse.storage.scratch import save

# Sketch sizes as powers of two. The standard error is 0.8% for visitor counts and 0.55% for audiences.
VISITOR_SKETCH_BITS = 14
AUDIENCE_SKETCH_BITS = 15


def page_views(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Count ``views`` per tumbling window."""
    return views(behavior).groupBy(window_end(size_s)).agg(count("*").alias("views"))


def unique_visitors(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Return the exact count of distinct ``visitors`` per tumbling window."""
    return (
        views(behavior, "user_id")
        .groupBy(window_end(size_s))
        .agg(count_distinct("user_id").alias("visitors"))
    )


def sliding_unique_visitors(
    behavior: DataFrame, windows: Sliding = WINDOWS
) -> DataFrame:
    """Return the exact count of distinct ``visitors`` per sliding window."""
    counts = windows.count_distinct(views(behavior, "user_id"), [], "user_id")
    return counts.select("window_end", col("members").alias("visitors"))


def traffic(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Count ``views``, exact distinct ``visitors`` and first-time ``new_visitors`` per tumbling window."""
    user_views = save(
        views(behavior).groupBy(window_end(size_s), "user_id").count(), "visits"
    ).rows
    totals = user_views.groupBy("window_end").agg(
        F.sum("count").alias("views"), count("user_id").alias("visitors")
    )
    new_visitors = (
        user_views.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.min("window_end").alias("window_end"))
        .groupBy("window_end")
        .agg(count("*").alias("new_visitors"))
    )
    return totals.join(new_visitors, "window_end", "left").fillna(0, ["new_visitors"])


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Return the count and ``share`` of users first seen on ``cohort_day`` who visited ``days_since`` days later."""
    # Each partition of either window holds at most one row per calendar day.
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return (
        views(behavior, "user_id")
        .select("user_id", utc_day().alias("day"))
        .distinct()
        .withColumn("cohort_day", first_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_since"))
        .agg(count("*").alias("visitors"))
        .withColumn("share", col("visitors") / cohort_size)
    )


def visitor_summaries(behavior: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of visitors per category and hour. Each sketch has a fixed maximum size."""
    return (
        views(behavior, "user_id", "category_id")
        .groupBy("category_id", floor_to("epoch_s", HOUR).alias("epoch_s"))
        .agg(hll_sketch_agg("user_id", VISITOR_SKETCH_BITS).alias("sketch"))
        .select("category_id", window_end(HOUR), "sketch", utc_day().alias("day"))
    )


def roll_up_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate ``visitors`` per category and day from :func:`visitor_summaries`. A null dimension marks a total."""
    return sketches.cube("category_id", "day").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
    )


def category_audience_overlap(behavior: DataFrame) -> DataFrame:
    """Estimate the intersection (``shared_visitors``) and union (``combined_visitors``) for each pair of categories.

    Each audience is reduced to a fixed-size theta sketch, which avoids a user-level join. The self-join is partitioned
    into tiles of the category-by-category matrix, so each sketch is shuffled to a few tasks rather than once per pair.
    """
    audiences = (
        behavior.filter(
            (col("behavior") == "pv") & all_not_null("user_id", "category_id")
        )
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("sketch"))
    )
    tiles_per_side = isqrt(get_fanout_partition_count(behavior.sparkSession)) + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return audiences.select(
            col("category_id").alias(f"category_{side}"),
            col("sketch").alias(side),
            pmod(F.hash("category_id"), lit(tiles_per_side)).alias(f"tile_{side}"),
            explode(lit(list(range(tiles_per_side)))).alias(f"tile_{other_side}"),
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["tile_a", "tile_b"])
        .filter("category_a < category_b")
        .select(
            "category_a",
            "category_b",
            theta_sketch_estimate(theta_intersection("a", "b")).alias(
                "shared_visitors"
            ),
            theta_sketch_estimate(theta_union("a", "b", AUDIENCE_SKETCH_BITS)).alias(
                "combined_visitors"
            ),
        )
    )

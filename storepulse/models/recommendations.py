"""Recommendations of items that a user has not yet interacted with.

Items come from *candidate pools* (the ``shelf`` column): one per category in the user's history, plus a shop-wide
pool. A user's affinity for a pool (``pull``) grows with the number of its items they have interacted with. An item's
score is that affinity times its share of the pool's audience, taking the maximum over the item's pools.

If a user has seen ``k`` items in a pool, its top ``n`` unseen items are among its top ``k + n``. Scoring only those
gives exact results, at a cost that scales with the history rather than with the user-item cross product.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import to_epoch_seconds
from storepulse.operators.copies import COPIES, expand_duplicates
from storepulse.operators.joins import lookup_join
from storepulse.operators.ranking import top_n
from storepulse.operators.sequences import running
from storepulse.sources.logs import USER_BEHAVIOR, Source
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import replace_tables

# Sentinel ID for the shop-wide pool, chosen not to collide with any category ID.
ALL_CATEGORIES_ID = 2**32
# Affinity for the shop-wide pool is this base item count plus this fraction of all items the user has seen.
SHOP_PULL_BASE, SHOP_PULL_SHARE = 3, 0.25
# Most items have a tiny audience, so ties are ranked across this many hash buckets to avoid skew.
TIE_BUCKETS = 256


def _explode_candidate_pools() -> Column:
    return explode(array_compact(array("category_id", lit(ALL_CATEGORIES_ID)))).alias(
        "shelf"
    )


def _build_catalogue(seen_items: DataFrame) -> DataFrame:
    """Return each item with its distinct user count (``audience``) and its most common category across users."""
    top_category = F.max(struct("count", "category_id"))["category_id"]
    return (
        seen_items.groupBy("item_id", "category_id")
        .count()
        .groupBy("item_id")
        .agg(top_category.alias("category_id"), F.sum("count").alias("audience"))
    )


def _rank_items_by_pool(catalogue: DataFrame) -> DataFrame:
    """Rank each pool's items by descending popularity, with a zero-based ``position`` and an audience ``share``."""
    bucket = pmod(xxhash64("item_id"), lit(TIE_BUCKETS)) - col("audience") * TIE_BUCKETS
    pool_items = catalogue.select(
        _explode_candidate_pools(), bucket.alias("bucket"), "item_id", "audience"
    )
    buckets = running(
        pool_items.groupBy("shelf", "bucket").agg(
            count("*").alias("items"), F.sum("audience").alias("here")
        ),
        ["shelf"],
        before={"start": (F.sum, col("items")), "above": (F.sum, col("here"))},
        after={"below": (F.sum, col("here"))},
        position="bucket",
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("shelf", "bucket").orderBy("item_id")) - 1
    )
    return pool_items.join(buckets.fillna(0), ["shelf", "bucket"]).select(
        "shelf",
        (col("start") + index_in_bucket).alias("position"),
        "item_id",
        expr("audience / (above + here + below) AS share"),
    )


def _score_candidates(user_pools: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Score the top ``depth`` items per user and pool, pruning those that cannot reach the user's top results."""
    max_depths = save(
        user_pools.groupBy("shelf").agg(F.max("depth").alias("deepest")), "depths"
    )
    ranked_items = lookup_join(
        ranked_items, max_depths.rows, ["shelf"], is_small=max_depths.is_small
    )
    top_items = save(
        ranked_items.filter("position < deepest").drop("deepest"), "shelves"
    )

    def with_scores(positions: DataFrame) -> DataFrame:
        candidates = lookup_join(
            positions,
            top_items.rows,
            ["shelf", "position"],
            is_small=top_items.is_small,
        )
        return candidates.withColumn("score", col("pull") * col("share"))

    # A pool with at least `depth` items has enough unseen items by itself, so its score at that depth is a lower bound.
    thresholds = (
        with_scores(user_pools.withColumn("position", col("depth") - 1))
        .groupBy("user_id")
        .agg(F.max("score").alias("bar"))
    )
    pools_with_threshold = user_pools.join(
        thresholds, "user_id", "left"
    ).withColumnRenamed("depth", COPIES)
    return with_scores(
        expand_duplicates(pools_with_threshold, index="position")
    ).filter("score >= coalesce(bar, 0)")


def recommendations(behavior: DataFrame, cutoff_s: int, places: int = 10) -> DataFrame:
    """Rank the top ``places`` unseen items for each user active before the cutoff, or fewer if no more exist."""
    history = behavior.filter(
        is_valid_event("user_id", "item_id") & (col("epoch_s") < cutoff_s)
    )
    seen_items = save(
        history.groupBy("user_id", "item_id").agg(
            F.min("category_id").alias("category_id")
        ),
        "known",
    ).rows
    catalogue = save(_build_catalogue(seen_items), "catalogue")

    seen_count = col("count")
    affinity = when(
        col("shelf") == ALL_CATEGORIES_ID, SHOP_PULL_BASE + SHOP_PULL_SHARE * seen_count
    ).otherwise(seen_count)
    user_pools = (
        lookup_join(
            seen_items.drop("category_id"),
            catalogue.rows,
            ["item_id"],
            is_small=catalogue.is_small,
        )
        .select("user_id", _explode_candidate_pools())
        .groupBy("user_id", "shelf")
        .count()
        .select(
            "user_id",
            "shelf",
            affinity.alias("pull"),
            (seen_count + places).alias("depth"),
        )
    )
    unseen_items = (
        _score_candidates(
            save(user_pools, "shelf-visits").rows, _rank_items_by_pool(catalogue.rows)
        )
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"))
        .join(seen_items, ["user_id", "item_id"], "anti")
    )
    return top_n(unseen_items, ["user_id"], [desc("score"), "item_id"], places).select(
        "user_id", "rank", "item_id"
    )


@scratch_scope()
def recommend_items(
    spark: SparkSession,
    source: Source | str,
    output: str,
    cutoff: datetime,
    places: int = 10,
) -> DataFrame:
    """Write ``recommendations`` of unseen items for every user, based on the history before ``cutoff``."""
    top_items = recommendations(
        USER_BEHAVIOR.read(spark, source), to_epoch_seconds(cutoff), places
    )
    return replace_tables(output, recommendations=top_items)["recommendations"]

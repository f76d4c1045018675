"""Ad click analyses: the daily click limit per user and ad, and statistics on billable clicks within that limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    least,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import DAY, HOUR, utc_day, window_end
from storepulse.operators.copies import COPIES, copies, count_duplicates
from storepulse.operators.ranking import top_n
from storepulse.operators.sequences import as_of, running
from storepulse.operators.windows import Sliding

MAX_CLICKS = 100
WINDOWS = Sliding(HOUR, 10)
CLICK_LIMIT_KEYS = ("user_id", "ad_id", "day")


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks that have a user, an ad and a timestamp, and add their UTC ``day``."""
    return clicks.filter(is_valid_event("user_id", "ad_id")).withColumn(
        "day", utc_day()
    )


def find_click_limit_violations(
    clicks: DataFrame, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Return each ``user_id``, ``ad_id`` and ``day`` with more than ``max_clicks`` clicks."""
    return (
        count_duplicates(filter_valid_clicks(clicks), *CLICK_LIMIT_KEYS)
        .filter(col(COPIES) > max_clicks)
        .drop(COPIES)
    )


def rank_clicks(clicks: DataFrame, max_rank: int) -> DataFrame:
    """Return the first ``max_rank`` clicks per user, ad and day, one row per click, with a 1-based ``ordinal``.

    Ties within a second are broken by province and city. Excess clicks, such as those from bots, are dropped before
    the shuffle.
    """
    order = [
        "epoch_s",
        *(
            asc_nulls_last(name)
            for name in ("province", "city")
            if name in clicks.columns
        ),
    ]
    earliest_clicks = top_n(
        filter_valid_clicks(clicks), CLICK_LIMIT_KEYS, order, max_rank
    )
    if COPIES not in clicks.columns:
        return earliest_clicks.withColumnRenamed("rank", "ordinal")
    running_window = (
        Window.partitionBy(*CLICK_LIMIT_KEYS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_ordinal = col("_through") - col(COPIES) + 1
    last_ordinal = least("_through", lit(max_rank))
    return (
        earliest_clicks.withColumn("_through", F.sum(COPIES).over(running_window))
        .filter(first_ordinal <= max_rank)
        .withColumn(
            "ordinal", explode(sequence(first_ordinal, last_ordinal).cast("array<int>"))
        )
        .drop("rank", "_through", COPIES)
    )


def filter_billable_clicks(
    ranked_clicks: DataFrame, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Filter the output of :func:`rank_clicks` to clicks within the limit."""
    return ranked_clicks.filter(col("ordinal") <= max_clicks).select(
        *CLICK_LIMIT_KEYS,
        "ordinal",
        "province",
        "city",
        timestamp_seconds("epoch_s").alias("ts"),
    )


def warnings(ranked_clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Return a warning for the first click over the limit per user, ad and day, given :func:`rank_clicks` output."""
    return ranked_clicks.filter(col("ordinal") == max_clicks + 1).select(
        *CLICK_LIMIT_KEYS, timestamp_seconds("epoch_s").alias("flagged_at")
    )


def ad_blacklist(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Return each user, ad and day over the limit, with the time of the first excess click as ``flagged_at``."""
    return warnings(
        rank_clicks(clicks.drop("province", "city"), max_clicks + 1), max_clicks
    )


def ad_clicks_by_province(
    clicks: DataFrame, windows: Sliding = WINDOWS, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Count billable ``clicks`` per sliding window and province."""
    return windows.count(rank_clicks(clicks, max_clicks), ["province"], "clicks")


def top_ads_per_province(
    clicks: DataFrame, size_s: int = HOUR, n: int = 5, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Return the top ``n`` ads by billable ``clicks`` per tumbling window and province."""
    counts = (
        rank_clicks(clicks, max_clicks)
        .groupBy(window_end(size_s), "province", "ad_id")
        .agg(count("*").alias("clicks"))
    )
    return top_n(counts, ["window_end", "province"], [desc("clicks"), "ad_id"], n)


def ad_region_rollup(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Count daily ``kept`` and ``blocked`` clicks and distinct ``users`` at each ``level``: city, province and all."""
    group_cols = ("day", "province", "city", "user_id")
    # Count every click as blocked, then add an offsetting row that reclassifies each billable click as kept.
    deltas = (
        filter_valid_clicks(clicks)
        .select(*group_cols, lit(0).alias("kept"), copies(clicks).alias("blocked"))
        .union(rank_clicks(clicks, max_clicks).select(*group_cols, lit(1), lit(-1)))
    )
    totals = [F.sum(name).alias(name) for name in ("kept", "blocked")]
    level = (
        when(grouping("province") == 1, "all")
        .when(grouping("city") == 1, "province")
        .otherwise("city")
    )
    return (
        deltas.groupBy(*group_cols)
        .agg(*totals)
        .groupingSets(
            [["day", "province", "city"], ["day", "province"], ["day"]],
            "day",
            "province",
            "city",
        )
        .agg(level.alias("level"), *totals, count_distinct("user_id").alias("users"))
        .select("day", "level", "province", "city", "kept", "blocked", "users")
    )


def click_limit_backtest(
    clicks: DataFrame, labels: DataFrame, current_limit: int = MAX_CLICKS
) -> DataFrame:
    """Backtest candidate daily limits: ``current_limit`` and every observed click count per user, ad and day.

    ``warnings`` and ``blocked_clicks`` count the violations and excess clicks at each ``max_clicks``. Among the
    ``flagged_users``, ``caught`` counts those labelled fraudulent (true positives) and ``wronged`` those labelled
    legitimate (false positives). ``missed`` counts fraudulent users within the limit (false negatives).
    """
    daily_counts = count_duplicates(
        filter_valid_clicks(clicks), *CLICK_LIMIT_KEYS
    ).withColumnRenamed(COPIES, "max_clicks")
    user_peaks = (
        daily_counts.groupBy("user_id")
        .agg(F.max("max_clicks").alias("max_clicks"))
        .join(labels, "user_id", "left")
    )
    observations = (
        daily_counts.selectExpr(
            "max_clicks", "1 AS tallies", "0 AS users", "boolean(NULL) AS is_fraud"
        )
        .union(user_peaks.selectExpr("max_clicks", "0", "1", "is_fraud"))
        .union(
            clicks.sparkSession.range(current_limit, current_limit + 1).selectExpr(
                "id", "0", "0", "NULL"
            )
        )
    )
    histogram = observations.groupBy("max_clicks").agg(
        *(F.sum(name).alias(name) for name in ("tallies", "users")),
        count_if("is_fraud").alias("frauds"),
        count_if(~col("is_fraud")).alias("honest"),
    )
    over_limit_metrics = {
        "warnings": "tallies",
        "blocked_clicks": "tallies * max_clicks",
        "flagged_users": "users",
        "caught": "frauds",
        "wronged": "honest",
    }
    after = {name: (F.sum, F.expr(expr)) for name, expr in over_limit_metrics.items()}
    totals = running(
        histogram,
        [],
        before={"missed": (F.sum, col("frauds"))},
        after=after,
        position="max_clicks",
    )
    adjustments = {
        "blocked_clicks": F.expr("blocked_clicks - warnings * max_clicks"),
        "missed": F.expr("missed + frauds"),
    }
    return (
        totals.fillna(0)
        .withColumns(adjustments)
        .select("max_clicks", *over_limit_metrics, "missed")
    )


def attribute_purchases(
    purchases: DataFrame,
    clicks: DataFrame,
    within_s: int = DAY,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Attribute each purchase to the buyer's last billable click within a lookback of ``within_s`` seconds.

    ``purchases`` must have ``user_id``, ``item_id`` and ``epoch_s``. Ties within a second go to the lowest ``ad_id``.
    """
    billable_clicks = (
        rank_clicks(clicks.drop("province", "city"), max_clicks)
        .groupBy("user_id", "epoch_s")
        .agg(F.min("ad_id").alias("ad_id"))
    )
    purchase_times = purchases.select("user_id", "epoch_s").distinct()
    attributed = as_of(
        purchase_times, billable_clicks, ["user_id"], within_s, forward=False
    )
    return purchases.join(attributed, ["user_id", "epoch_s"]).select(
        "user_id",
        "item_id",
        timestamp_seconds("epoch_s").alias("buy_ts"),
        "match.ad_id",
        timestamp_seconds("match.epoch_s").alias("click_ts"),
    )

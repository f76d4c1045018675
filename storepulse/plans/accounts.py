"""Account profiles built from the behavior, ad click and login logs."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    timestamp_seconds,
)

from storepulse.functions.columns import has_text, all_not_null, is_valid_event
from storepulse.functions.time import utc_day
from storepulse.operators.ranking import top_n
from storepulse.plans.ads import MAX_CLICKS
from storepulse.plans.items import views
from storepulse.plans.logins import failed

BEHAVIORS = {"views": "pv", "carts": "cart", "buys": "buy"}
CLICK_AND_LOGIN_METRICS = ("kept_clicks", "blocked_clicks", "failed_logins")


def _aggregate_daily(events: DataFrame, *keys: str, **counts: Column) -> DataFrame:
    grouped = events.filter(is_valid_event("user_id")).groupBy(
        "user_id", utc_day().alias("day"), *keys
    )
    time_bounds = (F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"))
    return grouped.agg(
        *time_bounds, *(count.alias(name) for name, count in counts.items())
    ).drop(*keys)


def account_profiles(
    behavior: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Return one row per account with its activity period, event counts, top category and last login IP."""
    click_count = count_if(all_not_null("ad_id"))
    billable_count = least(click_count, lit(max_clicks))
    daily_dfs = [
        _aggregate_daily(
            behavior,
            **{
                name: count_if(col("behavior") == kind)
                for name, kind in BEHAVIORS.items()
            },
        ),
        _aggregate_daily(
            clicks,
            "ad_id",
            kept_clicks=billable_count,
            blocked_clicks=click_count - billable_count,
        ),
        _aggregate_daily(logins, failed_logins=count_if(failed())),
    ]
    daily_activity = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), daily_dfs
    )
    activity = daily_activity.groupBy("user_id").agg(
        timestamp_seconds(F.min("first_s")).alias("first_seen"),
        timestamp_seconds(F.max("last_s")).alias("last_seen"),
        count_distinct("day").alias("active_days"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in (*BEHAVIORS, *CLICK_AND_LOGIN_METRICS)
        ),
    )
    category_counts = (
        views(behavior, "user_id", "category_id")
        .groupBy("user_id", "category_id")
        .count()
    )
    top_categories = top_n(
        category_counts, ["user_id"], [desc("count"), "category_id"], 1
    )
    successful_logins = logins.filter(
        (col("event_type") == "success") & is_valid_event("user_id") & has_text("ip")
    )
    latest_logins = top_n(successful_logins, ["user_id"], [desc("epoch_s"), "ip"], 1)
    return (
        activity.join(
            top_categories.selectExpr("user_id", "category_id AS top_category_id"),
            "user_id",
            "left",
        )
        .join(latest_logins.selectExpr("user_id", "ip AS last_ip"), "user_id", "left")
        .select(
            *activity.columns[:4],
            *BEHAVIORS,
            "top_category_id",
            *CLICK_AND_LOGIN_METRICS,
            "last_ip",
        )
    )

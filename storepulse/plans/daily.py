"""Daily store metrics aggregated across all logs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import floor_div, is_valid_epoch_ms, utc_day
from storepulse.operators.copies import COPIES, count_duplicates
from storepulse.plans import ads, items, orders
from storepulse.plans.logins import failed


def _aggregate_metrics(df: DataFrame, day: Column, **metrics: Column) -> DataFrame:
    daily_totals = df.groupBy(day.alias("day")).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return daily_totals.unpivot("day", list(metrics), "metric", "total")


def compute_daily_metrics(
    behavior: DataFrame,
    app_events: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    order_events: DataFrame,
) -> DataFrame:
    """Return each positive ``total`` per ``day`` and ``metric``. Orders are counted on their creation date."""
    installs = app_events.filter(is_valid_epoch_ms() & (col("behavior") == "INSTALL"))
    metric_dfs = [
        _aggregate_metrics(
            count_duplicates(items.views(behavior), utc_day().alias("day"), "user_id"),
            col("day"),
            views=F.sum(COPIES),
            visitors=count("user_id"),
        ),
        _aggregate_metrics(
            installs, utc_day(floor_div("epoch_ms", 1000)), installs=count("*")
        ),
        _aggregate_metrics(
            count_duplicates(ads.filter_valid_clicks(clicks), *ads.CLICK_LIMIT_KEYS),
            col("day"),
            kept_clicks=F.sum(least(COPIES, lit(ads.MAX_CLICKS))),
            blacklisted=count_if(col(COPIES) > ads.MAX_CLICKS),
        ),
        _aggregate_metrics(
            logins.filter(failed() & is_valid_event()),
            utc_day(),
            failed_logins=count("*"),
        ),
        _aggregate_metrics(
            orders.created_orders(order_events),
            utc_day("create_s"),
            orders=count("*"),
            timeouts=count_if(orders.status() == "timeout"),
        ),
    ]
    return reduce(DataFrame.union, metric_dfs).filter("total > 0")

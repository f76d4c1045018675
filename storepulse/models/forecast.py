"""Next-day page view forecasts by category and hour."""

from collections import Counter
from math import fsum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    pmod,
    posexplode,
    timestamp_seconds,
)

from storepulse.functions.columns import count_where
from storepulse.functions.time import HOUR, floor_div
from storepulse.plans.items import views
from storepulse.storage.scratch import save

# View count at which a category's own daily seasonality gets the same weight as the shop-wide prior.
SEASONALITY_PRIOR_VIEWS = 10_000
# The median minimises absolute error, and for small, bursty counts it is about this far below the mean.
MEAN_TO_MEDIAN_OFFSET = 0.5


def traffic_forecast(
    behavior: DataFrame, cutoff_s: int, half_weight_days: float = 7
) -> DataFrame:
    """Return an hourly ``forecast`` for the 24 hours after the cutoff, for every category viewed before it.

    The forecast is the category's weighted average daily views times that hour's share of daily traffic. The share
    is smoothed towards the shop-wide seasonality, which dominates for low-traffic categories. The full history is
    used with time decay: a day ``half_weight_days`` older than the most recent day gets half its weight.
    """
    hour = floor_div(col("epoch_s") - cutoff_s, HOUR).alias("hour")
    counts = (
        views(behavior, "category_id")
        .filter(col("epoch_s") < cutoff_s)
        .groupBy("category_id", hour)
        .count()
    )
    age_days = (-1 - floor_div("hour", 24)).alias("age")
    # Use decimals so that sums are deterministic regardless of aggregation order.
    weight = (1 / (1 + F.pow(age_days / half_weight_days, 2))).cast("decimal(13, 12)")
    counts = save(
        counts.withColumn("weighted", weight * col("count").cast("decimal(15)")),
        "hourly-views",
    ).rows

    by_hour = Counter(
        dict(
            counts.groupBy(pmod("hour", lit(24)))
            .agg(F.sum("weighted").cast("double"))
            .collect()
        )
    )
    shop_views = fsum(by_hour.values()) or 1
    by_day = counts.groupBy(age_days).agg(
        (F.sum("weighted").cast("double") * F.sum("count")).alias("square")
    )
    sum_of_squares = by_day.agg(
        F.sum(col("square").cast("decimal(38, 12)")).cast("double")
    ).first()[0]
    # Weighted number of days of traffic. Days before the log began hold only outlier records and add almost nothing.
    effective_days = shop_views**2 / (sum_of_squares or 1)

    hourly_views = array(
        *(count_where(pmod("hour", lit(24)) == h, col("weighted")) for h in range(24))
    )
    shop_share = lit([by_hour[h] / shop_views for h in range(24)])[col("hour")]
    share = (col("in_hour") + SEASONALITY_PRIOR_VIEWS * shop_share) / (
        col("views") + SEASONALITY_PRIOR_VIEWS
    )
    return (
        counts.groupBy("category_id")
        .agg(
            hourly_views.cast("array<double>").alias("hours"),
            F.sum("weighted").cast("double").alias("views"),
        )
        .select("category_id", "views", posexplode("hours").alias("hour", "in_hour"))
        .select(
            "category_id",
            timestamp_seconds((col("hour").cast("bigint") + 1) * HOUR + cutoff_s).alias(
                "window_end"
            ),
            greatest(
                col("views") / effective_days * share - MEAN_TO_MEDIAN_OFFSET, lit(0.0)
            ).alias("forecast"),
        )
    )

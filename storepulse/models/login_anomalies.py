"""Login anomaly scoring based on each account's login history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    log,
    timestamp_seconds,
    when,
)

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import floor_div, hour_of_day, utc_day
from storepulse.operators.joins import lookup_join
from storepulse.plans.logins import failed

PARTS_OF_DAY = 6


def login_anomaly_scores(logins: DataFrame) -> DataFrame:
    """Return each login with a ``score``: its surprisal, in nats, given the account's logins on previous days.

    The score is the sum of three components, each 0 for an account without history:

    * ``hour_surprise``: high if few of the account's successful logins occurred in this part of the day.
    * ``address_surprise``: high if few of the account's successful logins came from this IP address.
    * ``failure_surprise``: high if this login failed and the account's logins rarely do.

    The hour and IP baselines use only successful logins, so an attacker cannot poison them with repeated failures.
    """
    attempts = logins.filter(is_valid_event("user_id")).select(
        "user_id",
        "ip",
        "event_type",
        "epoch_s",
        utc_day().alias("day"),
        floor_div(hour_of_day(), 24 // PARTS_OF_DAY).alias("part"),
    )
    succeeded = col("event_type") == "success"

    def with_prior_counts(
        df: DataFrame, keys: Sequence[str], **conditions: Column
    ) -> DataFrame:
        # Each window partition has at most one row per calendar day.
        prior_days = (
            Window.partitionBy("user_id", *keys)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        history = (
            attempts.groupBy("user_id", *keys, "day")
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
            .withColumns({name: F.sum(name).over(prior_days) for name in conditions})
            .dropna(subset=list(conditions))
        )
        return lookup_join(
            df, history, ["user_id", *keys, "day"], "left", like=attempts
        ).fillna(0, list(conditions))

    enriched = with_prior_counts(
        attempts, [], tries=lit(True), successes=succeeded, fails=failed()
    )
    enriched = with_prior_counts(enriched, ["part"], in_part=succeeded)
    enriched = with_prior_counts(enriched, ["ip"], from_address=succeeded)

    def surprisal(match_count: Column, total_col: str) -> Column:
        return greatest(log((col(total_col) + 1) / (match_count + 1)), lit(0.0))

    components = {
        "hour_surprise": surprisal(col("in_part") * PARTS_OF_DAY, "successes"),
        "address_surprise": surprisal(col("from_address"), "successes"),
        "failure_surprise": when(failed(), surprisal(col("fails"), "tries")).otherwise(
            0.0
        ),
    }
    return enriched.select(
        "user_id",
        timestamp_seconds("epoch_s").alias("ts"),
        "ip",
        "event_type",
        *(component.alias(name) for name, component in components.items()),
        sum(components.values()).alias("score"),
    )

"""Marketing channel metrics, computed from the app event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    struct,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
)

from storepulse.functions.columns import all_not_null
from storepulse.functions.time import (
    HOUR,
    floor_div,
    is_valid_epoch_ms,
    format_utc_timestamp,
)
from storepulse.operators.joins import lookup_join
from storepulse.operators.windows import Sliding
from storepulse.storage.scratch import save

WINDOWS = Sliding(HOUR, 10)
EXCLUDED_BEHAVIOR = "UNINSTALL"

# The ordered funnel stages after a device's first click, each mapped to the behavior that triggers it.
LATER_STAGES = {
    "downloaded": "DOWNLOAD",
    "installed": "INSTALL",
    "uninstalled": "UNINSTALL",
}


def filter_countable_events(
    app_events: DataFrame, excluded: str = EXCLUDED_BEHAVIOR
) -> DataFrame:
    """Filter to events with a valid timestamp and a behavior other than ``excluded``.

    Returns ``behavior``, ``channel`` and ``epoch_s``.
    """
    return app_events.filter(
        is_valid_epoch_ms() & (col("behavior") != excluded)
    ).select("behavior", "channel", floor_div("epoch_ms", 1000).alias("epoch_s"))


def channel_counts(events: DataFrame, windows: Sliding = WINDOWS) -> DataFrame:
    """Count the events from :func:`filter_countable_events` per sliding window, behavior and channel."""
    window_start = timestamp_seconds(unix_seconds("window_end") - windows.size_s)
    return windows.count(events, ["behavior", "channel"], "events").select(
        window_start.alias("window_start"), "*"
    )


def channel_report(counts: DataFrame) -> DataFrame:
    """Format the window bounds of :func:`channel_counts` as strings, both as UTC timestamps and epoch milliseconds."""
    bounds = ("window_start", "window_end")
    return counts.select(
        *(format_utc_timestamp(bound).alias(bound) for bound in bounds),
        *(unix_millis(bound).cast("string").alias(f"{bound}_ms") for bound in bounds),
        "behavior",
        "channel",
        "events",
    )


def channel_funnel(app_events: DataFrame) -> DataFrame:
    """Count, per channel, the devices that reach each funnel stage in order, using first-click attribution."""
    events = app_events.filter(is_valid_epoch_ms() & all_not_null("user_id"))
    first_click = F.min(
        struct("epoch_ms", col("channel").isNull().alias("unnamed"), "channel")
    )
    first_clicks = (
        events.filter(col("behavior") == "CLICK")
        .groupBy("user_id")
        .agg(first_click.alias("click"))
        .select("user_id", "click.channel", col("click.epoch_ms").alias("reached_ms"))
    )
    devices = save(first_clicks, "clicked")
    stages = devices.rows.select("channel", lit("clicked").alias("stage"))
    for stage, behavior in LATER_STAGES.items():
        stage_events = events.filter(col("behavior") == behavior).select(
            "user_id", "epoch_ms"
        )
        converted = (
            lookup_join(
                stage_events, devices.rows, ["user_id"], is_small=devices.is_small
            )
            .filter("epoch_ms >= reached_ms")
            .groupBy("user_id", "channel")
            .agg(F.min("epoch_ms").alias("reached_ms"))
        )
        devices = save(converted, stage)
        stages = stages.union(devices.rows.select("channel", lit(stage)))
    return stages.groupBy("channel").agg(
        *(
            count_if(col("stage") == stage).alias(stage)
            for stage in ("clicked", *LATER_STAGES)
        )
    )

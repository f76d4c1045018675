"""Parse headerless, unquoted CSV lines into typed records.

Spark's CSV reader trims, unquotes and converts empty strings to null. These logs need none of that, and each rejected
line needs a reason, so lines are split and validated with column expressions.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    size,
    split,
    struct,
    timestamp_seconds,
    when,
)

from storepulse.functions.columns import has_text, evaluate_once
from storepulse.functions.time import utc_day

# Field order for each feed. Extra trailing fields are ignored.
LAYOUTS = {
    "user_behavior": ("user_id", "item_id", "category_id", "behavior", "epoch_s"),
    "ad_clicks": ("user_id", "ad_id", "province", "city", "epoch_s"),
    "logins": ("user_id", "ip", "event_type", "epoch_s"),
    "order_events": ("order_id", "event_type", "tx_id", "epoch_s"),
    "receipts": ("tx_id", "pay_channel", "epoch_s"),
}
ID_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "category_id": "int",
    "ad_id": "bigint",
    "order_id": "bigint",
}
FIELDS = tuple(dict.fromkeys(name for layout in LAYOUTS.values() for name in layout))

ID_PATTERN = r"\A[+-]?[0-9]+\z"
TIME_PATTERN = r"\A[0-9]{1,10}\z"


def _get_feeds_with_field(name: str) -> list[str]:
    return [feed for feed, layout in LAYOUTS.items() if name in layout]


def _map_feed_layout(
    feeds: Iterable[str], layout_fn: Callable[[tuple[str, ...]], int]
) -> Column:
    """Return ``layout_fn`` applied to the layout of each row's feed, or null if the feed is not in ``feeds``."""
    return coalesce(
        *(when(col("feed") == feed, layout_fn(LAYOUTS[feed])) for feed in feeds)
    )


def _parse_field(name: str) -> Column:
    raw_value = get(
        "_fields",
        _map_feed_layout(
            _get_feeds_with_field(name), lambda layout: layout.index(name)
        ),
    )
    if name in ID_TYPES:
        return when(raw_value.rlike(ID_PATTERN), raw_value.try_cast(ID_TYPES[name]))
    if name == "epoch_s":
        return when(raw_value.rlike(TIME_PATTERN), raw_value.try_cast("bigint"))
    return raw_value


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` according to its ``feed``, adding the typed fields of all feeds and a rejection ``reason``.

    ``reason`` is null for a valid line. Fields that do not belong to the row's feed are null.
    """
    required_field_count = _map_feed_layout(LAYOUTS, len)
    bad_id = reduce(
        or_,
        (
            col("feed").isin(_get_feeds_with_field(name)) & col(name).isNull()
            for name in ID_TYPES
        ),
    )
    reason = (
        when(required_field_count.isNull(), "unknown_feed")
        .when(~has_text("line"), "empty")
        .when(size("_fields") < required_field_count, "too_few_fields")
        .when(bad_id, "bad_id")
        .when(col("epoch_s").isNull(), "bad_time")
    )
    max_field_count = max(len(layout) for layout in LAYOUTS.values())
    return (
        lines_df.withColumn(
            "_fields", evaluate_once(split("line", ",", max_field_count + 1))
        )
        .withColumns({name: _parse_field(name) for name in FIELDS})
        .withColumn("reason", evaluate_once(reason))
        .drop("_fields")
    )


def accepted(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the valid records of ``feed``, with that feed's columns."""
    return parsed_df.filter((col("feed") == feed) & col("reason").isNull()).select(
        "line_id", "feed", *LAYOUTS[feed]
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected raw lines with their rejection reasons."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "line_id", "feed", "line", "reason"
    )


def build_feed_table(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Prepare the valid records of ``feed`` for storage by adding the event timestamp ``ts`` and its ``day``."""
    return accepted(parsed_df, feed).withColumns(
        {"ts": timestamp_seconds("epoch_s"), "day": utc_day()}
    )


def parse_strictly(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse lines that all belong to ``feed``. A malformed line fails the query that reads it."""
    error_message = format_string(f"malformed {feed} line (%s): %s", "reason", "line")
    record = when(col("reason").isNull(), struct(*LAYOUTS[feed])).otherwise(
        raise_error(error_message)
    )
    # Emit the fields through a generator so predicate pushdown cannot drop a line before it is validated.
    return parse_lines(lines_df.withColumn("feed", lit(feed))).select(
        *lines_df.columns, inline(array(record))
    )

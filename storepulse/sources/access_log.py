"""Parse web server access log lines: ``ip user - time zone method url``, delimited by single spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    split,
    substring,
    unix_date,
    when,
)

from storepulse.functions.columns import evaluate_once

# Zero-based position of each extracted field in a line.
TEXT_FIELDS = {"ip": 0, "user_id": 1, "method": 5, "url": 6}
TIME_FIELD = 3

# dd/MM/yyyy:HH:mm:ss, or the same with a two-digit year. Year 0000 is invalid.
TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)(\d\d){1,2}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_request_time(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp and return epoch seconds, or null if it is invalid."""
    year = when(length(text) == 19, substring(text, 7, 4)).otherwise(
        concat(lit("20"), substring(text, 7, 2))
    )
    date = concat_ws("-", year, substring(text, 4, 2), substring(text, 1, 2)).try_cast(
        "date"
    )
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("long") for start in (-8, -5, -2)
    )
    return when(
        text.rlike(TIME_PATTERN),
        ((unix_date(date) * 24 + hours) * 60 + minutes) * 60 + seconds,
    )


def parse_requests(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``is_valid``, ``ip``, ``user_id``, ``method``, ``url`` and ``epoch_s``.

    A line is valid if it has a valid timestamp and a URL. The parsed fields are null for invalid lines.
    """
    fields = col("_fields")
    has_url = get(fields, TEXT_FIELDS["url"]) != ""
    is_valid = col("epoch_s").isNotNull()
    return (
        lines_df.withColumn(
            "_fields", evaluate_once(split("line", " ", max(TEXT_FIELDS.values()) + 2))
        )
        .withColumn(
            "epoch_s",
            evaluate_once(when(has_url, parse_request_time(get(fields, TIME_FIELD)))),
        )
        .withColumns(
            {
                name: when(is_valid, get(fields, position))
                for name, position in TEXT_FIELDS.items()
            }
        )
        .withColumn("is_valid", is_valid)
        .drop("_fields")
    )


def parse_valid_requests(lines_df: DataFrame) -> DataFrame:
    """Parse requests from ``lines_df``, dropping malformed lines."""
    return parse_requests(lines_df).filter("is_valid").drop("is_valid", "line")

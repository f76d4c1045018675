"""Ingest raw log lines into typed tables. Each run overwrites the previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, when

from storepulse.functions.time import utc_day
from storepulse.sources import csv_lines
from storepulse.sources.access_log import parse_requests
from storepulse.sources.logs import ACCESS_LOG, CSV_LINES, Source
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import replace_tables


class MalformedInputError(ValueError):
    """Raised when a strict load encounters malformed lines."""


class ControlTotalMismatchError(RuntimeError):
    """Raised when a job's output totals do not reconcile with its input."""


@scratch_scope()
def load_csv_logs(
    spark: SparkSession, source: Source | str, output: str, strict: bool = True
) -> dict[str, DataFrame]:
    """Load each CSV feed into a typed table partitioned by event day, and write rejected lines to ``quarantine``.

    In ``strict`` mode, any malformed line fails the load before output is published.
    """
    lines = CSV_LINES.read(spark, source)
    rejected_line = when(col("reason").isNotNull(), col("line"))
    parsed = save(
        csv_lines.parse_lines(lines).withColumn("line", rejected_line), "lines"
    )
    quarantine = csv_lines.rejected(parsed.rows)
    if strict and (malformed_count := quarantine.count()):
        raise MalformedInputError(
            f"{malformed_count} malformed lines, such as {quarantine.first()}"
        )
    feeds = {
        feed: csv_lines.build_feed_table(parsed.rows, feed)
        for feed in csv_lines.LAYOUTS
    }
    written = replace_tables(output, **feeds, quarantine=quarantine)
    lines_read = lines.count()
    rows_written = sum(table.count() for table in written.values())
    if lines_read != rows_written:
        raise ControlTotalMismatchError(
            f"read {lines_read} lines, but accepted and rejected {rows_written}"
        )
    return written


def load_access_log(
    spark: SparkSession, source: Source | str, output: str
) -> dict[str, DataFrame]:
    """Load the access log into ``requests``, partitioned by event day, and write malformed lines to ``quarantine``."""
    lines = ACCESS_LOG.read(spark, source)
    parsed = parse_requests(lines)
    requests = parsed.filter("is_valid").select(
        "line_id",
        "ip",
        "user_id",
        timestamp_seconds("epoch_s").alias("ts"),
        "method",
        "url",
        utc_day().alias("day"),
    )
    return replace_tables(
        output,
        requests=requests,
        quarantine=parsed.filter("NOT is_valid").select(lines.columns),
    )

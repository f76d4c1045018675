"""Compact representation of duplicate records as one row with a count.

A DataFrame may have a ``copies`` column holding the number of identical records each row represents. Aggregating
duplicates before a shuffle stops them from overloading a single task. Streaming jobs also store state in this form.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from storepulse.session import get_fanout_partition_count

COPIES = "copies"
COPIES_PER_CHUNK = 10_000


def copies(rows: DataFrame) -> Column:
    """Return the number of records each row represents: the ``copies`` column if present, otherwise 1."""
    return col(COPIES) if COPIES in rows.columns else lit(1).cast("bigint")


def count_duplicates(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by ``columns`` and return each group's record count as ``copies``."""
    return rows.groupBy(*columns).agg(F.sum(copies(rows)).alias(COPIES))


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse identical rows by applying :func:`count_duplicates` to all columns except ``copies``."""
    return count_duplicates(rows, *(name for name in rows.columns if name != COPIES))


def expand_duplicates(rows: DataFrame, index: str | None = None) -> DataFrame:
    """Reverse :func:`count_duplicates`, optionally numbering each row's copies from 0 in the ``index`` column.

    Rows with very high counts are split into chunks and expanded across many tasks. Only those rows are shuffled, at
    the cost of computing the last stage of ``rows`` twice.
    """
    if COPIES not in rows.columns:
        return rows
    chunk_starts = sequence(lit(0), col(COPIES) - 1, lit(COPIES_PER_CHUNK))
    single_chunk_rows = rows.filter(
        col(COPIES).between(1, COPIES_PER_CHUNK)
    ).withColumn("_chunk", lit(0))
    chunks = rows.filter(col(COPIES) > COPIES_PER_CHUNK).withColumn(
        "_chunk", explode(chunk_starts)
    )
    chunk_end = least(COPIES, col("_chunk") + COPIES_PER_CHUNK) - 1
    return (
        single_chunk_rows.union(
            chunks.repartition(
                get_fanout_partition_count(rows.sparkSession), *chunks.columns
            )
        )
        .withColumn(index or "_copy", explode(sequence("_chunk", chunk_end)))
        .drop(COPIES, "_chunk", "_copy")
    )

"""Exact percentiles of integer columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from storepulse.operators.copies import COPIES, count_duplicates
from storepulse.operators.sequences import running


def percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    count_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return each group's row count as ``count_col`` and one percentile of ``value_col`` per entry in ``percents``.

    Uses the nearest-rank method: percentile ``p`` of ``n`` values is the one at position ``ceil(p * n / 100)`` in
    ascending order. It is computed from a histogram, so a group's values are never collected or sorted in one task.
    """
    frequency = (F.sum, col(COPIES))
    histogram = running(
        count_duplicates(df, *groups, value_col),
        groups,
        before={"_below": frequency},
        after={"_above": frequency},
        position=value_col,
    ).fillna(0, ["_below", "_above"])
    cumulative = col("_below") + col(COPIES)
    total = cumulative + col("_above")
    return histogram.groupBy(*groups).agg(
        F.sum(COPIES).alias(count_col),
        *(
            F.min(when(cumulative * 100 >= total * p, col(value_col))).alias(name)
            for name, p in percents.items()
        ),
    )

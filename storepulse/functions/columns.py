"""Common column expression helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from storepulse.functions.time import is_valid_epoch_s


def all_not_null(*col_names: str) -> Column:
    """Check that all of the named columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in col_names), lit(True))


def is_valid_event(*required_cols: str) -> Column:
    """Check that a record has a valid event time and no nulls in ``required_cols``."""
    return is_valid_epoch_s() & all_not_null(*required_cols)


def has_text(col_name: str) -> Column:
    """Check that a string column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def count_where(condition: Column, weight: Column) -> Column:
    """Sum ``weight`` over the rows that match ``condition``, counting other rows as 0."""
    return F.sum(when(condition, weight).otherwise(0))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Catalyst inlines an aliased expression into every filter that references it, so a line would be split again for
    each validated field. Generator output is not inlined.
    """
    return explode(array(expr))

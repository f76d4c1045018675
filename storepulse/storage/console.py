"""Console output for operators."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, struct, to_json


def print_lines(df: DataFrame, text_col: Column | str) -> None:
    """Print ``text_col`` for every row. Rows are fetched one partition at a time."""
    for (line,) in df.select(text_col).toLocalIterator():
        print(line)
    sys.stdout.flush()


def to_labelled_json(label: str) -> Column:
    """Serialize each row as a JSON string prefixed with ``label``."""
    return concat(lit(f"{label}> "), to_json(struct("*"), {"timeZone": "UTC"}))

"""A Bloom filter stored as a table, so it can be built and probed in parallel at any size.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a value fall in one 64-bit word, and
each word is a row. Building is an aggregation and probing is a join on the word index. The settings below use about
21 bits per value and give a false positive rate below 1 in 400.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

VALUES_PER_WORD = 3
BITS_PER_VALUE = 7


def _word(value_col: str, num_words: int) -> Column:
    return pmod(xxhash64(value_col), lit(num_words)).alias("word")


def _bits(value_col: str) -> Column:
    """Return the value's 64-bit mask. Each bit position comes from six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), value_col)
    positions = (
        shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_VALUE)
    )
    one = lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in positions),
    )


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a filter sized for ``value_col``, with columns ``word`` (index), ``bits`` and ``words`` (filter length)."""
    num_words = (
        df.agg(approx_count_distinct(value_col)).first()[0] // VALUES_PER_WORD + 1
    )
    return (
        df.groupBy(_word(value_col, num_words))
        .agg(bit_or(_bits(value_col)).alias("bits"))
        .withColumn("words", lit(num_words).cast("bigint"))
    )


def filter_definitely_absent(
    df: DataFrame, value_col: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose value is definitely not in the filter. ``df`` should have one row per value."""
    size_row = bloom_filter.select("words").first()
    if size_row is None:
        return df
    probes = df.withColumns(
        {"_word": _word(value_col, size_row.words), "_bits": _bits(value_col)}
    )
    all_bits_set = col("bits").bitwiseAND(col("_bits")) == col("_bits")
    return probes.join(
        bloom_filter, (col("_word") == col("word")) & all_bits_set, "anti"
    ).select(df.columns)

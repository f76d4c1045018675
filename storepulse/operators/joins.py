"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from storepulse.functions.time import floor_div
from storepulse.storage.scratch import ScratchTable, save

ROWS_PER_SALT = 500_000


class SaltedFacts:
    """The fact side of a many-to-one join, salted to distribute each hot key across several tasks.

    Spark's adaptive skew handling does not apply when the other side comes straight from an aggregation on the join
    key, which is the usual case here.

    Hot keys are detected by counting rows. If the facts are expensive to compute, pass a cheaper DataFrame with the
    same keys as ``like``. ``weight`` optionally names its column holding the number of facts each row represents.
    """

    def __init__(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        like: DataFrame | None = None,
        weight: str | None = None,
    ):
        self._facts = facts
        self._keys = list(keys)
        self._like = facts if like is None else like
        self._size = F.sum(weight) if weight else count("*")
        self._is_reused = False
        self._persisted: list[DataFrame] = []

    def __enter__(self) -> "SaltedFacts":
        """Enable caching of the partitioned facts, so that repeated joins shuffle them only once."""
        self._is_reused = True
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in reversed(self._persisted):
            df.unpersist()

    def _keep(self, rows: DataFrame) -> DataFrame:
        self._persisted.append(rows.persist())
        return rows

    @cached_property
    def _hot_keys(self) -> ScratchTable:
        key_counts = self._like.groupBy(xxhash64(*self._keys).alias("_key")).agg(
            self._size.alias("size")
        )
        hot_keys = key_counts.filter(col("size") > ROWS_PER_SALT)
        return save(
            hot_keys.select("_key", ceil(col("size") / ROWS_PER_SALT).alias("_salts")),
            "hot-keys",
        )

    def _with_salt(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        hot_keys = self._hot_keys
        if not hot_keys.count:
            return rows.withColumn("_salt", lit(0).cast("bigint"))
        key_hash = xxhash64(
            *(col(name).cast(self._facts.schema[name].dataType) for name in self._keys)
        )
        # If too large to broadcast, the hot keys are read directly from files, so AQE can split this join.
        return (
            rows.withColumn("_key", key_hash)
            .join(
                broadcast(hot_keys.rows) if hot_keys.is_small else hot_keys.rows,
                "_key",
                "left",
            )
            .withColumn("_salt", salt_fn(coalesce("_salts", lit(1))))
            .drop("_key", "_salts")
        )

    @cached_property
    def salted(self) -> DataFrame:
        """The facts, with one ``_salt`` value assigned to each row."""
        # Hashing the partition ID spreads duplicate rows too. A retried task has the same ID, and so the same salts.
        row_hash = xxhash64(*self._facts.columns, spark_partition_id())
        salted = self._with_salt(
            self._facts, lambda num_salts: pmod(row_hash, num_salts)
        )
        return (
            self._keep(salted.repartition(*self._keys, "_salt"))
            if self._is_reused
            else salted
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Replicate each row of the other join side once per ``_salt`` value of its key."""
        return self._with_salt(
            rows, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def join(
        self, dimension: DataFrame, how: str = "inner", is_small: bool = False
    ) -> DataFrame:
        """Join with ``dimension``, which must have one row per key and is broadcast if ``is_small``."""
        if is_small:
            return self._facts.join(broadcast(dimension), self._keys, how)
        return self.salted.join(
            self.spread(dimension), [*self._keys, "_salt"], how
        ).drop("_salt")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_small: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with one row per key. Supports inner, left, semi and anti joins."""
    return SaltedFacts(facts, keys, like).join(dimension, how, is_small)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    lower_s: int,
    upper_s: int,
    how: str = "inner",
    split_crowds: bool = False,
) -> DataFrame:
    """Join on ``keys`` where right time minus left time is between ``lower_s`` and ``upper_s``, inclusive.

    ``times`` names the left and right epoch-second columns. ``how`` is inner, left, semi or anti.

    The join key includes a time bucket, so a reused ID is distributed across tasks and each of its rows is compared
    only with rows close in time. Each right row is replicated to the one or two buckets that can contain its matches.
    With ``split_crowds`` (inner joins only), the right rows of skewed buckets are also salted.
    """
    if lower_s > upper_s:
        raise ValueError("the lower time bound is above the upper one")
    if split_crowds and how != "inner":
        raise ValueError("only an inner join can split its crowded slots")
    bucket_s = 2 * (upper_s - lower_s + 1)
    left_time, right_time = map(col, times)
    in_range = right_time.between(left_time + lower_s, left_time + upper_s)
    buckets = sequence(
        floor_div(right_time - upper_s, bucket_s),
        floor_div(right_time - lower_s, bucket_s),
    )
    lhs = left.withColumn("_slot", floor_div(left_time, bucket_s))
    rhs = right.withColumn("_slot", explode(buckets))
    helper_cols = ["_slot"]
    if split_crowds:
        salted_facts = SaltedFacts(rhs, [*keys, "_slot"])
        lhs, rhs, helper_cols = (
            salted_facts.spread(lhs),
            salted_facts.salted,
            ["_slot", "_salt"],
        )
    aliases = {name: f"_offered_{name}" for name in (*keys, *helper_cols)}
    conditions = [col(name) == col(alias) for name, alias in aliases.items()]
    return lhs.join(rhs.withColumnsRenamed(aliases), [*conditions, in_range], how).drop(
        *helper_cols, *aliases.values()
    )

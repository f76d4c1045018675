"""Time-ordered operations on each key's events that avoid loading a key's whole history into one task.

A window partitioned only by key sends a hot key, such as a crawler or an attacked account, to a single task. These
operators also partition by time block, passing context between blocks as overlapping rows or block totals. Callers
first reduce their events to a few rows per key and second, so block size is bounded. This adds shuffles, which
:func:`split_hot_keys` avoids for low-volume keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    inline,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from storepulse.functions.time import DAY, floor_div
from storepulse.session import get_fanout_partition_count

BLOCK_S = DAY
ROWS_PER_TASK = 250_000
# A key with fewer rows cannot cause a straggler, however small the other tasks are.
MIN_HOT_ROWS = 1_000
MAX_HOT_KEYS = 10_000

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Total = tuple[Callable[[Column | str], Column], Column]


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular keys, partitioned by ``key``, and hot keys, which exceed the average rows per task.

    Aggregations and windows that include ``key`` do not reshuffle the regular rows. A null key counts as regular.
    Hot keys are detected by counting rows. If there are too many to collect, all rows are treated as hot.
    """
    # The rollup adds a grand total row, which has a null key and the largest size.
    key_counts = rows.rollup(key).agg(count("*").alias("size"))
    largest = (
        key_counts.filter(col("size") >= MIN_HOT_ROWS)
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    total_rows, candidates = largest.agg(
        zeroifnull(F.max("size")), collect_list(struct(key, "size"))
    ).first()
    # Operators pipelined in one stage hold their buffers at the same time, so give each task fewer rows.
    num_partitions = max(
        2 * get_fanout_partition_count(rows.sparkSession),
        -(-total_rows // ROWS_PER_TASK),
    )
    hot_keys = [
        value for value, size in candidates if size > total_rows / num_partitions
    ]
    is_hot = (
        col(key).isin([value for value in hot_keys if value is not None])
        if len(hot_keys) < MAX_HOT_KEYS
        else lit(True)
    )
    return rows.filter(~is_hot.eqNullSafe(True)).repartition(
        num_partitions, key
    ), rows.filter(is_hot)


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before_s: int = 0,
    after_s: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before_s`` seconds back and ``after_s`` seconds ahead.

    ``build_columns`` receives an unordered window spec covering at least the key's rows in that range.
    """
    block_s = max(BLOCK_S, 4 * (before_s + after_s))
    epoch_s = col("epoch_s")
    target_blocks = sequence(
        floor_div(epoch_s - after_s, block_s), floor_div(epoch_s + before_s, block_s)
    )
    return (
        rows.withColumn("_block", explode(target_blocks))
        .withColumns(build_columns(Window.partitionBy(*keys, "_block")))
        .filter(col("_block") == floor_div(epoch_s, block_s))
        .drop("_block")
    )


def with_next_event(
    events: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[Column | str],
    within_s: int,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add ``next``: the key's next event as a struct, or null if there is none within ``within_s`` seconds.

    Any number of distinct events may share a second. They are ordered by ``tiebreak``, and only the last one links
    to a later second. With ``may_be_hot``, that link is computed in a separate pass; otherwise a single sort is used.
    """
    fields = [name for name in events.columns if name not in keys]

    def build_next_column(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy("epoch_s", *tiebreak)
        return {
            "next": struct(
                *(lead(name).over(ordered_window).alias(name) for name in fields)
            )
        }

    if may_be_hot:
        event = struct(*fields)
        per_second = Window.partitionBy(*keys, "epoch_s").orderBy(*tiebreak)
        linked = events.withColumns(
            {
                "next": lead(event).over(per_second),
                "_opener": first(event).over(per_second),
            }
        )
        linked = with_bounded_window(
            linked.withColumn(
                "_settled_in", when(col("next").isNotNull(), col("epoch_s"))
            ),
            [*keys, "_settled_in"],
            lambda window: {
                "next": coalesce(
                    "next", lead("_opener").over(window.orderBy("epoch_s"))
                )
            },
            after_s=within_s,
        )
    else:
        linked = with_bounded_window(events, keys, build_next_column, after_s=within_s)
    in_range = col("next.epoch_s") - col("epoch_s") <= within_s
    return linked.withColumn("next", when(in_range, col("next"))).drop(
        "_opener", "_settled_in"
    )


def as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], within_s: int, forward: bool
) -> DataFrame:
    """As-of join: add the key's nearest right row to each left row as a ``match`` struct, or null if none is in range.

    The search runs forward or backward in time, from 0 to ``within_s`` seconds away, inclusive. Both sides must have
    at most one row per key and second. They are unioned and sorted by time, so no row pairs are generated.
    """
    right_struct = struct(*(name for name in right.columns if name not in keys))
    merged = left.withColumn("_is_probe", lit(True)).unionByName(
        right.select(
            *keys, "epoch_s", right_struct.alias("match"), lit(False).alias("_is_probe")
        ),
        allowMissingColumns=True,
    )

    def build_match_column(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy(
            desc("epoch_s") if forward else asc("epoch_s"), "_is_probe"
        )
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {"match": last("match", ignorenulls=True).over(running_window)}

    bounds = {"after_s" if forward else "before_s": within_s}
    in_range = F.abs(col("match.epoch_s") - col("epoch_s")) <= within_s
    return (
        with_bounded_window(merged, keys, build_match_column, **bounds)
        .filter("_is_probe")
        .select(*left.columns, when(in_range, col("match")).alias("match"))
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    before: Mapping[str, Total] | None = None,
    after: Mapping[str, Total] | None = None,
    position: str = "epoch_s",
    block_size: int | None = None,
) -> DataFrame:
    """Add unbounded running aggregates over the key's rows strictly ``before`` or strictly ``after`` each row.

    ``rows`` must have one row per key and ``position``. Positions are pre-aggregated in blocks. Totals from the other
    blocks are then carried into each block as one extra row at either end.
    """
    before, after = before or {}, after or {}
    totals = {**before, **after}

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        return {
            name: totals[name][0](name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            for name in totals
        }

    def accumulate(df: DataFrame, window: WindowSpec, *order: str) -> DataFrame:
        # An unbounded-following frame takes quadratic time, so following rows are aggregated in reverse order.
        forward = aggregate_preceding(window.orderBy(*order))
        backward = aggregate_preceding(window.orderBy(*map(desc, order)))
        return df.withColumns(
            {
                name: forward[name] if name in before else backward[name]
                for name in totals
            }
        )

    def build_carry_row(side_totals: Mapping[str, Total], side: int) -> Column:
        values = (
            when(lit(name in side_totals), col(name)).alias(name) for name in totals
        )
        return struct(lit(side).alias("_side"), *values)

    data_rows = rows.withColumns(
        {name: value for name, (_, value) in totals.items()}
    ).withColumns(
        {
            "_block": call_function("div", col(position), lit(block_size or BLOCK_S)),
            "_side": lit(0),
        }
    )
    block_totals = data_rows.groupBy(*keys, "_block").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items())
    )
    carry_rows = (
        accumulate(block_totals, Window.partitionBy(*keys), "_block")
        .select(
            *keys,
            "_block",
            inline(array(build_carry_row(before, -1), build_carry_row(after, 1))),
        )
        .dropna(how="all", subset=list(totals))
    )
    merged = data_rows.unionByName(carry_rows, allowMissingColumns=True)
    return (
        accumulate(merged, Window.partitionBy(*keys, "_block"), "_side", position)
        .filter(col("_side") == 0)
        .drop("_block", "_side")
    )

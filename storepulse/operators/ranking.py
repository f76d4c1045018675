"""Top-N ranking per group and per sliding window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from storepulse.functions.time import floor_to
from storepulse.operators.joins import lookup_join
from storepulse.operators.windows import Sliding
from storepulse.storage.scratch import save

LONG_RANKING_SHARDS = 256
# Up to this many (event, window) pairs, ranking them all is faster than running the pruning passes.
PRUNE_ABOVE_ROWS = 20_000_000
PROBE_ROWS = 1_000


def top_n(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, with a 1-based ``rank``.

    Spark limits each group to ``n`` rows per task before the shuffle, so a huge group never lands in one partition.
    That optimization applies only up to a configured threshold; for larger ``n``, rows are limited per shard first.
    """
    if n < 1:
        raise ValueError("a ranking needs at least one place")

    def rank_and_limit(candidates: DataFrame, *shard_cols: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*groups, *shard_cols).orderBy(*order)
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows, pmod(xxhash64(*rows.columns), lit(LONG_RANKING_SHARDS))
        )
    return rank_and_limit(rows)


def prune_top_n_candidates(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Filter the ``views`` per ``window_end`` and key to those that could rank in their window's top ``n``.

    Ranking sorts a task's entire input, and even a small file holds millions of counts. To prune without sorting,
    keys are hashed into ``n`` shards. A row outranked by a key from every shard cannot be in the top ``n``: a count
    below every shard's maximum or, since ties go to the smaller key, a count of 1 with a key above every shard's minimum.
    """
    thresholds = save(
        counts.groupBy("window_end", pmod(xxhash64(key), lit(max(n, 1))))
        .agg(F.max("views").alias("views"), F.min(key).alias(key))
        .groupBy("window_end")
        .agg(
            F.min("views").alias("_bar"),
            F.max(key).alias("_last_key"),
            count("*").alias("shards"),
        )
        .filter(col("shards") == n)
        .drop("shards"),
        "bars",
    )
    if not thresholds.is_small:
        # A shuffle join with the thresholds would cost more than sorting the counts within their partitions.
        return counts
    is_outranked = (col("views") < col("_bar")) | (
        (col("views") == 1) & (col(key) > col("_last_key"))
    )
    with_threshold = counts.join(broadcast(thresholds.rows), "window_end", "left")
    return with_threshold.filter(~is_outranked.eqNullSafe(True)).select(counts.columns)


def leaders(
    events: DataFrame,
    windows: Sliding,
    key: str,
    n: int,
    groups: Sequence[str] = (),
    after: Column | None = None,
) -> DataFrame:
    """Return the ``n`` most frequent keys per window: ``window_end``, the groups, the key, ``views`` and ``rank``.

    Ties go to the smaller key. See :meth:`Sliding.spans` for ``after``. The events are read more than once.
    """
    spans = windows.spans(events, [*groups, key], "views", after)
    if windows.are_few or not _exceeds_row_count(
        events, PRUNE_ABOVE_ROWS // windows.overlap
    ):
        totals = windows.add_up(spans, [*groups, key], ["views"])
    else:
        totals = _sum_top_n_candidates(spans, windows, key, n, groups)
    return top_n(
        windows.each_window(totals), ["window_end", *groups], [desc("views"), key], n
    )


def _exceeds_row_count(rows: DataFrame, number: int) -> bool:
    """Estimate by sampling whether the row count exceeds ``number``, stopping the scan as early as possible."""
    fraction = min(1.0, PROBE_ROWS / max(number, 1))
    sample_limit = min(number, PROBE_ROWS) + 1
    return (
        len(rows.select(lit(0)).sample(fraction, seed=0).take(sample_limit))
        == sample_limit
    )


def _sum_top_n_candidates(
    spans: DataFrame, windows: Sliding, key: str, n: int, groups: Sequence[str]
) -> DataFrame:
    """Sum the spans, pruning totals that a coarse first pass proves to be outside the top ``n``.

    Consecutive windows are grouped into blocks short enough that all of a block's windows share a time range. The
    ``n``-th highest count in that range is a threshold that ``n`` keys reach in every window of the block, so lower
    totals need not be ranked.
    """
    block_length = windows.overlap // 2 + 1
    # Assign each span to the first block that starts at or after its start. It extends at most one block either way.
    block = floor_to(col("first") + (block_length - 1), block_length)
    block_cols = [*groups, "_block"]
    key_cols = [*groups, key]
    spans = spans.withColumn("_block", block)

    shared_views = when(col("last") >= col("_block") + (block_length - 1), col("views"))
    block_counts = spans.groupBy(*block_cols, key).agg(
        F.sum("views").alias("views"), F.sum(shared_views).alias("throughout")
    )
    repeated_keys = save(block_counts.filter("views > 1"), "repeated-keys")
    thresholds = save(
        _min_block_thresholds(repeated_keys.rows, block_cols, block_length, n), "bars"
    )

    def with_threshold(rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows, thresholds.rows, block_cols, "left", thresholds.is_small
        ).fillna(1, ["_bar"])

    # A window draws on three blocks, so a key that reaches the threshold has at least a third of it in one block.
    # Other keys' events are dropped before the exact count, unless a single event already reaches that third.
    candidates = (
        with_threshold(repeated_keys.rows)
        .filter("3 * views >= _bar")
        .select(*key_cols, lit(True).alias("_is_strong"))
    )
    candidates = save(candidates.distinct(), "strong-keys")
    repeated_keys.release()
    pruned_spans = lookup_join(
        with_threshold(spans), candidates.rows, key_cols, "left", candidates.is_small
    ).filter("_is_strong OR _bar <= 3")
    totals = with_threshold(
        windows.add_up(pruned_spans, key_cols, ["views"]).withColumn("_block", block)
    )
    return totals.filter("views >= _bar").select(*key_cols, "views", "first", "last")


def _min_block_thresholds(
    counts: DataFrame, block_cols: Sequence[str], block_length: int, n: int
) -> DataFrame:
    """Return the minimum threshold (``_bar``) of each block and its two neighbours, where all three have one."""
    nearby_blocks = array(
        *(col("_block") + offset for offset in (-block_length, 0, block_length))
    )
    return (
        top_n(
            counts.filter("throughout > 1").select(*block_cols, "throughout"),
            block_cols,
            [desc("throughout")],
            n,
        )
        .filter(col("rank") == n)
        .withColumn("_block", explode(nearby_blocks))
        .groupBy(block_cols)
        .agg(when(count("*") == 3, F.min("throughout")).alias("_bar"))
        .dropna(subset=["_bar"])
    )


def compute_changelog(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the retractions (``is_add`` false) and additions that turn the distinct rows ``old`` into ``new``."""
    return net_changes(
        old.withColumn("is_add", lit(False)).unionByName(
            new.withColumn("is_add", lit(True))
        )
    )


def net_changes(changelog: DataFrame) -> DataFrame:
    """Compact a changelog by cancelling additions against retractions of the same row."""
    data_cols = [name for name in changelog.columns if name != "is_add"]
    return (
        changelog.groupBy(data_cols)
        .agg(F.sum(when(col("is_add"), 1).otherwise(-1)).alias("_balance"))
        .filter(col("_balance") != 0)
        .select(*data_cols, (col("_balance") > 0).alias("is_add"))
    )

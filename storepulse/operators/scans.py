"""Parallel prefix scans for stateful rules, where each step depends on the result of the previous one.

A key's steps, at most one per second, are split into blocks. Each block is folded from a few trial states, which is
enough to derive its exit state for any entry state. Chaining these small per-block summaries gives the actual entry
state of each block. The blocks are then folded again, independently. This is the parallel prefix scheme
of Ladner and Fischer (1980).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from storepulse.functions.time import HOUR, floor_div

BLOCK_S = HOUR
CHUNK = 24
LOWEST, HIGHEST = -(2**63), 2**63 - 1

Transition = Callable[[Column, Column], Column]


def with_states(
    rows: DataFrame,
    keys: Sequence[str],
    steps: Column,
    start: Column,
    transition: Transition,
) -> DataFrame:
    """Explode the array ``steps`` into one row per ``_step``, with the ``_state`` before that step is applied."""

    def explode_states(
        elements: Column, initial_state: Column, step_fn: Transition
    ) -> Column:
        states = aggregate(
            F.slice(elements, 1, size(elements) - 1),
            array(initial_state),
            lambda acc, element: concat(
                acc, array(step_fn(element_at(acc, -1), element))
            ),
        )
        return inline(arrays_zip(elements, states)).alias("_step", "_state")

    # Appending to an array copies it, so long arrays are scanned in short chunks.
    chunks = transform(
        sequence(lit(1), size(steps), lit(CHUNK)),
        lambda index: F.slice(steps, index, CHUNK),
    )
    by_chunk = rows.select(
        *keys,
        explode_states(
            chunks, start, lambda state, chunk: aggregate(chunk, state, transition)
        )
    )
    return by_chunk.select(
        *keys, explode_states(col("_step"), col("_state"), transition)
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    initial_state: int,
    transition: Transition,
    get_trial_states: Callable[[Column], Column],
    get_exit_state: Transition,
) -> DataFrame:
    """Add ``_state``, the result of folding ``transition`` over the key's preceding rows.

    ``get_trial_states`` selects the entry states to evaluate from a block's rows. ``get_exit_state`` uses the
    resulting ``(entry, exit)`` structs to derive the block's exit state for any entry state.
    """
    start = lit(initial_state).cast("bigint")
    step = struct(
        "epoch_s", *(name for name in rows.columns if name not in (*keys, "epoch_s"))
    )
    blocks = rows.groupBy(*keys, floor_div("epoch_s", BLOCK_S).alias("_block")).agg(
        sort_array(collect_list(step)).alias("_steps")
    )
    steps = col("_steps")
    trials = transform(
        get_trial_states(steps),
        lambda state: struct(
            state.alias("entry"), aggregate(steps, state, transition).alias("exit")
        ),
    )
    summaries = (
        blocks.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("_block", trials.alias("trials")))).alias(
                "_blocks"
            )
        )
        .filter(size("_blocks") > 1)
    )
    entry_states = with_states(
        summaries,
        keys,
        col("_blocks"),
        start,
        lambda state, block: get_exit_state(state, block.trials),
    )
    seeded_blocks = blocks.join(
        entry_states.select(*keys, "_step._block", "_state"), [*keys, "_block"], "left"
    )
    return with_states(
        seeded_blocks, keys, steps, coalesce("_state", start), transition
    ).select(*keys, "_step.*", "_state")


def select_non_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], end_col: str, max_duration_s: int
) -> DataFrame:
    """Greedily select each key's first interval, then the first that starts after it ends, and so on.

    An interval runs from ``epoch_s`` to the epoch second in ``end_col``, at most ``max_duration_s`` later.
    """

    def update_last_end(state: Column, interval: Column) -> Column:
        return when(interval["epoch_s"] > state, interval[end_col]).otherwise(state)

    def get_trial_states(block: Column) -> Column:
        # An interval from an earlier block can only overlap intervals that start near the beginning of this one.
        overlap_end = block[0]["epoch_s"] + max_duration_s
        return array_prepend(
            F.filter(block["epoch_s"], lambda start: start < overlap_end), LOWEST
        )

    def get_exit_state(state: Column, trials: Column) -> Column:
        matching_trial = element_at(
            F.filter(trials, lambda trial: trial["entry"] <= state), -1
        )
        return greatest(state, matching_trial["exit"])

    scanned = _scan(
        intervals, keys, LOWEST, update_last_end, get_trial_states, get_exit_state
    )
    return scanned.filter(col("epoch_s") > col("_state")).drop("_state")


def with_clamped_state(
    rows: DataFrame, keys: Sequence[str], floor: str, ceiling: str, name: str
) -> DataFrame:
    """Track a per-key state that starts at 0 and is clamped to each row's ``floor``, then its ``ceiling``.

    Adds the column ``name``, holding the state before the row is applied.
    """

    def clamp(state: Column, row: Column) -> Column:
        return least(greatest(state, row[floor]), row[ceiling])

    def get_exit_state(state: Column, trials: Column) -> Column:
        return least(greatest(state, trials[0]["exit"]), trials[1]["exit"])

    extremes = array(lit(LOWEST), lit(HIGHEST))
    return _scan(
        rows, keys, 0, clamp, lambda _: extremes, get_exit_state
    ).withColumnRenamed("_state", name)

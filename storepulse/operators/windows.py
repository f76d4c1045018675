"""Sliding window aggregations whose cost does not depend on window overlap.

``F.window`` copies each row into every window that contains it, 360 times for a one-hour window with a ten-second
slide, and shuffles the copies. Here windows are indexed, and each event becomes a *span*: the ``first`` and ``last``
window that contain it. A total changes only where a span starts or ends, so only those two deltas are shuffled and
summed. Spans are exploded into per-window rows last, and only for the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from storepulse.functions.time import floor_div, floor_to
from storepulse.operators.copies import COPIES, copies, count_duplicates
from storepulse.operators.sequences import with_bounded_window
from storepulse.session import get_fanout_partition_count

# A key's running total resets after this many window lengths, so no task aggregates a key's whole history.
WINDOW_LENGTHS_PER_BLOCK = 8


@dataclass(frozen=True)
class Sliding:
    """End-exclusive windows of ``size_s`` seconds. Window ``k`` starts at ``k * slide_s`` seconds from the epoch.

    The size need not be a multiple of the slide.
    """

    size_s: int
    slide_s: int
    ends: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        if self.size_s < 1 or self.slide_s < 1:
            raise ValueError("window size and slide must be at least one second")

    @property
    def pane_s(self) -> int:
        """The length in seconds of a pane, a time slice that no window boundary splits."""
        return gcd(self.size_s, self.slide_s)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain one event."""
        return -(-self.size_s // self.slide_s)

    @property
    def are_few(self) -> bool:
        """Whether the range set by :meth:`ending_between` is shorter than one window, as in a micro-batch."""
        return self.ends is not None and self.ends[1] - self.ends[0] < self.size_s

    def ending_between(self, after_s: int, until_s: int) -> "Sliding":
        """Return a copy restricted to windows that end after ``after_s`` and no later than ``until_s``."""
        return replace(self, ends=(after_s, until_s))

    def first(self, epoch_s: Column) -> Column:
        """Return the index of the first window that ends after ``epoch_s``."""
        if self.ends:
            epoch_s = greatest(epoch_s, lit(self.ends[0]))
        return floor_div(epoch_s - self.size_s, self.slide_s) + 1

    def last(self, epoch_s: Column) -> Column:
        """Return the index of the last window that starts at or before ``epoch_s``."""
        if self.ends:
            epoch_s = least(epoch_s, lit(self.ends[1] - self.size_s))
        return floor_div(epoch_s, self.slide_s)

    def spans(
        self,
        events: DataFrame,
        keys: Sequence[str],
        measure: str,
        after: Column | None = None,
    ) -> DataFrame:
        """Return each event's keys, span and weight (as ``measure``), excluding windows that end by ``after``."""
        epoch_s = col("epoch_s")
        first = self.first(epoch_s if after is None else greatest(epoch_s, after))
        last = self.last(epoch_s)
        return events.select(
            *keys,
            first.alias("first"),
            last.alias("last"),
            copies(events).alias(measure),
        )

    def add_up(
        self,
        spans: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str],
        merge: bool = True,
    ) -> DataFrame:
        """Sum each key's overlapping spans into disjoint spans with constant totals.

        ``merge`` pre-aggregates identical spans. It does not affect the totals and helps only with many duplicates.
        """
        if merge:
            spans = spans.groupBy(*keys, "first", "last").agg(
                *(F.sum(name).alias(name) for name in measures)
            )
        block_length = self.overlap * WINDOW_LENGTHS_PER_BLOCK
        stop = col("last") + 1
        block_boundary = floor_to(stop, block_length)

        def build_delta(window_index: Column, sign: int) -> Column:
            return struct(
                window_index.alias("first"),
                *((col(name) * sign).alias(name) for name in measures),
            )

        # A span that crosses into the next block is added again there, as that block's total starts from zero.
        crossed_boundary = when(block_boundary > col("first"), block_boundary)
        deltas = array(
            build_delta(col("first"), 1),
            build_delta(crossed_boundary, 1),
            build_delta(stop, -1),
        )
        ordered_window = Window.partitionBy(*keys, "_block").orderBy("first")
        next_change = coalesce(
            lead("first").over(ordered_window), col("_block") + block_length
        )
        return (
            spans.filter(col("first") <= col("last"))
            .select(*keys, inline(deltas))
            .filter(col("first").isNotNull())
            .withColumn("_block", floor_to("first", block_length))
            .repartition(
                get_fanout_partition_count(spans.sparkSession), *keys, "_block"
            )
            .select(
                *keys,
                "first",
                (next_change - 1).alias("last"),
                *(F.sum(name).over(ordered_window).alias(name) for name in measures),
            )
            .filter(
                (col("first") <= col("last"))
                & (sum(col(name) for name in measures) > 0)
            )
        )

    def each_window(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per window, identified by ``window_end``."""
        window_end = timestamp_seconds(col("_window") * self.slide_s + self.size_s)
        other_cols = [name for name in spans.columns if name not in ("first", "last")]
        return spans.withColumn("_window", explode(sequence("first", "last"))).select(
            window_end.alias("window_end"), *other_cols
        )

    def count(
        self, events: DataFrame, keys: Sequence[str], measure: str, merge: bool = True
    ) -> DataFrame:
        """Count events per window and key, omitting empty windows. See :meth:`add_up` for ``merge``."""
        return self.each_window(
            self.add_up(self.spans(events, keys, measure), keys, [measure], merge)
        )

    def count_distinct(
        self, events: DataFrame, keys: Sequence[str], member_col: str
    ) -> DataFrame:
        """Return the exact number of distinct ``members`` and the number of ``events`` per window and key.

        Each occurrence of a member counts only in the windows that do not contain its previous occurrence, which
        turns the distinct count into a plain count.
        """
        occurrences = with_bounded_window(
            count_duplicates(
                events,
                *keys,
                member_col,
                floor_to("epoch_s", self.pane_s).alias("epoch_s"),
            ),
            [*keys, member_col],
            lambda window: {
                "_previous": lag("epoch_s").over(window.orderBy("epoch_s"))
            },
            before_s=self.size_s,
        )
        epoch_s = col("epoch_s")
        counted_until = floor_to("_previous", self.slide_s) + self.size_s

        def build_span(after: Column, members: int, weight: Column) -> Column:
            return struct(
                self.first(after).alias("first"),
                lit(members).alias("members"),
                weight.alias("events"),
            )

        span_pair = array(
            build_span(greatest(epoch_s, counted_until), 1, lit(0)),
            build_span(epoch_s, 0, col(COPIES)),
        )
        spans = occurrences.select(
            *keys, self.last(epoch_s).alias("last"), inline(span_pair)
        )
        return self.each_window(self.add_up(spans, keys, ["members", "events"]))

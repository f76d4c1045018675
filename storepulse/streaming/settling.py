"""Run a batch analysis incrementally over a stream, one finalized event-time range at a time.

Structured Streaming has no ranking, ordered window functions or as-of join. Keyed state in Python could replace them,
but it costs about a millisecond per key and sends all of a hot key's rows to one worker. Instead, for each micro-batch:

1. Duplicate events are pre-aggregated into counts, which absorbs hot keys and traffic spikes.
2. Event time is finalized up to the watermark: the maximum event time so far (the high watermark) minus the allowed
   out-of-order delay.
3. The same plan used for stored logs runs over the new and buffered rows, and the results that become final in the
   newly finalized range are appended.

All steps are idempotent per batch id, so a restart at any point neither loses nor duplicates data.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, expr, struct, when
from pyspark.sql.types import StructType

from storepulse.functions.time import floor_to
from storepulse.operators.copies import COPIES, copies, expand_duplicates
from storepulse.operators.windows import Sliding
from storepulse.storage.journal import Journal
from storepulse.storage.scratch import save
from storepulse.streaming.job import UNBOUNDED_DURATION_S, StreamJob

# Prefix of the marker columns that hold invalid records. The suffix is the name of their side output.
SIDE_OUTPUT_PREFIX = "_aside_"
# The column whose maximum is the latest event time.
MAX_EVENT_TIME_COLUMN = "_newest_s"


@dataclass(frozen=True)
class FinalizedRange:
    """The event-time range ``[start_s, end_s)`` whose events are complete as of a batch."""

    batch_id: int
    start_s: int
    end_s: int
    newest_s: int
    reach_s: int
    journal: Journal

    @property
    def is_empty(self) -> bool:
        return self.start_s == self.end_s

    def decides(self, epoch_s: Column) -> Column:
        """Return whether this batch should publish a result that depends on the events up to ``epoch_s``."""
        return (epoch_s >= self.start_s) & (epoch_s < self.end_s)

    def earlier(self, schema: StructType | str) -> DataFrame:
        """Read the rows buffered by earlier batches, from ``reach_s`` before the start of this range onward."""
        return self.journal.read(self.batch_id, schema, self.start_s - self.reach_s)


def mark_invalid_records(
    records: DataFrame,
    valid_condition: Column,
    output: str = "set_aside",
    shown: Sequence[str] | None = None,
) -> DataFrame:
    """Mark invalid records so that :func:`process_micro_batches` writes their ``shown`` columns to ``output``."""
    is_valid = valid_condition.eqNullSafe(True)
    return records.select(
        *(when(is_valid, col(name)).alias(name) for name in records.columns),
        when(~is_valid, struct(*(shown or records.columns))).alias(
            SIDE_OUTPUT_PREFIX + output
        ),
    )


def get_invalid_markers(
    records: DataFrame, valid_condition: Column, output: str = "set_aside"
) -> DataFrame:
    """Return only the :func:`mark_invalid_records` markers, to union with a stream that aggregates valid records."""
    return records.filter(~valid_condition.eqNullSafe(True)).select(
        struct(*records.columns).alias(SIDE_OUTPUT_PREFIX + output)
    )


def get_side_output_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that mark invalid records."""
    return [name for name in df.columns if name.startswith(SIDE_OUTPUT_PREFIX)]


def _extract_side_output(df: DataFrame, marker_column: str) -> DataFrame:
    return expand_duplicates(
        df.dropna(subset=[marker_column]).select(
            f"{marker_column}.*", copies(df).alias(COPIES)
        )
    )


def _count_aggregates() -> list[Column]:
    return [count("*").alias(COPIES), F.max("epoch_s").alias(MAX_EVENT_TIME_COLUMN)]


def count_panes(
    events: DataFrame, keys: Sequence[Column | str], pane_s: int = 1
) -> DataFrame:
    """Count ``copies`` per key and pane for :func:`process_micro_batches`. ``epoch_s`` is the start of the pane."""
    panes = events.groupBy(
        *keys,
        floor_to("epoch_s", pane_s).alias("epoch_s"),
        *get_side_output_columns(events),
        "is_end",
    )
    return panes.agg(*_count_aggregates())


def process_micro_batches(
    job: StreamJob,
    query_name: str,
    stream: DataFrame,
    preprocess: Callable[[DataFrame, int], DataFrame],
    publish: Callable[[DataFrame, FinalizedRange], DataFrame | None],
    reach_s: int = 0,
    lead_s: int = 0,
    pane_s: int = 1,
    sides: Sequence[str] = ("true",),
    late: str | None = None,
) -> None:
    """Track a stream's watermark and call ``publish(new_rows, finalized)`` for every micro-batch.

    ``preprocess(batch, high_watermark_s)`` reduces a batch to ``new_rows``, given the maximum event time before it. Its
    result must have ``epoch_s``, ``MAX_EVENT_TIME_COLUMN``, ``is_end`` and any invalid-record markers. ``publish``
    returns the rows to buffer for later batches, which are retained until they are ``reach_s`` behind the watermark.
    They may be at most ``lead_s`` ahead of the maximum event time.

    The watermark advances in whole panes and follows the slowest of the ``sides``, which are SQL predicates on the
    rows. Rows that arrive behind the watermark are also written to the ``late`` output.
    """
    journal = Journal(job.state / "recent" / query_name)
    invalid_outputs = {
        name: name.removeprefix(SIDE_OUTPUT_PREFIX)
        for name in get_side_output_columns(stream)
    }
    for name, output in invalid_outputs.items():
        job.table(output).declare(stream.schema[name].dataType)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_progress = journal.progress(batch_id)
        high_watermarks, start_s = previous_progress.get(
            "fronts", [-UNBOUNDED_DURATION_S] * len(sides)
        ), previous_progress.get("settled_s", -UNBOUNDED_DURATION_S)
        preprocessed = save(preprocess(batch, min(high_watermarks)), "arrived").rows
        summary = preprocessed.agg(
            array(
                *(F.max(when(expr(side), col(MAX_EVENT_TIME_COLUMN))) for side in sides)
            ).alias("newest"),
            bool_or("is_end").alias("is_end"),
            bool_or(col("epoch_s") < start_s).alias("has_late"),
            *(count(name).alias(output) for name, output in invalid_outputs.items()),
        ).first()
        high_watermarks = [
            previous if batch_max is None else max(previous, batch_max)
            for previous, batch_max in zip(high_watermarks, summary.newest)
        ]
        end_s = (
            UNBOUNDED_DURATION_S
            if summary.is_end
            else max(start_s, (min(high_watermarks) - job.delay_s) // pane_s * pane_s)
        )

        new_rows = preprocessed.dropna(subset=["epoch_s"]).drop(
            *invalid_outputs, "is_end", MAX_EVENT_TIME_COLUMN
        )
        side_outputs = {
            output: _extract_side_output(preprocessed, name)
            for name, output in invalid_outputs.items()
            if summary[output]
        }
        if late:
            job.table(late).declare(new_rows.schema)
            if summary.has_late:
                side_outputs[late] = new_rows.filter(col("epoch_s") < start_s)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(job.append, output, df, batch_id)
                for output, df in side_outputs.items()
            ]
            rows_to_buffer = publish(
                new_rows,
                FinalizedRange(
                    batch_id, start_s, end_s, max(high_watermarks), reach_s, journal
                ),
            )
        for future in futures:
            future.result()
        journal.append(
            batch_id,
            rows_to_buffer,
            end_s - reach_s,
            max(high_watermarks) + lead_s,
            fronts=high_watermarks,
            settled_s=end_s,
        )

    job.for_each_batch(
        query_name, job.with_end_mark(stream), process_batch, mode="update"
    )


def filter_valid_records(
    job: StreamJob,
    records: DataFrame,
    valid_condition: Column,
    pane_s: int = 1,
    output: str = "set_aside",
    shown: Sequence[str] | None = None,
) -> DataFrame:
    """Return the valid records for a built-in Spark windowed aggregation, which silently drops late records.

    A separate query writes invalid records to ``output``, and records that arrive after their pane closes to ``late``.
    """

    def preprocess(batch: DataFrame, high_watermark_s: int) -> DataFrame:
        is_late = floor_to("epoch_s", pane_s) + pane_s <= high_watermark_s - job.delay_s
        late_columns = (
            when(is_late, col(name)).alias(name) for name in records.columns
        )
        return batch.groupBy(
            *late_columns, *get_side_output_columns(batch), "is_end"
        ).agg(*_count_aggregates())

    process_micro_batches(
        job,
        output,
        mark_invalid_records(records, valid_condition, output, shown),
        preprocess,
        lambda *_: None,
        pane_s=pane_s,
        late="late",
    )
    return records.filter(valid_condition)


def on_finalized(
    job: StreamJob,
    query_name: str,
    events: DataFrame,
    keys: Sequence[str],
    reach_s: int,
    publish: Callable[[DataFrame, FinalizedRange], None],
    sides: Sequence[str] = ("true",),
    late: str = "late",
) -> None:
    """Call ``publish(df, finalized)`` whenever a new event-time range is finalized.

    ``df`` has the ``keys``, ``epoch_s`` and ``copies`` of the events in the range and the ``reach_s`` before it.
    An event behind the watermark can no longer be processed in order, so it goes to ``late`` instead.
    """

    def publish_finalized(new_rows: DataFrame, finalized: FinalizedRange) -> DataFrame:
        on_time_rows = new_rows.filter(col("epoch_s") >= finalized.start_s)
        if not finalized.is_empty:
            publish(
                on_time_rows.union(finalized.earlier(new_rows.schema)).filter(
                    col("epoch_s") < finalized.end_s
                ),
                finalized,
            )
        return on_time_rows

    process_micro_batches(
        job,
        query_name,
        events,
        lambda batch, _: count_panes(batch, keys),
        publish_finalized,
        reach_s,
        sides=sides,
        late=late,
    )


def on_closed_windows(
    job: StreamJob,
    query_name: str,
    events: DataFrame,
    keys: Sequence[str],
    windows: Sliding,
    publish: Callable[[DataFrame, Sliding, int], None],
) -> None:
    """Call ``publish(df, closed_windows, batch_id)`` with the sliding windows that a batch closes, and their panes.

    State holds one count per key and pane rather than one per overlapping window. A late event is counted in all of
    its windows that are still open, and is listed in the ``late`` output.
    """

    def publish_closed_windows(
        new_rows: DataFrame, finalized: FinalizedRange
    ) -> DataFrame:
        if not finalized.is_empty:
            closed_windows = windows.ending_between(finalized.start_s, finalized.end_s)
            publish(
                new_rows.union(finalized.earlier(new_rows.schema)),
                closed_windows,
                finalized.batch_id,
            )
        return new_rows

    def preprocess(batch: DataFrame, _: int) -> DataFrame:
        return count_panes(batch, keys, windows.pane_s)

    process_micro_batches(
        job,
        query_name,
        events,
        preprocess,
        publish_closed_windows,
        windows.size_s,
        pane_s=windows.pane_s,
        late="late",
    )


def write_closed_windows(
    job: StreamJob,
    output: str,
    events: DataFrame,
    keys: Sequence[str],
    windows: Sliding,
    transform: Callable[[DataFrame, Sliding], DataFrame],
) -> None:
    """Append ``transform(df, closed_windows)`` to ``output`` for the sliding windows that each batch closes."""

    def publish(df: DataFrame, closed_windows: Sliding, batch_id: int) -> None:
        job.append(output, transform(df, closed_windows), batch_id)

    on_closed_windows(job, output, events, keys, windows, publish)

"""Manage a job's streaming queries, which share an output directory and start and stop together.

Each output is a subdirectory of the job's directory. Checkpoints are stored in ``state``, so a job recreated with the
same output directory resumes where it stopped.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, timestamp_seconds, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storepulse.functions.time import (
    DAY,
    MIN_EPOCH_SECOND,
    MAX_EPOCH_SECOND,
    window_end,
)
from storepulse.sources.logs import Log, Source
from storepulse.storage.console import to_labelled_json, print_lines
from storepulse.storage.paths import SharedPath
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import WITHDRAWN, AppendTable
from storepulse.streaming.settings import (
    NO_DATA_BATCHES_KEY,
    get_task_sizing_settings,
    starting_queries,
)

DELAY_S = 10
POLL_INTERVAL_S = 0.05

# Spark's watermark starts at the Unix epoch. Earlier event times are clamped to this value so they don't start out late.
MIN_EVENT_TIME_S = 1
# Longer than the interval between any two event times.
UNBOUNDED_DURATION_S = 2 * (MAX_EPOCH_SECOND - MIN_EPOCH_SECOND)
END_OF_INPUT_S = 3 * UNBOUNDED_DURATION_S


class StreamJob:
    """A streaming job, built by this package's functions and run with :meth:`run`, :meth:`catch_up` or :meth:`finish`.

    ``delay_s`` is the allowed lateness: a record further behind the latest event time is late. With ``None``, no record
    is ever late and nothing is finalized before :meth:`finish`, which is useful for replaying stored files.
    """

    def __init__(self, spark: SparkSession, output: str, delay_s: int | None = DELAY_S):
        self.spark = spark
        self.output = SharedPath(spark, output)
        self.state = self.output / "state"
        self.queries: dict[str, StreamingQuery] = {}
        self.settings = {NO_DATA_BATCHES_KEY: "false"}
        self.delay_s = UNBOUNDED_DURATION_S if delay_s is None else delay_s
        self._printed: dict[str, Column] = {}
        self._withdrawable: set[str] = set()
        self._writers: dict[str, DataStreamWriter] = {}
        self._end_marks = self.state / "end_of_input"
        self._batches_are_bounded = False

    def read(self, log_source: Log, source: Source | str) -> DataFrame:
        """Read a log as a streaming DataFrame."""
        self._batches_are_bounded |= bool(Source.of(source).max_files_per_batch)
        return log_source.stream(self.spark, source)

    def keep_tasks_small(self, source: Source | str, rows_per_record: int = 1) -> None:
        """Scale partitioning to the input size, for jobs whose tasks hold their rows in memory.

        With unbounded lateness, the state holds all of ``source``, so the partition count is sized to fit it. Otherwise
        the session's partition count is kept, because the first start fixes it for the lifetime of the job.
        """
        source_path = SharedPath(self.spark, Source.of(source).path)
        input_bytes = (
            source_path.matching_bytes() if self.delay_s == UNBOUNDED_DURATION_S else 0
        )
        self.settings |= get_task_sizing_settings(
            self.spark, rows_per_record * input_bytes
        )

    def _marks(self) -> DataFrame:
        """Stream the end-of-input markers written by :meth:`finish`, since a stream cannot detect the end itself."""
        self._end_marks.make_folder()
        return self.spark.readStream.text(str(self._end_marks))

    def _with_delay(self, events: DataFrame, more_s: int = 0) -> DataFrame:
        days, seconds = divmod(self.delay_s + more_s, DAY)
        return events.withWatermark("event_time", f"{days} days {seconds} seconds")

    def with_end_mark(self, rows: DataFrame) -> DataFrame:
        """Add an ``is_end`` column and, once the input has ended, a marker row with only that column set."""
        return rows.unionByName(
            self._marks().select(lit(True).alias("is_end")), allowMissingColumns=True
        )

    def expiring(self, events: DataFrame, more_s: int = 0) -> DataFrame:
        """Add ``event_time``, which Spark uses to evict state older than the allowed lateness plus ``more_s``."""
        events = events.withColumn("event_time", _event_time())
        # A watermark makes every batch scan all state for rows to evict, which is wasted work if nothing is ever late.
        return (
            events
            if self.delay_s == UNBOUNDED_DURATION_S
            else self._with_delay(events, more_s)
        )

    def watermark(self, events: DataFrame) -> DataFrame:
        """Add a watermarked ``event_time`` column, derived from ``epoch_s``, which Spark uses to close windows.

        The end of input is signalled by a far-future marker row, which advances the watermark and is then filtered out.
        """
        end_time = timestamp_seconds(lit(END_OF_INPUT_S))
        markers = self._marks().select(end_time.alias("event_time"))
        with_markers = events.withColumn("event_time", _event_time()).unionByName(
            markers, allowMissingColumns=True
        )
        return self._with_delay(with_markers).filter(col("event_time") < end_time)

    def add(self, name: str, writer: DataStreamWriter) -> None:
        """Register a query with the job and set its checkpoint location."""
        self._writers[name] = writer.option(
            "checkpointLocation", str(self.state / "checkpoints" / name)
        )

    def write(self, name: str, rows: DataFrame) -> None:
        """Append a stream to the output ``name``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.append(name, batch_df, batch_id):
                drain_batch(batch_df)

        self.table(name).declare(rows.schema)
        self.for_each_batch(name, rows, write_batch)

    def for_each_batch(
        self,
        name: str,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with every micro-batch of a stream. A batch may be replayed after a restart."""
        if mode == "append":
            # Spark closes a window one batch after the watermark advances, and that batch may have no input.
            self.settings[NO_DATA_BATCHES_KEY] = "true"
        self.add(
            name,
            rows.writeStream.outputMode(mode).foreachBatch(scratch_scope()(handler)),
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        batch_id: int | str,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Idempotently append a micro-batch's ``rows`` to the output ``name``, and return whether the batch was new."""
        table = self.table(name)
        is_new = table.append(rows, batch_id, partition_by)
        # Printing has its own marker file, because the job may stop between writing and printing.
        printed_marker = table.batch_folder(batch_id) / "_printed"
        if name in self._printed and not printed_marker.exists():
            print_lines(
                table.read_batch(batch_id).orderBy(table.schema().names[0]),
                self._printed[name],
            )
            printed_marker.write_text("")
        return is_new

    def print(self, *names: str) -> "StreamJob":
        """Also print the rows of the named outputs to the console as they are written, labelled with the output name.

        Printing is at-least-once: a row may be repeated if the job stops while printing.
        """
        self._printed = {name: to_labelled_json(name) for name in names} | self._printed
        return self

    def print_text(self, name: str, column: str) -> "StreamJob":
        """Like :meth:`print`, but print the preformatted text in ``column``."""
        self._printed[name] = col(column)
        return self

    def allow_withdrawals(self, *names: str, keys: str) -> None:
        """Enable :meth:`withdraw` for the named outputs. ``keys`` is the DDL schema of the retraction key columns."""
        self._withdrawable.update(names)
        self.table(WITHDRAWN).declare(keys)

    def withdraw(self, keys: DataFrame, batch_id: int) -> None:
        """Retract rows written by earlier batches by appending their ``keys`` to ``withdrawn``."""
        if not keys.isEmpty():
            self.append(WITHDRAWN, keys, batch_id)

    def route(
        self, rows: DataFrame, batch_id: int | str, outputs: Mapping[str, Column]
    ) -> None:
        """Append a micro-batch's ``rows`` to each named output whose condition they meet."""
        materialized = save(rows, "routed").rows
        for name, condition in outputs.items():
            self.append(name, materialized.filter(condition), batch_id)

    def table(self, name: str) -> AppendTable:
        """Return the table for the output ``name``."""
        return AppendTable(self.spark, str(self.output / name))

    def result(self, name: str, *other_names: str) -> DataFrame:
        """Return all rows written so far to the named outputs, excluding retracted rows."""
        table = self.table(name)
        retractions = self.table(WITHDRAWN)
        rows = (
            table.read_without(retractions)
            if name in self._withdrawable and retractions.batches()
            else table.read()
        )
        return rows.unionByName(self.result(*other_names)) if other_names else rows

    @contextmanager
    def running(self, **trigger: object) -> Iterator["StreamJob"]:
        """Run all queries for the duration of a block. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        try:
            with starting_queries(self.spark, self.settings):
                for name, writer in self._writers.items():
                    self.queries[name] = writer.trigger(
                        **(trigger or {"processingTime": "0 seconds"})
                    ).start()
            yield self
        finally:
            for query in self.queries.values():
                query.stop()

    def _await_queries(self) -> None:
        """Wait for every query to terminate, and raise as soon as one fails."""
        active_queries = list(self.queries.values())
        while active_queries:
            time.sleep(POLL_INTERVAL_S)
            for terminated_query in [
                query for query in active_queries if not query.isActive
            ]:
                terminated_query.awaitTermination()
                active_queries.remove(terminated_query)

    def run(self, interval_s: int = 5) -> None:
        """Process new input every ``interval_s`` seconds, until interrupted or until a query fails."""
        with self.running(processingTime=f"{interval_s} seconds"):
            self._await_queries()

    def catch_up(self) -> "StreamJob":
        """Process all currently available input, then stop. Pending results carry over to the next run."""
        with self.running(availableNow=True):
            self._await_queries()
        return self

    def finish(self) -> "StreamJob":
        """Signal the end of input, process the remaining records, close all windows and expire all timeouts.

        This is irreversible: any input that arrives afterwards is treated as late.
        """
        if self._batches_are_bounded:
            # The end-of-input marker must not be processed before files that are still in the backlog.
            self.catch_up()
        (self._end_marks / uuid4().hex).write_text("end\n")
        return self.catch_up()


def _event_time() -> Column:
    return timestamp_seconds(greatest("epoch_s", lit(MIN_EVENT_TIME_S)))


def tumbling_window_keys(size_s: int) -> list[Column]:
    """Return a tumbling window's grouping keys: ``window``, which Spark uses to close it, and ``window_end``."""
    return [window("event_time", f"{size_s} seconds"), window_end(size_s)]


def drain_batch(batch_df: DataFrame) -> None:
    """Run a micro-batch and discard its rows. Spark commits a stateful query's state only when its rows are consumed."""
    batch_df.write.format("noop").mode("append").save()

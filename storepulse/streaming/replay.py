"""Replay stored logs through streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.time import floor_div
from storepulse.sources.logs import Log
from storepulse.storage.paths import SharedPath
from storepulse.storage.scratch import new_scratch_path
from storepulse.streaming.job import StreamJob

# A file with a single row group is read by one task, regardless of its size.
ROWS_PER_FILE = 500_000


def replay(
    build_job: Callable[..., StreamJob],
    spark: SparkSession,
    data_dir: str,
    *logs: Log,
    **job_kwargs: object,
) -> StreamJob:
    """Run a streaming job to completion on logs in ``data_dir``, with unlimited lateness and a new output directory."""
    sources = (log.path(data_dir) for log in logs)
    return build_job(
        spark,
        *sources,
        new_scratch_path(spark, build_job.__name__),
        delay_s=None,
        **job_kwargs,
    ).finish()


class ArrivalReplay:
    """Replays a log in arrival order to simulate a live run of a job.

    The log is staged in epoch-aligned partitions of arrival time. Build the job to read from ``source``.
    """

    def __init__(self, log: DataFrame, span_s: int):
        replay_dir = SharedPath(
            log.sparkSession, new_scratch_path(log.sparkSession, "replay")
        )
        self._waiting = replay_dir / "waiting"
        self._inbox = replay_dir / "inbox"
        log_with_span = log.withColumn("span", floor_div("arrival_ms", span_s * 1000))
        writer = log_with_span.hint("rebalance", "span").write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        writer.partitionBy("span").parquet(str(self._waiting))
        self._inbox.make_folder()
        self.source = f"{self._inbox}/*"

    def feed(self, job: StreamJob) -> StreamJob:
        """Run ``job`` over the log, with one micro-batch per staged partition."""
        with job.running():
            for span in sorted(self._waiting.partition_values("span"), key=int):
                (self._waiting / f"span={span}").rename(self._inbox / span)
                for query in job.queries.values():
                    # The first call may return based on a file listing that began before the partition was moved in.
                    query.processAllAvailable()
                    query.processAllAvailable()
        return job

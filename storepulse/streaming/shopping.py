"""Streaming sessionization and cart abandonment detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    session_window,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import MIN_EPOCH_SECOND, HOUR, floor_div
from storepulse.plans.shopping import (
    CART_TIMEOUT_S,
    SESSION_GAP_S,
    filter_actions,
    cart_outcomes,
    session_count_aggregates,
)
from storepulse.sources.logs import USER_BEHAVIOR, Source
from storepulse.streaming.job import DELAY_S, MIN_EVENT_TIME_S, StreamJob
from storepulse.streaming.settling import (
    FinalizedRange,
    on_finalized,
    filter_valid_records,
)


def cart_abandonment(
    spark: SparkSession,
    source: Source | str,
    output: str,
    within_s: int = CART_TIMEOUT_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each cart addition to ``bought`` on purchase, or to ``abandoned`` after ``within_s`` without one."""
    job = StreamJob(spark, output, delay_s)

    def publish(df: DataFrame, finalized: FinalizedRange) -> None:
        due_s = coalesce(
            unix_seconds("buy_ts"), unix_seconds("cart_ts") + (within_s - 1)
        )
        outputs = {
            status: col("status") == status for status in ("bought", "abandoned")
        }
        job.route(
            cart_outcomes(df, within_s).filter(finalized.decides(due_s)),
            finalized.batch_id,
            outputs,
        )

    events = filter_actions(job.read(USER_BEHAVIOR, source), "cart", "buy")
    on_finalized(
        job, "carts", events, ["user_id", "item_id", "behavior"], within_s, publish
    )
    return job


def user_sessions(
    spark: SparkSession,
    source: Source | str,
    output: str,
    idle_s: int = SESSION_GAP_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append a summary of each session to ``sessions`` once its user has been idle for more than ``idle_s``."""
    job = StreamJob(spark, output, delay_s)
    # Merge sessions within each task before the shuffle, so a crawler's rows are not all sent to one partition.
    job.settings[
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    ] = "true"
    job.keep_tasks_small(source)
    events = filter_valid_records(
        job, job.read(USER_BEHAVIOR, source), is_valid_event("user_id")
    )
    # Merging sorts each task's rows, so repartition first. Rows sharing a user, hour and input partition stay together.
    events = events.repartition(
        "user_id", floor_div("epoch_s", HOUR), spark_partition_id()
    )
    events = events.withColumn("ts", timestamp_seconds("epoch_s"))
    sessions = (
        # Session gaps are measured on the watermarked time, so count it from year 1 to keep pre-1970 gaps correct.
        job.watermark(
            events.withColumn(
                "epoch_s", col("epoch_s") - MIN_EPOCH_SECOND + MIN_EVENT_TIME_S
            )
        )
        # The extra half second keeps a gap of exactly idle_s inside the session.
        .groupBy(session_window("event_time", f"{idle_s}.5 seconds"), "user_id").agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(count.alias(name) for name, count in session_count_aggregates().items()),
        )
    )
    job.write("sessions", sessions.drop("session_window"))
    return job

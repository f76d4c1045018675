"""Streaming order timeout detection.

Each order's earliest create and pay times are kept in Spark's state store with no expiry, so a late record is never
mistaken for a new order. A batch processes only the orders whose times it changes and those whose verdict is due.

Verdicts are emitted after a bounded wait, so a late record can invalidate one: the create for a previously unmatched
pay, or a pay that was made on time but delivered late. The verdict is then retracted and the corrected one is written.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    greatest,
    least,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from storepulse.functions.columns import all_not_null, is_valid_event
from storepulse.functions.time import MINUTE
from storepulse.plans import orders
from storepulse.sources.logs import ORDER_EVENTS, Source
from storepulse.streaming.job import DELAY_S, StreamJob
from storepulse.streaming.settling import (
    MAX_EVENT_TIME_COLUMN,
    FinalizedRange,
    process_micro_batches,
    on_finalized,
    mark_invalid_records,
    get_invalid_markers,
)

CREATE_TIMEOUT_S = 5 * MINUTE
EVENT_TYPES = ("create", "pay")


@dataclass(frozen=True)
class VerdictRule:
    """Expressions over an order's ``create_s`` and ``pay_s`` that define its ``verdict`` and when to emit it.

    The verdict is emitted once event time ``due_s`` is finalized. ``due_s`` is null while there is nothing to evaluate,
    and is at most ``patience_s`` after the order's latest event time.
    """

    verdict: Column
    due_s: Column
    patience_s: int


def build_status_rule(
    verdict: Column, timeout_s: int, create_wait_s: int
) -> VerdictRule:
    """Build a rule that is due once an order has both a create and a pay, or times out waiting for one.

    The timeout is ``timeout_s`` after an unmatched create, or ``create_wait_s`` after an unmatched pay.
    """
    complete_s = when(all_not_null("pay_s"), greatest("create_s", "pay_s"))
    due_if_created_s = least(complete_s, col("create_s") + (timeout_s - 1))
    due_s = when(all_not_null("create_s"), due_if_created_s).otherwise(
        col("pay_s") + create_wait_s
    )
    return VerdictRule(verdict, due_s, max(timeout_s, create_wait_s))


def _aggregate_batch_orders(events: DataFrame) -> DataFrame:
    """Aggregate the state of each order in a batch, with its latest event time as ``epoch_s``.

    For each event type, the result has the earliest event time, the time of the first event to arrive, and flags for
    whether this batch set the earliest time for the first time (``is_new``) or lowered it (``moved``).
    """
    # The current timestamp identifies the batch and stays the same when the batch is retried.
    batch_time = current_timestamp()
    timestamped_events = orders.filter_order_events(events, *EVENT_TYPES).withColumn(
        "batch_time", batch_time
    )
    aggregates = [F.max("epoch_s").alias("epoch_s")]
    derived_columns = {}
    for event_type in EVENT_TYPES:
        is_type = col("event_type") == event_type
        aggregates.append(
            F.min(when(is_type, struct("epoch_s", "batch_time"))).alias(
                f"earliest_{event_type}"
            )
        )
        aggregates.append(
            F.min(when(is_type, struct("batch_time", "epoch_s"))).alias(
                f"first_{event_type}"
            )
        )
        is_new = col(f"first_{event_type}.batch_time").eqNullSafe(batch_time)
        derived_columns |= {
            f"{event_type}_s": col(f"earliest_{event_type}.epoch_s"),
            f"first_{event_type}_s": col(f"first_{event_type}.epoch_s"),
            f"{event_type}_is_new": is_new,
            f"{event_type}_moved": col(f"earliest_{event_type}.batch_time").eqNullSafe(
                batch_time
            )
            & ~is_new,
        }
    return (
        timestamped_events.groupBy("order_id")
        .agg(*aggregates)
        .withColumns(derived_columns)
        .select("order_id", "epoch_s", *derived_columns)
    )


def _get_orders_to_evaluate(
    batch_orders: DataFrame, rule: VerdictRule, watermark_s: int
) -> DataFrame:
    """Return changed orders that need a new verdict, flagged ``overturned`` if an emitted one may need retracting.

    The previous value of a lowered time lies between its current value and the time of the first event to arrive, so
    the rule is evaluated at both bounds.
    """

    def evaluate_at_bound(
        df: DataFrame, name: str, get_bound: Callable[[str], Column]
    ) -> DataFrame:
        was_due = (rule.due_s < watermark_s).eqNullSafe(True).alias("was_due")
        evaluation = struct(
            was_due, rule.verdict.eqNullSafe(col("verdict")).alias("fits")
        )
        return df.withColumns(
            {f"{event_type}_s": get_bound(event_type) for event_type in EVENT_TYPES}
        ).withColumn(name, evaluation)

    df = batch_orders.filter("create_is_new OR pay_is_new OR create_moved OR pay_moved")
    df = df.withColumns({"times": struct("create_s", "pay_s"), "verdict": rule.verdict})
    df = evaluate_at_bound(
        df,
        "soonest",
        lambda event_type: expr(f"if({event_type}_is_new, NULL, {event_type}_s)"),
    )
    df = evaluate_at_bound(
        df,
        "latest",
        lambda event_type: expr(
            f"if({event_type}_moved, first_{event_type}_s, {event_type}_s)"
        ),
    )
    is_still_valid = expr(
        "latest.was_due AND latest.fits AND soonest.fits AND NOT (create_moved AND pay_moved)"
    )
    return df.filter(~is_still_valid).selectExpr(
        "order_id", "times.*", "epoch_s", "soonest.was_due AS overturned"
    )


def watch_orders(
    job: StreamJob,
    source: Source | str,
    rule: VerdictRule,
    publish: Callable[[DataFrame, DataFrame, int], object],
) -> None:
    """Call ``publish(verdicts, retractions, batch_id)`` for each batch.

    ``verdicts`` has the ``order_id`` and ``verdict`` of the orders that are due. ``retractions`` has the ``order_id``
    of those whose verdict from an earlier batch is no longer valid.
    """
    events = job.read(ORDER_EVENTS, source)
    epoch_s = col("epoch_s")
    invalid_markers = get_invalid_markers(
        events, is_valid_event("order_id"), "set_aside_orders"
    )

    def evaluate_orders(
        batch_orders: DataFrame, finalized: FinalizedRange
    ) -> DataFrame:
        changed = _get_orders_to_evaluate(batch_orders, rule, finalized.start_s)
        pending = changed.select(
            "order_id",
            "create_s",
            "pay_s",
            (epoch_s + rule.patience_s).alias("epoch_s"),
        )

        buffered = finalized.earlier(pending.schema)
        buffered_due = buffered.filter(finalized.decides(rule.due_s)).join(
            pending, "order_id", "anti"
        )
        # An order may have changed since its due entry was buffered. Times only decrease, so the minimum is current.
        entries_by_order = buffered.join(
            buffered_due.select("order_id"), "order_id", "semi"
        ).groupBy("order_id")
        timed_out = entries_by_order.agg(
            *(F.min(name).alias(name) for name in ("create_s", "pay_s"))
        )
        pending_due = pending.drop("epoch_s").filter(rule.due_s < finalized.end_s)
        due_orders = pending_due.union(timed_out.filter(finalized.decides(rule.due_s)))
        retractions = changed.filter("overturned").select("order_id")
        publish(
            due_orders.select("order_id", rule.verdict.alias("verdict")),
            retractions,
            finalized.batch_id,
        )
        return pending

    stream = _aggregate_batch_orders(events).unionByName(
        invalid_markers, allowMissingColumns=True
    )
    process_micro_batches(
        job,
        "orders",
        stream,
        lambda batch, _: batch.withColumn(MAX_EVENT_TIME_COLUMN, epoch_s),
        evaluate_orders,
        lead_s=rule.patience_s,
    )


def order_status(
    spark: SparkSession,
    source: Source | str,
    output: str,
    timeout_s: int = orders.TIMEOUT_S,
    create_wait_s: int = CREATE_TIMEOUT_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append orders paid on time to ``paid``, and timeouts and pays without a create to ``warnings``.

    ``create_wait_s`` only controls how soon an unmatched pay triggers a warning. Retracted verdicts are listed in
    ``withdrawn``.
    """
    job = StreamJob(spark, output, delay_s)
    job.allow_withdrawals("paid", "warnings", keys="order_id bigint")
    is_paid = col("status") == "paid"

    def publish(verdicts: DataFrame, retractions: DataFrame, batch_id: int) -> None:
        job.withdraw(retractions, batch_id)
        job.route(
            verdicts.toDF("order_id", "status"),
            batch_id,
            {"paid": is_paid, "warnings": ~is_paid},
        )

    watch_orders(
        job,
        source,
        build_status_rule(orders.status(timeout_s), timeout_s, create_wait_s),
        publish,
    )
    return job


def order_deadline_verdicts(
    spark: SparkSession,
    source: Source | str,
    output: str,
    timeout_s: int = orders.TIMEOUT_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append one verdict per created order to ``verdicts``, only after its deadline has passed.

    Verdicts retracted because of a late record are listed in ``withdrawn``.
    """
    job = StreamJob(spark, output, delay_s)
    job.allow_withdrawals("verdicts", keys="order_id bigint")
    deadline_s = col("create_s") + timeout_s
    decided_at = timestamp_seconds(deadline_s).alias("decided_at")
    verdict = struct(decided_at, orders.status(timeout_s + 1).alias("status"))

    def publish(verdicts: DataFrame, retractions: DataFrame, batch_id: int) -> None:
        job.withdraw(retractions, batch_id)
        job.append("verdicts", verdicts.select("order_id", "verdict.*"), batch_id)

    watch_orders(job, source, VerdictRule(verdict, deadline_s, timeout_s), publish)
    return job


def order_payment_matches(
    spark: SparkSession,
    source: Source | str,
    output: str,
    within_s: int = orders.TIMEOUT_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each create to ``paid`` on its first pay, or to ``timeout`` after ``within_s`` without one."""
    job = StreamJob(spark, output, delay_s)

    def publish(df: DataFrame, finalized: FinalizedRange) -> None:
        due_s = coalesce(
            unix_seconds("pay_ts"), unix_seconds("create_ts") + (within_s - 1)
        )
        outcomes = orders.order_payment_matches(df, within_s).filter(
            finalized.decides(due_s)
        )
        job.route(
            outcomes,
            finalized.batch_id,
            {status: col("status") == status for status in ("paid", "timeout")},
        )

    events = mark_invalid_records(
        job.read(ORDER_EVENTS, source), is_valid_event("order_id"), "set_aside_orders"
    )
    filtered_events = events.filter(
        col("event_type").isin(*EVENT_TYPES) | col("order_id").isNull()
    )
    on_finalized(
        job, "matches", filtered_events, ["order_id", "event_type"], within_s, publish
    )
    return job

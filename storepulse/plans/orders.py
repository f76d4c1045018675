"""Order payment status and timeout metrics, computed from the order log."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from storepulse.functions.columns import all_not_null, is_valid_event
from storepulse.functions.time import DAY, HOUR, MINUTE, floor_to, window_end
from storepulse.operators.copies import COPIES, expand_duplicates, count_duplicates
from storepulse.operators.quantiles import percentiles
from storepulse.operators.sequences import as_of, with_bounded_window

TIMEOUT_S = 15 * MINUTE


def filter_order_events(order_events: DataFrame, *event_types: str) -> DataFrame:
    """Filter to events of the given types that have an order ID and a valid timestamp."""
    return order_events.filter(
        col("event_type").isin(*event_types) & is_valid_event("order_id")
    )


def order_times(order_events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return each order's earliest create and pay times as ``create_s`` and ``pay_s``, null where missing."""
    event_types = ("create", "pay")
    min_times = (
        F.min(when(col("event_type") == name, col("epoch_s"))).alias(f"{name}_s")
        for name in event_types
    )
    return (
        filter_order_events(order_events, *event_types)
        .groupBy("order_id", *group_cols)
        .agg(*min_times)
    )


def status(timeout_s: int = TIMEOUT_S) -> Column:
    """Classify an :func:`order_times` row. Payment may precede creation; the deadline is exclusive."""
    return (
        when(col("create_s").isNull(), "pay_without_create")
        .when(col("pay_s") < col("create_s") + timeout_s, "paid")
        .otherwise("timeout")
    )


def created_orders(order_events: DataFrame) -> DataFrame:
    """Return :func:`order_times` for orders that have a create event."""
    return order_times(order_events).filter(all_not_null("create_s"))


def order_status(order_events: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Label every order ``paid``, ``timeout`` or ``pay_without_create``."""
    return order_times(order_events).select(
        "order_id", status(timeout_s).alias("status")
    )


def order_deadline_verdicts(
    order_events: DataFrame, timeout_s: int = TIMEOUT_S
) -> DataFrame:
    """Return each created order's status as of its deadline (``decided_at``). Here the deadline is inclusive."""
    return created_orders(order_events).select(
        "order_id",
        timestamp_seconds(col("create_s") + timeout_s).alias("decided_at"),
        status(timeout_s + 1).alias("status"),
    )


def order_payment_matches(
    order_events: DataFrame, within_s: int = TIMEOUT_S
) -> DataFrame:
    """As-of join each create event to the order's first payment at or after it, if less than ``within_s`` later."""
    create_events = count_duplicates(
        filter_order_events(order_events, "create"), "order_id", "epoch_s"
    )
    pay_events = (
        filter_order_events(order_events, "pay")
        .select("order_id", "epoch_s")
        .distinct()
    )
    return expand_duplicates(
        as_of(
            create_events, pay_events, ["order_id"], within_s - 1, forward=True
        ).select(
            "order_id",
            timestamp_seconds("epoch_s").alias("create_ts"),
            timestamp_seconds("match.epoch_s").alias("pay_ts"),
            when(col("match").isNull(), "timeout").otherwise("paid").alias("status"),
            COPIES,
        )
    )


def open_order_backlog(
    order_events: DataFrame, timeout_s: int = TIMEOUT_S, step_s: int = MINUTE
) -> DataFrame:
    """Snapshot the number of open orders (neither paid nor timed out) and the longest wait every ``step_s`` seconds."""
    first_snapshot = floor_to(col("create_s") + (step_s - 1), step_s)
    last_snapshot = floor_to(least("pay_s", col("create_s") + timeout_s) - 1, step_s)
    return (
        created_orders(order_events)
        .filter(first_snapshot <= last_snapshot)
        .select(
            "create_s",
            explode(sequence(first_snapshot, last_snapshot, lit(step_s))).alias(
                "epoch_s"
            ),
        )
        .groupBy(timestamp_seconds("epoch_s").alias("as_of"))
        .agg(
            count("*").alias("open_orders"),
            F.max(col("epoch_s") - col("create_s")).alias("oldest_wait_s"),
        )
    )


def pay_latency_percentiles(order_events: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Compute exact percentiles of create-to-pay latency in seconds, per tumbling window of creation time."""
    latencies = (
        order_times(order_events)
        .select(window_end(size_s, "create_s"), expr("pay_s - create_s AS wait_s"))
        .filter("wait_s >= 0")
    )
    return percentiles(
        latencies,
        ["window_end"],
        "wait_s",
        "orders",
        {"p50_s": 50, "p90_s": 90, "p99_s": 99, "max_s": 100},
    )


def order_timeout_spikes(
    order_events: DataFrame,
    timeout_s: int = TIMEOUT_S,
    baseline_s: int = DAY,
    factor: int = 2,
) -> DataFrame:
    """Flag hours whose order timeout rate exceeds ``factor`` times the rate over the preceding ``baseline_s``."""
    hourly_counts = (
        created_orders(order_events)
        .groupBy(floor_to("create_s", HOUR).alias("epoch_s"))
        .agg(
            count("*").alias("orders"),
            count_if(status(timeout_s) == "timeout").alias("timeouts"),
        )
    )

    def compute_baseline_totals(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.orderBy("epoch_s").rangeBetween(-baseline_s, -1)
        return {
            f"earlier_{name}": F.sum(name).over(baseline_window)
            for name in ("orders", "timeouts")
        }

    def multiply_exact(left: str, right: str) -> Column:
        return col(left).cast("decimal(16)") * col(right).cast("decimal(16)")

    is_spike = (
        multiply_exact("timeouts", "earlier_orders")
        > multiply_exact("earlier_timeouts", "orders") * factor
    )
    return with_bounded_window(
        hourly_counts, [], compute_baseline_totals, before_s=baseline_s
    ).select(
        window_end(HOUR),
        "orders",
        "timeouts",
        expr("earlier_timeouts / earlier_orders AS baseline"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )

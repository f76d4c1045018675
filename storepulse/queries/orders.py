"""Queries for order payment status and timeouts."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import orders
from storepulse.queries import sql
from storepulse.sources.logs import ORDER_EVENTS
from storepulse.streaming import orders as live
from storepulse.streaming.replay import replay

ORDER_STATUS_SQL = f"SELECT order_id, status FROM {sql.ORDERS}"


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as paid within 15 minutes, timed out, or paid without a create event."""
    return orders.order_status(ORDER_EVENTS.load(spark, data_dir))


def order_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`order_status`."""
    return replay(live.order_status, spark, data_dir, ORDER_EVENTS).result(
        "paid", "warnings"
    )


ORDER_DEADLINE_VERDICTS_SQL = f"""
    SELECT order_id, {sql.ts("create_s + 900")} AS decided_at, if(pay_s <= create_s + 900, 'paid', 'timeout') AS status
    FROM {sql.ORDERS}
    WHERE create_s IS NOT NULL
"""


def order_deadline_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each created order as of its 15-minute payment deadline."""
    return orders.order_deadline_verdicts(ORDER_EVENTS.load(spark, data_dir))


def order_deadline_verdicts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`order_deadline_verdicts`."""
    return replay(live.order_deadline_verdicts, spark, data_dir, ORDER_EVENTS).result(
        "verdicts"
    )


ORDER_PAYMENT_MATCHES_SQL = f"""
    SELECT order_id, {sql.ts()} AS create_ts, {sql.ts("pay_s")} AS pay_ts,
        if(pay_s IS NULL, 'timeout', 'paid') AS status
    FROM {sql.VALID_ORDER_EVENTS} step, (
        SELECT min(epoch_s) AS pay_s FROM {sql.VALID_ORDER_EVENTS}
        WHERE event_type = 'pay' AND order_id = step.order_id AND epoch_s BETWEEN step.epoch_s AND step.epoch_s + 899
    )
    WHERE event_type = 'create'
"""


def order_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each create event to the order's first payment within the next 15 minutes, if any."""
    return orders.order_payment_matches(ORDER_EVENTS.load(spark, data_dir))


def order_payment_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`order_payment_matches`."""
    return replay(live.order_payment_matches, spark, data_dir, ORDER_EVENTS).result(
        "paid", "timeout"
    )


OPEN_ORDER_BACKLOG_SQL = f"""
    SELECT {sql.ts()} AS as_of, count(*) AS open_orders, max(epoch_s - create_s) AS oldest_wait_s
    FROM (SELECT *, unnest(range({sql.floor_to("create_s", 60)}, create_s + 900, 60)) AS epoch_s FROM {sql.ORDERS})
    WHERE epoch_s >= create_s AND (pay_s IS NULL OR epoch_s < pay_s)
    GROUP BY epoch_s
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary."""
    return orders.open_order_backlog(ORDER_EVENTS.load(spark, data_dir))


PAY_LATENCY_PERCENTILES_SQL = f"""
    SELECT window_end, len(waits) AS orders, {sql.percentiles("waits", 50, 90, 99)}, waits[-1] AS max_s
    FROM (
        SELECT {sql.hour_end("create_s")} AS window_end, list_sort(list(pay_s - create_s)) AS waits
        FROM {sql.ORDERS} WHERE pay_s >= create_s GROUP BY ALL
    )
"""


def pay_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of the latency from order creation to payment."""
    return orders.pay_latency_percentiles(ORDER_EVENTS.load(spark, data_dir))


ORDER_TIMEOUT_SPIKES_SQL = f"""
    SELECT *, sum(timeouts) OVER day_before / sum(orders) OVER day_before AS baseline,
        coalesce(timeouts * sum(orders) OVER day_before > 2 * orders * sum(timeouts) OVER day_before, false) AS is_spike
    FROM (
        SELECT {sql.hour_end("create_s")} AS window_end, count(*) AS orders,
            count(*) FILTER (status = 'timeout') AS timeouts
        FROM {sql.ORDERS} WHERE create_s IS NOT NULL GROUP BY ALL
    )
    WINDOW day_before AS (ORDER BY window_end RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""


def order_timeout_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose order timeout rate is more than twice that of the preceding 24 hours."""
    return orders.order_timeout_spikes(ORDER_EVENTS.load(spark, data_dir))

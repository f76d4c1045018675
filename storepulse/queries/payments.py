"""Queries that reconcile payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import payments as jobs
from storepulse.plans import one_to_one, payments
from storepulse.queries import sql
from storepulse.sources.logs import CSV_LINES, ORDER_EVENTS, RECEIPTS
from storepulse.storage.scratch import new_scratch_path
from storepulse.streaming import payments as live
from storepulse.streaming.replay import replay

PAYMENTS = f"(SELECT tx_id, order_id, epoch_s AS pay_s FROM order_events WHERE tx_id != '' AND {sql.HAS_VALID_TIME}) payment"
VALID_RECEIPTS = f"(SELECT tx_id, pay_channel, epoch_s AS receipt_s FROM receipts WHERE {sql.HAS_VALID_TIME}) booking"
TX_ID_CONDITION = "payment.tx_id = booking.tx_id"
MATCH_CONDITION = f"{TX_ID_CONDITION} AND abs(receipt_s - pay_s) <= 5"


def _load_orders_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ORDER_EVENTS.load(spark, data_dir), RECEIPTS.load(spark, data_dir)


RECONCILE_TRANSACTIONS_SQL = f"""
    SELECT coalesce(payment.tx_id, booking.tx_id) AS tx_id, order_id, {sql.ts("pay_s")} AS pay_ts, pay_channel,
        {sql.ts("receipt_s")} AS receipt_ts,
        CASE WHEN receipt_s IS NULL THEN 'unmatched_pay' WHEN pay_s IS NULL THEN 'unmatched_receipt' ELSE 'matched' END
            AS status
    FROM {PAYMENTS} FULL JOIN {VALID_RECEIPTS} ON {MATCH_CONDITION}
"""


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to their receipts within five seconds, keeping unmatched rows from both sides."""
    return payments.reconcile_transactions(*_load_orders_and_receipts(spark, data_dir))


def reconcile_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`reconcile_transactions`."""
    return replay(
        live.reconcile_transactions, spark, data_dir, ORDER_EVENTS, RECEIPTS
    ).result(*payments.OUTCOMES)


MATCH_TRANSACTIONS_SQL = f"SELECT * EXCLUDE (status) FROM ({RECONCILE_TRANSACTIONS_SQL}) WHERE status = 'matched'"


def match_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to every receipt with the same transaction ID within five seconds."""
    return payments.match_transactions(*_load_orders_and_receipts(spark, data_dir))


def match_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`match_transactions`."""
    return replay(
        live.match_transactions, spark, data_dir, ORDER_EVENTS, RECEIPTS
    ).result("matches")


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transactions so that each receipt matches at most one payment."""
    return one_to_one.reconcile_one_to_one(*_load_orders_and_receipts(spark, data_dir))


UNMATCHED_PAYS_SQL = f"""
    SELECT tx_id, order_id, {sql.ts("pay_s")} AS pay_ts,
        (SELECT receipt_s - pay_s AS gap FROM {VALID_RECEIPTS} WHERE {TX_ID_CONDITION} ORDER BY abs(gap), gap LIMIT 1)
            AS nearest_gap_s
    FROM {PAYMENTS} ANTI JOIN {VALID_RECEIPTS} ON {MATCH_CONDITION}
"""


def unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments without a receipt within five seconds, with the time gap to their nearest receipt."""
    return payments.unmatched_pays(*_load_orders_and_receipts(spark, data_dir))


UNMATCHED_RECEIPTS_SQL = f"""
    SELECT tx_id, pay_channel, {sql.ts("receipt_s")} AS receipt_ts,
        CASE
            WHEN coalesce(tx_id, '') = '' THEN 'no_id'
            WHEN EXISTS (FROM {PAYMENTS} WHERE {TX_ID_CONDITION}) THEN 'out_of_time'
            ELSE 'no_payment'
        END AS reason
    FROM {VALID_RECEIPTS} ANTI JOIN {PAYMENTS} ON {MATCH_CONDITION}
"""


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts without a payment within five seconds, with the reason each is unmatched."""
    return payments.unmatched_receipts(*_load_orders_and_receipts(spark, data_dir))


RECEIPT_LAG_QUANTILES_SQL = f"""
    SELECT pay_channel, len(lags) AS receipts, {sql.percentiles("lags", 50, 90, 99)}
    FROM (
        SELECT pay_channel, list_sort(list(receipt_s - first_s)) AS lags
        FROM {VALID_RECEIPTS} JOIN (SELECT tx_id, min(pay_s) AS first_s FROM {PAYMENTS} GROUP BY tx_id) USING (tx_id)
        GROUP BY pay_channel
    )
"""


def receipt_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment-to-receipt lag percentiles for each payment channel."""
    return payments.receipt_lag_quantiles(*_load_orders_and_receipts(spark, data_dir))


def unknown_receipts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipt transaction IDs that were never paid, using a stored Bloom filter of the order log."""
    output_path = new_scratch_path(spark, "transaction-ids")
    jobs.summarise_transactions(spark, ORDER_EVENTS.path(data_dir), output_path)
    return jobs.screen_receipts(spark, RECEIPTS.path(data_dir), output_path)


ORDER_SETTLEMENT_SQL = f"""
    SELECT order_id, status, coalesce(paid_with, 0) AS transactions, coalesce(booked, 0) AS confirmed,
        CASE
            WHEN pay_s IS NULL THEN 'unpaid'
            WHEN confirmed = 0 THEN 'unconfirmed'
            WHEN status = 'paid' AND confirmed = 1 THEN 'settled'
            ELSE 'review'
        END AS settlement
    FROM {sql.ORDERS}
    LEFT JOIN (
        SELECT order_id, count(DISTINCT payment.tx_id) AS paid_with, count(DISTINCT booking.tx_id) AS booked
        FROM (SELECT *, epoch_s AS pay_s FROM {sql.VALID_ORDER_EVENTS} WHERE event_type = 'pay' AND tx_id != '') payment
        LEFT JOIN {VALID_RECEIPTS} ON {MATCH_CONDITION}
        GROUP BY order_id
    ) USING (order_id)
"""


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order was paid on time and whether a receipt confirms the payment."""
    output_path = new_scratch_path(spark, "settlement")
    return jobs.settle_orders(
        spark, ORDER_EVENTS.path(data_dir), RECEIPTS.path(data_dir), output_path
    )["settlement"]


DUPLICATE_PAYMENTS_SQL = f"""
    SELECT order_id, tx_id, {sql.ts(f"min(epoch_s) FILTER ({sql.HAS_VALID_TIME})")} AS first_pay_ts,
        count(*) OVER (PARTITION BY order_id) AS order_transactions,
        count(*) OVER (PARTITION BY tx_id) AS transaction_orders
    FROM order_events
    WHERE event_type = 'pay' AND order_id IS NOT NULL AND tx_id != ''
    GROUP BY order_id, tx_id
    QUALIFY order_transactions > 1 OR transaction_orders > 1
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid with multiple transactions and transactions linked to multiple orders."""
    return payments.duplicate_payments(ORDER_EVENTS.load(spark, data_dir))


CONTROL_TOTALS_SQL = f"""
    WITH entries AS MATERIALIZED (
        SELECT feed = 'order_events' AS is_payment, if(is_payment, f[3], f[1]) AS tx_id, epoch_s
        FROM {sql.VALIDATED_LINES}
        WHERE reason IS NULL AND (feed = 'receipts' OR feed = 'order_events' AND f[3] != '')
    )
    SELECT {sql.day()} AS day, count(*) FILTER (is_payment) AS payments, count(*) FILTER (NOT is_payment) AS receipts,
        count(*) FILTER (is_payment AND alone) AS unmatched_pays,
        count(*) FILTER (NOT is_payment AND alone) AS unmatched_receipts
    FROM (
        SELECT *, NOT EXISTS (
            FROM entries WHERE tx_id = this.tx_id AND is_payment != this.is_payment AND abs(epoch_s - this.epoch_s) <= 5
        ) AS alone
        FROM entries this
    )
    GROUP BY day
"""


def reconcile_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw order and receipt CSV lines and return the daily control totals."""
    totals_df = jobs.reconcile_csv_files(
        spark, CSV_LINES.path(data_dir), new_scratch_path(spark, "reconciliation")
    )
    return totals_df.drop("matched_pairs")

"""Streaming reconciliation of payments and receipts. Event time is tracked per log; the slower sets the watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_seconds

from storepulse.functions.columns import has_text, is_valid_event
from storepulse.plans import payments
from storepulse.sources.logs import ORDER_EVENTS, RECEIPTS, Source
from storepulse.streaming.job import DELAY_S, StreamJob
from storepulse.streaming.settling import (
    FinalizedRange,
    count_panes,
    process_micro_batches,
    on_finalized,
    mark_invalid_records,
)

ENTRY_COLUMNS = ["is_payment", "tx_id", "order_id", "pay_channel"]
PAYMENT, RECEIPT = SIDES = ("is_payment", "NOT is_payment")


def _read_ledger_entries(
    job: StreamJob, orders_source: Source | str, receipts_source: Source | str
) -> DataFrame:
    events = mark_invalid_records(
        job.read(ORDER_EVENTS, orders_source), is_valid_event(), "set_aside_orders"
    )
    payment_events = events.filter(
        has_text("tx_id") | col("epoch_s").isNull()
    ).withColumn("is_payment", lit(True))
    receipt_events = mark_invalid_records(
        job.read(RECEIPTS, receipts_source), is_valid_event(), "set_aside_receipts"
    )
    return payment_events.unionByName(
        receipt_events.withColumn("is_payment", lit(False)), allowMissingColumns=True
    )


def match_transactions(
    spark: SparkSession,
    orders_source: Source | str,
    receipts_source: Source | str,
    output: str,
    lower_s: int = -payments.TOLERANCE_S,
    upper_s: int = payments.TOLERANCE_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Join payments to receipts ``lower_s`` to ``upper_s`` later, appending each pair to ``matches`` once both arrive.

    Duplicate rows are joined once, and writing their pairs is spread across many tasks. A late row is listed in
    ``late`` and is still joined against the buffered rows.
    """
    job = StreamJob(spark, output, delay_s)

    def publish_matches(new_rows: DataFrame, finalized: FinalizedRange) -> DataFrame:
        buffered = finalized.earlier(new_rows.schema)
        pairs = (
            payments.matching_pairs(
                payment_side.filter(PAYMENT),
                receipt_side.filter(RECEIPT),
                lower_s,
                upper_s,
            )
            for payment_side, receipt_side in (
                (new_rows, new_rows.union(buffered)),
                (buffered, new_rows),
            )
        )
        job.append(
            "matches",
            payments.outcomes(DataFrame.union(*pairs)).drop("status"),
            finalized.batch_id,
        )
        return new_rows

    def preprocess(batch: DataFrame, _: int) -> DataFrame:
        return count_panes(batch, ENTRY_COLUMNS)

    entries = _read_ledger_entries(job, orders_source, receipts_source)
    lookback_s = max(-lower_s, upper_s)
    process_micro_batches(
        job,
        "matches",
        entries,
        preprocess,
        publish_matches,
        lookback_s,
        sides=SIDES,
        late="late",
    )
    return job


def reconcile_transactions(
    spark: SparkSession,
    orders_source: Source | str,
    receipts_source: Source | str,
    output: str,
    tolerance_s: int = payments.TOLERANCE_S,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append each row to ``matched``, ``unmatched_pay`` or ``unmatched_receipt`` once its match window has closed."""
    job = StreamJob(spark, output, delay_s)

    def publish(df: DataFrame, finalized: FinalizedRange) -> None:
        outcomes = payments.reconcile_transactions(
            df.filter(PAYMENT), df.filter(RECEIPT), tolerance_s
        )
        deadline_s = unix_seconds(coalesce("pay_ts", "receipt_ts")) + tolerance_s
        outputs = {status: col("status") == status for status in payments.OUTCOMES}
        job.route(
            outcomes.filter(finalized.decides(deadline_s)), finalized.batch_id, outputs
        )

    entries = _read_ledger_entries(job, orders_source, receipts_source)
    on_finalized(
        job, "reconciliation", entries, ENTRY_COLUMNS, 2 * tolerance_s, publish, SIDES
    )
    return job

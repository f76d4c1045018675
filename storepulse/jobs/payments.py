"""Payment reconciliation and settlement jobs for accounting. Each run overwrites the previous output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_if, unix_seconds

from storepulse.functions.columns import has_text
from storepulse.functions.time import utc_day
from storepulse.jobs.ingest import ControlTotalMismatchError
from storepulse.operators.bloom import build_bloom_filter, filter_definitely_absent
from storepulse.plans import payments
from storepulse.plans.orders import TIMEOUT_S
from storepulse.sources import csv_lines
from storepulse.sources.logs import CSV_LINES, ORDER_EVENTS, RECEIPTS, Source
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import Table, replace_tables

# Maps each reconciliation outcome to the control total column that holds its expected row count.
CONTROL_TOTAL_COLUMNS = {
    "matched": "matched_pairs",
    "unmatched_pay": "unmatched_pays",
    "unmatched_receipt": "unmatched_receipts",
}


def check_control_totals(totals: DataFrame, outcomes: DataFrame) -> None:
    """Raise if the daily row count for any outcome differs from its control total."""
    day = utc_day(unix_seconds(coalesce("pay_ts", "receipt_ts")))
    actual_counts = outcomes.groupBy(day.alias("day")).agg(
        *(
            count_if(col("status") == status).alias(status)
            for status in CONTROL_TOTAL_COLUMNS
        )
    )
    is_mismatch = array(*CONTROL_TOTAL_COLUMNS.keys()) != array(
        *CONTROL_TOTAL_COLUMNS.values()
    )
    mismatch = (
        totals.join(actual_counts, "day", "full").fillna(0).filter(is_mismatch).first()
    )
    if mismatch:
        raise ControlTotalMismatchError(
            f"the written outcomes disagree with the control totals: {mismatch}"
        )


@scratch_scope()
def reconcile_csv_files(
    spark: SparkSession,
    source: Source | str,
    output: str,
    tolerance_s: int = payments.TOLERANCE_S,
) -> DataFrame:
    """Reconcile raw order and receipt lines, then validate and return the daily control totals.

    Writes ``matched``, ``unmatched_pay``, ``unmatched_receipt``, ``control_totals`` and, for malformed lines,
    ``quarantine``.
    """
    feeds = (ORDER_EVENTS.name, RECEIPTS.name)
    parsed = save(
        csv_lines.parse_lines(
            CSV_LINES.read(spark, source).filter(col("feed").isin(*feeds))
        ),
        "lines",
    )
    order_events, receipts = (csv_lines.accepted(parsed.rows, feed) for feed in feeds)
    outcomes = save(
        payments.reconcile_transactions(order_events, receipts, tolerance_s), "outcomes"
    )
    written = replace_tables(
        output,
        **{
            status: outcomes.rows.filter(col("status") == status)
            for status in payments.OUTCOMES
        },
        control_totals=payments.control_totals(order_events, receipts, tolerance_s),
        quarantine=csv_lines.rejected(parsed.rows),
    )
    stored_outcomes = reduce(
        DataFrame.union, (written[status] for status in payments.OUTCOMES)
    )
    check_control_totals(written["control_totals"], stored_outcomes)
    return written["control_totals"]


def settle_orders(
    spark: SparkSession,
    orders_source: Source | str,
    receipts_source: Source | str,
    output: str,
    timeout_s: int = TIMEOUT_S,
    tolerance_s: int = payments.TOLERANCE_S,
) -> dict[str, DataFrame]:
    """Write each order's ``settlement`` and a ``work_list`` of orders that need manual review."""
    orders = payments.order_settlement(
        ORDER_EVENTS.read(spark, orders_source),
        RECEIPTS.read(spark, receipts_source),
        timeout_s,
        tolerance_s,
    )
    written = replace_tables(output, settlement=orders)
    needs_review = col("settlement").isin("unconfirmed", "review")
    return written | replace_tables(
        output, work_list=written["settlement"].filter(needs_review)
    )


def summarise_transactions(
    spark: SparkSession, source: Source | str, output: str
) -> DataFrame:
    """Write ``transaction_ids``: a Bloom filter of every transaction id in the order log."""
    transactions = ORDER_EVENTS.read(spark, source).filter(has_text("tx_id"))
    return replace_tables(
        output, transaction_ids=build_bloom_filter(transactions, "tx_id")
    )["transaction_ids"]


def screen_receipts(
    spark: SparkSession, source: Source | str, output: str
) -> DataFrame:
    """Count receipts for each transaction id that is definitely absent from the stored Bloom filter.

    The order log is not read. Known ids are never reported, and false positives hide fewer than 1 in 400 unknown ids.
    """
    counts = (
        RECEIPTS.read(spark, source)
        .filter(has_text("tx_id"))
        .groupBy("tx_id")
        .agg(count("*").alias("receipts"))
    )
    return filter_definitely_absent(
        counts, "tx_id", Table(spark, f"{output}/transaction_ids").read()
    )

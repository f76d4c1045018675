"""One-to-one reconciliation, in which each receipt matches at most one payment."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, when

from storepulse.functions.columns import has_text, all_not_null
from storepulse.operators.copies import COPIES, expand_duplicates, collapse_duplicates
from storepulse.operators.joins import lookup_join
from storepulse.operators.scans import with_clamped_state
from storepulse.operators.sequences import with_bounded_window, running
from storepulse.plans.payments import (
    TOLERANCE_S,
    build_ledger,
    outcomes,
    count_entries_per_second,
)
from storepulse.storage.scratch import save


def reconcile_one_to_one(
    order_events: DataFrame, receipts: DataFrame, tolerance_s: int = TOLERANCE_S
) -> DataFrame:
    """Reconcile payments with receipts so that each appears exactly once, which exposes double bookings.

    Within a transaction, payments are matched in time order to the earliest unmatched receipt within the tolerance.
    Nearly all transactions have at most one entry per side, and a single aggregation resolves those.
    """
    entries = build_ledger(order_events, receipts)
    value_cols = ("order_id", "pay_s", "pay_channel", "receipt_s")
    exceeds_tolerance = F.abs(F.min("pay_s") - F.min("receipt_s")) > tolerance_s
    has_conflict = (
        (count("pay_s") > 1)
        | (count("receipt_s") > 1)
        | (F.max(COPIES) > 1)
        | exceeds_tolerance.eqNullSafe(True)
    )
    keyed_entries = entries.filter(has_text("tx_id"))
    transactions = save(
        keyed_entries.groupBy("tx_id").agg(
            *(F.min(name).alias(name) for name in value_cols),
            has_conflict.alias("contested"),
        ),
        "transactions",
    )
    conflict_ids = save(
        transactions.rows.filter("contested").select("tx_id"), "contested"
    )
    conflict_entries = lookup_join(
        keyed_entries, conflict_ids.rows, ["tx_id"], "semi", conflict_ids.is_small
    )
    return (
        outcomes(transactions.rows.filter("NOT contested"))
        .union(outcomes(_match_by_receipt_number(conflict_entries, tolerance_s)))
        .union(outcomes(collapse_duplicates(entries.filter(~has_text("tx_id")))))
    )


def _allocate_receipts(per_second: DataFrame, tolerance_s: int) -> DataFrame:
    """Index each transaction's receipts from 0 and compute the range available to each second's payments.

    Returns, per transaction and second, ``earlier_payments``, ``earlier_receipts``, ``free`` (index of the first
    unmatched receipt within the tolerance) and ``beyond`` (index of the first receipt past the tolerance).
    """

    def compute_receipt_bounds(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy("epoch_s")
        lookback_count, lookahead_count = (
            F.sum("receipts").over(ordered_window.rangeBetween(*frame))
            for frame in ((-tolerance_s, 0), (0, tolerance_s))
        )
        prior_count = col("earlier_receipts")
        return {
            "expired": prior_count + col("receipts") - lookback_count,
            "beyond": prior_count + lookahead_count,
        }

    count_aggs = {
        f"earlier_{side}": (F.sum, col(side)) for side in ("payments", "receipts")
    }
    indexed = running(per_second, ["tx_id"], before=count_aggs).fillna(
        0, list(count_aggs)
    )
    bounds = with_bounded_window(
        indexed,
        ["tx_id"],
        compute_receipt_bounds,
        before_s=tolerance_s,
        after_s=tolerance_s,
    )
    # If every payment matched the next receipt, payment i would get receipt i. The offset from that (drift) increases
    # when receipts expire unmatched and decreases when payments go unmatched, so each second clamps it on both sides.
    drift_bounds = bounds.withColumns(
        {
            "floor": expr("expired - earlier_payments"),
            "ceiling": expr("beyond - earlier_payments - payments"),
        }
    )
    return with_clamped_state(
        drift_bounds, ["tx_id"], "floor", "ceiling", "drift"
    ).select(
        "tx_id",
        "epoch_s",
        *count_aggs,
        expr("greatest(earlier_payments + drift, expired) AS free"),
        "beyond",
    )


def _match_by_receipt_number(entries: DataFrame, tolerance_s: int) -> DataFrame:
    """Match payments to receipts by joining on receipt number. Supports any number of entries per transaction."""
    deduplicated = save(collapse_duplicates(entries), "entries").rows
    allocations = save(
        _allocate_receipts(count_entries_per_second(deduplicated), tolerance_s),
        "claims",
    ).rows
    per_second_window = Window.partitionBy(
        "tx_id", "epoch_s", all_not_null("pay_s")
    ).orderBy(asc_nulls_last("order_id"), asc_nulls_last("pay_channel"))
    indexed = deduplicated.join(allocations, ["tx_id", "epoch_s"]).withColumn(
        "place", F.sum(COPIES).over(per_second_window) - col(COPIES)
    )
    offset = col("place") + col("copy")
    # Give each unmatched payment its own negative number to avoid skew on the join key.
    receipt_number = when(
        col("free") + offset < col("beyond"), col("free") + offset
    ).otherwise(-1 - col("earlier_payments") - offset)
    payments = expand_duplicates(
        indexed.filter(all_not_null("pay_s")), index="copy"
    ).select("tx_id", "order_id", "pay_s", receipt_number.alias("receipt_number"))
    receipts = expand_duplicates(
        indexed.filter(all_not_null("receipt_s")), index="copy"
    ).select(
        "tx_id",
        "pay_channel",
        "receipt_s",
        (col("earlier_receipts") + offset).alias("receipt_number"),
    )
    return payments.join(receipts, ["tx_id", "receipt_number"], "full")

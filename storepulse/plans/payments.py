"""Reconcile the shop's payments against the receipts reported by payment providers.

A payment is any order event that has a transaction id. It matches a receipt with the same id whose event time is
within the tolerance.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    timestamp_seconds,
    when,
)

from storepulse.functions.columns import (
    count_where,
    has_text,
    all_not_null,
    is_valid_event,
)
from storepulse.functions.time import utc_day
from storepulse.operators.copies import (
    COPIES,
    copies,
    expand_duplicates,
    collapse_duplicates,
)
from storepulse.operators.joins import interval_join, lookup_join
from storepulse.operators.quantiles import percentiles
from storepulse.operators.sequences import with_bounded_window, running
from storepulse.plans.orders import TIMEOUT_S, filter_order_events, order_times, status
from storepulse.storage.scratch import save

TOLERANCE_S = 5
TIME_COLUMNS = ("pay_s", "receipt_s")
OUTCOMES = ("matched", "unmatched_pay", "unmatched_receipt")


def payments(order_events: DataFrame) -> DataFrame:
    """Return ``tx_id``, ``order_id``, ``pay_s`` and ``copies`` for each payment with a valid event time."""
    return order_events.filter(has_text("tx_id") & is_valid_event()).select(
        "tx_id",
        "order_id",
        col("epoch_s").alias("pay_s"),
        copies(order_events).alias(COPIES),
    )


def get_valid_receipts(receipts: DataFrame) -> DataFrame:
    """Return ``tx_id``, ``pay_channel``, ``receipt_s`` and ``copies`` for each receipt with a valid event time."""
    return receipts.filter(is_valid_event()).select(
        "tx_id",
        "pay_channel",
        col("epoch_s").alias("receipt_s"),
        copies(receipts).alias(COPIES),
    )


def _pairs(
    payments_df: DataFrame, receipts_df: DataFrame, lower_s: int, upper_s: int, how: str
) -> DataFrame:
    """Interval-join payments to receipts. Duplicates are collapsed first, and their ``copies`` are multiplied."""
    receipts_df = collapse_duplicates(receipts_df).withColumnRenamed(
        COPIES, "_receipts"
    )
    pairs = interval_join(
        collapse_duplicates(payments_df),
        receipts_df,
        ["tx_id"],
        TIME_COLUMNS,
        lower_s,
        upper_s,
        how,
    )
    return pairs.withColumn(COPIES, col(COPIES) * coalesce("_receipts", lit(1))).drop(
        "_receipts"
    )


def _find_unmatched(left: DataFrame, right: DataFrame, tolerance_s: int) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``. One side holds payments and the other receipts."""
    time_columns = TIME_COLUMNS if "pay_s" in left.columns else TIME_COLUMNS[::-1]
    right_keys = right.select("tx_id", time_columns[1]).distinct()
    return interval_join(
        collapse_duplicates(left),
        right_keys,
        ["tx_id"],
        time_columns,
        -tolerance_s,
        tolerance_s,
        "anti",
    )


def outcomes(pairs: DataFrame) -> DataFrame:
    """Format joined :func:`payments` and :func:`get_valid_receipts` rows for output and add the match ``status``."""
    match_status = (
        when(col("receipt_s").isNull(), "unmatched_pay")
        .when(col("pay_s").isNull(), "unmatched_receipt")
        .otherwise("matched")
    )
    return expand_duplicates(pairs).select(
        "tx_id",
        "order_id",
        timestamp_seconds("pay_s").alias("pay_ts"),
        "pay_channel",
        timestamp_seconds("receipt_s").alias("receipt_ts"),
        match_status.alias("status"),
    )


def matching_pairs(
    order_events: DataFrame, receipts: DataFrame, lower_s: int, upper_s: int
) -> DataFrame:
    """Return the distinct pairs of :func:`match_transactions`, each with its row count in ``copies``."""
    return _pairs(
        payments(order_events), get_valid_receipts(receipts), lower_s, upper_s, "inner"
    )


def match_transactions(
    order_events: DataFrame,
    receipts: DataFrame,
    lower_s: int = -TOLERANCE_S,
    upper_s: int = TOLERANCE_S,
) -> DataFrame:
    """Join each payment to every receipt with the same ``tx_id`` that is ``lower_s`` to ``upper_s`` seconds later."""
    return outcomes(matching_pairs(order_events, receipts, lower_s, upper_s)).drop(
        "status"
    )


def reconcile_transactions(
    order_events: DataFrame, receipts: DataFrame, tolerance_s: int = TOLERANCE_S
) -> DataFrame:
    """Return all matched pairs, unmatched payments and unmatched receipts, labelled by ``status``."""
    payments_df = payments(order_events)
    receipts_df = get_valid_receipts(receipts)
    joined = _pairs(payments_df, receipts_df, -tolerance_s, tolerance_s, "left")
    return outcomes(
        joined.unionByName(
            _find_unmatched(receipts_df, payments_df, tolerance_s),
            allowMissingColumns=True,
        )
    )


def build_ledger(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts into one table. Columns that belong only to the other source are null."""
    ledger = payments(order_events).unionByName(
        get_valid_receipts(receipts), allowMissingColumns=True
    )
    return ledger.withColumn("epoch_s", coalesce("pay_s", "receipt_s"))


def count_entries_per_second(ledger: DataFrame) -> DataFrame:
    """Count ``payments`` and ``receipts`` per transaction and second in the output of :func:`build_ledger`."""
    return ledger.groupBy("tx_id", "epoch_s").agg(
        count_where(all_not_null("pay_s"), col(COPIES)).alias("payments"),
        count_where(all_not_null("receipt_s"), col(COPIES)).alias("receipts"),
    )


def control_totals(
    order_events: DataFrame, receipts: DataFrame, tolerance_s: int = TOLERANCE_S
) -> DataFrame:
    """Count payments, receipts, unmatched rows of each, and matched pairs per day. Pairs use the payment's day.

    Pairs are counted without joining the two sides, so these totals independently check :func:`reconcile_transactions`.
    """

    def count_within_tolerance(window: WindowSpec) -> dict[str, Column]:
        tolerance_window = window.orderBy("epoch_s").rangeBetween(
            -tolerance_s, tolerance_s
        )
        return {
            f"near_{side}": F.sum(side).over(tolerance_window)
            for side in ("payments", "receipts")
        }

    counts_per_second = count_entries_per_second(build_ledger(order_events, receipts))
    return (
        with_bounded_window(
            counts_per_second,
            ["tx_id"],
            count_within_tolerance,
            before_s=tolerance_s,
            after_s=tolerance_s,
        )
        .groupBy(utc_day().alias("day"))
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("receipts").alias("receipts"),
            count_where(col("near_receipts") == 0, col("payments")).alias(
                "unmatched_pays"
            ),
            count_where(col("near_payments") == 0, col("receipts")).alias(
                "unmatched_receipts"
            ),
            F.sum(col("payments") * col("near_receipts")).alias("matched_pairs"),
        )
    )


def unmatched_pays(
    order_events: DataFrame, receipts: DataFrame, tolerance_s: int = TOLERANCE_S
) -> DataFrame:
    """Return unmatched payments. ``nearest_gap_s`` is the signed gap to the nearest receipt, or null if none exists."""
    receipts_df = get_valid_receipts(receipts)
    unmatched = save(
        _find_unmatched(payments(order_events), receipts_df, tolerance_s),
        "unmatched-pays",
    )
    candidate_receipts = lookup_join(
        receipts_df,
        unmatched.rows.select("tx_id").distinct(),
        ["tx_id"],
        "semi",
        unmatched.is_small,
    )
    timeline = (
        unmatched.rows.unionByName(candidate_receipts, allowMissingColumns=True)
        .groupBy("tx_id", coalesce("pay_s", "receipt_s").alias("epoch_s"))
        .agg(F.max("pay_s").alias("pay_s"), F.max("receipt_s").alias("receipt_s"))
    )
    receipt_s = col("receipt_s")
    adjacent_receipts = running(
        timeline,
        ["tx_id"],
        before={"earlier_s": (F.max, receipt_s)},
        after={"later_s": (F.min, receipt_s)},
    )
    prev_gap = col("earlier_s") - col("pay_s")
    next_gap = col("later_s") - col("pay_s")
    nearest_gap = when(next_gap < -prev_gap, next_gap).otherwise(
        coalesce(prev_gap, next_gap)
    )
    gaps = adjacent_receipts.filter(all_not_null("pay_s")).select(
        "tx_id", "pay_s", nearest_gap.alias("nearest_gap_s")
    )
    # There is at most one gap per unmatched payment, so the same is_small flag applies to the gaps.
    return expand_duplicates(
        lookup_join(
            unmatched.rows, gaps, ["tx_id", "pay_s"], is_small=unmatched.is_small
        )
    ).select(
        "tx_id", "order_id", timestamp_seconds("pay_s").alias("pay_ts"), "nearest_gap_s"
    )


def _get_first_payments(order_events: DataFrame) -> DataFrame:
    return payments(order_events).groupBy("tx_id").agg(F.min("pay_s").alias("pay_s"))


def unmatched_receipts(
    order_events: DataFrame, receipts: DataFrame, tolerance_s: int = TOLERANCE_S
) -> DataFrame:
    """Return unmatched receipts, each with a ``reason``: ``no_id``, ``out_of_time`` or ``no_payment``."""
    receipts_df = get_valid_receipts(receipts)
    unmatched = _find_unmatched(receipts_df, payments(order_events), tolerance_s)
    reason = (
        when(~has_text("tx_id"), "no_id")
        .when(all_not_null("pay_s"), "out_of_time")
        .otherwise("no_payment")
    )
    return expand_duplicates(
        lookup_join(
            unmatched,
            _get_first_payments(order_events),
            ["tx_id"],
            "left",
            like=receipts_df,
        )
    ).select(
        "tx_id",
        "pay_channel",
        timestamp_seconds("receipt_s").alias("receipt_ts"),
        reason.alias("reason"),
    )


def receipt_lag_quantiles(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute per-channel percentiles of the lag in seconds from a transaction's first payment to each receipt."""
    lags = lookup_join(
        get_valid_receipts(receipts), _get_first_payments(order_events), ["tx_id"]
    ).select("pay_channel", expr("receipt_s - pay_s AS lag_s"))
    return percentiles(
        lags,
        ["pay_channel"],
        "lag_s",
        "receipts",
        {"p50_s": 50, "p90_s": 90, "p99_s": 99},
    )


def order_settlement(
    order_events: DataFrame,
    receipts: DataFrame,
    timeout_s: int = TIMEOUT_S,
    tolerance_s: int = TOLERANCE_S,
) -> DataFrame:
    """Return each order's ``status``, its number of ``transactions``, how many are ``confirmed`` by a receipt, and its
    ``settlement``: ``unpaid``, ``unconfirmed``, ``settled`` (paid on time and confirmed exactly once) or ``review``.
    """
    payments_df = (
        payments(filter_order_events(order_events, "pay")).drop(COPIES).distinct()
    )
    receipts_df = get_valid_receipts(receipts).select("tx_id", "receipt_s").distinct()
    transaction_counts = (
        interval_join(
            payments_df,
            receipts_df,
            ["tx_id"],
            TIME_COLUMNS,
            -tolerance_s,
            tolerance_s,
            "left",
        )
        .groupBy("order_id", "tx_id")
        .agg(F.min("receipt_s").alias("receipt_s"))
        .groupBy("order_id")
        .agg(count("*").alias("transactions"), count("receipt_s").alias("confirmed"))
    )
    settlement = (
        when(col("pay_s").isNull(), "unpaid")
        .when(col("confirmed") == 0, "unconfirmed")
        .when((status(timeout_s) == "paid") & (col("confirmed") == 1), "settled")
        .otherwise("review")
    )
    return (
        order_times(order_events)
        .join(transaction_counts, "order_id", "left")
        .fillna(0, ["transactions", "confirmed"])
        .select(
            "order_id",
            status(timeout_s).alias("status"),
            "transactions",
            "confirmed",
            settlement.alias("settlement"),
        )
    )


def duplicate_payments(order_events: DataFrame) -> DataFrame:
    """Return order-transaction pairs where the order has several transactions or the transaction has several orders."""
    pairs = (
        order_events.filter(
            (col("event_type") == "pay") & all_not_null("order_id") & has_text("tx_id")
        )
        .groupBy("order_id", "tx_id")
        .agg(
            timestamp_seconds(F.min(when(is_valid_event(), col("epoch_s")))).alias(
                "first_pay_ts"
            )
        )
    )
    pairs = with_counts = save(pairs, "paid-pairs").rows
    count_columns = {"order_transactions": "order_id", "transaction_orders": "tx_id"}
    for name, key in count_columns.items():
        duplicate_keys = save(
            pairs.groupBy(key).agg(count("*").alias(name)).filter(col(name) > 1),
            "shared",
        )
        with_counts = lookup_join(
            with_counts, duplicate_keys.rows, [key], "left", duplicate_keys.is_small
        )
    return (
        with_counts.dropna(how="all", subset=list(count_columns))
        .fillna(1, list(count_columns))
        .select(*pairs.columns, *count_columns)
    )

"""Out-of-order arrival metrics, which determine the watermark delay that streaming jobs need."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    timestamp_seconds,
    when,
)

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import floor_div, is_valid_epoch_s, is_valid_epoch_ms
from storepulse.operators.joins import SaltedFacts
from storepulse.operators.quantiles import percentiles
from storepulse.operators.sequences import running
from storepulse.storage.scratch import save

ARRIVAL_BLOCK_MS = 10_000
LAG_LIMITS_MS = {"behind": 0, "over_5s": 5_000, "over_10s": 10_000, "over_60s": 60_000}


def with_high_watermark(
    records: DataFrame, time_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the high watermark as ``front``: the maximum ``time_col`` of all records that arrived strictly earlier.

    This equals a zero-delay watermark at the record's arrival, and is null for the first record. Records are bucketed
    by arrival time, and skewed buckets are salted. Each partition is unioned with the few marker rows that can advance
    its watermark: the maximum time of all earlier buckets, and the first arrival of each distinct time. The input is
    scanned twice.
    """
    bucket = call_function("div", col("arrival_ms"), lit(ARRIVAL_BLOCK_MS))
    bucketed = records.withColumn("_period", bucket)
    first_arrival = F.min("arrival_ms").alias("arrival_ms")
    times = save(
        bucketed.groupBy(*keys, "_period", time_col).agg(
            first_arrival, count("*").alias("_size")
        ),
        "times",
    ).rows
    bucket_max = times.groupBy(*keys, "_period").agg(F.max(time_col).alias(time_col))
    prior_max = running(
        bucket_max, keys, before={"front": (F.max, col(time_col))}, position="_period"
    ).drop(time_col)
    first_arrivals = times.groupBy(*keys, col(time_col).alias("front")).agg(
        first_arrival
    )
    markers = first_arrivals.withColumn("_period", bucket).unionByName(
        prior_max, allowMissingColumns=True
    )

    salted_facts = SaltedFacts(bucketed, [*keys, "_period"], like=times, weight="_size")
    merged = salted_facts.salted.withColumn("_is_mark", lit(False)).unionByName(
        salted_facts.spread(markers).withColumn("_is_mark", lit(True)),
        allowMissingColumns=True,
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_period", "_salt")
        .orderBy(asc_nulls_first("arrival_ms"), "_is_mark")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    watermarked = merged.withColumn("front", F.max("front").over(cumulative_window))
    return watermarked.filter("NOT _is_mark").select(*records.columns, "front")


def _compute_lags(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each record's ``log`` index and ``lag_ms`` behind that log's high watermark (null if it has no time)."""

    def select_event_times(log_index: int, log: DataFrame) -> DataFrame:
        if "epoch_ms" in log.columns:
            event_ms = when(is_valid_epoch_ms(), col("epoch_ms"))
        else:
            event_ms = when(is_valid_epoch_s(), col("epoch_s") * 1000)
        return log.select(
            lit(log_index).alias("log"), "arrival_ms", event_ms.alias("event_ms")
        )

    records = reduce(
        DataFrame.unionByName,
        (select_event_times(*indexed) for indexed in enumerate(logs.values())),
    )
    lag = greatest("front", "event_ms") - col("event_ms")
    return with_high_watermark(records, "event_ms", ["log"]).select(
        "log", lag.alias("lag_ms")
    )


def _join_log_names(logs: Mapping[str, DataFrame], metrics: DataFrame) -> DataFrame:
    names = metrics.sparkSession.range(1).select(
        posexplode(lit(list(logs))).alias("log", "log_name")
    )
    return names.join(metrics, "log", "left").drop("log")


def disorder_audit(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return, per log, the maximum lag behind the high watermark and the record count above each lag threshold."""
    lag = col("lag_ms")
    metrics = (
        _compute_lags(logs)
        .groupBy("log")
        .agg(
            count("*").alias("records"),
            count_if(lag.isNull()).alias("untimed"),
            *(
                count_if(lag > limit).alias(name)
                for name, limit in LAG_LIMITS_MS.items()
            ),
            F.max(lag).alias("max_lag_ms"),
        )
    )
    return _join_log_names(logs, metrics).fillna(
        0, ["records", "untimed", *LAG_LIMITS_MS]
    )


def delays_needed(
    logs: Mapping[str, DataFrame], percents: Sequence[int] = (95, 98, 99, 100)
) -> DataFrame:
    """Return, per log, the minimum watermark delay in seconds that covers each percentage of its records."""
    lags = (
        _compute_lags(logs)
        .dropna()
        .select("log", floor_div(col("lag_ms") + 999, 1000).alias("lag_s"))
    )
    metrics = percentiles(
        lags,
        ["log"],
        "lag_s",
        "records",
        {f"p{percent}_s": percent for percent in percents},
    )
    return _join_log_names(logs, metrics).fillna(0, ["records"])


def late_logins(logins: DataFrame, delay_s: int = 5) -> DataFrame:
    """Return the login records that arrive more than ``delay_s`` behind the high watermark."""
    return (
        with_high_watermark(logins.filter(is_valid_event()), "epoch_s")
        .select(
            "user_id",
            "ip",
            "event_type",
            timestamp_seconds("epoch_s").alias("ts"),
            "arrival_ms",
            (col("front") - col("epoch_s")).alias("behind_s"),
        )
        .filter(col("behind_s") > delay_s)
    )

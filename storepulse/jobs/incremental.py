"""Incremental table updates, applied one load at a time. A load is the set of records that arrived on one UTC day.

Each load is committed atomically with the label that marks it as applied. An interrupted run therefore leaves the
previous state readable, a restart resumes from the first unfinished load, and already applied loads are skipped. The
latest load may be incomplete: if it has more records by the next run, it is reapplied, replacing the earlier write.
The source log must therefore retain that day in full. Earlier days may be expired.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    to_json,
    when,
    xxhash64,
)

from storepulse.functions.time import DAY, arrival_day, to_epoch_seconds, utc_day
from storepulse.plans import items, orders
from storepulse.sources.logs import ORDER_EVENTS, USER_BEHAVIOR, Source
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import PartitionedTable

ORDER_CHANGES_SCHEMA = "order_id bigint, create_s bigint, pay_s bigint, first_status string, first_load date, last_load date, load date"
ITEM_DAILY_VIEWS_SCHEMA = (
    "day date, item_id bigint, views bigint, late_views bigint, last_load date"
)


@scratch_scope()
def _apply_pending_loads(
    table: PartitionedTable,
    log: DataFrame,
    through: date | None,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, bool], tuple[DataFrame, list[str]]],
) -> None:
    """Apply new or partially applied loads from ``log``, up to and including the date ``through``.

    The records are read once, and ``summarise`` aggregates them per ``load``. ``merge`` receives one load's summary
    and whether it replaces the latest write. It returns the new partition contents and the partitions to clear.
    """
    last_label = table.last_label() or ""
    last_load = last_label.partition(" ")[0]
    if last_load:
        log = log.filter(
            col("arrival_ms") >= to_epoch_seconds(date.fromisoformat(last_load)) * 1000
        )
    if through:
        log = log.filter(col("arrival_ms") < (to_epoch_seconds(through) + DAY) * 1000)
    pending = save(
        summarise(log.withColumn("load", arrival_day())), "loads", partition_by=["load"]
    ).rows
    checksums = pending.groupBy(col("load").cast("string")).agg(
        bit_xor(xxhash64(to_json(struct("*"))))
    )
    for load, checksum in sorted(checksums.collect()):
        if (label := f"{load} {checksum}") != last_label:
            rows, partitions_to_clear = merge(
                pending.filter(col("load") == load), load == last_load
            )
            table.replace_partitions(
                rows, label, partitions_to_clear, undo_last=load == last_load
            )


def _get_order_changes_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{output}/order_state", ORDER_CHANGES_SCHEMA, "load"
    )


def _merge_order_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in ("create_s", "pay_s", "first_load")),
        min_by("first_status", "first_load").alias("first_status"),
        F.max("last_load").alias("last_load"),
    )


def read_order_state(
    spark: SparkSession, output: str, timeout_s: int = orders.TIMEOUT_S
) -> DataFrame:
    """Read the current state of each order from the table maintained by :func:`upsert_order_state`."""
    return _merge_order_changes(_get_order_changes_table(spark, output).read()).select(
        "order_id",
        *(
            timestamp_seconds(f"{event_type}_s").alias(f"{event_type}_ts")
            for event_type in ("create", "pay")
        ),
        orders.status(timeout_s).alias("status"),
        "first_status",
        "first_load",
        "last_load",
    )


def upsert_order_state(
    spark: SparkSession,
    source: Source | str,
    output: str,
    through: date | None = None,
    timeout_s: int = orders.TIMEOUT_S,
    compact_after: int = 30,
) -> DataFrame:
    """Upsert pending loads into ``order_state``, letting late-arriving records correct earlier statuses.

    The table is merge-on-read: each load writes one row per affected order without reading existing data. Once
    ``compact_after`` loads have accumulated, the next load compacts them.
    """
    table = _get_order_changes_table(spark, output)

    def merge(load: DataFrame, is_rerun: bool) -> tuple[DataFrame, list[str]]:
        day = col("load")
        changes = load.withColumns(
            {
                "first_status": orders.status(timeout_s),
                "first_load": day,
                "last_load": day,
            }
        )
        uncompacted_parts = [
            part
            for part, label in table.labels(is_rerun).items()
            if label.startswith(part)
        ]
        if len(uncompacted_parts) < compact_after:
            return changes, []
        merged = _merge_order_changes(
            changes.unionByName(table.read(uncompacted_parts, is_rerun))
        )
        return merged.withColumn("load", lit(load.first().load)), uncompacted_parts

    _apply_pending_loads(
        table,
        ORDER_EVENTS.read(spark, source),
        through,
        lambda log: orders.order_times(log, "load"),
        merge,
    )
    return read_order_state(spark, output, timeout_s)


def merge_item_daily_views(
    spark: SparkSession, source: Source | str, output: str, through: date | None = None
) -> DataFrame:
    """Merge pending loads into ``item_daily_views``, restating earlier days when views arrive late.

    Each load rewrites only the affected day partitions.
    """
    table = PartitionedTable(
        spark, f"{output}/item_daily_views", ITEM_DAILY_VIEWS_SCHEMA, "day"
    )

    def summarise(records: DataFrame) -> DataFrame:
        views = items.views(records, "item_id")
        return views.groupBy("load", utc_day().alias("day"), "item_id").agg(
            count("*").alias("views")
        )

    def merge(load: DataFrame, is_rerun: bool) -> tuple[DataFrame, list[str]]:
        late_views = when(col("load") > col("day"), col("views")).otherwise(0)
        incoming = load.withColumn("late_views", late_views).withColumnRenamed(
            "load", "last_load"
        )
        existing = table.read(load.agg(collect_set("day")).first()[0], is_rerun)
        totals = (F.sum(name).alias(name) for name in ("views", "late_views"))
        by_item = incoming.unionByName(existing).groupBy("day", "item_id")
        return by_item.agg(*totals, F.max("last_load").alias("last_load")), []

    _apply_pending_loads(
        table, USER_BEHAVIOR.read(spark, source), through, summarise, merge
    )
    return table.read()

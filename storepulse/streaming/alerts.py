"""A combined alert feed for the click, login and order detectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from storepulse.plans.ads import MAX_CLICKS, warnings
from storepulse.plans.logins import WITHIN_S
from storepulse.plans.orders import TIMEOUT_S, status
from storepulse.sources.logs import Source
from storepulse.storage.tables import WITHDRAWN
from storepulse.streaming.ads import number_clicks
from storepulse.streaming.job import DELAY_S, StreamJob
from storepulse.streaming.logins import watch_fail_pairs
from storepulse.streaming.orders import (
    CREATE_TIMEOUT_S,
    build_status_rule,
    watch_orders,
)
from storepulse.streaming.settling import FinalizedRange

ORDER_KINDS = ("order_timeout", "pay_without_create")
KINDS = ("click_limit", "login_failures", *ORDER_KINDS)


def alert_feed(
    spark: SparkSession,
    clicks_source: Source | str,
    logins_source: Source | str,
    orders_source: Source | str,
    output: str,
    max_clicks: int = MAX_CLICKS,
    fails_within_s: int = WITHIN_S,
    timeout_s: int = TIMEOUT_S,
    create_wait_s: int = CREATE_TIMEOUT_S,
    console: bool = False,
    delay_s: int | None = DELAY_S,
) -> StreamJob:
    """Append every alert, as ``kind``, ``subject_id`` and ``alert_ts``, to ``feed`` and to the output for its kind.

    If ``console`` is set, alerts are also printed, labelled by kind. Each detector runs as a separate query, so an idle
    source does not block the others. Order alerts invalidated by a later record are listed in ``withdrawn``.
    """
    job = StreamJob(spark, output, delay_s)
    job.allow_withdrawals("feed", *ORDER_KINDS, keys="kind string, subject_id bigint")
    feed = job.table("feed")
    feed.declare("kind string, subject_id bigint, alert_ts timestamp")

    def write_alerts(alerts: DataFrame, batch_id: str, *kinds: str) -> None:
        job.append("feed", alerts.toDF(*feed.schema().names).distinct(), batch_id)
        for kind in kinds:
            job.append(
                kind, feed.read_batch(batch_id).filter(col("kind") == kind), batch_id
            )

    def on_clicks(ranked_clicks: DataFrame, finalized: FinalizedRange) -> None:
        alerts = warnings(ranked_clicks, max_clicks).select(
            lit("click_limit"), "user_id", "flagged_at"
        )
        write_alerts(alerts, f"clicks-{finalized.batch_id}", "click_limit")

    def on_logins(failure_pairs: DataFrame, batch_id: int) -> None:
        alerts = failure_pairs.select(lit("login_failures"), "user_id", "last_fail_ts")
        write_alerts(alerts, f"logins-{batch_id}", "login_failures")

    def on_orders(
        resolved_orders: DataFrame, retracted_orders: DataFrame, batch_id: int
    ) -> None:
        retraction_keys = retracted_orders.select(
            explode(lit(list(ORDER_KINDS))), "order_id"
        )
        job.withdraw(retraction_keys.toDF("kind", "subject_id"), batch_id)
        alerts = resolved_orders.filter("verdict.kind != 'paid'").select(
            "verdict.kind", "order_id", "verdict.time"
        )
        write_alerts(alerts, f"orders-{batch_id}", *ORDER_KINDS)

    kind = (
        when(status(timeout_s) == "timeout", "order_timeout")
        .otherwise(status(timeout_s))
        .alias("kind")
    )
    alert_time = timestamp_seconds(
        coalesce(col("create_s") + timeout_s, "pay_s")
    ).alias("time")
    number_clicks(job, clicks_source, max_clicks + 1, on_clicks)
    watch_fail_pairs(job, logins_source, fails_within_s, on_logins)
    watch_orders(
        job,
        orders_source,
        build_status_rule(struct(kind, alert_time), timeout_s, create_wait_s),
        on_orders,
    )
    return job.print(*KINDS, WITHDRAWN) if console else job

"""Restart recovery tests: each streaming job runs with default settings, restarts twice and replays a batch."""

from pathlib import Path

import pytest

from storepulse.queries import (
    ads,
    ingest,
    items,
    logins,
    marketing,
    operations,
    orders,
    pages,
    payments,
    shopping,
    sql,
    traffic,
)
from storepulse.sources.logs import (
    ACCESS_LOG,
    AD_CLICKS,
    APP_EVENTS,
    CSV_LINES,
    LOGINS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)
from storepulse.streaming import ads as live_ads
from storepulse.streaming import alerts as live_alerts
from storepulse.streaming import ingest as live_ingest
from storepulse.streaming import items as live_items
from storepulse.streaming import logins as live_logins
from storepulse.streaming import orders as live_orders
from storepulse.streaming import pages as live_pages
from storepulse.streaming import payments as live_payments
from storepulse.streaming import shopping as live_shopping
from storepulse.streaming import traffic as live_traffic
from storepulse.streaming.job import StreamJob
from tests.odd_logs import EdgeCaseLogBuilder
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    append_log_file,
    run_concurrently,
)

PAGE_COUNTS_SQL = f"""
    SELECT {sql.ts("end_s")} AS window_end, url, count(*) AS views
    FROM {sql.explode_windows(sql.REQUESTS, 600, 600)} GROUP BY ALL
"""


def through_a_topic(spark, source: str, output: str) -> StreamJob:
    live_ingest.publish_lines(
        spark, source, f"{output}-publisher", f"{output}-topics"
    ).catch_up()
    # Some malformed lines parse as timestamps centuries ahead, which would make every subsequent record late.
    return live_items.hot_items_from_topic(
        spark, f"{output}-topics", output, delay_s=None
    )


# Job builder -> (input logs, outputs that make up the result, reference SQL).
JOBS = {
    live_items.hot_items: ([USER_BEHAVIOR], ["rankings"], items.HOT_ITEMS_SQL),
    live_items.hot_items_sql: ([USER_BEHAVIOR], ["changelog"], items.HOT_ITEMS_SQL),
    live_items.provisional_hot_items: (
        [USER_BEHAVIOR],
        ["changelog"],
        items.HOT_ITEMS_SQL,
    ),
    live_items.item_view_counts: (
        [USER_BEHAVIOR],
        ["counts"],
        items.ITEM_VIEW_COUNTS_SQL,
    ),
    live_pages.hot_pages: ([ACCESS_LOG], ["rankings"], pages.HOT_PAGES_SQL),
    live_traffic.page_views: ([USER_BEHAVIOR], ["views"], traffic.PAGE_VIEWS_SQL),
    live_traffic.unique_visitors: (
        [USER_BEHAVIOR],
        ["visitors"],
        traffic.UNIQUE_VISITORS_SQL,
    ),
    live_traffic.channel_counts: (
        [APP_EVENTS],
        ["counts"],
        marketing.CHANNEL_COUNTS_SQL,
    ),
    live_ads.ad_blacklist: ([AD_CLICKS], ["blacklist"], ads.AD_BLACKLIST_SQL),
    live_ads.ad_clicks_by_province: (
        [AD_CLICKS],
        ["counts"],
        ads.AD_CLICKS_BY_PROVINCE_SQL,
    ),
    live_logins.login_fail_bursts: ([LOGINS], ["alerts"], logins.BURST_ALERTS_SQL),
    live_logins.login_fail_pairs: ([LOGINS], ["alerts"], logins.PAIR_ALERTS_SQL),
    live_logins.password_spray: ([LOGINS], ["alerts"], logins.PASSWORD_SPRAY_SQL),
    live_orders.order_status: (
        [ORDER_EVENTS],
        ["paid", "warnings"],
        orders.ORDER_STATUS_SQL,
    ),
    live_orders.order_deadline_verdicts: (
        [ORDER_EVENTS],
        ["verdicts"],
        orders.ORDER_DEADLINE_VERDICTS_SQL,
    ),
    live_orders.order_payment_matches: (
        [ORDER_EVENTS],
        ["paid", "timeout"],
        orders.ORDER_PAYMENT_MATCHES_SQL,
    ),
    live_payments.match_transactions: (
        [ORDER_EVENTS, RECEIPTS],
        ["matches"],
        payments.MATCH_TRANSACTIONS_SQL,
    ),
    live_payments.reconcile_transactions: (
        [ORDER_EVENTS, RECEIPTS],
        ["matched", "unmatched_pay", "unmatched_receipt"],
        payments.RECONCILE_TRANSACTIONS_SQL,
    ),
    live_shopping.cart_abandonment: (
        [USER_BEHAVIOR],
        ["bought", "abandoned"],
        shopping.CART_OUTCOMES_SQL,
    ),
    live_shopping.user_sessions: (
        [USER_BEHAVIOR],
        ["sessions"],
        shopping.USER_SESSIONS_SQL,
    ),
    live_ingest.archive_behavior: (
        [USER_BEHAVIOR],
        ["archive"],
        ingest.DISTINCT_BEHAVIOR_SQL,
    ),
    live_ingest.ingest_csv: ([CSV_LINES], ["quarantine"], ingest.REJECTED_LINES_SQL),
    live_alerts.alert_feed: (
        [AD_CLICKS, LOGINS, ORDER_EVENTS],
        ["feed"],
        operations.ALERT_FEED_SQL,
    ),
    live_items.leaderboard_text: (
        [USER_BEHAVIOR],
        ["reports"],
        items.LEADERBOARD_TEXT_SQL,
    ),
    live_pages.page_leaderboard_text: (
        [ACCESS_LOG],
        ["reports"],
        pages.PAGE_LEADERBOARD_TEXT_SQL,
    ),
    live_pages.hot_pages_revisions: (
        [ACCESS_LOG],
        ["rankings"],
        pages.RANKING_REVISIONS_SQL,
    ),
    live_pages.page_counts: ([ACCESS_LOG], [], PAGE_COUNTS_SQL),
    live_ads.cap_ad_clicks: ([AD_CLICKS], ["clicks"], ads.BILLABLE_CLICKS_SQL),
    live_logins.login_alert_text: ([LOGINS], ["lines"], logins.LOGIN_WARNINGS_SQL),
    # The sketch is exact at this low cardinality.
    live_traffic.unique_visitors_approx: (
        [USER_BEHAVIOR],
        ["visitors"],
        traffic.UNIQUE_VISITORS_SQL,
    ),
    through_a_topic: ([CSV_LINES], ["rankings"], items.HOT_ITEMS_FROM_LINES_SQL),
}
# These jobs tolerate arbitrarily late data, so their input includes very late records.
DISORDER_TOLERANT_JOBS = (
    live_orders.order_status,
    live_orders.order_deadline_verdicts,
    live_ingest.archive_behavior,
    live_pages.hot_pages_revisions,
)

# Split the input in the middle of the traffic peaks in the edge-case logs.
DELIVERY_ENDS_MS = [(MIDNIGHT + seconds) * 1000 for seconds in (9, 912)]


def remove_last_commits(output: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between the sink write and the commit."""
    for commits_dir in output.glob("state/checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def run_with_restarts(spark, data_dir: Path, build) -> int:
    logs, output_names, expected_sql = JOBS[build]
    records = EdgeCaseLogBuilder(
        seed=2, orderly=build not in DISORDER_TOLERANT_JOBS
    ).build()
    output = data_dir / "output"
    for start, end in zip([0, *DELIVERY_ENDS_MS], [*DELIVERY_ENDS_MS, float("inf")]):
        sources = [
            append_log_file(
                data_dir, log, [row for row in records[log] if start <= row[-1] < end]
            )
            for log in logs
        ]
        job = build(spark, *sources, str(output))
        job.catch_up() if end in DELIVERY_ENDS_MS else job.finish()
        if end == DELIVERY_ENDS_MS[1]:
            remove_last_commits(output)

    result_df = (
        job.result(*output_names)
        if output_names
        else live_pages.page_counts_table(spark, str(output)).read().drop("period")
    )
    if output_names == ["changelog"]:
        result_df = live_items.get_current_leaderboards(result_df)
    if output_names == ["archive"]:
        result_df = result_df.drop("day")
    return assert_matches_sql(result_df, expected_sql, data_dir)


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    return run_concurrently(
        request,
        "build",
        lambda build: run_with_restarts(spark, root / build.__name__, build),
    )


@pytest.mark.parametrize("build", JOBS, ids=lambda build: build.__name__)
def test_restarts_and_replayed_batches_do_not_change_result(restarted, build):
    assert restarted[build].result() > 0

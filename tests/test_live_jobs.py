"""Streaming job tests under production conditions: short watermark delays, many micro-batches, restarts and failures."""

import os
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from storepulse.functions.time import DAY, HOUR
from storepulse.plans.pages import hot_pages_allowed_lateness
from storepulse.queries import logins, operations, traffic
from storepulse.sources import csv_lines
from storepulse.sources.access_log import parse_valid_requests
from storepulse.sources.logs import (
    ACCESS_LOG,
    AD_CLICKS,
    CSV_LINES,
    LOGINS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
    Source,
)
from storepulse.sources.topics import Topic
from storepulse.storage import journal
from storepulse.storage.tables import AppendTable
from storepulse.streaming import ads as live_ads
from storepulse.streaming import alerts as live_alerts
from storepulse.streaming import ingest as live_ingest
from storepulse.streaming import items as live_items
from storepulse.streaming import job as jobs
from storepulse.streaming import logins as live_logins
from storepulse.streaming import orders as live_orders
from storepulse.streaming import pages as live_pages
from storepulse.streaming import payments as live_payments
from storepulse.streaming import traffic as live_traffic
from storepulse.streaming.settings import NO_DATA_BATCHES_KEY
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    assert_rows,
    append_log_file,
    make_request_line,
    collect_rows,
)


def read_state_column(job: jobs.StreamJob, query_name: str, column_ddl: str):
    """Read one column, given as ``"name type"``, from the state rows visible to the job's next batch."""
    state_journal = journal.Journal(job.state / "recent" / query_name)
    return state_journal.read(
        10**9, f"{column_ddl}, epoch_s bigint", -jobs.UNBOUNDED_DURATION_S
    ).drop("epoch_s")


def with_event_times(rows: list[tuple]) -> list[tuple]:
    """Convert each row's last value from seconds after midnight to epoch seconds, preserving nulls."""
    return [
        (*values, None if offset_s is None else MIDNIGHT + offset_s)
        for *values, offset_s in rows
    ]


@pytest.fixture
def live(spark, tmp_path):
    """Return a function that appends rows to a job's only source, rebuilds the job and processes available data."""

    def append_and_run(build_job, log, rows, **job_kwargs):
        source = append_log_file(tmp_path, log, with_event_times(rows))
        return build_job(
            spark, source, str(tmp_path / "output"), **job_kwargs
        ).catch_up()

    return append_and_run


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that simulates a crash by making the next write to the named table fail."""
    original_append = AppendTable.append
    tables_to_fail = set()

    def append_or_fail(table, *args, **kwargs):
        if table.folder.name in tables_to_fail:
            tables_to_fail.clear()
            raise OSError("the job was killed")
        return original_append(table, *args, **kwargs)

    monkeypatch.setattr(AppendTable, "append", append_or_fail)
    return tables_to_fail.add


def test_ranking_is_emitted_on_window_close_and_late_view_counts_in_open_windows(live):
    def make_view(item_id, offset_s):
        return (1, item_id, 1, "pv", offset_s)

    def run(*views):
        return live(live_items.hot_items, USER_BEHAVIOR, list(views), size_s=600)

    assert_rows(
        run(
            make_view(7, 0), make_view(8, 309), make_view(None, 5), make_view(7, None)
        ).result("rankings"),
        [],
    )
    assert_rows(
        run(make_view(7, 299), make_view(8, 310)).result("rankings"),
        [(300, 7, 2, 1)],
        MIDNIGHT,
    )
    job = run(make_view(9, 10)).finish()
    rankings = [
        (300, 7, 2, 1),
        (600, 7, 2, 1),
        (600, 8, 2, 2),
        (600, 9, 1, 3),
        (900, 8, 2, 1),
    ]
    assert_rows(job.result("rankings"), rankings, MIDNIGHT)
    assert_rows(job.result("late"), [(9, MIDNIGHT, 1)])
    assert_rows(
        job.result("set_aside").select("item_id", "epoch_s"),
        [(None, MIDNIGHT + 5), (7, None)],
    )


def test_streaming_page_rankings_match_batch_for_late_request(spark, tmp_path):
    for arrival_ms, request in enumerate([(300, "/a"), (109, "/late")]):
        source = append_log_file(
            tmp_path,
            ACCESS_LOG,
            [(arrival_ms, make_request_line(*request), arrival_ms)],
        )
        job = live_pages.hot_pages(spark, source, str(tmp_path / "output")).catch_up()
    expected = collect_rows(
        hot_pages_allowed_lateness(parse_valid_requests(ACCESS_LOG.read(spark, source)))
    )
    assert sum(url == "/late" for _, url, *_ in expected) == 105
    assert_rows(job.finish().result("rankings"), expected)


def test_ranking_is_published_then_revised_within_allowed_lateness(spark, tmp_path):
    def run(*requests):
        lines = [
            (arrival_ms, make_request_line(offset_s, url), arrival_ms)
            for arrival_ms, offset_s, url in requests
        ]
        source = append_log_file(tmp_path, ACCESS_LOG, lines)
        return live_pages.hot_pages_revisions(
            spark, source, str(tmp_path / "output"), 100, 100, places=1
        ).catch_up()

    assert_rows(
        run((1, 10, "/b"), (2, 160, "/x")).result("rankings"),
        [(100, 0, 1, "/b", 1)],
        MIDNIGHT,
    )
    job = run(
        (3, 20, "/c"),
        (4, 20, "/a"),
        (5, 30, "/c"),
        (5, 40, "/c"),
        (6, 220, "/x"),
        (7, 50, "/c"),
    )
    assert_rows(
        job.result("rankings"),
        [(100, 0, 1, "/b", 1), (100, 1, 1, "/a", 1), (100, 2, 1, "/c", 3)],
        MIDNIGHT,
    )
    assert_rows(job.result("late").select("url", "arrival_ms"), [("/c", 7)])


def test_view_for_closed_hourly_window_is_reported_as_late(live):
    for offset_s in (HOUR + 10, HOUR - 1):
        job = live(
            live_traffic.page_views,
            USER_BEHAVIOR,
            [(1, 7, 1, "pv", HOUR), (2, 7, 1, "pv", offset_s)],
        )
    assert_rows(job.finish().result("views"), [(2 * HOUR, 3)], MIDNIGHT)
    assert_rows(
        job.result("late").select("user_id", "epoch_s", "copies"),
        [(2, MIDNIGHT + HOUR - 1, 1)],
    )


def test_provisional_top_item_is_retracted_when_outranked(live):
    for views in ([(1, 7, 1, "pv", 0)], [(1, 8, 1, "pv", 1)] * 2):
        job = live(
            live_items.provisional_hot_items, USER_BEHAVIOR, views, size_s=300, places=1
        )
    changelog = [
        (300, 7, 1, 1, True, 0),
        (300, 7, 1, 1, False, 1),
        (300, 8, 2, 1, True, 1),
    ]
    assert_rows(job.result("changelog"), changelog, MIDNIGHT)


def test_published_view_reflects_latest_counts(spark, live):
    live(
        live_items.item_view_counts,
        USER_BEHAVIOR,
        [(1, 7, 1, "pv", 0), (1, 7, 1, "pv", 310)],
        view="counts",
    )
    assert_rows(spark.sql("SELECT * FROM counts"), [(300, 7, 1)], MIDNIGHT)
    live(
        live_items.item_view_counts,
        USER_BEHAVIOR,
        [(1, 8, 1, "pv", 610)],
        view="another_name",
    )
    assert_rows(spark.sql("SELECT * FROM counts"), [(300, 7, 1), (600, 7, 2)], MIDNIGHT)


def test_unpaid_order_times_out_and_late_payment_emits_no_second_status(live):
    def run(*events):
        return live(live_orders.order_status, ORDER_EVENTS, list(events))

    create_events = [(1, "create", "", 0), (2, "create", "", 0), (4, "create", "", 909)]
    job = run(*create_events, (2, "pay", "b", 30), (3, "pay", "c", 0))
    assert_rows(job.result("paid"), [(2, "paid")])
    assert_rows(job.result("warnings"), [(3, "pay_without_create")])
    warnings = [(1, "timeout"), (3, "pay_without_create")]
    assert_rows(run((4, "pay", "d", 910)).result("warnings"), warnings)
    job = run(
        (1, "pay", "a", 5000), (2, "create", "", 5000), (3, "create", "", 5000)
    ).finish()
    assert_rows(
        job.result("paid", "warnings"),
        [(1, "timeout"), (2, "paid"), (3, "paid"), (4, "paid")],
    )
    assert_rows(job.result("withdrawn"), [(3,)])


def test_order_has_one_status_regardless_of_gap_between_events(live):
    batches = [
        [
            (1, "pay", "a", 0),
            (2, "create", "", 0),
            (3, "create", "", 0),
            (9, "create", "", 350),
        ],
        [(1, "create", "", 400), (9, "create", "", 25 * HOUR - 60)],
        [
            (2, "pay", "b", 25 * HOUR),
            (3, "pay", "c", 899),
            (9, "create", "", 400 * DAY),
            (9, "create", "", 340),
        ],
    ]
    for events in batches:
        job = live(live_orders.order_status, ORDER_EVENTS, events)
    assert_rows(
        job.result("paid", "warnings"),
        [(1, "paid"), (2, "timeout"), (3, "paid"), (9, "timeout")],
    )
    assert_rows(
        job.table("warnings").read().select("order_id"), [(1,), (2,), (3,), (9,)]
    )


@pytest.mark.parametrize(
    ("build", "log", "record"),
    [
        (live_orders.order_status, ORDER_EVENTS, ("create", "")),
        (live_ads.ad_blacklist, AD_CLICKS, (1, "north", "a")),
    ],
)
def test_small_batch_does_not_rewrite_existing_state(spark, live, build, log, record):
    live(build, log, [(key, *record, key % 60) for key in range(20_000)])
    job = live(build, log, [(-key, *record, 100) for key in range(1, 11)])
    ((name, query),) = job.queries.items()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 10
    assert spark.read.parquet(f"{job.state}/recent/{name}/batch=1").count() <= 20


def test_deadline_verdict_is_emitted_only_after_deadline(live):
    events = [(1, "create", "", 0), (1, "pay", "a", 5), (2, "pay", "b", 910)]
    assert_rows(
        live(live_orders.order_deadline_verdicts, ORDER_EVENTS, events).result(
            "verdicts"
        ),
        [],
    )
    job = live(
        live_orders.order_deadline_verdicts, ORDER_EVENTS, [(2, "pay", "b", 911)]
    )
    assert_rows(job.result("verdicts"), [(1, 900, "paid")], MIDNIGHT)


def test_click_warning_is_emitted_immediately_and_state_is_evicted_after_day_ends(
    spark, tmp_path, live
):
    def run(*clicks):
        rows = [(user_id, 1, "north", "a", offset_s) for user_id, offset_s in clicks]
        job = live(live_ads.ad_blacklist, AD_CLICKS, rows, max_clicks=2)
        return job.result("blacklist").select("user_id", "flagged_at")

    assert_rows(run((1, 10), (1, 20), (2, 100)), [])
    assert_rows(run((1, 205), (1, 200), (2, 300)), [(1, 200)], MIDNIGHT)
    run((2, DAY + 50))
    job = live(
        live_ads.ad_blacklist,
        AD_CLICKS,
        [(3, 1, "north", "a", DAY + 100)],
        max_clicks=2,
    )
    assert_rows(job.result("blacklist").select("user_id"), [(1,)])
    assert job.queries["click_limit"].lastProgress.stateOperators[0].numRowsRemoved == 2
    assert_rows(
        read_state_column(job, "click_limit", "user_id bigint").distinct(), [(3,)]
    )


def test_late_click_gets_next_ordinal_until_daily_window_closes(live):
    for offsets in ([500, 100], [50], [DAY + 20], [60]):
        job = live(
            live_ads.cap_ad_clicks,
            AD_CLICKS,
            [(1, 1, None, None, offset_s) for offset_s in offsets],
        )
    assert_rows(
        job.result("clicks").select("ordinal", "ts"),
        [(1, 100), (2, 50), (3, 500)],
        MIDNIGHT,
    )
    assert_rows(
        job.result("late_clicks").select("epoch_s"),
        [(MIDNIGHT + 50,), (MIDNIGHT + 60,)],
    )


def test_payments_are_evicted_from_state_once_no_receipt_can_match(spark, tmp_path):
    payments = append_log_file(
        tmp_path,
        ORDER_EVENTS,
        with_event_times([(n, "pay", f"t{n}", 100 * n) for n in range(10)]),
    )
    receipts = append_log_file(
        tmp_path, RECEIPTS, with_event_times([("t9", "card", 901)])
    )
    job = live_payments.match_transactions(
        spark, payments, receipts, str(tmp_path / "output")
    ).catch_up()
    assert_rows(read_state_column(job, "matches", "tx_id string"), [("t9",), ("t9",)])


def test_archive_deduplicates_old_records(live):
    new, old, other_old = [
        (1, item_id, None, "pv", days * DAY)
        for item_id, days in ((1, 0), (2, -5), (3, -5))
    ]
    for records in ([new, old], [old, other_old, other_old], [new, old, other_old]):
        job = live(live_ingest.archive_behavior, USER_BEHAVIOR, records)
    assert_rows(job.result("archive").select("item_id"), [(1,), (2,), (3,)])


def test_file_is_ingested_regardless_of_modification_time(spark, tmp_path):
    for line_id, age_days in enumerate((0, 8)):
        source = Path(
            append_log_file(
                tmp_path, CSV_LINES, [(line_id, "logins", "made up and malformed")]
            )
        )
        os.utime(
            max(source.iterdir(), key=os.path.getmtime),
            (time.time() - age_days * DAY,) * 2,
        )
        job = live_ingest.ingest_csv(
            spark, str(source), str(tmp_path / "output")
        ).catch_up()
    assert_rows(job.result("quarantine").select("line_id"), [(0,), (1,)])


def test_line_written_before_crash_is_printed_after_restart(live, monkeypatch, capsys):
    def simulate_crash(*_):
        raise OSError("the job was killed")

    failures = [(7, "192.0.2.7", "fail", offset_s) for offset_s in (0, 3, 60)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the job was killed"
    ):
        patch.setattr(jobs, "print_lines", simulate_crash)
        live(live_logins.login_alert_text, LOGINS, failures, within_s=3, console=True)
    job = live(live_logins.login_alert_text, LOGINS, [], within_s=3, console=True)
    line = f"Warning(7,{MIDNIGHT},{MIDNIGHT + 3},3秒内登录失败次数为2)"
    assert_rows(job.result("lines").select("line"), [(line,)])
    assert capsys.readouterr().out == f"{line}\n"


def test_replay_in_small_batches_loses_no_data(spark, tmp_path, odd_dir):
    source = Source(LOGINS.path(odd_dir), max_files_per_batch=1)
    job = live_logins.login_fail_pairs(
        spark, source, str(tmp_path), delay_s=None
    ).finish()
    assert_matches_sql(job.result("alerts"), logins.PAIR_ALERTS_SQL, odd_dir)


def test_job_does_not_depend_on_or_modify_session_conf(spark, tmp_path, odd_dir):
    session = spark.newSession()
    session.conf.set(NO_DATA_BATCHES_KEY, "false")
    original_conf = session.conf.getAll
    job = live_traffic.page_views(
        session, USER_BEHAVIOR.path(odd_dir), str(tmp_path)
    ).finish()
    assert_matches_sql(job.result("views"), traffic.PAGE_VIEWS_SQL, odd_dir)
    assert session.conf.getAll == original_conf


def test_ingest_is_exactly_once_after_failure_between_writes(
    spark, tmp_path, odd_dir, fail_once
):
    fail_once("logins")
    with pytest.raises(StreamingQueryException, match="the job was killed"):
        live_ingest.ingest_csv(spark, CSV_LINES.path(odd_dir), str(tmp_path)).catch_up()
    job = live_ingest.ingest_csv(
        spark, CSV_LINES.path(odd_dir), str(tmp_path)
    ).catch_up()
    written_ids = [
        row
        for name in (*csv_lines.LAYOUTS, "quarantine")
        for row in collect_rows(job.result(name).select("line_id"))
    ]
    assert_rows(CSV_LINES.load(spark, odd_dir).select("line_id"), written_ids)


def test_alerts_are_routed_by_type_and_printed_after_failure(
    spark, tmp_path, odd_dir, fail_once, capsys
):
    def run():
        sources = (log.path(odd_dir) for log in (AD_CLICKS, LOGINS, ORDER_EVENTS))
        return live_alerts.alert_feed(
            spark, *sources, str(tmp_path), console=True
        ).finish()

    fail_once("pay_without_create")
    with pytest.raises(StreamingQueryException, match="the job was killed"):
        run()
    assert not spark.streams.active
    job = run()
    assert_matches_sql(job.result("feed"), operations.ALERT_FEED_SQL, odd_dir)
    feed = collect_rows(job.result("feed"))
    stdout = capsys.readouterr().out
    for alert_type in (
        "click_limit",
        "login_failures",
        "order_timeout",
        "pay_without_create",
    ):
        assert_rows(
            job.result(alert_type), [alert for alert in feed if alert[0] == alert_type]
        )
        assert f"{alert_type}> " in stdout


def test_rerun_publishes_only_new_lines(spark, tmp_path):
    topic = Topic(str(tmp_path / "topics"), "lines")
    for lines in (["a", "a", "", "two\nlines", None], [], ["b"]):
        source = append_log_file(
            tmp_path,
            CSV_LINES,
            [(n, "user_behavior", line) for n, line in enumerate(lines)],
        )
        live_ingest.publish_lines(
            spark, source, str(tmp_path / "output"), topic.destination, topic.name
        ).catch_up()
    assert Counter(row.value for row in topic.read(spark).collect()) == Counter(
        ["a", "a", "", "two\nlines", "b"]
    )

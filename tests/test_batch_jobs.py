"""Tests for batch job output, idempotency, failure recovery and invalid input handling."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from storepulse.functions.time import DAY
from storepulse.jobs import incremental, ingest, payments, reports
from storepulse.jobs.backfill import backfill_daily_report
from storepulse.queries.ads import AD_BLACKLIST_SQL
from storepulse.queries.ingest import REJECTED_LINES_SQL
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
from storepulse.storage.tables import PartitionedTable, Table
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    assert_rows,
    append_log_file,
    fetch_rows,
    collect_rows,
)

FIRST = date(2024, 2, 29)
SECOND = date(2024, 3, 1)
THIRD = date(2024, 3, 2)


def view(event_day: int, arrival_day: int) -> tuple:
    return (
        1,
        7,
        1,
        "pv",
        MIDNIGHT + event_day * DAY,
        (MIDNIGHT + arrival_day * DAY) * 1000,
    )


def list_written_days(table_path: Path, version: int) -> list[str]:
    return sorted(
        path.name.partition("=")[2]
        for path in table_path.glob(f"version={version}/*=*")
    )


@pytest.fixture
def fail_at_second_write(monkeypatch):
    """Inject a failure during a job's second write to a partitioned table."""
    original_replace = PartitionedTable.replace_partitions
    writes = []

    def replace_or_fail(table, df, *args, **kwargs):
        writes.append(table)
        if len(writes) == 2:
            df = df.filter(raise_error("the job was killed").isNull())
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "replace_partitions", replace_or_fail)


def test_strict_load_writes_nothing_on_malformed_input(spark, tmp_path, odd_dir):
    with pytest.raises(ingest.MalformedInputError):
        ingest.load_csv_logs(spark, CSV_LINES.path(odd_dir), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_permissive_load_quarantines_malformed_lines_and_is_idempotent(
    spark, tmp_path, odd_dir
):
    first_run_rows = collect_rows(
        ingest.load_csv_logs(
            spark, CSV_LINES.path(odd_dir), str(tmp_path), strict=False
        )["logins"]
    )
    rerun_outputs = ingest.load_csv_logs(
        spark, CSV_LINES.path(odd_dir), str(tmp_path), strict=False
    )
    assert_matches_sql(rerun_outputs["quarantine"], REJECTED_LINES_SQL, odd_dir)
    assert_rows(
        spark.read.parquet(str(tmp_path / "logins")).select(
            rerun_outputs["logins"].columns
        ),
        first_run_rows,
    )
    assert (tmp_path / "logins" / f"day={FIRST}").is_dir()


@pytest.mark.parametrize(
    ("job", "logs", "table"),
    [
        (ingest.load_access_log, [ACCESS_LOG], "requests"),
        (reports.channel_report, [APP_EVENTS], "report"),
        (payments.reconcile_csv_files, [CSV_LINES], "matched"),
        (reports.account_profiles, [USER_BEHAVIOR, AD_CLICKS, LOGINS], "profiles"),
    ],
)
def test_rerun_is_idempotent_for_plain_parquet_readers(
    spark, tmp_path, odd_dir, job, logs, table
):
    def run_job():
        job(spark, *(log.path(odd_dir) for log in logs), str(tmp_path))
        return spark.read.parquet(str(tmp_path / table))

    first_run_rows = collect_rows(run_job())
    assert_rows(run_job(), first_run_rows)
    assert (
        fetch_rows(odd_dir, f"SELECT count(*) FROM '{tmp_path / table}/**/*.parquet'")
        == [(len(first_run_rows),)]
        != [(0,)]
    )


def test_billable_clicks_job_writes_blacklist(spark, tmp_path, odd_dir):
    outputs = reports.billable_clicks(spark, AD_CLICKS.path(odd_dir), str(tmp_path))
    assert assert_matches_sql(outputs["blacklist"], AD_BLACKLIST_SQL, odd_dir) > 0


def test_channel_report_overwrites_previous_output_and_accepts_any_window_size(
    spark, tmp_path
):
    source = append_log_file(
        tmp_path, APP_EVENTS, [("device", "CLICK", "web", MIDNIGHT * 1000 + 6_500)]
    )
    reports.channel_report(spark, source, str(tmp_path))
    reports.channel_report(spark, source, str(tmp_path), size_s=25, slide_s=10)
    bounds_df = (
        Table(spark, str(tmp_path / "report"))
        .read()
        .select("window_start", "window_end")
    )
    assert_rows(
        bounds_df,
        [
            ("2024-02-28 23:59:50.0", "2024-02-29 00:00:15.0"),
            ("2024-02-29 00:00:00.0", "2024-02-29 00:00:25.0"),
        ],
    )


def test_leaderboards_are_written_as_text_and_optionally_printed(
    spark, tmp_path, capsys
):
    source = append_log_file(tmp_path, USER_BEHAVIOR, [view(0, 0)] * 2)
    reports.item_leaderboards(spark, source, str(tmp_path), size_s=300, console=True)
    expected = "时间:2024-02-29 00:05:00.0\nNo.1: 商品id=7 浏览量=2\n" + "-" * 29 + "\n"
    assert (
        "".join(path.read_text() for path in tmp_path.glob("text/part-*")) == expected
    )
    assert capsys.readouterr().out == expected


def test_control_totals_detect_missing_outcome(spark, tmp_path):
    lines = [
        ("order_events", f"1,pay,a,{MIDNIGHT}"),
        ("receipts", f"a,card,{MIDNIGHT}"),
        ("receipts", "a;card"),
    ]
    source = append_log_file(
        tmp_path, CSV_LINES, [(line_id, *line) for line_id, line in enumerate(lines)]
    )
    totals_df = payments.reconcile_csv_files(spark, source, str(tmp_path))
    assert_rows(totals_df, [(FIRST, 1, 1, 0, 0, 1)])
    assert_rows(
        Table(spark, str(tmp_path / "quarantine")).read(),
        [(2, "receipts", "a;card", "too_few_fields")],
    )
    with pytest.raises(ingest.ControlTotalMismatchError):
        payments.check_control_totals(
            totals_df, Table(spark, str(tmp_path / "unmatched_pay")).read()
        )


def test_work_list_excludes_settled_and_unpaid_orders(spark, tmp_path, odd_dir):
    outputs = payments.settle_orders(
        spark, ORDER_EVENTS.path(odd_dir), RECEIPTS.path(odd_dir), str(tmp_path)
    )
    open_orders = [
        row
        for row in collect_rows(outputs["settlement"])
        if row[-1] not in ("settled", "unpaid")
    ]
    assert open_orders
    assert_rows(outputs["work_list"], open_orders)


def test_late_record_updates_stored_order_status(spark, tmp_path):
    create_event = (1, "create", "", MIDNIGHT, MIDNIGHT * 1000)
    late_pay_event = (1, "pay", "a", MIDNIGHT + 9, (MIDNIGHT + DAY) * 1000)
    source = append_log_file(
        tmp_path / "all", ORDER_EVENTS, [create_event, late_pay_event]
    )
    state_df = incremental.upsert_order_state(
        spark, source, str(tmp_path), through=FIRST
    )
    assert_rows(state_df, [(1, 0, None, "timeout", "timeout", FIRST, FIRST)], MIDNIGHT)
    late_only_source = append_log_file(
        tmp_path / "rest", ORDER_EVENTS, [late_pay_event]
    )
    state_df = incremental.upsert_order_state(spark, late_only_source, str(tmp_path))
    assert_rows(state_df, [(1, 0, 9, "paid", "timeout", FIRST, SECOND)], MIDNIGHT)


def test_merge_counts_all_views_when_a_day_arrives_in_multiple_batches(spark, tmp_path):
    for views in ([view(0, 0), view(0, 1)], [view(0, 1)], [view(1, 1), view(0, 2)]):
        merged_df = incremental.merge_item_daily_views(
            spark, append_log_file(tmp_path, USER_BEHAVIOR, views), str(tmp_path)
        )
    assert_rows(merged_df, [(FIRST, 7, 4, 3, THIRD), (SECOND, 7, 1, 0, SECOND)])


def test_upsert_writes_only_affected_orders_until_compaction(spark, tmp_path):
    def run_upsert(arrival_day, *changes):
        events = [
            (order_id, event_type, "", MIDNIGHT, (MIDNIGHT + arrival_day * DAY) * 1000)
            for order_id, event_type in changes
        ]
        source = append_log_file(tmp_path, ORDER_EVENTS, events)
        return incremental.upsert_order_state(
            spark, source, str(tmp_path), compact_after=2
        )

    run_upsert(0, (1, "create"), (2, "create"))
    run_upsert(1, (1, "pay"))
    assert spark.read.parquet(str(tmp_path / "order_state/version=2")).count() == 1
    run_upsert(2, (3, "create"))
    state_df = run_upsert(2, (3, "pay")).select(
        "order_id", "status", "first_status", "last_load"
    )
    assert_rows(
        state_df,
        [
            (1, "paid", "timeout", SECOND),
            (2, "timeout", "timeout", FIRST),
            (3, "paid", "paid", THIRD),
        ],
    )
    assert all("version=4" in path for path in state_df.inputFiles())


def test_merge_recovers_idempotently_and_rewrites_only_affected_partitions(
    spark, tmp_path, fail_at_second_write
):
    source = append_log_file(
        tmp_path, USER_BEHAVIOR, [view(0, 0), view(1, 1), view(0, 2), view(2, 2)]
    )
    table = PartitionedTable(
        spark,
        str(tmp_path / "item_daily_views"),
        incremental.ITEM_DAILY_VIEWS_SCHEMA,
        "day",
    )
    with pytest.raises(Exception, match="the job was killed"):
        incremental.merge_item_daily_views(spark, source, str(tmp_path))
    assert_rows(table.read(), [(FIRST, 7, 1, 0, FIRST)])
    for _ in range(2):
        merged_df = incremental.merge_item_daily_views(spark, source, str(tmp_path))
        assert_rows(
            merged_df,
            [
                (FIRST, 7, 2, 1, THIRD),
                (SECOND, 7, 1, 0, SECOND),
                (THIRD, 7, 1, 0, THIRD),
            ],
        )
    assert list_written_days(tmp_path / "item_daily_views", 3) == [
        str(FIRST),
        str(THIRD),
    ]


@pytest.fixture
def backfill(spark, tmp_path, empty_dir):
    """Provide a function that backfills the given views, with all other logs empty, and returns daily view counts."""

    def run_backfill(source_name, views, **kwargs):
        empty_sources = (
            log.path(empty_dir) for log in (APP_EVENTS, AD_CLICKS, LOGINS, ORDER_EVENTS)
        )
        source = append_log_file(tmp_path / source_name, USER_BEHAVIOR, views)
        report_df = backfill_daily_report(
            spark, source, *empty_sources, str(tmp_path), **kwargs
        )
        return dict(
            collect_rows(report_df.filter("metric = 'views'").select("day", "total"))
        )

    return run_backfill


def test_backfill_overwrites_only_partitions_in_date_range(backfill):
    assert backfill("before", [view(0, 0), view(1, 1), view(2, 2)]) == {
        FIRST: 1,
        SECOND: 1,
        THIRD: 1,
    }
    assert backfill("after", [view(0, 0), view(2, 2)] * 2, first_day=SECOND) == {
        FIRST: 1,
        THIRD: 2,
    }


def test_restarted_backfill_processes_only_unfinished_days(
    backfill, tmp_path, fail_at_second_write
):
    views = [view(0, 0), view(1, 1), view(2, 2)]
    with pytest.raises(Exception, match="the job was killed"):
        backfill("first", views, run_id="march", days_per_step=1)
    assert backfill("again", views, run_id="march") == {FIRST: 1, SECOND: 1, THIRD: 1}
    assert list_written_days(tmp_path / "daily_report", 2) == [str(SECOND), str(THIRD)]


def test_backfill_validates_all_schemas_before_writing(spark, tmp_path, odd_dir):
    sources = (
        log.path(odd_dir)
        for log in (USER_BEHAVIOR, APP_EVENTS, AD_CLICKS, LOGINS, RECEIPTS)
    )
    with pytest.raises(ValueError, match="is no order_events log: order_id is missing"):
        backfill_daily_report(spark, *sources, str(tmp_path))
    assert not list(tmp_path.iterdir())

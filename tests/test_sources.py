"""Tests for parsing raw lines and reading text files. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from storepulse.sources.access_log import parse_requests
from storepulse.sources.csv_lines import parse_lines
from storepulse.sources.logs import CSV_LINES, ORDER_EVENTS, Source
from tests.odd_logs import MALFORMED_TIMESTAMPS
from tests.support import MIDNIGHT, assert_rows, make_df


def test_parse_requests_parses_only_valid_timestamps(spark):
    valid_timestamps = {
        "29/02/2024:00:00:09": MIDNIGHT + 9,
        "29/02/24:00:00:09": MIDNIGHT + 9,
        "31/12/1969:23:59:59": -1,
    }
    expected = valid_timestamps | dict.fromkeys(MALFORMED_TIMESTAMPS)
    lines_df = make_df(
        spark,
        "time string, line string",
        [(ts, f"192.0.2.1 - - {ts} +0800 GET /") for ts in expected],
    )
    assert_rows(parse_requests(lines_df).select("time", "epoch_s"), expected.items())


def test_parse_lines_reports_first_matching_rejection_reason(spark):
    cases = [
        ("refunds", None, "unknown_feed"),
        ("logins", "", "empty"),
        ("logins", "x,,", "too_few_fields"),
        ("logins", " 1,,,x", "bad_id"),
        ("user_behavior", "1,1,2147483648,pv,5", "bad_id"),
        ("logins", "1,,,1709164800000", "bad_time"),
        ("logins", "1,,,+5", "bad_time"),
        ("logins", "+1,,,5,more", None),
    ]
    lines_df = make_df(spark, "feed string, line string", [case[:2] for case in cases])
    assert_rows(parse_lines(lines_df).select("feed", "line", "reason"), cases)


def test_text_source_applies_schema_and_raises_on_malformed_line(spark, tmp_path):
    (tmp_path / "good.csv").write_text("90,create,,100\r\n90,pay,tx90,130")
    (tmp_path / "bad.csv").write_text("90,create,,100\nninety,pay,tx90,130\n")
    valid_df, malformed_df = (
        ORDER_EVENTS.read(spark, Source(str(tmp_path / name), "text"))
        for name in ("good.csv", "bad.csv")
    )
    assert_rows(
        valid_df.drop("arrival_ms"), [(90, "create", "", 100), (90, "pay", "tx90", 130)]
    )
    with pytest.raises(SparkRuntimeException, match="malformed order_events line"):
        malformed_df.filter("order_id IS NOT NULL").count()


def test_text_source_derives_feed_from_parent_directory(spark, tmp_path):
    for feed in ("logins", "receipts"):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "today.csv").write_text(f"a line of {feed}\n")
    lines_df = CSV_LINES.read(spark, Source(f"{tmp_path}/*", "text")).select(
        "feed", "line"
    )
    assert_rows(
        lines_df, [("logins", "a line of logins"), ("receipts", "a line of receipts")]
    )

"""Render leaderboards and warnings as human-readable text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
    unix_seconds,
)

from storepulse.functions.time import format_utc_timestamp


@dataclass(frozen=True)
class LeaderboardLayout:
    """Text template for a leaderboard. ``entry`` is a format string for rank, key and views."""

    key: str
    heading: str
    entry: str
    footer: str


# Templates for the item leaderboard, page leaderboard and login warning.
ITEM_LEADERBOARD_LAYOUT = LeaderboardLayout(
    "item_id", "时间:", "No.%d: 商品id=%d 浏览量=%d", "-" * 29
)
PAGE_LEADERBOARD_LAYOUT = LeaderboardLayout(
    "url", "时间：", "NO.%d: URL=%s 访问量=%d", "-" * 28
)
LOGIN_WARNING_FORMAT = "Warning(%d,%d,%d,%d秒内登录失败次数为%d)"


def render_leaderboards(rankings: DataFrame, layout: LeaderboardLayout) -> DataFrame:
    """Render one ``report`` per ``window_end``: a timestamp heading, one line per ranked entry, and a footer."""
    line = format_string(layout.entry, "rank", layout.key, "views")
    entries = sort_array(collect_list(struct("rank", line.alias("line"))))
    heading = concat(lit(layout.heading), format_utc_timestamp("window_end"))
    return (
        rankings.groupBy("window_end")
        .agg(entries.alias("entries"))
        .select(
            "window_end",
            concat_ws("\n", heading, "entries.line", lit(layout.footer)).alias(
                "report"
            ),
        )
    )


def render_login_warnings(bursts: DataFrame, within_s: int) -> DataFrame:
    """Render one ``line`` per burst: user, first and last failure in epoch seconds, time limit and failure count."""
    fail_times = (unix_seconds(name) for name in ("first_fail_ts", "last_fail_ts"))
    line = format_string(
        LOGIN_WARNING_FORMAT, "user_id", *fail_times, lit(within_s), "fails"
    )
    return bursts.select("user_id", "first_fail_ts", line.alias("line"))

"""Full-refresh reports built from stored logs. Each run overwrites the previous output."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.reports import (
    ITEM_LEADERBOARD_LAYOUT,
    PAGE_LEADERBOARD_LAYOUT,
    render_leaderboards,
)
from storepulse.operators.windows import Sliding
from storepulse.plans import accounts, ads, items, marketing, pages, traffic
from storepulse.sources.access_log import parse_valid_requests
from storepulse.sources.logs import (
    ACCESS_LOG,
    AD_CLICKS,
    APP_EVENTS,
    LOGINS,
    USER_BEHAVIOR,
    Source,
)
from storepulse.storage.console import print_lines
from storepulse.storage.paths import SharedPath
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import Table, replace_tables, replacing


def channel_report(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = marketing.WINDOWS.size_s,
    slide_s: int = marketing.WINDOWS.slide_s,
    excluded: str = marketing.EXCLUDED_BEHAVIOR,
) -> DataFrame:
    """Write a ``report`` of app event counts per sliding window, behavior and channel."""
    events = marketing.filter_countable_events(APP_EVENTS.read(spark, source), excluded)
    counts = marketing.channel_counts(events, Sliding(size_s, slide_s))
    return replace_tables(output, report=marketing.channel_report(counts))["report"]


@scratch_scope()
def billable_clicks(
    spark: SparkSession,
    source: Source | str,
    output: str,
    max_clicks: int = ads.MAX_CLICKS,
) -> dict[str, DataFrame]:
    """Write ad ``clicks`` within the daily limit and a ``blacklist`` of users who exceeded it, both by day."""
    ranked = save(
        ads.rank_clicks(
            AD_CLICKS.read(spark, source).drop("arrival_ms"), max_clicks + 1
        ),
        "clicks",
    )
    return replace_tables(
        output,
        clicks=ads.filter_billable_clicks(ranked.rows, max_clicks),
        blacklist=ads.warnings(ranked.rows, max_clicks),
    )


def account_profiles(
    spark: SparkSession,
    behavior_source: Source | str,
    clicks_source: Source | str,
    logins_source: Source | str,
    output: str,
    max_clicks: int = ads.MAX_CLICKS,
) -> DataFrame:
    """Write ``profiles``: one row per account found in the behavior, ad click or login logs."""
    sources = {
        USER_BEHAVIOR: behavior_source,
        AD_CLICKS: clicks_source,
        LOGINS: logins_source,
    }
    logs = (log.read(spark, source) for log, source in sources.items())
    return replace_tables(
        output, profiles=accounts.account_profiles(*logs, max_clicks)
    )["profiles"]


def _publish_leaderboards(
    leaderboards: DataFrame, output: str, console: bool
) -> DataFrame:
    stored = replace_tables(output, boards=leaderboards)["boards"]
    sorted_leaderboards = stored.orderBy("window_end")
    with replacing(
        SharedPath(leaderboards.sparkSession, output) / "text"
    ) as staging_dir:
        sorted_leaderboards.select("report").write.text(str(staging_dir))
    if console:
        print_lines(sorted_leaderboards, "report")
    return stored


@scratch_scope()
def item_leaderboards(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = items.WINDOWS.size_s,
    slide_s: int = items.WINDOWS.slide_s,
    places: int = items.PLACES,
    console: bool = False,
) -> DataFrame:
    """Write each window's trending-items leaderboard as text to the ``boards`` table and the ``text`` directory."""
    rankings = items.hot_items(
        USER_BEHAVIOR.read(spark, source), Sliding(size_s, slide_s), places
    )
    return _publish_leaderboards(
        render_leaderboards(rankings, ITEM_LEADERBOARD_LAYOUT), output, console
    )


@scratch_scope()
def page_leaderboards(
    spark: SparkSession,
    source: Source | str,
    output: str,
    size_s: int = pages.WINDOWS.size_s,
    slide_s: int = pages.WINDOWS.slide_s,
    places: int = pages.PLACES,
    console: bool = False,
) -> DataFrame:
    """Write each window's URL leaderboard as text to the ``boards`` table and the ``text`` directory."""
    rankings = pages.hot_pages(
        parse_valid_requests(ACCESS_LOG.read(spark, source)),
        Sliding(size_s, slide_s),
        places,
    )
    return _publish_leaderboards(
        render_leaderboards(rankings, PAGE_LEADERBOARD_LAYOUT), output, console
    )


def visitor_summaries(
    spark: SparkSession, source: Source | str, output: str
) -> DataFrame:
    """Write ``summaries``: one distinct-visitor sketch per category and hour, partitioned by day."""
    return replace_tables(
        output, summaries=traffic.visitor_summaries(USER_BEHAVIOR.read(spark, source))
    )["summaries"]


def visitor_estimates(spark: SparkSession, output: str) -> DataFrame:
    """Estimate distinct visitors per category and day, with totals, using only the stored sketches."""
    return traffic.roll_up_visitors(Table(spark, f"{output}/summaries").read())

"""Access log queries for popular pages and abusive IP addresses."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.time import DAY, HOUR
from storepulse.jobs import reports
from storepulse.plans import pages
from storepulse.queries import sql
from storepulse.sources.access_log import parse_valid_requests
from storepulse.sources.logs import ACCESS_LOG
from storepulse.storage.scratch import new_scratch_path
from storepulse.streaming import pages as live
from storepulse.streaming.replay import ArrivalReplay, replay


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_requests(ACCESS_LOG.load(spark, data_dir))


HOT_PAGES_SQL = sql.top_five(sql.explode_windows(sql.REQUESTS, 600, 5), "url")


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per ten-minute window, sliding every five seconds."""
    return pages.hot_pages(_load_requests(spark, data_dir))


def hot_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`hot_pages`."""
    return replay(live.hot_pages, spark, data_dir, ACCESS_LOG).result("rankings")


PAGE_LEADERBOARD_TEXT_SQL = f"""
    SELECT window_end, concat_ws(
        chr(10),
        '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0'),
        string_agg(printf('NO.%d: URL=%s 访问量=%d', rank, url, views), chr(10) ORDER BY rank),
        repeat('-', 28)
    ) AS report
    FROM ({HOT_PAGES_SQL})
    GROUP BY window_end
"""


def page_leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each :func:`hot_pages` ranking as a text report for operators."""
    return reports.page_leaderboards(
        spark, ACCESS_LOG.path(data_dir), new_scratch_path(spark, "page-boards")
    )


def page_leaderboard_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`page_leaderboard_text`."""
    return replay(live.page_leaderboard_text, spark, data_dir, ACCESS_LOG).result(
        "reports"
    )


REQUESTS_WITH_MAX_EVENT_TIME = f"""(
    SELECT url, epoch_s, arrival_ms, greatest(
        epoch_s, max(epoch_s) OVER (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) AS front
    FROM {sql.REQUESTS}
)"""

HOT_PAGES_ALLOWED_LATENESS_SQL = sql.top_five(
    f"(SELECT * FROM {sql.explode_windows(REQUESTS_WITH_MAX_EVENT_TIME, 600, 5)} WHERE front < end_s + 120)",
    "url",
)


def hot_pages_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final rankings for a one-minute watermark delay plus one minute of allowed lateness."""
    return pages.hot_pages_allowed_lateness(_load_requests(spark, data_dir))


RANKING_REVISIONS_SQL = f"""
    WITH counted AS (
            SELECT end_s, url, if(front < end_s + 60, '-infinity'::DOUBLE, arrival_ms) AS step, count(*) AS added
            FROM {sql.explode_windows(REQUESTS_WITH_MAX_EVENT_TIME, 600, 5)} WHERE front < end_s + 120 GROUP BY ALL
        ),
        totals AS (
            SELECT end_s, steps.step, url, CAST(sum(added) AS BIGINT) AS views
            FROM (SELECT DISTINCT end_s, step FROM counted) steps JOIN counted USING (end_s)
            WHERE counted.step <= steps.step GROUP BY ALL
        ),
        boards AS (
            SELECT end_s, step, list(struct_pack(url, views) ORDER BY views DESC, url)[1:5] AS board
            FROM totals GROUP BY ALL
        ),
        changed AS (FROM boards QUALIFY board IS DISTINCT FROM lag(board) OVER (PARTITION BY end_s ORDER BY step))
    SELECT {sql.ts("end_s")} AS window_end, revision, CAST(generate_subscripts(board, 1) AS INT) AS rank,
        unnest(board, recursive := true)
    FROM (
        SELECT *, CAST(count(*) FILTER (isfinite(step)) OVER (PARTITION BY end_s ORDER BY step) AS INT) AS revision
        FROM changed
    )
"""


def hot_pages_revisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all initial and revised URL rankings from the streaming job, replayed in daily arrival-time batches."""
    arrival_replay = ArrivalReplay(ACCESS_LOG.load(spark, data_dir), DAY)
    job = live.hot_pages_revisions(
        spark, arrival_replay.source, new_scratch_path(spark, "page-revisions")
    )
    return arrival_replay.feed(job).finish().result("rankings")


PAGE_COUNT_REVISIONS_SQL = f"""
    SELECT {sql.ts("end_s")} AS window_end, url,
        count(*) FILTER (front < end_s + 60) AS first_views,
        count(*) FILTER (front < end_s + 120) AS final_views,
        count(*) FILTER (front >= end_s + 120) AS dropped
    FROM {sql.explode_windows(REQUESTS_WITH_MAX_EVENT_TIME, 600, 5)}
    GROUP BY end_s, url
    HAVING first_views < count(*)
"""


def page_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial, final and dropped request counts for each window and URL with late requests."""
    return pages.page_count_revisions(_load_requests(spark, data_dir))


def page_counts_late_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming request counts per ten-minute window and URL, replayed in six-hour arrival-time batches."""
    arrival_replay = ArrivalReplay(ACCESS_LOG.load(spark, data_dir), 6 * HOUR)
    output_path = new_scratch_path(spark, "page-counts")
    arrival_replay.feed(
        live.page_counts(spark, arrival_replay.source, output_path, period_s=6 * HOUR)
    )
    return live.page_counts_table(spark, output_path).read().drop("period")


REQUEST_FLOODS_SQL = f"""
    SELECT ip, {sql.day()} AS day, {sql.ts("min(epoch_s) FILTER (in_minute > 30)")} AS flagged_at,
        max(in_minute) AS peak, count(*) AS requests
    FROM (
        SELECT *, count(*) OVER (PARTITION BY ip ORDER BY epoch_s RANGE 59 PRECEDING) AS in_minute FROM {sql.REQUESTS}
    )
    GROUP BY ip, day
    HAVING peak > 30
"""


def request_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, for each day, the IP addresses that sent more than 30 requests in any 60-second window."""
    return pages.request_floods(_load_requests(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a PageRank score for each URL from visitors' page transitions."""
    return pages.page_importance(_load_requests(spark, data_dir))

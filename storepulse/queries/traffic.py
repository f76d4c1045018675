"""Page view and visitor queries."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import reports
from storepulse.plans import traffic
from storepulse.queries import sql
from storepulse.sources.logs import USER_BEHAVIOR
from storepulse.storage.scratch import new_scratch_path
from storepulse.streaming import traffic as live
from storepulse.streaming.replay import replay

PAGE_VIEWS_SQL = f"SELECT {sql.hour_end()} AS window_end, count(*) AS views FROM {sql.VIEWS} GROUP BY ALL"


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return traffic.page_views(USER_BEHAVIOR.load(spark, data_dir))


def page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`page_views` by replaying the log through the streaming job."""
    return replay(live.page_views, spark, data_dir, USER_BEHAVIOR).result("views")


UNIQUE_VISITORS_SQL = f"""
    SELECT {sql.hour_end()} AS window_end, count(DISTINCT user_id) AS visitors FROM {sql.USER_VIEWS} GROUP BY ALL
"""


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of unique visitors per hour."""
    return traffic.unique_visitors(USER_BEHAVIOR.load(spark, data_dir))


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`unique_visitors` by replaying the log through the streaming job."""
    return replay(live.unique_visitors, spark, data_dir, USER_BEHAVIOR).result(
        "visitors"
    )


def unique_visitors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate :func:`unique_visitors` with a streaming job whose memory does not grow with the visitor count."""
    return replay(live.unique_visitors_approx, spark, data_dir, USER_BEHAVIOR).result(
        "visitors"
    )


SLIDING_UNIQUE_VISITORS_SQL = f"""
    SELECT {sql.ts("end_s")} AS window_end, count(DISTINCT user_id) AS visitors
    FROM {sql.explode_windows(sql.USER_VIEWS, 3600, 300)}
    GROUP BY ALL
"""


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of unique visitors in one-hour windows that slide every five minutes."""
    return traffic.sliding_unique_visitors(USER_BEHAVIOR.load(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
    SELECT window_end, count(*) AS views, count(DISTINCT user_id) AS visitors,
        count(DISTINCT user_id) FILTER (window_end = first_end) AS new_visitors
    FROM (
        SELECT user_id, {sql.hour_end()} AS window_end, min(window_end) OVER (PARTITION BY user_id) AS first_end
        FROM {sql.VIEWS}
    )
    GROUP BY window_end
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, unique visitors and first-time visitors per hour."""
    return traffic.traffic(USER_BEHAVIOR.load(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
    WITH cohorts AS (SELECT user_id, min({sql.day()}) AS cohort_day FROM {sql.USER_VIEWS} GROUP BY user_id),
        sizes AS (SELECT cohort_day, count(*) AS users FROM cohorts GROUP BY cohort_day)
    SELECT cohort_day, CAST({sql.day()} - cohort_day AS INT) AS days_since, count(DISTINCT user_id) AS visitors,
        visitors / min(users) AS share
    FROM {sql.USER_VIEWS} JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
    GROUP BY cohort_day, days_since
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for visitor cohorts, grouped by the day of their first visit."""
    return traffic.visitor_retention(USER_BEHAVIOR.load(spark, data_dir))


def visitor_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per category and day, with totals, from stored hourly sketches."""
    output_path = new_scratch_path(spark, "visitor-summaries")
    reports.visitor_summaries(spark, USER_BEHAVIOR.path(data_dir), output_path)
    return reports.visitor_estimates(spark, output_path)


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return traffic.category_audience_overlap(USER_BEHAVIOR.load(spark, data_dir))

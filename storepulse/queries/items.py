"""Trending item queries."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.time import DAY
from storepulse.jobs import reports
from storepulse.plans import items
from storepulse.queries import sql
from storepulse.sources.logs import AD_CLICKS, CSV_LINES, USER_BEHAVIOR
from storepulse.storage.scratch import new_scratch_path
from storepulse.streaming import items as live
from storepulse.streaming.ingest import publish_lines
from storepulse.streaming.replay import ArrivalReplay, replay

WINDOWED_VIEWS = sql.explode_windows(sql.ITEM_VIEWS, 3600, 300)

HOT_ITEMS_SQL = sql.top_five(WINDOWED_VIEWS, "item_id")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items in one-hour windows that slide every five minutes."""
    return items.hot_items(USER_BEHAVIOR.load(spark, data_dir))


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Spark SQL version of :func:`hot_items`."""
    return items.hot_items_sql(USER_BEHAVIOR.load(spark, data_dir))


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`hot_items`."""
    return replay(live.hot_items, spark, data_dir, USER_BEHAVIOR).result("rankings")


def hot_items_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`hot_items` by applying the additions and retractions in the streaming SQL job's changelog."""
    job = replay(
        live.hot_items_sql,
        spark,
        data_dir,
        USER_BEHAVIOR,
        view=f"live_behavior_{uuid4().hex}",
    )
    return live.get_current_leaderboards(job.result("changelog"))


def live_ranking_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the provisional leaderboards, with one micro-batch per arrival day.

    Applying the rows up to any ``batch_id`` gives the :func:`hot_items` of the views that had arrived by then.
    """
    arrival_replay = ArrivalReplay(USER_BEHAVIOR.load(spark, data_dir), DAY)
    output_dir = new_scratch_path(spark, "provisional-boards")
    job = live.provisional_hot_items(
        spark, arrival_replay.source, output_dir, delay_s=None
    )
    # Size tasks from the full log: the job's source is still empty, so it gives no estimate of the state size.
    job.keep_tasks_small(USER_BEHAVIOR.path(data_dir))
    arrival_replay.feed(job)
    return job.result("changelog").select(
        "batch_id", "window_end", "is_add", "rank", "item_id", "views"
    )


ITEM_VIEW_COUNTS_SQL = f"""
    SELECT {sql.ts("end_s")} AS window_end, item_id, count(*) AS views FROM {WINDOWED_VIEWS} GROUP BY ALL
"""


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in one-hour windows that slide every five minutes."""
    return items.item_view_counts(USER_BEHAVIOR.load(spark, data_dir))


RANKED_VIEW_COUNTS_SQL = f"""
    SELECT * FROM ({ITEM_VIEW_COUNTS_SQL}) LEFT JOIN ({HOT_ITEMS_SQL}) USING (window_end, item_id, views)
"""


def item_view_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`item_view_counts`, adding the ``rank`` of each window's top five items."""
    view_name = f"item_view_counts_{uuid4().hex}"
    job = replay(live.item_view_counts, spark, data_dir, USER_BEHAVIOR, view=view_name)
    return spark.table(view_name).join(
        job.result("rankings").drop("views"), ["window_end", "item_id"], "left"
    )


PARSED_ITEM_VIEWS = f"""(
    SELECT TRY_CAST(f[2] AS BIGINT) AS item_id, epoch_s
    FROM {sql.VALIDATED_LINES}
    WHERE feed = 'user_behavior' AND reason IS NULL AND f[4] = 'pv'
)"""

HOT_ITEMS_FROM_LINES_SQL = sql.top_five(
    sql.explode_windows(PARSED_ITEM_VIEWS, 3600, 300), "item_id"
)


def hot_items_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw behavior lines to a topic, and rank trending items from its messages."""
    scratch_dir = new_scratch_path(spark, "topic-ranking")
    publish_lines(
        spark,
        CSV_LINES.path(data_dir),
        f"{scratch_dir}/publisher",
        f"{scratch_dir}/topics",
    ).catch_up()
    consumer = live.hot_items_from_topic(
        spark, f"{scratch_dir}/topics", f"{scratch_dir}/consumer", delay_s=None
    )
    return consumer.finish().result("rankings")


HOT_ITEMS_PER_CATEGORY_SQL = sql.top_five(
    f"(SELECT * FROM {WINDOWED_VIEWS} WHERE category_id IS NOT NULL)",
    "item_id",
    "category_id",
)


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`hot_items` for each category."""
    return items.hot_items_per_category(USER_BEHAVIOR.load(spark, data_dir))


NON_FRAUD_VIEWS = f"""(
    SELECT * FROM (SELECT *, {sql.day()} AS day FROM {sql.ITEM_VIEWS})
    ANTI JOIN (SELECT * FROM {sql.NUMBERED_CLICKS} WHERE ordinal = 101) USING (user_id, day)
)"""

HOT_ITEMS_WITHOUT_FRAUD_SQL = sql.top_five(
    sql.explode_windows(NON_FRAUD_VIEWS, 3600, 300), "item_id"
)


def hot_items_without_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`hot_items`, excluding views by users on that day's ad-click blacklist."""
    return items.hot_items_without_fraud(
        USER_BEHAVIOR.load(spark, data_dir), AD_CLICKS.load(spark, data_dir)
    )


RISING_ITEMS_SQL = f"""
    WITH counts AS (
        SELECT {sql.hour_end()} AS window_end, item_id, count(*) AS views FROM {sql.ITEM_VIEWS} GROUP BY ALL
    )
    SELECT now.*, coalesce(earlier.views, 0) AS previous_views, now.views - previous_views AS gain,
        CAST(row_number() OVER (PARTITION BY now.window_end ORDER BY gain DESC, now.item_id) AS INT) AS rank
    FROM counts now
    LEFT JOIN counts earlier ON earlier.item_id = now.item_id AND earlier.window_end = now.window_end - INTERVAL 1 HOUR
    WHERE gain > 0
    QUALIFY rank <= 5
"""


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour increase in views, for each hour."""
    return items.rising_items(USER_BEHAVIOR.load(spark, data_dir))


def hot_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, the items with at least 1% of an hour's views, using memory independent of catalogue size."""
    return items.dominant_items(USER_BEHAVIOR.load(spark, data_dir))


RANKING_CHANGELOG_SQL = f"""
    WITH boards AS ({HOT_ITEMS_SQL}),
        former AS (SELECT * REPLACE (window_end + INTERVAL 5 MINUTE AS window_end) FROM boards)
    SELECT window_end, true AS is_add, rank, item_id, views FROM (FROM boards EXCEPT FROM former)
    UNION ALL
    SELECT window_end, false, rank, item_id, views FROM (FROM former EXCEPT FROM boards)
"""


def ranking_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions and retractions between consecutive :func:`hot_items` leaderboards."""
    return items.ranking_changelog(hot_items(spark, data_dir))


LEADERBOARD_TEXT_SQL = f"""
    SELECT window_end, concat_ws(
        chr(10),
        '时间:' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0'),
        string_agg(printf('No.%d: 商品id=%d 浏览量=%d', rank, item_id, views), chr(10) ORDER BY rank),
        repeat('-', 29)
    ) AS report
    FROM ({HOT_ITEMS_SQL})
    GROUP BY window_end
"""


def leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each :func:`hot_items` leaderboard as a text report for operators."""
    return reports.item_leaderboards(
        spark, USER_BEHAVIOR.path(data_dir), new_scratch_path(spark, "item-boards")
    )


def leaderboard_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`leaderboard_text`."""
    return replay(live.leaderboard_text, spark, data_dir, USER_BEHAVIOR).result(
        "reports"
    )

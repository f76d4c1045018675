"""Ad click and click fraud queries."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import reports
from storepulse.plans import ads, fraud
from storepulse.plans.shopping import get_distinct_actions
from storepulse.queries import sql
from storepulse.sources.logs import AD_CLICKS, CLICK_LABELS, LOGINS, USER_BEHAVIOR
from storepulse.storage.scratch import new_scratch_path
from storepulse.streaming import ads as live
from storepulse.streaming.replay import replay

BILLABLE_CLICKS = f"(SELECT * FROM {sql.NUMBERED_CLICKS} WHERE ordinal <= 100)"

BILLABLE_CLICKS_SQL = f"SELECT user_id, ad_id, day, ordinal, province, city, {sql.ts()} AS ts FROM {BILLABLE_CLICKS}"


def cap_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable clicks: the first 100 per user, ad and day."""
    return reports.billable_clicks(
        spark, AD_CLICKS.path(data_dir), new_scratch_path(spark, "billable-clicks")
    )["clicks"]


def cap_ad_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`cap_ad_clicks`."""
    return replay(live.cap_ad_clicks, spark, data_dir, AD_CLICKS).result("clicks")


CLICK_LIMIT_BACKTEST_SQL = f"""
    WITH tallies AS (
        SELECT user_id, is_fraud, count(*) AS clicks FROM {sql.NUMBERED_CLICKS} LEFT JOIN click_labels USING (user_id)
        GROUP BY user_id, is_fraud, ad_id, day
    )
    SELECT max_clicks, count(clicks) AS warnings,
        CAST(coalesce(sum(clicks - max_clicks), 0) AS BIGINT) AS blocked_clicks,
        count(DISTINCT user_id) AS flagged_users, count(DISTINCT user_id) FILTER (is_fraud) AS caught,
        count(DISTINCT user_id) FILTER (NOT is_fraud) AS wronged,
        (SELECT count(DISTINCT user_id) FROM tallies WHERE is_fraud) - caught AS missed
    FROM (SELECT clicks AS max_clicks FROM tallies UNION SELECT 100) LEFT JOIN tallies ON clicks > max_clicks
    GROUP BY max_clicks
"""


def click_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate daily limit, count the clicks it blocks and the fraudulent and legitimate users it flags."""
    return ads.click_limit_backtest(
        AD_CLICKS.load(spark, data_dir), CLICK_LABELS.load(spark, data_dir)
    )


AD_BLACKLIST_SQL = f"""
    SELECT user_id, ad_id, day, {sql.ts()} AS flagged_at FROM {sql.NUMBERED_CLICKS} WHERE ordinal = 101
"""


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day with more than 100 clicks, timestamped at the 101st click."""
    return ads.ad_blacklist(AD_CLICKS.load(spark, data_dir))


def ad_blacklist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`ad_blacklist`."""
    return replay(live.ad_blacklist, spark, data_dir, AD_CLICKS).result("blacklist")


AD_CLICKS_BY_PROVINCE_SQL = f"""
    SELECT {sql.ts("end_s")} AS window_end, province, count(*) AS clicks
    FROM {sql.explode_windows(BILLABLE_CLICKS, 3600, 10)}
    GROUP BY end_s, province
"""


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable clicks per province in one-hour windows that slide every ten seconds."""
    return ads.ad_clicks_by_province(AD_CLICKS.load(spark, data_dir))


def ad_clicks_by_province_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`ad_clicks_by_province`."""
    return replay(live.ad_clicks_by_province, spark, data_dir, AD_CLICKS).result(
        "counts"
    )


TOP_ADS_PER_PROVINCE_SQL = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY window_end, province ORDER BY clicks DESC, ad_id) AS INT) AS rank
    FROM (SELECT {sql.hour_end()} AS window_end, province, ad_id, count(*) AS clicks FROM {BILLABLE_CLICKS} GROUP BY ALL)
    QUALIFY rank <= 5
"""


def top_ads_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ads by billable clicks for each province and hour."""
    return ads.top_ads_per_province(AD_CLICKS.load(spark, data_dir))


AD_REGION_ROLLUP_SQL = f"""
    SELECT day, CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS level,
        province, city, count(*) FILTER (ordinal <= 100) AS kept, count(*) FILTER (ordinal > 100) AS blocked,
        count(DISTINCT user_id) AS users
    FROM {sql.NUMBERED_CLICKS}
    GROUP BY day, ROLLUP (province, city)
"""


def ad_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily billable clicks, blocked clicks and distinct users at city, province and country level."""
    return ads.ad_region_rollup(AD_CLICKS.load(spark, data_dir))


AD_PURCHASE_ATTRIBUTION_SQL = f"""
    WITH buys AS (
        SELECT DISTINCT user_id, item_id, epoch_s FROM user_behavior
        WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND {sql.HAS_VALID_TIME}
    )
    SELECT buys.user_id, item_id, {sql.ts("buys.epoch_s")} AS buy_ts, ad_id, {sql.ts("click.epoch_s")} AS click_ts
    FROM buys
    LEFT JOIN {BILLABLE_CLICKS} click ON click.user_id = buys.user_id AND buys.epoch_s - click.epoch_s BETWEEN 0 AND 86400
    QUALIFY row_number() OVER (PARTITION BY buys.user_id, item_id, buys.epoch_s ORDER BY click.epoch_s DESC, ad_id) = 1
"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last billable ad click in the preceding 24 hours, if any."""
    purchases = get_distinct_actions(USER_BEHAVIOR.load(spark, data_dir), "buy")
    return ads.attribute_purchases(purchases, AD_CLICKS.load(spark, data_dir))


LOCKSTEP_CLICKERS_SQL = f"""
    WITH clicks AS (SELECT DISTINCT user_id, ad_id, epoch_s FROM ad_clicks WHERE {sql.HAS_VALID_TIME})
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT ad_id) AS ads
    FROM clicks a
    JOIN (SELECT user_id, ad_id, unnest(range(epoch_s - 2, epoch_s + 3)) AS epoch_s FROM clicks) b
        USING (ad_id, epoch_s)
    WHERE a.user_id < b.user_id
    GROUP BY ALL
    HAVING ads >= 3
"""


def lockstep_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that clicked within two seconds of each other on at least three ads."""
    return fraud.lockstep_clickers(AD_CLICKS.load(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared login IP addresses."""
    return fraud.account_rings(LOGINS.load(spark, data_dir))


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distance to the nearest blacklisted user, in hops over shared login IP addresses."""
    return fraud.blacklist_proximity(
        AD_CLICKS.load(spark, data_dir), LOGINS.load(spark, data_dir)
    )

"""Queries for purchase funnels, cart abandonment and browsing sessions."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import shopping
from storepulse.queries import sql
from storepulse.sources.logs import USER_BEHAVIOR
from storepulse.streaming import shopping as live
from storepulse.streaming.replay import replay

ACTIONS = f"""(
    SELECT DISTINCT user_id, item_id, behavior, epoch_s, list_position(['pv', 'fav', 'cart', 'buy'], behavior) AS stage
    FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND stage > 0 AND {sql.HAS_VALID_TIME}
)"""

QUICK_PURCHASES_SQL = f"""
    SELECT user_id, item_id, {sql.ts("times[1]")} AS view_ts, {sql.ts("times[2]")} AS cart_ts,
        {sql.ts("times[3]")} AS buy_ts
    FROM (
        SELECT *, list(behavior) OVER three AS kinds, list(item_id) OVER three AS items,
            list(epoch_s) OVER three AS times
        FROM {ACTIONS}
        WINDOW three AS (PARTITION BY user_id ORDER BY epoch_s, stage, item_id ROWS 2 PRECEDING)
    )
    WHERE kinds = ['pv', 'cart', 'buy'] AND items = [item_id, item_id, item_id] AND times[3] - times[1] < 900
"""


def quick_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's consecutive view, add-to-cart and purchase events for the same item within 15 minutes."""
    return shopping.quick_purchases(USER_BEHAVIOR.load(spark, data_dir))


CART_OUTCOMES_SQL = f"""
    SELECT cart.user_id, cart.item_id, {sql.ts("cart.epoch_s")} AS cart_ts, {sql.ts("min(buy.epoch_s)")} AS buy_ts,
        if(buy_ts IS NULL, 'abandoned', 'bought') AS status
    FROM {ACTIONS} cart
    LEFT JOIN {ACTIONS} buy ON buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND buy.epoch_s - cart.epoch_s BETWEEN 0 AND 3599
    WHERE cart.behavior = 'cart'
    GROUP BY cart.user_id, cart.item_id, cart.epoch_s
"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each add-to-cart event as bought within an hour or abandoned."""
    return shopping.cart_outcomes(USER_BEHAVIOR.load(spark, data_dir))


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`cart_abandonment`."""
    return replay(live.cart_abandonment, spark, data_dir, USER_BEHAVIOR).result(
        "bought", "abandoned"
    )


PURCHASE_FUNNEL_SQL = f"""
    SELECT item_id, count(*) AS viewers, count(cart_s) AS carters, count(*) FILTER (last_buy_s >= cart_s) AS buyers,
        buyers / viewers AS conversion
    FROM (
        SELECT *, list_min([moment FOR moment IN carts IF moment >= view_s]) AS cart_s
        FROM (
            SELECT item_id, min(epoch_s) FILTER (behavior = 'pv') AS view_s,
                list(epoch_s) FILTER (behavior = 'cart') AS carts, max(epoch_s) FILTER (behavior = 'buy') AS last_buy_s
            FROM {ACTIONS} GROUP BY user_id, item_id
        )
    )
    WHERE view_s IS NOT NULL
    GROUP BY item_id
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who viewed each item, then added it to their cart, then bought it."""
    return shopping.purchase_funnel(USER_BEHAVIOR.load(spark, data_dir))


USER_SESSIONS_SQL = f"""
    SELECT user_id, {sql.ts("min(epoch_s)")} AS first_ts, {sql.ts("max(epoch_s)")} AS last_ts, count(*) AS events,
        count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
    FROM (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s) AS visit
        FROM (
            SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS pause
            FROM user_behavior WHERE user_id IS NOT NULL AND {sql.HAS_VALID_TIME}
        )
    )
    GROUP BY user_id, visit
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user session, using a 30-minute inactivity gap."""
    return shopping.user_sessions(USER_BEHAVIOR.load(spark, data_dir))


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of :func:`user_sessions`."""
    return replay(live.user_sessions, spark, data_dir, USER_BEHAVIOR).result("sessions")


NEXT_VIEWED_ITEMS_SQL = f"""
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS users,
        CAST(row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id) AS INT) AS rank
    FROM (
        SELECT user_id, item_id, lead(item_id) OVER in_order AS next_item_id
        FROM {ACTIONS}
        WHERE behavior = 'pv'
        WINDOW in_order AS (PARTITION BY user_id ORDER BY epoch_s, item_id)
        QUALIFY next_item_id != item_id AND lead(epoch_s) OVER in_order - epoch_s <= 1800
    )
    GROUP BY item_id, next_item_id
    QUALIFY rank <= 5
"""


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items viewed directly after each item, ranked by distinct users."""
    return shopping.next_viewed_items(USER_BEHAVIOR.load(spark, data_dir))

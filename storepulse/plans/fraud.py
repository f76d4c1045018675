"""Click farm detection: accounts with shared login IPs or synchronized clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from storepulse.functions.columns import has_text, all_not_null
from storepulse.operators.coincidences import find_cooccurring_pairs
from storepulse.operators.graphs import connected_components, nearest_sources
from storepulse.operators.joins import lookup_join
from storepulse.plans.ads import (
    MAX_CLICKS,
    find_click_limit_violations,
    filter_valid_clicks,
)
from storepulse.storage.scratch import save


def login_addresses(logins: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``ip``) pairs of successful logins. Users that share an IP are linked."""
    successes = logins.filter(
        (col("event_type") == "success") & all_not_null("user_id") & has_text("ip")
    )
    return successes.select("user_id", "ip").distinct()


def account_rings(logins: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared IP. Each ring's ID is its smallest ``user_id``."""
    user_ips = save(login_addresses(logins), "addresses")
    # No table below has more or wider rows than user_ips, so its size check applies to all of them.
    is_small = user_ips.is_small
    # Linking all users of an IP to one representative gives the same components as linking every pair.
    representatives = user_ips.rows.groupBy("ip").agg(F.min("user_id").alias("a"))
    edges = lookup_join(
        user_ips.rows, representatives, ["ip"], is_small=is_small
    ).select("a", col("user_id").alias("b"))
    labels = connected_components(edges).withColumnRenamed("node", "user_id")
    users = user_ips.rows.select("user_id").distinct()
    members = lookup_join(users, labels, ["user_id"], "left", is_small).withColumn(
        "label", coalesce("label", "user_id")
    )
    members = save(members, "members").rows
    user_ips.release()
    rings = members.groupBy("label").agg(
        F.min("user_id").alias("ring_id"), count("*").alias("ring_size")
    )
    return lookup_join(members, rings, ["label"], is_small=is_small).drop("label")


def blacklist_proximity(
    clicks: DataFrame, logins: DataFrame, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Find accounts connected to a blacklisted user through shared IPs, with the ``hops`` to the nearest one."""
    blacklisted = (
        find_click_limit_violations(clicks, max_clicks)
        .select(col("user_id").alias("node"))
        .distinct()
    )
    reachable = nearest_sources(
        login_addresses(logins).toDF("node", "group"), blacklisted
    )
    return reachable.toDF("user_id", "hops", "source_user_id")


def lockstep_clickers(
    clicks: DataFrame, within_s: int = 2, min_ads: int = 3
) -> DataFrame:
    """Find pairs of accounts that clicked at most ``within_s`` apart on at least ``min_ads`` distinct ads."""
    events = filter_valid_clicks(clicks).select(
        col("user_id").alias("actor"), col("ad_id").alias("place"), "epoch_s"
    )
    return find_cooccurring_pairs(events, within_s, min_ads).toDF(
        "user_a", "user_b", "ads"
    )

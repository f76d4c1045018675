"""Test operators against plain Python references, using tiny blocks and thresholds to exercise every boundary."""

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
)

from storepulse.operators import coincidences, graphs, ranking
from storepulse.operators.bloom import build_bloom_filter, filter_definitely_absent
from storepulse.operators.copies import expand_duplicates, count_duplicates
from storepulse.operators.graphs import connected_components, nearest_sources
from storepulse.operators.joins import SaltedFacts, interval_join, lookup_join
from storepulse.operators.ranking import leaders, top_n
from storepulse.operators.sequences import running
from storepulse.operators.windows import Sliding
from storepulse.plans.items import hot_items_sql
from storepulse.plans.logins import login_fail_bursts
from storepulse.plans.one_to_one import reconcile_one_to_one
from storepulse.sources.logs import LOGINS, ORDER_EVENTS, RECEIPTS, USER_BEHAVIOR
from storepulse.storage import scratch
from tests import brute_force
from tests.support import assert_rows, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")

few_examples_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
parametrize_windows = pytest.mark.parametrize(
    ("size_s", "slide_s"), [(60, 5), (25, 7), (10, 10), (4, 9)]
)


def generate_trending_events(count: int) -> list[tuple]:
    """Generate ``(key, epoch_s)`` events around the Unix epoch, with a long tail of keys and drifting hot keys."""
    rng = random.Random(count)
    timestamps = [int(rng.gauss(0, 80)) for _ in range(count)]
    return [
        (int(rng.paretovariate(0.5)) + epoch_s // 40, epoch_s) for epoch_s in timestamps
    ]


@parametrize_windows
def test_sliding_counts(spark, size_s, slide_s):
    events = generate_trending_events(400)
    counts = Sliding(size_s, slide_s).count(
        make_df(spark, "key bigint, epoch_s bigint", events), ["key"], "n"
    )
    assert_rows(
        counts,
        [
            (*group, n)
            for group, n in brute_force.window_counts(events, size_s, slide_s).items()
        ],
    )


@parametrize_windows
def test_sliding_distinct_counts(spark, size_s, slide_s):
    events = generate_trending_events(400)
    counts = brute_force.window_counts(events, size_s, slide_s)
    distinct_counts = Counter(end for end, _ in counts)
    totals = Counter(end for end, _ in counts.elements())
    result = Sliding(size_s, slide_s).count_distinct(
        make_df(spark, "key bigint, epoch_s bigint", events), [], "key"
    )
    assert_rows(
        result, [(end, distinct_counts[end], totals[end]) for end in distinct_counts]
    )


@parametrize_windows
def test_pruning_preserves_rankings(spark, size_s, slide_s):
    events = generate_trending_events(8000)
    result = leaders(
        make_df(spark, "key bigint, epoch_s bigint", events),
        Sliding(size_s, slide_s),
        "key",
        3,
    )
    assert_rows(
        result,
        brute_force.rankings(brute_force.window_counts(events, size_s, slide_s), 3),
    )


@parametrize_windows
def test_sql_ranking_matches_brute_force(spark, size_s, slide_s):
    events = generate_trending_events(800)
    behavior_df = make_df(
        spark, USER_BEHAVIOR, [(1, item, 1, "pv", epoch_s) for item, epoch_s in events]
    )
    expected = brute_force.rankings(
        brute_force.window_counts(events, size_s, slide_s), 3
    )
    assert_rows(hot_items_sql(behavior_df, Sliding(size_s, slide_s), 3), expected)


def test_window_range_excludes_start_and_includes_end(spark):
    counts = (
        Sliding(40, 10)
        .ending_between(10, 30)
        .count(make_df(spark, "epoch_s bigint", [(0,)]), [], "n")
    )
    assert_rows(counts, [(20, 1), (30, 1)])


def test_top_n_above_spark_window_group_limit_threshold(spark):
    ranked_df = top_n(
        spark.range(5000).withColumn("group", lit(1)), ["group"], [desc("id")], 1500
    )
    assert_rows(
        ranked_df.select("id", "rank"), [(5000 - rank, rank) for rank in range(1, 1501)]
    )


def test_expand_duplicates_restores_rows_and_repartitions_large_groups(spark):
    values = [("hot",)] * 41 + [("cold",), (None,), (None,)]
    expanded_df = expand_duplicates(
        count_duplicates(make_df(spark, "value string", values), "value")
    )
    assert_rows(expanded_df, values)
    assert (
        expanded_df.withColumn("task", spark_partition_id())
        .filter("value = 'hot'")
        .distinct()
        .count()
        > 1
    )


def test_expand_duplicates_does_not_repartition_small_groups(spark):
    expanded_df = expand_duplicates(
        spark.range(50, numPartitions=1).withColumn("copies", col("id") % 3),
        index="copy",
    )
    assert_rows(
        expanded_df,
        [
            (row_id, copy_index)
            for row_id in range(50)
            for copy_index in range(row_id % 3)
        ],
    )
    assert expanded_df.select(spark_partition_id()).distinct().count() == 1


def test_ranking_plan_selection_avoids_full_scan_of_large_table(spark):
    df = spark.range(1_000_000, numPartitions=10)
    assert not ranking._exceeds_row_count(df, 2_000_000)
    assert ranking._exceeds_row_count(
        df.filter(assert_true(col("id") < 100_000).isNull()), 50_000
    )


def test_interval_join_splits_skewed_bucket_across_partitions(spark):
    small_df = make_df(
        spark, "place bigint, own_s bigint", [(1, 4), (1, 5), (2, 4), (None, 4)]
    )
    skewed_df = make_df(
        spark,
        "place bigint, other_s bigint, other bigint",
        [(1, 4, other) for other in range(60)],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = interval_join(
            small_df,
            skewed_df,
            ["place"],
            ("own_s", "other_s"),
            -1,
            1,
            split_crowds=True,
        )
        assert_rows(
            joined_df, [(1, own_s, 4, other) for own_s in (4, 5) for other in range(60)]
        )
        assert joined_df.select(spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    rows = [(1, 0)] * 30 + [(2, n) for n in range(20)] + [(None, 1), (3, 1)] * 2
    fact_df = make_df(spark, "key bigint, fact bigint", rows)
    dim_df = make_df(
        spark, "key int, name string", [(1, "a"), (3, "c"), (4, "d"), (None, "e")]
    )
    assert_rows(
        lookup_join(fact_df, dim_df, ["key"], how),
        collect_rows(fact_df.join(dim_df, "key", how)),
    )


def test_only_hot_keys_are_salted(spark):
    fact_df = make_df(
        spark, "key bigint, fact bigint", [(1, n) for n in range(60)] + [(2, 0), (2, 1)]
    )
    salt_counts = dict(
        collect_rows(
            SaltedFacts(fact_df, ["key"])
            .salted.groupBy("key")
            .agg(count_distinct("_salt"))
        )
    )
    assert salt_counts[1] > 10 and salt_counts[2] == 1


@pytest.mark.parametrize(("lower_s", "upper_s"), [(-5, 5), (0, 0), (2, 9), (-7, -3)])
def test_interval_join_includes_both_bounds(spark, lower_s, upper_s):
    events = [(n % 2, n // 3) for n in range(-90, 90)]
    left_df = make_df(spark, "key bigint, a bigint", events)
    right_df = make_df(spark, "key bigint, b bigint", events)
    expected = [
        (key, a, b)
        for key, a in events
        for other, b in events
        if key == other and lower_s <= b - a <= upper_s
    ]
    assert_rows(
        interval_join(left_df, right_df, ["key"], ("a", "b"), lower_s, upper_s),
        expected,
    )


def test_running_totals_handle_empty_blocks_and_null_keys(spark):
    events = [
        (key, epoch_s) for key in ("a", None) for epoch_s in (-30, -1, 0, 1, 9, 500)
    ]
    ts_col = col("epoch_s")
    totals = running(
        make_df(spark, "key string, epoch_s bigint", events),
        ["key"],
        {"sum": (F.sum, ts_col)},
        {"next": (F.min, ts_col)},
    )
    expected_per_key = [
        (-30, None, -1),
        (-1, -30, 0),
        (0, -31, 1),
        (1, -31, 9),
        (9, -30, 500),
        (500, -21, None),
    ]
    assert_rows(
        totals, [(key, *row) for key in ("a", None) for row in expected_per_key]
    )


mostly_failures = st.sampled_from(["fail"] * 12 + ["success", None])


@pytest.mark.parametrize("within_s", [2, 9])
@few_examples_settings
@given(
    st.lists(
        st.tuples(st.integers(1, 2), st.none(), mostly_failures, st.integers(-40, 40)),
        min_size=120,
    )
)
def test_login_fail_bursts_under_sustained_attack(spark, within_s, logins):
    assert_rows(
        login_fail_bursts(make_df(spark, LOGINS, logins), 2, within_s),
        brute_force.bursts(logins, within_s, 2),
    )


def entries(details: list) -> st.SearchStrategy:
    return st.lists(
        st.tuples(
            st.sampled_from("aaab"), st.sampled_from(details), st.integers(-60, 60)
        ),
        min_size=90,
    )


@few_examples_settings
@given(entries([1, 2, None]), entries(["card", "wallet", None]))
def test_one_to_one_matching_with_many_duplicate_tx_ids(spark, payments, receipts):
    orders_df = make_df(
        spark,
        ORDER_EVENTS,
        [(order, "pay", tx_id, epoch_s) for tx_id, order, epoch_s in payments],
    )
    result = reconcile_one_to_one(
        orders_df, make_df(spark, RECEIPTS, receipts), tolerance_s=3
    )
    assert_rows(result, brute_force.one_to_one(payments, receipts, 3))


@pytest.mark.parametrize(("crowd", "min_places"), [(0, 3), (8, 3), (8, 2), (1000, 3)])
def test_cooccurring_pairs_are_independent_of_skew_threshold(
    spark, monkeypatch, crowd, min_places
):
    monkeypatch.setattr(coincidences, "CROWD", crowd)
    rng = random.Random(7)
    actors = [0] * 150 + [rng.randrange(1, 50) for _ in range(450)]
    events = [
        (actor, int(rng.expovariate(0.4)), rng.randrange(-25, 25)) for actor in actors
    ]
    expected = brute_force.co_occurring_pairs(events, 2, min_places)
    assert any(a != 0 for a, _, _ in expected)
    events_df = make_df(spark, "actor bigint, place bigint, epoch_s bigint", events)
    assert_rows(coincidences.find_cooccurring_pairs(events_df, 2, min_places), expected)


def test_candidate_pairs_skip_hottest_places_of_high_volume_actors(spark, monkeypatch):
    candidate_dfs = []
    original_join = coincidences._meetings
    monkeypatch.setattr(coincidences, "MAX_SIGNATURES_PER_ACTOR", 10)
    monkeypatch.setattr(
        coincidences,
        "_meetings",
        lambda *args: candidate_dfs.append(original_join(*args)) or candidate_dfs[-1],
    )
    events = [
        (actor, place, epoch_s)
        for actor in range(30)
        for place in (-1, -2)
        for epoch_s in range(20)
    ]
    events += [(actor, max(actor, 1), 0) for actor in range(30)]
    events_df = make_df(spark, "actor bigint, place bigint, epoch_s bigint", events)
    assert_rows(coincidences.find_cooccurring_pairs(events_df, 2, 3), [(0, 1, 3)])
    assert_rows(candidate_dfs[0].distinct(), [(0, 1, 1)])


def test_nearest_sources_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    save_counts = Counter()
    original_save = graphs.save
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 2**20)
    monkeypatch.setattr(
        graphs,
        "save",
        lambda df, purpose: save_counts.update([purpose]) or original_save(df, purpose),
    )
    chain = [
        (node, f"{prefix}{node + offset}")
        for node in range(1000)
        for offset in (0, 1)
        for prefix in "ab"
    ]
    leaves = [(-node, f"a{node}") for node in range(10, 1000, 10)]
    memberships_df = make_df(spark, "node bigint, group string", chain + leaves)
    distances_df = nearest_sources(
        memberships_df, make_df(spark, "node bigint", [(0,)])
    )
    assert_rows(distances_df, {(node, abs(node), 0) for node, _ in chain + leaves})
    assert save_counts["distances"] < 20


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(-1, leaf) for leaf in range(1000, 1040)]
        + [(5000, 5000)]
    )
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    summary_df = (
        components_df.groupBy("label").agg(F.min("node"), F.count("*")).drop("label")
    )
    assert sorted(map(tuple, summary_df.collect())) == [(-1, 41), (0, 61)]


def test_nearest_sources_breaks_ties_by_smallest_id(spark):
    chain = [
        (node, f"link {link}")
        for link, pair in enumerate([(9, 1), (1, 2), (2, 3), (3, 7)])
        for node in pair
    ]
    memberships_df = make_df(
        spark, "node bigint, group string", [*chain, (50, "apart")]
    )
    distances_df = nearest_sources(
        memberships_df, make_df(spark, "node bigint", [(9,), (7,), (100,)])
    )
    assert_rows(
        distances_df,
        [(9, 0, 9), (7, 0, 7), (100, 0, 100), (1, 1, 9), (3, 1, 7), (2, 2, 7)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(40_000).select("id", col("id").cast("string").alias("value"))
    absent_df = filter_definitely_absent(
        ids_df, "value", build_bloom_filter(ids_df.filter("id < 20000"), "value")
    )
    min_absent_id, absent_count = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_absent_id >= 20_000 and 20_000 - absent_count < 20_000 / 400

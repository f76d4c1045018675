"""Tests for per-user event sequence queries: shuffle volume and consistent results for hot and non-hot keys."""

import random
from itertools import combinations_with_replacement, product

import pytest

from storepulse.operators import sequences
from storepulse.plans import shopping as shopping_plans
from storepulse.queries import shopping
from storepulse.session import clone_session
from storepulse.sources.logs import USER_BEHAVIOR
from tests.odd_logs import EdgeCaseLogBuilder
from tests.statements import SQL_BY_QUERY
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    assert_rows,
    append_log_file,
    make_df,
    recorded_tasks,
)

parametrize_queries = pytest.mark.parametrize(
    "query", [shopping.next_viewed_items, shopping.quick_purchases]
)


def visits(
    num_users: int, pauses_s: tuple[int, ...] = (0, 0, 0, 0, 1, 1, 899, 900, 1800, 1801)
) -> list[tuple]:
    """Generate visits spanning midnight, with duplicates and, by default, timestamp ties and gaps near the time limits."""
    rng, rows = random.Random(num_users), []
    for user in range(num_users):
        epoch_s = MIDNIGHT - rng.randrange(3000)
        for item in rng.choices(range(6), k=rng.randint(5, 25)):
            for behavior in rng.choice(
                [["pv"], ["fav"], ["cart"], ["buy"], ["pv", "cart", "buy"]]
            ):
                epoch_s += rng.choice(pauses_s)
                rows += [(user, item, 1, behavior, epoch_s)] * rng.choice(
                    [1, 1, 1, 1, 2]
                )
    return rows


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (shopping.next_viewed_items, ["pv"]),
        (shopping.quick_purchases, shopping_plans.BEHAVIORS),
    ],
)
def test_non_hot_user_events_are_shuffled_once(spark, tmp_path, query, kinds):
    rows = visits(300, pauses_s=(1, 60))
    append_log_file(tmp_path, USER_BEHAVIOR, rows)
    with recorded_tasks(spark) as tasks:
        assert (
            assert_matches_sql(
                query(spark, str(tmp_path)), SQL_BY_QUERY[query], tmp_path
            )
            > 0
        )
    shuffle_records_written = sum(
        task.shuffleWriteMetrics().recordsWritten() for task in tasks
    )
    assert shuffle_records_written < 1.5 * sum(row[3] in kinds for row in rows)


@parametrize_queries
def test_task_size_is_bounded_for_large_skewed_input(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 150)
    crawler_rows = [
        (-1, hour % 7, 1, "pv", MIDNIGHT + 3600 * hour) for hour in range(2000)
    ]
    append_log_file(
        tmp_path,
        USER_BEHAVIOR,
        visits(300) + crawler_rows + [(-2, 1, 1, "pv", MIDNIGHT)] * 2000,
    )
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with recorded_tasks(spark) as tasks:
        assert_matches_sql(
            query(clone_session(spark, no_coalesce_conf), str(tmp_path)),
            SQL_BY_QUERY[query],
            tmp_path,
        )
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 500


@pytest.fixture(params=["false", "true", "user_id % 2 = 0"])
def whoever_is_hot(request, monkeypatch):
    def fake_split_hot_keys(df, key):
        return df.filter(f"NOT ({request.param})").repartition(key), df.filter(
            request.param
        )

    monkeypatch.setattr(shopping_plans, "split_hot_keys", fake_split_hot_keys)


@parametrize_queries
def test_edge_case_results_are_independent_of_hot_key_split(
    spark, tmp_path, whoever_is_hot, query
):
    append_log_file(
        tmp_path,
        USER_BEHAVIOR,
        visits(300) + EdgeCaseLogBuilder(seed=1).build()[USER_BEHAVIOR],
    )
    assert (
        assert_matches_sql(query(spark, str(tmp_path)), SQL_BY_QUERY[query], tmp_path)
        > 0
    )


def test_quick_purchases_match_sql_with_any_two_extra_events(
    spark, tmp_path, whoever_is_hot
):
    event_pairs = combinations_with_replacement(
        product([4, 5, 6], shopping_plans.BEHAVIORS, [-1, 0, 1]), 2
    )
    rows = [
        (user, item, 1, behavior, MIDNIGHT + offset_s)
        for user, (view_s, buy_s, extra_events) in enumerate(
            product([-1, 0], [0, 1], event_pairs)
        )
        for item, behavior, offset_s in [
            (5, "pv", view_s),
            (5, "cart", 0),
            (5, "buy", buy_s),
            *extra_events,
        ]
    ]
    append_log_file(tmp_path, USER_BEHAVIOR, rows)
    purchases_df = shopping.quick_purchases(spark, str(tmp_path))
    assert assert_matches_sql(purchases_df, shopping.QUICK_PURCHASES_SQL, tmp_path) > 0


@parametrize_queries
def test_empty_log_returns_no_rows(spark, empty_dir, query):
    assert (
        assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir) == 0
    )


@pytest.mark.parametrize(
    ("sizes", "max_hot_keys", "hot_keys"),
    [
        ({1: 2000, 2: 2000, None: 2000, 3: 5}, 10, {1, 2}),
        ({1: 2000, 2: 2000, None: 2000, 3: 5}, 2, {1, 2, 3, None}),
        ({1: 2000}, 10, {1}),
        ({1: 20, None: 1}, 10, set()),
    ],
)
def test_split_hot_keys_routes_each_row_to_exactly_one_side(
    spark, monkeypatch, sizes, max_hot_keys, hot_keys
):
    monkeypatch.setattr(sequences, "MAX_HOT_KEYS", max_hot_keys)
    rows = [(key,) for key, row_count in sizes.items() for _ in range(row_count)]
    non_hot_df, hot_df = sequences.split_hot_keys(
        make_df(spark, "key bigint", rows), "key"
    )
    assert_rows(hot_df, [row for row in rows if row[0] in hot_keys])
    assert_rows(non_hot_df, [row for row in rows if row[0] not in hot_keys])


def test_partition_count_scales_with_non_hot_row_count(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 10)
    non_hot_df, _ = sequences.split_hot_keys(spark.range(5000), "id")
    assert non_hot_df.rdd.getNumPartitions() == 500

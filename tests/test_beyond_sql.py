"""Tests for queries with no plain SQL equivalent, checked against brute-force results or their error bounds."""

from collections import Counter, defaultdict

import pytest

from storepulse.functions.time import HOUR
from storepulse.queries import ads, items, pages, payments, sql, traffic
from storepulse.sources.logs import ACCESS_LOG
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    assert_rows,
    append_log_file,
    fetch_rows,
    make_request_line,
    collect_rows,
)


@pytest.fixture(params=["odd", pytest.param("sample", marks=pytest.mark.exhaustive)])
def data_dir(request: pytest.FixtureRequest) -> str:
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


def get_linked_accounts(data_dir: str) -> dict[int, set[int]]:
    return brute_force.neighbours(
        fetch_rows(
            data_dir,
            "SELECT user_id, ip FROM logins WHERE event_type = 'success' AND user_id NOTNULL AND ip != ''",
        )
    )


def assert_close_counts(estimated_rows: list[tuple], exact_rows: list[tuple]) -> None:
    """Assert that the groups match and each estimate is within 5% or 3 of the exact count, whichever is larger."""
    expected = {row[:-1]: pytest.approx(row[-1], rel=0.05, abs=3) for row in exact_rows}
    assert (
        len(estimated_rows) == len(exact_rows)
        and {row[:-1]: row[-1] for row in estimated_rows} == expected
    )


def test_account_rings(spark, data_dir):
    adjacency, expected = get_linked_accounts(data_dir), {}
    for user in sorted(adjacency):
        if user not in expected:
            component = brute_force.distances(adjacency, user)
            expected |= dict.fromkeys(component, (user, len(component)))
    assert_rows(
        ads.account_rings(spark, data_dir),
        [(user, *component) for user, component in expected.items()],
    )


def test_blacklist_proximity(spark, data_dir):
    adjacency = get_linked_accounts(data_dir)
    distances_by_user = defaultdict(list)
    for (source,) in fetch_rows(
        data_dir, f"SELECT DISTINCT user_id FROM ({ads.AD_BLACKLIST_SQL})"
    ):
        for user, hops in brute_force.distances(adjacency, source).items():
            distances_by_user[user].append((hops, source))
    assert_rows(
        ads.blacklist_proximity(spark, data_dir),
        [(user, *min(distances)) for user, distances in distances_by_user.items()],
    )


def test_page_importance(spark, data_dir):
    expected = brute_force.page_rank(
        fetch_rows(data_dir, f"SELECT ip, epoch_s, url FROM {sql.REQUESTS}")
    )
    scores = collect_rows(pages.page_importance(spark, data_dir))
    assert len(scores) == len(expected) and dict(scores) == pytest.approx(
        expected, rel=1e-10
    )


def test_reconcile_one_to_one(spark, data_dir):
    inputs = (
        fetch_rows(data_dir, f"FROM {relation}")
        for relation in (payments.PAYMENTS, payments.VALID_RECEIPTS)
    )
    assert_rows(
        payments.reconcile_one_to_one(spark, data_dir),
        brute_force.one_to_one(*inputs, tolerance_s=5),
    )


def test_streaming_rankings_match_brute_force_after_each_batch(spark, data_dir):
    views = fetch_rows(
        data_dir,
        f"SELECT item_id, epoch_s, arrival_ms // 86400000 FROM {sql.ITEM_VIEWS}",
    )
    changelog = collect_rows(items.live_ranking_retractions(spark, data_dir))
    days = fetch_rows(
        data_dir,
        "SELECT DISTINCT arrival_ms // 86400000 FROM user_behavior ORDER BY ALL",
    )
    snapshot = set()
    for batch_id, (day,) in enumerate(days):
        changes = {True: set(), False: set()}
        for _, window_end, is_add, rank, item, count in (
            row for row in changelog if row[0] == batch_id
        ):
            changes[is_add].add((window_end, item, count, rank))
        assert changes[False] <= snapshot and not changes[True] & snapshot
        snapshot = snapshot - changes[False] | changes[True]
        cumulative_counts = brute_force.window_counts(
            [view[:2] for view in views if view[2] <= day], HOUR, 300
        )
        assert snapshot == set(brute_force.rankings(cumulative_counts, 5))
    assert not all(row[2] for row in changelog)


def test_late_requests_update_counts_until_watermark_passes_window_end(spark, tmp_path):
    batches = [
        [(10, "/a"), (10, "/a"), (700, "/b")],
        [(20, "/a"), (30, "/new")],
        [(721, "/b")],
        [(800, "/b")],
        [(40, "/a"), (610, "/b")],
    ]
    requests = [
        (request, batch_id * 6 * HOUR * 1000)
        for batch_id, batch in enumerate(batches)
        for request in batch
    ]
    append_log_file(
        tmp_path,
        ACCESS_LOG,
        [
            (i, make_request_line(*request), arrival_ms)
            for i, (request, arrival_ms) in enumerate(requests)
        ],
    )
    counts_df = pages.page_counts_late_drop_stream(spark, str(tmp_path))
    assert_rows(
        counts_df, [(600, "/a", 3), (600, "/new", 1), (1200, "/b", 4)], MIDNIGHT
    )


def test_streaming_page_counts_stay_within_watermark_bounds(spark, data_dir):
    batches = defaultdict(list)
    for batch_id, *request in fetch_rows(
        data_dir, f"SELECT arrival_ms // 21600000, epoch_s, url FROM {sql.REQUESTS}"
    ):
        batches[batch_id].append(request)
    lower_bounds = Counter()
    upper_bounds = Counter()
    max_event_times = [float("-inf")] * 2
    for _, requests in sorted(batches.items()):
        for epoch_s, url in requests:
            window_end = epoch_s // 600 * 600 + 600
            lower_bounds[window_end, url] += max_event_times[-1] < window_end + 120
            upper_bounds[window_end, url] += max_event_times[-2] <= window_end + 120
        max_event_times.append(max(max_event_times[-1], max(requests)[0]))
    rows = collect_rows(pages.page_counts_late_drop_stream(spark, data_dir))
    counts = Counter({(window_end, url): views for window_end, url, views in rows})
    assert len(counts) == len(rows) and lower_bounds <= counts <= upper_bounds


def test_estimated_hourly_visitors(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        f"SELECT CAST(epoch(window_end) AS BIGINT), visitors FROM ({traffic.UNIQUE_VISITORS_SQL})",
    )
    assert_close_counts(
        collect_rows(traffic.unique_visitors_approx_stream(spark, data_dir)), exact
    )


def test_visitors_estimated_from_summaries(spark, data_dir):
    views_sql = f"(SELECT *, {sql.day()} AS day FROM {sql.USER_VIEWS} WHERE category_id IS NOT NULL)"
    exact = fetch_rows(
        data_dir,
        f"SELECT category_id, day, count(DISTINCT user_id) FROM {views_sql} GROUP BY CUBE (1, 2)",
    )
    assert_close_counts(
        collect_rows(traffic.visitor_summary_rollup(spark, data_dir)), exact
    )


def test_approximate_heavy_hitters(spark, data_dir):
    counts = brute_force.window_counts(
        fetch_rows(data_dir, f"SELECT item_id, epoch_s FROM {sql.ITEM_VIEWS}"),
        HOUR,
        HOUR,
    )
    totals = Counter(window_end for window_end, _ in counts.elements())
    actual = collect_rows(items.hot_items_approx(spark, data_dir))
    for window_end, item, views, total in actual:
        assert total == totals[window_end]
        assert (
            counts[window_end, item]
            >= 0.005 * total
            >= abs(views - counts[window_end, item])
        )
    assert {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in actual
    }


def test_category_audience_overlap(spark, data_dir):
    viewers_sql = "user_behavior WHERE behavior = 'pv' AND user_id NOTNULL AND category_id NOTNULL"
    users_by_category = fetch_rows(
        data_dir, f"SELECT category_id, list(user_id) FROM {viewers_sql} GROUP BY 1"
    )
    audiences = {category: set(users) for category, users in users_by_category}
    overlaps = collect_rows(traffic.category_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in overlaps) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, intersection_size, union_size in overlaps:
        exact = (len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b]))
        assert (intersection_size, union_size) == pytest.approx(
            exact, abs=max(0.03 * exact[1], 2)
        )


def test_unknown_receipts(spark, data_dir):
    unmatched_sql = "receipts ANTI JOIN order_events USING (tx_id) WHERE tx_id != ''"
    expected = fetch_rows(
        data_dir, f"SELECT tx_id, count(*) FROM {unmatched_sql} GROUP BY 1"
    )
    actual = Counter(collect_rows(payments.unknown_receipts_approx(spark, data_dir)))
    assert (
        actual
        and actual <= Counter(expected)
        and len(expected) - len(actual) <= max(0.02 * len(expected), 3)
    )

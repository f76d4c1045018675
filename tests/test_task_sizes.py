"""Tests for bounds on per-task data volume and streaming state size."""

import pytest

from storepulse.plans import shopping as shopping_plans
from storepulse.plans.items import rank_counts_sql
from storepulse.queries import items, shopping
from storepulse.session import clone_session
from storepulse.sources.logs import USER_BEHAVIOR
from storepulse.streaming import items as live_items
from storepulse.streaming import settings
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    assert_rows,
    append_log_file,
    recorded_tasks,
)


@pytest.mark.parametrize(
    "build", [live_items.provisional_hot_items, live_items.hot_items_sql]
)
def test_view_updates_two_state_rows_for_twelve_windows(spark, tmp_path, build):
    source = append_log_file(
        tmp_path,
        USER_BEHAVIOR,
        [(1, item, 1, "pv", MIDNIGHT + 300 + 30 * item) for item in range(100)],
    )
    job = build(spark, source, str(tmp_path / "output")).catch_up()
    assert job.queries["changelog"].lastProgress.stateOperators[0].numRowsUpdated == 200
    assert_matches_sql(
        live_items.get_current_leaderboards(job.result("changelog")),
        items.HOT_ITEMS_SQL,
        tmp_path,
    )


@pytest.mark.parametrize(("size_s", "slide_s"), [(70, 30), (20, 30), (100, 2)])
def test_provisional_leaderboards_retain_open_window_counts_for_any_size_and_slide(
    spark, tmp_path, size_s, slide_s
):
    views = [(epoch_s * epoch_s % 11, epoch_s) for epoch_s in range(-150, 600, 3)]
    for batch in (views[:170], views[170:175], views[175:]):
        source = append_log_file(
            tmp_path,
            USER_BEHAVIOR,
            [(1, item, 1, "pv", epoch_s) for item, epoch_s in batch],
        )
        job = live_items.provisional_hot_items(
            spark, source, str(tmp_path / "output"), size_s, slide_s, 2
        ).catch_up()
    expected = brute_force.rankings(
        brute_force.window_counts(views, size_s, slide_s), 2
    )
    assert_rows(live_items.get_current_leaderboards(job.result("changelog")), expected)


def test_funnel_task_size_is_bounded_for_large_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shopping_plans, "FUNNEL_ROWS_PER_TASK", 200, raising=False)
    steps = list(enumerate(("pv", "cart", "buy"), 1))
    rows = [
        (user, user % 3, 1, behavior, step)
        for user in range(3000)
        for step, behavior in steps
        if user % step == 0
    ]
    append_log_file(tmp_path, USER_BEHAVIOR, rows)
    with recorded_tasks(spark) as tasks:
        assert_matches_sql(
            shopping.purchase_funnel(spark, str(tmp_path)),
            shopping.PURCHASE_FUNNEL_SQL,
            tmp_path,
        )
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 400


@pytest.fixture
def many_files(tmp_path, monkeypatch) -> str:
    """Write 24 log files of 100 views each and set the target task input size to one file."""
    for start in range(0, 2400, 100):
        append_log_file(
            tmp_path,
            USER_BEHAVIOR,
            [(key, key, 1, "pv", MIDNIGHT) for key in range(start, start + 100)],
        )
    max_file_bytes = max(path.stat().st_size for path in tmp_path.glob("*/*.parquet"))
    monkeypatch.setattr(settings, "TASK_INPUT_BYTES", max_file_bytes, raising=False)
    return str(tmp_path)


def max_shuffle_records_read(tasks: list) -> int:
    return max(task.shuffleReadMetrics().recordsRead() for task in tasks)


def test_sessionization_task_size_is_bounded_for_large_input(spark, many_files):
    with recorded_tasks(spark) as tasks:
        sessions_df = shopping.user_sessions_stream(spark, many_files)
    assert max_shuffle_records_read(tasks) < 200
    assert_matches_sql(sessions_df, shopping.USER_SESSIONS_SQL, many_files)


@pytest.mark.parametrize("popular", [0, 1, 200])
def test_published_counts_are_pruned_before_ranking(
    spark, tmp_path, monkeypatch, popular
):
    def rank_counts_spy(candidates_df, top_n):
        candidate_row_counts.append(candidates_df.count())
        return rank_counts_sql(candidates_df, top_n)

    candidate_row_counts = []
    monkeypatch.setattr(live_items, "rank_counts_sql", rank_counts_spy)
    viewed_items = [
        *range(1000),
        *(999 - item for item in range(popular) for _ in range(1 + item // 8)),
    ]
    append_log_file(
        tmp_path, USER_BEHAVIOR, [(1, item, 1, "pv", MIDNIGHT) for item in viewed_items]
    )
    counts_df = items.item_view_counts_stream(spark, str(tmp_path))
    assert (
        assert_matches_sql(counts_df, items.RANKED_VIEW_COUNTS_SQL, tmp_path) == 12_000
    )
    assert sum(candidate_row_counts) < 600


@pytest.mark.parametrize("logs", ["odd_dir", "empty_dir"])
def test_pruning_preserves_ranks_on_edge_case_and_empty_logs(spark, request, logs):
    data_dir = request.getfixturevalue(logs)
    assert_matches_sql(
        items.item_view_counts_stream(spark, data_dir),
        items.RANKED_VIEW_COUNTS_SQL,
        data_dir,
    )


@pytest.mark.parametrize("places", [0, 1, 3, 40])
def test_published_counts_are_ranked_for_any_top_n(spark, tmp_path, places):
    views = [(epoch_s * epoch_s % 23, epoch_s) for epoch_s in range(-150, 600, 2)]
    source = append_log_file(
        tmp_path,
        USER_BEHAVIOR,
        [(1, item, 1, "pv", epoch_s) for item, epoch_s in views],
    )
    job = live_items.item_view_counts(
        spark, source, str(tmp_path / "output"), 70, 30, places
    ).finish()
    assert_rows(
        job.result("rankings"),
        brute_force.rankings(brute_force.window_counts(views, 70, 30), places),
    )


def test_pane_counts_are_not_reaggregated(spark, tmp_path):
    views = [(1, item, 1, "pv", MIDNIGHT + 7200) for item in range(20_000)]
    append_log_file(tmp_path, USER_BEHAVIOR, views)
    with recorded_tasks(spark) as tasks:
        items.item_view_counts_stream(spark, str(tmp_path))
    # Each view produces three shuffle records: one for its pane, then one each for the start and end of its windows.
    assert sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) < 4 * len(
        views
    )


@pytest.mark.parametrize(("size_s", "slide_s"), [(70, 30), (20, 30)])
def test_pane_counts_accumulate_across_batches(spark, tmp_path, size_s, slide_s):
    views = [(epoch_s * epoch_s % 5, epoch_s) for epoch_s in range(-150, 900)]
    for batch in (views[::2], views[1::2], views[::2]):
        source = append_log_file(
            tmp_path,
            USER_BEHAVIOR,
            [(1, item, 1, "pv", epoch_s) for item, epoch_s in batch],
        )
        job = live_items.item_view_counts(
            spark, source, str(tmp_path / "output"), size_s, slide_s, delay_s=None
        )
        job.catch_up()
    expected = brute_force.window_counts(views + views[::2], size_s, slide_s)
    assert_rows(
        job.finish().result("counts"),
        [(*group_key, count) for group_key, count in expected.items()],
    )


def test_view_count_output_per_task_is_bounded_for_large_input(spark, many_files):
    # Each task handles only a few KB here, and by default AQE coalesces partitions smaller than 1 MB.
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    )
    with recorded_tasks(spark) as tasks:
        counts_df = items.item_view_counts_stream(session, many_files)
    assert max(task.outputMetrics().recordsWritten() for task in tasks) < 12 * 200
    assert_matches_sql(counts_df, items.RANKED_VIEW_COUNTS_SQL, many_files)

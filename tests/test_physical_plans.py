"""Tests for physical plan properties that matter at scale."""

import pytest

from storepulse.queries import (
    ads,
    items,
    logins,
    operations,
    orders,
    pages,
    payments,
    shopping,
    traffic,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ads.ad_clicks_by_province,
        ads.ad_purchase_attribution,
        logins.login_fail_bursts,
        orders.order_payment_matches,
        orders.order_timeout_spikes,
        pages.hot_pages,
        payments.reconcile_transactions,
        shopping.quick_purchases,
        traffic.category_audience_overlap,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, query):
    plan = plan_of(query)
    for node in (
        "Python",
        "InPandas",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
    ):
        assert node not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(items.hot_items)
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan


@pytest.mark.parametrize(
    ("query", "limit"), [(items.hot_items, 5), (ads.ad_blacklist, 101)]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query, limit):
    assert f"row_number(), {limit}, Partial" in plan_of(query)


def test_log_line_is_split_once(plan_of):
    assert plan_of(pages.request_floods).count("split(line") == 1


def test_disorder_audit_reads_watermarks_from_summary(plan_of):
    assert plan_of(operations.disorder_audit).count("logins.parquet") == 1

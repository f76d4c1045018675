"""Boundary condition tests with hand-computed expected results."""

from datetime import date

from storepulse.functions.time import DAY
from storepulse.plans import ads, items, logins, orders, payments
from storepulse.sources.logs import (
    AD_CLICKS,
    LOGINS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)
from tests.support import assert_rows, make_df


def test_window_end_is_exclusive_and_ties_break_by_lowest_item_id(spark):
    views_df = make_df(
        spark,
        USER_BEHAVIOR,
        [(1, 9, 1, "pv", 0), (1, 10, 1, "pv", 3599), (1, 1, 1, "pv", 3600)],
    )
    assert_rows(
        items.hot_items(views_df, places=1).filter("unix_seconds(window_end) = 3600"),
        [(3600, 9, 1, 1)],
    )


def test_click_cap_includes_hundredth_click_and_resets_at_midnight(spark):
    clicks = [(1, 1, None, None, DAY + offset_s) for offset_s in range(-102, 100)] + [
        (1, 2, None, None, DAY - 1)
    ]
    ranked_df = ads.rank_clicks(make_df(spark, AD_CLICKS, clicks), 101)
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    billable_counts_df = (
        ads.filter_billable_clicks(ranked_df).groupBy("ad_id", "day").count()
    )
    assert_rows(
        billable_counts_df,
        [(1, first_day, 100), (1, second_day, 100), (2, first_day, 1)],
    )
    assert_rows(ads.warnings(ranked_df), [(1, 1, first_day, DAY - 2)])


def test_login_bursts_and_pairs_differ_on_two_second_gap_and_subsequent_success(spark):
    events = {
        1: [("fail", 0), ("fail", 2)],
        2: [("fail", 0), ("fail", 1), ("success", 2)],
        3: [("fail", 0), ("success", 0), ("fail", 1)],
        4: [("fail", 0), ("fail", 1), ("fail", 2), ("fail", 3)],
    }
    logins_df = make_df(
        spark,
        LOGINS,
        [(user, None, *event) for user in events for event in events[user]],
    )
    assert_rows(logins.login_fail_bursts(logins_df), [(1, 0, 2, 2), (4, 0, 2, 3)])
    assert_rows(
        logins.login_fail_pairs(logins_df).drop("first_ip", "last_ip"),
        [(2, 0, 1), (4, 0, 1), (4, 1, 2), (4, 2, 3)],
    )


def test_order_rules_classify_payments_at_deadline_and_before_creation(spark):
    delays = (-1, 899, 900, 901)
    events = [
        (delay, event_type, "", epoch_s)
        for delay in delays
        for event_type, epoch_s in (("create", 0), ("pay", delay))
    ]
    events_df = make_df(spark, ORDER_EVENTS, events)
    paid_delays_by_rule = {
        orders.order_status: [-1, 899],
        orders.order_deadline_verdicts: [-1, 899, 900],
        orders.order_payment_matches: [899],
    }
    for rule, paid_delays in paid_delays_by_rule.items():
        assert_rows(
            rule(events_df).select("order_id", "status"),
            [(d, "paid" if d in paid_delays else "timeout") for d in delays],
        )


def test_match_tolerance_is_inclusive_and_nearest_ties_prefer_earlier_receipt(spark):
    gaps = {"a": [-5], "b": [5], "c": [-6, 6], "d": []}
    payments_df = make_df(spark, ORDER_EVENTS, [(1, "pay", tx_id, 0) for tx_id in gaps])
    receipts_df = make_df(
        spark, RECEIPTS, [(tx_id, "card", gap) for tx_id in gaps for gap in gaps[tx_id]]
    )
    assert_rows(
        payments.match_transactions(payments_df, receipts_df).select("tx_id"),
        [("a",), ("b",)],
    )
    assert_rows(
        payments.unmatched_pays(payments_df, receipts_df).select(
            "tx_id", "nearest_gap_s"
        ),
        [("c", -6), ("d", None)],
    )

"""Tests for model accuracy on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from storepulse.functions.time import DAY, HOUR, to_epoch_seconds
from storepulse.models import click_fraud, propensity, segments
from storepulse.models.login_anomalies import login_anomaly_scores
from storepulse.models.recommendations import recommendations
from storepulse.models.takeovers import train_takeover_scores
from storepulse.queries import predictions, sql
from storepulse.queries.logins import ATTEMPTS
from storepulse.sources.logs import (
    AD_CLICKS,
    CLICK_LABELS,
    LOGIN_LABELS,
    LOGINS,
    USER_BEHAVIOR,
)
from tests.odd_logs import EdgeCaseLogBuilder, write_logs
from tests.support import (
    MIDNIGHT,
    assert_rows,
    append_log_file,
    fetch_rows,
    make_df,
    collect_rows,
)

CUTOFF_S = to_epoch_seconds(predictions.CUTOFF)


def auc(scores: dict[int, float], positives: set[int]) -> float:
    """Compute ROC AUC as the probability that a positive outscores a negative, with ties counting half."""
    pos, neg = (
        np.array([s for user, s in scores.items() if (user in positives) == label])
        for label in (True, False)
    )
    return (np.sign(pos[:, None] - neg).mean() + 1) / 2


def test_fraud_model_meets_holdout_auc_and_saved_model_reproduces_scores(
    spark, tmp_path, sample_dir
):
    clicks_path = AD_CLICKS.path(sample_dir)
    outputs = click_fraud.train_click_fraud(
        spark, clicks_path, CLICK_LABELS.path(sample_dir), str(tmp_path)
    )
    labels = dict(
        fetch_rows(sample_dir, "FROM click_labels WHERE is_fraud IS NOT NULL")
    )
    rows = collect_rows(outputs["scores"])
    holdout_scores = {
        user: score
        for user, is_held_out, score in rows
        if is_held_out and user in labels
    }
    holdout_auc = auc(holdout_scores, {user for user in holdout_scores if labels[user]})
    assert holdout_auc >= 0.9
    assert outputs["quality"].first().auc == pytest.approx(holdout_auc, abs=0.01)
    assert_rows(click_fraud.score_click_fraud(spark, clicks_path, str(tmp_path)), rows)


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, tmp_path, odd_dir):
    logs = EdgeCaseLogBuilder(seed=1).build()
    logs[CLICK_LABELS] = [
        (user, not label if user % 5 == 0 else label)
        for user, label in logs[CLICK_LABELS]
    ]
    rows = collect_rows(predictions.click_fraud_scores(spark, odd_dir))
    users = fetch_rows(
        odd_dir,
        "SELECT DISTINCT user_id, user_id % 5 = 0 FROM ad_clicks WHERE user_id IS NOT NULL",
    )
    assert sorted(row[:2] for row in rows) == sorted(users) and all(
        0 <= row[2] <= 1 for row in rows
    )
    assert_rows(predictions.click_fraud_scores(spark, write_logs(tmp_path, logs)), rows)


def test_propensity_predicts_next_day_buyers(spark, tmp_path, sample_dir):
    source = USER_BEHAVIOR.path(sample_dir)
    scores = dict(
        collect_rows(
            propensity.train_purchase_propensity(
                spark, source, str(tmp_path), predictions.CUTOFF
            )
        )
    )
    events = fetch_rows(
        sample_dir,
        f"SELECT user_id, behavior, epoch_s - {CUTOFF_S} FROM user_behavior WHERE {sql.HAS_VALID_TIME}",
    )
    assert scores.keys() == {user for user, _, offset in events if offset < 0} - {None}
    assert (
        auc(
            scores,
            {
                user
                for user, behavior, offset in events
                if behavior == "buy" and 0 <= offset < DAY
            },
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.purchase_propensity,
        predictions.item_recommendations,
        predictions.traffic_forecast,
    ],
)
def test_predictions_use_only_rows_before_cutoff(spark, tmp_path, odd_dir, query):
    history = [
        row
        for row in EdgeCaseLogBuilder(seed=1).build()[USER_BEHAVIOR]
        if row[4] is not None and row[4] < CUTOFF_S
    ]
    append_log_file(tmp_path, USER_BEHAVIOR, history)
    assert_rows(query(spark, odd_dir), collect_rows(query(spark, str(tmp_path))))


def assert_ten_new_items(recs: list[tuple], history: list[tuple]) -> None:
    seen_pairs = set(history)
    catalogue = {item for _, item in history}
    ranks = defaultdict(list)
    for user, rank, item in recs:
        assert item in catalogue and (user, item) not in seen_pairs
        ranks[user].append(rank)
    assert len({(user, item) for user, _, item in recs}) == len(recs)
    for user, seen_count in Counter(user for user, _ in seen_pairs).items():
        assert sorted(ranks[user]) == list(
            range(1, min(10, len(catalogue) - seen_count) + 1)
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    pairs_sql = "SELECT DISTINCT user_id, item_id FROM user_behavior WHERE user_id NOTNULL AND item_id NOTNULL AND epoch_s"
    history, future = (
        set(fetch_rows(sample_dir, f"{pairs_sql} {op} {CUTOFF_S}"))
        for op in ("<", ">=")
    )
    recs = collect_rows(predictions.item_recommendations(spark, sample_dir))
    assert_ten_new_items(recs, list(history))
    users_per_item = Counter(item for _, item in history)
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )
    users = {user for user, _ in history}
    baseline = {
        (user, item)
        for user in users
        for item in [i for i in popular_items if (user, i) not in history][:10]
    }
    assert len({(user, item) for user, _, item in recs} & future) >= 1.5 * len(
        baseline & future
    )


def test_recommends_remaining_items_when_few_are_unseen(spark, as_if_huge):
    history = [
        (user, item)
        for user, seen_count in enumerate([100, 97, 80, 60, 1])
        for item in range(seen_count)
    ]
    behavior_df = make_df(
        spark,
        USER_BEHAVIOR,
        [(user, item, item % 2 or None, "pv", 0) for user, item in history],
    )
    assert_ten_new_items(
        collect_rows(recommendations(behavior_df, cutoff_s=1)), history
    )


def test_segments_have_low_within_cluster_variance_and_match_summary(
    spark, tmp_path, sample_dir
):
    outputs = segments.segment_shoppers(
        spark, USER_BEHAVIOR.path(sample_dir), str(tmp_path)
    )
    shoppers = np.array(collect_rows(outputs["shoppers"]))
    features = np.log1p(shoppers[:, 1:5])
    labels = shoppers[:, 5]
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    summary = np.array(sorted(collect_rows(outputs["segments"])))
    assert summary[:, 1].tolist() == np.bincount(labels).tolist() and summary[
        :, 2:
    ] == pytest.approx(centroids)


def test_fewer_distinct_shoppers_than_segments(spark, tmp_path):
    append_log_file(
        tmp_path,
        USER_BEHAVIOR,
        [(1, None, None, "pv", None), (2, 5, 1, "pv", 0), (3, 5, 1, "PV", 0)],
    )
    assert_rows(
        predictions.shopper_segments(spark, str(tmp_path)),
        [(1, 1, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)],
    )


@pytest.mark.parametrize(
    ("sample", "share_of_flat_error"), [("sf0.01", 0.95), ("sf0.1", 0.75)]
)
def test_forecast_beats_mean_baseline(spark, data_root, sample, share_of_flat_error):
    data_dir = f"{data_root}/{sample}"
    views = fetch_rows(
        data_dir,
        f"SELECT category_id, epoch_s FROM {sql.VIEWS} WHERE category_id IS NOT NULL",
    )
    actual = Counter(
        (category, epoch_s // HOUR * HOUR + HOUR) for category, epoch_s in views
    )
    recent = Counter(
        category
        for category, epoch_s in views
        if CUTOFF_S - 3 * DAY <= epoch_s < CUTOFF_S
    )
    rows = collect_rows(predictions.traffic_forecast(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (c, CUTOFF_S + h * HOUR) for c in sorted(recent) for h in range(1, 25)
    ]
    error = sum(
        abs(forecast - actual[category, end]) for category, end, forecast in rows
    )
    baseline_error = sum(
        abs(recent[category] / 72 - actual[category, end]) for category, end, _ in rows
    )
    assert error <= share_of_flat_error * baseline_error


def test_forecast_includes_views_of_any_age(spark, tmp_path):
    days_ago = {1: 1, 2: 10}
    views = [
        (1, 1, category, "pv", CUTOFF_S - days * DAY)
        for category, days in days_ago.items()
    ] * 1000
    append_log_file(tmp_path, USER_BEHAVIOR, views)
    rows = collect_rows(predictions.traffic_forecast(spark, str(tmp_path)), CUTOFF_S)
    forecasts = {category: forecast for category, end, forecast in rows if end == HOUR}
    assert forecasts[1] > forecasts[2] > 100


def test_login_is_scored_against_prior_days_of_same_account(spark, as_if_huge):
    evening = MIDNIGHT + 21 * HOUR
    night = MIDNIGHT + 2 * HOUR
    history = [(1, "home", "success", evening - day * DAY) for day in range(1, 10)]
    today = [
        (1, "home", "success", evening),
        (1, "cafe", "success", evening),
        (1, "abroad", "fail", night),
    ]
    null_cases = [
        (2, None, "fail", night),
        (None, "home", "fail", night),
        (1, "home", "fail", None),
    ]
    rows = collect_rows(
        login_anomaly_scores(make_df(spark, LOGINS, history + today + null_cases)),
        MIDNIGHT,
    )
    scores = {
        (user, ip): score for user, offset_s, ip, *_, score in rows if offset_s > 0
    }
    novelty_score = math.log(10)
    expected = {
        (1, "home"): 0,
        (1, "cafe"): novelty_score,
        (1, "abroad"): 3 * novelty_score,
        (2, None): 0,
    }
    assert len(rows) == 13 and scores == pytest.approx(expected)


def test_takeover_model_scores_all_attempts_and_meets_holdout_auc(
    spark, tmp_path, sample_dir
):
    sources = (log.path(sample_dir) for log in (LOGINS, LOGIN_LABELS))
    outputs = train_takeover_scores(spark, *sources, str(tmp_path))
    attempts = fetch_rows(
        sample_dir, f"SELECT user_id, epoch_s, ip, event_type FROM {ATTEMPTS}"
    )
    assert_rows(
        outputs["scores"].filter("score BETWEEN 0 AND 1").drop("held_out", "score"),
        attempts,
    )
    assert outputs["quality"].first().auc >= 0.9

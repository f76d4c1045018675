"""Queries for model scores, segments, forecasts and recommendations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.time import to_epoch_seconds
from storepulse.models import (
    click_fraud,
    forecast,
    login_anomalies,
    propensity,
    recommendations,
    segments,
    takeovers,
)
from storepulse.sources.logs import (
    AD_CLICKS,
    CLICK_LABELS,
    LOGIN_LABELS,
    LOGINS,
    USER_BEHAVIOR,
)
from storepulse.storage.scratch import new_scratch_path

# Default cutoff. Predictions that take a cutoff use only the history before it.
CUTOFF = datetime(2024, 3, 2, tzinfo=UTC)


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ad clicker's fraud probability, training on labelled accounts outside the holdout set."""
    output_path = new_scratch_path(spark, "click-fraud")
    return click_fraud.train_click_fraud(
        spark, AD_CLICKS.path(data_dir), CLICK_LABELS.path(data_dir), output_path
    )["scores"]


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each user's purchase probability for the 24 hours starting at ``cutoff``."""
    output_path = new_scratch_path(spark, "propensity")
    return propensity.train_purchase_propensity(
        spark, USER_BEHAVIOR.path(data_dir), output_path, cutoff
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten unseen items to each user from their preferred categories."""
    output_path = new_scratch_path(spark, "recommendations")
    return recommendations.recommend_items(
        spark, USER_BEHAVIOR.path(data_dir), output_path, cutoff
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by their view, favourite, add-to-cart and purchase activity."""
    return segments.segment_shoppers(
        spark, USER_BEHAVIOR.path(data_dir), new_scratch_path(spark, "segments")
    )["shoppers"]


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly page views per category for the 24 hours starting at ``cutoff``."""
    return forecast.traffic_forecast(
        USER_BEHAVIOR.load(spark, data_dir), to_epoch_seconds(cutoff)
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login by its deviation from the account's usual hours, IP addresses and failure rate."""
    return login_anomalies.login_anomaly_scores(LOGINS.load(spark, data_dir))


def login_takeover_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each login's account takeover probability, training on labelled accounts outside the holdout set."""
    input_paths = (log.path(data_dir) for log in (LOGINS, LOGIN_LABELS))
    return takeovers.train_takeover_scores(
        spark, *input_paths, new_scratch_path(spark, "takeovers")
    )["scores"]

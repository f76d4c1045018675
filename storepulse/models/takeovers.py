"""Account takeover scoring, trained on manually labelled login attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    log1p,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from storepulse.functions.columns import is_valid_event
from storepulse.functions.time import MINUTE, floor_div
from storepulse.models import classifier
from storepulse.models.click_fraud import held_out
from storepulse.models.login_anomalies import login_anomaly_scores
from storepulse.operators.joins import lookup_join
from storepulse.plans.logins import failed
from storepulse.sources.logs import LOGIN_LABELS, LOGINS, Source
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import replace_tables

ATTEMPT_KEYS = ("user_id", "ts", "ip", "event_type")
TIME_BUCKET_S = 10 * MINUTE


def takeover_features(logins: DataFrame) -> DataFrame:
    """Build per-attempt features: anomaly components, plus failure statistics by IP and by user and time bucket."""
    attempts = logins.filter(is_valid_event("user_id")).withColumn(
        "spell", floor_div("epoch_s", TIME_BUCKET_S)
    )
    failure_count = count_if(failed())
    ip_stats = attempts.groupBy("ip").agg(
        ((failure_count + 1) / (count("*") + 3)).alias("address_fail_share"),
        log1p(count_distinct(when(failed(), col("user_id")))).alias("address_victims"),
    )
    bucket_stats = attempts.groupBy("user_id", "spell").agg(
        log1p(failure_count).alias("spell_fails")
    )
    features = (
        login_anomaly_scores(logins)
        .drop("score")
        .withColumn("spell", floor_div(unix_seconds("ts"), TIME_BUCKET_S))
    )
    for keys, stats in (
        (["ip"], save(ip_stats, "addresses")),
        (["user_id", "spell"], save(bucket_stats, "spells")),
    ):
        features = lookup_join(
            features, stats.rows, keys, "left", stats.is_small, like=attempts
        )
    return (
        features.drop("spell").withColumn("failed", failed().cast("double")).fillna(0.0)
    )


def _join_majority_labels(attempts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join distinct ``attempts`` to their majority-vote ``label``, dropping unlabelled attempts and ties."""
    votes = labels.filter(is_valid_event("is_takeover")).withColumn(
        "ts", timestamp_seconds("epoch_s")
    )
    vote_shares = votes.groupBy(struct(*ATTEMPT_KEYS).alias("attempt")).agg(
        expr("avg(int(is_takeover)) AS share")
    )
    majority_labels = vote_shares.filter("share != 0.5").selectExpr(
        "attempt", "share > 0.5 AS label"
    )
    return (
        attempts.distinct()
        .join(majority_labels, struct(*ATTEMPT_KEYS) == col("attempt"))
        .drop("attempt")
    )


@scratch_scope()
def train_takeover_scores(
    spark: SparkSession, source: Source | str, labels_source: Source | str, output: str
) -> dict[str, DataFrame]:
    """Fit and save a ``model``, then write per-login takeover ``scores`` and holdout ``quality`` metrics."""
    features = save(
        takeover_features(LOGINS.read(spark, source)), "login-features"
    ).rows
    labels = LOGIN_LABELS.read(spark, labels_source)
    model = classifier.fit(
        _join_majority_labels(features.filter(~held_out()), labels).drop(*ATTEMPT_KEYS),
        f"{output}/model",
    )
    scores = classifier.score(model, features, ATTEMPT_KEYS).select(
        *ATTEMPT_KEYS, held_out(), "score"
    )
    tables = replace_tables(output, scores=scores)
    quality = classifier.quality(
        _join_majority_labels(tables["scores"].filter("held_out"), labels)
    )
    return tables | replace_tables(output, quality=quality)

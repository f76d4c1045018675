"""Click fraud scoring for ad users, including those who stay under the daily click limit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from storepulse.functions.columns import count_where, all_not_null
from storepulse.functions.time import HOUR, floor_div, hour_of_day, is_valid_epoch_s
from storepulse.models import classifier
from storepulse.operators.copies import COPIES, count_duplicates
from storepulse.operators.joins import lookup_join
from storepulse.plans.ads import filter_valid_clicks
from storepulse.sources.logs import AD_CLICKS, CLICK_LABELS, Source
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import replace_tables

NIGHT_END_HOUR = 7
TIME_BUCKET_S = 5


def held_out() -> Column:
    """Flag users in the 20% holdout set, whose labels are used only for evaluation."""
    return (col("user_id") % 5 == 0).alias("held_out")


def _compute_click_synchrony(clicks: DataFrame) -> DataFrame:
    """Compute the mean excess traffic in each user's click time buckets, relative to the ad's hourly baseline."""
    time_bucket = floor_div("epoch_s", TIME_BUCKET_S).alias("moment")
    bucketed_clicks = (
        filter_valid_clicks(clicks).select("user_id", "ad_id", time_bucket).distinct()
    )
    buckets_per_hour = HOUR // TIME_BUCKET_S
    other_users = col("count") - 1
    baseline = (
        F.sum("count").over(
            Window.partitionBy("ad_id", floor_div("moment", buckets_per_hour))
        )
        - 1
    ) / buckets_per_hour
    excess = log1p(greatest((other_users - baseline) / sqrt(baseline + 1), lit(0)))
    bucket_excess = (
        bucketed_clicks.groupBy("ad_id", "moment")
        .count()
        .select("ad_id", "moment", excess.alias("excess"))
    )
    return (
        lookup_join(
            bucketed_clicks,
            bucket_excess.filter("excess > 0"),
            ["ad_id", "moment"],
            "left",
        )
        .groupBy("user_id")
        .agg((F.sum("excess") / count("*")).alias("synchrony"))
    )


def click_features(clicks: DataFrame) -> DataFrame:
    """Build per-user features: click volume, distinct ads, provinces and hours, night-time share and synchrony."""
    valid_epoch_s = when(is_valid_epoch_s(), col("epoch_s"))
    click_counts = count_duplicates(
        clicks.filter(all_not_null("user_id")),
        "user_id",
        "ad_id",
        "province",
        floor_div(valid_epoch_s, HOUR).alias("hour"),
        (hour_of_day(valid_epoch_s) < NIGHT_END_HOUR).alias("at_night"),
    )
    user_features = click_counts.groupBy("user_id").agg(
        log1p(F.sum(COPIES)).alias("clicks"),
        *(
            log1p(count_distinct(name)).alias(f"distinct_{name}")
            for name in ("ad_id", "province", "hour")
        ),
        (count_where(col("at_night"), col(COPIES)) / (F.sum(COPIES) + 2)).alias(
            "night_share"
        ),
    )
    return user_features.join(
        _compute_click_synchrony(clicks), "user_id", "left"
    ).fillna(0, ["synchrony"])


def _write_scores(scores: DataFrame, output: str) -> DataFrame:
    return replace_tables(output, scores=scores.select("user_id", held_out(), "score"))[
        "scores"
    ]


@scratch_scope()
def train_click_fraud(
    spark: SparkSession, source: Source | str, labels_source: Source | str, output: str
) -> dict[str, DataFrame]:
    """Fit and save a ``model``, then write per-user fraud ``scores`` and holdout ``quality`` metrics."""
    features = save(click_features(AD_CLICKS.read(spark, source)), "click-features")
    labels = CLICK_LABELS.read(spark, labels_source).toDF("user_id", "label").dropna()
    model = classifier.fit(
        features.rows.join(labels.filter(~held_out()), "user_id"), f"{output}/model"
    )
    scores = _write_scores(classifier.score(model, features.rows), output)
    quality = classifier.quality(scores.filter("held_out").join(labels, "user_id"))
    return {"scores": scores} | replace_tables(output, quality=quality)


def score_click_fraud(
    spark: SparkSession, source: Source | str, output: str
) -> DataFrame:
    """Write per-user fraud ``scores`` using the model saved in ``output``, without retraining."""
    model = classifier.load(spark, f"{output}/model")
    return _write_scores(
        classifier.score(model, click_features(AD_CLICKS.read(spark, source))), output
    )

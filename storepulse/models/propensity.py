"""Purchase propensity model: predicts which users will buy in the 24 hours after a cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p

from storepulse.functions.columns import count_where, is_valid_event
from storepulse.functions.time import DAY, HOUR, to_epoch_seconds
from storepulse.models import classifier
from storepulse.plans.shopping import BEHAVIORS
from storepulse.sources.logs import USER_BEHAVIOR, Source
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import replace_tables

HALF_LIVES_S = {"lately": 12 * HOUR, "habitually": 7 * DAY}


def behavior_features(behavior: DataFrame, cutoff_s: int) -> DataFrame:
    """Compute log-scaled, time-decayed counts of each user's views, favourites, carts and buys before the cutoff."""
    age_s = cutoff_s - col("epoch_s")
    features = (
        log1p(
            count_where(col("behavior") == kind, F.pow(0.5, age_s / half_life_s))
        ).alias(f"{kind}_{suffix}")
        for suffix, half_life_s in HALF_LIVES_S.items()
        for kind in BEHAVIORS
    )
    return (
        behavior.filter(is_valid_event("user_id") & (col("epoch_s") < cutoff_s))
        .groupBy("user_id")
        .agg(*features)
    )


@scratch_scope()
def train_purchase_propensity(
    spark: SparkSession, source: Source | str, output: str, cutoff: datetime
) -> DataFrame:
    """Fit and save a ``model`` from the history before ``cutoff``, and write every user's ``scores``.

    Labels come from purchases on the last day of the history, and features from the preceding days.
    """
    behavior = USER_BEHAVIOR.read(spark, source)
    label_start_s = to_epoch_seconds(cutoff) - DAY
    buyers = (
        behavior.filter(
            (col("behavior") == "buy")
            & col("epoch_s").between(label_start_s, label_start_s + DAY - 1)
        )
        .select("user_id", lit(True).alias("label"))
        .distinct()
    )
    examples = save(
        behavior_features(behavior, label_start_s)
        .join(buyers, "user_id", "left")
        .fillna(False),
        "examples",
    )
    classifier.fit(examples.rows, f"{output}/model")
    return score_purchase_propensity(spark, source, output, cutoff)


def score_purchase_propensity(
    spark: SparkSession, source: Source | str, output: str, cutoff: datetime
) -> DataFrame:
    """Write ``scores`` for all users seen before ``cutoff`` using the model saved in ``output``, without retraining."""
    features = behavior_features(
        USER_BEHAVIOR.read(spark, source), to_epoch_seconds(cutoff)
    )
    model = classifier.load(spark, f"{output}/model")
    return replace_tables(output, scores=classifier.score(model, features))["scores"]

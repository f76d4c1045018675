"""Logistic regression over a table of numeric features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit

from storepulse.storage.tables import VersionStore

PRIOR_WEIGHT = 0.01
SCORE_DIGITS = 8
USER_KEYS = ("user_id",)


def _feature_names(features: DataFrame, keys: Sequence[str] = USER_KEYS) -> list[str]:
    return [name for name in features.columns if name not in (*keys, "label")]


def _assemble_features(feature_cols: list[Column | str]) -> Column:
    return array_to_vector(array(*feature_cols).cast("array<double>")).alias("features")


def fit(examples: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit a model to the boolean ``label`` and publish it to ``path``. Other columns except ``user_id`` are features."""
    spark = examples.sparkSession
    feature_cols = _feature_names(examples)
    training = examples.select(
        _assemble_features(feature_cols),
        col("label").cast("double"),
        lit(1.0).alias("weight"),
    )
    # Add a low-weight synthetic example per class so the fit is well defined for single-class or empty input.
    prior = spark.range(0, 2, 1, 1).select(
        _assemble_features([lit(0)] * len(feature_cols)), col("id"), lit(PRIOR_WEIGHT)
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-4
    ).fit(training.union(prior))
    with VersionStore(spark, path).publishing_next() as staging_path:
        model.save(str(staging_path))
    return model


def load(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load the latest model published to ``path``."""
    return LogisticRegressionModel.load(str(VersionStore(spark, path).current()))


def score(
    model: LogisticRegressionModel, features: DataFrame, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Return each row's ``keys`` and ``score``, the predicted probability of the positive class."""
    feature_weights = zip(
        _feature_names(features, keys),
        model.coefficients.toArray().tolist(),
        strict=True,
    )
    log_odds = sum(
        (col(name) * weight for name, weight in feature_weights), lit(model.intercept)
    )
    return features.select(
        *keys, F.round(1 / (1 + exp(-log_odds)), SCORE_DIGITS).alias("score")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Evaluate ``score`` against ``label``, returning one row with ``positives``, ``negatives`` and the ROC ``auc``."""
    positives, negatives = predictions.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = (
        evaluator.evaluate(predictions.select("score", col("label").cast("double")))
        if positives and negatives
        else None
    )
    return predictions.sparkSession.range(0, 1, 1, 1).select(
        lit(positives).cast("bigint").alias("positives"),
        lit(negatives).cast("bigint").alias("negatives"),
        lit(auc).cast("double").alias("auc"),
    )

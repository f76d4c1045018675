"""Shopper segmentation by k-means clustering on view, favourite, cart and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    log1p,
)

from storepulse.functions.columns import all_not_null
from storepulse.operators.copies import COPIES, count_duplicates
from storepulse.sources.logs import USER_BEHAVIOR, Source
from storepulse.storage.scratch import save, scratch_scope
from storepulse.storage.tables import replace_tables

COUNTED_BEHAVIORS = {"views": "pv", "favs": "fav", "carts": "cart", "buys": "buy"}


def activity(behavior: DataFrame) -> DataFrame:
    """Count each user's ``views``, ``favs``, ``carts`` and ``buys``."""
    return (
        behavior.filter(
            all_not_null("user_id") & col("behavior").isin(*COUNTED_BEHAVIORS.values())
        )
        .groupBy("user_id")
        .agg(
            *(
                count_if(col("behavior") == kind).alias(name)
                for name, kind in COUNTED_BEHAVIORS.items()
            )
        )
    )


def _fit_centroids(user_activity: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means and return the centroids, least active first.

    A user's feature vector is ``log1p`` of each count. Many users have identical vectors, so the model is fitted to
    the distinct vectors, weighted by user count.
    """
    distinct = save(count_duplicates(user_activity, *COUNTED_BEHAVIORS), "points")
    points = distinct.rows.select(
        array_to_vector(array(*map(log1p, COUNTED_BEHAVIORS))).alias("features"), COPIES
    )
    if distinct.count <= segments:
        centroids = [point.features.toArray() for point in points.take(segments)]
    else:
        centroids = (
            KMeans(k=segments, seed=1, weightCol=COPIES, maxIter=100, tol=5e-3)
            .fit(points)
            .clusterCenters()
        )
    return sorted((centroid.tolist() for centroid in centroids), key=sum)


def _nearest(centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum(
                (log1p(name) - value) ** 2
                for name, value in zip(COUNTED_BEHAVIORS, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


@scratch_scope()
def segment_shoppers(
    spark: SparkSession, source: Source | str, output: str, segments: int = 5
) -> dict[str, DataFrame]:
    """Write user counts and segments to ``shoppers``, and segment sizes and feature means to ``segments``."""
    user_activity = save(activity(USER_BEHAVIOR.read(spark, source)), "activity")
    centroids = _fit_centroids(user_activity.rows, segments)
    tables = replace_tables(
        output, shoppers=user_activity.rows.withColumn("segment", _nearest(centroids))
    )
    means = (avg(log1p(name)).alias(f"mean_log_{name}") for name in COUNTED_BEHAVIORS)
    summary = (
        tables["shoppers"].groupBy("segment").agg(count("*").alias("users"), *means)
    )
    return tables | replace_tables(output, segments=summary)

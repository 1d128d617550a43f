"""Segment restaurants by inspection history."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from platewatch.plans.reports import MIN_RESTAURANT_VISITS
from platewatch.plans.scores import restaurant_scores
from platewatch.session import run_concurrently
from platewatch.storage.workspace import materialize

FEATURE_COLUMNS = ("avg_score", "max_score", "critical_share")


def segment_restaurants(
    visits: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Cluster restaurants with enough scored visits using k-means on standardised features.

    Segments are numbered from 1 by ascending mean score. k-means can converge to a poor local optimum,
    so several seeds are fitted concurrently and the model with the lowest training cost is used.
    `visits` must include the `has_critical` column from `StarSchema.visits`.
    """
    critical_share = avg(col("has_critical").cast("int"))
    restaurant_stats = materialize(
        restaurant_scores(
            visits, max_score=F.max("score"), critical_share=critical_share
        )
        .filter(col("inspection_count") >= MIN_RESTAURANT_VISITS)
        .select("camis", *FEATURE_COLUMNS)
    )
    # Sort so that centroid initialisation is deterministic for a given seed.
    weighted_points = materialize(
        restaurant_stats.groupBy(*FEATURE_COLUMNS).count().orderBy(*FEATURE_COLUMNS)
    )
    if len(weighted_points.take(2)) < 2:
        return restaurant_stats.withColumn("segment", lit(1))

    features = _standardize_features(restaurant_stats)
    estimators = [
        KMeans(k=num_segments, weightCol="count", tol=0.01, seed=seed)
        for seed in range(num_restarts)
    ]
    fit_tasks = [
        partial(estimator.fit, weighted_points.withColumn("features", features))
        for estimator in estimators
    ]
    model = min(
        run_concurrently(visits.sparkSession, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )

    clustered = model.transform(restaurant_stats.withColumn("features", features))
    cluster_means = clustered.groupBy("prediction").agg(avg("avg_score").alias("mean"))
    segment_ids = cluster_means.select(
        "prediction",
        row_number().over(Window.orderBy("mean", "prediction")).alias("segment"),
    )
    return clustered.join(broadcast(segment_ids), "prediction").select(
        "camis", *FEATURE_COLUMNS, "segment"
    )


def _standardize_features(df: DataFrame) -> Column:
    """Return a vector of features with zero mean and unit variance. Constant features are centred but not scaled."""
    scales = [
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in FEATURE_COLUMNS
    ]
    moments = df.agg(
        *[
            struct(avg(feature), scale)
            for feature, scale in zip(FEATURE_COLUMNS, scales)
        ]
    ).first()
    values = [
        (col(feature) - mean) / (scale or 1.0)
        for feature, (mean, scale) in zip(FEATURE_COLUMNS, moments)
    ]
    return array_to_vector(array(*values))

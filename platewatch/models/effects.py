"""Additive models that estimate the effect of each neighbourhood, cuisine or violation on inspection scores."""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, explode, lit, split

from platewatch.errors import DataError
from platewatch.plans.scores import pooled_mean, restaurant_scores, filter_scored_visits
from platewatch.storage.workspace import materialize

MAX_TERMS = 1_000_000


def estimate_area_and_cuisine_effects(
    visits: DataFrame,
    restaurants: DataFrame,
    penalty: float = 10,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Estimate each neighbourhood's score controlling for cuisine, and vice versa.

    A score is modelled as the overall mean plus a neighbourhood effect and a cuisine effect. `penalty`
    shrinks the effects of rare categories towards zero, like adding that many visits with the mean score.
    """
    group_totals = materialize(
        restaurant_scores(visits)
        .join(restaurants.dropna(subset=["nta", "cuisine_description"]), "camis")
        .groupBy("nta", "cuisine_description")
        .agg(
            F.sum("inspection_count").alias("inspection_count"),
            F.sum("score_total").alias("score_total"),
        )
    )
    overall_mean = group_totals.agg(pooled_mean()).first()[0] or 0.0
    examples = group_totals.select(
        array(
            concat(lit("nta="), "nta"), concat(lit("cuisine="), "cuisine_description")
        ).alias("terms"),
        (col("score_total") / col("inspection_count") - overall_mean).alias("label"),
        col("inspection_count").alias("weight"),
    )
    term_parts = split("term", "=", 2)
    return fit_additive(examples, penalty, max_terms).select(
        term_parts[0].alias("factor"),
        term_parts[1].alias("member"),
        col("weight").alias("total_inspections"),
        (col("effect") + overall_mean).alias("adjusted_score"),
    )


def estimate_violation_points(
    visits: DataFrame, penalty: float = 1, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Estimate the points that each violation code adds to a score, from `StarSchema.visits`.

    Visits with conflicting scores are excluded, since the correct score is unknown.
    """
    examples = (
        filter_scored_visits(visits)
        .filter(~col("has_score_conflict"))
        .groupBy(col("violation_codes").alias("terms"))
        .agg(avg("score").alias("label"), count("*").alias("weight"))
    )
    return fit_additive(materialize(examples), penalty, max_terms).toDF(
        "violation_code", "cited_visits", "points"
    )


def fit_additive(
    examples: DataFrame, penalty: float, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Fit a ridge regression of `label` on indicators for `terms`, weighted by `weight` and with no intercept.

    Returns each `term`, the total `weight` of its examples, and the `effect` that minimises the weighted
    squared errors plus `penalty` times the squared effects. `examples` is scanned several times. Every task
    holds all coefficients in memory, so exceeding `max_terms` distinct terms raises `DataError`. Terms are
    never dropped.

    MLlib scales its regularization by the standard deviation of the data. To apply exactly `penalty`, each
    term instead gets a pseudo-observation containing only that term, with label zero and weight `penalty`.
    """
    term_weights = materialize(
        examples.select(explode("terms").alias("term"), "weight")
        .groupBy("term")
        .agg(F.sum("weight").alias("weight"))
    )
    term_count = term_weights.count()
    if term_count > max_terms:
        raise DataError(
            f"{term_count} different terms are too many for an additive model with max_terms={max_terms}"
        )
    if term_count == 0:
        return term_weights.withColumn("effect", lit(0.0))

    # Rows with no terms add no error, but stop MLlib from dropping a term in every example as a constant feature.
    priors = term_weights.select(
        explode(array(array("term"), array())).alias("terms"),
        lit(0.0).alias("label"),
        lit(float(penalty)).alias("weight"),
    )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=term_count
    ).fit(priors)
    regression = LinearRegression(
        fitIntercept=False,
        weightCol="weight",
        maxIter=1000,
        tol=1e-14,
        aggregationDepth=4,
    )
    model = regression.fit(encoder.transform(examples.unionByName(priors)))
    effects = pa.table(
        {"term": encoder.vocabulary, "effect": model.coefficients.toArray()}
    )
    return term_weights.join(examples.sparkSession.createDataFrame(effects), "term")

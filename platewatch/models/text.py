"""Text classifiers that predict critical flags from violation descriptions and cuisines from trade names."""

from datetime import date

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from platewatch.functions.dates import date_literal, day_of
from platewatch.functions.text import words
from platewatch.models import DEFAULT_CUTOFF
from platewatch.models.binary import predict_probability
from platewatch.operators.joins import salted_lookup_join
from platewatch.schema import CRITICAL, NOT_CRITICAL, origin_columns
from platewatch.storage.workspace import materialize

# Pseudo-count of occurrences with another cuisine, which lowers the reliability of rare features.
_FEATURE_SMOOTHING = 3


def predict_critical_flags(
    silver: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a `predicted_flag` for each non-training row with a description, using only that text.

    The model is trained on rows dated before `cutoff` that are labelled critical or not critical.
    Predictions for the remaining rows can be used to impute missing flags and cross-check existing ones.
    """
    origin_cols = origin_columns(silver.columns)
    is_labelled = col("critical_flag").isin(CRITICAL, NOT_CRITICAL)
    is_training = coalesce(
        is_labelled & (day_of("inspection_date") < date_literal(cutoff)), lit(False)
    )
    violations = materialize(
        silver.dropna(subset="violation_description").select(
            *origin_cols,
            "critical_flag",
            col("violation_description").alias("text"),
            is_training.alias("is_example")
        )
    )
    training = materialize(
        violations.filter("is_example")
        .groupBy("text", (col("critical_flag") == CRITICAL).cast("int").alias("label"))
        .agg(count("*").alias("weight"))
    )
    inference_rows = violations.filter("NOT is_example")
    predictions = predict_probability(
        _add_hashed_ngram_features(training),
        _add_hashed_ngram_features(inference_rows),
        "chance",
        regParam=0.05,
        maxIter=15,
    )
    flag = when(col("chance") >= 0.5, CRITICAL).otherwise(NOT_CRITICAL)
    return predictions.select(
        *origin_cols, "critical_flag", flag.alias("predicted_flag")
    )


def predict_cuisines(training: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Fit a model on `training` and add a `predicted_cuisine` to `restaurants` based on `dba`.

    The model is a decision list (Yarowsky, 1994). Features are the name's tokens and, to match chains,
    the full name. Each feature maps to its most frequent cuisine, and the most reliable feature
    determines the prediction. Names with no known features fall back to the most common cuisine.

    The model is a DataFrame with one row per feature, so it scales to any vocabulary size and each
    feature joins to a single row rather than one per cuisine. Both inputs are read several times.
    """
    top_cuisine = min_by(
        "cuisine_description", struct(-col("count"), "cuisine_description")
    )
    rules = (
        _explode_name_features(training)
        .groupBy("clue", "cuisine_description")
        .count()
        .groupBy("clue")
        .agg(
            top_cuisine.alias("suggests"),
            (F.max("count") / (F.sum("count") + _FEATURE_SMOOTHING)).alias(
                "reliability"
            ),
        )
    )
    fallback_cuisine = (
        training.groupBy("cuisine_description").count().agg(top_cuisine).scalar()
    )
    prediction = coalesce(
        max_by("suggests", struct("reliability", "clue")), fallback_cuisine
    )
    return (
        salted_lookup_join(
            _explode_name_features(restaurants), rules, ["clue"], spread_by=["camis"]
        )
        .groupBy(*restaurants.columns)
        .agg(prediction.alias("predicted_cuisine"))
    )


def _add_hashed_ngram_features(df: DataFrame) -> DataFrame:
    """Add a binary `features` vector of the hashed unigrams and bigrams in `text`."""
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        df.withColumn("words", words(col("text")))
    )
    hasher = HashingTF(
        inputCol="phrases", outputCol="features", numFeatures=2**15, binary=True
    )
    return hasher.transform(
        with_bigrams.withColumn("phrases", concat("words", "pairs"))
    )


def _explode_name_features(restaurants: DataFrame) -> DataFrame:
    tokens = words(col("dba"))
    features = array_distinct(array_append(tokens, array_join(tokens, " ")))
    return restaurants.withColumn("clue", explode(features))

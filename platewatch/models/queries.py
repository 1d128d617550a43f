"""Model entry points. Each takes a Spark session and a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, right

from platewatch.models import effects, forecast, risk, segments, text, topics
from platewatch.plans.gold import StarSchema
from platewatch.storage.workspace import materialize


def adjusted_area_cuisine_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate neighbourhood and cuisine effects on the score, each controlling for the other."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return effects.estimate_area_and_cuisine_effects(star.visits, star.dim_restaurant)


def violation_point_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many points each violation code contributes to the score."""
    return effects.estimate_violation_points(
        StarSchema.of_snapshot(spark, data_dir).visits
    )


def next_visit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a bad score and the actual outcome for each recent visit."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return risk.predict_next_visit_risk(star.visits, star.dim_restaurant)


def critical_flag_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the critical flag from the violation description for recent, undated and unlabelled rows."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return text.predict_critical_flags(
        star.silver("violation_description", "critical_flag", "inspection_date")
    )


def cuisine_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cuisine from the trade name for restaurants with a missing cuisine.

    Restaurants whose permit ends in 0 or 5 form a holdout set and are also predicted, to measure accuracy.
    """
    restaurants = StarSchema.of_snapshot(spark, data_dir).dim_restaurant
    named_restaurants = materialize(
        restaurants.select("camis", "dba", "cuisine_description").dropna(subset="dba")
    )
    should_predict = right("camis", lit(1)).isin("0", "5") | isnull(
        "cuisine_description"
    )
    return text.predict_cuisines(
        named_restaurants.filter(~should_predict),
        named_restaurants.filter(should_predict),
    ).drop("dba")


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into five segments by inspection history."""
    return segments.segment_restaurants(StarSchema.of_snapshot(spark, data_dir).visits)


def borough_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six months of forecast and actual mean scores for each borough."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return forecast.forecast_borough_scores(star.visits, star.dim_restaurant)


def violation_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from violation descriptions and return each cuisine's topic distribution."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return topics.compute_cuisine_topics(
        star.silver("violation_description", "violation_code", "cuisine_description")
    )

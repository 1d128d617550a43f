"""Expose stage: reports on the worst-scoring boroughs, cuisines and restaurants, and on score trends.

Rankings use unrounded means. Ties are broken by name or permit number in ascending lexicographic order.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from platewatch.functions.dates import start_of_day, truncate_to_month
from platewatch.functions.numbers import percentage, round_half_even
from platewatch.operators.columns import add_missing_columns
from platewatch.operators.ranking import order_by_list, rolling_mean, top_k
from platewatch.plans.lake import Lake
from platewatch.plans.scores import (
    grade_count_aggregates,
    pooled_mean,
    restaurant_scores,
    filter_scored_visits,
)
from platewatch.schema import BOROUGHS, RESTAURANT_LABELS
from platewatch.session import run_concurrently
from platewatch.storage.writers import WriteResult, write_report

# Minimum number of scored visits required to report a group's mean.
MIN_CUISINE_VISITS = 50
MIN_RESTAURANT_VISITS = 3
MIN_MONTH_VISITS = 10

REPORT_ROW_LIMIT = 20


def borough_summary(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the mean score, visit count and grade distribution for the five boroughs.

    The denominator of `grade_a_pct` is all scored visits in the borough.
    """
    grade_aggregates = grade_count_aggregates()
    borough_stats = (
        restaurant_scores(visits, **grade_aggregates)
        .join(restaurants, "camis")
        .groupBy("boro")
        .agg(
            round_half_even(pooled_mean(), 2).alias("avg_score"),
            F.sum("inspection_count").alias("total_inspections"),
            *[F.sum(name).alias(name) for name in grade_aggregates],
        )
    )
    grade_a_pct = percentage(col("grade_a_count"), col("total_inspections"))
    return order_by_list(borough_stats, "boro", BOROUGHS).withColumn(
        "grade_a_pct", round_half_even(grade_a_pct, 1)
    )


def cuisine_summary(
    fact: DataFrame,
    restaurants: DataFrame,
    min_visits: int = MIN_CUISINE_VISITS,
    length: int = REPORT_ROW_LIMIT,
) -> DataFrame:
    """Return the cuisines with the worst mean score, along with their critical violations per 100 visits."""
    critical_count = F.sum("critical_violation_count")
    worst = _worst_cuisines(
        fact, restaurants, min_visits, length, critical_violation_count=critical_count
    )
    critical_rate = percentage(
        col("critical_violation_count"), col("total_inspections")
    )
    return worst.withColumn("critical_rate_pct", round_half_even(critical_rate, 1))


def cuisine_risk_chart(
    visits: DataFrame,
    restaurants: DataFrame,
    min_visits: int = MIN_CUISINE_VISITS,
    num_bars: int = 15,
) -> DataFrame:
    """Return the worst cuisines in ascending order of mean score, for a horizontal bar chart."""
    worst = _worst_cuisines(visits, restaurants, min_visits, num_bars).select(
        "cuisine_description", "avg_score"
    )
    return top_k(worst, ["avg_score", "cuisine_description"], num_bars)


def rankable_restaurants(
    visits: DataFrame, restaurants: DataFrame, min_visits: int = MIN_RESTAURANT_VISITS
) -> DataFrame:
    """Return scores for restaurants with a non-null name, borough and cuisine and at least `min_visits` scored visits."""
    scores = restaurant_scores(visits, max_score=F.max("score")).filter(
        col("inspection_count") >= min_visits
    )
    return scores.join(
        restaurants.select("camis", *RESTAURANT_LABELS).dropna(), "camis"
    )


def worst_restaurants(
    visits: DataFrame,
    restaurants: DataFrame,
    min_visits: int = MIN_RESTAURANT_VISITS,
    length: int = REPORT_ROW_LIMIT,
) -> DataFrame:
    """Return the restaurants with the worst mean score."""
    worst = top_k(
        rankable_restaurants(visits, restaurants, min_visits),
        [desc("avg_score"), "camis"],
        length,
    )
    avg_score = round_half_even(col("avg_score"), 2).alias("avg_score")
    return worst.select(
        "position",
        "camis",
        *RESTAURANT_LABELS,
        avg_score,
        "inspection_count",
        "max_score",
    )


def monthly_trend(visits: DataFrame, min_visits: int = MIN_MONTH_VISITS) -> DataFrame:
    """Return the mean score and its rolling mean for each month with at least `min_visits` scored visits.

    The rolling window spans 12 rows, not 12 calendar months, and requires at least 6 rows.
    """
    monthly_stats = (
        filter_scored_visits(visits)
        .groupBy(truncate_to_month("inspection_date").alias("year_month"))
        .agg(avg("score").alias("avg_score"), count("*").alias("inspection_count"))
        .filter(col("inspection_count") >= min_visits)
    )
    return monthly_stats.withColumns(
        {
            "year_month_dt": start_of_day(col("year_month")),
            "rolling_avg": rolling_mean("avg_score", "year_month", rows=12, min_rows=6),
        }
    )


def build_reports(lake: Lake) -> list[WriteResult]:
    """Build the four reports from the stored Gold tables, overwriting each as a single sorted CSV file."""
    lake.require("fact_inspections", "dim_restaurant", "dim_cuisine")
    fact = lake.read("fact_inspections")
    restaurants = add_missing_columns(lake.read("dim_restaurant"), RESTAURANT_LABELS)
    reports = [
        (borough_summary(fact, restaurants), lake.path("borough_summary"), "position"),
        (cuisine_summary(fact, restaurants), lake.path("cuisine_summary"), "position"),
        (
            worst_restaurants(fact, restaurants),
            lake.path("worst_restaurants"),
            "position",
        ),
        (monthly_trend(fact), lake.path("monthly_trend"), "year_month"),
    ]
    return run_concurrently(
        lake.spark, *[partial(write_report, *report) for report in reports]
    )


def _worst_cuisines(
    visits: DataFrame,
    restaurants: DataFrame,
    min_visits: int,
    length: int,
    **additive_measures: Column
) -> DataFrame:
    cuisine_stats = (
        restaurant_scores(visits, **additive_measures)
        .join(restaurants.dropna(subset="cuisine_description"), "camis")
        .groupBy("cuisine_description")
        .agg(
            pooled_mean().alias("avg_score"),
            F.sum("inspection_count").alias("total_inspections"),
            *[F.sum(name).alias(name) for name in additive_measures],
        )
        .filter(col("total_inspections") >= min_visits)
    )
    worst = top_k(cuisine_stats, [desc("avg_score"), "cuisine_description"], length)
    return worst.withColumn("avg_score", round_half_even(col("avg_score"), 2))

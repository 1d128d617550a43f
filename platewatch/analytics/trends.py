"""Score and grade trends by month, year and restaurant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    max_by,
    rank,
    regr_slope,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from platewatch.functions.dates import day_of, truncate_to_month
from platewatch.functions.numbers import percentage
from platewatch.functions.rows import alias_columns
from platewatch.operators.series import forward_fill_months, trailing_months_window
from platewatch.operators.sketches import distinct_sketch
from platewatch.plans.reports import MIN_MONTH_VISITS
from platewatch.plans.scores import (
    grade_count_aggregates,
    filter_graded_visits,
    pooled_mean,
    restaurant_scores,
    filter_scored_visits,
)
from platewatch.schema import BOROUGHS, LETTER_GRADES
from platewatch.storage.workspace import materialize


def compute_grade_trend(
    visits: DataFrame, min_visits: int = MIN_MONTH_VISITS
) -> DataFrame:
    """Compute the monthly grade distribution of scored visits, excluding months below `min_visits`."""
    return (
        filter_scored_visits(visits)
        .groupBy(truncate_to_month("inspection_date").alias("year_month"))
        .agg(
            count("*").alias("inspection_count"),
            *alias_columns(grade_count_aggregates()),
            count_if(~col("grade").isin(*LETTER_GRADES)).alias("other_grade_count"),
            count_if(isnull("grade")).alias("ungraded_count"),
        )
        .filter(col("inspection_count") >= min_visits)
        .withColumn(
            "grade_a_pct", percentage(col("grade_a_count"), col("inspection_count"))
        )
    )


def aggregate_by_borough_month(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate scored visits into a monthly `inspection_count` and `score_total` for each of the five boroughs."""
    return (
        restaurant_scores(
            visits, truncate_to_month("inspection_date").alias("year_month")
        )
        .join(restaurants.filter(col("boro").isin(*BOROUGHS)), "camis")
        .groupBy("boro", "year_month")
        .agg(
            F.sum("inspection_count").alias("inspection_count"),
            F.sum("score_total").alias("score_total"),
        )
    )


def compute_borough_trend(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute each borough's monthly mean score and visit-weighted 12-month rolling mean, including empty months."""
    monthly_totals = forward_fill_months(
        aggregate_by_borough_month(visits, restaurants), ["boro"], "year_month"
    ).withColumns(
        {
            name: when(col("filled"), 0).otherwise(col(name))
            for name in ("inspection_count", "score_total")
        }
    )
    trailing_window = trailing_months_window(["boro"], "year_month", 12)
    rolling_count = F.sum("inspection_count").over(trailing_window)
    return monthly_totals.select(
        "boro",
        "year_month",
        "inspection_count",
        try_divide("score_total", "inspection_count").alias("avg_score"),
        rolling_count.alias("rolling_count"),
        try_divide(F.sum("score_total").over(trailing_window), rolling_count).alias(
            "rolling_avg"
        ),
    )


def compute_cuisine_year_over_year(
    visits: DataFrame, restaurants: DataFrame, min_visits: int = 10
) -> DataFrame:
    """Compute each cuisine's yearly mean score, rank and year-over-year `direction`."""
    yearly_scores = (
        restaurant_scores(visits, year("inspection_date").alias("year"))
        .join(restaurants.dropna(subset="cuisine_description"), "camis")
        .groupBy("cuisine_description", "year")
        .agg(
            F.sum("inspection_count").alias("inspection_count"),
            pooled_mean().alias("avg_score"),
        )
        .filter(col("inspection_count") >= min_visits)
    )
    previous_year_window = (
        Window.partitionBy("cuisine_description").orderBy("year").rangeBetween(-1, -1)
    )
    current = col("avg_score")
    previous = col("previous_avg_score")
    return (
        yearly_scores.withColumn(
            "year_rank", rank().over(Window.partitionBy("year").orderBy(current.desc()))
        )
        .withColumn("previous_avg_score", F.max(current).over(previous_year_window))
        .withColumn(
            "direction",
            when(current > previous, "worse")
            .when(current < previous, "better")
            .when(current == previous, "same"),
        )
    )


def compute_score_slopes(visits: DataFrame, min_visits: int = 3) -> DataFrame:
    """Compute each restaurant's least-squares score slope in points per year. Positive means worsening scores."""
    visit_day = day_of("inspection_date")
    return (
        filter_scored_visits(visits)
        .groupBy("camis")
        .agg(
            count("*").alias("inspection_count"),
            F.min(visit_day).alias("first_day"),
            F.max(visit_day).alias("last_day"),
            (regr_slope("score", unix_date(visit_day)) * 365).alias("points_per_year"),
        )
        .filter(
            (col("inspection_count") >= min_visits)
            & (col("first_day") < col("last_day"))
        )
    )


def count_active_grades(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count restaurants by borough and active letter grade at each month end.

    A grade stays active until the next one replaces it. To avoid a row per restaurant per month, each grade
    event emits +1 for the new grade and -1 for the previous one, and counts are the running sum of these deltas.
    """
    grade_events = (
        filter_graded_visits(visits)
        .groupBy("camis", truncate_to_month("inspection_date").alias("year_month"))
        .agg(
            max_by("grade", struct("inspection_date", "inspection_type")).alias("given")
        )
        .withColumn(
            "ended",
            lag("given").over(Window.partitionBy("camis").orderBy("year_month")),
        )
        .join(restaurants.select("camis", "boro"), "camis")
    )
    deltas = materialize(
        grade_events.select(
            "year_month",
            "boro",
            expr("stack(2, given, 1, ended, -1) AS (grade, change)"),
        )
        .dropna(subset="grade")
        .groupBy("year_month", "boro", "grade")
        .agg(F.sum("change").alias("change"))
    )
    active_count = F.sum("change").over(
        Window.partitionBy("boro", "grade").orderBy("year_month")
    )
    last_month = deltas.select(F.max("year_month")).scalar()
    return (
        forward_fill_months(
            deltas.withColumn("restaurants", active_count),
            ["boro", "grade"],
            "year_month",
            until=last_month,
        )
        .filter(col("restaurants") > 0)
        .select("year_month", "boro", "grade", "restaurants")
    )


def estimate_trailing_year_restaurants(
    visits: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Compute trailing-year visit counts and approximate distinct restaurant counts by borough and month.

    Estimates cover restaurants inspected and restaurants cited for a critical violation. Distinct counts are
    not additive across months, so monthly HyperLogLog sketches are merged over a 12-month window.
    `visits` must include the `has_critical` column from `StarSchema.visits`.
    """
    monthly_sketches = (
        visits.groupBy(
            "camis", truncate_to_month("inspection_date").alias("year_month")
        )
        .agg(count("*").alias("visits"), bool_or("has_critical").alias("has_critical"))
        .join(restaurants, "camis")
        .groupBy("boro", "year_month")
        .agg(
            F.sum("visits").alias("visits"),
            distinct_sketch(col("camis")).alias("inspected"),
            distinct_sketch(when(col("has_critical"), col("camis"))).alias("critical"),
        )
    )
    trailing_window = trailing_months_window(["boro"], "year_month", 12)
    estimates = [
        hll_sketch_estimate(hll_union_agg(name).over(trailing_window)).alias(
            f"{name}_estimate"
        )
        for name in ("inspected", "critical")
    ]
    return monthly_sketches.select(
        "boro",
        "year_month",
        F.sum("visits").over(trailing_window).alias("visits"),
        *estimates,
    )

"""Analytics query entry points. Each takes a Spark session and a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.analytics import (
    cube,
    cuisines,
    history,
    permits,
    places,
    rankings,
    sequences,
    trends,
    violations,
)
from platewatch.plans.gold import StarSchema, enrich_visits
from platewatch.plans.reports import cuisine_summary


def neighborhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by mean inspection score, worst first."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return rankings.rank_neighborhoods(star.fact_inspections, star.dim_restaurant)


def restaurant_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all restaurants by mean inspection score, worst first."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return rankings.rank_restaurants(star.visits, star.dim_restaurant)


def worst_per_borough_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three worst restaurants per borough and cuisine, with the peer group's mean score."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return rankings.find_worst_in_peer_groups(star.visits, star.dim_restaurant)


def chain_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspection metrics and the worst branch for each chain, matched by trade name."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return rankings.build_chain_scorecard(star.visits, star.dim_restaurant)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quartiles and upper-tail percentiles for each cuisine."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return rankings.estimate_score_quantiles(
        enrich_visits(star.visits, star.dim_restaurant, star.busy_restaurants)
    )


def star_score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, restaurants and scores by every combination of borough, cuisine and year."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return cube.build_score_cube(
        star.fact_inspections, star.dim_restaurant, star.dim_cuisine
    )


def grade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of letter grades."""
    return trends.compute_grade_trend(StarSchema.of_snapshot(spark, data_dir).visits)


def borough_trend_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly scores per borough, with a rolling mean over 12 calendar months."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return trends.compute_borough_trend(star.visits, star.dim_restaurant)


def cuisine_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cuisine's mean score year over year."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return trends.compute_cuisine_year_over_year(star.visits, star.dim_restaurant)


def restaurant_score_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of each restaurant's scores, in points per year."""
    return trends.compute_score_slopes(StarSchema.of_snapshot(spark, data_dir).visits)


def grades_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurants by borough and active letter grade at each month end."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return trends.count_active_grades(star.visits, star.dim_restaurant)


def approx_restaurants_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct restaurants inspected and cited over the trailing year, by borough and month."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return trends.estimate_trailing_year_restaurants(star.visits, star.dim_restaurant)


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize letter grade transitions between consecutive graded visits."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return sequences.compute_grade_transitions(star.visits, star.dim_restaurant)


def follow_up_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each initial visit to its follow-up and compute the score change."""
    return sequences.compute_follow_up_outcomes(
        StarSchema.of_snapshot(spark, data_dir).visits
    )


def critical_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of at least three consecutive scored visits with a critical violation."""
    return sequences.find_critical_streaks(
        StarSchema.of_snapshot(spark, data_dir).fact_inspections
    )


def top_violations_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most cited violations per cuisine, with their lift relative to all cuisines."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return violations.find_top_violations_by_cuisine(star.visits, star.dim_restaurant)


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which each violation is cited again at the next scored visit."""
    return violations.compute_repeat_violation_rates(
        StarSchema.of_snapshot(spark, data_dir).visits
    )


def violation_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four violations cited in the same visit."""
    return violations.find_violation_itemsets(
        StarSchema.of_snapshot(spark, data_dir).visits
    )


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each restaurant's name, borough and cuisine."""
    return history.build_restaurant_history(
        StarSchema.of_snapshot(spark, data_dir).rows
    )


def visits_as_of_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to its restaurant's attributes as of the inspection date."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return history.join_history_as_of_visit(
        star.visits, history.build_restaurant_history(star.rows)
    )


def nearby_restaurant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's mean score with that of other restaurants within 100 metres."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return places.compute_nearby_scores(
        places.get_geolocated_scores(star.visits, star.dim_restaurant)
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters of restaurants with poor scores."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return places.find_hotspots(
        places.get_geolocated_scores(star.visits, star.dim_restaurant)
    )


def linked_permit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group permits linked by shared phones or addresses, with each group's size and mean score."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return permits.find_linked_permit_groups(star.visits, star.dim_restaurant)


def cuisine_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cuisine spelling to the most frequent spelling within an edit distance of one."""
    return cuisines.find_spelling_variants(
        StarSchema.of_snapshot(spark, data_dir).silver("cuisine_description")
    )


def normalized_cuisine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cuisine summary after normalizing misspelled cuisines to their canonical spelling."""
    star = StarSchema.of_snapshot(spark, data_dir)
    restaurants = cuisines.normalize_cuisine_spellings(
        star.dim_restaurant, cuisine_spelling_variants(spark, data_dir)
    )
    return cuisine_summary(star.fact_inspections, restaurants)

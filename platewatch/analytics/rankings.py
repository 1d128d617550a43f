"""Neighbourhood and restaurant rankings, chain scorecards, and score percentiles by cuisine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    inline,
    isnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from platewatch.functions.numbers import percentage
from platewatch.functions.text import match_key
from platewatch.operators.joins import salted_lookup_join
from platewatch.operators.ordered import add_global_row_number
from platewatch.operators.ranking import top_k_per_group
from platewatch.plans.reports import MIN_RESTAURANT_VISITS, rankable_restaurants
from platewatch.plans.scores import pooled_mean, restaurant_scores, filter_scored_visits
from platewatch.storage.workspace import materialize


def rank_neighborhoods(
    fact: DataFrame, restaurants: DataFrame, min_visits: int = 50
) -> DataFrame:
    """Rank neighbourhoods with at least `min_visits` scored visits by mean score, worst first.

    The median is exact and is computed from score frequencies rather than by collecting every score.
    """
    neighborhood_stats = (
        restaurant_scores(fact, "score", critical=F.sum("critical_violation_count"))
        .join(restaurants.select("camis", "nta").dropna(), "camis")
        .groupBy("nta")
        .agg(
            count_distinct("camis").alias("restaurants"),
            F.sum("inspection_count").alias("total_inspections"),
            pooled_mean().alias("avg_score"),
            F.percentile("score", 0.5, col("inspection_count")).alias("median_score"),
            percentage(F.sum("critical"), F.sum("inspection_count")).alias(
                "critical_rate_pct"
            ),
        )
        .filter(col("total_inspections") >= min_visits)
    )
    ranked = add_global_row_number(
        neighborhood_stats, [desc("avg_score"), "nta"], "position"
    )
    return ranked.withColumn("position", col("position").cast("int"))


def rank_restaurants(
    visits: DataFrame, restaurants: DataFrame, min_visits: int = MIN_RESTAURANT_VISITS
) -> DataFrame:
    """Rank all restaurants by mean score, worst first. Those below `min_visits` get a null mean and sort last.

    `position` is a unique row number, while restaurants with equal means share a `score_rank`.
    """
    scores = restaurants.select("camis").join(
        restaurant_scores(visits), "camis", "left"
    )
    restaurant_stats = scores.select(
        "camis",
        zeroifnull("inspection_count").alias("inspection_count"),
        when(col("inspection_count") >= min_visits, col("avg_score")).alias(
            "avg_score"
        ),
    )
    numbered = add_global_row_number(
        restaurant_stats, [desc_nulls_last("avg_score"), "camis"], "position"
    )
    scored = numbered.dropna(subset="avg_score")
    score_ranks = scored.groupBy("avg_score").agg(F.min("position").alias("score_rank"))
    ranked = salted_lookup_join(scored, score_ranks, ["avg_score"], spread_by=["camis"])
    return ranked.unionByName(
        numbered.filter(isnull("avg_score")), allowMissingColumns=True
    )


def find_worst_in_peer_groups(
    visits: DataFrame, restaurants: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return the `top_k` worst restaurants per borough and cuisine, with the full peer group's mean score."""
    group_cols = ["boro", "cuisine_description"]
    candidates = materialize(rankable_restaurants(visits, restaurants))
    peer_averages = candidates.groupBy(*group_cols).agg(
        pooled_mean().alias("peer_avg_score")
    )
    worst_restaurants = top_k_per_group(
        candidates, group_cols, [desc("avg_score"), "camis"], top_k
    )
    return worst_restaurants.join(peer_averages, group_cols).select(
        *group_cols,
        "position",
        "camis",
        "dba",
        "avg_score",
        "inspection_count",
        "peer_avg_score"
    )


def build_chain_scorecard(
    visits: DataFrame, restaurants: DataFrame, min_branches: int = 5
) -> DataFrame:
    """Return metrics and the worst branch for each chain with at least `min_branches` scored branches.

    Chains are matched by trade name, ignoring case and spacing.
    """
    worst_first = struct(-col("avg_score"), col("camis"))
    return (
        restaurant_scores(visits)
        .join(restaurants.dropna(subset="dba"), "camis")
        .groupBy(match_key(col("dba")).alias("chain_name"))
        .agg(
            count("*").alias("restaurants"),
            F.sum("inspection_count").alias("total_inspections"),
            pooled_mean().alias("avg_score"),
            min_by("camis", worst_first).alias("worst_camis"),
            F.max("avg_score").alias("worst_avg_score"),
        )
        .filter(col("restaurants") >= min_branches)
    )


def estimate_score_quantiles(
    enriched_visits: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate score percentiles for each cuisine, with a rank error of at most 0.1%."""
    estimates = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return (
        filter_scored_visits(enriched_visits)
        .dropna(subset="cuisine_description")
        .groupBy("cuisine_description")
        .agg(count("*").alias("total_inspections"), estimates.alias("score_estimate"))
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "cuisine_description",
            "total_inspections",
            inline(arrays_zip("percent", "score_estimate")),
        )
        .select("cuisine_description", "percent", "total_inspections", "score_estimate")
    )

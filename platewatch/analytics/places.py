"""Geospatial analysis of inspection scores, independent of administrative boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from platewatch.functions.numbers import to_double
from platewatch.operators.joins import find_hot_keys_from_counts, salted_lookup_join
from platewatch.operators.spatial import (
    COORDINATE_COLUMNS,
    density_clusters,
    totals_within,
)
from platewatch.plans.scores import restaurant_scores
from platewatch.storage.workspace import materialize


def get_geolocated_scores(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the mean score and coordinates of each scored restaurant with a valid location.

    The source encodes missing coordinates as (0, 0), so those rows are excluded.
    """
    coordinates = restaurants.select(
        "camis", *[to_double(col(name)).alias(name) for name in COORDINATE_COLUMNS]
    )
    abs_lat, abs_lon = map(F.abs, COORDINATE_COLUMNS)
    valid_coordinates = coordinates.filter(
        (abs_lat <= 90) & (abs_lon <= 180) & (abs_lat + abs_lon > 0)
    )
    return (
        restaurant_scores(visits)
        .select("camis", "avg_score")
        .join(valid_coordinates, "camis")
    )


def compute_nearby_scores(
    geo_scores: DataFrame, radius_metres: float = 100
) -> DataFrame:
    """Return each restaurant's mean score with the count and mean score of its neighbours within the radius."""
    geo_scores = materialize(geo_scores)
    # Sum as decimal to avoid precision loss when a restaurant's own very large score is subtracted from the total.
    score = col("avg_score").cast("decimal(32,13)")
    site_totals = materialize(
        geo_scores.groupBy(*COORDINATE_COLUMNS).agg(
            count("*").alias("places"), F.sum(score).alias("scores")
        )
    )
    nearby_totals = totals_within(
        site_totals, site_totals, radius_metres, ["places", "scores"]
    )
    neighbor_count = col("places") - 1
    return salted_lookup_join(
        geo_scores,
        nearby_totals,
        COORDINATE_COLUMNS,
        ["camis"],
        find_hot_keys_from_counts(site_totals, COORDINATE_COLUMNS, "places"),
    ).select(
        "camis",
        "avg_score",
        neighbor_count.alias("neighbors"),
        try_divide((col("scores") - score).cast("double"), neighbor_count).alias(
            "neighbor_avg_score"
        ),
    )


def find_hotspots(
    geo_scores: DataFrame,
    min_score: float = 20,
    radius_metres: float = 200,
    min_points: int = 4,
) -> DataFrame:
    """Find density-based clusters of restaurants whose mean score is at least `min_score`."""
    return density_clusters(
        geo_scores.filter(col("avg_score") >= min_score),
        "camis",
        radius_metres,
        min_points,
    )

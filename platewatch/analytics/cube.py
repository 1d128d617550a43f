"""OLAP cube of visit metrics by borough, cuisine and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    grouping_id,
    try_divide,
    when,
    year,
)

_CUBE_DIMENSIONS = ("boro", "cuisine_id", "year")
_ADDITIVE_MEASURES = ("visits", "scored_visits", "score_total", "critical_violations")


def build_score_cube(
    fact: DataFrame, restaurants: DataFrame, cuisines: DataFrame
) -> DataFrame:
    """Aggregate visit metrics over every grouping set of `boro`, `cuisine_id` and `year`.

    `level` is the grouping ID: a bitmask of the rolled-up dimensions (4, 2 and 1, respectively). It
    distinguishes a subtotal from a null cuisine.

    The cube runs on pre-aggregated rows rather than individual visits, but restaurant counts are exact.
    Each restaurant has one borough and one cuisine, so counts are additive across those dimensions. When
    years are rolled up, each restaurant is counted only in its first year.
    """
    measure_sums = [F.sum(name).alias(name) for name in _ADDITIVE_MEASURES]
    base_aggregates = (
        fact.groupBy("camis", year("inspection_date").alias("year"))
        .agg(
            count("*").alias("visits"),
            count("score").alias("scored_visits"),
            F.sum(col("score").cast("double")).alias("score_total"),
            F.sum("critical_violation_count").alias("critical_violations"),
        )
        .withColumn(
            "is_first_year",
            col("year") == F.min("year").over(Window.partitionBy("camis")),
        )
        .join(restaurants, "camis")
        .groupBy("boro", "cuisine_description", "year")
        .agg(
            count("*").alias("active"),
            count_if("is_first_year").alias("newcomers"),
            *measure_sums,
        )
        .join(cuisines, "cuisine_description", "left")
    )
    cube = base_aggregates.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("level"),
        when(grouping("year") == 1, F.sum("newcomers"))
        .otherwise(F.sum("active"))
        .alias("restaurants"),
        *measure_sums,
    )
    avg_score = try_divide("score_total", "scored_visits").alias("avg_score")
    return cube.select(
        "level",
        *_CUBE_DIMENSIONS,
        "visits",
        "scored_visits",
        "restaurants",
        avg_score,
        "critical_violations",
    )

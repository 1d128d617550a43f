"""Per-restaurant score aggregation, the first step of every report that needs restaurant attributes.

Pre-aggregating reduces each restaurant to one row, regardless of its visit count. The subsequent join
has no skew and needs no extra shuffle, because both sides are already partitioned by `camis`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide

from platewatch.functions.aggregates import count_equal
from platewatch.functions.rows import alias_columns
from platewatch.schema import LETTER_GRADES


def filter_scored_visits(visits: DataFrame) -> DataFrame:
    """Return visits with a non-null score."""
    return visits.filter(isnotnull("score"))


def filter_graded_visits(visits: DataFrame) -> DataFrame:
    """Return visits whose grade exactly matches one of the letter grades."""
    return visits.filter(col("grade").isin(*LETTER_GRADES))


def restaurant_scores(
    visits: DataFrame, *by: Column | str, **measures: Column
) -> DataFrame:
    """Compute `inspection_count`, `score_total` and `avg_score` over scored visits, per restaurant and `by`.

    Scores are summed as doubles, which are exact for realistic totals and do not overflow on extreme values.
    """
    return (
        filter_scored_visits(visits)
        .groupBy("camis", *by)
        .agg(
            count("*").alias("inspection_count"),
            F.sum(col("score").cast("double")).alias("score_total"),
            *alias_columns(measures),
        )
        .withColumn("avg_score", try_divide("score_total", "inspection_count"))
    )


def pooled_mean() -> Column:
    """Return an aggregate for the mean score across `restaurant_scores` rows, weighted by visit count."""
    return try_divide(F.sum("score_total"), F.sum("inspection_count"))


def grade_count_aggregates() -> dict[str, Column]:
    """Return the `grade_a_count`, `grade_b_count` and `grade_c_count` aggregates."""
    return {
        f"grade_{grade.lower()}_count": count_equal(col("grade"), grade)
        for grade in LETTER_GRADES
    }

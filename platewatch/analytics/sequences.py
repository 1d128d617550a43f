"""Sequence analysis of each restaurant's consecutive visits.

A blanket permit can have an unbounded number of visits. To avoid partition skew, these functions use the
sliced operators in `operators.ordered` instead of a window partitioned only by restaurant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from platewatch.functions.dates import day_of, days_between
from platewatch.operators.joins import find_hot_keys, salted_lookup_join
from platewatch.operators.ordered import (
    as_of_join,
    previous_non_null,
    add_running_aggregates,
    total,
)
from platewatch.plans.scores import filter_graded_visits, filter_scored_visits
from platewatch.schema import VISIT_KEY, VISIT_ORDER


def compute_grade_transitions(visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute the count, share and mean elapsed days of each letter grade transition, by borough."""
    lagged_visits = add_running_aggregates(
        filter_graded_visits(visits).select(*VISIT_KEY, "grade"),
        ["camis"],
        VISIT_ORDER,
        from_grade=previous_non_null(col("grade")),
        from_date=previous_non_null(col("inspection_date")),
    )
    transition_totals = (
        lagged_visits.dropna(subset="from_grade")
        .groupBy("camis", "from_grade", col("grade").alias("to_grade"))
        .agg(
            count("*").alias("transitions"),
            F.sum(days_between("from_date", "inspection_date")).alias("days"),
        )
        .join(restaurants, "camis")
        .groupBy("boro", "from_grade", "to_grade")
        .agg(F.sum("transitions").alias("transitions"), F.sum("days").alias("days"))
    )
    transition_count = col("transitions")
    from_grade_total = F.sum(transition_count).over(
        Window.partitionBy("boro", "from_grade")
    )
    ratios = {
        "share": transition_count / from_grade_total,
        "avg_days": col("days") / transition_count,
    }
    return transition_totals.withColumns(ratios).drop("days")


def compute_follow_up_outcomes(visits: DataFrame, max_days: int = 180) -> DataFrame:
    """Match each scored initial visit to the earliest scored follow-up on a later day, within `max_days`."""
    visits = filter_scored_visits(visits).select(*VISIT_KEY, "score")
    visit_day = day_of("inspection_date")
    follow_ups = (
        visits.filter(col("inspection_type").endswith("Follow-up"))
        .groupBy("camis", visit_day.alias("day"))
        .agg(
            F.min("inspection_date").alias("date"),
            min_by("score", struct(*VISIT_ORDER)).alias("score"),
        )
    )
    initial_visits = visits.filter(col("inspection_type").endswith("First visit"))
    joined = as_of_join(
        initial_visits,
        follow_ups,
        ["camis"],
        visit_day,
        col("day"),
        "next",
        forward=True,
        allow_equal=False,
    )
    days_to_follow_up = datediff("next.day", visit_day)
    return joined.withColumn(
        "next", when(days_to_follow_up <= max_days, col("next"))
    ).select(
        *VISIT_KEY,
        "score",
        col("next.date").alias("follow_up_date"),
        col("next.score").alias("follow_up_score"),
        days_to_follow_up.alias("days_between"),
        try_subtract("next.score", "score").alias("score_change"),
    )


def find_critical_streaks(fact: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least `min_length` consecutive scored visits with a critical violation.

    Uses gaps and islands: visits in a streak share the same running count of non-critical visits. A streak
    is `ongoing` if it includes the restaurant's latest scored visit.
    """
    is_critical = col("critical_violation_count") > 0
    numbered_visits = add_running_aggregates(
        filter_scored_visits(fact).select(*VISIT_KEY, "critical_violation_count"),
        ["camis"],
        VISIT_ORDER,
        visit_no=total(lit(1)),
        breaks=total((~is_critical).cast("int")),
    )
    streaks = (
        numbered_visits.filter(is_critical)
        .groupBy("camis", "breaks")
        .agg(
            F.min("visit_no").alias("first_visit_no"),
            F.min("inspection_date").alias("started"),
            F.max("inspection_date").alias("ended"),
            count("*").alias("visits"),
            F.sum("critical_violation_count").alias("critical_violations"),
        )
        .filter(col("visits") >= min_length)
    )
    visit_counts = numbered_visits.groupBy("camis").agg(count("*").alias("all_visits"))
    return (
        salted_lookup_join(
            streaks,
            visit_counts,
            ["camis"],
            ["breaks"],
            find_hot_keys(visit_counts, ["camis"], weight="all_visits"),
        )
        .withColumn(
            "ongoing", col("first_visit_no") + col("visits") > col("all_visits")
        )
        .drop("breaks", "all_visits")
    )

"""Violation frequency, recurrence and co-occurrence.

These functions take `StarSchema.visits`, where `violation_codes` is deduplicated within each visit.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    size,
)

from platewatch.operators.itemsets import find_frequent_itemsets
from platewatch.operators.ordered import previous_non_null, add_running_aggregates
from platewatch.operators.ranking import top_k_per_group
from platewatch.plans.scores import filter_scored_visits
from platewatch.schema import VISIT_KEY, VISIT_ORDER
from platewatch.storage.workspace import materialize


def find_top_violations_by_cuisine(
    visits: DataFrame, restaurants: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` most cited violation codes per cuisine, with their `share` and `lift`.

    `share` is the fraction of the cuisine's visits that cite the code. `lift` divides it by the code's
    share across all cuisines.
    """
    # Append a null sentinel code to each visit so the same aggregation also yields the denominators.
    exploded_codes = explode(array_append("violation_codes", lit(None).cast("string")))
    counts = materialize(
        visits.select("camis", exploded_codes.alias("violation_code"))
        .groupBy("camis", "violation_code")
        .count()
        .join(restaurants.dropna(subset="cuisine_description"), "camis")
        .groupBy("cuisine_description", "violation_code")
        .agg(F.sum("count").alias("cited_visits"))
    )
    citation_counts = counts.dropna(subset="violation_code")
    cuisine_totals = counts.filter(isnull("violation_code")).selectExpr(
        "cuisine_description", "cited_visits AS visits"
    )
    total_visits = cuisine_totals.select(F.sum("visits")).scalar()
    code_totals = citation_counts.groupBy("violation_code").agg(
        F.sum("cited_visits").alias("cited_anywhere")
    )
    top_violations = top_k_per_group(
        citation_counts,
        ["cuisine_description"],
        [desc("cited_visits"), "violation_code"],
        top_k,
    )
    share = col("cited_visits") / col("visits")
    return (
        top_violations.join(cuisine_totals, "cuisine_description")
        .join(code_totals, "violation_code")
        .select(
            "cuisine_description",
            "position",
            "violation_code",
            "cited_visits",
            share.alias("share"),
            (share / (col("cited_anywhere") / total_visits)).alias("lift"),
        )
    )


def compute_repeat_violation_rates(visits: DataFrame) -> DataFrame:
    """Compute the rate at which each violation code is cited again at the restaurant's next scored visit."""
    lagged_visits = add_running_aggregates(
        filter_scored_visits(visits).select(*VISIT_KEY, "violation_codes"),
        ["camis"],
        VISIT_ORDER,
        cited_before=previous_non_null(col("violation_codes")),
    )
    is_repeat = array_contains("violation_codes", col("violation_code"))
    return (
        lagged_visits.select(
            "violation_codes", explode("cited_before").alias("violation_code")
        )
        .groupBy("violation_code")
        .agg(
            count("*").alias("followed_visits"),
            count_if(is_repeat).alias("repeated_visits"),
        )
        .withColumn("repeat_rate", col("repeated_visits") / col("followed_visits"))
    )


def find_violation_itemsets(
    visits: DataFrame, min_support: Fraction = Fraction(1, 200), max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two or more codes. Support is measured over visits with at least one violation."""
    baskets = visits.filter(size("violation_codes") > 0)
    return (
        find_frequent_itemsets(baskets, "violation_codes", min_support, max_size)
        .selectExpr(
            "items AS codes",
            "size(items) AS code_count",
            "baskets AS visits",
            "support",
            "lift",
        )
        .filter(col("code_count") > 1)
    )

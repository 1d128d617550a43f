"""Change detection and filing delay metrics for incoming visits, relative to those already stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    equal_null,
    expr,
    isnull,
    struct,
    when,
)

from platewatch.functions.dates import days_between, truncate_to_month
from platewatch.operators.joins import broadcast_if_small
from platewatch.plans.cleaning import clean
from platewatch.schema import VISIT_KEY
from platewatch.storage.workspace import materialize

COMPARED_FIELDS = ("score", "grade", "violation_count")


def diff_visits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the visits 'added', 'removed' or 'changed' between two fact tables, with old and new values.

    `new` may cover only a subset of restaurants, so restaurants absent from it are excluded from the diff.
    """
    new = materialize(new.select(*VISIT_KEY, struct(*COMPARED_FIELDS).alias("new")))
    restaurant_keys = broadcast_if_small(materialize(new.select("camis").distinct()))
    old = old.join(restaurant_keys, "camis", "semi").select(
        *VISIT_KEY, struct(*COMPARED_FIELDS).alias("old")
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    values = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in COMPARED_FIELDS
        for side in ("old", "new")
    ]
    return (
        old.join(new, list(VISIT_KEY), "full")
        .filter(~equal_null("old", "new"))
        .select(*VISIT_KEY, change_type.alias("change"), *values)
    )


def compute_filing_delay(updates: DataFrame, existing_visits: DataFrame) -> DataFrame:
    """Summarize the days from inspection to first arrival for new visits, by inspection type and arrival month.

    Exact percentiles are cheap here: Spark keeps one counter per distinct delay, and delays are whole days.
    """
    first_arrivals = (
        clean(updates.select(*VISIT_KEY, "received_at"))
        .dropna(subset=VISIT_KEY)
        .groupBy(*VISIT_KEY)
        .agg(F.min("received_at").alias("arrived"))
        .join(existing_visits, list(VISIT_KEY), "anti")
    )
    return (
        first_arrivals.withColumn("delay", days_between("inspection_date", "arrived"))
        .groupBy("inspection_type", truncate_to_month("arrived").alias("arrival_month"))
        .agg(
            count("*").alias("visits"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)")
            .cast("int")
            .alias("median_days"),
            expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay)")
            .cast("int")
            .alias("p90_days"),
            F.max("delay").alias("max_days"),
            avg("delay").alias("avg_days"),
        )
    )

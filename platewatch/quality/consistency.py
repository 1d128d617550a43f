"""Consistency checks for values that are still implausible or conflicting after cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    min_by,
    when,
)

from platewatch.functions.dates import day_of
from platewatch.functions.rows import pack_columns
from platewatch.operators.duplicates import drop_copies
from platewatch.schema import CRITICAL, VISIT_FIELDS, VISIT_KEY, origin_columns


def violated_rules() -> Column:
    """Return the names of the plausibility rules a cleaned row violates. A rule that evaluates to null passes."""
    visit_day = day_of("inspection_date")
    rules = {
        "negative_score": col("score") < 0,
        "graded_before_visit": day_of("grade_date") < visit_day,
        "recorded_before_visit": day_of("record_date") < visit_day,
        "grade_without_score": isnotnull("grade") & isnull("score"),
        "critical_without_code": (col("critical_flag") == CRITICAL)
        & isnull("violation_code"),
        "bad_zipcode": ~col("zipcode").rlike(r"^[0-9]{5}\z"),
    }
    return array_compact(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )


def find_rule_violations(cleaned: DataFrame) -> DataFrame:
    """Return one row per Silver row and violated rule.

    Duplicates violate the same rules, so only the few failing rows need to be deduplicated.
    """
    origin = origin_columns(cleaned.columns)
    return drop_copies(
        cleaned.withColumn("rule", explode(violated_rules())),
        origin,
        keep=["rule", "camis"],
    )


def find_visit_conflicts(silver: DataFrame) -> DataFrame:
    """Return one row per visit and field with conflicting values.

    Each row counts the `distinct_values`, the non-null rows (`filled_rows`), and the rows that match
    the value chosen for the fact table (`agreeing_rows`).
    """
    values = [col(name).cast("string") for name in VISIT_FIELDS]
    sort_key = pack_columns(origin_columns(silver.columns)).alias("order")
    return (
        silver.dropna(subset=VISIT_KEY)
        .select(*VISIT_KEY, sort_key, *values)
        .unpivot([*VISIT_KEY, "order"], list(VISIT_FIELDS), "column_name", "value")
        .dropna(subset="value")
        .groupBy(*VISIT_KEY, "column_name", "value")
        .agg(count("*").alias("rows"), F.min("order").alias("order"))
        .groupBy(*VISIT_KEY, "column_name")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("rows").alias("filled_rows"),
            min_by("rows", "order").alias("agreeing_rows"),
        )
        .filter(col("distinct_values") > 1)
    )

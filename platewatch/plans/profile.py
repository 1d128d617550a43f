"""Profile stage: thirteen data quality metrics computed on Bronze before any cleaning."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
)

from platewatch.functions.dates import starts_with_placeholder
from platewatch.functions.numbers import is_number, is_zero
from platewatch.functions.rows import column, alias_columns
from platewatch.operators.columns import (
    add_missing_columns,
    normalize_names,
    nullify_missing_values,
)
from platewatch.operators.profiling import distinct_row_count
from platewatch.plans.lake import Lake
from platewatch.schema import COMPUTED_COLUMNS, origin_columns
from platewatch.storage.writers import WriteResult, write_report

NULL_COUNT_COLUMNS = (
    "score",
    "grade",
    "grade_date",
    "violation_code",
    "violation_description",
    "cuisine_description",
    "zipcode",
)

# Metric names and descriptions, in report order.
METRICS = {
    "row_count": "Rows landed, repeats included",
    "column_count": "Columns that came from the source",
    **{
        f"null_{name}_count": f"Rows whose {name} is missing"
        for name in NULL_COUNT_COLUMNS
    },
    "placeholder_inspection_date_count": "Rows dated 1 January 1900, which stands for not yet inspected",
    "invalid_boro_zero_count": "Rows that give a zero in place of a borough",
    "distinct_cuisine_count": "Different spellings of a cuisine",
    "duplicate_row_count": "Rows that repeat an earlier row in every column",
}


def defect_count_aggregates() -> dict[str, Column]:
    """Return aggregates for the simple count metrics. Missing values in the raw rows must already be null."""
    return {
        "row_count": count("*"),
        **{f"null_{name}_count": count_if(isnull(name)) for name in NULL_COUNT_COLUMNS},
        "placeholder_inspection_date_count": count_if(
            starts_with_placeholder(col("inspection_date"))
        ),
        "invalid_boro_zero_count": count_if(is_zero(col("boro"))),
    }


def profile_metrics(raw: DataFrame) -> dict[str, int]:
    """Profile a raw table in two passes.

    The first pass computes the counts and detects all-numeric columns. The second counts distinct
    rows, comparing those columns numerically so that '07' and '7' are treated as the same district.
    """
    normalized = nullify_missing_values(
        normalize_names(raw.drop(*origin_columns(raw.columns)), COMPUTED_COLUMNS)
    )
    numeric_flags = array(
        *[bool_and(is_number(column(name))) for name in normalized.columns]
    )
    metrics = (
        add_missing_columns(normalized, NULL_COUNT_COLUMNS)
        .agg(
            *alias_columns(defect_count_aggregates()),
            count_distinct("cuisine_description").alias("distinct_cuisine_count"),
            numeric_flags.alias("only_numbers"),
        )
        .first()
        .asDict()
    )
    numeric_columns = [
        name
        for name, is_numeric in zip(normalized.columns, metrics.pop("only_numbers"))
        if is_numeric
    ]
    duplicate_count = metrics["row_count"] - distinct_row_count(
        normalized, numeric_columns
    )
    return metrics | {
        "column_count": len(normalized.columns),
        "duplicate_row_count": duplicate_count,
    }


def build_profile(lake: Lake) -> WriteResult:
    """Profile the stored Bronze table and overwrite the metrics report."""
    metrics = profile_metrics(lake.read("raw"))
    rows = [
        {
            "position": position,
            "metric": name,
            "value": metrics[name],
            "status": "computed",
            "description": description,
        }
        for position, (name, description) in enumerate(METRICS.items(), start=1)
    ]
    report = lake.spark.createDataFrame(pa.Table.from_pylist(rows))
    return write_report(report, lake.path("profile_metrics"), "position")

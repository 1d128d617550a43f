"""Reconciliation metrics for validating a run, computed by reading its output tables back from storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    year,
)

from platewatch.functions.aggregates import sum_or_zero
from platewatch.functions.rows import column, alias_columns
from platewatch.operators.records import union_batches
from platewatch.plans.gold import enrich_visits
from platewatch.plans.lake import GOLD_TABLES, REPORTS, TABLES, Lake
from platewatch.plans.publish import PUBLISHED_TABLES
from platewatch.schema import content_columns

# Maps each report to its row label expression and visit count column.
_REPORT_LAYOUT = {
    "borough_summary": ("boro", "total_inspections"),
    "cuisine_summary": ("cuisine_description", "total_inspections"),
    "worst_restaurants": ("camis", "inspection_count"),
    "monthly_trend": ("left(year_month, 7)", "inspection_count"),
}

_CONTROL_COLUMNS = {"silver": "score", "fact_inspections": "score"} | {
    report: count_column for report, (_, count_column) in _REPORT_LAYOUT.items()
}


def summarize_gold_tables(lake: Lake) -> DataFrame:
    """Return the row, column and null counts of each Gold table."""

    def summarize_table(table: str) -> DataFrame:
        df = lake.read(table)
        non_null_count = sum(count(column(name)) for name in df.columns)
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            (count("*") * len(df.columns) - non_null_count).alias("null_cells"),
        )

    return union_batches(map(summarize_table, GOLD_TABLES))


def visit_totals(lake: Lake) -> DataFrame:
    """Return visit, score and violation totals by borough and year, for reconciling builds."""
    totals = {
        "visits": count("*"),
        "scored_visits": count("score"),
        "score_sum": sum_or_zero("score"),
        "violations": F.sum("violation_count"),
    }
    visits = enrich_visits(lake.read("fact_inspections"), lake.read("dim_restaurant"))
    return visits.groupBy("boro", year("inspection_date").alias("year")).agg(
        *alias_columns(totals)
    )


def read_report_rows(lake: Lake) -> DataFrame:
    """Return every stored report row with its position in the file, label, mean score and visit count."""

    def read_report(report: str) -> DataFrame:
        label_expr, count_column = _REPORT_LAYOUT[report]
        return lake.read(report).select(
            lit(report).alias("report"),
            _line_number().alias("position"),
            expr(label_expr).alias("label"),
            col("avg_score").cast("double"),
            col(count_column).cast("bigint").alias("inspections"),
        )

    return union_batches(map(read_report, REPORTS))


def summarize_run_outputs(lake: Lake) -> DataFrame:
    """Return the row count of each run output, plus a control total for those with a control column."""

    def summarize_table(table: str) -> DataFrame:
        control_column = _CONTROL_COLUMNS.get(table)
        control_total = (
            sum_or_zero(col(control_column).cast("bigint"))
            if control_column
            else lit(None).cast("bigint")
        )
        return lake.read(table).agg(
            lit(TABLES[table].stage).alias("stage"),
            lit("bronze" if table == "raw" else table).alias("output"),
            count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    return union_batches(
        map(
            summarize_table,
            ("raw", "profile_metrics", "silver", *GOLD_TABLES, *REPORTS),
        )
    )


def summarize_published_tables(target: Lake) -> DataFrame:
    """Return the file format, row count and content column count of each published table."""

    def summarize_table(table: str) -> DataFrame:
        df = target.read(table)
        return df.agg(
            lit(TABLES[table].layer).alias("layer"),
            lit(table).alias("table_name"),
            lit(TABLES[table].file_format).alias("format"),
            count("*").alias("row_count"),
            lit(len(content_columns(df.columns))).alias("column_count"),
        )

    return union_batches(map(summarize_table, PUBLISHED_TABLES))


def _line_number() -> Column:
    """Derive a 1-based row number from the generated ID's low 33 bits. The file must be read as one partition."""
    return (monotonically_increasing_id() % 2**33 + 1).cast("int")

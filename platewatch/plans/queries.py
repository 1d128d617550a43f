"""Pipeline entry points. Each takes a Spark session and a directory of raw tables.

Entry points that write layers use a new lake in the shared workspace. To choose the lake location,
call the stages directly or use the CLI.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, month

from platewatch.functions.aggregates import count_equal
from platewatch.functions.dates import is_placeholder
from platewatch.operators.columns import add_missing_columns, nullify_missing_values
from platewatch.operators.dimensions import build_lookup_dimension
from platewatch.plans import bronze, gold, profile, receipts, reports, silver
from platewatch.plans.cleaning import cleaned_column, score_outcome
from platewatch.plans.gold import StarSchema
from platewatch.plans.lake import Lake
from platewatch.plans.publish import PublishTarget, publish
from platewatch.plans.run import all_stages, build_from_raw, run_stages
from platewatch.schema import CRITICAL, DATA_COLUMNS
from platewatch.sources.csv_tables import read_csv_inferred
from platewatch.sources.tables import (
    read_citations,
    read_export_files,
    read_request_log,
)
from platewatch.storage.workspace import new_workspace_path
from platewatch.storage.writers import write_csv


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged downloads that pass validation into Bronze and return its known columns."""
    lake = Lake.fresh(spark)
    bronze.land_downloads(lake, read_request_log(spark, data_dir))
    return add_missing_columns(lake.read("raw"), DATA_COLUMNS).select(
        "pull_id", "page_offset", "position", *DATA_COLUMNS
    )


def bronze_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the citations through Bronze CSV, preserving strings and converting missing values to null."""
    return nullify_missing_values(_lake_with_bronze(spark, data_dir).read("raw"))


def bronze_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze CSV with schema inference, for exploring the data before cleaning rules are applied."""
    return read_csv_inferred(spark, _lake_with_bronze(spark, data_dir).path("raw"))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the citations into Bronze, profile the table and return the stored metrics."""
    lake = _lake_with_bronze(spark, data_dir)
    profile.build_profile(lake)
    return lake.read("profile_metrics")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each citation's three date columns as timestamps and flag placeholder inspection dates."""
    date_columns = map(cleaned_column, ("inspection_date", "grade_date", "record_date"))
    was_placeholder = is_placeholder(col("inspection_date")).alias("was_placeholder")
    return read_citations(spark, data_dir).select(
        "row_seq", *date_columns, was_placeholder
    )


def coerce_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each citation's score to an integer and report the reason for any null result."""
    outcome = score_outcome(col("score")).alias("outcome")
    return read_citations(spark, data_dir).select(
        "row_seq", cleaned_column("score"), outcome
    )


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each citation's cleaned borough, trade name, cuisine, ZIP code and critical flag."""
    text_columns = map(
        cleaned_column,
        ("boro", "dba", "cuisine_description", "zipcode", "critical_flag"),
    )
    return read_citations(spark, data_dir).select("row_seq", *text_columns)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the citations into Bronze, build Silver and return the stored Silver table."""
    lake = _lake_with_bronze(spark, data_dir)
    silver.build_silver(lake)
    return lake.read("silver")


def exports_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the CSV exports and return its known columns."""
    lake = Lake.fresh(spark)
    silver.build_silver_from_exports(lake, read_export_files(spark, data_dir))
    return lake.read("silver").select("file_id", "record_no", *DATA_COLUMNS)


def silver_partitioned_slice(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    boroughs: tuple[str, ...] = ("MANHATTAN", "QUEENS"),
) -> DataFrame:
    """Partition Silver by year and borough, then count citations in the selected partitions by month and cuisine."""
    path = new_workspace_path(spark, "silver-by-year")
    silver.write_partitioned(silver.silver_rows(read_citations(spark, data_dir)), path)
    return (
        silver.read_partitions(spark, path, year, boroughs)
        .groupBy("boro", month("inspection_date").alias("month"), "cuisine_description")
        .agg(
            count("*").alias("citation_rows"),
            count_equal(col("critical_flag"), CRITICAL).alias("critical_rows"),
            count_distinct("camis").alias("restaurants"),
        )
    )


def fact_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inspection visit, with its outcome and violation counts."""
    return StarSchema.of_snapshot(spark, data_dir).fact_inspections


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per restaurant, with the latest known value of each attribute."""
    return StarSchema.of_snapshot(spark, data_dir).whole_dim_restaurant


def dim_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cuisines, with 1-based surrogate keys in alphabetical order."""
    return StarSchema.of_snapshot(spark, data_dir).dim_cuisine


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspection dates that occur, with their calendar attributes."""
    return StarSchema.of_snapshot(spark, data_dir).dim_date


def restaurant_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each restaurant a dense integer surrogate key, in lexicographic order of permit number."""
    return build_lookup_dimension(
        StarSchema.of_snapshot(spark, data_dir).rows, "camis", "restaurant_id"
    )


def enriched_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table enriched with each restaurant's latest name, borough and cuisine."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return gold.enrich_visits(
        star.fact_inspections, star.dim_restaurant, star.busy_restaurants
    )


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and the four Gold tables, then return each Gold table's row, column and null counts."""
    lake = Lake.fresh(spark)
    build_from_raw(lake, read_citations(spark, data_dir))
    return receipts.summarize_gold_tables(lake)


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score, visit count and grade distribution for the five boroughs."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return reports.borough_summary(star.visits, star.dim_restaurant)


def cuisine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cuisines with the worst mean score, along with their critical violation rates."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return reports.cuisine_summary(star.fact_inspections, star.dim_restaurant)


def cuisine_risk_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 worst cuisines in ascending order of mean score, for the cuisine risk chart."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return reports.cuisine_risk_chart(star.visits, star.dim_restaurant)


def worst_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 restaurants with the worst mean score among those with at least three scored visits."""
    star = StarSchema.of_snapshot(spark, data_dir)
    return reports.worst_restaurants(star.visits, star.dim_restaurant)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per month, with a rolling mean over the last 12 reported months."""
    return reports.monthly_trend(StarSchema.of_snapshot(spark, data_dir).visits)


def expose_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reports from the stored Gold tables, then read back and return their rows."""
    lake = Lake.fresh(spark)
    build_from_raw(lake, read_citations(spark, data_dir))
    reports.build_reports(lake)
    return receipts.read_report_rows(lake)


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on the logged downloads and return control totals for each output."""
    lake = Lake.fresh(spark)
    run_stages(
        lake,
        all_stages(
            partial(
                bronze.land_downloads, request_log=read_request_log(spark, data_dir)
            )
        ),
    )
    return receipts.summarize_run_outputs(lake)


def snapshot_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on the full snapshot and return control totals for each output."""
    lake = Lake.fresh(spark)
    run_stages(
        lake,
        all_stages(partial(bronze.land_table, raw=read_citations(spark, data_dir))),
    )
    return receipts.summarize_run_outputs(lake)


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the three layers, then return each published table's row and column counts."""
    target = PublishTarget(spark, new_workspace_path(spark, "published"))
    lake = _lake_with_bronze(spark, data_dir)
    silver.build_silver(lake)
    gold.build_gold(lake)
    publish(lake, target)
    return receipts.summarize_published_tables(target)


def _lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.fresh(spark)
    write_csv(read_citations(spark, data_dir), lake.path("raw"))
    return lake

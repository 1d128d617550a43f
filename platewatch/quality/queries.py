"""Entry points for data quality checks and audits. Each takes a Spark session and a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platewatch.operators import profiling, sketches
from platewatch.operators.columns import nullify_missing_values
from platewatch.plans.audit import audit_run, build_audit
from platewatch.plans.bronze import land_downloads
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import StarSchema, build_gold
from platewatch.plans.lake import Lake
from platewatch.plans.reports import monthly_trend
from platewatch.plans.run import build_from_raw
from platewatch.plans.silver import build_silver, silver_rows
from platewatch.quality import audit, consistency, keys
from platewatch.schema import DATA_COLUMNS, VISIT_FIELDS, VISIT_KEY, content_columns
from platewatch.sources.tables import read_citations, read_request_log, read_updates
from platewatch.storage.writers import write_csv, write_parquet

CATEGORY_COLUMNS = (
    "boro",
    "cuisine_description",
    "action",
    "violation_code",
    "critical_flag",
    "grade",
    "inspection_type",
)
HIGH_CARDINALITY_COLUMNS = (
    "camis",
    "dba",
    "phone",
    "street",
    "zipcode",
    "violation_description",
)


def silver_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each Silver column after cleaning."""
    return profiling.null_share(
        silver_rows(read_citations(spark, data_dir)), DATA_COLUMNS
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each value in Silver's categorical columns."""
    silver = StarSchema.of_snapshot(spark, data_dir).silver(*CATEGORY_COLUMNS)
    return profiling.value_frequencies(silver, CATEGORY_COLUMNS)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count, first and last of the inspection dates and of the months in the trend report."""
    star = StarSchema.of_snapshot(spark, data_dir)
    dates = profiling.value_range(star.dim_date, "inspection_date")
    months = profiling.value_range(monthly_trend(star.visits), "year_month_dt")
    return dates.select(lit("inspection_date").alias("series"), "*").union(
        months.select(lit("trend_month"), "*")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule changed or removed."""
    return audit.cleaning_audit(read_citations(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of Bronze rows that deduplicate to one Silver row."""
    return audit.duplicate_groups(read_citations(spark, data_dir))


def fact_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Bronze rows excluded from the fact table, and return their keys and reasons."""
    lake = Lake.fresh(spark)
    write_parquet(
        audit.excluded_rows(read_citations(spark, data_dir)), lake.path("excluded_rows")
    )
    return lake.read("excluded_rows").select("row_seq", "reason", *VISIT_KEY)


def visit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three layers, and return the lineage table that maps each visit to its Bronze rows, file and run."""
    lake = Lake.fresh(spark)
    write_csv(read_citations(spark, data_dir), lake.path("raw"))
    build_silver(lake)
    build_gold(lake)
    build_audit(lake, tables=["visit_lineage"])
    return lake.read("visit_lineage")


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three layers from the logged downloads, audit them, and return the audit counts."""
    lake = Lake.fresh(spark)
    land_downloads(lake, read_request_log(spark, data_dir))
    build_silver(lake)
    build_gold(lake)
    return audit_run(lake)


def visit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits with conflicting values for action, score, grade or grade date."""
    return consistency.find_visit_conflicts(
        StarSchema.of_snapshot(spark, data_dir).silver(*VISIT_KEY, *VISIT_FIELDS)
    )


def illogical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows that violate a plausibility rule, such as a grade dated before the visit."""
    return consistency.find_rule_violations(clean(read_citations(spark, data_dir)))


def gold_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, enforce its key constraints, and count the updates with no match in its dimensions."""
    lake = Lake.fresh(spark)
    build_from_raw(lake, read_citations(spark, data_dir))
    return keys.check_keys(lake, clean(read_updates(spark, data_dir)))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every Bronze column."""
    raw = nullify_missing_values(read_citations(spark, data_dir))
    return sketches.estimate_cardinality(raw, content_columns(raw.columns))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in high-cardinality columns, such as blanket permits and placeholder phone numbers."""
    raw = nullify_missing_values(read_citations(spark, data_dir))
    return sketches.frequent_values(raw, HIGH_CARDINALITY_COLUMNS, min_share=0.005)

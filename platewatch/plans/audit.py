"""Audit stage: cleaning metrics, visit lineage and key integrity checks for an existing lake."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    zeroifnull,
)

from platewatch.operators.columns import add_missing_columns
from platewatch.operators.profiling import compute_metrics, null_share
from platewatch.operators.records import union_batches
from platewatch.plans.lake import AUDIT_TABLES, GOLD_TABLES, Lake
from platewatch.quality import audit, keys
from platewatch.schema import DATA_COLUMNS, VISIT_KEY, content_columns, origin_columns
from platewatch.session import run_concurrently
from platewatch.storage.writers import WriteResult, write_parquet

logger = logging.getLogger(__name__)


def build_audit(lake: Lake, tables: Sequence[str] = AUDIT_TABLES) -> list[WriteResult]:
    """Rebuild the audit tables concurrently from the stored layers, without modifying those layers.

    Raises an error if Gold key checks fail or a layer is missing; the latter names the stage to run first.
    """
    lake.require("raw", "silver", *GOLD_TABLES)
    raw = lake.read("raw")
    silver = _read_silver_with_known_columns(lake)
    table_builders: dict[str, Callable[[], DataFrame]] = {
        "cleaning_audit": partial(audit.cleaning_audit, raw),
        "null_share": partial(null_share, silver, content_columns(silver.columns)),
        "excluded_rows": partial(audit.excluded_rows, raw),
        "visit_lineage": partial(audit.visit_lineage, raw, run_id=run_id(lake)),
        "key_checks": partial(keys.check_keys, lake),
    }

    def write_table(table: str) -> WriteResult:
        return write_parquet(table_builders[table](), lake.path(table))

    write_results = run_concurrently(
        lake.spark, *[partial(write_table, table) for table in tables]
    )
    if "cleaning_audit" in tables:
        logger.info("Cleaning: %s", dict(lake.read("cleaning_audit").collect()))
    return write_results


def audit_run(lake: Lake) -> DataFrame:
    """Write the audit tables for a stored run and return a summary with `section`, `item`, `value` and `run_id`.

    The sections are 'cleaning' (counts per rule), 'nulls' (null count per Silver column), 'excluded' (Bronze
    rows dropped per reason), 'keys' (unmatched rows per lookup between Gold tables) and 'lineage' (traced
    rows and visits). Items with no occurrences are reported as 0.
    """
    build_audit(lake)
    counts_by_reason = {
        reason: count_if(col("reason") == reason) for reason in audit.EXCLUSION_REASONS
    }
    sections = {
        "cleaning": lake.read("cleaning_audit"),
        "nulls": _null_counts(lake),
        "excluded": compute_metrics(lake.read("excluded_rows"), counts_by_reason),
        "keys": lake.read("key_checks").select("check_name", "unmatched"),
        "lineage": _lineage_counts(lake.read("visit_lineage")),
    }
    summary = union_batches(
        counts.toDF("item", "value").select(lit(name).alias("section"), "*")
        for name, counts in sections.items()
    )
    return summary.withColumn("run_id", lit(run_id(lake)))


def run_id(lake: Lake) -> str:
    """Return the ID of the ingestion run that the layers were built from. It is stable across repeated audits."""
    return f"ingest-{lake.finished_at('raw')}"


def _read_silver_with_known_columns(lake: Lake) -> DataFrame:
    """Read Silver, adding any known columns missing from the source as nulls."""
    return add_missing_columns(lake.read("silver"), DATA_COLUMNS)


def _null_counts(lake: Lake) -> DataFrame:
    column_names = explode(
        lit(content_columns(_read_silver_with_known_columns(lake).columns))
    ).alias("column_name")
    counts = (
        lake.spark.range(1)
        .select(column_names)
        .join(lake.read("null_share"), "column_name", "left")
    )
    return counts.select("column_name", zeroifnull("null_count"))


def _lineage_counts(lineage: DataFrame) -> DataFrame:
    origin_cols = origin_columns(lineage.columns)
    keys_by_metric = {
        "bronze_rows": origin_cols,
        "silver_rows": [f"silver_{name}" for name in origin_cols],
        "visits": VISIT_KEY,
    }
    return compute_metrics(
        lineage,
        {
            metric: count_distinct(*key_cols)
            for metric, key_cols in keys_by_metric.items()
        },
    )

"""Silver stage: cleaned, typed and deduplicated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from platewatch.errors import DataError
from platewatch.operators.columns import normalize_names
from platewatch.operators.duplicates import deduplicate_wide_rows
from platewatch.operators.records import MAX_COLUMNS, discover_column_names
from platewatch.plans.bronze import build_raw_table
from platewatch.plans.cleaning import clean, score_outcome
from platewatch.plans.lake import Lake
from platewatch.schema import (
    BOROUGHS,
    CLEANED_TYPES,
    COMPUTED_COLUMNS,
    DATA_COLUMNS,
    REQUIRED_COLUMNS,
    origin_columns,
)
from platewatch.sources import csv_exports
from platewatch.storage.writers import WriteResult, write_parquet


def silver_rows(raw: DataFrame) -> DataFrame:
    """Clean the raw rows, then deduplicate on the cleaned values, keeping the first occurrence."""
    cleaned = clean(raw)
    return deduplicate_wide_rows(cleaned, origin_columns(cleaned.columns))


def build_silver(
    lake: Lake, raw: DataFrame | None = None, strict_scores: bool = False
) -> WriteResult:
    """Overwrite Silver with the cleaned rows of `raw`, which defaults to the stored Bronze table.

    Non-integer numeric scores become null, or raise `DataError` if `strict_scores` is set.
    """
    raw = lake.read("raw") if raw is None else raw
    if strict_scores:
        scores = normalize_names(raw, COMPUTED_COLUMNS).select("score")
        if invalid_row := scores.filter(
            score_outcome(col("score")) == "not_whole"
        ).first():
            raise DataError(f"The score {invalid_row.score!r} is not a whole number")
    return write_parquet(silver_rows(raw), lake.path("silver"))


def build_silver_from_exports(
    lake: Lake, exports: DataFrame, max_columns: int = MAX_COLUMNS
) -> WriteResult:
    """Overwrite Silver with the cleaned records of multiple CSV exports, aligned by column name.

    Files that fail validation are skipped and recorded in quarantine with the rejection reason. Raises
    an error if the valid files contain more than `max_columns` distinct column names.
    """
    file_statuses, records = csv_exports.validate_and_read(exports, REQUIRED_COLUMNS)
    write_parquet(
        file_statuses.filter(col("status") != "ok"), lake.path("rejected_exports")
    )
    columns = discover_column_names(
        file_statuses.filter(col("status") == "ok").select(explode("names"), "file_id"),
        max_columns,
    )
    return build_silver(
        lake, build_raw_table(records, sorted({*columns, *DATA_COLUMNS}))
    )


def write_partitioned(silver: DataFrame, path: str) -> WriteResult:
    """Write Silver partitioned by inspection year and borough.

    Rows with no inspection date go to the null year partition. Values outside the five boroughs share
    the `OTHER` partition, so arbitrary strings cannot become directory names.
    """
    partition_columns = {
        "inspection_year": F.year("inspection_date"),
        "borough": _borough_partition_value(col("boro")),
    }
    return write_parquet(
        silver.withColumns(partition_columns),
        path,
        partition_by=list(partition_columns),
    )


def read_partitions(
    spark: SparkSession, path: str, year: int, boroughs: Sequence[str]
) -> DataFrame:
    """Read the given year and boroughs from `write_partitioned` output, pruning all other partitions."""
    ddl_fields = [
        f"{name} {CLEANED_TYPES.get(name, 'string')}" for name in DATA_COLUMNS
    ]
    df = spark.read.schema(
        ", ".join([*ddl_fields, "inspection_year int", "borough string"])
    ).parquet(path)
    partition_filter = col("borough").isin(
        *[_borough_partition_value(lit(borough)) for borough in boroughs]
    )
    return df.filter(
        (col("inspection_year") == year)
        & partition_filter
        & col("boro").isin(*boroughs)
    )


def _borough_partition_value(boro: Column) -> Column:
    return when(boro.isin(*BOROUGHS), boro).otherwise("OTHER")

"""Ingestion stage: validate raw rows and land them unchanged in Bronze as CSV."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, monotonically_increasing_id

from platewatch.errors import DataError, SettingsError
from platewatch.functions.rows import column
from platewatch.functions.text import normalize_name
from platewatch.operators.columns import rename_conflicting_column, validate_table
from platewatch.operators.records import (
    MAX_COLUMNS,
    discover_column_names,
    expand_map_column,
)
from platewatch.plans.lake import Lake
from platewatch.schema import (
    COMPUTED_COLUMNS,
    DATA_COLUMNS,
    ORIGINS,
    REQUIRED_COLUMNS,
    origin_columns,
)
from platewatch.sources.csv_folder import read_csv_folder
from platewatch.sources.file_order import SOURCE_FILE_COLUMN, number_rows_in_file_order
from platewatch.sources.request_log import PullLog
from platewatch.storage import files
from platewatch.storage.writers import WriteResult, write_csv, write_parquet

logger = logging.getLogger(__name__)


def land_table(lake: Lake, raw: DataFrame) -> WriteResult:
    """Overwrite Bronze with `raw`, rejecting input that is empty or missing a required column.

    Integer origin columns are preserved and define the row order. If there are none, `row_seq` is added
    in input order. String columns are always treated as source data.
    """
    validate_table(
        raw.toDF(*map(normalize_name, raw.columns)), REQUIRED_COLUMNS, "The raw table"
    )
    if origin_cols := _detect_origin_columns(raw):
        raw = raw.select(
            *origin_cols,
            *[column(name) for name in raw.columns if name not in origin_cols],
        )
    else:
        raw = rename_conflicting_column(raw, "row_seq").select(
            monotonically_increasing_id().alias("row_seq"), "*"
        )
    if origin_columns(raw.columns) != (origin_cols or ["row_seq"]):
        # The leading source columns would be mistaken for origin metadata, so move one of them to the end.
        first, second, *others = map(column, raw.columns)
        raw = raw.select(first, *others, second)
    return write_csv(raw, lake.path("raw"))


def ingest_files(lake: Lake, source_df: DataFrame) -> WriteResult:
    """Ingest a file scan with `land_table`, numbering rows in file order if they have no origin columns."""
    return land_table(
        lake,
        (
            source_df
            if _detect_origin_columns(source_df)
            else number_rows_in_file_order(source_df).drop(SOURCE_FILE_COLUMN)
        ),
    )


def land_csv_folder(
    lake: Lake,
    folder: str,
    id_pattern: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> WriteResult:
    """Overwrite Bronze with the records from the valid CSV files in `folder`, in file order.

    Schemas are merged by column name. Invalid files are skipped and recorded in the quarantine table with their
    path and reason. If no file is valid, Bronze is left unchanged. See `read_csv_folder` for `id_pattern`.
    """
    spark, bronze_path = lake.spark, lake.path("raw")
    if files.lies_within(spark, folder, bronze_path) or files.lies_within(
        spark, bronze_path, folder
    ):
        raise SettingsError(f"Ingesting would overwrite its own source at {folder}")
    validation_results, records = read_csv_folder(
        spark, folder, REQUIRED_COLUMNS, id_pattern
    )
    is_valid = col("status") == "ok"
    rejected_files = validation_results.filter(~is_valid).select(
        "path", "file_id", "status", "missing_columns"
    )
    quarantine_result = write_parquet(rejected_files, lake.path("rejected_files"))
    if quarantine_result.rows:
        logger.warning(
            "%d files were rejected; each is listed with its reason in %s",
            quarantine_result.rows,
            quarantine_result.path,
        )
    column_names = discover_column_names(
        validation_results.filter(is_valid).select(explode("names"), "path"),
        max_columns,
    )
    if not column_names:
        raise DataError(
            f"No file passed validation, so Bronze was left as it is. See {quarantine_result.path}"
        )
    return write_csv(build_raw_table(records, column_names), bronze_path)


def land_downloads(
    lake: Lake, request_log: DataFrame, max_columns: int = MAX_COLUMNS
) -> WriteResult:
    """Overwrite Bronze with the records from pulls that completed successfully and have the required keys.

    Other pulls are quarantined with their rejection reason. Bronze is left unchanged if no pull is valid
    or the records have more than `max_columns` distinct keys.
    """
    pull_log = PullLog(request_log, REQUIRED_COLUMNS)
    quarantine_result = write_parquet(
        pull_log.status().filter(col("status") != "ok"), lake.path("rejected_pulls")
    )
    if quarantine_result.rows:
        logger.warning(
            "%d pulls were rejected; each is listed with its reason in %s",
            quarantine_result.rows,
            quarantine_result.path,
        )
    keys = get_accepted_keys(pull_log, max_columns)
    if not keys:
        raise DataError(
            f"No pull passed validation, so Bronze was left as it is. See {quarantine_result.path}"
        )
    return write_csv(build_raw_table(pull_log.records(), keys), lake.path("raw"))


def get_accepted_keys(pull_log: PullLog, max_columns: int = MAX_COLUMNS) -> list[str]:
    """Return the distinct keys across all accepted records."""
    return discover_column_names(
        pull_log.accepted_pages().select(explode("keys.key"), "pull_id"), max_columns
    )


def build_raw_table(records: DataFrame, keys: list[str]) -> DataFrame:
    """Expand the `record` map into columns: known columns in schema order, followed by any others."""
    known_columns = [name for name in DATA_COLUMNS if name in keys]
    extra_columns = [name for name in keys if name not in DATA_COLUMNS]
    return expand_map_column(
        records, "record", known_columns + extra_columns, exempt=COMPUTED_COLUMNS
    )


def _detect_origin_columns(raw: DataFrame) -> list[str]:
    integer_columns = {name for name, dtype in raw.dtypes if dtype in ("int", "bigint")}
    return next(
        (list(origin) for origin in ORIGINS if integer_columns >= origin.keys()), []
    )

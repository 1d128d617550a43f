"""Entry points for validating and profiling downloads before use. Each takes a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.schema import COMPUTED_COLUMNS, REQUIRED_COLUMNS
from platewatch.sources import csv_exports
from platewatch.sources.request_log import PullLog
from platewatch.sources.tables import read_export_files, read_request_log


def api_pull_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated download completed successfully and has the required columns."""
    return PullLog(
        read_request_log(spark, data_dir), REQUIRED_COLUMNS, census_only=True
    ).status()


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-request download progress: the running record count, failure reason and retry delay."""
    return PullLog(
        read_request_log(spark, data_dir), REQUIRED_COLUMNS, census_only=True
    ).progress()


def api_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and value types of each key in the downloaded records."""
    return PullLog(
        read_request_log(spark, data_dir), REQUIRED_COLUMNS, census_only=True
    ).key_usage()


def export_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV export is parseable and has rows, valid column names and the required columns."""
    return csv_exports.validate_files(
        read_export_files(spark, data_dir), REQUIRED_COLUMNS
    ).drop("names")


def export_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header field of the CSV exports with its normalised name and any validation error."""
    return csv_exports.header_names(
        read_export_files(spark, data_dir), COMPUTED_COLUMNS
    )


def export_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each valid CSV export from all of its records."""
    return csv_exports.infer_column_types(
        read_export_files(spark, data_dir), REQUIRED_COLUMNS
    )

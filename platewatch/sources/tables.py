"""Readers for the four raw input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators.partitioning import repartition_if_small
from platewatch.storage import files


def table_path(data_dir: str, table_name: str) -> str:
    return files.join(data_dir, f"{table_name}.parquet")


def read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot: one row of strings per cited violation, identified by a unique `row_seq`."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "citations")), "row_seq"
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily batches that follow the snapshot, with `batch_date`, `received_at` and a unique `update_seq`."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "citation_updates")), "update_seq"
    )


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of paginated downloads: one row per request, including the response body."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "api_responses")),
        "pull_id",
        "page_offset",
        "attempt",
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports: one row per file, with a unique `file_id` and the full text in `content`."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "export_files")), "file_id"
    )

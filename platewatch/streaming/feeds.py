"""Streaming sources backed by directories of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from platewatch.schema import DATA_COLUMNS
from platewatch.storage import files
from platewatch.storage.workspace import new_workspace_path

UPDATES_SCHEMA = ", ".join(
    [
        "update_seq bigint",
        "batch_date date",
        "received_at timestamp_ntz",
        *[f"{name} string" for name in DATA_COLUMNS],
    ]
)
REQUEST_LOG_SCHEMA = (
    "pull_id bigint, page_offset bigint, attempt int, page_limit int, fetched_at timestamp_ntz, "
    "http_status int, body string"
)


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, at most `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(spark: SparkSession, path: str, schema: str, portions: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about `portions` micro-batches, for a backfill.

    A table with enough files is streamed in place. Otherwise, it is first repartitioned into a workspace copy.
    """
    file_count = files.file_count(spark, path)
    if file_count <= portions:
        source_df = spark.read.schema(schema).parquet(path)
        path = new_workspace_path(spark, "replay")
        file_count = portions * max(
            source_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        source_df.repartition(file_count).write.parquet(path)
    return read_file_stream(spark, path, schema, math.ceil(file_count / portions))

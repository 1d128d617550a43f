"""Writers that overwrite a table and return write metrics."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from platewatch.session import session_settings
from platewatch.storage import files

logger = logging.getLogger(__name__)

# RFC 4180: quotes are doubled and backslashes are literal. Spark's defaults would escape with
# backslashes and trim each value.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
ROWS_PER_CSV_FILE = 250_000

# Uncompressed CSV is over ten times the size of the same rows in Parquet. The files are not splittable anyway,
# so gzip does not reduce parallelism. Higher compression levels are much slower for little gain.
CSV_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "FOUR"}
PARQUET_COMPRESSION = {"compression": "zstd"}

# A row group is the smallest unit a task can read, and its rows take many times this size in memory.
ROW_GROUP_BYTES = 16 * 2**20

# Without a shuffle, each task keeps one writer open per output partition, so use small buffers. Above the
# concurrent writer limit, Spark falls back to sorting the task's remaining rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "200"}
SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size": 2**16,
    "parquet.dictionary.page.size": 2**15,
}


@dataclass(frozen=True)
class WriteResult:
    """The output path, row count and size of a completed write."""

    path: str
    rows: int
    size_in_bytes: int


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> WriteResult:
    """Overwrite a Parquet table, optionally partitioned by the given columns.

    Rows are written without a shuffle, producing one file per task and partition. Repartitioning first
    would need several times the table's size in shuffle disk space.
    """
    options = PARQUET_COMPRESSION | {
        "parquet.block.size": ROW_GROUP_BYTES,
        "partitionOverwriteMode": "static",
    }
    if not partition_by:
        return _replace(df, path, "parquet", options)
    with session_settings(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        return _replace(
            df, path, "parquet", options | SMALL_BUFFER_OPTIONS, partition_by
        )


def write_csv(df: DataFrame, path: str) -> WriteResult:
    """Overwrite a CSV table of any size. Values are written unchanged, and each file is gzipped and has a header."""
    return _replace(
        df,
        path,
        "csv",
        CSV_DIALECT | CSV_COMPRESSION | {"maxRecordsPerFile": ROWS_PER_CSV_FILE},
    )


def write_report(report: DataFrame, path: str, order: str) -> WriteResult:
    """Overwrite a report directory with a single CSV file, sorted by the column `order`.

    A single task writes the file, so use this only for results of bounded size, such as a top 20.
    """
    return _replace(
        report.repartition(1).sortWithinPartitions(order), path, "csv", CSV_DIALECT
    )


def _replace(
    df: DataFrame,
    path: str,
    file_format: str,
    options: Mapping[str, object],
    partition_by: Sequence[str] = (),
) -> WriteResult:
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.save(
        path,
        format=file_format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        **options,
    )
    result = WriteResult(
        path, observation.get["rows"], files.size_in_bytes(df.sparkSession, path)
    )
    logger.info(
        "Wrote %d rows, %d bytes to %s", result.rows, result.size_in_bytes, path
    )
    return result

"""Reader for a folder of downloaded CSV files, each with its own header.

Each file is read whole by one task, because it must be validated before any of its records are ingested. For
files too large for that, use `read_csv_validated`, which streams them but requires a common header.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from platewatch.errors import DataError
from platewatch.operators.joins import (
    find_hot_keys_from_counts,
    is_small,
    salted_lookup_join,
)
from platewatch.operators.ordered import add_running_aggregates, total
from platewatch.sources.csv_exports import validate_and_read
from platewatch.storage.workspace import materialize


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    required: Sequence[str],
    id_pattern: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each file's `validate_files` result with its `path`, and the records of the accepted files.

    Records have `row_seq` (1-based, by path and position in the file), `file_id`, `record_no` and a `record` map.
    `file_id` is the number that `id_pattern` captures from the file name or, without a pattern, the
    file's position in path order. As usual in Spark, files whose names start with '.' or '_' are ignored.
    """
    scan = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    exports = scan.select(
        _normalize_uri("_metadata.file_path").alias("file_id"),
        col("value").alias("content"),
    )
    statuses, records = (
        table.withColumnRenamed("file_id", "path")
        for table in validate_and_read(exports, required)
    )
    statuses = _add_file_ids_and_offsets(_add_empty_files(statuses, scan), id_pattern)

    accepted = statuses.filter(col("status") == "ok")
    offsets = accepted.select("path", "file_id", "rows_before")
    if is_small(offsets):
        records = records.join(broadcast(offsets), "path")
    else:
        records = salted_lookup_join(
            records,
            offsets,
            ["path"],
            ["record_no"],
            find_hot_keys_from_counts(accepted, ["path"], "row_count"),
        )
    row_seq = (col("rows_before") + col("record_no")).alias("row_seq")
    return statuses.drop("rows_before"), records.select(
        row_seq, "file_id", "record_no", "record"
    )


def _add_empty_files(statuses: DataFrame, scan: DataFrame) -> DataFrame:
    """Add zero-byte files from the scan's file listing, since Spark lists them but never opens them."""
    listing = scan.sparkSession.createDataFrame(
        pa.table({"path": pa.array(scan.inputFiles(), pa.string())})
    )
    all_files = listing.select(_normalize_uri("path").alias("path")).join(
        statuses, "path", "full"
    )
    return all_files.fillna({"status": "empty"})


def _add_file_ids_and_offsets(statuses: DataFrame, id_pattern: str | None) -> DataFrame:
    """Add `file_id` and `rows_before`, the accepted row count of preceding files. Sorts files only, not records."""
    row_offset = total(
        when(col("status") == "ok", col("row_count")), includes_current=False
    )
    single_group = statuses.withColumn("folder", lit(0))
    numbered = add_running_aggregates(
        single_group,
        ["folder"],
        ["path"],
        rows_before=row_offset,
        file_id=total(lit(1)),
    ).drop("folder")
    if id_pattern is None:
        return materialize(numbered)
    parsed_id = regexp_extract(
        substring_index("path", "/", -1), id_pattern, 1
    ).try_cast("bigint")
    numbered = materialize(numbered.withColumn("file_id", parsed_id))
    if (
        file_without_id := numbered.filter("status = 'ok' AND file_id IS NULL")
        .select("path")
        .first()
    ):
        raise DataError(
            f"The name of {file_without_id.path} has no number where {id_pattern} looks for one"
        )
    return numbered


def _normalize_uri(path_column: str) -> Column:
    """Rewrite `scheme:///` as `scheme:/`, since Spark uses both forms for a URI without a host."""
    return regexp_replace(path_column, "^([^:/]+):///", "$1:/")

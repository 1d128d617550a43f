"""Row numbering in file order, independent of how Spark assigns file splits to tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from platewatch.operators.columns import rename_conflicting_column
from platewatch.operators.joins import broadcast_if_small
from platewatch.operators.ordered import add_running_aggregates, total
from platewatch.storage.workspace import materialize

SOURCE_FILE_COLUMN = "path of the source file"


def number_rows_in_file_order(scan: DataFrame) -> DataFrame:
    """Scan the files once, and number the rows from 1 by file path and position in the file.

    `row_seq` is the first column and `SOURCE_FILE_COLUMN` the last. Only per-split counts are sorted, not the rows.
    """
    metadata = scan.metadataColumn("_metadata")
    split = struct(
        metadata["file_path"].alias("file_path"), metadata["file_block_start"]
    )
    row = struct("*").cast(rename_conflicting_column(scan, "row_seq").schema)
    rows = scan.select(
        row.alias("row"),
        split.alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    rows = materialize(rows)
    splits = rows.groupBy("split").agg(
        F.min("place").alias("first_place"), count("*").alias("rows")
    )
    splits = add_running_aggregates(
        splits.withColumn("scan", lit(0)),
        ["scan"],
        ["split"],
        rows_so_far=total(col("rows")),
    )
    row_seq = expr("rows_so_far - rows + place - first_place + 1 AS row_seq")
    numbered = rows.join(broadcast_if_small(materialize(splits)), "split")
    return numbered.select(
        row_seq, "row.*", col("split.file_path").alias(SOURCE_FILE_COLUMN)
    )

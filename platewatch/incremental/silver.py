"""Append-only Silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platewatch.functions.rows import row_digest
from platewatch.incremental.layout import month_partition_key
from platewatch.operators.duplicates import deduplicate_wide_rows
from platewatch.plans.cleaning import clean
from platewatch.schema import DATA_COLUMNS
from platewatch.storage.partitioned import PartitionedTable

# Smaller loads are repartitioned by month, which is cheap at that size and avoids writing many small files.
BULK_ROWS = 500_000


class IncrementalSilverTable:
    """Cleaned, deduplicated rows. Rows are never updated or deleted, so a correction is stored as a new row.

    Each row is stored with a digest of its data columns. Incoming rows are deduplicated against the digest
    column only, and only within the month partitions they belong to.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, month_partition_key())

    def add(self, deduplicated_df: DataFrame, bulk: bool = False) -> None:
        """Append the cleaned rows that are not already stored. Non-data columns are passed through."""
        self._table.append_new(
            deduplicated_df.withColumn("digest", row_digest(DATA_COLUMNS)),
            "digest",
            bulk,
        )

    def add_raw(self, raw: DataFrame, origin: str, sequence_col: str) -> None:
        """Clean, deduplicate and append raw rows, recording `origin` and storing `sequence_col` as `source_seq`."""
        cleaned_df = clean(
            raw.select(col(sequence_col).alias("source_seq"), *DATA_COLUMNS)
        )
        deduplicated_df = deduplicate_wide_rows(cleaned_df, ["source_seq"]).select(
            lit(origin).alias("origin"), "*"
        )
        self.add(deduplicated_df, bulk=raw.count() >= BULK_ROWS)

    def read(self) -> DataFrame:
        return self._table.read().drop("digest")

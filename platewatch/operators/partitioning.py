"""Increase parallelism when the input layout would otherwise produce too few tasks."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from platewatch.session import session_settings
from platewatch.storage import files, writers

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a materialized table to the default parallelism if it has fewer partitions than that.

    Useful before expensive per-row work. Larger inputs are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def row_group_splits(spark: SparkSession, path: str) -> AbstractContextManager[None]:
    """Return a context manager in which the Parquet table at `path` is read with about one row group per task.

    Use it for tasks that sort or buffer their entire input: a default-sized split holds millions of
    rows and would spill to disk. Splits that are already small enough are unaffected.
    """
    current_min_partitions = int(
        spark.conf.get(_MIN_SPLITS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    target_partitions = files.size_in_bytes(spark, path) // writers.ROW_GROUP_BYTES + 1
    return (
        session_settings(spark, {_MIN_SPLITS_SETTING: str(target_partitions)})
        if target_partitions > current_min_partitions
        else nullcontext()
    )

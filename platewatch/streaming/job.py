"""Base classes for Structured Streaming jobs that maintain a target table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from platewatch.functions.rows import alias_columns
from platewatch.session import is_local, session_settings
from platewatch.storage import files
from platewatch.storage.versioned import VersionedTable

# State is unbounded without a watermark, so keep it off-heap in RocksDB and checkpoint only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder` and resumes from them.

    After a restart, Spark may replay the last micro-batch with the same batch ID, so `store` must
    be idempotent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan, including any stateful operators."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the target table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the target table."""

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the query with the given Spark trigger options, such as `processingTime="10 minutes"`."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger_options)
        )
        with session_settings(
            self.spark, STATE_SETTINGS | _state_partition_settings(self.spark)
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the target table."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class UpsertJob(StreamJob):
    """A job that upserts into a table with one row per `key`. Each micro-batch writes only changed rows."""

    key: Sequence[str]

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path("table"), self.key, self.partition()
        )

    def partition(self) -> Column | None:
        return None

    def compact(self) -> None:
        """Compact all stored micro-batches into one snapshot. Run periodically, while the stream is stopped."""
        self.table.compact()


def aggregate_and_flag_new_keys(
    stream_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """In update mode, emit one row per key in each micro-batch, with `is_new` true for previously unseen keys.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas partial aggregation combines
    them before the shuffle. In a stream, `current_timestamp` is fixed per micro-batch and checkpointed
    with it, so a key is new if and only if all its rows have the same batch timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        is_new.alias("is_new"), *alias_columns(aggregates)
    )


def _state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Cap shuffle partitions at the core count in local mode, since each one gets a permanent state store."""
    config_key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        int(spark.conf.get(config_key)), spark.sparkContext.defaultParallelism
    )
    return {config_key: str(num_partitions)} if is_local(spark) else {}

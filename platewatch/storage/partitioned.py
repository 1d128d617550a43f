"""An append-only partitioned Parquet table."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch.errors import MissingInputError
from platewatch.functions.rows import isin_integers
from platewatch.operators.sieve import prefiltered_anti_join
from platewatch.session import session_settings
from platewatch.storage import files
from platewatch.storage.workspace import materialize, materialize_as_parquet
from platewatch.storage.writers import (
    CONCURRENT_WRITER_SETTINGS,
    PARQUET_COMPRESSION,
    SMALL_BUFFER_OPTIONS,
)

_PARTITION_COLUMN = "part"


class PartitionedTable:
    """A plain Parquet table in `<path>/data`, partitioned by the integer expression `partition_expr`.

    The expression must be deterministic and have low cardinality, such as a month. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, partition_expr: Column):
        self._spark = spark
        self._path = path
        self._partition = partition_expr.cast("int")
        self._data = files.join(path, "data")
        self._schema_file = files.join(path, "schema.json")

    def read(self) -> DataFrame:
        return self._scan().drop(_PARTITION_COLUMN)

    def append_new(self, df: DataFrame, key: str, bulk: bool = False) -> None:
        """Append rows whose `key` is not in the table. Idempotent: a retry adds only the rows still missing.

        No data is rewritten, and only the key column of the affected partitions is read. With `bulk`,
        the write avoids a shuffle at the cost of one file per task and partition.
        """
        if not files.read_text(self._spark, self._schema_file):
            self._write(df, "overwrite", bulk)
            files.write_text(self._spark, self._schema_file, df.schema.json())
            return
        df = materialize_as_parquet(df) if bulk else materialize(df)
        affected_partitions = [
            row[0] for row in df.select(self._partition).distinct().collect()
        ]
        existing_keys = (
            self._scan()
            .filter(isin_integers(_PARTITION_COLUMN, affected_partitions))
            .select(key)
        )
        self._write(
            (
                prefiltered_anti_join(df, existing_keys, key)
                if bulk
                else df.join(existing_keys, key, "anti")
            ),
            "append",
            bulk,
        )

    def _write(self, df: DataFrame, mode: str, bulk: bool) -> None:
        """Write the rows. Unless `bulk` is set, rebalance to use few tasks per partition and split large partitions."""
        df = df.withColumn(_PARTITION_COLUMN, self._partition)
        if bulk:
            with session_settings(self._spark, CONCURRENT_WRITER_SETTINGS):
                df.write.options(**SMALL_BUFFER_OPTIONS).parquet(
                    self._data, mode, _PARTITION_COLUMN, **PARQUET_COMPRESSION
                )
        else:
            df.hint("rebalance", _PARTITION_COLUMN).write.parquet(
                self._data, mode, _PARTITION_COLUMN, **PARQUET_COMPRESSION
            )

    def _scan(self) -> DataFrame:
        schema_json = files.read_text(self._spark, self._schema_file)
        if not schema_json:
            raise MissingInputError(f"No table has been stored at {self._path} yet")
        schema = StructType.fromJson(json.loads(schema_json)).add(
            _PARTITION_COLUMN, "integer"
        )
        return self._spark.read.schema(schema).parquet(self._data)

"""A keyed merge-on-read Parquet table whose update cost scales with the changes rather than the table size."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from platewatch.errors import MissingInputError, SettingsError
from platewatch.functions.rows import isin_integers
from platewatch.operators.joins import broadcast_if_small
from platewatch.storage import files
from platewatch.storage.workspace import materialize

_PART = "part"
_VERSION = "_version"
_REMOVED = "_removed"


@dataclass(frozen=True)
class _CommitMetadata:
    """A commit log entry: the version, snapshot and subsequent delta directories, last merged load and schema."""

    version: int
    folders: list[str]
    load: int | None
    schema: str


class VersionedTable:
    """A table with one row per `key`, stored as a full snapshot followed by versioned deltas.

    Reads return the latest version of each key. A directory is visible only once a commit in `<path>/log` lists
    it, so an interrupted write has no effect. Data files are never rewritten or deleted. Concurrent writers
    are not supported.

    `partition_expr` is a low-cardinality integer derived from the key, such as its month. Snapshots are
    partitioned by it, so merges and partition-filtered reads benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_expr: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._is_partitioned = partition_expr is not None
        self._partition = partition_expr.cast("int") if self._is_partitioned else lit(0)

    def exists(self) -> bool:
        return self._last_commit() is not None

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot. Raise `SettingsError` if the table already exists."""
        if self.exists():
            raise SettingsError(f"There is a table at {self._path} already")
        self._write_snapshot(df, _CommitMetadata(0, [], None, df.schema.json()))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the given partitions."""
        snapshot, deltas = self._scan(self._state(), partitions)
        changed_keys = deltas.select(struct(*self._key).alias("_key"))
        unchanged_df = snapshot.join(
            changed_keys, struct(*self._key) == col("_key"), "anti"
        )
        return unchanged_df.unionByName(self._newest(deltas))

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of `df`."""
        if not self._is_partitioned:
            return [] if df.isEmpty() else [0]
        return sorted(row[0] for row in df.select(self._partition).distinct().collect())

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load: int | None = None,
        scope: Sequence[str] | None = None,
    ) -> list[int]:
        """Upsert `combine` applied to the changes and the current rows with their keys. Return the affected partitions.

        With `scope`, a subset of the key columns, `combine` receives all current rows that match a change on
        those columns. Only rows that differ are then written, and keys missing from its output are deleted.

        Pass an increasing `load` number if `combine` is not idempotent, as when adding up counts.
        A `load` that has already been merged is then skipped.
        """
        changes = materialize(changes)
        if not self.exists():
            self.create(combine(changes.limit(0)))
        commit = self._state()
        affected_partitions = self.partitions_of(changes)
        if (
            not affected_partitions
            or None not in (load, commit.load)
            and load <= commit.load
        ):
            return affected_partitions

        join_key = struct(*scope or self._key)
        affected_keys = broadcast_if_small(
            materialize(changes.select(join_key.alias("_key")).distinct())
        )
        snapshot, deltas = self._scan(commit, affected_partitions)
        versions = snapshot.withColumns(
            {_VERSION: lit(0), _REMOVED: lit(False)}
        ).unionByName(deltas)
        current_df = self._newest(
            versions.join(affected_keys, join_key == col("_key"), "semi")
        )
        current_df = materialize(current_df) if scope else current_df
        merged_df = combine(
            current_df.unionByName(changes, allowMissingColumns=True)
        ).select(current_df.columns)
        delta = (
            self._difference(current_df, merged_df)
            if scope
            else merged_df.withColumn(_REMOVED, lit(False))
        )
        self._write_delta(delta, commit if load is None else replace(commit, load=load))
        return affected_partitions

    def put(self, df: DataFrame) -> None:
        """Upsert the rows, replacing any current row with the same key."""
        self._write_delta(df.withColumn(_REMOVED, lit(False)), self._state())

    def remove(self, df: DataFrame) -> None:
        """Delete the rows whose keys appear in `df` by writing tombstones."""
        self._write_delta(
            df.select(*self._key, lit(True).alias(_REMOVED)), self._state()
        )

    def compact(self) -> None:
        """Write the current rows as a new snapshot. Directories of earlier versions are never read again."""
        commit = self._state()
        if len(commit.folders) > 1:
            self._write_snapshot(
                self.read(), replace(commit, version=commit.version + 1, folders=[])
            )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_df = versions.groupBy(*self._key).agg(
            max_by(struct(*versions.columns), _VERSION).alias("_row")
        )
        return (
            latest_df.select("_row.*").filter(~col(_REMOVED)).drop(_VERSION, _REMOVED)
        )

    def _difference(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        key = struct(*self._key).alias("key")
        old_df = before_df.select(key, struct("*").alias("old"))
        new_df = after_df.select(key, struct("*").alias("new"))
        changed_df = old_df.join(new_df, "key", "full").filter("NOT old <=> new")
        delta = changed_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias(_REMOVED)
        )
        return delta.select("row.*", _REMOVED)

    def _scan(
        self, commit: _CommitMetadata, partitions: Collection[int] | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot rows and the rows of all subsequent deltas."""
        schema = StructType.fromJson(json.loads(commit.schema)).add(_PART, "integer")
        snapshot_path, *delta_paths = (
            files.join(self._path, "data", dir_name) for dir_name in commit.folders
        )
        snapshot = self._spark.read.schema(schema).parquet(snapshot_path)
        deltas = self._spark.read.schema(
            schema.add(_VERSION, "integer").add(_REMOVED, "boolean")
        ).parquet(*delta_paths)
        partition_filter = (
            lit(True) if partitions is None else isin_integers(_PART, partitions)
        )
        return snapshot.filter(partition_filter).drop(_PART), deltas.filter(
            partition_filter
        ).drop(_PART)

    def _write_snapshot(self, df: DataFrame, commit: _CommitMetadata) -> None:
        partitioned_df = df.withColumn(_PART, self._partition)
        partitioned_df = (
            partitioned_df.hint("rebalance", _PART)
            if self._is_partitioned
            else partitioned_df
        )
        self._commit(partitioned_df.write.partitionBy(_PART), commit)

    def _write_delta(self, df: DataFrame, previous_commit: _CommitMetadata) -> None:
        commit = replace(previous_commit, version=previous_commit.version + 1)
        self._commit(
            df.withColumns(
                {_PART: self._partition, _VERSION: lit(commit.version)}
            ).write,
            commit,
        )

    def _commit(self, writer: DataFrameWriter, commit: _CommitMetadata) -> None:
        dir_name = f"{commit.version}-{uuid.uuid4().hex}"
        writer.parquet(files.join(self._path, "data", dir_name))
        commit_json = json.dumps(
            asdict(replace(commit, folders=[*commit.folders, dir_name]))
        )
        files.write_text(
            self._spark, files.join(self._path, "log", str(commit.version)), commit_json
        )

    def _last_commit(self) -> _CommitMetadata | None:
        log_dir = files.join(self._path, "log")
        for version in sorted(
            filter(str.isdigit, files.names_in(self._spark, log_dir)),
            key=int,
            reverse=True,
        ):
            try:
                return _CommitMetadata(
                    **json.loads(
                        files.read_text(self._spark, files.join(log_dir, version))
                    )
                )
            except json.JSONDecodeError:
                # Partially written log entry: the version was never committed, so the next write reuses its number.
                continue
        return None

    def _state(self) -> _CommitMetadata:
        if commit := self._last_commit():
            return commit
        raise MissingInputError(f"No table has been stored at {self._path} yet")

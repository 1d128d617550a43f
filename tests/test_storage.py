"""Test storage round trips and versioned table merges, compaction and crash recovery."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from platewatch.errors import MissingInputError, SettingsError
from platewatch.sources.csv_tables import read_csv
from platewatch.storage import files, workspace
from platewatch.storage.versioned import VersionedTable
from platewatch.storage.writers import write_csv
from tests.builders import make_df
from tests.compare import assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = 'a",\r\n\\\0 \ufeff#😀'
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(characters, repeat=length)
    ]
    write_result = write_csv(
        make_df(spark, first=values, last=values), str(tmp_path / "table")
    )
    assert write_result.rows == len(values)
    assert_same_rows(read_csv(spark, write_result.path), zip(values, values))


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SettingsError, match="all executors can reach"):
        workspace.new_workspace_path(spark, "anything")


def summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def count_rows_per_file(folder: Path) -> dict[Path, int]:
    return {file: pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")}


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    """Create a versioned table of amounts by key, partitioned into ranges of ten keys."""
    table = VersionedTable(spark, str(tmp_path), ["key"], floor(col("key") / 10))
    with pytest.raises(MissingInputError):
        table.read()
    table.create(make_df(spark, key=[1, 2, 11], amount=[5, 5, 5]))
    return table


def test_merge_is_append_only_and_idempotent(spark, table, tmp_path):
    counts_before = count_rows_per_file(tmp_path)
    for _ in range(2):
        assert table.merge(
            make_df(spark, key=[1, 21], amount=[1, 1]), summed, load=7
        ) == [0, 2]
    assert_same_rows(table.read(), [(1, 6), (2, 5), (11, 5), (21, 1)])
    assert_same_rows(table.read([1, 2]), [(11, 5), (21, 1)])
    assert count_rows_per_file(tmp_path).items() > counts_before.items()


def test_merge_combines_and_writes_only_affected_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    input_counts = []
    initial_df = spark.range(100_000).selectExpr("id AS key", "1L AS amount")
    table.create(initial_df)
    table.merge(
        initial_df.filter("key % 1000 = 0"),
        lambda df: input_counts.append(df.count()) or summed(df),
    )
    assert (
        input_counts == [200] and sum(count_rows_per_file(tmp_path).values()) == 100_100
    )
    assert_same_rows(table.read().groupBy("amount").count(), [(1, 99_900), (2, 100)])


def test_scoped_merge_writes_only_changed_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["owner", "key"])
    table.create(
        make_df(spark, owner=list("aaab"), key=[1, 2, 3, 1], amount=[5, 5, 5, 5])
    )
    table.merge(
        make_df(spark, owner=["a"], key=[4], amount=[1]),
        lambda rows: rows.filter("key > 1"),
        scope=["owner"],
    )
    assert_same_rows(table.read(), [("a", 2, 5), ("a", 3, 5), ("a", 4, 1), ("b", 1, 5)])
    assert sum(count_rows_per_file(tmp_path).values()) == 4 + 2


def test_create_fails_if_table_exists(table):
    with pytest.raises(SettingsError, match="already"):
        table.create(table.read())


def test_remove_can_empty_a_partition(table):
    table.remove(table.read().filter("key <> 2"))
    assert_same_rows(table.read(), [(2, 5)])
    table.remove(table.read())
    assert table.read().isEmpty()


def test_compaction_preserves_rows_and_applied_load_ids(spark, table):
    changes = make_df(spark, key=[1], amount=[1])
    table.merge(changes, summed, load=0)
    table.remove(make_df(spark, key=[2]))
    table.compact()
    table.merge(changes, summed, load=0)
    assert_same_rows(table.read(), [(1, 6), (11, 5)])
    assert all("/data/3-" in file for file in table.read().inputFiles())


def test_interrupted_commit_preserves_data_and_can_be_retried(
    spark, table, monkeypatch
):
    def write_partial_commit(session, path: str, text: str) -> None:
        Path(path).write_text(text[:20])
        raise OSError(
            "stopped for the test, with the new rows written and not committed"
        )

    changes = make_df(spark, key=[1], amount=[1])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", write_partial_commit)
        table.merge(changes, summed, load=1)
    assert_same_rows(table.read(), [(1, 5), (2, 5), (11, 5)])
    table.merge(changes, summed, load=1)
    assert_same_rows(table.read(), [(1, 6), (2, 5), (11, 5)])

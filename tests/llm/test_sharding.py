"""Tests for sharding: shards are balanced, preserve all rows and have contiguous slot numbers."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, greatest, lit, octet_length

from platewatch.llm import queries
from platewatch.llm.sharding import assign_shards, write_shards
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, explain_plan, collect_records
from tests.llm.corpus import EDGE_CASE_ROWS


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = sizes.total() / num_shards
    tolerance = max(0.01 * mean_size, *(row["size"] for row in rows))
    assert all(
        abs(sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )


def test_sample_shards_are_complete_and_balanced(spark, large_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(large_dir, "documents")
    }
    sharded_df = queries.document_shards(spark, large_dir)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(collect_records(sharded_df), 40)
    assert "Python" not in explain_plan(sharded_df)


def test_splits_only_skewed_group_regardless_of_input_partitioning(strained, tmp_path):
    input_df = strained.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id DIV 6) AS family", "id % 97 + 1 AS size"
    )
    sharded_df, repartitioned_df = (
        assign_shards(df, 7, col("size"), col("family"), "id", rows_per_task=200)
        for df in (input_df, input_df.repartition(3))
    )
    rows = collect_records(sharded_df)
    assert_balanced_and_contiguous(rows, 7)
    assert_same_rows(repartitioned_df, [row.values() for row in rows])
    shards_per_group = Counter(
        group for group, _ in {(row["family"], row["shard"]) for row in rows}
    )
    assert [group for group, count in shards_per_group.items() if count > 1] == [0]

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row["shard"] == 2 for row in rows)))


def test_shards_stay_balanced_with_many_identical_rows(spark):
    input_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "10 AS size"
    )
    assert_balanced_and_contiguous(
        collect_records(assign_shards(input_df, 10, col("size"), col("doc_id"))), 10
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    size = octet_length("text")
    sharded_df = assign_shards(odd_docs, 40, size, col("text"))
    assert sharded_df.columns == odd_docs.columns
    assert_same_rows(
        sharded_df.select("doc_id", "text", "lang", "source"), EDGE_CASE_ROWS
    )
    assert_balanced_and_contiguous(
        collect_records(sharded_df.withColumn("size", greatest(size, lit(1)))), 40
    )
    assert assign_shards(no_docs, 40, size, col("text")).isEmpty()

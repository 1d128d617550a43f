"""Tests for HNSW nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from platewatch.llm import queries
from platewatch.llm.hnsw import NO_NODE, Graph
from platewatch.llm.neighbours import IndexSettings, build_index, search_index
from platewatch.storage.workspace import materialize
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k and assert that each score is the true cosine similarity. Vector ids are row indices."""
    similarities = {
        query_id: l2_normalize(vectors) @ l2_normalize(vectors)[query_id]
        for query_id in query_ids
    }
    assert all(
        score == pytest.approx(similarities[query_id][vec_id], abs=1e-12)
        for query_id, _, vec_id, score in results
    )
    assert len(results) == k * len(query_ids)
    true_neighbours = {
        (query_id, vec_id)
        for query_id, scores in similarities.items()
        for vec_id in np.argsort(-scores)[1 : k + 1]
    }
    return len(
        true_neighbours & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(true_neighbours)


def test_recall_on_large_sample(spark, large_dir):
    rows = sorted(read_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    results = collect_rows(queries.nearest_embeddings(spark, large_dir))
    assert (
        recall(
            results,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 50),
            5,
        )
        >= 0.98
    )


def test_persisted_index_recall_with_batched_queries_and_dense_cluster(
    strained, tmp_path
):
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    vectors_df = table(strained, list(enumerate(vectors.tolist())))
    build_index(
        vectors_df, IndexSettings(shard_values=60_000, min_shards=1)
    ).write.parquet(str(tmp_path / "index"))
    index_df = strained.read.parquet(str(tmp_path / "index"))
    assert index_df.count() == 3
    results_df = search_index(
        index_df,
        vectors_df.filter("vec_id % 20 = 0"),
        k=5,
        beam=40,
        queries_per_block=60,
    )
    assert recall(collect_rows(results_df), vectors, range(0, 3000, 20), 5) >= 0.95


def test_layer_sizes_decrease_and_every_node_is_reachable():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(1500, 12))).astype(
        np.float32
    )
    graph = Graph.build(vectors, degree=8, beam_width=32)
    assert [links.shape for links in graph.layers()] == [
        (1500, 16),
        (187, 8),
        (23, 8),
        (2, 8),
    ]
    for links in graph.layers():
        assert (
            links.max() < len(links)
            and not (links == np.arange(len(links))[:, None]).any()
        )
        assert all(
            len(set(row[row != NO_NODE])) == (row != NO_NODE).sum() > 0 for row in links
        )
    assert (graph.search(vectors, 32)[:, 0] == np.arange(1500)).all()


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *[(vec_id, [1.0, 0.0]) for vec_id in [*range(40), 0]],
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=-10),
        (50, [3e200, 4e200]),
        (50, [4e200, 0.0]),
        (60, [1.0, 0.0, 0.0]),
        (61, [-1e-300, 0.0, 0.0]),
        (70, [1.0]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows))
    results_df = search_index(
        materialize(build_index(vectors_df)),
        vectors_df.filter("vec_id NOT BETWEEN 1 AND 38"),
        k=2,
    )
    expected_ties = [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (39, 1, 0, 1.0),
        (39, 2, 1, 1.0),
        (50, 1, 0, 0.6),
        (50, 2, 1, 0.6),
    ]
    assert_same_rows(results_df, [*expected_ties, (60, 1, 61, -1.0), (61, 1, 60, -1.0)])


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = table(spark, [])
    assert search_index(materialize(build_index(vectors_df)), vectors_df, k=5).isEmpty()

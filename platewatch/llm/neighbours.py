"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so dense clusters and heavily duplicated
vectors cannot cause skew. Each query block searches every shard's graph. Candidates are rescored in
double precision against the original vectors, and the top results from each shard are merged.

A vector is skipped if it or its id is null, if it is all zeros, or if it has a null or non-finite
component. Only vectors of the same dimension are compared. Duplicate ids resolve to their smallest valid
vector. Other columns are ignored, and empty input returns no rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from platewatch.errors import SettingsError
from platewatch.llm.hnsw import NO_NODE, Graph
from platewatch.llm.ragged import (
    lengths_to_offsets,
    from_lists,
    concat_ranges,
    to_lists,
)
from platewatch.llm.texts import mix64
from platewatch.operators.joins import broadcast_if_small
from platewatch.storage.workspace import materialize

_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the sharded HNSW index.

    Each node gets `degree` edges, found with a beam width of `build_beam`. Each shard holds about
    `shard_values` numeric values.
    """

    degree: int = 16
    build_beam: int = 64
    shard_values: int = 2**21
    min_shards: int = 6

    def __post_init__(self) -> None:
        if (
            self.degree < 2
            or min(self.build_beam, self.shard_values, self.min_shards) < 1
        ):
            raise SettingsError(f"{self} is out of range.")


def build_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index all valid vectors. The result has one row of flat arrays per shard and can be written to Parquet.

    Identical vectors within a shard share one node. `vectors` holds the nodes' original components,
    `neighbours` the graph, `ids` each node's ids in ascending order, and `id_counts` the id count per node.
    """
    valid_vectors = _select_valid_vectors(vectors, id_col, vector_col)
    n_values = count("*") * (col("dimensions") + 2 * settings.degree)
    n_shards = greatest(
        ceil(n_values / settings.shard_values), lit(settings.min_shards)
    ).cast("int")
    shard_counts = materialize(
        valid_vectors.groupBy("dimensions").agg(n_shards.alias("shards"))
    )
    shard_id = pmod(xxhash64("id"), "shards").cast("int")
    sharded = (
        valid_vectors.join(broadcast_if_small(shard_counts), "dimensions")
        .withColumn("shard", shard_id)
        .drop("shards")
    )

    n_partitions = shard_counts.agg(F.max("shards")).first()[0] or 1
    by_id = sharded.repartitionById(n_partitions, "shard").groupBy(
        "dimensions", "shard", "id"
    )
    deduplicated = by_id.agg(F.min("vector").alias("vector"))
    array_fields = f"ids array<long>, id_counts array<long>, vectors {dict(valid_vectors.dtypes)['vector']}, neighbours array<int>"
    degree = settings.degree
    beam = settings.build_beam
    return deduplicated.groupBy("dimensions", "shard").applyInArrow(
        lambda rows: _index_shard(rows, degree, beam),
        f"dimensions int, shard int, degree int, {array_fields}",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 160,
    queries_per_block: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Search a stored index for each query's `k` nearest neighbours, returning `query_id`, `rank`, the id and `score`.

    A query's own id is excluded. Ties go to the smaller id. A wider `beam` improves recall.
    """
    valid_queries = (
        _select_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    valid_queries = materialize(valid_queries.withColumn("dimensions", size("vector")))
    n_blocks = max(1, math.ceil(valid_queries.count() / queries_per_block))
    shard_counts = materialize(
        index.groupBy("dimensions").agg((F.max("shard") + 1).alias("shards"))
    )
    n_partitions = n_blocks * (shard_counts.agg(F.max("shards")).first()[0] or 1)

    block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    query_task_ids = sequence(block_id, col("shards") * n_blocks - 1, lit(n_blocks))
    shard_task_ids = sequence(
        col("shard") * n_blocks, (col("shard") + 1) * n_blocks - 1
    )
    replicated_queries = valid_queries.join(
        broadcast_if_small(shard_counts), "dimensions"
    ).withColumn("task", explode(query_task_ids))
    replicated_shards = index.withColumn("task", explode(shard_task_ids))
    grouped_shards, grouped_queries = (
        df.repartitionById(n_partitions, "task").groupBy("task", "dimensions")
        for df in (replicated_shards, replicated_queries)
    )
    candidates = grouped_shards.cogroup(grouped_queries).applyInArrow(
        lambda shard, query_block: _search_shard(shard, query_block, k, beam),
        "query_id long, id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    is_float32 = vectors.select(vector_col).dtypes[0][1] == "array<float>"
    vector = col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        col(id_col).isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_vectors.select(col(id_col).cast("long"), vector, size(vector)).toDF(
        "id", "vector", "dimensions"
    )


def _index_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    ids = rows["id"].to_numpy()
    vectors = from_lists(rows["vector"])[0].reshape(len(ids), -1)
    unique_vectors, row_to_vector = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.argsort(mix64(np.arange(len(unique_vectors), dtype=np.uint64) + 1))
    row_to_node = np.argsort(permutation)[row_to_vector]
    arrays = {
        "ids": ids[np.lexsort((ids, row_to_node))],
        "id_counts": np.bincount(row_to_node),
        "vectors": unique_vectors[permutation].ravel(),
        "neighbours": Graph.build(
            _normalize_vectors(unique_vectors[permutation]).astype(np.float32),
            degree,
            beam,
        ).neighbours,
    }
    metadata = {
        "dimensions": rows["dimensions"][:1],
        "shard": rows["shard"][:1],
        "degree": pa.array([degree], pa.int32()),
    }
    return pa.table(
        metadata
        | {
            name: to_lists(values, np.array([len(values)]))
            for name, values in arrays.items()
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam: int
) -> pa.Table:
    results = [
        pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(shard) or not len(query_block):
        return results[0]
    arrays = shard.select(["ids", "id_counts", "vectors", "neighbours"]).columns
    ids, id_counts, vectors, neighbours = (from_lists(column)[0] for column in arrays)
    vectors, id_offsets = _normalize_vectors(
        vectors.reshape(len(id_counts), -1)
    ), lengths_to_offsets(id_counts)
    graph = Graph(vectors.astype(np.float32), neighbours, shard["degree"][0].as_py())

    for batch in query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids, queries = batch["id"].to_numpy(), _normalize_vectors(
            from_lists(batch["vector"])[0].reshape(len(batch), -1)
        )
        candidates = graph.search(queries.astype(np.float32), max(beam, k + 1))
        scores = np.column_stack(
            [(queries * vectors[nodes]).sum(axis=1) for nodes in candidates.T]
        )
        scores[candidates == NO_NODE] = -np.inf
        # Keep the top k + 1 nodes and up to k + 1 ids per node, so enough remain after excluding the query's own id.
        query_idx, candidate_idx = np.nonzero(
            (candidates != NO_NODE) & (scores >= np.sort(scores, axis=1)[:, [-k - 1]])
        )
        nodes = candidates[query_idx, candidate_idx]
        hit_counts = np.minimum(id_counts[nodes], k + 1)
        hits = {
            "query_id": np.repeat(query_ids[query_idx], hit_counts),
            "id": ids[concat_ranges(id_offsets[nodes], hit_counts)],
            "score": np.repeat(scores[query_idx, candidate_idx], hit_counts),
        }
        results.append(pa.table(hits).filter(hits["query_id"] != hits["id"]))
    return pa.concat_tables(results)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return unit vectors in double precision, scaling by a power of two first so the squares cannot overflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from platewatch.operators.joins import salted_lookup_join
from platewatch.storage.workspace import materialize

EDGES_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` in `edges` (two columns of the same type) with a representative node of its `component`.

    The graph is contracted in phases, following Łącki, Mirrokni and Włodarczyk (2018): nodes get random
    ranks, each is labelled with its lowest-ranked neighbour, and nodes with the same label are merged.
    This takes a logarithmic number of phases, regardless of diameter. Here labels propagate to all
    connected nodes within a block of edges, which saves phases without an extra shuffle. The edges of
    a high-degree node stay distributed across blocks, each of which emits one row for that node.
    Iteration ends once the remaining edges fit in a single block.
    """
    edges = edges.toDF("source", "target")
    node_type = edges.schema["source"].dataType.simpleString()
    phase_labels = []
    while True:
        edges = materialize(edges)
        num_blocks = max(1, math.ceil(edges.count() / edges_per_block))
        ranks = {
            f"{endpoint}_rank": xxhash64(lit(len(phase_labels)), endpoint)
            for endpoint in edges.columns
        }
        ranked_edges = edges.coalesce(num_blocks).withColumns(ranks)
        local_roots = materialize(
            ranked_edges.mapInArrow(
                _make_block_solver(edges_per_block),
                f"node {node_type}, root {node_type}, rank long",
            )
        )
        if num_blocks == 1:
            break
        phase_labels.append(
            materialize(
                local_roots.groupBy("node").agg(
                    min_by("root", "rank").alias("component")
                )
            )
        )
        edges = _contract_edges(local_roots, phase_labels[-1])

    components = local_roots.select("node", col("root").alias("component"))
    for labels in reversed(phase_labels):
        relabelled = salted_lookup_join(
            labels,
            components.toDF("component", "final"),
            ["component"],
            spread_by=["node"],
        )
        components = materialize(
            relabelled.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _contract_edges(local_roots: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their component labels, dropping self-loops and duplicates."""
    source_relabelled = (
        local_roots.join(labels, "node")
        .select(col("component").alias("source"), "root")
        .distinct()
    )
    relabelled = source_relabelled.join(labels.toDF("root", "target"), "root")
    return (
        relabelled.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )


def _make_block_solver(
    edges_per_block: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that maps each node to the lowest-ranked node of its component in a block.

    The functions are nested so that they are pickled by value and executors need not import this module.
    """

    def find_roots(sources: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
        roots = np.arange(size)
        while not np.array_equal(roots[sources], roots[targets]):
            endpoint_roots = roots[sources], roots[targets]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
        return roots

    def solve_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        source, target, source_rank, target_rank = pa.Table.from_batches(block).columns
        endpoints = pa.concat_arrays(source.chunks + target.chunks).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = np.concatenate([source_rank, target_rank])
        rank_order = np.argsort(ranks)
        roots = find_roots(
            *np.split(np.argsort(rank_order)[node_indices], 2), size=len(ranks)
        )
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            {"node": nodes, "root": nodes.take(roots), "rank": ranks[rank_order][roots]}
        )

    def solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield solve_block(block)
                block = []
        if block:
            yield solve_block(block)

    return solve_blocks

"""Per-shard hierarchical navigable small world (HNSW) graph in flat arrays (Malkov and Yashunin, 2018).

Nodes are expected in random order. Layer 0 contains all nodes and each higher layer the first 1/`degree` of
the layer below, so a node has the same id in every layer and node 0 is the entry point. Inserts and queries
are batched: all searches in a batch advance in lockstep using vectorized array operations.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# A beam entry packs a distance, a node id and an expanded flag, so that entries sort by distance.
_EXPANDED_FLAG = np.uint64(1)
_EMPTY_ENTRY = np.uint64(2**64 - 1)
_MAX_INSERT_BATCH_SIZE = 512
_VISITED_BYTES = 2**25

# Expand several nodes per step to amortize the beam sort, and gather vectors in blocks that fit in the CPU cache.
_EXPANSIONS_PER_STEP = 4
_CACHED_VALUES = 2**16


@dataclass(frozen=True)
class Graph:
    """HNSW graph over unit `vectors`. `neighbours` is a flat adjacency array with fixed slots per layer and node."""

    vectors: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        shapes = _layer_shapes(len(vectors), degree)
        graph = cls(
            vectors,
            np.full(sum(rows * slots for rows, slots in shapes), NO_NODE, np.int32),
            degree,
        )
        n_inserted = 1
        for level, (size, _) in reversed(list(enumerate(shapes))):
            while n_inserted < size:
                batch = np.arange(
                    n_inserted,
                    min(
                        size, n_inserted + min(n_inserted // 2 + 1, graph._wave_size())
                    ),
                )
                graph._insert(batch, level, beam_width)
                n_inserted += len(batch)
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return a view of `neighbours` for each layer, bottom layer first, with one row per node."""
        shapes = _layer_shapes(len(self.vectors), self.degree)
        flat_layers = np.split(
            self.neighbours, np.cumsum([rows * slots for rows, slots in shapes])[:-1]
        )
        return [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each unit query vector's approximate nearest neighbours, nearest first, padded with `NO_NODE`."""
        base_layer, *upper_layers = self.layers()
        results = []
        for batch in np.array_split(queries, len(queries) // self._wave_size() + 1):
            entry_points = np.zeros((len(batch), 1), np.int32)
            for links in reversed(upper_layers):
                entry_points = self._walk(links, batch, entry_points, 1)
            results.append(self._walk(base_layer, batch, entry_points, beam_width))
        return np.concatenate(results)

    def _wave_size(self) -> int:
        return int(
            np.clip(_VISITED_BYTES // len(self.vectors), 1, _MAX_INSERT_BATCH_SIZE)
        )

    def _insert(self, batch: np.ndarray, top_level: int, beam_width: int) -> None:
        batch_vectors = self.vectors[batch]
        # Nodes in the same batch are not yet reachable in the graph, so add the nearest ones as candidates directly.
        similarities = batch_vectors @ batch_vectors.T
        np.fill_diagonal(similarities, -np.inf)
        batch_neighbours = batch[
            np.argsort(-similarities, axis=1)[
                :, : min(self.degree // 2, len(batch) - 1)
            ]
        ]

        entry_points = np.zeros((len(batch), 1), np.int32)
        for level, links in reversed(list(enumerate(self.layers()))):
            entry_points = self._walk(
                links,
                batch_vectors,
                entry_points,
                beam_width if level <= top_level else 1,
            )
            if level <= top_level:
                links[batch, : self.degree] = self._choose(
                    batch, np.hstack([entry_points, batch_neighbours]), self.degree
                )
                self._link_back(links, batch)

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run best-first search in one layer, expanding the nearest unexpanded nodes until none remain in the beam."""
        active_idx = np.arange(len(queries))
        beams = np.full((len(queries), width), _EMPTY_ENTRY)
        results = np.empty((len(queries), width), np.uint64)
        # Column 0 of each query's row is reserved for `NO_NODE`, which is treated as visited.
        unvisited = np.ones((len(queries), len(self.vectors) + 1), bool)
        unvisited[:, 0] = False
        frontier = [entry_points]
        while len(active_idx):
            new_entries = [
                self._arrivals(candidates, active_idx, queries, unvisited)
                for candidates in frontier
            ]
            beams = np.sort(np.hstack([beams, *new_entries]), axis=1)[:, :width]
            is_unexpanded = beams & _EXPANDED_FLAG == 0
            is_active = is_unexpanded.any(axis=1)
            results[active_idx[~is_active]] = beams[~is_active]
            active_idx, beams, is_unexpanded = (
                active_idx[is_active],
                beams[is_active],
                is_unexpanded[is_active],
            )

            # A beam with no unexpanded nodes left re-expands its first node, which yields no new candidates.
            rows, frontier = np.arange(len(active_idx)), []
            for _ in range(min(width, _EXPANSIONS_PER_STEP)):
                nearest = is_unexpanded.argmax(axis=1)
                is_unexpanded[rows, nearest] = False
                beams[rows, nearest] |= _EXPANDED_FLAG
                frontier.append(
                    links.take(_decode_node_ids(beams[rows, nearest]), axis=0)
                )
        return _decode_node_ids(results)

    def _arrivals(
        self,
        candidates: np.ndarray,
        active_idx: np.ndarray,
        queries: np.ndarray,
        unvisited: np.ndarray,
    ) -> np.ndarray:
        """Mark each query's unvisited candidates as visited and return their beam entries. Only these are scored."""
        flat_idx = (candidates + (active_idx * unvisited.shape[1] + 1)[:, None]).ravel()
        new_idx = np.flatnonzero(unvisited.take(flat_idx))
        unvisited.reshape(-1)[flat_idx.take(new_idx)] = False
        nodes = candidates.take(new_idx)
        query_idx = active_idx.take(new_idx // candidates.shape[1])
        cosines = np.empty(len(new_idx), np.float32)
        block_size = max(1, _CACHED_VALUES // queries.shape[1])
        for start in range(0, len(new_idx), block_size):
            block = slice(start, start + block_size)
            cosines[block] = np.vecdot(
                self.vectors.take(nodes[block], axis=0),
                queries.take(query_idx[block], axis=0),
            )
        distances = np.abs(1 - cosines).view(np.uint32).astype(np.uint64)
        entries = np.full(candidates.size, _EMPTY_ENTRY)
        entries[new_idx] = distances << 32 | nodes.astype(np.uint64) << 1
        return entries.reshape(candidates.shape)

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates closer to a selected neighbour than to the node.

        This heuristic diversifies link directions and prevents dense clusters from becoming disconnected.
        """
        rows = np.arange(len(nodes))
        cosines = (
            self.vectors.take(candidates, axis=0) @ self.vectors[nodes][:, :, None]
        )[:, :, 0]
        order = np.argsort(np.where(candidates == NO_NODE, np.inf, -cosines), axis=1)
        candidates = candidates[rows[:, None], order]
        cosines = cosines[rows[:, None], order]
        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            candidate_vectors
            @ np.ascontiguousarray(candidate_vectors.transpose(0, 2, 1))
            > cosines[:, None, :]
        )

        selected = np.full((len(nodes), max_neighbours), NO_NODE, np.int32)
        counts = np.zeros(len(nodes), int)
        is_pruned = candidates == NO_NODE
        for column in range(candidates.shape[1]):
            accepted_rows = np.flatnonzero(
                ~is_pruned[:, column] & (counts < max_neighbours)
            )
            selected[accepted_rows, counts[accepted_rows]] = candidates[
                accepted_rows, column
            ]
            counts[accepted_rows] += 1
            is_pruned[accepted_rows] |= dominates[accepted_rows, column]
        return selected

    def _link_back(self, links: np.ndarray, batch: np.ndarray) -> None:
        """Add the reverse of each new link. Nodes over the neighbour limit reselect from their old and new links."""
        max_neighbours = links.shape[1]
        rows, columns = np.nonzero(links[batch] != NO_NODE)
        sources = batch[rows]
        targets = links[batch[rows], columns]
        missing_idx = np.flatnonzero(~(links[targets] == sources[:, None]).any(axis=1))
        order = missing_idx[np.argsort(targets[missing_idx], kind="stable")]
        sources, targets = sources[order], targets[order]
        link_ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)

        for start_rank in range(0, link_ranks.max(initial=-1) + 1, self.degree // 2):
            in_round = (link_ranks >= start_rank) & (
                link_ranks < start_rank + self.degree // 2
            )
            nodes, link_rows = np.unique(targets[in_round], return_inverse=True)
            extended = np.pad(
                links[nodes], ((0, 0), (0, self.degree // 2)), constant_values=NO_NODE
            )
            used_slots = (extended != NO_NODE).sum(axis=1)
            extended[
                link_rows, used_slots[link_rows] + link_ranks[in_round] - start_rank
            ] = sources[in_round]
            links[nodes] = extended[:, :max_neighbours]
            overflow_rows = np.flatnonzero(extended[:, max_neighbours] != NO_NODE)
            for block in np.array_split(
                overflow_rows, len(overflow_rows) // _MAX_INSERT_BATCH_SIZE + 1
            ):
                links[nodes[block]] = self._choose(
                    nodes[block], extended[block], max_neighbours
                )


def _layer_shapes(size: int, degree: int) -> list[tuple[int, int]]:
    """Return (node count, neighbour slots per node) for each layer. The bottom layer has twice as many slots."""
    shapes = [(size, 2 * degree)]
    while (size := size // degree) > 1:
        shapes.append((size, degree))
    return shapes


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    """Extract node ids from beam entries. An empty entry has all bits set, so it decodes to `NO_NODE`."""
    return entries.astype(np.int32) >> 1

"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Inserts and queries are batched, and all searches in a batch advance in lockstep so that every step
is vectorised. A search passes its entire beam to the next layer as entry points, because a single
entry point could get stuck in a cluster of near-duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillmart.llm.batches import counts_to_offsets

NO_NODE = -1

_BATCH_SIZE = 256

# Each step expands a fraction of the beam and computes distances in chunks that fit in CPU cache.
_STEPS_PER_BEAM = 16
_CACHED_VALUES = 1 << 15


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph whose layer ``n`` contains the first ``layer_sizes[n]`` vectors.

    Node 0 is the entry point. ``neighbours`` is a flat adjacency array ordered by layer, then node,
    with ``degree`` slots per node (twice as many in layer 0). Unused slots hold ``NO_NODE``.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph of distinct vectors. They must be shuffled, as order determines level."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        neighbours = np.full(degree * (sum(sizes) + sizes[0]), NO_NODE, np.int32)
        graph = cls(vectors, np.array(sizes), neighbours, degree)
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted, min(2 * n_inserted, n_inserted + _BATCH_SIZE, len(vectors))
            )
            graph._insert(batch, beam)
            n_inserted += len(batch)
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return one layer's adjacency lists as a view of ``neighbours``, with a row per node."""
        slot_counts = self.layer_sizes * self.degree
        slot_counts[0] *= 2
        start, end = counts_to_offsets(slot_counts)[level : level + 2]
        return self.neighbours[start:end].reshape(self.layer_sizes[level], -1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``beam`` neighbours per query and their squared distances, nearest first."""
        results = []
        for batch in np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE)):
            nodes = np.zeros((len(batch), 1), np.int64)
            for level in reversed(range(len(self.layer_sizes))):
                nodes, distances = self._search_layer(level, batch, nodes, beam)
            results.append((nodes, distances))
        return tuple(np.concatenate(arrays) for arrays in zip(*results))

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ):
        """Run best-first search until each query's top ``beam`` candidates are all expanded."""
        adjacency = self.layer(level)
        rows = np.arange(len(queries))[:, None]
        nodes = entry_points
        distances = self._distances(queries, entry_points)
        pending = entry_points != NO_NODE
        # The last column is a sentinel for NO_NODE and is always marked as visited.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = visited[rows, nodes] = True
        while pending.any():
            expand_idx = np.argsort(~pending, axis=1, kind="stable")[
                :, : -(-beam // _STEPS_PER_BEAM)
            ]
            candidates = np.where(
                pending[rows, expand_idx, None],
                adjacency[nodes[rows, expand_idx]],
                NO_NODE,
            )
            pending[rows, expand_idx] = False
            for neighbours in candidates.swapaxes(0, 1):
                neighbours[visited[rows, neighbours]] = NO_NODE
                visited[rows, neighbours] = True
            candidates = candidates.reshape(len(queries), -1)
            nodes = np.hstack([nodes, candidates])
            pending = np.hstack([pending, candidates != NO_NODE])
            distances = np.hstack([distances, self._distances(queries, candidates)])
            nearest_idx = rows, np.argsort(distances, axis=1, kind="stable")[:, :beam]
            nodes = nodes[nearest_idx]
            distances = distances[nearest_idx]
            pending = pending[nearest_idx]
        return nodes, distances

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute squared distances from each query to its row of nodes (inf for ``NO_NODE``)."""
        distances = np.full(nodes.size, np.inf)
        valid_idx = np.flatnonzero(nodes != NO_NODE)
        chunk_size = 1 + _CACHED_VALUES // queries.shape[1]
        for start in range(0, len(valid_idx), chunk_size):
            chunk_idx = valid_idx[start : start + chunk_size]
            diffs = self.vectors.take(nodes.take(chunk_idx), axis=0)
            diffs -= queries.take(chunk_idx // nodes.shape[1], axis=0)
            distances[chunk_idx] = _squared_norms(diffs)
        return distances.reshape(nodes.shape)

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        """Insert a batch of nodes, comparing them pairwise as search cannot reach them yet."""
        entry_points = np.zeros((len(batch), 1), np.int64)
        for level in reversed(range(len(self.layer_sizes))):
            new_nodes = batch[batch < self.layer_sizes[level]]
            entry_points, distances = self._search_layer(
                level, self.vectors[batch], entry_points, beam
            )
            if len(new_nodes):
                batch_distances = _pairwise_squared_distances(
                    self.vectors[new_nodes] - self.vectors[new_nodes[0]]
                )
                batch_distances[np.triu_indices(len(new_nodes))] = np.inf
                nodes = np.hstack(
                    [
                        entry_points[: len(new_nodes)],
                        np.broadcast_to(new_nodes, batch_distances.shape),
                    ]
                )
                distances = np.hstack([distances[: len(new_nodes)], batch_distances])
                nodes[np.isinf(distances)] = NO_NODE
                candidates = np.take_along_axis(
                    nodes, np.argsort(distances)[:, :beam], 1
                )
                self._link(
                    self.layer(level),
                    new_nodes,
                    self._diverse(new_nodes, candidates, self.degree),
                )

    def _link(
        self, adjacency: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add bidirectional edges, pruning old and new edges of nodes over the maximum degree."""
        adjacency[new_nodes, : selected.shape[1]] = selected
        rows, columns = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[rows, columns], kind="stable")
        targets, first_idx, target_idx = np.unique(
            selected[rows, columns][order], True, True
        )
        slots = np.arange(len(order)) - first_idx[target_idx]
        incoming = np.full((len(targets), slots.max(initial=0) + 1), NO_NODE)
        incoming[target_idx, slots] = new_nodes[rows[order]]
        merged = -np.sort(-np.hstack([adjacency[targets], incoming]))
        max_degree = adjacency.shape[1]
        counts = (merged != NO_NODE).sum(1)
        adjacency[targets] = merged[:, :max_degree]
        for count in np.unique(counts[counts > max_degree]):
            nodes_to_prune = targets[counts == count]
            candidates = merged[counts == count, :count]
            adjacency[nodes_to_prune] = self._diverse(
                nodes_to_prune, candidates, max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select ``n_neighbours`` per node, nearest first, using the HNSW diversity heuristic.

        Candidates closer to a selected neighbour than to the node only fill leftover slots.
        """
        diffs = self.vectors[candidates] - self.vectors[nodes, None]
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(diffs))
        rows = np.arange(len(nodes))[:, None]
        order = np.argsort(distances)
        candidates = candidates[rows, order]
        distances = distances[rows, order]
        dominates = (
            _pairwise_squared_distances(diffs[rows, order]) < distances[:, None, :]
        )
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                dominates[:, i, i + 1 :] & is_selected[:, i, None]
            )
        return candidates[
            rows, np.argsort(~is_selected, kind="stable")[:, :n_neighbours]
        ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances within each point set, batched over the leading axes."""
    norms = _squared_norms(points)
    return (
        norms[..., :, None]
        + norms[..., None, :]
        - 2 * (points @ points.swapaxes(-1, -2))
    )

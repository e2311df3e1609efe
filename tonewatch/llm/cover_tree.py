"""Cover trees and dual-tree maximum inner product search between two blocks of vectors.

Uses the bound from Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014). It only
requires each node's radius to cover its descendants, so the tree's shape affects performance but
not results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tonewatch.llm.arrays import concat_ranges

NO_SCORE = np.iinfo(np.int64).min
LEAF_SIZE = 192

# Cap the fan-out; in high dimensions every point would otherwise be a child of the root.
_MAX_CHILDREN = 8
_NODES_PER_STEP = 16
_ROUNDING_MARGIN = 1e-9
_EXACT_FLOAT_LIMIT = 2.0**52


def farthest_first(
    points: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select centres more than ``radius`` apart by farthest-first traversal from point 0.

    Stops once all points are covered or ``max_centres`` is reached. Returns the centres, the index
    of each point's nearest centre in that list, and the distance to it.
    """
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    distances = np.linalg.norm(points - points[0], axis=1)
    while len(centres) < max_centres and distances.max() > radius:
        centres.append(int(distances.argmax()))
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        nearest[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, nearest, distances


def score_upper_bounds(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product between points in one ball and each other ball."""
    norm = np.linalg.norm(centre)
    norms = np.linalg.norm(centres, axis=1)
    margin = _ROUNDING_MARGIN * (norm + radius) * (norms + radii)
    return centres @ centre + radius * norms + radii * norm + radius * radii + margin


class CoverTree:
    """A tree of bounding balls. Node 0 is the root; a node shares its centre with its first child.

    Children halve their parent's radius where the fan-out limit allows. Node ``i`` covers the
    points ``order[starts[i] : starts[i] + sizes[i]]``, the first of which is its centre.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        n_children = []
        for start, size in spans:
            members = self.order[start : start + size]
            node_points = points[members]
            radii.append(np.linalg.norm(node_points - node_points[0], axis=1).max())
            sizes = []
            if size > leaf_size:
                permutation, sizes = _split(node_points, radii[-1])
                members[:] = members[permutation]
                spans.extend(zip(start + sizes.cumsum() - sizes, sizes))
            n_children.append(len(sizes))
        self.starts, self.sizes = np.array(spans).T
        self.centres = points[self.order[self.starts]]
        self.radii = np.array(radii)
        self.n_children = np.array(n_children)
        self._first_child = 1 + self.n_children.cumsum() - self.n_children

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return concat_ranges(self._first_child[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]


def _split(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation grouping points by child (centre first) and the size of each child."""
    _, assignments, distances = farthest_first(points, radius / 2, _MAX_CHILDREN)
    permutation = np.lexsort((distances, assignments))
    sizes = np.bincount(assignments)
    # Distance cannot separate duplicates or a dense cluster among outliers, so split them evenly.
    if distances.max() >= radius / 2 and sizes.max() > len(points) * (
        1 - 1 / _MAX_CHILDREN
    ):
        n_children = min(_MAX_CHILDREN, len(points))
        sizes = np.bincount(np.arange(len(points)) % n_children)
    return permutation, sizes


@dataclass(frozen=True)
class Vectors:
    """Integer vectors, one per row of ``values``, with their ``ids``."""

    ids: np.ndarray
    values: np.ndarray


class DualTreeSearch:
    """Find the top ``k`` candidates per query, excluding self-matches. Smaller ids break score ties.

    ``thresholds`` holds the score and id that a candidate must match or beat for each query, as
    known from other blocks. The search tightens them. ``n_scored`` counts inner products computed.
    """

    def __init__(
        self,
        queries: Vectors,
        data: Vectors,
        k: int,
        thresholds: np.ndarray,
        leaf_size: int = LEAF_SIZE,
    ):
        query_points = queries.values.astype(float)
        data_points = data.values.astype(float)
        self._groups = CoverTree(query_points, leaf_size)
        self._nodes = CoverTree(data_points, leaf_size)
        score_bound = (
            np.linalg.norm(query_points, axis=1).max()
            * np.linalg.norm(data_points, axis=1).max()
        )
        # Float multiplication is much faster than integer multiplication, so use it when exact.
        if score_bound < _EXACT_FLOAT_LIMIT:
            queries = Vectors(queries.ids, query_points)
            data = Vectors(data.ids, data_points)
        self._queries = queries
        self._data = data
        self._k = k
        self._floor_scores, self._floor_ids = thresholds.copy()
        self.n_scored = 0

    def best(self) -> np.ndarray:
        """Return the results as a ``(3, n)`` array of query ids, candidate ids and scores."""
        return np.hstack([np.empty((3, 0), np.int64), *self._descend(0, np.array([0]))])

    def _descend(self, query_node: int, data_nodes: np.ndarray) -> Iterator[np.ndarray]:
        """Search a query subtree, expanding the node with the larger radius in each pair."""
        if not self._groups.n_children[query_node]:
            yield self._finish(query_node, data_nodes)
            return
        while len(data_nodes := self._promising(query_node, data_nodes)):
            should_expand = (
                self._nodes.radii[data_nodes] > self._groups.radii[query_node]
            )
            should_expand &= self._nodes.n_children[data_nodes] > 0
            if not should_expand.any():
                for child in self._groups.children([query_node]):
                    yield from self._descend(child, data_nodes)
                return
            data_nodes = np.append(
                data_nodes[~should_expand],
                self._nodes.children(data_nodes[should_expand]),
            )

    def _finish(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Run a best-first search over the data nodes for one query leaf."""
        query_rows = self._groups.members([query_node])
        results = np.empty((3, 0), np.int64)
        while len(data_nodes := self._promising(query_node, data_nodes)):
            batch = data_nodes[:_NODES_PER_STEP]
            remaining = data_nodes[_NODES_PER_STEP:]
            data_rows = self._nodes.members(batch[self._nodes.n_children[batch] == 0])
            results = self._keep_best(
                np.hstack([results, self._contenders(query_rows, data_rows)])
            )
            data_nodes = np.append(remaining, self._nodes.children(batch))
        return np.array([self._queries.ids[results[0]], *results[1:]])

    def _promising(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return data nodes whose bound reaches the query node's lowest k-th score, best first."""
        ball = self._groups.centres[query_node], self._groups.radii[query_node]
        bounds = score_upper_bounds(
            *ball, self._nodes.centres[data_nodes], self._nodes.radii[data_nodes]
        )
        unpruned = np.flatnonzero(
            bounds >= self._floor_scores[self._groups.members([query_node])].min()
        )
        return data_nodes[unpruned[np.argsort(-bounds[unpruned])]]

    def _contenders(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        """Return the query index, candidate id and score of pairs meeting the query's threshold."""
        scores = (
            self._queries.values[query_rows] @ self._data.values[data_rows].T
        ).astype(np.int64)
        self.n_scored += scores.size
        min_scores = self._floor_scores[query_rows]
        if len(data_rows) > self._k and (min_scores == NO_SCORE).any():
            # Use the top k + 1, since one of them may be a self-match.
            min_scores = np.maximum(
                min_scores, np.partition(scores, -self._k - 1)[:, -self._k - 1]
            )
        row, col = np.nonzero(scores >= min_scores[:, None])
        query_idx = query_rows[row]
        ids = self._data.ids[data_rows[col]]
        scores = scores[row, col]
        meets_threshold = (scores > self._floor_scores[query_idx]) | (
            ids <= self._floor_ids[query_idx]
        )
        return np.array([query_idx, ids, scores])[
            :, meets_threshold & (ids != self._queries.ids[query_idx])
        ]

    def _keep_best(self, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        query_idx, ids, scores = candidates
        rank = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
        is_kth = rank == self._k - 1
        self._floor_scores[query_idx[is_kth]], self._floor_ids[query_idx[is_kth]] = (
            scores[is_kth],
            ids[is_kth],
        )
        return candidates[:, rank < self._k]

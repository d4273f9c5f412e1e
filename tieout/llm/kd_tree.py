"""A KD-tree over one shard of vectors, with batched best-first nearest-neighbour search."""

import numpy as np

from tieout.llm import batches

METRICS = ("inner_product", "euclidean")
NO_ID = np.iinfo(np.int64).max


def lowest(dtype: np.dtype) -> float:
    """Return a sentinel that is lower than any valid score of ``dtype``."""
    return -np.inf if np.issubdtype(dtype, np.floating) else -NO_ID


class TopKResults:
    """The running top ``k`` results per query, ordered by descending score, then ascending id.

    Entries are initialised with the kth score and id known from other shards, so candidates and
    nodes that cannot beat that threshold are pruned.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)

    def admits(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-id mask of the ``scores`` that beat their query's kth result."""
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def merge(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates, given as parallel arrays, into the top ``k``."""
        updated = np.unique(query_idx)
        k = self.ids.shape[1]
        found = np.concatenate([self.found[updated].ravel(), np.ones(len(ids), bool)])
        query_idx = np.concatenate([np.repeat(updated, k), query_idx])
        ids = np.concatenate([self.ids[updated].ravel(), ids])
        scores = np.concatenate([self.scores[updated].ravel(), scores])
        order = np.lexsort([ids, -scores, query_idx])
        top_k = order[batches.find_run_starts(query_idx[order])[:, None] + np.arange(k)]
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]
        self.found[updated] = found[top_k]


class KdTree:
    """A KD-tree with median splits on the widest dimension and a tight bounding box per node.

    Node ``n`` has the children ``2n + 1`` and ``2n + 2``. Higher scores are better, so the
    Euclidean score is the negated squared distance.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, metric: str, leaf_rows: int
    ):
        self.metric = metric
        self.branches = 2 ** ((len(ids) - 1) // max(2, leaf_rows)).bit_length() - 1
        node_rows, low, high = [np.arange(len(ids))], [], []
        for node in range(2 * self.branches + 1):
            points = vectors[node_rows[node]]
            low.append(points.min(axis=0))
            high.append(points.max(axis=0))
            if node < self.branches:
                order = np.argpartition(
                    points[:, (high[node] - low[node]).argmax()], len(points) // 2
                )
                node_rows += np.split(node_rows[node][order], [len(points) // 2])
        self.low = np.array(low)
        self.high = np.array(high)
        self.leaves = [
            (ids[rows], vectors[rows]) for rows in node_rows[self.branches :]
        ]

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, results: TopKResults
    ) -> int:
        """Update ``results``, skipping each query's excluded id, and return the leaf visit count.

        ``frontier`` is a per-query priority queue of upper bounds for unvisited nodes. In each step,
        every query expands its highest-bound node, stopping once that bound is below its kth score.
        """
        sentinel = lowest(queries.dtype)
        frontier = np.full((len(queries), len(self.low)), sentinel, queries.dtype)
        active, leaf_visits = np.arange(len(queries)), 0
        frontier[:, 0] = self._bounds(queries, np.zeros(len(queries), int))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            can_improve = (bounds > sentinel) & (bounds >= results.scores[active, -1])
            active, nodes = active[can_improve], nodes[can_improve]
            frontier[active, nodes] = sentinel
            is_internal = nodes < self.branches
            for child in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[active[is_internal], child] = self._bounds(
                    queries[active[is_internal]], child
                )
            candidates = [
                self._read_leaf(
                    leaf, active[nodes == leaf], queries, excluded_ids, results
                )
                for leaf in np.unique(nodes[~is_internal])
            ]
            if candidates:
                results.merge(*map(np.concatenate, zip(*candidates)))
            leaf_visits += np.count_nonzero(~is_internal)
        return leaf_visits

    def _read_leaf(
        self, leaf, query_idx, queries, excluded_ids, results
    ) -> tuple[np.ndarray, ...]:
        (ids, vectors), batch = self.leaves[leaf - self.branches], queries[query_idx]
        scores = batch @ vectors.T
        if self.metric == "euclidean":
            scores = (
                2 * scores
                - (batch * batch).sum(axis=1)[:, None]
                - (vectors * vectors).sum(axis=1)
            )
        is_candidate = results.admits(query_idx, ids, scores)
        if excluded_ids is not None:
            is_candidate &= ids != excluded_ids[query_idx, None]
        rows, cols = np.nonzero(is_candidate)
        return query_idx[rows], ids[cols], scores[rows, cols]

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within its node's bounding box."""
        low, high = self.low[nodes], self.high[nodes]
        if self.metric == "euclidean":
            bounds = -np.square(queries - np.clip(queries, low, high)).sum(axis=1)
        else:
            bounds = np.maximum(queries * low, queries * high).sum(axis=1)
        if np.issubdtype(bounds.dtype, np.floating):
            # Add a tolerance so rounding never puts a bound below the score of a point in the box.
            magnitude = np.abs(queries) + np.maximum(-low, high)
            bounds += 1e-12 * np.square(magnitude).sum(axis=1)
        return bounds

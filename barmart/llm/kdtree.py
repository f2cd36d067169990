"""A KD-tree for maximum inner product search over one shard of vectors.

Each query visits nodes in its own best-first order, but all queries advance in lockstep. Queries
that reach the same leaf in a step are scored with a single matrix multiplication.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from barmart.llm.batches import find_key_runs

# Integers below this are exact as doubles, and so are sums of products that stay below it.
_MAX_EXACT_DOUBLE_INT = 2**53

# Maximum number of bounds or scores held in memory at once, regardless of the query count.
_NUMBERS_AT_A_TIME = 2**22

Match = tuple[float, int]

_WORST_MATCH: Match = (-math.inf, np.iinfo(np.int64).min)
_NO_CHILDREN = (0, 0)


class KDTree:
    """KD-tree with median splits on the widest dimension and a tight bounding box per node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self._ids = ids.copy()
        self._points = points.copy()
        self._rows = [slice(0, len(ids))]
        children, min_ids, lows, highs = [], [], [], []
        for rows in self._rows:
            node_points = self._points[rows]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            min_ids.append(self._ids[rows].min())
            if len(node_points) <= leaf_size:
                order = np.argsort(self._ids[rows])
                children.append(_NO_CHILDREN)
            else:
                # Break ties by id so that the lowest ids among duplicate points stay together.
                split_dim = np.argmax(highs[-1] - lows[-1])
                order = np.lexsort(
                    (self._ids[rows], node_points[:, split_dim].astype(np.float64))
                )
                median = (rows.start + rows.stop) // 2
                children.append((len(self._rows), len(self._rows) + 1))
                self._rows += [slice(rows.start, median), slice(median, rows.stop)]
            self._points[rows], self._ids[rows] = (
                node_points[order],
                self._ids[rows][order],
            )
        self._children = np.array(children)
        self._least_ids = np.array(min_ids)
        self._lows = np.array(lows)
        self._highs = np.array(highs)
        self._queries_at_a_time = max(
            1, _NUMBERS_AT_A_TIME // max(len(children), leaf_size)
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        thresholds: Sequence[Match | None],
        excluded_ids: Sequence[int | None],
    ) -> Iterator[list[Match]]:
        """Yield each query's top ``k`` matches as (score, id), breaking ties by smallest id.

        A query's threshold is the kth best match already found elsewhere; only better matches are
        returned. Its excluded id is never returned.
        """
        may_round = np.any(self._points % 1) or np.any(queries % 1)
        for start in range(0, len(queries), self._queries_at_a_time):
            batch = slice(start, start + self._queries_at_a_time)
            top_k = _BestMatches(
                k, thresholds[batch], excluded_ids[batch], queries.dtype
            )
            self._best_first(
                queries[batch], self._bounds(queries[batch], may_round), top_k
            )
            yield from top_k.above_floors()

    def _bounds(self, queries: np.ndarray, may_round: bool) -> np.ndarray:
        """Return score upper bounds per query and node, from the best bounding box corner."""
        bounds = (
            np.maximum(queries, 0) @ self._highs.T
            + np.minimum(queries, 0) @ self._lows.T
        )
        if may_round:
            magnitude = np.abs(queries) @ np.maximum(
                np.abs(self._lows[0]), np.abs(self._highs[0])
            )
            bounds += (
                2 * queries.shape[1] * np.finfo(np.float64).eps * magnitude[:, None]
            )
        return bounds

    def _best_first(
        self, queries: np.ndarray, bounds: np.ndarray, top_k: "_BestMatches"
    ) -> None:
        """Visit each query's nodes by descending bound until none can beat its kth match."""
        # Order columns by minimum id, because ``argmax`` returns the first of equal bounds.
        column_to_node = np.argsort(self._least_ids)
        node_to_column = np.argsort(column_to_node)
        frontier = np.full_like(bounds, -math.inf)
        frontier[:, node_to_column[0]] = bounds[:, 0]
        active = np.arange(len(queries))
        while len(active):
            nodes = column_to_node[frontier[active].argmax(axis=1)]
            max_bounds = frontier[active, node_to_column[nodes]]
            can_improve = top_k.admits(active, max_bounds, self._least_ids[nodes])
            order = np.flatnonzero(can_improve)[np.argsort(nodes[can_improve])]
            active, nodes = active[order], nodes[order]
            frontier[active, node_to_column[nodes]] = -math.inf

            is_internal = self._children[nodes].any(axis=1)
            parent_queries = active[is_internal, None]
            children = self._children[nodes[is_internal]]
            frontier[parent_queries, node_to_column[children]] = bounds[
                parent_queries, children
            ]
            leaf_queries = active[~is_internal]
            leaves = nodes[~is_internal]
            for run in find_key_runs(leaves):
                rows = self._rows[leaves[run.start]]
                query_idx = leaf_queries[run]
                top_k.offer(
                    query_idx,
                    queries[query_idx] @ self._points[rows].T,
                    self._ids[rows],
                )


class _BestMatches:
    """Sorted running top ``k`` matches per query. Unfilled slots hold the query's threshold."""

    def __init__(
        self,
        k: int,
        thresholds: Sequence[Match | None],
        excluded_ids: Sequence[int | None],
        dtype: np.dtype,
    ):
        scores, ids = zip(*(threshold or _WORST_MATCH for threshold in thresholds))
        self._floors = (
            np.array(scores, dtype)[:, None],
            np.array(ids, np.int64)[:, None],
        )
        self._scores, self._ids = (
            np.repeat(column, k, axis=1) for column in self._floors
        )
        self._barred = np.array(excluded_ids, object)

    def admits(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Check whether each candidate would beat the current kth match of its query."""
        return _is_better_match(
            scores, ids, self._scores[query_idx, -1], self._ids[query_idx, -1]
        )

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge one row of ``scores`` per query into the top k. Column ``ids`` must be sorted."""
        while True:
            top = scores.argmax(axis=1)
            top_scores = scores[np.arange(len(top)), top]
            improves = self.admits(query_idx, top_scores, ids[top])
            if not improves.any():
                return
            query_idx, scores, top, top_scores = (
                v[improves] for v in (query_idx, scores, top, top_scores)
            )
            allowed = ids[top] != self._barred[query_idx]
            self._insert(query_idx[allowed], top_scores[allowed], ids[top[allowed]])
            scores[np.arange(len(top)), top] = -math.inf

    def above_floors(self) -> Iterator[list[Match]]:
        """Yield the matches that beat each query's threshold."""
        counts = _is_better_match(self._scores, self._ids, *self._floors).sum(axis=1)
        for scores, ids, count in zip(
            self._scores.tolist(), self._ids.tolist(), counts
        ):
            yield list(zip(scores[:count], ids[:count]))

    def _insert(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        is_better = _is_better_match(
            scores[:, None], ids[:, None], self._scores[query_idx], self._ids[query_idx]
        )
        for stored, new in ((self._scores, scores), (self._ids, ids)):
            stored[query_idx, 1:] = np.where(
                is_better[:, 1:], stored[query_idx, :-1], stored[query_idx, 1:]
            )
            stored[query_idx, is_better.argmax(axis=1)] = new


def _is_better_match(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def choose_exact_dtype(points: np.ndarray, queries: np.ndarray) -> type:
    """Return float64, or a wider type if inner products could round (ints) or overflow (floats)."""
    magnitudes = (
        max(-int(array.min()), int(array.max()), 1) for array in (points, queries)
    )
    max_product = math.prod(magnitudes) * points.shape[1]
    if points.dtype.kind == "f":
        return (
            np.float64
            if 4 * max_product < int(np.finfo(np.float64).max)
            else np.longdouble
        )
    return np.float64 if max_product < _MAX_EXACT_DOUBLE_INT else object

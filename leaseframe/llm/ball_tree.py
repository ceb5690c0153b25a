"""Exact maximum inner product search (MIPS) over a ball tree, using branch and bound (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from leaseframe.llm.arrays import concat_ranges

NO_SCORE = np.iinfo(np.int64).min
_SENTINEL_ID = np.iinfo(np.int64).max
_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_SAFE_LIMIT = 2.0**62
# Bounds are padded by this fraction of the vector magnitude to absorb floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A ball tree node. Internal nodes have two children; leaves store their vectors sorted by ID."""

    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def around(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "Ball":
        """Build a tree over integer vectors, splitting at the median along the axis between two distant pivots."""
        points = vectors.astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(ids) <= leaf_size:
            order = np.argsort(ids)
            return cls(centre, radius, (), ids[order], vectors[order])
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(np.argsort(points @ (pivot_a - pivot_b)), 2)
        return cls(
            centre,
            radius,
            tuple(cls.around(ids[half], vectors[half], leaf_size) for half in halves),
        )

    @property
    def reach(self) -> float:
        """Upper bound on the norm of any vector in this ball."""
        return np.linalg.norm(self.centre) + self.radius

    def may_overflow(self, queries: np.ndarray) -> np.ndarray:
        """Return a mask of the queries whose inner product with a vector in this ball could overflow int64."""
        return ~(
            np.linalg.norm(queries.astype(np.float64), axis=1) * self.reach
            < _INT64_SAFE_LIMIT
        )


class Search:
    """Top-`k` search for a batch of queries that share a single tree traversal.

    `min_scores` holds a per-query score that `k` vectors outside this tree are known to reach. Anything below it is
    pruned. If any score could overflow int64, all scores are stored as Python integers. Unfilled result slots hold
    `no_score`.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        min_scores: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._own_ids = query_ids
        self._k = k
        self._points = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._points, axis=1)
        self._floors = min_scores.copy()
        self.no_score = NO_SCORE
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), _SENTINEL_ID)
        self.products = 0

    def run(self, tree: Ball) -> "Search":
        """Traverse the tree best-first, pruning queries whose current k-th score exceeds the node's upper bound."""
        if tree.may_overflow(self._queries).any():
            self.no_score, self.scores = -np.inf, np.full(
                self.scores.shape, -np.inf, object
            )
            self._floors = np.where(
                self._floors == NO_SCORE, -np.inf, self._floors.astype(object)
            )
        heap: list[tuple[float, int, Ball, np.ndarray, np.ndarray]] = []
        tiebreaker = count()

        def push(ball: Ball, active: np.ndarray) -> None:
            bounds = (
                self._points[active] @ ball.centre + ball.radius * self._norms[active]
            )
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), ball, active, bounds)
            )

        push(tree, np.arange(len(self._queries)))
        while heap:
            _, _, ball, active, bounds = heapq.heappop(heap)
            active = active[~(bounds < self._floors[active])]
            if not len(active):
                continue
            for child in ball.children:
                push(child, active)
            if not ball.children:
                self._scan(ball, active)
        return self

    def _scan(self, leaf: Ball, active: np.ndarray) -> None:
        score_bound = self._norms[active].max() * leaf.reach
        if score_bound < _FLOAT64_EXACT_LIMIT:
            scores = (self._points[active] @ leaf.vectors.T.astype(np.float64)).astype(
                np.int64
            )
        elif score_bound < _INT64_SAFE_LIMIT or self.scores.dtype != object:
            scores = self._queries[active].astype(np.int64) @ leaf.vectors.T.astype(
                np.int64
            )
        else:
            to_python_int = np.frompyfunc(int, 1, 1)
            scores = to_python_int(self._queries[active]) @ to_python_int(
                leaf.vectors.T
            )
        self.products += scores.size
        is_candidate = scores >= self._floors[active, None]
        is_candidate &= (scores > self.scores[active, -1:]) | (
            leaf.ids < self.ids[active, -1:]
        )
        if self._own_ids is not None:
            is_candidate &= leaf.ids != self._own_ids[active, None]
        rows, columns = np.nonzero(is_candidate)
        self._merge(active[rows], scores[rows, columns], leaf.ids[columns])

    def _merge(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        changed = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(changed, self._k)])
        scores = np.append(scores, self.scores[changed])
        ids = np.append(ids, self.ids[changed])
        order = np.lexsort((ids, -np.unique(scores, return_inverse=True)[1], query_idx))
        top_k = order[
            concat_ranges(
                np.searchsorted(query_idx[order], changed),
                np.full(len(changed), self._k),
            )
        ]
        self.scores[changed], self.ids[changed] = scores[top_k].reshape(
            -1, self._k
        ), ids[top_k].reshape(-1, self._k)
        self._floors[changed] = np.maximum(
            self._floors[changed], self.scores[changed, -1]
        )

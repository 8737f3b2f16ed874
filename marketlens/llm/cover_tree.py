"""Cover trees over one block of vectors, searched by inner product.

Every vector gets one more component that brings all to the same length, so
that the largest inner products belong to the nearest vectors. A node stands
for the vectors within a radius around one of them; the radii shrink from level
to level. A node's inner products with a query therefore differ from its
centre's by at most radius times the query's length.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

# Visiting a node costs about as much as comparing a few hundred rows, so smaller nodes are not split off.
LEAF_ROWS = 512
# Radii shrink by this factor from one level to the next.
SHRINK = 0.7


@dataclass
class Window:
    """What one search wants: the ``k`` best rows with ``low <= score <= high``, of the query's label or of others."""

    low: int
    high: int
    k: int
    same_label: bool


class CoverTree:
    """A tree over integer vectors with ids and labels; rows are kept in tree order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = (vectors.astype("f8") ** 2).sum(axis=1)
        longest = lengths.max(initial=0)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(longest - lengths, 0))])
        # All lifted vectors have this squared length; distances are exact to the rounding error.
        self._longest, self._rounding = longest, 1e-6 * (1 + float(np.sqrt(longest)))
        self.order: list[np.ndarray] = []
        self.centres: list[int] = []
        self.radii: list[float] = []
        # Rows of a node that no child holds, as a range in tree order, and its children.
        self.own: list[tuple[int, int]] = []
        self.children: list[np.ndarray] = []
        self._placed = 0
        if len(ids):
            self._add(np.arange(len(ids)), lifted)
        order = np.concatenate(self.order) if self.order else np.zeros(0, "i8")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        # Doubles are multiplied many times faster than integers.
        self.doubles = self.vectors.astype("f8")
        self._largest = float(np.abs(self.doubles).max(initial=0))
        # Every centre is the first row of its node, so its place is looked up in tree order.
        place = np.empty(len(order), "i8")
        place[order] = np.arange(len(order))
        self.centre_rows = place[self.centres]
        self.radius = np.array(self.radii)

    def _distances(self, lifted: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self._longest - lifted @ centre), 0))

    def _add(self, rows: np.ndarray, lifted: np.ndarray) -> int:
        """Add the node of these rows, around the first of them, and all nodes below; return its number."""
        points = lifted[rows]
        node, radius = len(self.centres), float(self._distances(points, points[0]).max())
        self.centres.append(int(rows[0]))
        self.radii.append(radius + self._rounding)
        self.own.append((0, 0))
        self.children.append(np.zeros(0, "i8"))
        parts, single = [], []
        if len(rows) <= LEAF_ROWS or radius <= self._rounding:
            single = [rows]
        else:
            left = np.ones(len(rows), bool)
            for first in range(len(rows)):
                if left[first]:
                    near = left & (self._distances(points, points[first]) <= radius * SHRINK)
                    near[first] = True
                    (parts if near.sum() > LEAF_ROWS // 4 else single).append(rows[near])
                    left &= ~near
        if single:
            own = np.concatenate(single)
            self.own[node] = (self._placed, self._placed + len(own))
            self._placed += len(own)
            self.order.append(own)
        self.children[node] = np.array([self._add(part, lifted) for part in parts], "i8")
        return node

    def search(self, query: np.ndarray, query_id: int, query_label: int, windows: list[Window]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of every window's best rows, without the query's own row; equal scores by smaller id.

        Nodes are visited from the largest possible score down. A node is
        skipped if all its scores lie outside every window or below the
        window's ``k`` best so far.
        """
        best = [(np.zeros(0, "i8"), np.zeros(0, "i8")) for _ in windows]
        if not len(self.ids):
            return best
        floors, length = [w.low for w in windows], float(np.sqrt((query.astype("f8") ** 2).sum()))
        ceiling = max(w.high for w in windows)
        # Within this bound doubles hold every partial sum of whole numbers.
        exact = self._largest * float(np.abs(query).max(initial=0)) * len(query) < 2 ** 53
        rows, factor = (self.doubles, query.astype("f8")) if exact else (self.vectors, query)

        def bounds(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at, slack = rows[self.centre_rows[nodes]] @ factor, self.radius[nodes] * length + 1
            return at - slack, at + slack

        low, high = bounds(np.zeros(1, "i8"))
        heap = [(-high[0], low[0], 0)]
        while heap:
            top, bottom, node = heapq.heappop(heap)
            if -top < min(floors):
                break
            if not any(-top >= floor and bottom <= w.high for floor, w in zip(floors, windows)):
                continue
            first, last = self.own[node]
            if last > first:
                scores = rows[first:last] @ factor
                near = np.flatnonzero((scores >= min(floors)) & (scores <= ceiling))
                scores, ids = scores[near].astype("i8"), self.ids[first:last][near]
                same, other = self.labels[first:last][near] == query_label, ids != query_id
                for i, w in enumerate(windows):
                    hit = (scores >= floors[i]) & (scores <= w.high) & (same == w.same_label) & other
                    if hit.any():
                        best[i] = top_rows(np.append(best[i][0], ids[hit]), np.append(best[i][1], scores[hit]), w.k)
                        if len(best[i][0]) == w.k:
                            floors[i] = int(best[i][1][-1])
            if len(self.children[node]):
                low, high = bounds(self.children[node])
                for child, a, b in zip(self.children[node].tolist(), low.tolist(), high.tolist()):
                    heapq.heappush(heap, (-b, a, child))
        return best


def top_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal ones by smaller id."""
    if len(ids) > 4 * k:
        enough = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]

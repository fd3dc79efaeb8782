"""Exact nearest-entry search over integer points with a geometric near-neighbour access tree.

A node compares a query with its split points.  For each pair of a split point
and a child it stores the range of distances from that point to the child's
entries.  A child is left out when a query's distance to some split point, plus
or minus the best distance so far, lies outside that range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 8
SLACK = 1e-12  # relative; more than square roots and sums of doubles can be off


@dataclass
class _Node:
    splits: np.ndarray  # entry numbers, ascending
    children: list["_Node | None"]
    low: np.ndarray  # [split point, child]: least distance to the child's entries
    high: np.ndarray


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all points of ``a`` and of ``b``, as exact integers."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


class NearestEntries:
    """Finds each query's nearest entry; of equally near ones, the one with the lowest number."""

    def __init__(self, entries: np.ndarray, degree: int = DEGREE):
        self.entries, self.degree = entries, degree
        _, first = np.unique(entries, axis=0, return_index=True)  # a later copy never wins a tie
        self.root = self._build(np.sort(first))

    def _build(self, members: np.ndarray) -> _Node:
        if len(members) <= self.degree:
            return _Node(members, [], np.empty((0, 0)), np.empty((0, 0)))
        chosen, far = [0], _squared(self.entries[members], self.entries[members[:1]])[:, 0]
        while len(chosen) < self.degree:  # each split point lies far from those before it
            chosen.append(int(far.argmax()))
            far = np.minimum(far, _squared(self.entries[members],
                                           self.entries[members[chosen[-1:]]])[:, 0])
        splits = members[np.sort(chosen)]
        rest = np.setdiff1d(members, splits)
        squared = _squared(self.entries[splits], self.entries[rest])
        owner, distance = squared.argmin(axis=0), np.sqrt(squared.astype(float))
        low = np.full((len(splits),) * 2, np.inf)
        high, children = -low, []
        for k in range(len(splits)):
            own = owner == k
            children.append(self._build(rest[own]) if own.any() else None)
            if own.any():
                low[:, k], high[:, k] = distance[:, own].min(axis=1), distance[:, own].max(axis=1)
        return _Node(splits, children, low * (1 - SLACK), high * (1 + SLACK))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance to it, for each query."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        which = np.full(len(queries), len(self.entries))
        self._visit(self.root, queries, np.arange(len(queries)), best, which)
        return which, best

    def _visit(self, node: _Node, queries: np.ndarray, rows: np.ndarray,
               best: np.ndarray, which: np.ndarray) -> None:
        squared = _squared(queries[rows], self.entries[node.splits])
        column = squared.argmin(axis=1)
        near, entry = squared[np.arange(len(rows)), column], node.splits[column]
        better = (near < best[rows]) | (near == best[rows]) & (entry < which[rows])
        best[rows[better]], which[rows[better]] = near[better], entry[better]
        distance = np.sqrt(squared.astype(float)) if node.children else None
        for k, child in enumerate(node.children):
            if child is not None:
                reach = np.sqrt(best[rows].astype(float))[:, None]
                slack = SLACK * (distance + reach)
                open_ = ((distance - reach <= node.high[:, k] + slack)
                         & (distance + reach >= node.low[:, k] - slack)).all(axis=1)
                if open_.any():
                    self._visit(child, queries, rows[open_], best, which)

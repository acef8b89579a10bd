"""Cover trees over whole-number vectors, for assigning them to the nearest of a few entries.

A node stands for all points within its radius around one of them, its centre. Its children are points more
than three quarters of that radius apart, each with the points that are within three quarters of it. If one entry is nearer to a
node's centre than every other by more than twice the radius, the triangle inequality gives it the whole
subtree, whose sum comes from running totals over the points. Only ambiguous nodes are opened, and only
ambiguous leaves are compared point by point, so that every assignment is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 32
# How much smaller the children of a node are. Halving gives mostly single points beyond a few dimensions.
SHRINK = 0.75
# Relative room for rounding in the floating-point distances that the triangle inequality compares.
ROUNDING = 1e-9


def whole_numbers(x: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)``, as 64-bit integers where squared distances fit in them, else as Python integers."""
    with np.errstate(over="ignore"):
        scaled = np.floor(x * scale)
    if not x.size or np.abs(scaled).max() < 2**30 / x.shape[1] ** 0.5:
        return scaled.astype(np.int64)
    # Doubles from 2^53 on are whole already, and their multiples may be beyond double precision.
    exact = [int(v) * scale if abs(v) >= 2**53 else int(np.floor(v * scale)) for v in x.ravel().tolist()]
    return np.array(exact, object).reshape(x.shape)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``a`` to those of ``b``, row by row or broadcast."""
    difference = a - b
    return (difference * difference).sum(axis=-1)


def _lengths(squares: np.ndarray) -> np.ndarray:
    """Square roots in floating point, infinite for numbers beyond it."""
    if squares.dtype == object:
        flat = [float(v) if v < 2**1000 else np.inf for v in squares.ravel()]
        squares = np.array(flat).reshape(squares.shape)
    return np.sqrt(squares.astype(float))


@dataclass
class CoverTree:
    """``points`` in the order of the leaves, ``place`` of each in the input, and one entry per node in the rest:
    its centre, radius, range of points and range of child nodes (empty for a leaf)."""

    points: np.ndarray
    place: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    points_from: np.ndarray
    points_to: np.ndarray
    children_from: np.ndarray
    children_to: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        place = np.arange(len(points))
        nodes: list[list] = []  # centre, radius, points_from, points_to, children_from, children_to
        waiting = [(0, 0, len(points))] if len(points) else []
        # Nodes are numbered as they are put in line, so that the children of a node follow one another.
        for centre, start, end in waiting:
            own = place[start:end]
            far = _lengths(squared_distances(points[own], points[centre]))
            radius = float(far.max())
            node = [centre, radius, start, end, len(waiting), len(waiting)]
            if len(own) > LEAF_POINTS and 0 < radius < np.inf:
                order, at = [], start
                while len(own):
                    near = far <= radius * SHRINK
                    near[own == centre] = True
                    order.append(own[near])
                    waiting.append((centre, at, at + len(order[-1])))
                    at += len(order[-1])
                    own = own[~near]
                    if len(own):
                        centre = own[0]
                        far = _lengths(squared_distances(points[own], points[centre]))
                place[start:end] = np.concatenate(order)
                node[5] = len(waiting)
            nodes.append(node)
        columns = [np.array(c) for c in zip(*nodes)] or [np.zeros(0, int)] * 6
        columns[0] = points[columns[0]]
        return cls(points[place], place, *columns)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every point in input order (ties to the first), and each entry's sum and count."""
        nearest = np.zeros(len(self.points), np.int64)
        sums = np.zeros(entries.shape, self.points.dtype)
        counts = np.zeros(len(entries), np.int64)
        before = np.concatenate([np.zeros((1, self.points.shape[1]), self.points.dtype), self.points.cumsum(axis=0)])
        nodes = np.arange(min(1, len(self.radius)))
        while len(nodes):
            far = _lengths(squared_distances(self.centre[nodes][:, None], entries[None]))
            best = far.argmin(axis=1)
            first = far[np.arange(len(far)), best]
            far[np.arange(len(far)), best] = np.inf
            second, radius = far.min(axis=1), self.radius[nodes]
            with np.errstate(invalid="ignore"):
                sure = second - first > 2 * radius + ROUNDING * (first + radius + np.where(np.isinf(second), 0, second))
            leaf = self.children_from[nodes] == self.children_to[nodes]
            whole = nodes[sure]
            a, b = self.points_from[whole], self.points_to[whole]
            nearest[_ranges(a, b)] = np.repeat(best[sure], b - a)
            np.add.at(sums, best[sure], before[b] - before[a])
            np.add.at(counts, best[sure], b - a)
            single = nodes[~sure & leaf]
            at = _ranges(self.points_from[single], self.points_to[single])
            if len(at):
                nearest[at] = squared_distances(self.points[at][:, None], entries[None]).argmin(axis=1)
                np.add.at(sums, nearest[at], self.points[at])
                np.add.at(counts, nearest[at], 1)
            opened = nodes[~sure & ~leaf]
            nodes = _ranges(self.children_from[opened], self.children_to[opened])
        found = np.empty_like(nearest)
        found[self.place] = nearest
        return found, sums, counts


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start .. end`` (exclusive), one range after another."""
    sizes = end - start
    return np.repeat(end - np.cumsum(sizes), sizes) + np.arange(sizes.sum())

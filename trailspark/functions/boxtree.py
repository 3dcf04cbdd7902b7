"""Nearest positions in space, found through nested boxes.

The positions are halved again and again across the widest side of their box, down to
boxes of a few. A search first goes down to one small box, which gives a distance that
the nearest position cannot exceed, and then enters only boxes that begin within it. So
it costs about the same in a crowded city as in an empty plain.
"""

from __future__ import annotations

import numpy as np

LEAF = 8
AT_ONCE = 16_384
EARTH_KM = 6371.0


class BoxTree:
    def __init__(self, positions: np.ndarray) -> None:
        """``positions``: one row of x, y, z in km for each, at least one."""
        count = len(positions)
        depth = max(0, int(count // LEAF).bit_length() - 1)
        self.order = np.arange(count)
        self.bounds = [(np.arange(2**level + 1) * count) >> level for level in range(depth + 1)]
        self.boxes = []
        for level, bounds in enumerate(self.bounds):
            placed = positions[self.order]
            low, high = (f.reduceat(placed, bounds[:-1], axis=0) for f in (np.minimum, np.maximum))
            self.boxes.append((low, high))
            if level < depth:
                box = np.repeat(np.arange(2**level), np.diff(bounds))
                widest = np.argmax(high - low, axis=1)[box]
                self.order = self.order[np.lexsort((placed[np.arange(count), widest], box))]
        self.placed = positions[self.order]

    def nearest(self, points: np.ndarray, reach: float, tie: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (point, position) of row numbers, by point: the nearest positions within ``reach`` km.

        Distances are straight lines. Positions up to ``tie`` km farther than the nearest count too, and for long
        distances some more: all that can be the nearest one along the surface of the ellipsoid.
        """
        found = [self._search(points[i : i + AT_ONCE], reach, tie, i) for i in range(0, len(points), AT_ONCE)]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *(f[0] for f in found)]), np.concatenate([none, *(f[1] for f in found)])

    def _search(self, points: np.ndarray, reach: float, tie: float, first: int) -> tuple[np.ndarray, np.ndarray]:
        box = np.zeros(len(points), np.int64)
        for level in range(1, len(self.boxes)):
            left, right = self._gap(points, 2 * box, level), self._gap(points, 2 * box + 1, level)
            box = 2 * box + (right < left)
        every = np.arange(len(points))
        best = np.full(len(points), float(reach))
        np.minimum.at(best, *self._distances(points, every, box)[::2])
        limit = best * (1 + 0.01 * (best / EARTH_KM) ** 2) + tie

        point, box = every, np.zeros(len(points), np.int64)
        for level in range(1, len(self.boxes)):
            point = np.repeat(point, 2)
            box = np.repeat(2 * box, 2)
            box[1::2] += 1
            near = self._gap(points[point], box, level) <= limit[point]
            point, box = point[near], box[near]
        point, position, distance = self._distances(points, point, box)
        np.minimum.at(best, point, distance)
        limit = best * (1 + 0.01 * (best / EARTH_KM) ** 2) + tie
        near = distance <= limit[point]
        return point[near] + first, self.order[position[near]]

    def _gap(self, points: np.ndarray, box: np.ndarray, level: int) -> np.ndarray:
        """Distance of each point from its box, 0 inside."""
        low, high = self.boxes[level]
        outside = np.maximum(np.maximum(low[box] - points, points - high[box]), 0.0)
        return np.sqrt(np.einsum("ij,ij->i", outside, outside))

    def _distances(self, points: np.ndarray, point: np.ndarray, box: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Point, position and distance for every position in the smallest boxes ``box``."""
        bounds = self.bounds[-1]
        size = bounds[box + 1] - bounds[box]
        ends = np.cumsum(size)
        position = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[box] - ends + size, size)
        point = np.repeat(point, size)
        apart = points[point] - self.placed[position]
        return point, position, np.sqrt(np.einsum("ij,ij->i", apart, apart))

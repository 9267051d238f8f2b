"""Task-local search for the polyline point that is farthest from a segment.

Polylines are arrays with two rows, x and y. Ties are broken by the lowest index.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SIZE = 256
# Segments still unresolved at this depth are splitting unevenly and are processed one at a time.
_EVEN_DEPTH = 64
_ANGLES = np.linspace(0, 2 * np.pi, 16, endpoint=False)
# A point this far inside a polygon is nearer than one of its vertices despite rounding error.
_INTERIOR_TOLERANCE = 1e-9


def squared_distance(
    point: Sequence, start: Sequence, end: Sequence, clipped_ratio: Callable
):
    """Return the squared point-to-segment distance, for NumPy arrays or Spark columns.

    ``clipped_ratio(a, b)`` must return a / b clipped to [0, 1], or 0 where b is 0.
    """
    (x, y), (start_x, start_y), (end_x, end_y) = point, start, end
    dx, dy = end_x - start_x, end_y - start_y
    t = clipped_ratio((x - start_x) * dx + (y - start_y) * dy, dx * dx + dy * dy)
    offset_x = x - (start_x + t * dx)
    offset_y = y - (start_y + t * dy)
    return offset_x * offset_x + offset_y * offset_y


def _clipped_ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.clip(
        np.divide(part, whole, out=np.zeros_like(part), where=whole > 0), 0, 1
    )


def compute_hull_candidate_mask(xy: np.ndarray) -> np.ndarray:
    """Return a mask of convex hull candidates, the points that can be farthest from a segment.

    Duplicates of an earlier position and points inside a polygon of extreme points are excluded.
    """
    x, y = xy
    extremes = (np.cos(_ANGLES)[:, None] * x + np.sin(_ANGLES)[:, None] * y).argmax(
        axis=1
    )
    is_inside = np.full(len(x), len(set(extremes)) > 2)
    for a, b in zip(extremes, np.roll(extremes, -1)):
        dx, dy = x[b] - x[a], y[b] - y[a]
        margin = _INTERIOR_TOLERANCE * np.hypot(dx, dy)
        is_inside &= dx * (y - y[a]) - dy * (x - x[a]) >= margin
    is_first = np.zeros(len(x), dtype=bool)
    is_first[np.unique(x + 1j * y, return_index=True)[1]] = True
    return is_first & ~is_inside


class FarthestPointSearch:
    """Searches index ranges of a polyline, checking only hull candidates in fully covered blocks."""

    def __init__(self, xy: np.ndarray, tolerance: float) -> None:
        self._xy, self._tolerance = xy, tolerance
        masks = [
            compute_hull_candidate_mask(xy[:, i : i + _BLOCK_SIZE])
            for i in range(0, xy.shape[1], _BLOCK_SIZE)
        ]
        self._corners = np.flatnonzero(np.concatenate(masks))
        self._corners_before = np.cumsum([0, *map(np.count_nonzero, masks)])

    def between(self, low: int, high: int) -> int | None:
        """Return the index of the farthest interior point, or None if all are within tolerance."""
        first_block = low // _BLOCK_SIZE + 1
        end_block = high // _BLOCK_SIZE
        if first_block < end_block:
            hull_candidates = self._corners[
                self._corners_before[first_block] : self._corners_before[end_block]
            ]
            head = np.arange(low + 1, first_block * _BLOCK_SIZE)
            tail = np.arange(end_block * _BLOCK_SIZE, high)
            candidates = np.concatenate([head, hull_candidates, tail])
        else:
            candidates = np.arange(low + 1, high)
        xy = self._xy
        distance = np.sqrt(
            squared_distance(
                xy.take(candidates, 1), xy[:, low], xy[:, high], _clipped_ratio
            )
        )
        return (
            int(candidates[distance.argmax()])
            if distance.max(initial=0) > self._tolerance
            else None
        )


def compute_simplification_mask(
    xy: np.ndarray, low: np.ndarray, high: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points that Douglas-Peucker retains in the lines ``xy[:, low:high + 1]``.

    The lines are processed as one batch, and each pass splits every unresolved segment.
    """
    keep_mask = np.zeros(xy.shape[1], dtype=bool)
    keep_mask[low] = keep_mask[high] = True
    for _ in range(_EVEN_DEPTH):
        has_interior = high - low > 1
        low, high = low[has_interior], high[has_interior]
        if not len(low):
            break
        sizes = high - low - 1
        offsets = np.cumsum(sizes) - sizes
        interior = np.arange(sizes.sum()) + np.repeat(low + 1 - offsets, sizes)
        start, end = (
            np.repeat(xy[:, endpoints], sizes, axis=1) for endpoints in (low, high)
        )
        distance = np.sqrt(
            squared_distance(xy[:, interior], start, end, _clipped_ratio)
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        is_farthest = distance == np.repeat(max_distance, sizes)
        farthest = np.minimum.reduceat(
            np.where(is_farthest, interior, len(keep_mask)), offsets
        )
        needs_split = max_distance > tolerance
        keep_mask[farthest[needs_split]] = True
        low = np.concatenate([low[needs_split], farthest[needs_split]])
        high = np.concatenate([farthest[needs_split], high[needs_split]])

    for start, end in zip(low, high):
        search = FarthestPointSearch(xy[:, start : end + 1], tolerance)
        segments = [(0, end - start)]
        while segments:
            first, last = segments.pop()
            if (farthest := search.between(first, last)) is not None:
                keep_mask[start + farthest] = True
                segments += [(first, farthest), (farthest, last)]
    return keep_mask

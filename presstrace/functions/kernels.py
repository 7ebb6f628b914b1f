"""Array routines for recursive algorithms that SQL cannot express. Spark calls them on bounded-size chunks."""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def douglas_peucker(
    points: np.ndarray, tolerance: float, starts: Sequence[int] = (0,)
) -> np.ndarray:
    """Return the indices of the points to keep so that all others lie within ``tolerance`` of their segment.

    ``points`` may contain several concatenated paths, with offsets given by ``starts``. All segments at the same
    recursion depth are split together, so the number of NumPy calls does not depend on the number of paths.
    """
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[np.asarray(starts)] = keep_mask[np.asarray(starts) - 1] = True
    candidates = np.flatnonzero(~keep_mask)
    endpoints = np.flatnonzero(keep_mask)
    next_endpoint_idx = np.searchsorted(endpoints, candidates)
    left = endpoints[next_endpoint_idx - 1]
    right = endpoints[next_endpoint_idx]
    while candidates.size:
        distance = _distance_to_segment(points[candidates], points[left], points[right])
        offsets = np.flatnonzero(np.diff(left, prepend=-1))
        sizes = np.diff(offsets, append=len(candidates))
        max_distance = np.maximum.reduceat(distance, offsets).repeat(sizes)
        split_idx = np.minimum.reduceat(
            np.where(distance == max_distance, candidates, len(points)), offsets
        ).repeat(sizes)
        keep_mask[split_idx[max_distance > tolerance]] = True
        left = np.where(candidates > split_idx, split_idx, left)
        right = np.where(candidates < split_idx, split_idx, right)
        active_mask = (max_distance > tolerance) & (candidates != split_idx)
        candidates = candidates[active_mask]
        left = left[active_mask]
        right = right[active_mask]
    return np.flatnonzero(keep_mask)


def compute_dtw_distances(
    left_curves: Sequence[np.ndarray], right_curves: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the dynamic time warping distance for each pair of non-empty curves, vectorized across pairs."""
    (left, left_lengths), (right, right_lengths) = _pad_curves(
        left_curves
    ), _pad_curves(right_curves)
    pair_indices = np.arange(len(left_lengths))
    distances = np.empty(len(pair_indices))
    cost = np.full((len(right) + 1, len(pair_indices)), np.inf)
    cost[0] = 0.0
    for i, left_values in enumerate(left, start=1):
        prev_row_min = np.minimum(cost[:-1], cost[1:])
        cost[0] = np.inf
        for j, right_values in enumerate(right):
            cost[j + 1] = np.abs(left_values - right_values) + np.minimum(
                prev_row_min[j], cost[j]
            )
        finished_mask = left_lengths == i
        distances[finished_mask] = cost[
            right_lengths[finished_mask], pair_indices[finished_mask]
        ]
    return distances


def label_connected_cells(cells: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Label each grid cell with the smallest cell in its 8-connected component."""
    unvisited, labels = set(cells), {}
    for seed in sorted(unvisited):
        frontier = {seed} & unvisited
        while frontier:
            unvisited -= frontier
            labels.update(dict.fromkeys(frontier, seed))
            frontier = {
                (x + dx, y + dy)
                for x, y in frontier
                for dx in (-1, 0, 1)
                for dy in (-1, 0, 1)
            } & unvisited
    return [labels[cell] for cell in cells]


def _distance_to_segment(
    points: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to its segment, treating overflow as infinite distance."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)

    with np.errstate(all="ignore"):
        chord, offset = stops - starts, points - starts
        projection = np.nan_to_num(dot(offset, chord) / dot(chord, chord)).clip(0, 1)
        residual = offset - projection[:, None] * chord
        return np.nan_to_num(np.sqrt(dot(residual, residual)), nan=np.inf)


def _pad_curves(curves: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one column per curve, and the original curve lengths."""
    lengths = np.array([len(curve) for curve in curves])
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(curves)
    return np.ascontiguousarray(matrix.T), lengths

"""Naive reference implementations used to verify the production algorithms."""

import functools
import itertools
import math

import numpy as np


def dtw_distance(left, right) -> float:
    @functools.cache
    def cost(i: int, j: int) -> float:
        if i < 0 or j < 0:
            return 0.0 if i == j else math.inf
        return abs(left[i] - right[j]) + min(
            cost(i - 1, j), cost(i, j - 1), cost(i - 1, j - 1)
        )

    return cost(len(left) - 1, len(right) - 1)


def distance_to_segment(point, start, end) -> float:
    segment = end - start
    fraction = (
        np.clip((point - start) @ segment / (segment @ segment), 0, 1)
        if segment.any()
        else 0.0
    )
    return math.dist(point, start + fraction * segment)


def douglas_peucker(points, tolerance: float) -> list[int]:
    def find_split_indices(first: int, last: int) -> list[int]:
        distances = {
            i: distance_to_segment(points[i], points[first], points[last])
            for i in range(first + 1, last)
        }
        farthest = max(distances, key=distances.get, default=None)
        if farthest is None or distances[farthest] <= tolerance:
            return []
        return [
            *find_split_indices(first, farthest),
            farthest,
            *find_split_indices(farthest, last),
        ]

    return sorted({0, *find_split_indices(0, len(points) - 1), len(points) - 1})


def label_connected_components(cells) -> dict:
    """Map each cell to the minimum cell in its connected component by propagating labels until convergence."""
    labels = {cell: cell for cell in cells}
    while True:
        new_labels = {
            (x, y): min(
                labels.get(neighbour, label)
                for neighbour in itertools.product(
                    range(x - 1, x + 2), range(y - 1, y + 2)
                )
            )
            for (x, y), label in labels.items()
        }
        if new_labels == labels:
            return labels
        labels = new_labels


def roc_auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return float(
        (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
    )

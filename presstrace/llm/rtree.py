"""A task-local R-tree over the count vectors of sets (Zhang et al., 2020).

Tokens are hashed into buckets, and each set is represented by its token count per bucket. The overlap of two sets is at
most the sum of the element-wise minimum of their vectors. Substituting a bounding box's upper corner for one vector
gives an upper bound on the overlap with every set in that box.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from presstrace.llm.arrays import offsets_to_segment_ids

_FAN_OUT = 8
_FEWEST_GROUPS, _MOST_GROUPS = 16, 1024


def meets_jaccard_threshold(
    overlap: np.ndarray,
    size: np.ndarray,
    other_size: np.ndarray | int,
    threshold_pct: int,
) -> np.ndarray:
    """Check whether sets with the given sizes and overlap have a Jaccard similarity of at least ``threshold_pct``."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class _BoundingBox(NamedTuple):
    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: list


class CountTree:
    """Indexes the sets ``tokens[offsets[i]:offsets[i + 1]]`` for each ``i`` in ``members``.

    ``sizes`` may exceed the number of tokens supplied for a set, since tokens unique to one set can be omitted.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
    ):
        num_buckets = int(
            np.clip(len(tokens) // len(sizes), _FEWEST_GROUPS, _MOST_GROUPS)
        )
        flat_indices = offsets_to_segment_ids(offsets) * num_buckets + (
            tokens % num_buckets
        ).astype(np.int64)
        self._points = (
            np.bincount(flat_indices, minlength=len(sizes) * num_buckets)
            .astype(np.int32)
            .reshape(-1, num_buckets)
        )
        self._sizes = sizes
        self._root = self._load(members)

    def _load(self, members: np.ndarray) -> _BoundingBox:
        """Bulk-load the tree top-down, splitting each box along its widest dimension. Set size counts as a dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > 1:
            extents = np.ptp(points, axis=0)
            sort_keys = (
                sizes if np.ptp(sizes) >= extents.max() else points[:, extents.argmax()]
            )
            parts = np.array_split(
                members[np.argsort(sort_keys, kind="stable")],
                min(_FAN_OUT, len(members)),
            )
            children = [self._load(part) for part in parts]
        return _BoundingBox(members, points.max(axis=0), sizes.min(), children)

    def search(
        self, probes: np.ndarray, cluster_ids: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member with the probes from other clusters that the overlap bound cannot prune.

        Each pair is yielded at most once. The caller may merge clusters by updating ``cluster_ids`` in place between
        results, in which case pairs within a merged cluster are skipped.
        """
        is_processed = np.zeros(len(self._sizes), bool)
        is_probe = np.isin(np.arange(len(self._sizes)), probes)
        stack = [(self._root, probes)]
        while stack:
            box, probes = stack.pop()
            first_member = box.members[0]
            probes = probes[~is_processed[probes]]
            if (cluster_ids[box.members] == cluster_ids[first_member]).all():
                probes = probes[cluster_ids[probes] != cluster_ids[first_member]]
            max_overlap = np.minimum(self._points[probes], box.upper_corner).sum(axis=1)
            probes = probes[
                meets_jaccard_threshold(
                    max_overlap,
                    self._sizes[probes],
                    np.maximum(max_overlap, box.least_size),
                    threshold_pct,
                )
            ]
            if len(probes) and box.children:
                stack += [(child, probes) for child in reversed(box.children)]
            elif len(probes):
                is_processed[first_member] = is_probe[first_member]
                yield first_member, probes

"""Tests for the array kernels against reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from presstrace.functions import kernels
from tests import textbook

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
curves = st.lists(st.integers(-50, 50).map(float), min_size=1, max_size=12)


@hypothesis_settings
@given(st.lists(st.tuples(curves, curves), min_size=1, max_size=5))
def test_dtw_distances_match_reference(pairs):
    left, right = ([np.array(curve) for curve in side] for side in zip(*pairs))
    assert kernels.compute_dtw_distances(left, right).tolist() == [
        textbook.dtw_distance(*pair) for pair in pairs
    ]


@hypothesis_settings
@given(st.integers(0, 2**32), st.integers(1, 80))
def test_douglas_peucker_matches_reference(seed, length):
    points = np.random.default_rng(seed).normal(0, 0.4, (length, 3)).cumsum(axis=0)
    assert kernels.douglas_peucker(points, 0.5).tolist() == textbook.douglas_peucker(
        points, 0.5
    )


@hypothesis_settings
@given(st.integers(0, 2**32), st.lists(st.integers(1, 30), min_size=1, max_size=5))
def test_douglas_peucker_simplifies_batched_paths_independently(seed, lengths):
    rng = np.random.default_rng(seed)
    paths = [rng.normal(0, 0.4, (length, 3)).cumsum(axis=0) for length in lengths]
    offsets = np.cumsum([0, *lengths[:-1]])
    expected = [
        offset + index
        for offset, path in zip(offsets, paths)
        for index in textbook.douglas_peucker(path, 0.5)
    ]
    assert (
        kernels.douglas_peucker(np.concatenate(paths), 0.5, offsets).tolist()
        == expected
    )


def test_douglas_peucker_keeps_turning_point_of_closed_path():
    closed_path = np.array([[x, 0.0, 0.0] for x in (0, 1, 2, 1, 0)])
    assert kernels.douglas_peucker(closed_path, 0.5).tolist() == [0, 2, 4]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-6, 6), st.integers(-6, 6)), unique=True, max_size=60
    )
)
def test_connected_component_labels_match_reference(cells):
    assert dict(
        zip(cells, kernels.label_connected_cells(cells))
    ) == textbook.label_connected_components(cells)

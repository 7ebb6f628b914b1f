"""Tests that sliced operations match a single window over the whole series, regardless of slice boundaries."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from presstrace.operators import ordered
from presstrace.operators.joins import attach
from tests.compare import to_sorted_tuples, assert_same_rows

PARTITION_KEYS = ["series"]
BUCKET_WIDTHS = [timedelta(microseconds=width) for width in (1, 16, 10_000)]


def make_series_window():
    return Window.partitionBy(*PARTITION_KEYS).orderBy("time")


@pytest.fixture(scope="module")
def points():
    rng = random.Random(3)
    return [
        (series, time, rng.choice([1, 1, 1, 2]), rng.choice([None, rng.randrange(100)]))
        for series, length in enumerate([1, 2, 20, 150])
        for time in sorted(rng.sample(range(-200, 200), length))
    ]


@pytest.fixture(scope="module")
def rows(frame, points):
    return frame(points, "series int, time timestamp, label int, value int")


@pytest.mark.parametrize("width", BUCKET_WIDTHS, ids=str)
def test_neighbours_match_unsliced_window(rows, width):
    samples_df = rows.withColumn(
        "known", F.when(F.isnotnull("value"), F.struct("time", "value"))
    )
    expected_df = samples_df.withColumns(
        {
            "known_before": F.max("known").over(
                make_series_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
            "known_after": F.min("known").over(
                make_series_window().rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    actual_df = ordered.with_neighbours(
        ordered.repartition_by_time_slice(samples_df, PARTITION_KEYS, width),
        PARTITION_KEYS,
        ["known"],
    )
    select_exprs = [
        "series",
        "time",
        "known_before.time AS before",
        "known_after.time AS after",
        "known_after.value",
    ]
    assert_same_rows(
        actual_df.selectExpr(*select_exprs), expected_df.selectExpr(*select_exprs)
    )


@pytest.mark.parametrize("width", [*BUCKET_WIDTHS, None], ids=str)
def test_running_sums_match_unsliced_window(rows, like_a_large_table, width):
    sliced_df = (
        ordered.assign_time_slices(rows, width)
        if width
        else ordered.assign_range_slices(rows, PARTITION_KEYS, ["time"])
    )
    actual_df = ordered.with_running_sums(
        sliced_df, PARTITION_KEYS, {"sum": F.col("label")}, ["time"]
    )
    windows = {
        "sum": make_series_window(),
        "sum_total": Window.partitionBy(*PARTITION_KEYS),
    }
    expected_df = rows.withColumns(
        {name: F.sum("label").over(window) for name, window in windows.items()}
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("width", BUCKET_WIDTHS, ids=str)
def test_overlapping_slices_support_bounded_range_window(rows, width):
    time_us = F.unix_micros("time")
    sliced_df = ordered.assign_overlapping_slices(
        rows, timedelta(microseconds=20), timedelta(microseconds=3), width
    )
    actual_df = sliced_df.withColumn(
        "near",
        F.sum("label").over(
            ordered.slice_window(PARTITION_KEYS, [time_us]).rangeBetween(-20, 3)
        ),
    )
    expected_df = rows.withColumn(
        "near",
        F.sum("label").over(make_series_window().orderBy(time_us).rangeBetween(-20, 3)),
    )
    assert_same_rows(
        actual_df.filter(ordered.HOME_SLICE_COL).select(expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS, ids=str)
def test_consecutive_spans_match_reference(rows, points, width):
    spans = [[points[0]]]
    for previous, point in itertools.pairwise(points):
        if (point[0], point[2]) == (previous[0], previous[2]) and point[1] - previous[
            1
        ] <= 5:
            spans[-1].append(point)
        else:
            spans.append([point])
    expected = [
        (span[0][0], span[0][1], span[-1][1], len(span), span[0][2])
        for span in spans
        if len(span) >= 3
    ]
    sliced_df = ordered.assign_time_slices(rows, width)
    actual_df = ordered.find_consecutive_spans(
        sliced_df,
        PARTITION_KEYS,
        "label",
        F.col("points") >= 3,
        timedelta(microseconds=5),
    )
    assert to_sorted_tuples(actual_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, frame, like_a_large_table, how):
    lookup_df = frame(
        [(3, "long"), (1, "short"), (9, "unused"), (None, "unknown")],
        "series int, name string",
    )
    assert_same_rows(
        attach(rows, lookup_df, PARTITION_KEYS, how, spread=["time"]),
        rows.join(lookup_df, PARTITION_KEYS, how),
    )

"""Tests for binning, derivatives and distances against hand-computed values."""

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from presstrace.config import Config
from presstrace.functions.calculus import curvature, first_derivative, second_derivative
from presstrace.functions.numeric import norm
from presstrace.operators import cadence
from presstrace.operators.downsample import downsample, with_bin_end
from presstrace.operators.kinematics import (
    feature_names,
    motion_features,
    wide_features,
)
from presstrace.operators.reshape import pivot_robots, unpivot_robots
from presstrace.operators.travel import run_statistics
from presstrace.plans import tables
from presstrace.schema import FIELDS
from presstrace.sources.readings import cast_readings
from tests.awkward import DAY, HOUR, MIDNIGHT_US, MINUTE, MS, SECOND, make_raw_reading
from tests.compare import to_sorted_tuples, assert_same_rows

PATH = "run_uuid bigint, robot_id bigint, time timestamp, x double, y double, z double"


def test_downsamples_each_run_and_robot_into_five_second_bins(frame):
    rows = [make_raw_reading(0, "fx", 0.1, run=0)] + [
        make_raw_reading((5 * run + delay) * SECOND, field, 0.5, run, robot)
        for run in (0, 1, 2)
        for robot in (0, 1)
        for field, delay in (("x", 1), ("y", 2))
    ]
    bins_df = downsample(
        cast_readings(frame(rows)), timedelta(seconds=5), ["x", "y", "fx"]
    )
    assert bins_df.columns == ["run_uuid", "robot_id", "time", "x", "y", "fx"]
    assert to_sorted_tuples(bins_df) == [
        (0, 0, MIDNIGHT_US, 0.5, 0.5, None),
        (0, 1, MIDNIGHT_US, 0.5, 0.5, 0.1),
        (1, 0, MIDNIGHT_US + 5 * SECOND, 0.5, 0.5, None),
        (1, 1, MIDNIGHT_US + 5 * SECOND, 0.5, 0.5, None),
        (2, 0, MIDNIGHT_US + 10 * SECOND, 0.5, 0.5, None),
        (2, 1, MIDNIGHT_US + 10 * SECOND, 0.5, 0.5, None),
    ]


@pytest.mark.parametrize(
    "width, expected",
    [
        (1, [(0, 1, 9.0), (8, 9, 3.0), (9, 10, None), (10, 11, 4.0)]),
        (10, [(0, 10, 3.0), (10, 20, 4.0)]),
    ],
)
def test_downsample_keeps_latest_non_null_value_and_breaks_ties_by_max(
    frame, width, expected
):
    samples = [(8, 3.0), (0, 9.0), (8, 2.0), (9, None), (10, 4.0)]
    readings_df = cast_readings(
        frame(
            [make_raw_reading(offset_us, value=value) for offset_us, value in samples]
        )
    )
    bin_width = timedelta(microseconds=width)
    bins_df = with_bin_end(downsample(readings_df, bin_width, ["x"]), bin_width)
    assert [
        (start - MIDNIGHT_US, end - MIDNIGHT_US, x)
        for _, _, start, end, x in to_sorted_tuples(bins_df)
    ] == expected


def test_first_and_second_derivatives_of_parabola(frame):
    window = Window.partitionBy("id").orderBy("t")
    t = F.col("t")
    y = F.col("y")
    df = frame(
        [(1, time, float(time * time)) for time in (0, 1, 2, 6)] + [(2, 0, 1.0)] * 3,
        "id int, t int, y double",
    )
    derivatives_df = df.select(
        "id",
        t,
        first_derivative(y, t, window).alias("slope"),
        second_derivative(y, t, window).alias("stored"),
        second_derivative(y, t, window, physical=True).alias("physical"),
    )
    nulls = (None, None, None)
    assert (
        to_sorted_tuples(derivatives_df)
        == [
            (1, 0, *nulls),
            (1, 1, 2.0, 0.5, 2.0),
            (1, 2, 7.0, 1.16, 2.0),
            (1, 6, *nulls),
        ]
        + [(2, 0, *nulls)] * 3
    )


def test_norm_is_null_if_any_component_is_null(frame):
    df = frame([(2.0, -3.0, 6.0), (1.0, None, 1.0)], "a double, b double, c double")
    assert to_sorted_tuples(df.select(norm("a", "b", "c").alias("length"))) == [
        (7.0,),
        (None,),
    ]


def test_uniform_motion_has_constant_velocity_with_irregular_sampling(frame):
    times_us = [0, 250, 500, 10 * MS, 3 * MINUTE, HOUR, DAY]
    bins_df = frame(
        [(1, 1, time_us, 2.0 * time_us / MS, 5.0, 0.0) for time_us in times_us], PATH
    )
    features_df = motion_features(bins_df, ["x", "y", "z"], acceleration=curvature)
    interior_rows = [(time_us, 2.0, 0.0, 2.0, 0.0) for time_us in times_us[1:-1]]
    assert to_sorted_tuples(features_df.select("time", "vx", "vy", "v", "a")) == [
        (0, *[None] * 4),
        *interior_rows,
        (DAY, *[None] * 4),
    ]


def test_features_use_configured_fields_and_robots(frame):
    assert feature_names(["x", "fz"]) == ["x", "fz", "vx", "ax"]
    bins_df = frame(
        [(1, 4, time_ms * MS, float(time_ms), 0.0, 0.0) for time_ms in (0, 10, 20)],
        PATH,
    )
    wide_df = wide_features(bins_df, Config(robots=(4,), fields=("x",)))
    assert wide_df.columns == ["run_uuid", "time", "x_4", "vx_4", "ax_4"]
    assert to_sorted_tuples(wide_df)[1] == (1, 10 * MS, 10.0, 1.0, 0.0)


def test_pivot_and_unpivot_round_trip(spark, awkward_dir):
    bins_df = tables.load_bins(spark, awkward_dir)
    assert_same_rows(
        unpivot_robots(pivot_robots(bins_df, FIELDS, [1, 2]), FIELDS, [1, 2]).select(
            bins_df.columns
        ),
        bins_df,
    )


@pytest.mark.parametrize("metric, distance", [("l1", 8.0), ("l2", 6.0)])
def test_statistics_skip_incomplete_steps_and_ignore_dst_transition(
    frame, metric, distance
):
    points = [
        (0, 0.0, 0.0),
        (HOUR, 3.0, 4.0),
        (2 * HOUR, None, 4.0),
        (7 * HOUR, 9.0, 9.0),
        (8 * HOUR, 9.0, 10.0),
    ]
    bins_df = frame(
        [(1, 1, MIDNIGHT_US + offset_us, x, y, 0.0) for offset_us, x, y in points]
        + [(2, 1, 0, 1.0, 1.0, 1.0)],
        PATH,
    )
    assert to_sorted_tuples(run_statistics(bins_df, metric)) == [
        (
            1,
            1,
            MIDNIGHT_US,
            MIDNIGHT_US + 8 * HOUR,
            timedelta(hours=8),
            8 * HOUR,
            distance,
        ),
        (2, 1, 0, 0, timedelta(0), 0, None),
    ]


def test_recommended_bin_width_is_largest_p90_sampling_interval(frame):
    fast_readings = [make_raw_reading(4 * MS * step) for step in range(20)]
    slow_readings_with_gap = [
        make_raw_reading(12 * MS * step, "fz") for step in range(10)
    ] + [make_raw_reading(HOUR, "fz")]
    assert cadence.recommend_bin_width(
        cast_readings(frame(fast_readings + slow_readings_with_gap))
    ) == timedelta(milliseconds=12)
    assert cadence.recommend_bin_width(cast_readings(frame(fast_readings[:1]))) is None


def test_compare_bin_widths_lists_all_candidates_for_empty_input(frame):
    assert to_sorted_tuples(
        cadence.compare_bin_widths(cast_readings(frame([])), [5, 12])
    ) == [(5, 0, 0, None, 0), (12, 0, 0, None, 0)]


def test_bin_spanning_two_time_slices_is_counted_once(frame):
    readings_df = cast_readings(
        frame([make_raw_reading(9_999 * MS, "x"), make_raw_reading(10_001 * MS, "y")])
    )
    comparison_df = cadence.compare_bin_widths(readings_df, [10, 12, 3000], ["x", "y"])
    assert to_sorted_tuples(comparison_df) == [
        (10, 2, 0, 1.0, 0),
        (12, 1, 1, 0.0, 0),
        (3000, 1, 1, 0.0, 0),
    ]

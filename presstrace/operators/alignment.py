"""Time alignment of channels by gap filling and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.functions.instants import floor_div, to_micros, micros_between
from presstrace.functions.numeric import any_not_null, interpolate, is_finite
from presstrace.functions.text import named
from presstrace.operators import ordered
from presstrace.operators.ordered import HOME_SLICE_COL, INSTANT_SLICE_WIDTH, SLICE_COL
from presstrace.operators.points import unpivot_fields, pivot_values_by_timestamp
from presstrace.schema import CHANNEL_KEYS, FORCE_FIELDS, POSITION_FIELDS, TRACK_KEYS


def fill_gaps(
    bins: DataFrame,
    max_gap: timedelta = timedelta(milliseconds=100),
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each channel's finite-valued bins, filling the empty bins between those at most ``max_gap`` apart.

    In a filled bin, ``held`` is the forward-filled value and ``interpolated`` is the linear interpolation.
    """
    width_us = to_micros(config.bin_width)
    window = ordered.slice_window(TRACK_KEYS)
    finite_samples = {
        f"known_{field}": F.when(
            is_finite(named(field)), F.struct("time", named(field).alias("value"))
        )
        for field in config.fields
    }
    with_previous = (
        ordered.assign_overlapping_slices(bins, max_gap)
        .withColumns(finite_samples)
        .withColumns(
            {
                f"last_{name}": ordered.previous_non_null(name, window)
                for name in finite_samples
            }
        )
        .filter(HOME_SLICE_COL)
    )
    endpoints = unpivot_fields(
        config.fields,
        lambda f: {"start": named(f"last_known_{f}"), "stop": named(f"known_{f}")},
    )
    gap_us = micros_between("start.time", "stop.time")
    steps, steps_back = F.col("steps"), F.col("back")
    grid = (
        with_previous.select(*TRACK_KEYS, endpoints)
        .filter(F.isnotnull("stop"))
        .withColumn(
            "steps",
            F.when(gap_us <= to_micros(max_gap), floor_div(gap_us, width_us)).otherwise(
                1
            ),
        )
        .withColumn("back", F.explode(F.sequence(F.lit(0), steps - 1)))
    )
    start_value = F.col("start.value")
    stop_value = F.col("stop.value")
    return grid.select(
        *CHANNEL_KEYS,
        F.timestamp_micros(F.unix_micros("stop.time") - steps_back * width_us).alias(
            "time"
        ),
        F.when(steps_back > 0, start_value).otherwise(stop_value).alias("held"),
        F.when(
            steps_back > 0,
            interpolate(start_value, stop_value, (steps - steps_back) / steps),
        )
        .otherwise(stop_value)
        .alias("interpolated"),
        (steps_back > 0).alias("is_filled"),
    )


def join_as_of(
    readings: DataFrame,
    left_fields: Sequence[str] = FORCE_FIELDS,
    right_fields: Sequence[str] = POSITION_FIELDS,
    tolerance: timedelta = timedelta(milliseconds=50),
) -> DataFrame:
    """As-of join the latest ``right_fields`` values to the ``left_fields`` readings, one row per track and timestamp.

    The join looks backward only: a matched value is never later than the row and at most ``tolerance`` older.
    """
    pivoted = pivot_values_by_timestamp(readings, [*left_fields, *right_fields])
    sliced = ordered.assign_overlapping_slices(
        pivoted, tolerance, width=INSTANT_SLICE_WIDTH
    )
    cumulative_window = ordered.cumulative_frame(ordered.slice_window(TRACK_KEYS))
    as_of_cols = {}
    for field in right_fields:
        last_time = F.max(F.when(named(field).isNotNull(), F.col("time"))).over(
            cumulative_window
        )
        last_value = F.last(named(field), ignorenulls=True).over(cumulative_window)
        as_of_cols[field] = F.when(
            micros_between(last_time, "time") <= to_micros(tolerance), last_value
        )
    matched = sliced.withColumns(as_of_cols).filter(
        F.col(HOME_SLICE_COL) & any_not_null(map(named, left_fields))
    )
    return matched.drop(SLICE_COL, HOME_SLICE_COL)

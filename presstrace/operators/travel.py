"""Distance travelled and run statistics.

A step connects consecutive non-empty bins of a track, regardless of the time gap between them. If either bin is
missing a coordinate, the step length is null and is excluded from all sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.instants import as_interval, micros_between
from presstrace.functions.numeric import add_ignoring_nulls, axis_length, norm
from presstrace.functions.text import named
from presstrace.operators.ordered import (
    SLICE_COL,
    slice_summary_window,
    preceding_frame,
    repartition_by_time_slice,
    cumulative_frame,
    slice_window,
)
from presstrace.schema import POSITION_FIELDS, TRACK_KEYS

DISTANCE_METRICS = {"l1": axis_length, "l2": norm}


def step_length(start: Column, stop: Column, metric: str = "l1") -> Column:
    """Return the Manhattan (``l1``) or Euclidean (``l2``) distance between two structs with x, y and z fields."""
    return DISTANCE_METRICS[metric](
        *(stop[axis] - start[axis] for axis in POSITION_FIELDS)
    )


def run_statistics(
    bins: DataFrame, metric: str = "l1", keys: Sequence[str] = TRACK_KEYS
) -> DataFrame:
    """Compute each track's start and stop time, total runtime including pauses, and total distance."""
    steps = _with_inner_steps(repartition_by_time_slice(bins, keys), [metric], keys)
    return compute_statistics_from_legs(
        _aggregate_steps(steps, [metric], keys), metric, keys
    )


def summarise_legs(
    bins: DataFrame, metric: str, keys: Sequence[str], extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Summarise each group of bins as a leg: its ``first`` and ``last`` point and its path length, ``inner_METRIC``.

    A point is a struct of the time, the position and any ``extra_fields``.
    """
    steps = _with_inner_steps(
        repartition_by_time_slice(bins, keys), [metric], keys, extra_fields
    )
    return _merge_legs(_aggregate_steps(steps, [metric], keys), metric, keys)


def compute_statistics_from_legs(
    legs: DataFrame, metric: str = "l1", keys: Sequence[str] = TRACK_KEYS
) -> DataFrame:
    """Compute track statistics from per-slice :func:`summarise_legs` output, without rescanning the bins."""
    runtime_us = micros_between("first.time", "last.time")
    return _merge_legs(legs, metric, keys).select(
        *keys,
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("stop_time"),
        as_interval(runtime_us).alias("total_runtime"),
        runtime_us.alias("total_runtime_us"),
        F.col(f"inner_{metric}").alias("total_distance"),
    )


def compute_odometry(bins: DataFrame, keys: Sequence[str] = TRACK_KEYS) -> DataFrame:
    """Compute each bin's distance from the previous bin (``step_METRIC``) and cumulative distance (``path_METRIC``)."""
    metrics = list(DISTANCE_METRICS)
    steps = _with_inner_steps(repartition_by_time_slice(bins, keys), metrics, keys)
    preceding_window = preceding_frame(slice_summary_window(keys))
    running_window = cumulative_frame(slice_window(keys))
    slice_offsets = _with_entry_steps(
        _aggregate_steps(steps, metrics, keys), metrics, keys
    ).select(
        *keys,
        SLICE_COL,
        F.col("first.time").alias("entry_time"),
        *(f"entry_{m}" for m in metrics),
        *(
            add_ignoring_nulls(
                F.sum(_leg_length(m)).over(preceding_window), F.col(f"entry_{m}")
            ).alias(f"offset_{m}")
            for m in metrics
        ),
    )
    local_sums = steps.withColumns(
        {f"path_{m}": F.sum(f"step_{m}").over(running_window) for m in metrics}
    )
    is_first_in_slice = F.col("time") == F.col("entry_time")
    return local_sums.join(slice_offsets, [*keys, SLICE_COL], "left").select(
        *keys,
        "time",
        *(
            F.when(is_first_in_slice, F.col(f"entry_{m}"))
            .otherwise(F.col(f"step_{m}"))
            .alias(f"step_{m}")
            for m in metrics
        ),
        *(
            add_ignoring_nulls(F.col(f"offset_{m}"), F.col(f"path_{m}")).alias(
                f"path_{m}"
            )
            for m in metrics
        ),
    )


def _with_inner_steps(
    sliced: DataFrame,
    metrics: Sequence[str],
    keys: Sequence[str],
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    missing_axis_cols = {
        axis: F.lit(None).cast("double")
        for axis in POSITION_FIELDS
        if axis not in sliced.columns
    }
    point = F.struct("time", *POSITION_FIELDS, *map(named, extra_fields))
    points = sliced.withColumns(missing_axis_cols).select(
        *keys, SLICE_COL, "time", point.alias("point")
    )
    with_previous = points.withColumn(
        "previous", F.lag("point").over(slice_window(keys))
    )
    return with_previous.withColumns(
        {
            f"step_{m}": step_length(F.col("previous"), F.col("point"), m)
            for m in metrics
        }
    )


def _aggregate_steps(
    steps: DataFrame, metrics: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return steps.groupBy(*keys, SLICE_COL).agg(
        F.min("point").alias("first"),
        F.max("point").alias("last"),
        *(F.sum(f"step_{m}").alias(f"inner_{m}") for m in metrics),
    )


def _merge_legs(legs: DataFrame, metric: str, keys: Sequence[str]) -> DataFrame:
    """Merge per-slice legs into one leg per group."""
    return (
        _with_entry_steps(legs, [metric], keys)
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum(_leg_length(metric)).alias(f"inner_{metric}"),
        )
    )


def _with_entry_steps(
    legs: DataFrame, metrics: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add ``entry_METRIC``, the distance from the end of the previous leg to the start of each leg."""
    with_previous = legs.withColumn(
        "previous", F.lag("last").over(slice_summary_window(keys))
    )
    return with_previous.withColumns(
        {
            f"entry_{m}": step_length(F.col("previous"), F.col("first"), m)
            for m in metrics
        }
    )


def _leg_length(metric: str) -> Column:
    return add_ignoring_nulls(F.col(f"entry_{metric}"), F.col(f"inner_{metric}"))

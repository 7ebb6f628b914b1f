"""Segmentation of runs into the phases of a pressing cycle: approach, pressing, dwell and retract."""

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.instants import to_micros, micros_between
from presstrace.functions.numeric import finite_or_null, is_finite, norm, sum_columns
from presstrace.operators import ordered
from presstrace.operators.ordered import HOME_SLICE_COL
from presstrace.schema import FORCE_FIELDS, POSITION_FIELDS, TRACK_KEYS
from presstrace.workspace import checkpoint

# Bins farther apart than this are treated as independent, and no phase spans such a gap.
_PAUSE_THRESHOLD = timedelta(seconds=1)
# Buckets per unit in the ln(1 + x) histograms used to learn thresholds; ln(1 + x) is below 710 for any finite double.
_CELLS_PER_UNIT = 16
# Two classes of a signal count as different states only if their typical values differ by at least this factor.
_MIN_CONTRAST = 4.0


def detect_run_phases(bins: DataFrame) -> DataFrame:
    """Return each track's consecutive phases with their time range, bin count, peak force and maximum depth.

    Two thresholds are learned from all runs: the force that separates contact from free travel, and the speed in the
    working plane that separates forming from dwelling. In contact a robot is ``pressing`` or in ``dwell``; out of
    contact it is in ``approach`` while it descends and in ``retract`` while it rises. The phase changes where a
    median-filtered signal crosses its threshold, so spikes cause no transitions. A long run may contain many cycles.
    Where force is missing, contact is inferred from a depth threshold learned from the robot's other runs.
    """
    signals = checkpoint(_compute_smoothed_signals(bins))
    force_threshold = _compute_otsu_threshold(signals, F.col("force"))
    has_contact_force = F.col("force") > F.lit(force_threshold)
    in_contact = F.coalesce(
        has_contact_force,
        F.col("depth") > _estimate_contact_depth(signals, has_contact_force),
        F.lit(False),
    )
    speed_threshold = (
        _compute_otsu_threshold(signals.filter(in_contact), F.col("speed")) or 0.0
    )
    phase = (
        F.when(in_contact & (F.col("speed") < speed_threshold), "dwell")
        .when(in_contact, "pressing")
        .when(
            F.coalesce(
                F.col("climb") > 0, F.col("recent_force") > F.lit(force_threshold)
            ),
            "retract",
        )
        .otherwise("approach")
    )
    labelled = ordered.assign_time_slices(signals.withColumn("phase", phase))
    return ordered.find_consecutive_spans(
        labelled,
        TRACK_KEYS,
        "phase",
        F.lit(True),
        _PAUSE_THRESHOLD,
        maxima=["force", "depth"],
    ).select(
        *TRACK_KEYS,
        "phase",
        "start_time",
        "stop_time",
        F.col("points").alias("bins"),
        F.col("force").alias("peak_f"),
        F.col("depth").alias("max_depth"),
    )


def _compute_smoothed_signals(bins: DataFrame) -> DataFrame:
    """Compute five-bin rolling medians of ``force``, ``depth``, ``speed`` and ``climb`` (the last two in mm/s)."""
    window = ordered.slice_window(TRACK_KEYS, ["instant"])

    def get_lagged_value(name: str, lag: int) -> Column:
        is_near = F.abs(
            F.col("instant") - F.lag("instant", lag).over(window)
        ) <= to_micros(_PAUSE_THRESHOLD)
        return F.when(is_near, F.lag(name, lag).over(window))

    def get_sorted_neighbourhood(name: str) -> Column:
        return F.sort_array(
            F.array(name, *(get_lagged_value(name, lag) for lag in (-2, -1, 1, 2))),
            asc=False,
        )

    def get_median(name: str) -> Column:
        non_null_count = sum_columns(
            F.get(name, index).isNotNull().cast("int") for index in range(5)
        )
        return F.get(name, F.shiftright(non_null_count, 1))

    def compute_velocity(axis: str) -> Column:
        seconds = micros_between("previous.time", "time") / 1e6
        return F.when(
            seconds <= _PAUSE_THRESHOLD.total_seconds(),
            (F.col(axis) - F.col(f"previous.{axis}")) / seconds,
        )

    raw_signals = {
        "force": norm(*FORCE_FIELDS),
        "depth": -F.col("z"),
        "speed": norm(compute_velocity("x"), compute_velocity("y")),
        "climb": compute_velocity("z"),
    }
    smoothed = (
        ordered.assign_overlapping_slices(bins, 2 * _PAUSE_THRESHOLD, _PAUSE_THRESHOLD)
        .withColumn("instant", F.unix_micros("time"))
        .withColumn(
            "point",
            F.when(is_finite(*POSITION_FIELDS), F.struct("time", *POSITION_FIELDS)),
        )
        .withColumn("previous", ordered.previous_non_null("point", window))
        .withColumns(
            {name: finite_or_null(value) for name, value in raw_signals.items()}
        )
        .withColumns({name: get_sorted_neighbourhood(name) for name in raw_signals})
        .withColumns({name: get_median(name) for name in raw_signals})
    )
    recent_force = F.max("force").over(
        window.rangeBetween(-to_micros(_PAUSE_THRESHOLD) // 4, 0)
    )
    return (
        smoothed.withColumn("recent_force", recent_force)
        .filter(HOME_SLICE_COL)
        .select(*TRACK_KEYS, "time", *raw_signals, "recent_force")
    )


def _estimate_contact_depth(signals: DataFrame, has_contact_force: Column) -> Column:
    """Return the depth that best separates free travel from contact for each robot, or zero without force data.

    The tools are on opposite sides of the workpiece, so the robots make contact at different depths.
    """
    group_keys, order_cols = ["robot_id"], ["depth"]
    net_free_counts = (
        signals.filter(has_contact_force.isNotNull() & F.isnotnull("depth"))
        .groupBy(*group_keys, "depth")
        .agg(F.sum(F.when(has_contact_force, -1).otherwise(1)).alias("free"))
    )
    sliced = ordered.assign_range_slices(net_free_counts, group_keys, order_cols)
    cumulative = ordered.with_running_sums(
        sliced, group_keys, {"surplus": F.col("free")}, order_cols
    )
    thresholds = cumulative.groupBy(*group_keys).agg(
        F.max(F.struct("surplus", "depth"))["depth"]
    )
    return F.coalesce(
        *(
            F.when(F.col("robot_id") == robot_id, depth)
            for robot_id, depth in thresholds.collect()
        ),
        F.lit(0.0),
    )


def _compute_otsu_threshold(df: DataFrame, value: Column) -> float | None:
    """Return Otsu's threshold on a log scale, or None if the values do not form two well-separated classes."""
    bucket = F.floor(F.log1p(value) * _CELLS_PER_UNIT)
    histogram = sorted(df.filter(value.isNotNull()).groupBy(bucket).count().collect())
    if len(histogram) < 2:
        return None
    buckets, counts = np.array(histogram, dtype=float).T
    midpoints = (buckets + 0.5) / _CELLS_PER_UNIT
    count_below = np.cumsum(counts)[:-1]
    sum_below = np.cumsum(counts * midpoints)[:-1]
    count_above = counts.sum() - count_below
    mean_below = sum_below / count_below
    mean_above = (counts @ midpoints - sum_below) / count_above
    split_idx = np.argmax(count_below * count_above * (mean_above - mean_below) ** 2)
    return (
        math.expm1((mean_below[split_idx] + mean_above[split_idx]) / 2)
        if mean_above[split_idx] - mean_below[split_idx] >= math.log(_MIN_CONTRAST)
        else None
    )

"""Pressing force analysis within a run: magnitude, overloads and vibration."""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG
from presstrace.functions.instants import (
    bin_number,
    floor_div,
    to_micros,
    micros_between,
)
from presstrace.functions.numeric import finite_or_null, is_finite, norm, sum_columns
from presstrace.operators import ordered
from presstrace.operators.joins import attach
from presstrace.operators.kinematics import motion_features
from presstrace.operators.ordered import HOME_SLICE_COL, SLICE_COL
from presstrace.schema import FORCE_FIELDS, POSITION_FIELDS, TRACK_KEYS

# exp(-746) is zero in double precision, so nothing older than this many time constants can affect a result.
_MAX_DECAY_EXPONENT = 750
# The smoother scales its terms by up to exp(250), which cannot overflow for a force with a finite norm.
_TIME_CONSTANTS_PER_BLOCK = 250


def compute_force_norms(bins: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the track keys, time, force norm ``f`` and ``extra_cols`` for bins where ``f`` is finite."""
    return bins.select(
        *TRACK_KEYS, "time", norm(*FORCE_FIELDS).alias("f"), *extra_cols
    ).filter(is_finite("f"))


def summarise_mechanical_load(bins: DataFrame) -> DataFrame:
    """Compute each track's peak force and its earliest timestamp, RMS force, peak speed and mechanical work.

    Work sums the dot product of each bin's force and its displacement from the previous bin. Non-finite values are
    ignored.
    """
    force = finite_or_null("f")
    peak = F.max(
        F.when(
            force.isNotNull(),
            F.struct("f", (-F.unix_micros("time")).alias("earliness")),
        )
    )
    work = sum_columns(
        F.col(f"f{axis}") * (F.col(axis) - F.col(f"previous.{axis}"))
        for axis in POSITION_FIELDS
    )
    return (
        motion_features(bins, with_previous=True)
        .groupBy(*TRACK_KEYS)
        .agg(
            peak["f"].alias("peak_f"),
            F.timestamp_micros(-peak["earliness"]).alias("peak_f_time"),
            F.sqrt(F.avg(force * force)).alias("rms_f"),
            F.max(finite_or_null("v")).alias("peak_v"),
            F.sum(finite_or_null(work)).alias("work"),
        )
    )


def add_rolling_statistics(
    forces: DataFrame, lookback: timedelta = timedelta(milliseconds=200)
) -> DataFrame:
    """Add the rolling count, mean, maximum and sample standard deviation of ``f`` over ``(time - lookback, time]``."""
    trailing_window = ordered.slice_window(TRACK_KEYS, ["instant"]).rangeBetween(
        1 - to_micros(lookback), 0
    )
    aggregates = {
        "window_bins": F.count,
        "mean_f": F.avg,
        "max_f": F.max,
        "stddev_f": F.stddev_samp,
    }
    sliced = ordered.assign_overlapping_slices(forces, lookback).withColumn(
        "instant", F.unix_micros("time")
    )
    with_stats = sliced.withColumns(
        {name: agg_fn("f").over(trailing_window) for name, agg_fn in aggregates.items()}
    )
    return with_stats.filter(HOME_SLICE_COL).select(*forces.columns, *aggregates)


def add_smoothed_force(
    forces: DataFrame, time_constant: timedelta = timedelta(milliseconds=50)
) -> DataFrame:
    """Add the exponential moving average ``smoothed_f = w * previous smoothed_f + (1 - w) * f``.

    The weight is ``w = exp(-dt / time_constant)``, where ``dt`` is the time since the previous bin.

    The recurrence is evaluated in closed form. The residual ``smoothed_f - f`` receives an impulse of
    ``w * (previous f - f)`` at each bin and decays exponentially in between, so within a time block it is a running
    sum of rescaled impulses plus the decayed totals of earlier blocks. Every bin whose weight is non-zero in double
    precision contributes.
    """
    tau = to_micros(time_constant)
    lookback = time_constant * _MAX_DECAY_EXPONENT
    block_width = time_constant * _TIME_CONSTANTS_PER_BLOCK
    slice_window = ordered.slice_window(TRACK_KEYS, ["block", "time"])
    weight = F.exp(-micros_between(F.lag("time").over(slice_window), "time") / tau)
    impulse = F.coalesce(
        weight * (F.lag("f").over(slice_window) - F.col("f")), F.lit(0.0)
    )
    decay_exponent = F.pmod(F.unix_micros("time"), F.lit(to_micros(block_width))) / tau
    with_impulses = (
        ordered.assign_overlapping_slices(forces, lookback, width=8 * lookback)
        .withColumn("block", bin_number("time", block_width))
        .withColumn("kick", impulse * F.exp(decay_exponent))
    )
    carryover = F.lit(0.0)
    for offset in range(_MAX_DECAY_EXPONENT // _TIME_CONSTANTS_PER_BLOCK, 0, -1):
        prior_block_sum = F.sum("kick").over(
            ordered.slice_window(TRACK_KEYS, ["block"]).rangeBetween(-offset, -offset)
        )
        carryover = (carryover + F.coalesce(prior_block_sum, F.lit(0.0))) * math.exp(
            -_TIME_CONSTANTS_PER_BLOCK
        )
    running_sum = F.sum("kick").over(
        ordered.cumulative_frame(
            Window.partitionBy(*TRACK_KEYS, SLICE_COL, "block").orderBy("time")
        )
    )
    smoothed = with_impulses.withColumn(
        "smoothed_f", F.col("f") + (carryover + running_sum) * F.exp(-decay_exponent)
    )
    return smoothed.filter(HOME_SLICE_COL).select(*forces.columns, "smoothed_f")


def detect_overload_episodes(
    forces: DataFrame,
    limits: DataFrame,
    max_gap: timedelta = timedelta(milliseconds=100),
) -> DataFrame:
    """Find spans of consecutive bins, at most ``max_gap`` apart, where ``f`` exceeds the track's ``force_limit``."""
    flagged = attach(forces, limits, TRACK_KEYS).withColumn(
        "overloaded", F.col("f") > F.col("force_limit")
    )
    episodes = ordered.find_consecutive_spans(
        ordered.assign_time_slices(flagged),
        TRACK_KEYS,
        "overloaded",
        F.col("overloaded"),
        max_gap,
        maxima=["f", "force_limit"],
    )
    return episodes.drop("overloaded").withColumnsRenamed(
        {"points": "bins", "f": "peak_f"}
    )


def compute_power_spectrum(
    bins: DataFrame,
    field: str = "fz",
    frame_bins: int = 32,
    min_samples: int = 24,
    bin_width: timedelta = DEFAULT_CONFIG.bin_width,
    noise_floor: float = 1e-9,
) -> DataFrame:
    """Compute a field's mean power per track and harmonic over epoch-aligned frames of ``frame_bins`` bins.

    A frame requires ``min_samples`` finite values. Each frame is mean-centred, with missing bins imputed as the mean.
    Power below ``noise_floor`` is reported as zero. A peak well above the lowest frequencies indicates tool chatter.
    """
    bin_index = bin_number("time", bin_width)
    phase = F.pmod(bin_index, F.lit(frame_bins)) * (2 * math.pi / frame_bins)
    frames = (
        bins.filter(is_finite(field))
        .groupBy(*TRACK_KEYS, floor_div(bin_index, frame_bins))
        .agg(
            F.avg(field).alias("level"),
            F.collect_list(F.struct(phase.alias("phase"), field)).alias("samples"),
        )
        .filter(F.size("samples") >= min_samples)
    )

    def project_onto(basis_fn: Callable[[Column], Column]) -> Column:
        def add_term(acc: Column, sample: Column) -> Column:
            return acc + (sample[field] - F.col("level")) * basis_fn(
                sample["phase"] * F.col("harmonic")
            )

        return F.aggregate("samples", F.lit(0.0), add_term)

    power = F.avg(
        (F.pow(project_onto(F.cos), 2) + F.pow(project_onto(F.sin), 2)) / frame_bins
    )
    return (
        frames.withColumn(
            "harmonic", F.explode(F.sequence(F.lit(1), F.lit(frame_bins // 2)))
        )
        .groupBy(*TRACK_KEYS, "harmonic")
        .agg(
            (
                F.col("harmonic") * (timedelta(seconds=1) / (bin_width * frame_bins))
            ).alias("frequency_hz"),
            F.count("*").alias("frames"),
            power.alias("mean_power"),
        )
        .withColumn(
            "mean_power",
            F.when(F.col("mean_power") < noise_floor, 0.0).otherwise(
                F.col("mean_power")
            ),
        )
    )

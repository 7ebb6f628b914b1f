"""Fault detection for individual sensor channels: dropouts, stuck values and spikes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from presstrace.functions.evaluation import evaluate_once
from presstrace.functions.instants import floor_div, to_micros, micros_between
from presstrace.functions.numeric import sum_columns
from presstrace.functions.text import named
from presstrace.operators import ordered
from presstrace.operators.ordered import HOME_SLICE_COL, INSTANT_SLICE_WIDTH, SLICE_COL
from presstrace.operators.points import (
    get_channel_points,
    pivot_counts_by_timestamp,
    unpivot_fields,
)
from presstrace.schema import CHANNEL_KEYS, FIELDS, TRACK_KEYS

_SLICES_PER_GROUP = 600


def detect_dropouts(
    readings: DataFrame,
    min_gap: timedelta = timedelta(milliseconds=50),
    max_gap: timedelta = timedelta(seconds=1),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Find channel gaps longer than ``min_gap`` and at most ``max_gap``. Longer gaps are treated as pauses.

    ``other_readings`` counts readings from the robot's other channels during the gap, which distinguishes a sensor
    failure from a connection failure. It is the difference of a running count at both ends, avoiding a range join.
    """
    slice_window = ordered.slice_window(TRACK_KEYS)
    reading_count = sum_columns(named(f"n_{field}") for field in fields)
    markers = {
        f"mark_{f}": F.when(named(f"n_{f}") > 0, F.struct("time", "seen"))
        for f in fields
    }
    with_previous = (
        ordered.assign_overlapping_slices(
            pivot_counts_by_timestamp(readings, fields),
            max_gap,
            width=INSTANT_SLICE_WIDTH,
        )
        .withColumn(
            "seen", F.sum(reading_count).over(ordered.cumulative_frame(slice_window))
        )
        .withColumns(markers)
        .withColumns(
            {
                name: F.when(
                    named(name).isNotNull(),
                    ordered.previous_non_null(name, slice_window),
                )
                for name in markers
            }
        )
        .filter(HOME_SLICE_COL)
    )
    gap_starts = unpivot_fields(fields, lambda field: {"start": named(f"mark_{field}")})
    gap_bounds = with_previous.select(
        *TRACK_KEYS,
        "time",
        (F.col("seen") - reading_count).alias("seen_before"),
        gap_starts,
    )
    gaps = gap_bounds.select(
        *CHANNEL_KEYS,
        F.col("start.time").alias("gap_start"),
        F.col("time").alias("gap_end"),
        micros_between("start.time", "time").alias("gap_us"),
        (F.col("seen_before") - F.col("start.seen")).alias("other_readings"),
    )
    return gaps.filter(
        (F.col("gap_us") > to_micros(min_gap)) & (F.col("gap_us") <= to_micros(max_gap))
    )


def detect_stuck_spans(
    readings: DataFrame, min_points: int = 10, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Find spans where a channel reports an identical value for at least ``min_points`` consecutive timestamps."""
    return ordered.find_consecutive_spans(
        get_channel_points(readings, fields),
        CHANNEL_KEYS,
        "value",
        keep=F.col("points") >= min_points,
    )


def detect_spikes(
    readings: DataFrame,
    radius: int = 5,
    threshold: float = 10.0,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Find points more than ``threshold`` median absolute deviations (MAD) from their rolling median.

    The rolling window covers the point and ``radius`` points on each side, regardless of time gaps. Most points are
    evaluated within their time slice. Only the ``2 * radius`` points at each slice boundary are passed to a group of
    600 slices, and only as many per group to the whole channel. Neither step therefore sorts more than about 12,000
    points for a channel with six weeks of data, regardless of its sampling rate.
    """
    deviation = F.abs(F.col("value") - F.col("local.median"))
    is_spike = (F.col("local.mad") > 0) & (deviation > threshold * F.col("local.mad"))

    def prune_interior_points(
        df: DataFrame, window: WindowSpec, interior_slice: Column
    ) -> DataFrame:
        """Keep points near the partition boundaries, plus interior spikes, which stay partitioned by their slice."""
        near_boundary = (
            F.lag("value", 2 * radius).over(window).isNull()
            | F.lead("value", 2 * radius).over(window).isNull()
        )
        marked = df.withColumn(
            "inner",
            F.coalesce(interior_slice, F.when(~near_boundary, F.col(SLICE_COL))),
        )
        return marked.filter(F.isnull("inner") | is_spike)

    def fill_missing_stats(points: DataFrame, window: WindowSpec) -> DataFrame:
        with_stats = _with_rolling_median_and_mad(
            points.withColumnRenamed("local", "settled"), window, radius
        )
        return with_stats.withColumn("local", F.coalesce("settled", "local")).drop(
            "settled"
        )

    slice_window = ordered.slice_window(CHANNEL_KEYS)
    group_window = Window.partitionBy(*CHANNEL_KEYS, "inner", "group").orderBy("time")
    points = prune_interior_points(
        _with_rolling_median_and_mad(
            get_channel_points(readings, fields), slice_window, radius
        ),
        slice_window,
        F.lit(None),
    )
    points = points.withColumn("group", floor_div(F.col(SLICE_COL), _SLICES_PER_GROUP))
    points = prune_interior_points(
        fill_missing_stats(points, group_window), group_window, F.col("inner")
    )
    return (
        fill_missing_stats(
            points, Window.partitionBy(*CHANNEL_KEYS, "inner").orderBy("time")
        )
        .filter(is_spike)
        .select(*CHANNEL_KEYS, "time", "value", "local.median", "local.mad")
        .withColumnsRenamed({"median": "local_median", "mad": "local_mad"})
    )


def _with_rolling_median_and_mad(
    points: DataFrame, window: WindowSpec, radius: int
) -> DataFrame:
    """Add a ``local`` struct with each point's rolling ``median`` and ``mad``, or null if its window is incomplete."""
    offsets = range(-radius, radius + 1)
    window_values = F.array(
        *(
            F.lag("value", offset).over(window) if offset else F.col("value")
            for offset in offsets
        )
    )
    sorted_values = [F.get("around", index) for index in range(len(offsets))]
    median = sorted_values[radius]
    # The MAD is the smallest distance from the median that covers radius + 1 sorted values.
    mad = F.least(
        *(
            F.greatest(
                median - sorted_values[start], sorted_values[start + radius] - median
            )
            for start in range(radius + 1)
        )
    )
    local_stats = F.when(
        sorted_values[0].isNotNull(), F.struct(median.alias("median"), mad.alias("mad"))
    )
    return (
        points.withColumn("around", window_values)
        .withColumn("around", evaluate_once(F.sort_array("around")))
        .withColumn("local", evaluate_once(local_stats))
        .drop("around")
    )

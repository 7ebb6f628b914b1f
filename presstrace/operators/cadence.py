"""Sensor sampling interval statistics and bin width selection.

A gap is the time between two consecutive readings of a channel. Duplicate timestamps produce gaps of zero, and
pauses are treated like any other gap.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG
from presstrace.functions.instants import (
    bin_start,
    floor_div,
    to_micros,
    micros_between,
)
from presstrace.functions.numeric import sum_columns
from presstrace.functions.text import named
from presstrace.operators import ordered
from presstrace.operators.cleaning import filter_by_fields
from presstrace.operators.joins import attach
from presstrace.operators.ordered import INSTANT_SLICE_WIDTH
from presstrace.operators.points import (
    pivot_counts_by_timestamp,
    max_value_aggregates,
    unpivot_fields,
)
from presstrace.schema import CHANNEL_KEYS, FIELDS, RUN_KEYS, TRACK_KEYS
from presstrace.workspace import checkpoint

CANDIDATE_WIDTHS_MS = (5, 10, 12, 20, 50, 100, 5000)


def compute_reading_gaps(
    readings: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the ``readings`` count per channel and timestamp, and ``gap_us`` since the previous timestamp, if any."""

    def build_field_columns(field: str) -> dict[str, Column]:
        return {
            "readings": named(f"n_{field}"),
            "gap_us": micros_between(named(f"at_{field}_before")["time"], "time"),
        }

    samples = {f"at_{f}": F.when(named(f"n_{f}") > 0, F.struct("time")) for f in fields}
    sliced = ordered.repartition_by_time_slice(
        pivot_counts_by_timestamp(readings, fields), TRACK_KEYS, INSTANT_SLICE_WIDTH
    )
    with_adjacent = ordered.with_neighbours(
        sliced.withColumns(samples), TRACK_KEYS, list(samples)
    )
    unpivoted = with_adjacent.select(
        *TRACK_KEYS, "time", unpivot_fields(fields, build_field_columns)
    )
    return unpivoted.filter(F.col("readings") > 0).select(
        *CHANNEL_KEYS, "time", "readings", "gap_us"
    )


def compute_channel_cadence(
    readings: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each channel's gap count and its exact minimum, median, 90th-percentile and maximum gap."""
    return _compute_gap_percentiles(pivot_counts_by_timestamp(readings, fields), fields)


def find_large_runs(
    df: DataFrame, most_rows: int = 1_000_000, most_runs: int = 10_000
) -> list[int] | None:
    """Return the IDs of runs with over ``most_rows`` rows, or None if over ``most_runs`` qualify. Reads only run IDs."""
    large_runs = (
        df.filter(F.isnotnull("run_uuid"))
        .groupBy(*RUN_KEYS)
        .count()
        .filter(F.col("count") > most_rows)
    )
    run_ids = [run_id for run_id, _ in large_runs.limit(most_runs + 1).collect()]
    return run_ids if len(run_ids) <= most_runs else None


def compute_slowest_cadence(
    readings: DataFrame,
    fields: Sequence[str] = FIELDS,
    sliced_runs: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row with the maximum per-channel p90 gap as ``interval_us`` and the number of ``channels`` with a gap.

    A bin of that width contains a reading from each channel about 90% of the time. Time slicing adds three shuffles,
    so ``sliced_runs`` can restrict it to the runs from :func:`find_large_runs`. The result is exact either way.
    """

    def compute_p90_sliced(df: DataFrame) -> DataFrame:
        return compute_channel_cadence(df, fields).select(*CHANNEL_KEYS, "p90_gap_us")

    def compute_p90_unsliced(df: DataFrame) -> DataFrame:
        gap_us = micros_between(
            F.lag("time").over(Window.partitionBy(*CHANNEL_KEYS).orderBy("time")),
            "time",
        )
        gaps_by_channel = (
            filter_by_fields(df, fields)
            .withColumn("gap", gap_us)
            .groupBy(*CHANNEL_KEYS)
        )
        # At this accuracy, percentile_approx is exact for channels with fewer than 500 million gaps.
        return gaps_by_channel.agg(
            F.percentile_approx("gap", 0.9, 1_000_000_000).alias("p90_gap_us")
        )

    if sliced_runs:
        is_large_run = F.col("run_uuid").isin(*sliced_runs)
        channel_p90 = compute_p90_sliced(readings.filter(is_large_run)).union(
            compute_p90_unsliced(readings.filter(~is_large_run))
        )
    else:
        channel_p90 = (
            compute_p90_sliced(readings)
            if sliced_runs is None
            else compute_p90_unsliced(readings)
        )
    return channel_p90.agg(
        F.max("p90_gap_us").alias("interval_us"),
        F.count("p90_gap_us").alias("channels"),
    )


def recommend_bin_width(
    readings: DataFrame,
    fields: Sequence[str] = FIELDS,
    sliced_runs: Sequence[int] | None = None,
) -> timedelta | None:
    """Return the :func:`compute_slowest_cadence` interval as a ``bin_width`` value, or None if no channel has a gap."""
    interval_us = compute_slowest_cadence(readings, fields, sliced_runs).first()[
        "interval_us"
    ]
    return None if interval_us is None else timedelta(microseconds=interval_us)


def downsample_by_cadence(
    readings: DataFrame,
    fields: Sequence[str] = FIELDS,
    fallback: timedelta = DEFAULT_CONFIG.bin_width,
) -> DataFrame:
    """Downsample each run at its slowest cadence, rounded up to ``width_ms``. Runs with no gaps use ``fallback``."""
    pivoted = checkpoint(
        pivot_counts_by_timestamp(readings, fields, max_value_aggregates(fields))
    )
    interval_us = F.coalesce(F.max("p90_gap_us"), F.lit(to_micros(fallback)))
    width_ms = F.greatest(_ceil_div(interval_us, 1000), F.lit(1))
    run_widths = (
        _compute_gap_percentiles(pivoted, fields)
        .groupBy(*RUN_KEYS)
        .agg(width_ms.alias("width_ms"))
    )
    with_width = attach(pivoted, run_widths, RUN_KEYS).withColumnRenamed(
        "time", "instant"
    )
    latest_aggs = (
        F.max_by(named(f), F.when(named(f).isNotNull(), F.col("instant"))).alias(f)
        for f in fields
    )
    return with_width.groupBy(
        *TRACK_KEYS,
        bin_start("instant", F.col("width_ms") * 1000).alias("time"),
        "width_ms",
    ).agg(*latest_aggs)


def compare_bin_widths(
    readings: DataFrame,
    widths_ms: Sequence[int] = CANDIDATE_WIDTHS_MS,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Return the bin count, bin completeness and number of discarded readings for each candidate width.

    All widths are evaluated in one sorted pass. A bin is counted at its last timestamp, and a field is present if its
    latest reading up to then falls in the bin. Slices overlap just enough to cover bins that cross a slice boundary.
    """
    unaligned_widths = [
        width_ms
        for width_ms in widths_ms
        if INSTANT_SLICE_WIDTH % timedelta(milliseconds=width_ms)
    ]
    overlap = timedelta(milliseconds=max(unaligned_widths, default=0))
    window = ordered.slice_window(TRACK_KEYS)
    last_seen_cols = {
        f"seen_{field}": F.max(F.when(named(f"n_{field}") > 0, F.col("time"))).over(
            ordered.cumulative_frame(window)
        )
        for field in fields
    }
    width_us = F.col("width_ms").cast("bigint") * 1000
    start_time = bin_start("time", width_us)
    next_in_same_bin = micros_between(start_time, "next_time") < width_us
    fields_in_bin = sum_columns(
        F.when(named(name) >= start_time, 1).otherwise(0) for name in last_seen_cols
    )
    exploded_widths = F.explode(F.lit(list(widths_ms)))
    timestamp_stats = (
        ordered.assign_overlapping_slices(
            pivot_counts_by_timestamp(readings, fields),
            overlap,
            overlap,
            INSTANT_SLICE_WIDTH,
        )
        .withColumns(last_seen_cols | {"next_time": F.lead("time").over(window)})
        .filter(ordered.HOME_SLICE_COL)
        .withColumn("width_ms", exploded_widths)
        .select(
            "width_ms",
            sum_columns(named(f"n_{field}") for field in fields).alias("readings"),
            F.when(next_in_same_bin, None).otherwise(fields_in_bin).alias("present"),
        )
    )
    # Add a placeholder row with null metrics per width, so every width appears even if the input is empty.
    placeholders = readings.sparkSession.range(0, 1, 1, 1).select(
        exploded_widths.alias("width_ms")
    )
    present_count = F.col("present")
    return (
        timestamp_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("width_ms")
        .agg(
            F.count(present_count).alias("bins"),
            F.count_if(present_count == len(fields)).alias("complete_bins"),
            F.avg(len(fields) - present_count).alias("avg_null_field"),
            F.coalesce(F.sum("readings") - F.sum(present_count), F.lit(0)).alias(
                "discarded"
            ),
        )
    )


def _compute_gap_percentiles(
    timestamp_counts: DataFrame, fields: Sequence[str]
) -> DataFrame:
    gap_window = Window.partitionBy(*CHANNEL_KEYS).orderBy("gap")
    frames = {
        "rank": ordered.cumulative_frame(gap_window),
        "gaps": ordered.unbounded_frame(gap_window),
    }
    ranked = _build_gap_histogram(timestamp_counts, fields).withColumns(
        {name: F.sum("times").over(f) for name, f in frames.items()}
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("rank") >= _ceil_div(F.col("gaps") * percent, 100), F.col("gap")
            )
        )

    return ranked.groupBy(*CHANNEL_KEYS).agg(
        F.max("gaps").alias("gaps"),
        F.min("gap").alias("min_gap_us"),
        percentile(50).alias("p50_gap_us"),
        percentile(90).alias("p90_gap_us"),
        F.max("gap").alias("max_gap_us"),
    )


def _build_gap_histogram(
    timestamp_counts: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Build a per-channel histogram of ``gap`` values, with their frequencies in ``times``.

    A gap's count may be split across several rows, and each channel also has one row with a null gap. Gaps are counted
    per time slice. Only the first and last timestamp of each slice stay unaggregated, to compute the gaps between
    slices. The histogram is small even for long channels: k distinct gaps span at least k(k-1)/2 microseconds, so six
    weeks of data contain fewer than three million.
    """
    window = ordered.slice_window(TRACK_KEYS)
    time_us = F.unix_micros("time")
    with_field_times = timestamp_counts.withColumns(
        {f"at_{field}": F.when(named(f"n_{field}") > 0, time_us) for field in fields}
    )
    with_adjacent = ordered.assign_time_slices(
        with_field_times, INSTANT_SLICE_WIDTH
    ).withColumns(
        {f"before_{f}": ordered.previous_non_null(f"at_{f}", window) for f in fields}
        | {f"after_{f}": ordered.next_non_null(f"at_{f}", window) for f in fields}
    )

    def build_field_columns(field: str) -> dict[str, Column]:
        previous_us = named(f"before_{field}")
        next_us = named(f"after_{field}")
        boundary_us = F.when(previous_us.isNull() | next_us.isNull(), time_us)
        return {
            "copies": named(f"n_{field}"),
            "gap": time_us - previous_us,
            "edge": boundary_us,
        }

    gap_counts = (
        with_adjacent.select(*TRACK_KEYS, unpivot_fields(fields, build_field_columns))
        .filter(F.col("copies") > 0)
        .groupBy(*CHANNEL_KEYS, "gap", "edge")
        .agg(F.count("*").alias("points"), F.sum(F.col("copies") - 1).alias("repeats"))
    )
    boundary_window = Window.partitionBy(*CHANNEL_KEYS).orderBy("edge")
    all_gaps = gap_counts.withColumn(
        "gap", F.coalesce("gap", F.col("edge") - F.lag("edge").over(boundary_window))
    )
    gap_entry = F.struct(
        "gap", F.when(F.isnotnull("gap"), F.col("points")).otherwise(0).alias("times")
    )
    zero_gap_entry = F.struct(
        F.lit(0).cast("bigint").alias("gap"), F.col("repeats").alias("times")
    )
    return all_gaps.select(
        *CHANNEL_KEYS, F.inline(F.array(gap_entry, zero_gap_entry))
    ).filter(F.isnull("gap") | (F.col("times") > 0))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)

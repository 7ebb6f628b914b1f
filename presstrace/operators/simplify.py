"""Tool path simplification using the Douglas-Peucker algorithm."""

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.instants import floor_div
from presstrace.functions.kernels import douglas_peucker
from presstrace.functions.numeric import is_finite, norm, sum_columns
from presstrace.operators.joins import LookupTable
from presstrace.operators.ordered import assign_time_slices, with_row_numbers
from presstrace.schema import POSITION_FIELDS, TRACK_KEYS
from presstrace.workspace import checkpoint

# Number of initial passes that split long segments only at the farthest point, even if the split is unbalanced.
_UNFORCED_PASSES = 4


def simplify_paths(
    bins: DataFrame, tolerance: float = 0.5, section_points: int = 20_000
) -> DataFrame:
    """Simplify each track's finite positions so that every dropped point is within ``tolerance`` of the output path.

    Douglas-Peucker splits a segment at its farthest point until all points are within tolerance. For segments longer
    than ``section_points``, an aggregation finds that point; shorter ones are simplified in a single task. A straight
    or stationary path of any length thus keeps only its endpoints. Long segments that keep splitting near an end are
    also split at the midpoint. This keeps the pass count logarithmic and adds fewer points than the regular splits.
    """
    finite_positions = bins.where(is_finite(*POSITION_FIELDS)).select(
        *TRACK_KEYS, "time", *POSITION_FIELDS
    )
    point = F.struct("place", "time", *POSITION_FIELDS).alias("point")
    points = checkpoint(
        with_row_numbers(assign_time_slices(finite_positions), TRACK_KEYS).select(
            *TRACK_KEYS, point, "place_total"
        )
    )
    is_short = F.col("place_total") <= section_points
    long_paths = points.where(~is_short).withColumn(
        "chunk", floor_div(F.col("point.place"), section_points)
    )
    sections = [
        points.where(is_short).select(
            *TRACK_KEYS, F.lit(1).cast("bigint").alias("start"), "point"
        )
    ]
    straight_segments = []

    def join_segment_points(segments: DataFrame) -> DataFrame:
        chunks = F.sequence(
            *(
                floor_div(F.col(f"{endpoint}.place"), section_points)
                for endpoint in ("first", "last")
            )
        )
        segment_lookup = LookupTable(
            segments.withColumn("chunk", F.explode(chunks)), [*TRACK_KEYS, "chunk"]
        )
        in_segment = F.col("point.place").between(
            F.col("first.place"), F.col("last.place")
        )
        return segment_lookup.attach(long_paths, spread=["chunk"]).where(in_segment)

    segments = long_paths.groupBy(*TRACK_KEYS).agg(
        F.min("point").alias("first"), F.max("point").alias("last")
    )
    is_long = F.col("last.place") - F.col("first.place") >= section_points
    short_segments = []
    for pass_index in count():
        if segments.isEmpty():
            break
        subsegments = checkpoint(
            _split_segments(
                join_segment_points(segments),
                tolerance,
                forced=pass_index >= _UNFORCED_PASSES,
            )
        )
        straight_segments.append(subsegments.where("straight"))
        short_segments.append(subsegments.where(~F.col("straight") & ~is_long))
        segments = subsegments.where(~F.col("straight") & is_long)

    start = F.col("first.place").alias("start")
    if short_segments:
        sections.append(
            join_segment_points(reduce(DataFrame.union, short_segments)).select(
                *TRACK_KEYS, start, "point"
            )
        )
    endpoints = (
        df.select(*TRACK_KEYS, start, F.explode(F.array("first", "last")))
        for df in straight_segments
    )
    simplified = reduce(
        DataFrame.union,
        endpoints,
        _simplify_sections(reduce(DataFrame.union, sections), tolerance),
    )
    # Deduplicate endpoints: each segment shares its first point with the previous segment.
    deduplicated = simplified.where(
        (F.col("point.place") > F.col("start")) | (F.col("start") == 1)
    )
    return deduplicated.select(*TRACK_KEYS, "point.*").drop("place")


def _split_segments(points: DataFrame, tolerance: float, forced: bool) -> DataFrame:
    """Run one Douglas-Peucker pass: mark segments within tolerance as ``straight`` and split the rest."""
    index, first, last = (F.col(f"{name}.place") for name in ("point", "first", "last"))
    split_candidate = F.when(
        (index > first) & (index < last),
        F.struct(_distance_to_segment().alias("distance"), -index, "point"),
    )
    midpoint = F.when(index == floor_div(first + last, 2), F.col("point"))
    segment_stats = points.groupBy(*TRACK_KEYS, "first", "last").agg(
        F.max(split_candidate).alias("farthest"), F.max(midpoint).alias("middle")
    )
    is_straight = F.coalesce(F.col("farthest.distance") <= tolerance, F.lit(True))
    needs_midpoint_split = F.lit(forced) & (
        4 * F.abs(F.col("farthest.point.place") - F.col("middle.place")) > last - first
    )
    split_points = F.when(~is_straight, F.col("farthest.point")), F.when(
        ~is_straight & needs_midpoint_split, F.col("middle")
    )
    vertices = F.sort_array(F.array_compact(F.array("first", *split_points, "last")))
    exploded = segment_stats.select(
        *TRACK_KEYS,
        is_straight.alias("straight"),
        vertices.alias("stops"),
        F.posexplode(vertices),
    )
    first_point = F.get("stops", F.col("pos") - 1).alias("first")
    return exploded.where(F.col("pos") > 0).select(
        *TRACK_KEYS, "straight", first_point, F.col("col").alias("last")
    )


def _distance_to_segment() -> Column:
    """Return the Euclidean distance from ``point`` to the segment between ``first`` and ``last``."""
    chord, offset = (
        [F.col(f"{target}.{axis}") - F.col(f"first.{axis}") for axis in POSITION_FIELDS]
        for target in ("last", "point")
    )
    projection = F.try_divide(
        sum_columns(a * b for a, b in zip(offset, chord)),
        sum_columns(a * a for a in chord),
    )
    clamped_projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return norm(*(a - clamped_projection * b for a, b in zip(offset, chord)))


def _simplify_sections(sections: DataFrame, tolerance: float) -> DataFrame:
    """Run the full Douglas-Peucker algorithm on each section's points in a pandas UDF."""

    @F.pandas_udf("array<int>")
    def find_retained_indices(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        section_offsets = np.cumsum([0, *map(len, x)])[:-1]
        positions = np.column_stack(
            [np.concatenate(axis.tolist()) for axis in (x, y, z)]
        )
        retained_indices = douglas_peucker(positions, tolerance, section_offsets)
        indices_by_section = np.split(
            retained_indices, np.searchsorted(retained_indices, section_offsets[1:])
        )
        return pd.Series(
            [
                indices - offset
                for indices, offset in zip(indices_by_section, section_offsets)
            ]
        )

    return (
        sections.groupBy(*TRACK_KEYS, "start")
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .withColumn(
            "kept",
            find_retained_indices(*(f"points.{axis}" for axis in POSITION_FIELDS)),
        )
        .select(
            *TRACK_KEYS,
            "start",
            F.explode(F.transform("kept", lambda index: F.get("points", index))).alias(
                "point"
            ),
        )
    )

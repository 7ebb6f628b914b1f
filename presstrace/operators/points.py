"""Readings at full time resolution, aggregated to one row per distinct timestamp.

A sensor reports its three axes at the same timestamp, so these aggregations shuffle about a third of the rows.
Partial aggregation collapses any number of duplicate readings before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.numeric import is_finite
from presstrace.functions.text import named
from presstrace.operators.cleaning import filter_by_fields
from presstrace.operators.ordered import (
    INSTANT_SLICE_WIDTH,
    SLICE_COL,
    repartition_by_time_slice,
)
from presstrace.schema import FIELDS, TRACK_KEYS


def pivot_values_by_timestamp(
    readings: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Pivot to one row per track and timestamp with each field's maximum value, or null if it has no reading."""
    return (
        filter_by_fields(readings, fields)
        .groupBy(*TRACK_KEYS, "time")
        .agg(*max_value_aggregates(fields))
    )


def pivot_counts_by_timestamp(
    readings: DataFrame,
    fields: Sequence[str] = FIELDS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Count each field's readings per track and timestamp as ``n_FIELD``, and compute any ``extra_aggs``."""
    count_aggs = (
        F.count_if(F.col("field") == field).alias(f"n_{field}") for field in fields
    )
    return (
        filter_by_fields(readings, fields)
        .groupBy(*TRACK_KEYS, "time")
        .agg(*count_aggs, *extra_aggs)
    )


def max_value_aggregates(fields: Sequence[str]) -> list[Column]:
    """Return one maximum-value aggregate per field, aliased to the field name."""
    return [
        F.max(F.when(F.col("field") == field, F.col("value"))).alias(field)
        for field in fields
    ]


def get_channel_points(
    readings: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the maximum finite ``value`` per channel and timestamp, partitioned by track and time slice."""
    wide_df = repartition_by_time_slice(
        pivot_values_by_timestamp(readings.filter(is_finite("value")), fields),
        TRACK_KEYS,
        INSTANT_SLICE_WIDTH,
    )
    points = wide_df.select(
        *TRACK_KEYS,
        SLICE_COL,
        "time",
        unpivot_fields(fields, lambda field: {"value": named(field)}),
    )
    return points.filter(F.isnotnull("value"))


def unpivot_fields(
    fields: Sequence[str], build_columns: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Unpivot a wide row into one row per ``field``, with the columns returned by ``build_columns``.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning.
    """
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(field).alias("field"),
                    *(
                        value.alias(name)
                        for name, value in build_columns(field).items()
                    ),
                )
                for field in fields
            )
        )
    )

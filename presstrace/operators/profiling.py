"""Data profiling for incoming datasets: distributions, missing values and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from presstrace.functions.instants import floor_div, to_micros
from presstrace.functions.numeric import sum_columns
from presstrace.functions.text import named
from presstrace.operators import ordered
from presstrace.operators.ordered import INSTANT_SLICE_WIDTH, SLICE_COL
from presstrace.schema import CHANNEL_KEYS, FIELDS, TRACK_KEYS

_READING_ORDER = ("time", *CHANNEL_KEYS, "value")


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of null, NaN and present values, in a single pass."""
    column_stats = (
        F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(named(column.name).isNull()).alias("null_count"),
            (F.count(named(column.name)) - _count_present(column)).alias("nan_count"),
            _count_present(column).alias("present_count"),
        )
        for column in df.schema
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def count_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct value in ``columns``, including null, in a single pass. Values are cast to strings."""
    string_df = df.select(*(named(name).cast("string").alias(name) for name in columns))
    unpivoted = string_df.unpivot([], None, "column_name", "value_text")
    return unpivoted.groupBy("column_name", "value_text").agg(
        F.count("*").alias("row_count")
    )


def count_by_group(df: DataFrame, keys: Sequence[str] = CHANNEL_KEYS) -> DataFrame:
    """Count rows and each non-key column's present values (``NAME_count``) per group, including null keys."""
    count_aggs = (
        _count_present(column).alias(f"{column.name}_count")
        for column in df.schema
        if column.name not in keys
    )
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"), *count_aggs)


def compute_time_profile(
    readings: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute the exact count, range, quartiles and mean of each channel's timestamps, floored to the microsecond.

    Per-slice counts identify which time slices contain a quartile, so only those slices are sorted.
    """

    def quartile_index(quartile: int, offset: int) -> Column:
        return floor_div((F.col("readings") - 1) * quartile, 4) + offset

    def contains_index(index: Column) -> Column:
        return (F.col("earlier") <= index) & (
            index < F.col("earlier") + F.col("copies")
        )

    def interpolate_quartile(quartile: int) -> Column:
        low, high = (
            F.max(
                F.when(
                    contains_index(quartile_index(quartile, offset)),
                    F.unix_micros("time"),
                )
            )
            for offset in (0, 1)
        )
        remainder = (F.col("readings") - 1) * quartile % 4
        return F.timestamp_micros(
            low + floor_div((F.coalesce(high, low) - low) * remainder, 4)
        )

    has_quartile = F.greatest(
        *(
            contains_index(quartile_index(quartile, offset))
            for quartile in (1, 2, 3)
            for offset in (0, 1)
        )
    )
    timestamp_counts = readings.groupBy(*keys, "time").agg(F.count("*").alias("copies"))
    points = ordered.repartition_by_time_slice(
        timestamp_counts, keys, INSTANT_SLICE_WIDTH
    )
    quartile_slices = (
        _summarise_slice_times(points, keys).filter(has_quartile).drop("copies")
    )
    preceding_in_slice = F.sum("copies").over(
        ordered.cumulative_frame(ordered.slice_window(keys))
    ) - F.col("copies")
    return (
        points.join(quartile_slices.hint("shuffle_hash"), [*keys, SLICE_COL])
        .withColumn("earlier", F.col("earlier") + preceding_in_slice)
        .filter(has_quartile)
        .groupBy(*keys, "readings")
        .agg(
            F.min("first_time").alias("first_time"),
            interpolate_quartile(1).alias("q1_time"),
            interpolate_quartile(2).alias("median_time"),
            interpolate_quartile(3).alias("q3_time"),
            F.max("last_time").alias("last_time"),
            F.max("mean_time").alias("mean_time"),
        )
    )


def get_head_or_tail(
    readings: DataFrame, num_rows: int = 100, from_end: bool = False
) -> DataFrame:
    """Return the first or last ``num_rows`` readings by time, channel and value, numbered from 1 in ``place``."""
    order = [F.desc(name) if from_end else F.asc(name) for name in _READING_ORDER]
    limited = readings.select(*_READING_ORDER).orderBy(*order).limit(num_rows)
    return limited.select(
        F.row_number().over(Window.orderBy(*_READING_ORDER)).alias("place"),
        *_READING_ORDER,
    )


def compute_field_coverage(
    readings: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each track's reading count per field and its number of fields with no readings."""
    counts = readings.groupBy(*TRACK_KEYS).agg(
        *(F.count_if(F.col("field") == field).alias(field) for field in fields)
    )
    return with_missing_field_count(counts, fields)


def with_missing_field_count(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``missing_fields``, the number of fields whose count is zero."""
    return counts.withColumn(
        "missing_fields",
        sum_columns((named(field) == 0).cast("int") for field in fields),
    )


def compute_bin_completeness(
    bins: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each track's bin count, mean number of null fields per bin and number of complete bins."""
    null_count = sum_columns(named(field).isNull().cast("int") for field in fields)
    return bins.groupBy(*TRACK_KEYS).agg(
        F.count("*").alias("bins"),
        F.avg(null_count).alias("avg_null_field"),
        F.count_if(null_count == 0).alias("complete_bins"),
    )


def find_duplicates(readings: DataFrame) -> DataFrame:
    """Find duplicate readings by channel and timestamp. More than one distinct value indicates a conflict."""
    group_stats = readings.groupBy(*CHANNEL_KEYS, "time").agg(
        F.count("*").alias("copies"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return group_stats.filter(F.col("copies") > 1)


def _summarise_slice_times(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count readings in (``copies``) and before (``earlier``) each slice; add the channel's count, time range and mean."""
    width_us = to_micros(INSTANT_SLICE_WIDTH)
    reading_count = F.col("copies")
    # Summing a few thousand epoch-microsecond values overflows 64 bits, and decimals are slow. Instead, sum offsets
    # within each slice, split into milliseconds and microseconds, and use decimals only for the slice totals.
    offset_us = F.unix_micros("time") - F.col(SLICE_COL) * width_us
    offset_sum_ms = F.sum(floor_div(offset_us, 1000) * reading_count).cast(
        "decimal(19)"
    )
    start_sum_us = F.sum(reading_count).cast("decimal(18)") * (
        F.col(SLICE_COL) * width_us
    ).cast("decimal(18)")
    slice_stats = points.groupBy(*keys, SLICE_COL).agg(
        F.sum(reading_count).alias("copies"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        (
            start_sum_us
            + offset_sum_ms * 1000
            + F.sum(offset_us % 1000 * reading_count)
        ).alias("summed"),
    )
    summary_window = ordered.slice_summary_window(keys)
    channel_window = ordered.unbounded_frame(summary_window)
    return slice_stats.select(
        *keys,
        SLICE_COL,
        reading_count,
        (
            F.sum(reading_count).over(ordered.cumulative_frame(summary_window))
            - reading_count
        ).alias("earlier"),
        F.sum(reading_count).over(channel_window).alias("readings"),
        F.min("first_time").over(channel_window).alias("first_time"),
        F.max("last_time").over(channel_window).alias("last_time"),
        F.timestamp_micros(
            floor_div(
                F.sum("summed").over(channel_window),
                F.sum(reading_count).over(channel_window),
            )
        ).alias("mean_time"),
    )


def _count_present(column: StructField) -> Column:
    value = named(column.name)
    if isinstance(column.dataType, DoubleType | FloatType):
        return F.count_if(value.isNotNull() & ~F.isnan(value))
    return F.count(value)

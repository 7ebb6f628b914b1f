"""Downsampling of readings with different sampling rates to common time bins, with one column per field."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG, READINGS_LAYOUT, Layout
from presstrace.functions.instants import bin_number, to_micros
from presstrace.functions.numeric import is_finite
from presstrace.functions.text import named
from presstrace.schema import CHANNEL_KEYS


def latest_sample(field: str, layout: Layout = READINGS_LAYOUT) -> Column:
    """Aggregate to the ``(time, value)`` of a field's latest non-null reading, breaking ties by highest value.

    Using ``max`` makes the result independent of row order and duplicates, and allows partial aggregation before a
    shuffle or across streaming micro-batches.
    """
    value = F.col(layout.value)
    sample = F.struct(F.col(layout.time).alias("time"), value.alias("value"))
    return F.max(F.when((F.col(layout.metric) == field) & value.isNotNull(), sample))


def latest_values(
    fields: Sequence[str], layout: Layout = READINGS_LAYOUT, prefix: str = ""
) -> list[Column]:
    """Return one aggregate per field for the value of its :func:`latest_sample`, aliased as ``prefix + field``."""
    return [
        latest_sample(field, layout)["value"].alias(prefix + field) for field in fields
    ]


def downsample(
    readings: DataFrame,
    width: timedelta = DEFAULT_CONFIG.bin_width,
    fields: Sequence[str] = DEFAULT_CONFIG.fields,
    layout: Layout = READINGS_LAYOUT,
    prefix: str = "",
) -> DataFrame:
    """Return one row per series and non-empty bin with its keys, the bin start as ``time`` and each field's latest value.

    Bins are epoch-aligned and start-inclusive. A field with no reading in the bin is null. The time column may be a
    timestamp with or without time zone. All fields are pivoted in one aggregation, so there is a single shuffle,
    of partially aggregated bins rather than raw readings.
    """
    start_time = F.window(layout.time, f"{to_micros(width)} microseconds")["start"]
    binned = readings.filter(F.col(layout.metric).isin(*fields)).withColumn(
        "_bin", start_time
    )
    # The sort-based aggregation is fastest when the highest-cardinality key comes first.
    bins = binned.groupBy("_bin", *layout.keys).agg(
        *latest_values(fields, layout, prefix)
    )
    return bins.select(
        *layout.keys,
        F.col("_bin").alias("time"),
        *(named(prefix + field) for field in fields),
    )


def with_bin_end(
    bins: DataFrame, width: timedelta = DEFAULT_CONFIG.bin_width
) -> DataFrame:
    """Insert ``bin_end``, the exclusive end of each bin, directly after the ``time`` column."""
    columns = [named(name) for name in bins.columns]
    end_time = F.window("time", f"{to_micros(width)} microseconds")["end"]
    columns.insert(bins.columns.index("time") + 1, end_time.alias("bin_end"))
    return bins.select(*columns)


def compute_downsampling_loss(
    readings: DataFrame,
    width: timedelta = DEFAULT_CONFIG.bin_width,
    fields: Sequence[str] = DEFAULT_CONFIG.fields,
) -> DataFrame:
    """Compute the per-channel error between finite readings and the downsampled value of their bin.

    ``discarded`` counts all but one reading per bin. ``hidden_peak`` is the maximum absolute reading minus the
    maximum absolute bin value, which reveals short overloads that downsampling would hide.
    """
    bin_value = F.col("kept")
    reading_count = F.col("readings")
    bin_stats = (
        readings.filter(F.col("field").isin(*fields) & is_finite("value"))
        .groupBy(bin_number("time", width), *CHANNEL_KEYS)
        .agg(
            F.max(F.struct("time", "value"))["value"].alias("kept"),
            F.count("*").alias("readings"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
    )
    squared_error = reading_count * (
        F.col("variance") + F.pow(F.col("mean") - bin_value, 2)
    )
    return bin_stats.groupBy(*CHANNEL_KEYS).agg(
        F.sum(reading_count).alias("readings"),
        F.sum(reading_count - 1).alias("discarded"),
        F.sqrt(F.sum(squared_error) / F.sum(reading_count)).alias("rms_error"),
        F.max(F.greatest(F.col("high") - bin_value, bin_value - F.col("low"))).alias(
            "max_error"
        ),
        (
            F.max(F.greatest(F.abs("low"), F.abs("high"))) - F.max(F.abs(bin_value))
        ).alias("hidden_peak"),
    )

"""Per-channel baseline mean and standard deviation after outlier removal."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstrace.functions.instants import floor_div
from presstrace.functions.numeric import is_finite
from presstrace.operators.cleaning import filter_by_fields
from presstrace.operators.joins import LookupTable
from presstrace.schema import CHANNEL_KEYS, FORCE_FIELDS
from presstrace.workspace import checkpoint


def compute_sigma_clipped_baselines(
    readings: DataFrame,
    sigma: float = 3.0,
    most_passes: int = 10,
    fields: Sequence[str] = FORCE_FIELDS,
    pack_size: int = 10_000,
) -> DataFrame:
    """Compute the mean and standard deviation of each channel's finite values with iterative sigma clipping.

    Each pass removes values more than ``sigma`` population standard deviations from the mean; ``rounds`` counts the
    passes that removed any. No channel is ever collected in full. The retained values always form a range, so each
    pass is one aggregation over the channels that still have outliers. ``pack_size`` does not affect the result.
    """
    if sigma < 1:
        raise ValueError("fewer than one deviation could remove every value")

    def is_outlier(value: Column) -> Column:
        # Subtract the minimum so that floating-point error scales with the spread rather than the magnitude. The
        # tolerance keeps values exactly on the threshold, regardless of rounding direction.
        threshold = sigma * (1 + 1e-9) * F.col("clipped_stddev")
        return is_finite("excess") & (
            F.abs(value - F.col("low") - F.col("excess")) > threshold
        )

    def is_inlier(value: Column) -> Column:
        return value.between(F.col("low"), F.col("high")) & ~is_outlier(value)

    packs = checkpoint(
        _pack_channel_values(
            filter_by_fields(readings, fields).filter(is_finite("value")), pack_size
        )
    )
    state = checkpoint(
        _compute_moments(packs, CHANNEL_KEYS).withColumns(
            {"readings": F.col("kept"), "rounds": F.lit(0)}
        )
    )
    has_outliers = is_outlier(F.col("low")) | is_outlier(F.col("high"))
    converged = []
    for iteration in range(1, most_passes + 1):
        unconverged = LookupTable(state.filter(has_outliers), CHANNEL_KEYS)
        if unconverged.is_empty:
            break
        converged.append(state.filter(~has_outliers))
        clipped = unconverged.attach(packs, spread=["pack"]).withColumn(
            "values", F.filter("values", is_inlier)
        )
        state = checkpoint(
            _compute_moments(clipped, [*CHANNEL_KEYS, "readings"]).withColumn(
                "rounds", F.lit(iteration)
            )
        )
    mean = (F.col("low") + F.col("excess")).alias("clipped_mean")
    channels = reduce(DataFrame.unionByName, converged, state)
    return channels.select(
        *CHANNEL_KEYS, "readings", "kept", "rounds", mean, "clipped_stddev"
    )


def _pack_channel_values(readings: DataFrame, pack_size: int) -> DataFrame:
    """Pack each channel's ``values`` into arrays of up to ``pack_size``, far cheaper to store and join than rows."""
    numbered = readings.withColumn("row", F.monotonically_increasing_id())
    packs = numbered.groupBy(
        *CHANNEL_KEYS, floor_div(F.col("row"), pack_size).alias("pack")
    )
    return packs.agg(F.collect_list("value").alias("values"))


def _compute_moments(packs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each channel's count (``kept``), range, standard deviation and mean minus ``low`` (``excess``)."""
    offset_from_min = F.col("value") - F.col("least")
    pack_stats = (
        packs.withColumn("least", F.array_min("values"))
        .select(*keys, "pack", "least", F.explode("values").alias("value"))
        .groupBy(*keys, "pack", "least")
        .agg(
            F.count("*").alias("count"),
            F.avg(offset_from_min).alias("mean"),
            F.var_pop(offset_from_min).alias("variance"),
            F.max("value").alias("high"),
        )
    )
    channel_window = Window.partitionBy(*keys)
    count = F.col("count")
    rebased = pack_stats.withColumn("low", F.min("least").over(channel_window))
    rebased = rebased.withColumn("mean", F.col("least") - F.col("low") + F.col("mean"))
    centred = rebased.withColumn(
        "excess",
        F.sum(count * F.col("mean")).over(channel_window)
        / F.sum(count).over(channel_window),
    )
    sum_of_squares = F.sum(
        count * (F.col("variance") + F.pow(F.col("mean") - F.col("excess"), 2))
    )
    return centred.groupBy(*keys).agg(
        F.sum(count).alias("kept"),
        *(F.max(name).alias(name) for name in ("low", "high", "excess")),
        F.sqrt(sum_of_squares / F.sum(count)).alias("clipped_stddev"),
    )

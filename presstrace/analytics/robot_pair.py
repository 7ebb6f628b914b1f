"""Coordination metrics for two robots pressing from opposite sides."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.instants import to_micros
from presstrace.functions.numeric import any_not_null, is_finite, norm
from presstrace.operators import ordered
from presstrace.operators.reshape import pivot_robots
from presstrace.schema import FIELDS, FORCE_FIELDS, POSITION_FIELDS, RUN_KEYS


def compute_tool_separation(
    bins: DataFrame, robots: tuple[int, int] = (1, 2)
) -> DataFrame:
    """Summarise tool separation and net force per run, over the bins where both robots have data."""
    left, right = (
        {field: F.col(f"{field}_{robot}") for field in FIELDS} for robot in robots
    )

    def when_finite(fields: Sequence[str], value: Column) -> Column:
        return F.when(
            is_finite(*(side[field] for side in (left, right) for field in fields)),
            value,
        )

    separation = when_finite(
        POSITION_FIELDS, norm(*(left[axis] - right[axis] for axis in POSITION_FIELDS))
    )
    net_force = when_finite(
        FORCE_FIELDS, norm(*(left[axis] + right[axis] for axis in FORCE_FIELDS))
    )
    return (
        pivot_robots(bins, FIELDS, robots)
        .filter(any_not_null(left.values()) & any_not_null(right.values()))
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("paired_bins"),
            F.min(separation).alias("min_separation"),
            F.avg(separation).alias("mean_separation"),
            F.max(separation).alias("max_separation"),
            F.avg(net_force).alias("mean_net_force"),
            F.max(net_force).alias("max_net_force"),
        )
    )


def estimate_force_lag(
    forces: DataFrame,
    leader: int = 1,
    follower: int = 2,
    max_lag: timedelta = timedelta(milliseconds=50),
    min_pairs: int = 10,
) -> DataFrame:
    """Find the lag within +/- ``max_lag`` that maximises the leader-follower force cross-correlation for each run.

    A lag requires ``min_pairs`` bin pairs and non-constant force on both sides. Correlations are compared to nine
    decimal places, with ties broken by the lowest lag. Pairs come from a short range window, so each bin is shuffled
    once rather than once per lag.
    """
    lag_window = ordered.slice_window(RUN_KEYS, ["instant"]).rangeBetween(
        -to_micros(max_lag), to_micros(max_lag)
    )
    follower_samples = F.collect_list(
        F.when(F.col("robot_id") == follower, F.struct("instant", "f"))
    ).over(lag_window)
    pairs = (
        ordered.assign_overlapping_slices(forces, max_lag, max_lag)
        .withColumn("instant", F.unix_micros("time"))
        .withColumn("partners", follower_samples)
        .filter(F.col(ordered.HOME_SLICE_COL) & (F.col("robot_id") == leader))
        .withColumn("partner", F.explode("partners"))
    )
    lag_ms = ((F.col("partner.instant") - F.col("instant")) / 1000).cast("int")
    has_variance = (F.min("f") < F.max("f")) & (F.min("partner.f") < F.max("partner.f"))
    correlation = F.try_divide(
        F.covar_pop("f", "partner.f"), F.stddev_pop("f") * F.stddev_pop("partner.f")
    )
    lag_correlations = (
        pairs.groupBy(*RUN_KEYS, lag_ms.alias("lag_ms"))
        .agg(
            F.count("*").alias("pairs"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .filter((F.col("pairs") >= min_pairs) & F.isnotnull("correlation"))
    )
    best_lag = F.max_by(
        F.struct("lag_ms", "pairs", "correlation"),
        F.struct(F.round("correlation", 9), -F.col("lag_ms")),
    )
    return (
        lag_correlations.groupBy(*RUN_KEYS)
        .agg(best_lag.alias("best"))
        .select(*RUN_KEYS, "best.*")
    )

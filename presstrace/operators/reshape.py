"""Pivot and unpivot between long format (rows per robot) and wide format (columns per robot)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.numeric import any_not_null
from presstrace.functions.text import named


def pivot_robots(
    df: DataFrame,
    columns: Sequence[str],
    robots: Sequence[int],
    keys: Sequence[str] = ("run_uuid", "time"),
) -> DataFrame:
    """Pivot to one row per key, with ``COLUMN_ROBOT`` columns that are null for an absent robot.

    The input must have at most one row per robot and key.
    """
    pivot_aggs = [
        F.max(F.when(F.col("robot_id") == robot, named(name))).alias(f"{name}_{robot}")
        for robot in robots
        for name in columns
    ]
    return df.groupBy(*keys).agg(*pivot_aggs)


def unpivot_robots(
    wide_df: DataFrame,
    columns: Sequence[str],
    robots: Sequence[int],
    keys: Sequence[str] = ("run_uuid", "time"),
) -> DataFrame:
    """Reverse :func:`pivot_robots`, returning one row per key and robot with at least one non-null value."""

    def build_robot_struct(robot: int) -> Column:
        values = (named(f"{name}_{robot}").alias(name) for name in columns)
        return F.struct(F.lit(robot).cast("bigint").alias("robot_id"), *values)

    return wide_df.select(
        *keys, F.inline(F.array(*map(build_robot_struct, robots)))
    ).filter(any_not_null(map(named, columns)))

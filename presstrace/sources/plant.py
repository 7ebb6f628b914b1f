"""Derive the current state of each run from plant records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.functions.text import clean_label
from presstrace.schema import RUN_KEYS, TRACK_KEYS


def get_current_assignments(assignments: DataFrame) -> DataFrame:
    """Return the latest ``tool_code`` and ``force_limit`` per run and robot, breaking ties by highest ID."""
    latest = F.max_by(
        F.struct("tool_code", "force_limit"), F.struct("updated_at", "assignment_id")
    )
    return (
        assignments.groupBy(*TRACK_KEYS)
        .agg(latest.alias("latest"))
        .select(*TRACK_KEYS, "latest.*")
    )


def get_force_limits(assignments: DataFrame) -> DataFrame:
    """Return the current ``force_limit`` for each run and robot that has one."""
    return (
        get_current_assignments(assignments).select(*TRACK_KEYS, "force_limit").dropna()
    )


def get_run_designs(production_runs: DataFrame) -> DataFrame:
    """Return the normalised ``design_code`` for each run that has one."""
    return production_runs.select(
        *RUN_KEYS, clean_label("design_code").alias("design_code")
    ).dropna()


def get_run_sheets(production_runs: DataFrame) -> DataFrame:
    """Return the normalised ``material`` and the ``thickness_mm`` for each run that has both."""
    return production_runs.select(
        *RUN_KEYS, clean_label("material").alias("material"), "thickness_mm"
    ).dropna()


def get_latest_inspection_results(inspections: DataFrame) -> DataFrame:
    """Return whether each run's latest inspection with a non-null result ``failed``, breaking ties by highest ID."""
    passed = F.max_by("passed", F.struct("inspected_at", "inspection_id"))
    return (
        inspections.filter(F.isnotnull("passed"))
        .groupBy(*RUN_KEYS)
        .agg((~passed).alias("failed"))
    )

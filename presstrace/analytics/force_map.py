"""Force distribution and hotspots on each robot's working plane."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.analytics.force import compute_force_norms
from presstrace.operators.joins import attach
from presstrace.operators.regions import label_regions

# Positions at or above this magnitude (mm) are sensor faults and are excluded from the grid.
_MAX_PLAUSIBLE_VALUE = 1e9


def build_force_map(bins: DataFrame, cell_mm: float = 10.0) -> DataFrame:
    """Compute bin and run counts and mean and maximum force per robot and square x-y grid cell, across all runs."""
    return (
        compute_force_norms(bins, "x", "y")
        .filter(
            (F.abs("x") < _MAX_PLAUSIBLE_VALUE) & (F.abs("y") < _MAX_PLAUSIBLE_VALUE)
        )
        .groupBy(
            "robot_id",
            *(F.floor(F.col(axis) / cell_mm).alias(f"cell_{axis}") for axis in "xy"),
        )
        .agg(
            F.count("*").alias("bins"),
            F.count_distinct("run_uuid").alias("runs"),
            F.avg("f").alias("mean_f"),
            F.max("f").alias("max_f"),
        )
    )


def find_hotspots(cells: DataFrame, min_force: float = 500.0) -> DataFrame:
    """Return the :func:`build_force_map` cells with a mean of at least ``min_force``, labelled by connected region.

    Cells are connected if they share an edge or a corner. Each region is identified by its minimum cell.
    """
    hot_cells = cells.filter(F.col("mean_f") >= min_force).select(
        "robot_id", "cell_x", "cell_y", "max_f"
    )
    labelled = label_regions(hot_cells, ["robot_id"])
    region_keys = ["robot_id", "region_x", "region_y"]
    region_stats = labelled.groupBy(*region_keys).agg(
        F.count("*").alias("region_cells"), F.max("max_f").alias("region_max_f")
    )
    enriched = attach(labelled, region_stats, region_keys, spread=["cell_x", "cell_y"])
    return enriched.select(
        "robot_id",
        "cell_x",
        "cell_y",
        "region_x",
        "region_y",
        "region_cells",
        "region_max_f",
    )

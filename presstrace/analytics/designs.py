"""Force comparisons across runs of the same workpiece design."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.functions.instants import floor_div
from presstrace.functions.kernels import compute_dtw_distances
from presstrace.operators.joins import attach
from presstrace.operators.ordered import assign_time_slices, with_row_numbers
from presstrace.operators.summaries import exact_quantiles
from presstrace.schema import RUN_KEYS, TRACK_KEYS
from presstrace.workspace import checkpoint


def compute_stage_mean_forces(forces: DataFrame, num_stages: int) -> DataFrame:
    """Split each track into ``num_stages`` stages of equal bin count and return their mean force and start time."""
    stage = floor_div(num_stages * (F.col("place") - 1), F.col("place_total")).cast(
        "int"
    )
    return (
        with_row_numbers(assign_time_slices(forces), TRACK_KEYS)
        .groupBy(*TRACK_KEYS, stage.alias("stage"))
        .agg(F.avg("f").alias("level"), F.min("time").alias("start_time"))
    )


def compute_force_envelope(
    forces: DataFrame, designs: DataFrame, num_stages: int = 10
) -> DataFrame:
    """Compute the p10, median and p90 of the runs' mean force per design, robot and stage, weighting runs equally."""
    stage_means = compute_stage_mean_forces(forces, num_stages).join(
        designs, list(RUN_KEYS)
    )
    quantiles = {"p10_f": 0.1, "median_f": 0.5, "p90_f": 0.9}
    envelope = exact_quantiles(
        stage_means, ["design_code", "robot_id", "stage"], "level", quantiles
    )
    return envelope.withColumnRenamed("count", "runs")


def compute_dtw_to_first_run(
    forces: DataFrame, designs: DataFrame, robot: int = 1, num_stages: int = 50
) -> DataFrame:
    """Compute the DTW distance between each run's force curve and that of its design's earliest run.

    Dynamic time warping (DTW) tolerates runs that do the same work at different speeds. Each curve has one point per
    stage, so every bin contributes while the cost of a comparison is independent of run length.
    """

    @F.pandas_udf("double")
    def dtw_distance_udf(curves: pd.Series, reference_curves: pd.Series) -> pd.Series:
        return pd.Series(
            compute_dtw_distances(curves.tolist(), reference_curves.tolist())
        )

    curve = F.sort_array(F.collect_list(F.struct("stage", "level")))["level"]
    runs = checkpoint(
        compute_stage_mean_forces(forces.where(F.col("robot_id") == robot), num_stages)
        .groupBy(*RUN_KEYS)
        .agg(F.min("start_time").alias("start_time"), curve.alias("curve"))
        .join(designs, list(RUN_KEYS))
    )
    first_runs = runs.groupBy("design_code").agg(
        F.min(F.struct("start_time", *RUN_KEYS, "curve")).alias("first")
    )
    return attach(runs, first_runs, ["design_code"], spread=RUN_KEYS).select(
        *RUN_KEYS,
        "design_code",
        F.col("first.run_uuid").alias("reference_run_uuid"),
        dtw_distance_udf("curve", "first.curve").alias("distance"),
    )

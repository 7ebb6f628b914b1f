"""Queries that fit models of the pressing process to binned readings."""

from pyspark.sql import DataFrame, SparkSession

from presstrace.learning import imputation, inspection
from presstrace.learning.anomalies import score_anomalies
from presstrace.learning.phases import detect_run_phases
from presstrace.learning.regimes import cluster_motion_regimes
from presstrace.learning.stiffness import fit_force_depth_lines
from presstrace.operators.kinematics import motion_features
from presstrace.plans import statements as sql
from presstrace.plans.tables import load_bins, table
from presstrace.sources.plant import (
    get_run_designs,
    get_run_sheets,
    get_latest_inspection_results,
)
from presstrace.workspace import new_scratch_path


def force_depth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of robot 1's force on depth, per material and sheet thickness."""
    return fit_force_depth_lines(
        load_bins(spark, data_dir, ["z", "fz"]),
        get_run_sheets(table(spark, data_dir, "production_runs")),
    )


FORCE_DEPTH_REGRESSION_SQL = f"""
SELECT lower(trim(material, ' ')) AS material, thickness_mm, count(*) AS bins, regr_slope(fz, -z) AS slope,
    regr_intercept(fz, -z) AS intercept, if(min(fz) < max(fz), regr_r2(fz, -z), NULL) AS r2
FROM {sql.BINS} JOIN production_runs USING (run_uuid)
WHERE robot_id = 1 AND isfinite(fz) AND isfinite(z) AND z < 0
    AND trim(material, ' ') <> '' AND {sql.is_number("thickness_mm")}
GROUP BY 1, 2 HAVING count(DISTINCT z) > 1
"""


def motion_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bins into four operating regimes by speed and force."""
    return cluster_motion_regimes(motion_features(load_bins(spark, data_dir)))


def bin_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bin's anomaly score from force and speed, relative to its design and robot."""
    designs = get_run_designs(table(spark, data_dir, "production_runs"))
    return score_anomalies(motion_features(load_bins(spark, data_dir)), designs)


def inspection_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's probability of failing inspection, and save the model with its test-set metrics."""
    inspection_results = get_latest_inspection_results(
        table(spark, data_dir, "run_inspections")
    )
    return inspection.train_and_save_model(
        load_bins(spark, data_dir),
        inspection_results,
        new_scratch_path(spark, "failure-model"),
    )


def missing_force_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute robot 2's pressing force from robot 1's, and save the test-set error."""
    return imputation.impute_and_report(
        load_bins(spark, data_dir, ["fz"]), new_scratch_path(spark, "force-model")
    )


def run_phase_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each run into approach, pressing, dwell and retract phases per robot."""
    return detect_run_phases(load_bins(spark, data_dir))

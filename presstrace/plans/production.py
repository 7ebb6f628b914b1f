"""Queries for robot and tool utilisation, and for reconciling runs with plant records."""

from pyspark.sql import DataFrame, SparkSession

from presstrace.analytics import usage
from presstrace.operators.travel import run_statistics
from presstrace.plans import statements as sql
from presstrace.plans.tables import load_bins, readings, table
from presstrace.sources.plant import get_current_assignments


def statistics_join_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join run statistics to plant assignments and designs, keeping unmatched statistics and assignments."""
    assignments = get_current_assignments(table(spark, data_dir, "run_assignments"))
    statistics = run_statistics(load_bins(spark, data_dir))
    return usage.reconcile_plant_records(
        statistics, assignments, table(spark, data_dir, "production_runs")
    )


STATISTICS_JOIN_ASSIGNMENTS_SQL = f"""
SELECT pairs.*, design_code
FROM (
    SELECT run_uuid, robot_id,
        CASE WHEN s.run_uuid IS NULL THEN 'no_readings' WHEN a.run_uuid IS NULL THEN 'unassigned' ELSE 'matched' END
            AS status,
        total_runtime_us, total_distance, tool_code, force_limit
    FROM {sql.STATISTICS} s FULL JOIN {sql.CURRENT_ASSIGNMENTS} a USING (run_uuid, robot_id)
) pairs LEFT JOIN production_runs USING (run_uuid)
WHERE robot_id IN (1, 2)
"""


def tool_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's cumulative distance travelled after each use."""
    assignments = get_current_assignments(table(spark, data_dir, "run_assignments"))
    return usage.compute_cumulative_tool_distance(
        run_statistics(load_bins(spark, data_dir)), assignments
    )


TOOL_ODOMETER_SQL = f"""
SELECT tool_code, row_number() OVER uses AS use_no, run_uuid, robot_id, start_time, total_distance,
    sum(coalesce(total_distance, 0)) OVER uses AS odometer
FROM {sql.STATISTICS} JOIN {sql.CURRENT_ASSIGNMENTS} USING (run_uuid, robot_id) WHERE tool_code IS NOT NULL
WINDOW uses AS (PARTITION BY tool_code ORDER BY start_time, run_uuid, robot_id)
"""


def robot_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run count, active time and distance travelled per robot and day."""
    return usage.compute_daily_utilisation(load_bins(spark, data_dir))


ROBOT_DAILY_UTILISATION_SQL = f"""
SELECT robot_id, time::DATE AS work_date, count(DISTINCT run_uuid) AS runs, 10 * count(DISTINCT time) AS active_ms,
    sum(step_l1) AS distance
FROM {sql.steps_from(sql.BINS)} GROUP BY ALL
"""


def robot_run_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each robot's readings into contiguous intervals, starting a new one whenever the run changes."""
    return usage.detect_run_switches(readings(spark, data_dir))


ROBOT_RUN_SWITCHES_SQL = f"""
WITH instants AS (
    SELECT robot_id, time, run_uuid, count(*) AS copies,
        lag(run_uuid) OVER (PARTITION BY robot_id ORDER BY time, run_uuid) AS run_before
    FROM {sql.VALID} GROUP BY robot_id, time, run_uuid
)
SELECT robot_id, stint_no, run_uuid, min(time) AS start_time, max(time) AS stop_time, sum(copies)::BIGINT AS readings,
    first(run_before ORDER BY time) AS previous_run_uuid
FROM (
    SELECT *, count(*) FILTER (run_before IS DISTINCT FROM run_uuid)
        OVER (PARTITION BY robot_id ORDER BY time, run_uuid) AS stint_no
    FROM instants
)
GROUP BY ALL
"""


def run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise readings per run and robot, starting a new session after a gap of more than one second."""
    return usage.join_sessions(usage.build_activity_spans(readings(spark, data_dir)))


RUN_SESSIONS_SQL = f"""
WITH gaps AS (SELECT *, epoch_us(time) - epoch_us(lag(time) OVER w) AS gap FROM {sql.VALID} {sql.TRACK_WINDOW})
SELECT run_uuid, robot_id, min(time) AS start_time, max(time) AS stop_time,
    epoch_us(max(time)) - epoch_us(min(time)) AS duration_us, count(*) AS readings
FROM (SELECT *, count(*) FILTER (gap > 1000000) OVER w AS pauses FROM gaps {sql.TRACK_WINDOW})
GROUP BY run_uuid, robot_id, pauses
"""

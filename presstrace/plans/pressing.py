"""Queries that analyse pressing force over time, between the two robots, across the working plane and by design."""

from pyspark.sql import DataFrame, SparkSession

from presstrace.analytics import designs, force, force_map, robot_pair
from presstrace.plans import statements as sql
from presstrace.plans.tables import load_bins, load_force_bins, table
from presstrace.schema import FORCE_FIELDS
from presstrace.sources.plant import get_force_limits, get_run_designs


def run_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and RMS force, peak speed and mechanical work per run and robot."""
    return force.summarise_mechanical_load(load_bins(spark, data_dir))


RUN_LOAD_SUMMARY_SQL = f"""
SELECT run_uuid, robot_id, max(f) FILTER (isfinite(f)) AS peak_f,
    first(time ORDER BY f DESC, time) FILTER (isfinite(f)) AS peak_f_time,
    sqrt(avg(f * f) FILTER (isfinite(f))) AS rms_f, max(v) FILTER (isfinite(v)) AS peak_v,
    sum(term) FILTER (isfinite(term)) AS work
FROM (SELECT *, fx * dx + fy * dy + fz * dz AS term FROM {sql.steps_from(sql.features_from(sql.BINS))}) GROUP BY ALL
"""


def rolling_force_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, maximum and standard deviation of force over a trailing 200 ms window."""
    return force.add_rolling_statistics(load_force_bins(spark, data_dir))


ROLLING_FORCE_STATS_SQL = f"""
SELECT run_uuid, robot_id, time, f, count(*) OVER w AS window_bins, avg(f) OVER w AS mean_f, max(f) OVER w AS max_f,
    stddev_samp(f) OVER w AS stddev_f
FROM {sql.FORCES} WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY epoch_ms(time) RANGE 199 PRECEDING)
"""


def force_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to force with a 50 ms time constant, accounting for non-uniform time steps."""
    return force.add_smoothed_force(load_force_bins(spark, data_dir))


FORCE_EXPONENTIAL_SMOOTHING_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT run_uuid, robot_id, time, f, row_number() OVER w AS place,
        exp((epoch_us(lag(time) OVER w) - epoch_us(time)) / 50000) AS weight
    FROM {sql.FORCES} {sql.TRACK_WINDOW}
), filtered AS (
    SELECT *, f AS smoothed_f FROM numbered WHERE place = 1
    UNION ALL
    SELECT this.*, this.weight * smoothed_f + (1 - this.weight) * this.f
    FROM filtered JOIN numbered this
        ON this.run_uuid = filtered.run_uuid AND this.robot_id = filtered.robot_id AND this.place = filtered.place + 1
)
SELECT run_uuid, robot_id, time, f, smoothed_f FROM filtered
"""


def force_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes in which a robot exceeded the force limit of its current assignment."""
    return force.detect_overload_episodes(
        load_force_bins(spark, data_dir),
        get_force_limits(table(spark, data_dir, "run_assignments")),
    )


FORCE_OVERLOAD_EPISODES_SQL = f"""
WITH judged AS (
    SELECT *, lag(f) OVER w > force_limit AND epoch_us(time) - epoch_us(lag(time) OVER w) <= 100000 AS goes_on
    FROM {sql.FORCES} JOIN {sql.CURRENT_ASSIGNMENTS} USING (run_uuid, robot_id) {sql.TRACK_WINDOW}
)
SELECT run_uuid, robot_id, min(time) AS start_time, max(time) AS stop_time, count(*) AS bins, max(f) AS peak_f,
    force_limit
FROM (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER w AS episode
    FROM judged WHERE f > force_limit {sql.TRACK_WINDOW}
)
GROUP BY run_uuid, robot_id, force_limit, episode
"""


def force_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of the pressing force from 3.125 to 50 Hz, per run and robot."""
    return force.compute_power_spectrum(load_bins(spark, data_dir, ["fz"]))


FORCE_SPECTRUM_SQL = f"""
WITH centred AS (
    SELECT run_uuid, robot_id, {sql.floor_timestamp("time", 320000)} AS frame, fz - avg(fz) OVER w AS s,
        2 * pi() * (epoch_us(time) - epoch_us(frame)) / 320000 AS angle
    FROM {sql.BINS} WHERE isfinite(fz)
    WINDOW w AS (PARTITION BY run_uuid, robot_id, frame) QUALIFY count(*) OVER w >= 24
), powers AS (
    SELECT run_uuid, robot_id, k, (sum(s * cos(angle * k)) ** 2 + sum(s * sin(angle * k)) ** 2) / 32 AS frame_power
    FROM (SELECT *, unnest(range(1, 17)) AS k FROM centred) GROUP BY run_uuid, robot_id, frame, k
)
SELECT run_uuid, robot_id, k::INT AS harmonic, 3.125::DOUBLE * k AS frequency_hz, count(*) AS frames,
    if(avg(frame_power) < 1e-9, 0, avg(frame_power)) AS mean_power
FROM powers GROUP BY run_uuid, robot_id, k
"""


def robot_pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the two robots' tools and their net force, per run."""
    return robot_pair.compute_tool_separation(load_bins(spark, data_dir))


ROBOT_PAIR_SEPARATION_SQL = f"""
WITH bins AS {sql.BINS}, pairs AS (
    SELECT run_uuid,
        CASE WHEN {sql.expand_template("isfinite(a.@) AND isfinite(b.@)", "xyz", " AND ")}
            THEN sqrt({sql.expand_template("(a.@ - b.@) ** 2", "xyz", " + ")}) END AS gap,
        CASE WHEN {sql.expand_template("isfinite(a.@) AND isfinite(b.@)", FORCE_FIELDS, " AND ")}
            THEN sqrt({sql.expand_template("(a.@ + b.@) ** 2", FORCE_FIELDS, " + ")}) END AS net
    FROM bins a JOIN bins b USING (run_uuid, time) WHERE a.robot_id = 1 AND b.robot_id = 2
)
SELECT run_uuid, count(*) AS paired_bins, min(gap) AS min_separation, avg(gap) AS mean_separation,
    max(gap) AS max_separation, avg(net) AS mean_net_force, max(net) AS max_net_force
FROM pairs GROUP BY ALL
"""


def robot_force_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag of robot 2's force behind robot 1's per run, in milliseconds, using cross-correlation."""
    return robot_pair.estimate_force_lag(load_force_bins(spark, data_dir))


ROBOT_FORCE_LAG_SQL = f"""
WITH forces AS {sql.FORCES}
SELECT a.run_uuid, lag_ms::INT AS lag_ms, count(*) AS pairs, corr(a.f, b.f) AS correlation
FROM (SELECT *, unnest(range(-50, 51, 10)) AS lag_ms FROM forces WHERE robot_id = 1) a
JOIN forces b ON b.robot_id = 2 AND b.run_uuid = a.run_uuid AND epoch_ms(b.time) = epoch_ms(a.time) + lag_ms
GROUP BY a.run_uuid, a.lag_ms HAVING pairs >= 10 AND min(a.f) < max(a.f) AND min(b.f) < max(b.f)
QUALIFY row_number() OVER (PARTITION BY a.run_uuid ORDER BY round(correlation, 9) DESC, a.lag_ms) = 1
"""


def workspace_force_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate force across all runs on a 10 mm grid over each robot's working plane."""
    return force_map.build_force_map(
        load_bins(spark, data_dir, ["x", "y", *FORCE_FIELDS])
    )


WORKSPACE_FORCE_MAP_SQL = f"""
SELECT robot_id, floor(x / 10)::BIGINT AS cell_x, floor(y / 10)::BIGINT AS cell_y, count(*) AS bins,
    count(DISTINCT run_uuid) AS runs, avg(f) AS mean_f, max(f) AS max_f
FROM {sql.FORCES} WHERE abs(x) < 1e9 AND abs(y) < 1e9 GROUP BY ALL
"""


def force_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells with a mean force of at least 500 N into connected regions."""
    return force_map.find_hotspots(workspace_force_map(spark, data_dir))


def design_force_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the force envelope (p10, median, p90) over ten run stages, per workpiece design and robot."""
    return designs.compute_force_envelope(
        load_force_bins(spark, data_dir),
        get_run_designs(table(spark, data_dir, "production_runs")),
    )


DESIGN_FORCE_ENVELOPE_SQL = f"""
WITH staged AS (
    SELECT *, (10 * (row_number() OVER w - 1) // count(*) OVER (PARTITION BY run_uuid, robot_id))::INT AS stage
    FROM {sql.FORCES} {sql.TRACK_WINDOW}
)
SELECT design_code, robot_id, stage, count(*) AS runs, quantile_cont(level, 0.1) AS p10_f,
    quantile_cont(level, 0.5) AS median_f, quantile_cont(level, 0.9) AS p90_f
FROM (SELECT run_uuid, robot_id, stage, avg(f) AS level FROM staged GROUP BY ALL) JOIN {sql.DESIGNS} USING (run_uuid)
GROUP BY ALL
"""


def run_warping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dynamic time warping distance between the force curves of each run and its design's first run."""
    run_designs = get_run_designs(table(spark, data_dir, "production_runs"))
    return designs.compute_dtw_to_first_run(
        load_force_bins(spark, data_dir), run_designs
    )

"""Queries for downsampling, derivatives and time alignment of sensor readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from presstrace.config import Layout
from presstrace.functions.calculus import curvature
from presstrace.operators.alignment import fill_gaps, join_as_of
from presstrace.operators.calibration import calibrate
from presstrace.operators.cleaning import normalise, filter_by_fields
from presstrace.operators.downsample import downsample, with_bin_end
from presstrace.operators.kinematics import (
    ACCELERATION,
    compute_gap_tolerant_features,
    motion_features,
)
from presstrace.operators.simplify import simplify_paths
from presstrace.operators.summaries import rollups
from presstrace.operators.travel import compute_odometry
from presstrace.plans import statements as sql
from presstrace.plans.tables import load_bins, readings, table
from presstrace.schema import FORCE_FIELDS, POSITION_FIELDS, TRACK_KEYS
from presstrace.sinks import parquet
from presstrace.workspace import new_scratch_path

_EVENTS = Layout(keys=("user_id",), time="ts", metric="event_type", value="value")
_EVENT_TYPES = ("click", "view", "signup", "purchase", "error")


def downsample_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each robot's readings to 10 ms bins, keeping the latest value of each field."""
    return with_bin_end(load_bins(spark, data_dir))


DOWNSAMPLE_PIVOT_SQL = f"""
SELECT run_uuid, robot_id, time, time + INTERVAL 10 MILLISECOND AS bin_end, {sql.expand_template("@")} FROM {sql.BINS}
"""


def downsample_generic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample user events to six-hour bins, keeping the latest value per user and event type."""
    events = table(spark, data_dir, "events").select(
        *_EVENTS.keys, _EVENTS.time, _EVENTS.metric, _EVENTS.value
    )
    return downsample(
        normalise(events).dropna(),
        timedelta(hours=6),
        _EVENT_TYPES,
        _EVENTS,
        prefix="last_",
    )


DOWNSAMPLE_GENERIC_EVENTS_SQL = f"""
SELECT user_id, {sql.floor_timestamp("ts", 21_600_000_000)} AS time,
    {sql.expand_template("last(value ORDER BY ts, value) FILTER (metric = '@') AS last_@", _EVENT_TYPES)}
FROM (SELECT *, {sql.normalise_text("event_type")} AS metric FROM events)
WHERE metric IN {_EVENT_TYPES} AND user_id IS NOT NULL AND ts IS NOT NULL AND {sql.is_number("value")}
GROUP BY 1, 2
"""


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add velocity, acceleration and the magnitudes of force, velocity and acceleration to each bin."""
    return motion_features(load_bins(spark, data_dir))


DERIVED_FEATURES_SQL = f"SELECT * FROM {sql.features_from(sql.BINS)}"


def derivative_null_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity and acceleration from the nearest non-null positions on each axis."""
    return compute_gap_tolerant_features(load_bins(spark, data_dir)).drop(
        *POSITION_FIELDS
    )


_NEAREST_NON_NULL_TEMPLATE = """
    lag(@ IGNORE NULLS) OVER w AS @0, lead(@ IGNORE NULLS) OVER w AS @1,
    (lead(if(@ IS NULL, NULL, epoch_us(time)) IGNORE NULLS) OVER w
        - lag(if(@ IS NULL, NULL, epoch_us(time)) IGNORE NULLS) OVER w) / 1000 AS d@"""
DERIVATIVE_NULL_TOLERANT_SQL = f"""
SELECT run_uuid, robot_id, time,
    {sql.expand_template("(@1 - @0) / d@ AS v@", "xyz")}, {sql.expand_template("(@1 - 2 * @ + @0) / (d@ * d@) AS a@", "xyz")},
    {sql.expand_template("sqrt(@x * @x + @y * @y + @z * @z) AS @", "va")}
FROM (SELECT *, {sql.expand_template(_NEAREST_NON_NULL_TEMPLATE, "xyz")} FROM {sql.BINS} {sql.TRACK_WINDOW})
"""


def acceleration_uneven_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acceleration in mm/ms^2, accounting for non-uniform bin spacing."""
    features = motion_features(
        load_bins(spark, data_dir), POSITION_FIELDS, acceleration=curvature
    )
    return features.select(*TRACK_KEYS, "time", *ACCELERATION, "a")


ACCELERATION_UNEVEN_SPACING_SQL = f"""
SELECT run_uuid, robot_id, time,
    {sql.expand_template("2 * ((@1 - @) * p - (@ - @0) * n) / (p * n * (p + n)) AS a@", "xyz")},
    sqrt(ax * ax + ay * ay + az * az) AS a
FROM (
    SELECT *, {sql.expand_template("lag(@) OVER w AS @0, lead(@) OVER w AS @1", "xyz")},
        (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1000 AS p,
        (epoch_us(lead(time) OVER w) - epoch_us(time)) / 1000 AS n
    FROM {sql.BINS} {sql.TRACK_WINDOW}
)
"""


def step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bin's step and cumulative distances, both Manhattan (L1) and Euclidean (L2)."""
    return compute_odometry(load_bins(spark, data_dir))


STEP_DISTANCE_SQL = f"""
SELECT run_uuid, robot_id, time, step_l1, step_l2, sum(step_l1) OVER w AS path_l1, sum(step_l2) OVER w AS path_l2
FROM (SELECT * FROM {sql.steps_from(sql.BINS)}) {sql.TRACK_WINDOW}
"""


def resample_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each channel to a 10 ms grid, forward-filling and interpolating gaps of up to 100 ms."""
    return fill_gaps(load_bins(spark, data_dir))


RESAMPLE_FILL_GAPS_SQL = f"""
WITH known AS (
    SELECT *, lead(value) OVER w AS next_value, (epoch_us(lead(time) OVER w) - epoch_us(time)) // 10000 AS steps
    FROM (SELECT * FROM {sql.BINS} UNPIVOT (value FOR field IN ({sql.expand_template("@")})) WHERE isfinite(value))
    {sql.CHANNEL_WINDOW}
)
SELECT run_uuid, robot_id, field, time + to_milliseconds(10 * step) AS time, value AS held,
    if(step = 0, value, value + (next_value - value) * step / steps) AS interpolated, step > 0 AS is_filled
FROM (SELECT *, unnest(range(if(steps <= 10, steps, 1))) AS step FROM known)
"""


def force_position_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each force sample to the latest position within the preceding 50 ms, without binning."""
    return join_as_of(readings(spark, data_dir))


_POSITION_ASOF_JOIN = """
    ASOF LEFT JOIN (SELECT * FROM points WHERE field = '@') p@
        ON p@.run_uuid = s.run_uuid AND p@.robot_id = s.robot_id AND p@.time <= s.time"""
FORCE_POSITION_ASOF_SQL = f"""
WITH points AS (
    SELECT run_uuid, robot_id, field, time, max(value) AS value FROM {sql.VALID} GROUP BY ALL
), samples AS (
    SELECT run_uuid, robot_id, time, {sql.expand_template("max(value) FILTER (field = '@') AS @", FORCE_FIELDS)}
    FROM points WHERE field IN {FORCE_FIELDS} GROUP BY ALL
)
SELECT s.*, {sql.expand_template("if(epoch_us(s.time) - epoch_us(p@.time) <= 50000, p@.value, NULL) AS @", "xyz")}
FROM samples s {sql.expand_template(_POSITION_ASOF_JOIN, "xyz", "")}
"""


def calibrated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each position and force reading using the calibration effective at its timestamp."""
    return calibrate(
        filter_by_fields(readings(spark, data_dir)),
        table(spark, data_dir, "sensor_calibrations"),
    )


CALIBRATED_READINGS_SQL = f"""
WITH entries AS (
    SELECT * FROM (SELECT * REPLACE ({sql.normalise_text("field")} AS field) FROM sensor_calibrations)
    QUALIFY calibration_id = max(calibration_id) OVER (PARTITION BY robot_id, field, valid_from)
)
SELECT time, run_uuid, r.robot_id, r.field, value, calibration_id,
    value * coalesce(gain, 1) + coalesce(bias, 0) AS calibrated
FROM {sql.MEASUREMENTS} r
ASOF LEFT JOIN entries e ON e.robot_id = r.robot_id AND e.field = r.field AND epoch_us(valid_from) <= epoch_us(time)
"""


def multi_resolution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each channel's 100 ms, one-second and one-minute rollups, partitioned by bin width."""
    summaries = rollups(readings(spark, data_dir), [100, 1000, 60_000])
    return parquet.write_and_read_back(
        summaries, new_scratch_path(spark, "rollups"), ["width_ms"]
    )


MULTI_RESOLUTION_ROLLUP_SQL = f"""
SELECT width_ms, run_uuid, robot_id, field, {sql.floor_timestamp("instant", "width_ms * 1000")} AS time, count(*) AS readings,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    first(value ORDER BY instant, value) AS open_value, last(value ORDER BY instant, value) AS close_value
FROM (SELECT * RENAME (time AS instant), unnest([100, 1000, 60000]) AS width_ms FROM {sql.MEASUREMENTS})
WHERE isfinite(value) GROUP BY ALL
"""


def trajectory_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each tool path with a tolerance of 0.5 mm."""
    return simplify_paths(load_bins(spark, data_dir, POSITION_FIELDS))

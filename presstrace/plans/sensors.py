"""Health checks for individual sensor channels."""

from pyspark.sql import DataFrame, SparkSession

from presstrace.analytics import baselines, sensor_health
from presstrace.plans import statements as sql
from presstrace.plans.tables import readings

_POINTS = f"""(
    SELECT run_uuid, robot_id, field, time, max(value) AS value FROM {sql.MEASUREMENTS} WHERE isfinite(value) GROUP BY ALL
)"""


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel gaps between 50 ms and 1 s, and count readings from the robot's other channels during each gap."""
    return sensor_health.detect_dropouts(readings(spark, data_dir))


SENSOR_DROPOUTS_SQL = f"""
WITH measured AS {sql.MEASUREMENTS}, gaps AS (
    SELECT run_uuid, robot_id, field, lag(time) OVER w AS gap_start, time AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM measured {sql.CHANNEL_WINDOW} QUALIFY gap_us > 50000 AND gap_us <= 1000000
)
SELECT gaps.*, count(other.time) AS other_readings
FROM gaps LEFT JOIN measured other ON other.run_uuid = gaps.run_uuid AND other.robot_id = gaps.robot_id
    AND other.field <> gaps.field AND other.time > gap_start AND other.time < gap_end
GROUP BY ALL
"""


def stuck_sensor_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans in which a channel reports an identical value at least ten consecutive times."""
    return sensor_health.detect_stuck_spans(readings(spark, data_dir))


STUCK_SENSOR_SPANS_SQL = f"""
SELECT run_uuid, robot_id, field, min(time) AS start_time, max(time) AS stop_time, count(*) AS points, value
FROM (
    SELECT *,
        row_number() OVER w - row_number() OVER (PARTITION BY run_uuid, robot_id, field, value ORDER BY time) AS span
    FROM {_POINTS} {sql.CHANNEL_WINDOW}
)
GROUP BY run_uuid, robot_id, field, value, span HAVING points >= 10
"""


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than ten median absolute deviations from the centred rolling median."""
    return sensor_health.detect_spikes(readings(spark, data_dir))


READING_SPIKES_SQL = f"""
SELECT * EXCLUDE (around), list_median([abs(other - local_median) FOR other IN around]) AS local_mad
FROM (
    SELECT *, list(value) OVER nearby AS around, median(value) OVER nearby AS local_median FROM {_POINTS}
    WINDOW nearby AS (PARTITION BY run_uuid, robot_id, field ORDER BY time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
WHERE len(around) = 11 AND local_mad > 0 AND abs(value - local_median) > 10 * local_mad
"""


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each force channel's mean and standard deviation after up to ten iterations of 3-sigma clipping."""
    return baselines.compute_sigma_clipped_baselines(readings(spark, data_dir))


SIGMA_CLIPPED_BASELINE_SQL = f"""
WITH RECURSIVE clipping AS (
    SELECT run_uuid, robot_id, field, count(*) AS readings, 0 AS rounds, list(value) AS remaining
    FROM {sql.VALID} WHERE field IN ('fx', 'fy', 'fz') AND isfinite(value) GROUP BY ALL
    UNION ALL
    SELECT run_uuid, robot_id, field, readings, rounds + 1, inside
    FROM (
        SELECT *, [value FOR value IN remaining IF abs(value - level) <= 3.000000000003 * spread] AS inside
        FROM (SELECT *, list_avg(remaining) AS level, list_stddev_pop(remaining) AS spread FROM clipping)
    )
    WHERE rounds < 10 AND spread > 0 AND len(inside) < len(remaining)
)
SELECT run_uuid, robot_id, field, readings, len(remaining) AS kept, rounds,
    list_avg(remaining) AS clipped_mean, list_stddev_pop(remaining) AS clipped_stddev
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY run_uuid, robot_id, field)
"""

"""Queries that run the streaming jobs by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from presstrace.plans import production
from presstrace.plans import statements as sql
from presstrace.plans.tables import estimate_partition_spec, table, table_path
from presstrace.session import tune_scans
from presstrace.sources.plant import get_force_limits
from presstrace.streaming.arrivals import MESSAGE_SCHEMA, replay
from presstrace.streaming.features import (
    StreamingBinsJob,
    StreamingFeaturesJob,
    StreamingStatisticsJob,
)
from presstrace.streaming.ingest import (
    CleanIngestJob,
    GatewayQualityJob,
    MessageDeduplicationJob,
)
from presstrace.streaming.monitoring import StreamingSessionsJob, OverloadAlertsJob
from presstrace.workspace import new_scratch_path


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw readings and return the cleaned table."""
    job = CleanIngestJob(spark, _new_job_dir(spark))
    replay(job, table_path(data_dir))
    return job.read()


STREAM_CLEAN_INGEST_SQL = f"SELECT * FROM {sql.VALID}"


def stream_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally downsample out-of-order readings into 10 ms bins per robot."""
    job = StreamingBinsJob(spark, _new_job_dir(spark))
    replay(job, table_path(data_dir))
    return job.read()


STREAM_DOWNSAMPLE_SQL = f"SELECT * FROM {sql.BINS}"


def stream_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the start time, stop time, runtime and distance per run and robot."""
    job = StreamingStatisticsJob(
        spark, _new_job_dir(spark), parts=estimate_partition_spec(spark, data_dir)
    )
    replay(job, table_path(data_dir))
    return job.read().drop("total_runtime")


STREAM_RUN_STATISTICS_SQL = f"SELECT * FROM {sql.STATISTICS}"


def stream_derived_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the feature dataset, then update it with late-arriving readings."""
    job = StreamingFeaturesJob(
        spark, _new_job_dir(spark), parts=estimate_partition_spec(spark, data_dir)
    )
    replay(job, table_path(data_dir), batches=2)
    replay(job, table_path(data_dir, "late_readings"), batches=1)
    return job.read()


STREAM_DERIVED_DATASET_SQL = f"SELECT * FROM {sql.derived_from(sql.BINS_WITH_LATE)}"


def stream_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally group readings into activity sessions per run and robot."""
    job = StreamingSessionsJob(spark, _new_job_dir(spark))
    replay(job, table_path(data_dir))
    return job.read()


STREAM_RUN_SESSIONS_SQL = production.RUN_SESSIONS_SQL


def stream_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-second sliding windows in which a robot's force exceeded its limit at least three times."""
    limits_df = get_force_limits(table(spark, data_dir, "run_assignments"))
    job = OverloadAlertsJob(spark, _new_job_dir(spark), limits=limits_df)
    replay(job, table_path(data_dir))
    return job.read()


STREAM_OVERLOAD_ALERTS_SQL = f"""
SELECT run_uuid, robot_id, {sql.floor_timestamp("time", 500000)} - to_milliseconds(back) AS window_start,
    count(*) AS excesses, max(abs(value)) AS peak_force
FROM (SELECT *, unnest([0, 500]) AS back FROM {sql.VALID}) JOIN {sql.CURRENT_ASSIGNMENTS} USING (run_uuid, robot_id)
WHERE field IN ('fx', 'fy', 'fz') AND abs(value) > force_limit GROUP BY ALL HAVING excesses >= 3
"""


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once feed, returning one reading per message ID."""
    job = MessageDeduplicationJob(spark, _new_job_dir(spark))
    replay(job, table_path(data_dir, "gateway_messages"), MESSAGE_SCHEMA)
    return job.read()


STREAM_DEDUP_MESSAGES_SQL = f"""
SELECT message_id, make_timestamp(epoch_us(received_at)) AS first_received_at, time, run_uuid, robot_id, field, value
FROM {sql.valid_from(sql.TYPED_MESSAGES)}
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, time, run_uuid, robot_id, field, value) = 1
"""


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, invalid, valid and delayed messages per gateway and hour, with an alert flag."""
    job = GatewayQualityJob(spark, _new_job_dir(spark))
    replay(job, table_path(data_dir, "gateway_messages"), MESSAGE_SCHEMA)
    return job.read()


STREAM_QUALITY_ALERTS_SQL = f"""
SELECT gateway, {sql.floor_timestamp("received_at", 3_600_000_000)} AS hour_start, count(*) AS messages,
    count(*) FILTER (malformed) AS malformed, count(*) FILTER (NOT malformed AND NOT is_valid) AS invalid,
    count(*) FILTER (is_valid) AS kept,
    count(*) FILTER (is_valid AND epoch_us(received_at) - epoch_us(time) > 5000000) AS delayed,
    NOT bool_and(is_valid) AS alert
FROM (
    SELECT *, (
        robot_id IN (1, 2) AND time IS NOT NULL AND run_uuid IS NOT NULL AND field IS NOT NULL AND NOT isnan(value)
    ) IS TRUE AS is_valid
    FROM {sql.TYPED_MESSAGES}
)
GROUP BY 1, 2
"""


def _new_job_dir(spark: SparkSession) -> str:
    return new_scratch_path(tune_scans(spark), "stream")

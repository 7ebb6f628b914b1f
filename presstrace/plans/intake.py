"""Queries that cast, validate and clean raw readings, and ingest them from JSON messages and CSV files."""

from pyspark.sql import DataFrame, SparkSession

from presstrace.analytics.feed import compute_delivery_latency
from presstrace.jobs.ingest import audit_quality, ingest_csv, ingest_messages
from presstrace.operators.cleaning import DROP_REASONS, clean
from presstrace.operators.quality import get_dropped_rows, classify_readings
from presstrace.plans import statements as sql
from presstrace.plans.tables import table
from presstrace.schema import build_schema_report
from presstrace.sources.readings import cast_readings
from presstrace.workspace import new_scratch_path

_READING_COLUMNS = "time, run_uuid, field, robot_id, value, sensor_type"


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw readings to the declared schema; unparseable timestamps become null."""
    return cast_readings(table(spark, data_dir))


TYPED_READINGS_SQL = f"SELECT {_READING_COLUMNS} FROM {sql.TYPED}"


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from robots 1 and 2 that have all required values, with string columns normalised."""
    return clean(typed_readings(spark, data_dir))


CLEAN_READINGS_SQL = f"SELECT {_READING_COLUMNS} FROM {sql.VALID}"


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema validation status of each required column in the raw, legacy, typed and clean data."""
    raw = table(spark, data_dir)
    legacy = table(spark, data_dir, "legacy_readings")
    return build_schema_report(
        spark,
        {
            "raw": raw,
            "legacy": legacy,
            "typed": cast_readings(raw),
            "clean": clean(cast_readings(raw)),
        },
    )


def dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified raw readings dropped by cleaning, each with its first matching drop reason."""
    return get_dropped_rows(classify_readings(table(spark, data_dir)))


DROPPED_READINGS_SQL = f"""
SELECT delivered_time AS time, run_uuid, field, robot_id, value, sensor_type AS sensorType,
    CASE WHEN robot_id IS NULL OR robot_id NOT IN (1, 2) THEN 'other_robot'
        WHEN typed.time IS NULL THEN 'bad_time'
        WHEN run_uuid IS NULL THEN 'null_run'
        WHEN field IS NULL THEN 'null_field'
        WHEN value IS NULL OR isnan(value) THEN 'bad_value' END AS outcome
FROM {sql.typed_from("(SELECT *, time AS delivered_time FROM sensor_readings)")} typed
WHERE outcome IS NOT NULL
"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the readings dropped by cleaning, warn about them, and count them by reason."""
    return audit_quality(table(spark, data_dir), new_scratch_path(spark, "quarantine"))


DATA_QUALITY_REPORT_SQL = f"""
SELECT *, rows_in - rows_dropped AS rows_kept, rows_dropped > 0 AS alert, rows_in = rows_dropped AS is_empty
FROM (
    SELECT (SELECT count(*) FROM sensor_readings) AS rows_in,
        {sql.expand_template("count(*) FILTER (outcome = '@') AS @", DROP_REASONS)}, count(*) AS rows_dropped
    FROM ({DROPPED_READINGS_SQL})
)
"""


def ingest_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid readings from gateway JSON messages, and quarantine the rest."""
    return ingest_messages(
        table(spark, data_dir, "gateway_messages"), new_scratch_path(spark, "messages")
    ).readings


INGEST_JSON_MESSAGES_SQL = (
    f"SELECT message_id, {_READING_COLUMNS} FROM {sql.valid_from(sql.TYPED_MESSAGES)}"
)


def gateway_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p90, p99 and maximum delivery latency per gateway."""
    return compute_delivery_latency(table(spark, data_dir, "gateway_messages"))


GATEWAY_LATENCY_SQL = f"""
SELECT gateway, count(*) AS messages, quantile_cont(delay, 0.5) AS median_ms, quantile_cont(delay, 0.9) AS p90_ms,
    quantile_cont(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM (
    SELECT gateway, message_id, min(epoch_us(received_at) - epoch_us(time)) / 1000 AS delay
    FROM {sql.valid_from(sql.TYPED_MESSAGES)} GROUP BY ALL
)
GROUP BY ALL
"""


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid readings from manual CSV exports, and quarantine invalid files and lines."""
    return ingest_csv(
        table(spark, data_dir, "csv_exports"), new_scratch_path(spark, "exports")
    ).readings


_CSV_INTEGER_CAST = (
    "CASE WHEN @ SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(@ AS BIGINT) END AS @"
)
INGEST_CSV_EXPORTS_SQL = rf"""
WITH lines AS (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS texts FROM csv_exports)
), records AS (
    SELECT file_id, line_no, [
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells FROM lines
), headers AS (
    SELECT file_id, [
        cell.regexp_replace('^\s+|\s+$', '', 'g').replace(' ', '_').lower()
            .regexp_replace('^sensortype$', 'sensor_type')
        FOR cell IN cells
    ] AS header FROM records WHERE line_no = 1
), texts AS (
    SELECT file_id, {sql.expand_template("nullif(cells[list_position(header, '@')], '') AS @", _READING_COLUMNS.split(", "))}
    FROM records JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(cells) = len(header) AND list_unique(header) = len(header)
), raw AS (
    SELECT file_id, time, field, sensor_type AS sensorType, try_cast(value AS DOUBLE) AS value,
        {sql.expand_template(_CSV_INTEGER_CAST, ["run_uuid", "robot_id"])}
    FROM texts
)
SELECT file_id, {_READING_COLUMNS} FROM {sql.valid_from(sql.typed_from("raw"))}
"""

"""Sensor reading schemas and DataFrame schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Measured fields: tool position in mm and force in N.
POSITION_FIELDS = ("x", "y", "z")
FORCE_FIELDS = ("fx", "fy", "fz")
FIELDS = POSITION_FIELDS + FORCE_FIELDS

# A track is one robot's readings in one run; a channel is one field of a track.
RUN_KEYS = ("run_uuid",)
TRACK_KEYS = (*RUN_KEYS, "robot_id")
CHANNEL_KEYS = (*TRACK_KEYS, "field")

# Required source schema after casting. Only the sensor type is nullable.
READING_SCHEMA = (
    StructType()
    .add("time", TimestampType(), False)
    .add("run_uuid", LongType(), False)
    .add("field", StringType(), False)
    .add("robot_id", LongType(), False)
    .add("value", DoubleType(), False)
    .add("sensor_type", StringType(), True)
)

# Schema of the raw readings produced by the loggers.
RAW_READING_SCHEMA = "time string, run_uuid bigint, field string, robot_id bigint, value double, sensorType string"

_SCHEMA_ERROR_LABELS = {
    "missing": "missing columns",
    "wrong_type": "columns of the wrong type",
    "nullable": "columns that must not be nullable",
}


class SchemaError(ValueError):
    """Raised when a source does not match the required schema."""


def check_columns(
    actual_schema: StructType,
    required_schema: StructType = READING_SCHEMA,
    check_nullable: bool = True,
) -> dict[str, str]:
    """Map each required column to its first matching status: ``missing``, ``wrong_type``, ``nullable`` or ``ok``.

    Names are case-sensitive. Extra columns and column order are ignored.
    """
    actual_columns = {column.name: column for column in actual_schema}
    statuses = {}
    for expected in required_schema:
        column = actual_columns.get(expected.name)
        if column is None:
            statuses[expected.name] = "missing"
        elif column.dataType != expected.dataType:
            statuses[expected.name] = "wrong_type"
        elif check_nullable and column.nullable and not expected.nullable:
            statuses[expected.name] = "nullable"
        else:
            statuses[expected.name] = "ok"
    return statuses


def build_schema_report(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    required_schema: StructType = READING_SCHEMA,
) -> DataFrame:
    """Run :func:`check_columns` on each named source and return one row per ``source`` and ``column_name``."""
    result_structs = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(name).alias("column_name"),
            F.lit(status).alias("verdict"),
        )
        for source, df in sources.items()
        for name, status in check_columns(df.schema, required_schema).items()
    ]
    return spark.tvf.inline(F.array(*result_structs))


def require_schema(
    df: DataFrame,
    required_schema: StructType = READING_SCHEMA,
    check_nullable: bool = False,
) -> DataFrame:
    """Return ``df`` unchanged, or raise a single :class:`SchemaError` listing every column that fails validation."""
    columns_by_error: dict[str, list[str]] = {}
    for name, status in check_columns(
        df.schema, required_schema, check_nullable
    ).items():
        if status != "ok":
            columns_by_error.setdefault(_SCHEMA_ERROR_LABELS[status], []).append(name)
    if columns_by_error:
        raise SchemaError(
            "; ".join(
                f"{error_label}: {', '.join(names)}"
                for error_label, names in columns_by_error.items()
            )
        )
    return df


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it matches no column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate

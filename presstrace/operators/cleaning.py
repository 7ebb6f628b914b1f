"""Normalisation of typed readings and removal of invalid rows."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from presstrace.config import DEFAULT_CONFIG
from presstrace.functions.text import clean_name, clean_text, named
from presstrace.schema import FIELDS, READING_SCHEMA, SchemaError

REQUIRED_COLUMNS = tuple(
    column.name for column in READING_SCHEMA if not column.nullable
)
DROP_REASONS = ("other_robot", "bad_time", "null_run", "null_field", "bad_value")


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Normalise all column names, raising :class:`SchemaError` if any collide."""
    names = [clean_name(name) for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise SchemaError(
            f"column names collide once normalised: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def normalise_text(df: DataFrame) -> DataFrame:
    """Normalise the values of every string column."""
    string_cols = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, StringType | VarcharType)
    ]
    return df.withColumns(
        {
            name: clean_text(named(name), FIELDS if name == "field" else ())
            for name in string_cols
        }
    )


def normalise(df: DataFrame) -> DataFrame:
    """Normalise column names and string values without dropping any rows."""
    return normalise_text(normalise_column_names(df))


def drop_reason(robot_ids: Sequence[int] = DEFAULT_CONFIG.robots) -> Column:
    """Return the first of :data:`DROP_REASONS` that applies to a typed reading, or null if the reading is valid."""
    return (
        F.when(
            F.isnull("robot_id") | ~F.col("robot_id").isin(*robot_ids), "other_robot"
        )
        .when(F.isnull("time"), "bad_time")
        .when(F.isnull("run_uuid"), "null_run")
        .when(F.isnull("field"), "null_field")
        .when(F.isnull("value") | F.isnan("value"), "bad_value")
    )


def filter_valid_readings(
    typed_readings: DataFrame, robot_ids: Sequence[int] = DEFAULT_CONFIG.robots
) -> DataFrame:
    """Return the normalised readings that have no :func:`drop_reason`. Duplicates and infinite values are kept.

    The conditions are written as separate predicates to allow predicate pushdown to the file scan.
    """
    return _drop_incomplete_rows(
        normalise(typed_readings).filter(F.col("robot_id").isin(*robot_ids)),
        REQUIRED_COLUMNS,
    )


def clean(
    typed_readings: DataFrame, robot_ids: Sequence[int] = DEFAULT_CONFIG.robots
) -> DataFrame:
    """Apply :func:`filter_valid_readings` and mark the required columns non-nullable in the schema."""
    return _declare_not_null(
        filter_valid_readings(typed_readings, robot_ids), REQUIRED_COLUMNS
    )


def enforce_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns`` and mark those columns non-nullable.

    Later filters on these columns cannot be pushed down to the file scan, so filter first.
    """
    return _declare_not_null(_drop_incomplete_rows(df, columns), columns)


def filter_by_fields(
    readings: DataFrame, fields: Sequence[str] = DEFAULT_CONFIG.fields
) -> DataFrame:
    """Return the readings for the given fields."""
    return readings.filter(F.col("field").isin(*fields))


def _drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_complete = F.lit(True)
    for name in columns:
        is_complete &= named(name).isNotNull()
        if isinstance(df.schema[name].dataType, DoubleType | FloatType):
            is_complete &= ~F.isnan(named(name))
    return df.filter(is_complete)


def _declare_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coalesce each column with a dummy literal so Spark infers it as non-nullable. Nulls must be filtered out first."""
    return df.withColumns(
        {
            name: F.coalesce(named(name), _fallback_literal(df.schema[name].dataType))
            for name in columns
        }
    )


def _fallback_literal(data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType | TimestampNTZType | DateType):
        return F.expr(f"{data_type.simpleString()} '1970-01-01'")
    return F.lit(0).cast(data_type)

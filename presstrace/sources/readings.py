"""Load raw readings from any structured source and convert them to the declared column names and types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.functions.evaluation import evaluate_once
from presstrace.functions.instants import parse_timestamp
from presstrace.session import tune_shuffles


def read_source(
    spark: SparkSession, config: Config, path: str | None = None
) -> DataFrame:
    """Read raw files in the configured format from ``path``, which defaults to the configured source path."""
    path = path or config.required("source_path")
    return tune_shuffles(
        spark.read.load(
            path, config.source_format, config.source_schema, **config.source_options
        )
    )


def cast_readings(
    raw_df: DataFrame, renames: Mapping[str, str] = DEFAULT_CONFIG.renames
) -> DataFrame:
    """Rename columns and cast ``time`` to timestamp and ``run_uuid`` to bigint, without dropping rows.

    Values that cannot be converted become null. Missing columns, and columns whose type cannot represent a
    timestamp or an ID, are left for schema validation to report.
    """
    df = with_run_ids(raw_df, renames)
    if isinstance(
        get_column_type(df, "time"), StringType | TimestampNTZType | DateType
    ):
        return df.withColumn(
            "time", evaluate_once(parse_timestamp(F.col("time").cast("string")))
        )
    return df


def with_run_ids(
    raw_df: DataFrame, renames: Mapping[str, str] = DEFAULT_CONFIG.renames
) -> DataFrame:
    """Rename columns and cast run IDs to bigint, skipping the costlier timestamp parsing of :func:`cast_readings`."""
    df = raw_df.withColumnsRenamed(dict(renames))
    if isinstance(
        source_type := get_column_type(df, "run_uuid"), NumericType | StringType
    ):
        return df.withColumn("run_uuid", _cast_run_id(F.col("run_uuid"), source_type))
    return df


def get_column_type(df: DataFrame, name: str) -> DataType | None:
    """Return a column's data type, or None if the column does not exist."""
    return df.schema[name].dataType if name in df.columns else None


def _cast_run_id(run_id: Column, source_type: DataType) -> Column:
    converted = run_id.try_cast("bigint")
    if isinstance(source_type, DoubleType | FloatType):
        # The cast accepts exactly 2**63 and clamps it to the maximum bigint instead of returning null.
        return F.when(run_id < 2.0**63, converted)
    return converted

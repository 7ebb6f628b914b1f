"""Loaders for the plant's tables (each a ``NAME.parquet`` file or directory) and common preprocessing stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from presstrace.analytics.force import compute_force_norms
from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.files import SharedPath
from presstrace.operators.downsample import downsample
from presstrace.operators.quality import accepted_readings
from presstrace.schema import FIELDS, FORCE_FIELDS
from presstrace.session import tune_scans, tune_shuffles
from presstrace.sinks.outputs import Outputs
from presstrace.streaming.job import PartitionSpec
from presstrace.workspace import new_scratch_path


def table_path(data_dir: str, table_name: str = "sensor_readings") -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def table(
    spark: SparkSession, data_dir: str, table_name: str = "sensor_readings"
) -> DataFrame:
    """Read a raw table and tune the session's scan and shuffle settings for it."""
    return tune_shuffles(
        tune_scans(spark).read.parquet(table_path(data_dir, table_name))
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid sensor readings."""
    return accepted_readings(table(spark, data_dir))


def load_bins(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Load the 10 ms bins containing any of ``fields``. Other fields are filtered out before timestamp parsing."""
    return downsample(readings(spark, data_dir), fields=fields)


def load_force_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bins with a finite force norm ``f``."""
    return compute_force_norms(load_bins(spark, data_dir, FORCE_FIELDS))


def create_empty_outputs(
    spark: SparkSession, config: Config = DEFAULT_CONFIG
) -> Outputs:
    """Create empty outputs in the shared scratch directory."""
    return Outputs(spark, config.stored_in(new_scratch_path(spark, "outputs")))


def estimate_partition_spec(spark: SparkSession, data_dir: str) -> PartitionSpec:
    """Choose the partitioning of a streaming job's tables from the size of the readings in ``data_dir``."""
    return PartitionSpec.for_volume(SharedPath(spark, table_path(data_dir)).size())

"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presstrace.operators.joins import BROADCAST_LIMIT_KEY
from presstrace.schema import RAW_READING_SCHEMA
from presstrace.session import LOCAL_JAVA_OPTIONS, start_session, temporary_settings
from tests import awkward

# Force the code paths for large data by disabling broadcast joins and partition coalescing.
LARGE_TABLE_CONF = {
    BROADCAST_LIMIT_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Start a session in a time zone with daylight saving time to expose any time zone dependence."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": f"{LOCAL_JAVA_OPTIONS} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return start_session("tests", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing sf0.001, sf0.01 and sf0.1. Only tests that use this fixture require it."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return str(awkward.write_plant_dataset(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames of tuples (raw readings by default). Timestamps are in epoch microseconds."""

    def create_df(rows, schema: str = RAW_READING_SCHEMA) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(
            awkward.make_arrow_table(arrow_schema, rows), schema
        )

    return create_df


@pytest.fixture
def like_a_large_table(spark) -> Iterator[None]:
    with temporary_settings(spark, LARGE_TABLE_CONF):
        yield

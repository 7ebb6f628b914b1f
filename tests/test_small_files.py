"""Tests that per-run files are cheap to write, move and read, and match the output of Spark's native writer."""

import math
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from presstrace.files import SharedPath
from presstrace.session import temporary_settings
from presstrace.sinks import parquet
from presstrace.sinks.dataset import Dataset
from tests.awkward import DAY, MIDNIGHT_US
from tests.compare import to_sorted_tuples
from tests.test_batch_job import files

VALUES_SCHEMA = "run_uuid bigint, x double"


def test_append_and_replace_on_mounted_storage_avoid_per_run_hadoop_calls(
    spark, frame, tmp_path
):
    def count_hadoop_calls(num_runs: int) -> int:
        old_df, new_df = (
            frame([(run, x) for run in range(num_runs)], VALUES_SCHEMA)
            for x in (1.0, 2.0)
        )
        dataset = Dataset(
            spark, str(tmp_path / str(num_runs)), old_df.schema, ["run_uuid"]
        )
        path_spy = mock.Mock(wraps=SharedPath._path.fget)
        with mock.patch.object(SharedPath, "_path", property(path_spy)):
            dataset.append(old_df)
            dataset.replace(new_df)
        assert to_sorted_tuples(dataset.read()) == to_sorted_tuples(new_df)
        return path_spy.call_count

    with mock.patch.object(DataFrameWriter, "parquet", side_effect=AssertionError):
        assert count_hadoop_calls(2) == count_hadoop_calls(20)


def test_spark_and_arrow_writers_produce_same_rows_schema_and_partitions(
    spark, frame, tmp_path
):
    edge_case_rows = [
        (-1, MIDNIGHT_US, math.nan),
        (-1, MIDNIGHT_US + 1, 1.0),
        (None, None, None),
        (2**62, -300_000 * DAY, math.inf),
    ]
    extra_columns = {
        "day": F.to_date("time"),
        "a.b c": F.expr("INTERVAL '1 00:00:00.000001' DAY TO SECOND"),
    }
    partition_keys = ["run_uuid", "day"]
    df = (
        frame(edge_case_rows, "run_uuid bigint, time timestamp, x double")
        .withColumns(extra_columns)
        .coalesce(1)
    )
    for name in ("spark", "arrow 100%"):
        parquet.append(
            df.sortWithinPartitions(partition_keys),
            str(tmp_path / name),
            partition_keys,
            grouped=name != "spark",
        )
    spark_df, arrow_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("spark", "arrow 100%")
    )
    assert (
        arrow_df.schema == spark_df.schema
        and arrow_df.count() == 4
        and arrow_df.exceptAll(spark_df).isEmpty()
    )
    assert arrow_df.filter("x > 5").count() == 2
    partition_dirs = [path.parts[-3:-1] for path in files(tmp_path, "*.parquet")]
    assert [
        partition_dirs.count(partition_dir) for partition_dir in partition_dirs
    ] == [2] * 6


def test_append_fills_files_across_arrow_batches_and_accepts_empty_input(
    spark, tmp_path
):
    df = spark.range(0, 20, 1, 1).selectExpr("id div 10 AS run_uuid", "id")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        for input_df in (df.limit(0), df):
            parquet.append(
                input_df,
                str(tmp_path),
                ["run_uuid"],
                grouped=True,
                maxRecordsPerFile="4",
            )
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path))
        .groupBy("_metadata.file_path")
        .count()
        .select("count")
    )
    assert to_sorted_tuples(rows_per_file_df) == [(2,), (2,), (4,), (4,), (4,), (4,)]


def test_failed_write_task_leaves_no_data_files(spark, tmp_path):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id div 1000 AS run_uuid", "if(id < 29999, id, raise_error('')) x"
    )
    with pytest.raises(PySparkException):
        parquet.append(df, str(tmp_path), ["run_uuid"], grouped=True)
    assert not list(tmp_path.glob("run_uuid=*"))

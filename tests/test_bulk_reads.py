"""Test that bulk reads of all runs avoid the per-file overhead of Spark's Parquet reader and return the same rows."""

import math
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.config import Config
from presstrace.operators import kinematics
from presstrace.plans import loads
from presstrace.sinks.dataset import Dataset
from presstrace.sinks.journal import WriteJournal
from tests.awkward import DAY, MIDNIGHT_US


def get_scanned_formats(df: DataFrame) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [scan.split()[0] for scan in plan.split("FileScan ")[1:]]


def assert_both_reads_agree(dataset: Dataset, expected_count: int) -> None:
    bulk_df, native_df = (
        dataset.read(with_load_no=True, bulk=bulk) for bulk in (True, False)
    )
    assert bulk_df.schema == native_df.schema
    assert (
        bulk_df.count() == native_df.count() == expected_count
        and bulk_df.exceptAll(native_df).isEmpty()
    )


def test_bulk_and_native_readers_return_same_rows_and_schema(spark, frame, tmp_path):
    edge_cases = [
        (-1, MIDNIGHT_US, math.nan),
        (-1, MIDNIGHT_US + 1, 1.0),
        (None, None, None),
        (2**62, -300_000 * DAY, math.inf),
    ]
    extra_columns = {
        "day": F.to_date("time"),
        "a.b c": F.expr("INTERVAL '1 00:00:00.000001' DAY TO SECOND"),
    }
    df = frame(edge_cases, "run_uuid bigint, time timestamp, x double").withColumns(
        extra_columns
    )
    dataset = Dataset(spark, f"{tmp_path}/all 100%", df.schema, ["run_uuid", "day"])
    dataset.append(df.limit(0))
    assert_both_reads_agree(dataset, 0)
    dataset.append(df)
    external_df = frame([(2.0, MIDNIGHT_US)], "X double, time timestamp")
    external_df.write.parquet(f"{dataset.path}/run_uuid=7/day=2025-11-01")
    uncommitted_load_no = F.lit(
        WriteJournal(spark, dataset.path).begin("stopped")
    ).cast("bigint")
    external_df.withColumn("load_no", uncommitted_load_no).write.parquet(
        f"{dataset.path}/run_uuid=8/day=2025-11-01"
    )
    assert_both_reads_agree(dataset, 5)
    partition_keys_df = dataset.read(bulk=True, columns=[])
    assert (partition_keys_df.columns, partition_keys_df.count()) == (
        ["run_uuid", "day"],
        5,
    )


def test_bulk_reader_reads_large_files_fully_and_detects_corruption(spark, tmp_path):
    df = spark.range(0, 45_000, 1, 1).selectExpr(
        "id div 25000 AS run_uuid", "sin(id) AS x"
    )
    dataset = Dataset(spark, str(tmp_path), df.schema, ["run_uuid"])
    dataset.append(df)
    assert_both_reads_agree(dataset, 45_000)
    # Simulate corruption by flipping one bit in the column data.
    path = next(tmp_path.glob("run_uuid=1/*.parquet"))
    content = bytearray(path.read_bytes())
    content[1000] ^= 1
    path.write_bytes(content)
    with pytest.raises(PySparkException, match="checksum"):
        dataset.read(bulk=True).collect()


def test_resumed_load_uses_bulk_reader(spark, awkward_dir):
    assert (
        get_scanned_formats(loads.etl_resume_after_stop(spark, awkward_dir))
        == ["binaryFile"] * 2
    )


def test_appended_statistics_use_bulk_reader(spark, awkward_dir):
    assert get_scanned_formats(loads.etl_append_rerun(spark, awkward_dir)) == [
        "binaryFile"
    ]


def test_reconciliation_uses_bulk_reader_for_both_outputs(spark, awkward_dir):
    assert (
        get_scanned_formats(loads.outputs_reconcile(spark, awkward_dir))
        == ["binaryFile"] * 2
    )


def test_diagnostics_use_bulk_reader_for_both_outputs(spark, awkward_dir):
    assert (
        get_scanned_formats(loads.etl_load_diagnostics(spark, awkward_dir))
        == ["binaryFile"] * 2
    )


def test_derived_features_use_bulk_reader(spark, awkward_dir):
    assert get_scanned_formats(loads.etl_derived_dataset(spark, awkward_dir)) == [
        "binaryFile"
    ]


def test_neighbours_exclude_force_columns_but_include_force_only_bins(frame):
    rows = [
        (1, 1, MIDNIGHT_US + 10_000 * step, x, 5.0)
        for step, x in enumerate([0.0, 1.0, 2.0, None, 4.0])
    ]
    bins_df = frame(
        rows, "run_uuid bigint, robot_id bigint, time timestamp, x double, fx double"
    )
    with mock.patch.object(
        kinematics, "with_neighbours", wraps=kinematics.with_neighbours
    ) as neighbours_spy:
        features_df = kinematics.wide_features(
            bins_df, Config(robots=(1,), fields=("x", "fx"))
        )
    assert neighbours_spy.call_args.args[0].select("_bin_1.*").columns == ["time", "x"]
    assert [row.vx_1 for row in features_df.orderBy("time").collect()] == [
        None,
        0.1,
        None,
        0.1,
        None,
    ]

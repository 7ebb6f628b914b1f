"""Tests for the query plan properties that determine whether a query scales on a cluster."""

import re
from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG
from presstrace.jobs.batch import run_batch
from presstrace.operators.joins import attach
from presstrace.operators.kinematics import motion_features, wide_features
from presstrace.plans import features, pressing, production, profiles, sensors
from presstrace.plans.tables import create_empty_outputs
from presstrace.session import temporary_settings, estimate_write_partitions
from presstrace.sinks.outputs import repartition_by_output_file
from presstrace.workspace import cached, checkpoint, new_scratch_path, get_scratch_dir
from tests.awkward import DAY, make_raw_reading
from tests.compare import assert_same_rows, run_sql
from tests.failures import ShuffleTracker


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_downsampling_uses_one_pruned_scan_and_one_shuffle(spark, awkward_dir):
    plan = get_executed_plan(features.downsample_pivot(spark, awkward_dir))
    assert plan.count("Exchange ") == 1 and "partial_max" in plan
    assert "PushedFilters: [In(robot_id" in plan and "sensorType" not in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "query",
    [
        features.derived_features,
        features.derivative_null_tolerant,
        features.step_distance,
        profiles.profile_time,
        profiles.cadence_by_channel,
        profiles.reading_gaps,
        sensors.reading_spikes,
        pressing.run_load_summary,
        production.robot_daily_utilisation,
        production.run_sessions,
    ],
)
def test_sliced_queries_scan_source_once_and_stay_in_jvm(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|ExistingRDD|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query, statement",
    [
        (features.derived_features, features.DERIVED_FEATURES_SQL),
        (profiles.cadence_by_channel, profiles.CADENCE_BY_CHANNEL_SQL),
        (sensors.stuck_sensor_spans, sensors.STUCK_SENSOR_SPANS_SQL),
        (production.tool_odometer, production.TOOL_ODOMETER_SQL),
    ],
    ids=["neighbours", "histograms", "stretches", "running_sums"],
)
def test_sliced_queries_recover_from_shuffle_file_loss(
    spark, awkward_dir, query, statement
):
    shuffle_tracker = ShuffleTracker(spark)
    result_df = query(spark, awkward_dir)
    result_df.collect()
    assert shuffle_tracker.lose_half() > 0
    assert_same_rows(checkpoint(result_df), run_sql(statement, awkward_dir))


@pytest.fixture
def one_long_run(spark):
    return spark.sql(
        "SELECT 1 run_uuid, 1 robot_id, timestamp_seconds(id) AS time, sin(id) x FROM range(20000)"
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(df.columns[-1]))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_single_run_derivatives_avoid_partition_skew(one_long_run, like_a_large_table):
    assert get_max_partition_fraction(motion_features(one_long_run, ["x"])) < 0.2


def test_write_uses_all_tasks_for_large_run_and_one_task_for_small_run(
    spark, one_long_run
):
    sparse_runs_df = spark.sql(
        "SELECT 2 + id % 100 run_uuid, 1 robot_id, timestamp_seconds(60 * id), 0D FROM range(500)"
    )
    config = replace(DEFAULT_CONFIG, fields=("x",), file_span=timedelta(minutes=1))
    features_df = wide_features(
        repartition_by_output_file(one_long_run.union(sparse_runs_df), config), config
    )
    assert "ReusedExchange" in get_executed_plan(features_df)
    features_pdf = features_df.withColumn("task", F.spark_partition_id()).toPandas()
    tasks_per_run = features_pdf.groupby("run_uuid").task.nunique()
    assert (tasks_per_run[1], tasks_per_run.median()) == (
        features_pdf.task.nunique(),
        1,
    )


def test_non_broadcast_lookup_join_avoids_hot_key_skew(
    one_long_run, frame, like_a_large_table
):
    joined_df = attach(
        one_long_run, frame([(1, "dome")], "run_uuid int, design string"), ["run_uuid"]
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 0.2


def test_stored_feature_filters_use_partition_pruning_and_predicate_pushdown(
    spark, frame
):
    outputs = create_empty_outputs(spark, replace(DEFAULT_CONFIG, by_date=True))
    raw_df = frame(
        [make_raw_reading(day * DAY, run=run) for day in (0, 9) for run in (1, 2)]
    )
    run_batch(raw_df, outputs.config, only=["derived"])
    assert all(
        "run_uuid=2/" in path
        for path in outputs.query("SELECT * FROM derived", runs=[2]).inputFiles()
    )
    run_filter_plan = get_executed_plan(
        outputs.query("SELECT x_1 FROM derived WHERE run_uuid = :run", args={"run": 2})
    )
    assert re.search(r"PartitionFilters: \[[^]]*run_uuid#\d+L = 2", run_filter_plan)
    time_filter_plan = get_executed_plan(outputs.latest_derived(timedelta(days=1)))
    assert re.search(
        r"PartitionFilters: \[[^]]*bin_date#\d+ >= 2025-11-10", time_filter_plan
    )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(time", time_filter_plan)


def test_small_inputs_are_not_over_partitioned(spark, one_long_run):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert (
            estimate_write_partitions(one_long_run)
            == spark.sparkContext.defaultParallelism
        )
        assert estimate_write_partitions(spark.range(10**12)) == 500
        assert estimate_write_partitions(one_long_run, count=10**10) == 20_000
        with cached(one_long_run.groupBy("time").count()) as counts_df:
            assert counts_df.select(F.spark_partition_id()).distinct().count() == 1


def test_identical_plans_are_cached_independently(one_long_run):
    with cached(one_long_run.select("x")) as first_df:
        with cached(one_long_run.select("x")) as second_df:
            assert not first_df.sameSemantics(second_df)
        assert first_df.storageLevel.useMemory and not second_df.storageLevel.useMemory


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)

"""Tests that per-task data size stays bounded as the source grows."""

from unittest import mock

import pytest

from presstrace import session
from presstrace.plans.tables import table


def test_scan_partitions_are_capped_at_16_mb_regardless_of_core_count(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", "1")
    new_session.range(0, 5_000_000, 1, 1).selectExpr("rand(1) AS value").write.parquet(
        f"{tmp_path}/sensor_readings.parquet"
    )
    assert table(new_session, str(tmp_path)).rdd.getNumPartitions() == 3


@pytest.mark.parametrize(
    "size, width", [(1 << 20, 8), (1 << 30, 128), (6 << 30, 768), (2**63 - 1, 8)]
)
def test_shuffle_partition_count_scales_with_largest_known_source_size(
    spark, awkward_dir, size, width
):
    new_session = spark.newSession()
    with mock.patch.object(session, "_estimated_bytes", return_value=size):
        readings_df = table(new_session, awkward_dir)
    table(new_session, awkward_dir, "run_assignments")
    plan = (
        readings_df.groupBy("time")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert f", {width}), ENSURE_REQUIREMENTS" in plan
    assert (
        new_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    )

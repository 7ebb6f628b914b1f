"""Tests that merge tables and the streaming jobs built on them never lose or duplicate data."""

import json
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from presstrace.config import Config, SettingsError
from presstrace.files import SharedPath
from presstrace.jobs import maintenance
from presstrace.operators.joins import LookupTable
from presstrace.sinks import parquet
from presstrace.sinks.journal import WriteJournal
from presstrace.sinks.merge_table import (
    MergeTable,
    merge_by_aggregation,
    merge_by_upsert,
)
from presstrace.streaming.arrivals import MESSAGE_SCHEMA, read_parquet_stream, replay
from presstrace.streaming.features import (
    StreamingBinsJob,
    StreamingFeaturesJob,
    StreamingStatisticsJob,
)
from presstrace.streaming.ingest import CleanIngestJob, GatewayQualityJob
from presstrace.streaming.job import PartitionSpec
from presstrace.streaming.monitoring import StreamingSessionsJob
from tests.awkward import (
    DAY,
    HOUR,
    MIDNIGHT_US,
    MS,
    RAW_ARROW_SCHEMA,
    SECOND,
    make_raw_reading,
    make_track_readings,
    write_table,
)
from tests.compare import to_sorted_tuples
from tests.failures import SimulatedCrash, interrupted

COUNTS_SCHEMA = "shelf int, item string, amount bigint"
POSITIONS_ONLY_CONFIG = Config(robots=(1,), fields=("x", "y", "z"))


@pytest.fixture
def stock(spark, frame, tmp_path):
    sum_amounts = merge_by_aggregation(
        ["shelf", "item"], [F.sum("amount").alias("amount")]
    )
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_amounts, F.col("shelf"))
    table.merge(
        frame([(1, "bolt", 1), (1, "nut", 2), (2, "pin", 3)], COUNTS_SCHEMA), "opening"
    )
    return table


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that optionally writes a source file, then runs a job on all available data."""

    def write_and_process(job, name=None, rows=()):
        if name:
            write_table(tmp_path / "arrived", name, RAW_ARROW_SCHEMA, rows)
        job.start(
            read_parquet_stream(spark, str(tmp_path / "arrived"))
        ).awaitTermination()

    return write_and_process


def make_position_readings(offset_us: int, x: float, run: int = 1) -> list[tuple]:
    return [
        make_raw_reading(offset_us, "x", x, run),
        make_raw_reading(offset_us, "y", 0.0, run),
        make_raw_reading(offset_us, "z", 0.0, run),
    ]


def count_rows_per_file(directory) -> dict:
    """Return the row count of each Parquet file, keyed by path and modification time."""
    return {
        (path, path.stat().st_mtime_ns): pq.read_metadata(path).num_rows
        for path in directory.rglob("*.parquet")
    }


def test_upsert_replaces_entire_rows_without_rewriting_files(spark, frame, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), COUNTS_SCHEMA, merge_by_upsert(["shelf", "item"])
    )
    assert table.read().isEmpty()
    table.merge(
        frame([(1, "bolt", 1), (1, "nut", 2), (2, "pin", 3)], COUNTS_SCHEMA), "opening"
    )
    counts_before = count_rows_per_file(tmp_path)
    table.merge(frame([(1, "bolt", None), (3, "cap", 4)], COUNTS_SCHEMA), "recount")
    assert to_sorted_tuples(table.read()) == [
        (1, "bolt", None),
        (1, "nut", 2),
        (2, "pin", 3),
        (3, "cap", 4),
    ]
    assert (
        counts_before.items() < count_rows_per_file(tmp_path).items()
        and sum(count_rows_per_file(tmp_path).values()) == 5
    )


@pytest.mark.parametrize(
    "owner, step", [(parquet, "append"), (SharedPath, "size"), (WriteJournal, "finish")]
)
def test_interrupted_merge_is_not_visible_and_retries_are_idempotent(
    stock, frame, owner, step
):
    def merge_updates():
        stock.merge(frame([(1, "bolt", 10), (2, "pin", 10)], COUNTS_SCHEMA), "delivery")

    with interrupted(owner, step), pytest.raises(SimulatedCrash):
        merge_updates()
    assert to_sorted_tuples(stock.read()) == [
        (1, "bolt", 1),
        (1, "nut", 2),
        (2, "pin", 3),
    ]
    merge_updates()
    merge_updates()
    assert to_sorted_tuples(stock.read()) == [
        (1, "bolt", 11),
        (1, "nut", 2),
        (2, "pin", 13),
    ]


def test_accumulated_deltas_are_compacted_and_their_files_removed(
    stock, frame, tmp_path
):
    for batch_id in range(15):
        stock.merge(frame([(1, "bolt", 1)], COUNTS_SCHEMA), f"delivery {batch_id}")
    stock.merge(frame([(1, "bolt", 1)], COUNTS_SCHEMA), "delivery 0")
    expected = [(1, "bolt", 16), (1, "nut", 2), (2, "pin", 3)]
    assert to_sorted_tuples(stock.read()) == expected
    assert len(stock.read().inputFiles()) < 8 and not (tmp_path / "delta=1").exists()
    stock.compact()
    assert (
        to_sorted_tuples(stock.read()) == expected
        and len(stock.read().inputFiles()) == 2
    )


def test_lookup_prunes_partitions_by_key(stock, frame):
    stock.merge(frame([(1, "bolt", 10), (2, "pin", 10)], COUNTS_SCHEMA), "delivery")
    matched_df = stock.matching(
        LookupTable(
            frame([(1, "bolt"), (9, "cap")], "shelf int, item string"),
            ["shelf", "item"],
        )
    )
    assert to_sorted_tuples(matched_df) == [(1, "bolt", 11)] and all(
        "part=1/" in path for path in matched_df.inputFiles()
    )


@pytest.mark.parametrize(
    "kind", [StreamingBinsJob, StreamingSessionsJob, StreamingStatisticsJob]
)
def test_sparse_late_readings_write_less_than_one_percent_of_rows(
    spark, tmp_path, kind
):
    readings_df = spark.sql(
        """SELECT timestamp_seconds(id * 100) AS time, id DIV 40 AS run_uuid, 'x' AS field, 1L AS robot_id,
            double(id) AS value, 'encoder' AS sensor_type FROM range(20000)"""
    )
    job_kwargs = (
        {"parts": PartitionSpec(buckets=1, key_buckets=2)}
        if kind is StreamingStatisticsJob
        else {}
    )
    job = kind(spark, str(tmp_path), POSITIONS_ONLY_CONFIG, **job_kwargs)
    job.absorb(readings_df.filter("value % 1000 <> 7"), "history")
    counts_before = count_rows_per_file(tmp_path)
    job.absorb(readings_df.filter("value % 1000 = 7"), "late")
    counts_after = count_rows_per_file(tmp_path)
    assert counts_before.items() < counts_after.items() and sum(
        counts_after.values()
    ) < 1.01 * sum(counts_before.values())


@pytest.mark.parametrize(
    "parts",
    [
        PartitionSpec(buckets=32),
        PartitionSpec(key_buckets=3),
        PartitionSpec(period=timedelta(hours=1)),
    ],
)
def test_restarted_job_rejects_changed_partition_spec(spark, frame, tmp_path, parts):
    StreamingStatisticsJob(spark, str(tmp_path), POSITIONS_ONLY_CONFIG).absorb(
        frame(make_track_readings(1)), "first"
    )
    restarted_job = StreamingStatisticsJob(
        spark, str(tmp_path), POSITIONS_ONLY_CONFIG, parts
    )
    with pytest.raises(SettingsError, match="was made with"):
        restarted_job.absorb(frame(make_track_readings(1, steps=5)), "second")
    assert to_sorted_tuples(
        restarted_job.read().select("run_uuid", "total_distance")
    ) == [(1, 6.0)]


def test_reopened_statistics_table_has_no_duplicate_keys(spark, frame, tmp_path):
    for load_id, rows in [
        ("first", make_track_readings(1) + make_track_readings(2)),
        *[("second", make_track_readings(2, 5) + make_track_readings(3))] * 2,
    ]:
        merged_df = maintenance.upsert_statistics(
            maintenance.open_statistics_table(spark, str(tmp_path)),
            frame(rows),
            load_id,
        )
    outcomes = to_sorted_tuples(
        merged_df.select("run_uuid", "total_distance", "outcome")
    )
    assert outcomes == [(1, 6.0, "kept"), (2, 12.0, "updated"), (3, 6.0, "inserted")]


def test_multi_file_table_is_replayed_in_place_regardless_of_file_age(spark, tmp_path):
    for file_index in range(3):
        write_table(
            tmp_path / "history",
            f"part-{file_index}",
            RAW_ARROW_SCHEMA,
            [make_raw_reading(file_index * SECOND)],
        )
        os.utime(
            tmp_path / "history" / f"part-{file_index}.parquet",
            (0, 1 + file_index * 10**8),
        )
    write_table(tmp_path, "late", RAW_ARROW_SCHEMA, [make_raw_reading(3 * SECOND)])
    job = StreamingSessionsJob(spark, str(tmp_path / "job"))
    replay(job, str(tmp_path / "late.parquet"), batches=1)
    replay(job, str(tmp_path / "history"))
    assert len(count_rows_per_file(tmp_path / "job" / "arrived")) == 1
    assert to_sorted_tuples(job.read().select("duration_us", "readings")) == [
        (3 * SECOND, 4)
    ]


def test_clean_ingest_keeps_duplicates_and_quarantines_invalid_readings(
    spark, deliver, tmp_path
):
    job = CleanIngestJob(spark, str(tmp_path / "job"))
    assert job.read().isEmpty()
    deliver(
        job, "first", [make_raw_reading(0, " X"), make_raw_reading(0, " X", robot=9)]
    )
    deliver(job, "second", [make_raw_reading(0, " X")])
    deliver(job)
    assert (
        to_sorted_tuples(job.read()) == [(MIDNIGHT_US, 1, "x", 1, 1.0, "encoder")] * 2
    )
    assert to_sorted_tuples(job.quarantine()) == [
        (*make_raw_reading(0, " X", robot=9), "other_robot")
    ]


def test_late_reading_merges_sessions_and_retried_batch_is_counted_once(
    spark, deliver, tmp_path
):
    job = StreamingSessionsJob(spark, str(tmp_path / "job"))
    deliver(
        job,
        "first",
        [
            make_raw_reading(0),
            make_raw_reading(2 * SECOND),
            make_raw_reading(3 * SECOND + 1),
        ],
    )
    assert job.read().count() == 3
    with interrupted(WriteJournal, "finish"), pytest.raises(StreamingQueryException):
        deliver(job, "second", [make_raw_reading(SECOND)])
    deliver(job)
    assert to_sorted_tuples(job.read().select("duration_us", "readings")) == [
        (0, 1),
        (2 * SECOND, 3),
    ]


@pytest.mark.parametrize("at_call", [2, 3], ids=["before_legs", "before_statistics"])
def test_late_bin_updates_distance_after_partial_batch_failure(
    spark, deliver, tmp_path, at_call
):
    job = StreamingStatisticsJob(spark, str(tmp_path / "job"), POSITIONS_ONLY_CONFIG)
    deliver(
        job,
        "first",
        make_position_readings(0, 0.0) + make_position_readings(4 * DAY, 1.0),
    )
    assert to_sorted_tuples(job.read().select("total_distance")) == [(1.0,)]
    with interrupted(MergeTable, "merge", at_call), pytest.raises(
        StreamingQueryException
    ):
        deliver(job, "second", make_position_readings(2 * DAY, 5.0))
    deliver(job)
    assert to_sorted_tuples(
        job.read().select("total_runtime_us", "total_distance")
    ) == [(4 * DAY, 9.0)]


def test_late_bin_rewrites_only_partitions_of_adjacent_bins(spark, deliver, tmp_path):
    def deliver_and_get_rewritten_hours(name: str, rows: list[tuple]) -> list[int]:
        files_before = set(
            (tmp_path / "job" / "derived").glob("run_uuid=*/*/*.parquet")
        )
        deliver(job, name, rows)
        partition_ids = [
            int(path.parent.name.removeprefix("piece="))
            for path in files_before
            if not path.exists()
        ]
        return [
            partition_id // 6 - MIDNIGHT_US // HOUR for partition_id in partition_ids
        ]

    job = StreamingFeaturesJob(spark, str(tmp_path / "job"), POSITIONS_ONLY_CONFIG)
    offsets_us = 0, HOUR, HOUR + 2 * SECOND, 3 * HOUR + 2 * SECOND
    deliver(
        job,
        "first",
        [
            row
            for offset_us in offsets_us
            for row in make_position_readings(offset_us, 0.0)
        ]
        + make_position_readings(0, 0.0, run=2),
    )
    assert deliver_and_get_rewritten_hours(
        "at_the_end", make_position_readings(5 * HOUR + 2 * SECOND, 4.0 * HOUR / MS)
    ) == [3]
    assert deliver_and_get_rewritten_hours(
        "inside_a_piece", make_position_readings(HOUR + SECOND, 0.0)
    ) == [1]
    velocities = to_sorted_tuples(
        job.read().filter("run_uuid = 1").select("time", "vx_1")
    )
    assert [vx for _, vx in velocities] == [None, 0.0, 0.0, 0.0, 1.0, None]


def test_batch_without_valid_readings_leaves_output_unchanged(spark, deliver, tmp_path):
    job = StreamingFeaturesJob(spark, str(tmp_path / "job"), POSITIONS_ONLY_CONFIG)
    deliver(job, "first", make_position_readings(0, 3.0))
    deliver(job, "second", [make_raw_reading(0, robot=9)])
    assert to_sorted_tuples(job.read().select("run_uuid", "x_1")) == [(1, 3.0)]


def test_batch_does_not_read_files_of_other_runs(spark, deliver, tmp_path):
    job = StreamingStatisticsJob(spark, str(tmp_path / "job"), POSITIONS_ONLY_CONFIG)
    deliver(
        job,
        "first",
        make_position_readings(0, 0.0) + make_position_readings(SECOND, 1.0),
    )
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "job").rglob("*.parquet")
    }
    # Deliberately corrupt the existing files so that any batch that reads them fails.
    for path in original_contents:
        path.write_text("unreadable")
    deliver(
        job,
        "second",
        make_position_readings(DAY, 0.0, run=2)
        + make_position_readings(DAY + SECOND, 2.0, run=2),
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert to_sorted_tuples(job.read().select("run_uuid", "total_distance")) == [
        (1, 1.0),
        (2, 2.0),
    ]


def test_gateway_quality_job_alerts_for_each_batch_with_dropped_messages(
    spark, frame, tmp_path
):
    alerts = []
    job = GatewayQualityJob(
        spark, str(tmp_path), alert=lambda message, dropped: alerts.append(dropped)
    )
    valid_payload = json.dumps(dict(zip(RAW_ARROW_SCHEMA.names, make_raw_reading(0))))
    for batch_id, payloads in enumerate([[valid_payload, "{}", None], [valid_payload]]):
        job.absorb(
            frame(
                [(1, MIDNIGHT_US, "North", payload) for payload in payloads],
                MESSAGE_SCHEMA,
            ),
            f"batch {batch_id}",
        )
    assert alerts == [2]
    assert to_sorted_tuples(job.read()) == [("North", MIDNIGHT_US, 4, 1, 1, 2, 0, True)]

"""Test the batch job's on-disk output, including after reruns and interruptions."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from presstrace.config import Config
from presstrace.jobs import maintenance
from presstrace.jobs.batch import run_batch
from presstrace.jobs.deliveries import load_deliveries
from presstrace.operators.quality import ALERT_LOGGER, get_valid_rows, classify_readings
from presstrace.schema import RAW_READING_SCHEMA, SchemaError
from presstrace.sinks import parquet
from presstrace.sinks.journal import WriteJournal
from presstrace.sinks.outputs import Outputs
from tests.awkward import MIDNIGHT_US, MS, make_raw_reading, make_track_readings
from tests.compare import to_sorted_tuples, assert_same_rows
from tests.failures import SimulatedCrash, interrupted


def files(directory: Path, pattern: str = "*") -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob(pattern)
        if path.is_file()
    }


def get_total_distances(outputs: Outputs) -> list[tuple]:
    return to_sorted_tuples(
        outputs.query("SELECT run_uuid, total_distance FROM statistics")
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(
        spark, Config(robots=(1,), fields=("x", "y", "z")).stored_in(str(tmp_path))
    )


def test_load_partitions_by_run_and_reports_dropped_rows(
    spark, frame, outputs, tmp_path
):
    alerts = []
    config = replace(outputs.config, quarantine_path=str(tmp_path / "quarantine"))
    report = run_batch(
        frame(make_track_readings(1) + make_track_readings(2, robot=9)),
        config,
        alert=lambda message, count: alerts.append(count),
    )
    assert report.written == ("derived", "statistics")
    assert (report.counts["other_robot"], report.counts["rows_kept"]) == (9, 9)
    assert alerts == [9] and spark.read.parquet(config.quarantine_path).count() == 9
    assert (
        dict(outputs.statistics.read(merge_schema=True).dtypes)["run_uuid"] == "bigint"
    )
    assert (
        dict(spark.read.parquet(config.statistics_path).dtypes)["total_runtime"]
        == "interval day to second"
    )
    [parquet_file] = files(tmp_path / "derived" / "run_uuid=1", "*.parquet")
    column_meta = pq.read_metadata(parquet_file).row_group(0).column(0)
    assert (
        column_meta.path_in_schema == "time"
        and column_meta.statistics.has_min_max
        and column_meta.compression != "UNCOMPRESSED"
    )


def test_extra_columns_with_internal_names_are_loaded_and_quarantined_unchanged(
    spark, frame, outputs, tmp_path
):
    extra_columns = {
        "outcome": "Good Part",
        "delivered": "Monday",
        "_delivered": "twice",
        "load_no": "seven",
    }
    raw_df = frame([*make_track_readings(1), make_raw_reading(0, robot=9)]).withColumns(
        {name: F.lit(value) for name, value in extra_columns.items()}
    )
    run_batch(
        raw_df,
        replace(outputs.config, quarantine_path=str(tmp_path / "quarantine")),
        only=["statistics"],
    )
    assert get_total_distances(outputs) == [(1, 6.0)]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("load_no")
    assert quarantined_df.columns[6:] == [
        "outcome",
        "delivered",
        "_delivered",
        "_load_no",
        "_outcome",
    ]
    assert to_sorted_tuples(quarantined_df) == [
        (*make_raw_reading(0, robot=9), *extra_columns.values(), "other_robot")
    ]
    assert get_valid_rows(classify_readings(raw_df)).select(*extra_columns).first() == (
        "good_part",
        "monday",
        "twice",
        "seven",
    )


def test_load_with_diagnostics_scans_source_once_and_caches_one_rdd(
    spark, frame, outputs
):
    rows = [*make_track_readings(1), make_raw_reading(30 * MS, "x")]
    rows_read = spark.sparkContext.accumulator(0)
    cached_rdd_counts = []
    original_append = parquet.append

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def append_spy(*args, **kwargs):
        cached_rdd_counts.append(
            len(spark._jsc.getPersistentRDDs()) - initial_rdd_count
        )
        original_append(*args, **kwargs)

    initial_rdd_count = len(spark._jsc.getPersistentRDDs())
    with mock.patch.object(parquet, "append", append_spy):
        reports = run_batch(
            frame(rows).mapInArrow(count_rows, RAW_READING_SCHEMA),
            outputs.config,
            diagnostics=True,
        ).diagnostics
    assert to_sorted_tuples(reports["coverage"]) == [(1, 1, 4, 3, 3, 0)]
    assert to_sorted_tuples(reports["null_profile"]) == [(1, 1, 4, 0.5, 3)]
    assert (
        rows_read.value == len(rows)
        and cached_rdd_counts == [1, 1]
        and get_total_distances(outputs) == [(1, 6.0)]
    )


def test_query_refreshes_file_listing_only_after_load(frame, outputs):
    with mock.patch.object(parquet, "read", wraps=parquet.read) as read_spy:
        for run in (1, 2):
            run_batch(
                frame(make_track_readings(run)), outputs.config, only=["statistics"]
            )
            assert (
                len(get_total_distances(outputs))
                == len(get_total_distances(outputs))
                == read_spy.call_count
                == run
            )


def test_unconfigured_robot_columns_require_merge_schema(frame, outputs):
    run_batch(
        frame(make_track_readings(1, robot=3)),
        replace(outputs.config, robots=(1, 3)),
        only=["derived"],
    )
    assert "x_3" not in outputs.query("SELECT * FROM derived").columns
    assert to_sorted_tuples(
        outputs.query("SELECT sum(x_3) FROM derived", merge_schema=True)
    ) == [(3.0,)]


def test_writes_nothing_without_valid_rows(frame, outputs, tmp_path, caplog):
    assert (
        run_batch(frame(make_track_readings(1, robot=9)), outputs.config).written == ()
    )
    assert not files(tmp_path) and "no valid reading" in caplog.text
    assert (
        get_total_distances(outputs) == []
        and outputs.derived.read(merge_schema=True).isEmpty()
    )


def test_rejects_source_with_invalid_schema(frame, outputs):
    raw_df = frame(
        [],
        "time bigint, run_uuid bigint, field string, robot_id bigint, sensorType string",
    )
    with pytest.raises(SchemaError, match="wrong type: time; missing columns: value"):
        run_batch(raw_df, outputs.config)


def test_append_keeps_existing_files_and_replace_overwrites_only_loaded_runs(
    frame, outputs, tmp_path
):
    run_batch(frame(make_track_readings(1) + make_track_readings(2)), outputs.config)
    initial_files = files(tmp_path, "*.parquet")
    run_batch(frame(make_track_readings(2, steps=4)), outputs.config)
    assert initial_files.items() < files(tmp_path).items()
    assert get_total_distances(outputs) == [(1, 6.0), (2, 6.0), (2, 9.0)]

    run_batch(frame(make_track_readings(2, steps=5)), outputs.config, replace=True)
    assert {
        path.parent.name for path, _ in initial_files.items() & files(tmp_path).items()
    } == {"run_uuid=1"}
    files_before_read = files(tmp_path)
    assert get_total_distances(outputs) == [(1, 6.0), (2, 12.0)]
    audit_df = maintenance.reconcile_statistics(outputs).select(
        "run_uuid", "bins", "status"
    )
    assert to_sorted_tuples(audit_df) == [(1, 3, "ok"), (2, 5, "ok")]
    assert files(tmp_path) == files_before_read


def test_uncommitted_write_is_invisible_and_restart_completes_load(
    frame, outputs, tmp_path
):
    raw_df = frame(make_track_readings(1))
    with interrupted(WriteJournal, "finish", at_call=2), pytest.raises(SimulatedCrash):
        run_batch(raw_df, outputs.config, load="monday/early shift")
    assert (
        files(tmp_path / "statistics", "*.parquet")
        and get_total_distances(outputs) == []
    )

    assert run_batch(raw_df, outputs.config, load="monday/early shift").written == (
        "statistics",
    )
    assert (
        get_total_distances(outputs) == [(1, 6.0)]
        and outputs.derived.read().count() == 3
    )

    files_after_commit = files(tmp_path)
    assert run_batch(raw_df, outputs.config, load="monday/early shift").written == ()
    assert files(tmp_path) == files_after_commit


def test_deduplication_is_idempotent_and_leaves_source_unchanged(
    spark, frame, outputs, tmp_path
):
    for steps in (4, 3):
        run_batch(
            frame(make_track_readings(1, steps)), outputs.config, only=["derived"]
        )
    source_files = files(tmp_path / "derived")
    first_target, second_target = (
        Outputs(spark, outputs.config.stored_in(str(tmp_path / name)))
        for name in ("once", "twice")
    )
    deduped_df = maintenance.deduplicate_derived(outputs, first_target)
    latest_rows = [(0.0, None, 2), (1.0, 0.1, 2), (2.0, None, 2), (3.0, None, 1)]
    assert to_sorted_tuples(deduped_df.select("x_1", "vx_1", "copies")) == latest_rows
    assert_same_rows(
        maintenance.deduplicate_derived(first_target, second_target), deduped_df
    )
    assert files(tmp_path / "derived") == source_files
    with pytest.raises(ValueError, match="path of its own"):
        maintenance.deduplicate_derived(outputs, outputs)


def test_deliveries_are_stored_separately_with_per_delivery_alerts(
    frame, outputs, tmp_path
):
    deliveries = {
        1: make_track_readings(7),
        2: make_track_readings(7, steps=2) + [make_raw_reading(0, value=None)],
        3: make_track_readings(7, robot=9),
    }
    delivery_rows = [
        (delivery_id, *row) for delivery_id, rows in deliveries.items() for row in rows
    ]
    raw_df = frame(delivery_rows, f"delivery_id bigint, {RAW_READING_SCHEMA}")

    driver_alerts = []

    def record_alert(message: str, dropped: int) -> None:
        driver_alerts.append(dropped)
        (tmp_path / f"alert-{dropped}").write_text(message)

    log_df = load_deliveries(
        raw_df, outputs.config, str(tmp_path / "log"), alert=record_alert
    )
    assert to_sorted_tuples(log_df) == [
        (1, 9, 0, "loaded", 3, 1),
        (2, 7, 1, "loaded", 2, 1),
        (3, 9, 9, "empty", 0, 0),
    ]
    assert get_total_distances(outputs) == [(7, 3.0), (7, 6.0)]
    assert to_sorted_tuples(
        outputs.derived.read(merge_schema=True).groupBy("delivery_id").count()
    ) == [(1, 3), (2, 2)]
    assert sorted(path.name for path in tmp_path.glob("alert-*")) == [
        "alert-1",
        "alert-10",
        "alert-9",
    ]
    assert "nothing is stored" in (
        tmp_path / "alert-9"
    ).read_text() and driver_alerts == [10]


def test_load_recovers_from_eviction_of_cached_bins(spark, frame, outputs):
    evicted_rdd_ids = []

    def evict_cached_blocks(message: str, dropped: int) -> None:
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)

    run_batch(
        frame(make_track_readings(1) + make_track_readings(2, robot=9)),
        outputs.config,
        alert=evict_cached_blocks,
    )
    assert (
        evicted_rdd_ids
        and get_total_distances(outputs) == [(1, 6.0)]
        and outputs.derived.read().count() == 3
    )


def test_identical_concurrent_loads_each_write_all_rows(
    spark, frame, outputs, tmp_path
):
    raw_df = frame(make_track_readings(1))

    def run_load(index: int) -> list[tuple]:
        config = outputs.config.stored_in(str(tmp_path / str(index)))
        run_batch(raw_df, config)
        return to_sorted_tuples(
            Outputs(spark, config).query(
                "SELECT count(*) FROM derived JOIN statistics USING (run_uuid)"
            )
        )

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run_load, range(4))) == [[(3,)]] * 4


def test_alert_falls_back_to_alert_logger_without_hook(frame, outputs, caplog):
    run_batch(frame([make_raw_reading(0, robot=9)]), outputs.config)
    assert [
        record.levelname for record in caplog.records if record.name == ALERT_LOGGER
    ] == ["ERROR"]


def test_sql_and_time_range_queries_filter_by_run(frame, outputs):
    run_batch(
        frame(make_track_readings(1) + make_track_readings(2, steps=4)), outputs.config
    )
    assert to_sorted_tuples(
        outputs.query(
            "SELECT run_uuid, total_distance FROM statistics", runs=[2, 2, 99]
        )
    ) == [(2, 9.0)]
    start_time, end_time = (
        F.timestamp_micros(F.lit(MIDNIGHT_US + offset)) for offset in (0, 20 * MS)
    )
    assert to_sorted_tuples(
        outputs.derived_between(start_time, end_time, runs=[1]).select(
            "run_uuid", "x_1"
        )
    ) == [(1, 1.0), (1, 2.0)]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE statistics SELECT * FROM statistics",
        "WITH copy AS (SELECT * FROM derived) INSERT INTO derived SELECT * FROM copy",
        "DROP VIEW derived",
    ],
)
def test_query_rejects_dml_and_ddl(outputs, statement):
    with pytest.raises(ParseException):
        outputs.query(statement)

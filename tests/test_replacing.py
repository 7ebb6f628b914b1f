"""Tests that replacing, repairing and compacting stored runs never lose or duplicate rows, even if interrupted."""

from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from presstrace.config import Config
from presstrace.files import SharedPath
from presstrace.jobs import maintenance
from presstrace.jobs.batch import run_batch
from presstrace.jobs.compaction import compact_derived
from presstrace.sinks.journal import WriteJournal
from presstrace.sinks.outputs import Outputs
from tests.awkward import DAY, MS, make_raw_reading, make_track_readings
from tests.compare import to_sorted_tuples
from tests.failures import SimulatedCrash, interrupted
from tests.test_batch_job import get_total_distances, files

# The journal makes the first two move_to calls. The third moves a run's old partition out, and the fourth moves the new one in.
CRASH_POINTS = {
    "before_it_has_finished": (WriteJournal, "finish", 1),
    "before_any_folder_moved": (SharedPath, "move_to", 3),
    "while_a_run_has_no_folder": (SharedPath, "move_to", 4),
    "between_two_runs": (SharedPath, "move_to", 5),
}


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(
        spark, Config(robots=(1,), fields=("x", "y", "z")).stored_in(str(tmp_path))
    )


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_interrupted_replacement_is_atomic(spark, frame, outputs, stop):
    def replace_runs():
        run_batch(
            frame(make_track_readings(1, 4) + make_track_readings(2, 5)),
            outputs.config,
            "again",
            replace=True,
            only=["statistics"],
        )

    old_distances = [(1, 6.0), (2, 6.0), (3, 6.0)]
    new_distances = [(1, 9.0), (2, 12.0), (3, 6.0)]
    run_batch(
        frame(make_track_readings(1) + make_track_readings(2) + make_track_readings(3)),
        outputs.config,
        only=["statistics"],
    )
    with interrupted(*CRASH_POINTS[stop]), pytest.raises(SimulatedCrash):
        replace_runs()
    assert get_total_distances(outputs) == (
        old_distances if stop == "before_it_has_finished" else new_distances
    )
    replace_runs()
    direct_read_df = spark.read.parquet(outputs.config.statistics_path).select(
        "run_uuid", "total_distance"
    )
    assert (
        get_total_distances(outputs)
        == to_sorted_tuples(direct_read_df)
        == new_distances
    )


def test_replacing_date_partitioned_run_drops_dates_missing_from_new_load(
    spark, frame, outputs
):
    partitioned_outputs = Outputs(spark, replace(outputs.config, by_date=True))
    run_batch(
        frame(
            [make_raw_reading(day * DAY, run=run) for day in (0, 1) for run in (1, 2)]
        ),
        partitioned_outputs.config,
        only=["derived"],
    )
    run_batch(
        frame([make_raw_reading(DAY, value=7.0)]),
        partitioned_outputs.config,
        replace=True,
        only=["derived"],
    )
    assert to_sorted_tuples(
        partitioned_outputs.derived.read().select("run_uuid", "x_1")
    ) == [(1, 7.0), (2, 1.0), (2, 1.0)]


def test_repair_handles_changed_interior_bin_and_skips_unchanged_runs(
    frame, outputs, tmp_path
):
    run_batch(
        frame(
            make_track_readings(1)
            + make_track_readings(2)
            + [make_raw_reading(0, run=3)]
        ),
        outputs.config,
    )
    run_batch(
        frame([*make_track_readings(1), make_raw_reading(11 * MS, "x", 5.0)]),
        outputs.config,
        replace=True,
        only=["derived"],
    )
    assert {
        status
        for (status,) in to_sorted_tuples(
            maintenance.reconcile_statistics(outputs).select("status")
        )
    } == {"ok"}
    files_before = files(tmp_path / "statistics", "*.parquet")
    maintenance.repair_statistics(outputs)
    # x now follows 0, 5, 2 for a distance of 8 mm; y and z still contribute 2 mm each.
    assert get_total_distances(outputs) == [(1, 12.0), (2, 6.0), (3, None)]
    assert {
        path.parent.name for path, _ in files_before.items() & files(tmp_path).items()
    } == {"run_uuid=2", "run_uuid=3"}


@pytest.mark.parametrize(
    "stop", ["before_it_has_finished", "while_a_run_has_no_folder"]
)
def test_compaction_preserves_rows_and_rewrites_only_fragmented_runs(
    frame, outputs, tmp_path, stop
):
    def read_stored_rows() -> list[tuple]:
        return to_sorted_tuples(
            outputs.derived.read(merge_schema=True, with_load_no=True)
        )

    run_batch(
        frame(
            make_track_readings(1, 9)
            + make_track_readings(2, 2)
            + make_track_readings(3, 9)
        ),
        outputs.config,
        only=["derived"],
    )
    extra_robot_config = replace(outputs.config, robots=(1, 3))
    run_batch(
        frame(make_track_readings(1, 8) + make_track_readings(2, 2, robot=3)),
        extra_robot_config,
        only=["derived"],
    )
    expected_rows = read_stored_rows()
    untouched_files = files(tmp_path / "derived" / "run_uuid=3")
    with interrupted(*CRASH_POINTS[stop]), pytest.raises(SimulatedCrash):
        compact_derived(outputs, rows_per_file=5)
    assert read_stored_rows() == expected_rows

    compact_derived(outputs, rows_per_file=5)
    assert (
        read_stored_rows() == expected_rows
        and files(tmp_path / "derived" / "run_uuid=3") == untouched_files
    )
    assert len(files(tmp_path / "derived" / "run_uuid=2", "*.parquet")) == 1
    paths = files(tmp_path / "derived" / "run_uuid=1", "*.parquet")
    times_per_file = sorted(pq.read_table(path)["time"].to_pylist() for path in paths)
    assert [len(times) for times in times_per_file] == [5, 5, 5, 2] and all(
        a[-1] <= b[0] for a, b in pairwise(times_per_file)
    )

    compacted_files = files(tmp_path)
    compact_derived(outputs, rows_per_file=5)
    assert files(tmp_path) == compacted_files

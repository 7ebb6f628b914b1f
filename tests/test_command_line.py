"""End-to-end tests for each CLI command, from arguments to printed or stored output."""

import pytest

from presstrace.cli import commands, main
from presstrace.schema import RAW_READING_SCHEMA
from tests.awkward import (
    MS,
    RAW_ARROW_SCHEMA,
    make_raw_reading,
    make_track_readings,
    write_table,
)
from tests.compare import to_sorted_tuples


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def source(tmp_path):
    """Write a source with two short runs and one invalid reading, and return its CLI options."""
    write_table(
        tmp_path / "source",
        "readings",
        RAW_ARROW_SCHEMA,
        make_track_readings(1)
        + make_track_readings(2, steps=5)
        + [make_raw_reading(0, robot=9)],
    )
    return ["--source", tmp_path / "source", "--robots", 1, "--fields", "x", "y", "z"]


def test_json_source_loads_with_config_file_and_is_queryable_by_sql(
    command, frame, tmp_path
):
    frame(make_track_readings(1) + make_track_readings(2, steps=5)).write.json(
        str(tmp_path / "source")
    )
    (tmp_path / "settings.toml").write_text(
        f'source_format = "json"\nsource_schema = "{RAW_READING_SCHEMA}"\nrobots = [1]\n'
    )
    path_args = [
        "--config",
        tmp_path / "settings.toml",
        "--source",
        tmp_path / "source",
        "--output",
        tmp_path,
    ]
    assert "bin_width_ms=10.0" in command("bin-width", *path_args, "--fields", "x")
    assert "wrotederivedandstatistics" in command(
        "run", *path_args, "--bin-width-ms", 20
    )
    count_query = (
        "SELECT count(*) FROM derived_per_robot WHERE run_uuid = 2 AND robot_id = 1"
    )
    assert "|3|" in command("sql", count_query, *path_args)


def test_late_readings_are_assessed_appended_reconciled_and_deduplicated(
    command, source, tmp_path
):
    write_table(
        tmp_path / "late",
        "readings",
        RAW_ARROW_SCHEMA,
        [make_raw_reading(30 * MS, axis, 5.0) for axis in "xyz"],
    )
    late_args = ["--late", tmp_path / "late"]
    output_args = ["--output", tmp_path / "output"]
    command("run", *source, *output_args)
    assert "|1|1|changed|3|1|0|" in command("impact", *source, *late_args)
    command(
        "run", *source, *output_args, *late_args, "--load", "late", "--only", "derived"
    )
    assert "stale" in command("reconcile", *source, *output_args)
    assert "wrotestatistics" in command(
        "run", *source, *output_args, *late_args, "--load", "late"
    )
    command("dedup", *source, *output_args, "--into", tmp_path / "clean")
    summary_query = "SELECT count(*), sum(total_distance) FROM statistics"
    assert "|1|15.0|" in command(
        "sql", summary_query, "--output", tmp_path / "clean", "--runs", 1
    )


def test_reconcile_repairs_missing_statistics_from_features(command, source, tmp_path):
    output_args = ["--output", tmp_path / "output"]
    command("run", *source, *output_args, "--only", "derived")
    assert "missing" not in command("reconcile", *source, *output_args, "--repair")
    assert "|18.0|" in command(
        "sql", "SELECT sum(total_distance) FROM statistics", *output_args
    )


def test_run_prints_diagnostics_and_appended_loads_are_compacted(
    command, source, tmp_path
):
    output_args = ["--output", tmp_path / "output"]
    assert "coverage" not in command("run", *source, *output_args, "--only", "derived")
    stdout = command("run", *source, *output_args, "--only", "derived", "--diagnostics")
    assert "|2|1|5|5|5|0|" in stdout and "|2|1|5|0.0|5|" in stdout
    command("compact", *source, *output_args)
    assert (
        len(list((tmp_path / "output" / "derived").glob("run_uuid=*/*.parquet"))) == 2
    )


def test_upsert_reports_inserted_and_updated_counts(command, source, tmp_path):
    assert "|inserted|2|" in command(
        "upsert", *source, "--table", tmp_path / "table", "--load", "first"
    )
    assert "|updated|2|" in command(
        "upsert", *source, "--table", tmp_path / "table", "--load", "second"
    )


def test_quality_audit_calls_alert_hook(command, source, tmp_path):
    stdout = command(
        "quality",
        *source,
        "--quarantine",
        tmp_path / "dropped",
        "--alert",
        "builtins:print",
    )
    assert "1readingsfailed" in stdout and "|25|1|0|0|0|0|1|24|true|false|" in stdout


@pytest.mark.parametrize("report", commands.PROFILES)
def test_every_profile_can_be_saved(spark, command, awkward_dir, tmp_path, report):
    command(
        "profile",
        report,
        "--source",
        f"{awkward_dir}/sensor_readings.parquet",
        "--save",
        tmp_path / "report",
    )
    assert not spark.read.parquet(str(tmp_path / "report")).isEmpty()


def test_deliveries_are_logged(command, awkward_dir, tmp_path):
    path_args = [
        "--source",
        f"{awkward_dir}/late_readings.parquet",
        "--output",
        tmp_path,
        "--log",
        tmp_path / "log",
    ]
    stdout = command("deliveries", *path_args, "--fields", "x")
    assert (stdout.count("loaded"), stdout.count("empty")) == (4, 1)


def test_ingested_csv_files_can_be_used_as_batch_source(command, tmp_path):
    lines = [
        "Time,Run UUID,field,robot id,value,sensorType",
        *(",".join(map(str, row)) for row in make_track_readings(1)),
    ]
    (tmp_path / "exports" / "week 1").mkdir(parents=True)
    (tmp_path / "exports" / "week 1" / "sound.csv").write_text("\n".join(lines))
    (tmp_path / "exports" / "other.csv").write_text("name,shift\n")
    stdout = command(
        "ingest", "csv", "--source", tmp_path / "exports", "--folder", tmp_path / "in"
    )
    assert "readings:9" in stdout and "rejected_files:1" in stdout
    valid_readings_dir = tmp_path / "in" / "readings" / "outcome=kept"
    assert "rows_kept:9" in command(
        "run",
        "--source",
        valid_readings_dir,
        "--output",
        tmp_path,
        "--only",
        "statistics",
    )


def test_trained_model_scores_new_runs(spark, command, awkward_dir, source, tmp_path):
    training_args = ["--source", f"{awkward_dir}/sensor_readings.parquet"]
    command(
        "train",
        *training_args,
        "--inspections",
        f"{awkward_dir}/run_inspections.parquet",
        "--model",
        tmp_path / "model",
    )
    command(
        "predict",
        *source[:2],
        "--model",
        tmp_path / "model",
        "--save",
        tmp_path / "scores",
    )
    scores = to_sorted_tuples(spark.read.parquet(str(tmp_path / "scores")))
    assert [run for run, probability in scores if 0 <= probability <= 1] == [1, 2]


def test_stream_processes_available_data_and_stops(spark, command, source, tmp_path):
    command(
        "stream", "sessions", *source, "--folder", tmp_path / "job", "--key-buckets", 2
    )
    sessions_df = spark.read.parquet(str(tmp_path / "job" / "sessions"))
    assert to_sorted_tuples(sessions_df.select("run_uuid", "readings")) == [
        (1, 9),
        (2, 15),
    ]


def test_report_runs_catalog_query_by_name(command, awkward_dir):
    assert "|clean|time|ok|" in command(
        "report", "schema_check", "--tables", awkward_dir, "--show", 24
    )


def test_missing_setting_exits_with_setting_name(command, source):
    with pytest.raises(SystemExit, match="derived_path is not set"):
        command("run", *source)

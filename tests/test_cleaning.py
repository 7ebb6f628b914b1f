import math
from datetime import datetime

import pytest

from presstrace.jobs.ingest import audit_quality, ingest_csv, ingest_messages
from presstrace.operators.cleaning import clean, normalise, enforce_not_null
from presstrace.plans.tables import table
from presstrace.schema import SchemaError
from presstrace.session import temporary_settings
from presstrace.sources.csv_files import read_files
from presstrace.sources.readings import cast_readings
from tests.awkward import HOUR, MIDNIGHT_US, MINUTE, make_raw_reading
from tests.compare import to_sorted_tuples, assert_same_rows

# The unparseable timestamps are synthetic test data.
TIMESTAMP_CASES = {
    "2025-11-02": 0,
    "2025-11-02T00:00:00Z": 0,
    "  2025-11-02 00:00:00.5 ": 500_000,
    "2025-11-02T00:00:00.123456999Z": 123_456,
    "2025-11-02T05:30:00+05:30": 0,
    "2025-11-01T17:00:00-07:00": 0,
    "2025-11-02 01:30:00": HOUR + 30 * MINUTE,
    "2025-11-02T01:30:00-05:00": 6 * HOUR + 30 * MINUTE,
    "2025-02-30T00:00:00Z": None,
    "2025-11-02T25:00:00Z": None,
    "2025-11-02t00:00:00z": None,
    "2025-11-2": None,
    "2025": None,
    "2025-11-02T00:00:00 UTC": None,
    "2025-11-02\n": None,
    "now": None,
    "": None,
}


def test_parses_timestamps_as_iso_8601_in_utc(frame):
    parsed_df = cast_readings(
        frame([(text, text) for text in TIMESTAMP_CASES], "text string, time string")
    )
    assert dict(to_sorted_tuples(parsed_df)) == {
        text: None if offset is None else MIDNIGHT_US + offset
        for text, offset in TIMESTAMP_CASES.items()
    }


def test_timestamp_ntz_is_treated_as_utc_and_timestamp_is_unchanged(frame):
    assert to_sorted_tuples(
        cast_readings(frame([(datetime(2025, 11, 2),)], "time timestamp_ntz"))
    ) == [(MIDNIGHT_US,)]
    assert to_sorted_tuples(
        cast_readings(frame([(MIDNIGHT_US,)], "time timestamp"))
    ) == [(MIDNIGHT_US,)]


def test_float_run_ids_are_truncated_or_cast_to_null(frame):
    run_ids = [7.75, -7.75, -(2.0**63), 2.0**63, 1e20, math.nan, math.inf]
    cast_df = cast_readings(
        frame(list(enumerate(run_ids)), "place int, run_uuid double")
    )
    assert [run_id for _, run_id in to_sorted_tuples(cast_df)] == [
        7,
        -7,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_normalises_string_values_and_column_names(frame):
    df = normalise(
        frame(
            [("  Load  Cell\t", " É ", None)],
            "` Sensor Kind` string, `A.b` string, note string",
        )
    )
    assert df.columns == ["sensor_kind", "a.b", "note"]
    assert [tuple(row) for row in df.collect()] == [("load__cell\t", "é ", None)]


def test_rejects_column_name_collisions(frame):
    with pytest.raises(SchemaError, match="robot_id"):
        normalise(frame([(1, 2)], "robot_id int, `Robot ID` int"))


def test_enforce_not_null_drops_missing_values_and_marks_columns_non_nullable(frame):
    df = enforce_not_null(
        frame([(1, 2.0), (2, None), (3, math.nan), (None, 4.0)], "id int, load double"),
        ["load"],
    )
    assert to_sorted_tuples(df) == [(1, 2.0), (None, 4.0)]
    assert [field.nullable for field in df.schema] == [True, False]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(cast_readings(table(spark, awkward_dir)))
    assert_same_rows(clean(cast_readings(cleaned_df)), cleaned_df)


def test_audit_quarantines_rows_unchanged_and_alerts(spark, frame, tmp_path, caplog):
    alerts = []
    raw_df = frame(
        [
            make_raw_reading(0),
            ("never", None, " X ", 9, None, "Load Cell"),
            ("never", None, " X ", 1, None, None),
        ]
    )
    report_df = audit_quality(
        raw_df,
        str(tmp_path / "quarantine"),
        alert=lambda message, count: alerts.append(count),
    )
    assert to_sorted_tuples(report_df) == [(3, 1, 1, 0, 0, 0, 2, 1, True, False)]
    assert alerts == [2] and "2 readings" in caplog.text
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("never", None, " X ", 1, None, None, "bad_time"),
        ("never", None, " X ", 9, None, "Load Cell", "other_robot"),
    ]


def test_audit_reports_zero_counts_for_empty_input(frame, tmp_path):
    report_df = audit_quality(
        frame([]), str(tmp_path / "quarantine"), alert=pytest.fail
    )
    assert to_sorted_tuples(report_df) == [(0, 0, 0, 0, 0, 0, 0, 0, False, True)]


def test_malformed_payloads_are_quarantined_with_message_id(frame, tmp_path):
    # The malformed payloads are synthetic test data.
    malformed = [
        None,
        "PING",
        '{"value": 1',
        "{'value': 1}",
        '{"value": 1,}',
        '{"value": NaN}',
        "{} {}",
        "[{}]",
    ]
    malformed += [
        '{"value": 1},"a":1',
        '{"value": 1},"complete":true} junk',
        'null,"reading":{"value": 1}',
    ]
    messages_df = frame(
        [*enumerate(malformed), (99, '{"robot_id": "Left"}')],
        "message_id bigint, payload string",
    )
    result = ingest_messages(messages_df, str(tmp_path))
    expected = [
        (message_id, payload, "malformed")
        for message_id, payload in enumerate(malformed)
    ]
    assert to_sorted_tuples(result.quarantine) == [
        *expected,
        (99, '{"robot_id": "Left"}', "other_robot"),
    ]
    assert result.readings.isEmpty()


def test_ingest_csv_rejects_invalid_files_and_quarantines_invalid_lines(
    spark, awkward_dir, tmp_path
):
    result = ingest_csv(table(spark, awkward_dir, "csv_exports"), str(tmp_path))
    assert to_sorted_tuples(result.rejected_files.select("file_id", "problem")) == [
        (3, "repeated column name"),
        (4, "missing columns: robot_id, value"),
        (6, "empty file"),
        (7, "empty file"),
    ]
    assert to_sorted_tuples(
        result.quarantine.select("file_id", "line_no", "outcome")
    ) == [
        (0, 3, "wrong_cell_count"),
        (0, 4, "wrong_cell_count"),
        (0, 5, "other_robot"),
        (2, 3, "null_run"),
        (2, 4, "bad_value"),
        (2, 5, "null_field"),
        (2, 6, "bad_value"),
    ]
    assert to_sorted_tuples(result.readings.filter("file_id = 1")) == [
        (1, MIDNIGHT_US, 5, "f_x", 2, 2000.0, 'a_"b",_c')
    ]


def test_large_csv_is_read_in_chunks_preserving_header_and_line_numbers(
    spark, tmp_path
):
    # The files, including their malformed lines, are synthetic test data.
    lines = [
        "value,time,run_uuid,field,robot_id",
        *(f"{line_no},2025-11-02,1,x,1" for line_no in range(2, 301)),
    ]
    lines[149], lines[299] = "", "too,short"
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "long.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "exports" / "other.csv").write_text("name,shift\n" * 300)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        chunks_df = read_files(spark, str(tmp_path / "exports"), section_lines=20)
    assert all(
        content.count("\n") <= 21
        for (content,) in chunks_df.select("content").collect()
    )
    result = ingest_csv(chunks_df, str(tmp_path / "stored"))
    assert to_sorted_tuples(result.readings.select("value")) == [
        (line_no,) for line_no in range(2, 300) if line_no != 150
    ]
    assert to_sorted_tuples(result.quarantine.select("line_no", "line")) == [
        (150, ""),
        (300, "too,short"),
    ]
    assert result.rejected_files.count() == 1

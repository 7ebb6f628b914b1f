"""Tests for selecting runs to reprocess and assessing the impact of late-arriving readings."""

from presstrace.config import Config
from presstrace.jobs.late_data import assess_late_data_impact, get_readings_to_reprocess
from presstrace.schema import RAW_READING_SCHEMA
from tests.awkward import MIDNIGHT_US, MS, make_raw_reading, make_track_readings
from tests.compare import to_sorted_tuples


def test_reprocessing_selects_entire_run_and_ignores_null_run_ids(frame):
    history_df = frame(
        make_track_readings(1)
        + make_track_readings(2)
        + [make_raw_reading(0, run=None)]
    )
    late_df = frame([make_raw_reading(50 * MS, run=2), make_raw_reading(0, run=None)])
    assert to_sorted_tuples(get_readings_to_reprocess(history_df, late_df)) == sorted(
        [*make_track_readings(2), make_raw_reading(50 * MS, run=2)]
    )


def test_float_run_ids_match_on_stored_integer_id(frame):
    float_id_schema = RAW_READING_SCHEMA.replace("run_uuid bigint", "run_uuid double")
    history_df = frame(
        [
            make_raw_reading(0, run=7.0),
            make_raw_reading(10 * MS, run=7.75),
            make_raw_reading(0, run=8.0),
        ],
        float_id_schema,
    )
    for late_df in (
        frame([make_raw_reading(20 * MS, run=7.5)], float_id_schema),
        frame([make_raw_reading(20 * MS, run=7)]),
    ):
        assert to_sorted_tuples(
            get_readings_to_reprocess(history_df, late_df)
        ) == sorted(make_raw_reading(ms * MS, run=7) for ms in (0, 10, 20))


def test_reprocessing_supports_renamed_columns_and_typed_timestamps(frame):
    schema = "stamp timestamp, job bigint, field string, robot_id bigint, value double, sensorType string"
    history_df = frame(
        [(MIDNIGHT_US, run, "x", 1, 1.0, "encoder") for run in (1, 2)], schema
    )
    config = Config(
        renames={"stamp": "time", "job": "run_uuid", "sensorType": "sensor_type"}
    )
    combined_df = get_readings_to_reprocess(
        history_df, frame([make_raw_reading(MS, run=2)]), config
    )
    assert to_sorted_tuples(combined_df.select("time", "run_uuid")) == [
        (MIDNIGHT_US, 2),
        (MIDNIGHT_US + MS, 2),
    ]


def test_duplicate_and_superseded_readings_have_no_impact(frame):
    no_op_readings = [
        *make_track_readings(1),
        make_raw_reading(10 * MS, "x", -5.0, run=1),
    ]
    updates_and_inserts = [
        make_raw_reading(11 * MS, "x", -5.0, run=2),
        make_raw_reading(70 * MS, run=2),
    ]
    late_df = frame(
        [
            *no_op_readings,
            *updates_and_inserts,
            make_raw_reading(0, value=None, run=3),
            make_raw_reading(0, run=4),
        ]
    )
    assert to_sorted_tuples(
        assess_late_data_impact(
            frame(
                make_track_readings(1) + make_track_readings(2) + make_track_readings(3)
            ),
            late_df,
        )
    ) == [
        (1, 1, "unchanged", 10, 0, 0, None, None),
        (2, 1, "changed", 2, 1, 1, MIDNIGHT_US + 10 * MS, MIDNIGHT_US + 70 * MS),
        (4, 1, "new", 1, 1, 0, MIDNIGHT_US, MIDNIGHT_US),
    ]

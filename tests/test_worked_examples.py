"""Tests that compare query results on small inputs with values calculated by hand from each query's specification."""

import math
from pathlib import Path

import pyarrow as pa
import pytest

from presstrace.plans import features, loads, pressing, production, profiles, sensors
from tests.awkward import (
    HOUR,
    TIMESTAMP_TYPE,
    MIDNIGHT_US,
    MINUTE,
    MS,
    RAW_ARROW_SCHEMA,
    SECOND,
    micros_to_datetime,
    make_raw_reading,
    make_track_readings,
    write_table,
)
from tests.compare import to_sorted_tuples


@pytest.fixture
def answer(spark, tmp_path: Path):
    """Provide a function that runs a query on the given readings and returns the selected columns as sorted tuples."""

    def run_query(query, readings: list[tuple], *columns: str) -> list[tuple]:
        write_table(tmp_path, "sensor_readings", RAW_ARROW_SCHEMA, readings)
        return to_sorted_tuples(query(spark, str(tmp_path)).select(*columns))

    return run_query


def to_epoch_micros(offset_ms: float) -> int:
    return MIDNIGHT_US + round(offset_ms * MS)


def make_force_readings(
    offset_us: int, magnitude: float, robot: int = 1
) -> list[tuple]:
    return [
        make_raw_reading(offset_us, field, value, robot=robot)
        for field, value in (("fx", 0.0), ("fy", 0.0), ("fz", magnitude))
    ]


def test_resampling_forward_fills_and_interpolates_only_short_gaps(answer):
    values_by_time = {-10: 1.0, 0: math.inf, 20: 7.0, 130: 5.0}
    readings = [
        make_raw_reading(time * MS, "x", value)
        for time, value in values_by_time.items()
    ]
    assert answer(
        features.resample_fill_gaps,
        readings,
        "time",
        "held",
        "interpolated",
        "is_filled",
    ) == [
        (to_epoch_micros(-10), 1.0, 1.0, False),
        (to_epoch_micros(0), 1.0, 3.0, True),
        (to_epoch_micros(10), 1.0, 5.0, True),
        (to_epoch_micros(20), 7.0, 7.0, False),
        (to_epoch_micros(130), 5.0, 5.0, False),
    ]


def test_asof_join_matches_force_to_latest_position_within_50_ms(answer):
    positions = [
        make_raw_reading(-50 * MS, "x", 1.0),
        make_raw_reading(-50 * MS, "x", 2.0),
        make_raw_reading(0, "y", 3.0),
        make_raw_reading(2, "z", 4.0),
    ]
    forces = [
        make_raw_reading(0, "fx", 10.0),
        make_raw_reading(0, "fx", 11.0),
        make_raw_reading(1, "fz", 12.0),
    ]
    assert answer(
        features.force_position_asof,
        positions + forces,
        "time",
        "fx",
        "fy",
        "fz",
        "x",
        "y",
        "z",
    ) == [
        (MIDNIGHT_US, 11.0, None, None, 2.0, 3.0, None),
        (MIDNIGHT_US + 1, None, None, 12.0, None, 3.0, None),
    ]


def test_applies_calibration_effective_at_reading_time(answer, tmp_path):
    schema = {
        "calibration_id": pa.int64(),
        "robot_id": pa.int64(),
        "field": pa.string(),
        "valid_from": TIMESTAMP_TYPE,
    }
    calibrations = [
        (1, 1, "x", micros_to_datetime(MIDNIGHT_US), 100.0, 100.0),
        (2, 1, " X", micros_to_datetime(MIDNIGHT_US), 2.0, None),
        (3, 1, "x", micros_to_datetime(MIDNIGHT_US + HOUR), None, 0.5),
        (4, 2, "x", micros_to_datetime(MIDNIGHT_US - HOUR), 100.0, 100.0),
    ]
    write_table(
        tmp_path,
        "sensor_calibrations",
        schema | {"gain": pa.float64(), "bias": pa.float64()},
        calibrations,
    )
    readings = [
        make_raw_reading(time, "x", 3.0) for time in (-1, 0, HOUR - 1, HOUR, HOUR)
    ]
    assert answer(
        features.calibrated_readings, readings, "time", "calibration_id", "calibrated"
    ) == [
        (MIDNIGHT_US - 1, None, 3.0),
        (MIDNIGHT_US, 2, 6.0),
        (MIDNIGHT_US + HOUR - 1, 2, 6.0),
        *[(MIDNIGHT_US + HOUR, 3, 3.5)] * 2,
    ]


def test_pure_tone_spectrum_has_all_power_in_one_harmonic(answer):
    # A cosine of amplitude A over 32 bins has power (16 * A)^2 / 32. The third frame has too few bins and is excluded.
    amplitudes = [1.0] * 32 + [3.0] * 32 + [50.0] * 23
    readings = [
        make_raw_reading(10 * MS * j, "fz", 500 + amplitude * math.cos(math.pi * j / 4))
        for j, amplitude in enumerate(amplitudes)
    ]
    expected = [
        (k, 3.125 * k, 2, pytest.approx((8 + 72) / 2 if k == 4 else 0))
        for k in range(1, 17)
    ]
    assert (
        answer(
            pressing.force_spectrum,
            readings,
            "harmonic",
            "frequency_hz",
            "frames",
            "mean_power",
        )
        == expected
    )


def test_detects_30_ms_force_lag_between_robots(answer):
    magnitudes = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7]
    readings = []
    for step, magnitude in enumerate(magnitudes, start=-7):
        readings += make_force_readings(
            step * 10 * MS, magnitude
        ) + make_force_readings((step + 3) * 10 * MS, 2.0 * magnitude + 1, robot=2)
    assert answer(
        pressing.robot_force_lag, readings, "lag_ms", "pairs", "correlation"
    ) == [(30, 14, pytest.approx(1))]


def test_dropouts_are_gaps_over_50_ms_and_at_most_one_second(answer):
    readings = [
        make_raw_reading(time, "x")
        for time in (-SECOND - 50 * MS, -SECOND, 0, 50 * MS + 1, SECOND + 50 * MS + 2)
    ]
    readings += [
        make_raw_reading(0, "y"),
        make_raw_reading(1, "y"),
        make_raw_reading(1, "y"),
        make_raw_reading(2, "fz"),
        make_raw_reading(3, "motor temp"),
    ]
    assert answer(
        sensors.sensor_dropouts,
        readings,
        "field",
        "gap_start",
        "gap_us",
        "other_readings",
    ) == [
        ("x", MIDNIGHT_US - SECOND, SECOND, 0),
        ("x", MIDNIGHT_US, 50 * MS + 1, 3),
    ]


def test_spike_requires_ten_neighbours_and_deviation_over_ten_mads(answer):
    # The local median is 6 and the median absolute deviation (MAD) is 3, so 36 is at the threshold and 37 exceeds it.
    def make_channel_readings(field: str, middle_value: float) -> list[tuple]:
        values = [1, 2, 3, 4, 5, middle_value, 6, 7, 8, 9, 999]
        return [
            make_raw_reading(index * 30 * MINUTE, field, value)
            for index, value in enumerate(values)
        ]

    readings = make_channel_readings("x", 37.0) + make_channel_readings("y", 36.0)
    spikes = answer(
        sensors.reading_spikes,
        readings,
        "field",
        "time",
        "value",
        "local_median",
        "local_mad",
    )
    assert spikes == [("x", MIDNIGHT_US + 5 * 30 * MINUTE, 37.0, 6.0, 3.0)]


def test_time_quartiles_are_interpolated_and_rounded_down(answer):
    readings = [make_raw_reading(time) for time in (0, 0, 10, 21)]
    columns = (
        "readings",
        "first_time",
        "q1_time",
        "median_time",
        "q3_time",
        "last_time",
        "mean_time",
    )
    assert answer(profiles.profile_time, readings, *columns) == [
        (4, *(MIDNIGHT_US + n for n in (0, 0, 5, 12, 21, 7)))
    ]


def test_tool_odometer_accumulates_run_distances(answer, tmp_path):
    schema = {
        "assignment_id": pa.int64(),
        "run_uuid": pa.int64(),
        "robot_id": pa.int64(),
        "tool_code": pa.string(),
    }
    revisions = [(9, 1, "old", 0), (1, 1, "tip", 1), (2, 2, "old", 1), (3, 2, "tip", 1)]
    revisions += [(4, 3, "tip", 0), (5, 4, None, 0)]
    rows = [
        (assignment_id, run, 1, tool, 1.0, micros_to_datetime(time))
        for assignment_id, run, tool, time in revisions
    ]
    write_table(
        tmp_path,
        "run_assignments",
        schema | {"force_limit": pa.float64(), "updated_at": TIMESTAMP_TYPE},
        rows,
    )
    readings = (
        make_track_readings(1, steps=3)
        + make_track_readings(2, steps=2)
        + [make_raw_reading(-HOUR, run=3)]
        + make_track_readings(4)
    )
    columns = "tool_code", "use_no", "run_uuid", "total_distance", "odometer"
    assert answer(production.tool_odometer, readings, *columns) == [
        ("tip", 1, 3, None, 0.0),
        ("tip", 2, 1, 6.0, 6.0),
        ("tip", 3, 2, 3.0, 9.0),
    ]


def test_derivatives_are_computed_across_bins_with_null_position(answer):
    readings = [
        make_raw_reading(0, "x", 1.0),
        make_raw_reading(10 * MS, "fz"),
        make_raw_reading(20 * MS, "x", 5.0),
        make_raw_reading(40 * MS, "x", 25.0),
    ]
    assert answer(
        features.derivative_null_tolerant, readings, "time", "vx", "ax", "v"
    ) == [
        (to_epoch_micros(0), None, None, None),
        (to_epoch_micros(10), (5 - 1) / 20, None, None),
        (to_epoch_micros(20), (25 - 1) / 40, (25 - 2 * 5 + 1) / 40**2, None),
        (to_epoch_micros(40), None, None, None),
    ]


def test_recommended_bin_width_is_p90_gap_of_slowest_channel(answer):
    # The gaps between x readings are 0, 0, 1, 2, 3, 4, 5, 6 and 7 ms, then one hour.
    readings = [
        make_raw_reading(time * MS, "x")
        for time in (-10, -10, -10, -9, -7, -4, 0, 5, 11, 18, 3_600_018)
    ]
    readings += [
        make_raw_reading(0, "y"),
        make_raw_reading(6 * MS, "y"),
        make_raw_reading(0, "z"),
        make_raw_reading(0, "fx"),
        make_raw_reading(0, "fx"),
    ]
    assert answer(
        profiles.recommend_bin_width, readings, "interval_us", "channels"
    ) == [(7 * MS, 3)]


def test_diagnostics_include_tracks_without_bins(answer):
    readings = [
        *make_track_readings(1),
        make_raw_reading(0, " X", 0.0),
        make_raw_reading(0, "fz"),
    ]
    readings += [make_raw_reading(0, "motor temp", run=2), make_raw_reading(0, robot=9)]
    columns = (
        "run_uuid",
        "x",
        "y",
        "fx",
        "fz",
        "avg_null_field",
        "stored_bins",
        "total_distance",
    )
    assert answer(loads.etl_load_diagnostics, readings, *columns) == [
        (1, 4, 3, 0, 1, (2 + 3 + 3) / 3, 3, 6.0),
        (2, 0, 0, 0, 0, None, 0, None),
    ]

"""A small plant dataset with edge cases for ordering, time slicing and time zone independence.

All data, including the corrupted timestamps, payloads and files, is synthetic.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIELDS = ("x", "y", "z", "fx", "fy", "fz")
MS = 1_000
SECOND = 1_000_000
MINUTE = 60_000_000
HOUR = 3_600_000_000
DAY = 86_400_000_000
# Midnight UTC just before daylight saving time ends in New York.
MIDNIGHT_US = int(datetime(2025, 11, 2, tzinfo=UTC).timestamp()) * SECOND
LARGE_RUN_ID = 2**53 + 1

RAW_ARROW_SCHEMA = pa.schema(
    {
        "time": pa.string(),
        "run_uuid": pa.int64(),
        "field": pa.string(),
        "robot_id": pa.int64(),
        "value": pa.float64(),
        "sensorType": pa.string(),
    }
)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def micros_to_datetime(micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def make_raw_reading(
    offset_us: int,
    field: str = "x",
    value: float | None = 1.0,
    run: int | None = 1,
    robot: int | None = 1,
):
    """Build one raw reading at an offset from :data:`MIDNIGHT_US`."""
    return (
        micros_to_datetime(MIDNIGHT_US + offset_us).isoformat(),
        run,
        field,
        robot,
        value,
        "encoder",
    )


def make_track_readings(run: int, steps: int = 3, robot: int = 1) -> list[tuple]:
    """Build raw readings for a robot that moves 1 mm along each axis every 10 ms."""
    return [
        make_raw_reading(10 * MS * step, axis, float(step), run, robot)
        for step in range(steps)
        for axis in "xyz"
    ]


def make_arrow_table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(
    output_dir: Path, name: str, schema: pa.Schema | dict, rows: list[tuple]
) -> None:
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(pa.schema(schema), rows), output_dir / f"{name}.parquet"
    )


def write_plant_dataset(output_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    readings = _inject_dirty_data(_generate_readings(rng), rng)
    write_table(output_dir, "sensor_readings", RAW_ARROW_SCHEMA, readings)
    write_table(
        output_dir,
        "late_readings",
        RAW_ARROW_SCHEMA.insert(0, pa.field("delivery_id", pa.int64())),
        _generate_late_readings(rng),
    )
    _write_legacy_readings(output_dir, rng)
    _write_gateway_messages(output_dir, readings[:400], rng)
    _write_csv_exports(output_dir)
    _write_record_tables(output_dir, rng)
    _write_events(output_dir)
    return output_dir


def _generate_burst(
    rng: random.Random,
    run: int,
    start_us: int,
    duration_us: int,
    robots=(1, 2),
    fields=FIELDS,
) -> list[tuple]:
    """Generate readings at two sampling rates with jitter, gaps, spikes and a flatline in y midway through."""
    rows = []
    for robot in robots:
        for sensor_fields, interval_us in ((fields[:3], 8 * MS), (fields[3:], 10 * MS)):
            offset_us = start_us + rng.randrange(interval_us)
            while offset_us < start_us + duration_us:
                for field_index, field in enumerate(sensor_fields):
                    wave = math.sin(
                        (offset_us - robot * 20 * MS) / (90 * MS) + field_index
                    )
                    value = (
                        300 + 250 * wave + rng.gauss(0, 9)
                        if field.startswith("f")
                        else 25 * wave + rng.random()
                    )
                    value += 4000 * (rng.random() < 0.02)
                    if (
                        field == "y"
                        and abs(offset_us - start_us - duration_us / 2) < 70 * MS
                    ):
                        value = rng.choice([0.0, -0.0])
                    if rng.random() < 0.96:
                        rows.append(
                            make_raw_reading(offset_us, field, value, run, robot)
                        )
                offset_us += (
                    interval_us
                    + rng.choice([0, 0, 0, 7, -3])
                    + 70 * MS * (rng.random() < 0.02)
                )
    return rows


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for boundary in (
        0,
        MINUTE,
        5 * MINUTE,
        10 * MINUTE,
        HOUR,
        5 * HOUR + 30 * MINUTE,
        6 * HOUR + 30 * MINUTE,
        9 * DAY,
    ):
        rows += _generate_burst(rng, LARGE_RUN_ID, boundary - 330 * MS, 660 * MS)
    rows += _generate_burst(rng, 5, -200 * MS, 700 * MS)
    rows += _generate_burst(rng, -10, 12_300 * MS, 500 * MS)
    rows += _generate_burst(rng, 3, 2 * HOUR, 300 * MS, robots=(2, 3))
    rows += _generate_burst(rng, 4, 3 * DAY, 300 * MS, fields=FIELDS[:3])
    rows += _generate_burst(rng, 6, -MIDNIGHT_US - 250 * MS, 500 * MS)
    # A sparse run: its slices hold between one and thirty points, with empty slices between them.
    offset_us = 0
    for i, num_points in enumerate(
        [1, 1, 2, 1, 30, 1, 3, 9, 10, 11, 1, 19, 20, 21, 1, 1, 1, 4, 1, 1, 1, 2, 25, 1]
    ):
        offset_us += rng.choice([MINUTE, 2 * MINUTE, 11 * MINUTE, 7 * HOUR])
        for point in range(num_points):
            for field in FIELDS:
                value = (
                    float(i // 8)
                    if field == "z"
                    else rng.gauss(400, 3) + 900 * (rng.random() < 0.08)
                )
                if rng.random() < 0.9:
                    rows.append(
                        make_raw_reading(
                            offset_us + point * 10 * MS, field, value, run=7
                        )
                    )
    # Gaps of exactly, just under and just over each limit, all across a minute boundary.
    for i, gap in enumerate(
        limit + delta
        for limit in (50 * MS, 100 * MS, 200 * MS, SECOND)
        for delta in (-1, 0, 1)
    ):
        gap_end = (i + 1) * MINUTE
        rows += [
            make_raw_reading(gap_end - gap, field, 700.0 + i, run=8) for field in FIELDS
        ]
        rows += [
            make_raw_reading(gap_end, field, 800.0 + i, run=8) for field in FIELDS[2:]
        ]
        rows.append(make_raw_reading(gap_end - gap // 2, "y", 5.0, run=8))
    for step, value in enumerate([0, 1, math.inf, -math.inf, 4, 5, 6]):
        rows += [
            make_raw_reading(10 * MS * step, field, value, run=9) for field in FIELDS
        ]
    rows += [
        make_raw_reading(0, run=11),
        make_raw_reading(0, "motor temp", run=12),
        make_raw_reading(SECOND, "motor temp", math.inf, run=12),
    ]
    return rows


def _inject_dirty_data(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Return the rows shuffled, with inconsistent formatting, duplicates, conflicting values and invalid rows added."""
    result = []
    for time, run, field, robot, value, _ in rows + rng.sample(rows, len(rows) // 25):
        timestamp = datetime.fromisoformat(time)
        tz = timezone(timedelta(minutes=rng.choice([330, -420])))
        time_variants = [
            time.replace("+00:00", "Z"),
            timestamp.astimezone(tz).isoformat(),
            f" {timestamp:%Y-%m-%d %H:%M:%S.%f} ",
        ]
        field_variants = [field] * 8 + [f" {field.upper()} "]
        row = [
            rng.choice(time_variants),
            run,
            rng.choice(field_variants),
            robot,
            value,
            rng.choice([" Load  Cell", "", None]),
        ]
        result.append(tuple(row))
        if rng.random() < 0.05:
            corruptions = [
                (0, "2025-02-30T08:00:00Z"),
                (0, "n/a"),
                (0, None),
                (1, None),
            ]
            corruptions += [
                (2, None),
                (2, ""),
                (2, "x\t"),
                (2, "É"),
                (3, None),
                (3, -1),
            ]
            corruptions += [(4, None), (4, math.nan), (4, value - 1), (4, value + 1)]
            column_index, corrupt_value = rng.choice(corruptions)
            result.append(
                (*row[:column_index], corrupt_value, *row[column_index + 1 :])
            )
    rng.shuffle(result)
    return result


def _generate_late_readings(rng: random.Random) -> list[tuple]:
    deliveries = [
        _generate_burst(rng, LARGE_RUN_ID, 4 * DAY, 60 * MS)
        + _generate_burst(rng, LARGE_RUN_ID, MINUTE - 40 * MS, 80 * MS),
        _generate_burst(rng, 20, DAY, 100 * MS)
        + _generate_burst(rng, 3, 2 * HOUR, 100 * MS, robots=(1, 3)),
        _generate_burst(rng, 20, DAY + 50 * MS, 100 * MS),
        [make_raw_reading(0, robot=9, run=5), make_raw_reading(0, run=None)],
        [make_raw_reading(0, "motor temp", run=21)],
    ]
    return [
        (delivery_id, *row)
        for delivery_id, rows in enumerate(deliveries)
        for row in _inject_dirty_data(rows, rng)
    ]


def _write_legacy_readings(output_dir: Path, rng: random.Random) -> None:
    run_ids = [
        7.0,
        7.75,
        -0.5,
        2.0**62,
        -(2.0**63),
        2.0**63,
        1e20,
        math.nan,
        math.inf,
        None,
    ]
    rows = [
        (
            datetime.fromisoformat(time),
            value,
            field,
            robot,
            rng.choice(run_ids),
            "Encoder",
            " Old Logger",
        )
        for time, _, field, robot, value, _ in _generate_burst(rng, 0, 0, 200 * MS) * 6
    ]
    schema = {
        "time": TIMESTAMP_TYPE,
        "value": pa.float64(),
        "field": pa.string(),
        "robot_id": pa.int64(),
    }
    schema |= {
        "run_uuid": pa.float64(),
        "sensor_type": pa.string(),
        "logger": pa.string(),
    }
    write_table(
        output_dir,
        "legacy_readings",
        schema,
        [*rows, (None, 1.0, "x", 1, 7.0, None, None)],
    )


def _write_gateway_messages(
    output_dir: Path, readings: list[tuple], rng: random.Random
) -> None:
    payloads = [
        json.dumps(dict(zip(RAW_ARROW_SCHEMA.names, row)))
        for row in readings
        if row[4] is None or math.isfinite(row[4])
    ]
    valid_reading = dict(
        zip(RAW_ARROW_SCHEMA.names, make_raw_reading(0, run=LARGE_RUN_ID))
    )
    overrides = [{"value": "1.5"}, {"value": "Infinity"}, {"value": 3}]
    overrides += [{"robot_id": "1"}, {"run_uuid": 1.5}, {"more": {"a": [1]}}]
    payloads += [json.dumps(valid_reading | override) for override in overrides]
    valid_json = json.dumps(valid_reading)
    payloads += [None, "", "42", "null", "{}"]
    payloads += [
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
        valid_json.upper(),
        f" {valid_json}\n",
    ]
    payloads += [
        f'{valid_json},"a":1',
        f'{valid_json},"complete":true}} junk',
        f'null,"reading":{valid_json}',
        f"{valid_json}] junk",
    ]
    received_times = [
        micros_to_datetime(MIDNIGHT_US + seconds * SECOND)
        for seconds in (0, 5, 6, 7200)
    ]
    rows = [
        (rng.choice([i, i, 1, 10**12]), rng.choice(received_times), gateway, payload)
        for i, payload in enumerate(payloads)
        for gateway in rng.sample(
            ["North Gate", "north gate", None], rng.choice([1, 2])
        )
    ]
    schema = {
        "message_id": pa.int64(),
        "received_at": TIMESTAMP_TYPE,
        "gateway": pa.string(),
        "payload": pa.string(),
    }
    write_table(output_dir, "gateway_messages", schema, rows)


def _write_csv_exports(output_dir: Path) -> None:
    header = "time,run_uuid,field,robot_id,value"
    line = "2025-11-02T00:00:00Z,9007199254740993,X,1,1.5"
    contents = [
        f"{header}\n{line}\n\n{line},surplus\n{header}\n{line}",
        '" Value ",Sensor Type,Run UUID, robot id ,FIELD,time,shift\r\n'
        '"2e3","a ""b"", c",5,2,"f x",2025-11-02,"x,y"\r\n',
        f'{header},sensorType\n{line},""\n2025-11-02,1.0,x,1,1,\n2025-11-02,1,x,1,1d,\n'
        '2025-11-02,1,"",1,1,\n2025-11-02,1,x,1,NaN,\n',
        f"{header},sensorType,sensor_type\n{line},a,b\n",
        "time,run_uuid,field\n2025-11-02,1,x\n",
        header,
        "",
        None,
    ]
    schema = {"file_id": pa.int64(), "file_name": pa.string(), "content": pa.string()}
    write_table(
        output_dir,
        "csv_exports",
        schema,
        [(file_id, "Export É.csv", text) for file_id, text in enumerate(contents)],
    )


def _write_record_tables(output_dir: Path, rng: random.Random) -> None:
    runs = [LARGE_RUN_ID, 5, -10, 6, 7, 8, 9, 3, 4, 99]
    designs = ["Dome", " dome ", "dome", "rib", "RIB", "rib", "cone", " ", None, "dome"]
    materials = ["Soft Alloy", "soft alloy "] * 4 + ["", None]
    schema = {
        "run_uuid": pa.int64(),
        "design_code": pa.string(),
        "material": pa.string(),
        "thickness_mm": pa.float64(),
    }
    thicknesses = [1.0, 1.0, 0.8, math.nan, None] * 2
    write_table(
        output_dir,
        "production_runs",
        schema,
        list(zip(runs, designs, materials, thicknesses)),
    )

    def pick_timestamp_with_ties() -> datetime:
        return micros_to_datetime(MIDNIGHT_US + rng.choice([0, MINUTE, HOUR]))

    revisions = [
        (run, robot)
        for run in runs[:-2] + [99]
        for robot in (1, 2, 3)
        for _ in range(rng.choice([1, 3]))
    ]
    tools = ["tip", "tip", "Tip", None]
    limits = [400.0, 500.0, 500.0, None, math.nan]
    rows = [
        (
            assignment_id,
            run,
            robot,
            rng.choice(tools),
            rng.choice(limits),
            pick_timestamp_with_ties(),
        )
        for assignment_id, (run, robot) in enumerate(
            rng.sample(revisions, len(revisions))
        )
    ]
    rows += [
        (1000 + i, run, 1, "tip", 450.0, micros_to_datetime(MIDNIGHT_US + DAY))
        for i, run in enumerate([LARGE_RUN_ID, 7, 8])
    ]
    schema = {
        "assignment_id": pa.int64(),
        "run_uuid": pa.int64(),
        "robot_id": pa.int64(),
        "tool_code": pa.string(),
    }
    write_table(
        output_dir,
        "run_assignments",
        schema | {"force_limit": pa.float64(), "updated_at": TIMESTAMP_TYPE},
        rows,
    )

    rows = [
        (
            inspection_id,
            run,
            pick_timestamp_with_ties(),
            rng.choice([True, False, None]),
        )
        for inspection_id, run in enumerate(runs * 2)
    ]
    schema = {
        "inspection_id": pa.int64(),
        "run_uuid": pa.int64(),
        "inspected_at": TIMESTAMP_TYPE,
        "passed": pa.bool_(),
    }
    write_table(output_dir, "run_inspections", schema, rows)

    fields = ["x", " X", "fz"]
    gains = [1.5, 0.0, None]
    biases = [-2.0, None]
    rows = [
        (
            calibration_id,
            rng.choice([1, 2]),
            rng.choice(fields),
            pick_timestamp_with_ties(),
            rng.choice(gains),
            rng.choice(biases),
        )
        for calibration_id in range(20)
    ]
    schema = {
        "calibration_id": pa.int64(),
        "robot_id": pa.int64(),
        "field": pa.string(),
        "valid_from": TIMESTAMP_TYPE,
    }
    write_table(
        output_dir,
        "sensor_calibrations",
        schema | {"gain": pa.float64(), "bias": pa.float64()},
        rows,
    )


def _write_events(output_dir: Path) -> None:
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30)
    rows = [
        (new_york_dst_gap_time, 1, " Click", 1.0),
        (new_york_dst_gap_time + timedelta(minutes=40), 1, "click", 0.5),
        (datetime(2024, 3, 10, 6), 1, "view", 2.0),
        (datetime(2024, 3, 10, 6), 1, "view", 3.0),
        (datetime(2024, 3, 10, 7), 1, "view", math.nan),
        (datetime(1969, 12, 31, 23), 2, "error", 4.0),
        (None, 1, "view", 1.0),
        (new_york_dst_gap_time, None, "view", 1.0),
        (new_york_dst_gap_time, 3, "sign up", 1.0),
    ]
    schema = {
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
    }
    write_table(output_dir, "events", schema, rows)

"""Building blocks of the DuckDB statements that stand beside the queries. Each gives a relation in parentheses."""

from collections.abc import Iterable

_FIELDS = ("x", "y", "z", "fx", "fy", "fz")
FEATURES = (*_FIELDS, "vx", "vy", "vz", "ax", "ay", "az", "f", "v", "a")

IS_MEASUREMENT = f"field IN {_FIELDS}"
TRACK_WINDOW = "WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY time)"
CHANNEL_WINDOW = "WINDOW w AS (PARTITION BY run_uuid, robot_id, field ORDER BY time)"


def expand_template(
    template: str, names: Iterable[object] = _FIELDS, separator: str = ", "
) -> str:
    """The template once for each name, which stands where it has ``@``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def normalise_text(text: str) -> str:
    return f"lower(replace(trim({text}, ' '), ' ', '_'))"


def is_number(value: str) -> str:
    """Neither null nor NaN. DuckDB would answer ``isnan`` from Parquet's statistics, which leave NaN out."""
    return f"{value}::VARCHAR NOT IN ('nan', '-nan')"


def floor_timestamp(time: str, width_us: object) -> str:
    return f"make_timestamp(epoch_us({time}) - (epoch_us({time}) % ({width_us}) + {width_us}) % ({width_us}))"


def typed_from(raw: str) -> str:
    return rf"""(
        SELECT * EXCLUDE (text, zone, sensorType) REPLACE (
            CASE WHEN regexp_full_match(
                text, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?'
            ) THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(coalesce(
                try_cast(zone[1] || '1' AS INT) * (try_cast(zone[2:3] AS INT) * 60 + try_cast(zone[5:6] AS INT)), 0
            )) END AS time
        ), sensorType AS sensor_type
        FROM (SELECT *, trim(time, ' ') AS text, regexp_extract(trim(time, ' '), '[+-]\d\d:\d\d$') AS zone FROM {raw})
    )"""


def valid_from(typed: str, robots: str = "1, 2") -> str:
    return f"""(
        SELECT * REPLACE ({normalise_text("field")} AS field, {normalise_text("sensor_type")} AS sensor_type)
        FROM {typed}
        WHERE robot_id IN ({robots}) AND time IS NOT NULL AND run_uuid IS NOT NULL AND field IS NOT NULL
            AND {is_number("value")}
    )"""


def bins_from(valid: str) -> str:
    return f"""(
        SELECT run_uuid, robot_id, bin AS time,
            {expand_template("last(value ORDER BY instant, value) FILTER (field = '@') AS @")}
        FROM (SELECT * RENAME (time AS instant), {floor_timestamp("time", 10000)} AS bin FROM {valid} WHERE {IS_MEASUREMENT})
        GROUP BY run_uuid, robot_id, bin
    )"""


def features_from(bins: str) -> str:
    span = "((epoch_us(lead(time) OVER w) - epoch_us(lag(time) OVER w)) / 1000)"
    return f"""(
        SELECT *, {expand_template("sqrt(@x * @x + @y * @y + @z * @z) AS @", "fva")}
        FROM (
            SELECT *,
                {expand_template(f"(lead(@) OVER w - lag(@) OVER w) / {span} AS v@", "xyz")},
                {expand_template(f"(lead(@) OVER w - 2 * @ + lag(@) OVER w) / pow({span}, 2) AS a@", "xyz")}
            FROM {bins} {TRACK_WINDOW}
        )
    )"""


def derived_from(bins: str, robots: Iterable[int] = (1, 2)) -> str:
    cells = ", ".join(
        expand_template(
            f"any_value(@) FILTER (robot_id = {robot}) AS @_{robot}", FEATURES
        )
        for robot in robots
    )
    return f"(SELECT run_uuid, time, {cells} FROM {features_from(bins)} GROUP BY run_uuid, time)"


def steps_from(bins: str) -> str:
    return f"""(
        SELECT *, abs(dx) + abs(dy) + abs(dz) AS step_l1, sqrt(dx * dx + dy * dy + dz * dz) AS step_l2
        FROM (SELECT *, {expand_template("@ - lag(@) OVER w AS d@", "xyz")} FROM {bins} {TRACK_WINDOW})
    )"""


def statistics_from(bins: str) -> str:
    return f"""(
        SELECT run_uuid, robot_id, min(time) AS start_time, max(time) AS stop_time,
            epoch_us(max(time)) - epoch_us(min(time)) AS total_runtime_us, sum(step_l1) AS total_distance
        FROM {steps_from(bins)} GROUP BY run_uuid, robot_id
    )"""


TYPED = typed_from("sensor_readings")
VALID = valid_from(TYPED)
MEASUREMENTS = f"(SELECT * FROM {VALID} WHERE {IS_MEASUREMENT})"
BINS = bins_from(VALID)
FORCES = (
    f"(SELECT *, sqrt(fx * fx + fy * fy + fz * fz) AS f FROM {BINS} WHERE isfinite(f))"
)
DERIVED = derived_from(BINS)
STATISTICS = statistics_from(BINS)

_READINGS_WITH_LATE = "(SELECT * FROM sensor_readings UNION ALL BY NAME SELECT * EXCLUDE (delivery_id) FROM late_readings)"
BINS_WITH_LATE = bins_from(valid_from(typed_from(_READINGS_WITH_LATE)))
REPROCESSED_BINS = f"(SELECT * FROM {BINS_WITH_LATE} WHERE run_uuid IN (SELECT run_uuid FROM late_readings))"

CURRENT_ASSIGNMENTS = """(
    SELECT run_uuid, robot_id, tool_code, force_limit FROM run_assignments
    QUALIFY row_number() OVER (PARTITION BY run_uuid, robot_id ORDER BY updated_at DESC, assignment_id DESC) = 1
)"""
DESIGNS = """(
    SELECT run_uuid, lower(trim(design_code, ' ')) AS design_code FROM production_runs
    WHERE trim(design_code, ' ') <> ''
)"""

_JSON_INTEGER_CAST = "CASE WHEN json_type(body, '@') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> '@' AS BIGINT) END AS @"
TYPED_MESSAGES = typed_from(f"""(
        SELECT message_id, received_at, gateway, body IS NULL AS malformed,
            {expand_template("(body ->> '@') AS @", ["time", "field", "sensorType"])}, {expand_template(_JSON_INTEGER_CAST, ["run_uuid", "robot_id"])},
            CASE WHEN json_type(body, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> 'value' AS DOUBLE) END AS value
        FROM (
            SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body
            FROM gateway_messages
        )
    )""")

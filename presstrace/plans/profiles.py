"""Profiling queries for sensor readings: columns, field coverage, sampling cadence and size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstrace.operators import cadence, profiling, summaries
from presstrace.operators.cleaning import filter_by_fields
from presstrace.operators.downsample import compute_downsampling_loss
from presstrace.plans import statements as sql
from presstrace.plans.tables import load_bins, readings, table
from presstrace.sources.readings import cast_readings

_CATEGORICAL_COLUMNS = ("sensorType", "robot_id", "field", "run_uuid")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type and its counts of null, NaN and populated values."""
    return profiling.compute_column_profile(table(spark, data_dir))


_COLUMN_COUNTS = f"""
    SELECT '@' AS column_name, replace(lower(typeof(any_value(@))), 'varchar', 'string') AS data_type,
        count(*) AS row_count, count(*) - count(@) AS null_count,
        count(*) FILTER (typeof(@) = 'DOUBLE' AND NOT {sql.is_number("@")}) AS nan_count
    FROM sensor_readings"""
PROFILE_COLUMNS_SQL = f"""
SELECT *, row_count - null_count - nan_count AS present_count
FROM ({sql.expand_template(_COLUMN_COUNTS, ("time", "value", *_CATEGORICAL_COLUMNS), " UNION ALL")})
"""


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct sensor type, robot, field and run before normalisation."""
    return profiling.count_value_frequencies(
        table(spark, data_dir), _CATEGORICAL_COLUMNS
    )


PROFILE_DISTINCT_SQL = sql.expand_template(
    "SELECT '@' AS column_name, @::VARCHAR AS value_text, count(*) AS row_count FROM sensor_readings GROUP BY @",
    _CATEGORICAL_COLUMNS,
    " UNION ALL ",
)


def profile_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and valid timestamps, values and sensor types per raw run, robot and field, including null keys."""
    return profiling.count_by_group(cast_readings(table(spark, data_dir)))


PROFILE_GROUP_COUNTS_SQL = f"""
SELECT run_uuid, robot_id, field, count(*) AS row_count, count(time) AS time_count,
    count(*) FILTER ({sql.is_number("value")}) AS value_count, count(sensor_type) AS sensor_type_count
FROM {sql.TYPED} GROUP BY ALL
"""


def profile_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, range, quartiles and mean of the timestamps per run, robot and field."""
    return profiling.compute_time_profile(readings(spark, data_dir))


_QUARTILE = """make_timestamp(
    (t[@ * (n - 1) // 4 + 1] * (4 - @ * (n - 1) % 4) + t[least(@ * (n - 1) // 4 + 2, n)] * (@ * (n - 1) % 4)) >> 2
) AS quartile_@"""
PROFILE_TIME_SQL = f"""
SELECT run_uuid, robot_id, field, n AS readings, make_timestamp(t[1]) AS first_time,
    quartile_1 AS q1_time, quartile_2 AS median_time, quartile_3 AS q3_time, make_timestamp(t[n]) AS last_time,
    make_timestamp((t[1] + (summed - t[1]::HUGEINT * n) // n)::BIGINT) AS mean_time
FROM (
    SELECT *, {sql.expand_template(_QUARTILE, (1, 2, 3))}
    FROM (
        SELECT run_uuid, robot_id, field, count(*) AS n, sum(epoch_us(time)) AS summed,
            list(epoch_us(time) ORDER BY time) AS t
        FROM {sql.VALID} GROUP BY ALL
    )
)
"""


def readings_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 readings for each of x and z, and the last 100 readings overall."""
    valid_df = readings(spark, data_dir)

    def get_labelled_excerpt(
        label: str, df: DataFrame, from_end: bool = False
    ) -> DataFrame:
        return profiling.get_head_or_tail(df, from_end=from_end).select(
            F.lit(label).alias("excerpt"), "*"
        )

    heads_df = get_labelled_excerpt(
        "x_head", filter_by_fields(valid_df, ["x"])
    ).unionByName(get_labelled_excerpt("z_head", filter_by_fields(valid_df, ["z"])))
    return heads_df.unionByName(get_labelled_excerpt("tail", valid_df, from_end=True))


_READING_ORDER = "time, run_uuid, robot_id, field, value"
READINGS_HEAD_TAIL_SQL = f"""
WITH valid AS (SELECT {_READING_ORDER} FROM {sql.VALID})
SELECT excerpt, (row_number() OVER (PARTITION BY excerpt ORDER BY {_READING_ORDER}))::INT AS place, {_READING_ORDER}
FROM (
    (SELECT 'x_head' AS excerpt, * FROM valid WHERE field = 'x' ORDER BY ALL LIMIT 100)
    UNION ALL (SELECT 'z_head', * FROM valid WHERE field = 'z' ORDER BY ALL LIMIT 100)
    UNION ALL (SELECT 'tail', * FROM valid ORDER BY ALL DESC LIMIT 100)
)
"""


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per field for each run and robot, with zeros for missing fields."""
    return profiling.compute_field_coverage(readings(spark, data_dir))


COVERAGE_MATRIX_SQL = f"""
SELECT *, {sql.expand_template("(@ = 0)::INT", separator=" + ")} AS missing_fields
FROM (SELECT run_uuid, robot_id, {sql.expand_template("count(*) FILTER (field = '@') AS @")} FROM {sql.VALID} GROUP BY ALL)
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bins, complete bins and average null fields per bin for each run and robot."""
    return profiling.compute_bin_completeness(load_bins(spark, data_dir))


NULL_PROFILE_SQL = f"""
SELECT run_uuid, robot_id, count(*) AS bins, avg(lacking) AS avg_null_field,
    count(*) FILTER (lacking = 0) AS complete_bins
FROM (SELECT *, {sql.expand_template("(@ IS NULL)::INT", separator=" + ")} AS lacking FROM {sql.BINS}) GROUP BY ALL
"""


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and report whether their values conflict."""
    return profiling.find_duplicates(readings(spark, data_dir))


DUPLICATE_READINGS_SQL = f"""
SELECT run_uuid, robot_id, field, time, count(*) AS copies, count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value
FROM {sql.VALID} GROUP BY ALL HAVING copies > 1
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count per channel and timestamp, with the gap since the previous timestamp."""
    return cadence.compute_reading_gaps(readings(spark, data_dir))


READING_GAPS_SQL = f"""
SELECT *, epoch_us(time) - epoch_us(lag(time) OVER w) AS gap_us
FROM (SELECT run_uuid, robot_id, field, time, count(*) AS readings FROM {sql.MEASUREMENTS} GROUP BY ALL)
{sql.CHANNEL_WINDOW}
"""


def cadence_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact minimum, median, 90th-percentile and maximum sampling gap per channel."""
    return cadence.compute_channel_cadence(readings(spark, data_dir))


CADENCE_BY_CHANNEL_SQL = f"""
SELECT run_uuid, robot_id, field, n AS gaps, sorted[1] AS min_gap_us, sorted[(n + 1) // 2] AS p50_gap_us,
    sorted[(9 * n + 9) // 10] AS p90_gap_us, sorted[n] AS max_gap_us
FROM (
    SELECT run_uuid, robot_id, field, count(gap) AS n, list(gap ORDER BY gap NULLS LAST) AS sorted
    FROM (SELECT *, epoch_us(time) - epoch_us(lag(time) OVER w) AS gap FROM {sql.MEASUREMENTS} {sql.CHANNEL_WINDOW})
    GROUP BY ALL
)
"""


def recommend_bin_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a bin width equal to the 90th-percentile sampling gap of the slowest channel."""
    return cadence.compute_slowest_cadence(
        readings(spark, data_dir),
        sliced_runs=cadence.find_large_runs(table(spark, data_dir)),
    )


RECOMMEND_BIN_WIDTH_SQL = f"""
SELECT max(p90_gap_us) AS interval_us, count(*) FILTER (gaps > 0) AS channels FROM ({CADENCE_BY_CHANNEL_SQL})
"""


def downsample_auto_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run using a bin width derived from its sampling cadence."""
    return cadence.downsample_by_cadence(readings(spark, data_dir))


DOWNSAMPLE_AUTO_WIDTH_SQL = f"""
WITH widths AS (
    SELECT run_uuid, greatest(coalesce((max(p90_gap_us) + 999) // 1000, 10), 1) AS width_ms
    FROM ({CADENCE_BY_CHANNEL_SQL}) GROUP BY run_uuid
)
SELECT run_uuid, robot_id, {sql.floor_timestamp("instant", "width_ms * 1000")} AS time, width_ms,
    {sql.expand_template("last(value ORDER BY instant, value) FILTER (field = '@') AS @")}
FROM (SELECT * RENAME (time AS instant) FROM {sql.MEASUREMENTS}) JOIN widths USING (run_uuid) GROUP BY ALL
"""


def bin_width_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate bin widths by output size, missing fields and discarded readings."""
    return cadence.compare_bin_widths(readings(spark, data_dir))


_TRADEOFF_AT_WIDTH = f"""
    SELECT @ AS width_ms, count(*) AS bins, count(*) FILTER (present = 6) AS complete_bins,
        avg(6 - present) AS avg_null_field, coalesce(sum(readings - present), 0)::BIGINT AS discarded
    FROM (
        SELECT count(*) AS readings, count(DISTINCT field) AS present FROM measured
        GROUP BY run_uuid, robot_id, {sql.floor_timestamp("time", "@000")}
    )"""
BIN_WIDTH_TRADEOFF_SQL = f"""
WITH measured AS {sql.MEASUREMENTS} {sql.expand_template(_TRADEOFF_AT_WIDTH, (5, 10, 12, 20, 50, 100, 5000), " UNION ALL")}
"""


def downsampling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMS error, maximum error and peak loss per channel caused by downsampling to 10 ms bins."""
    return compute_downsampling_loss(readings(spark, data_dir))


DOWNSAMPLING_ERROR_SQL = f"""
SELECT run_uuid, robot_id, field, count(*) AS readings, count(*) - count(DISTINCT bin) AS discarded,
    sqrt(avg((value - kept) ** 2)) AS rms_error, max(abs(value - kept)) AS max_error,
    max(abs(value)) - max(abs(kept)) AS hidden_peak
FROM (
    SELECT *, first(value) OVER (PARTITION BY run_uuid, robot_id, field, bin ORDER BY time DESC, value DESC) AS kept
    FROM (SELECT *, {sql.floor_timestamp("time", 10000)} AS bin FROM {sql.MEASUREMENTS} WHERE isfinite(value))
)
GROUP BY ALL
"""


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the operating range per robot and field across all runs."""
    return summaries.working_ranges(readings(spark, data_dir))


def derived_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of runs and feature rows per day that the batch job would produce."""
    return summaries.size_estimate(readings(spark, data_dir))

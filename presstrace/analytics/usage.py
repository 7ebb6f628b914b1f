"""Robot and tool utilisation reports."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG
from presstrace.functions.instants import (
    bin_number,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
)
from presstrace.operators import ordered
from presstrace.operators.ordered import SLICE_COL
from presstrace.operators.travel import step_length
from presstrace.schema import POSITION_FIELDS, RUN_KEYS, TRACK_KEYS

SESSION_GAP = timedelta(seconds=1)

_ROBOT_KEY = ("robot_id",)


def compute_daily_utilisation(
    bins: DataFrame, bin_width: timedelta = DEFAULT_CONFIG.bin_width
) -> DataFrame:
    """Compute the run count, active time and distance travelled per robot and UTC date.

    Active time covers only bins with data and counts overlapping runs once. Each step is attributed to its end date.
    """
    points = ordered.repartition_by_time_slice(bins, TRACK_KEYS).withColumn(
        "point", F.struct("time", *POSITION_FIELDS)
    )
    is_first_of_day = ~utc_date("point_before.time").eqNullSafe(utc_date("time"))
    step = step_length(F.col("point_before"), F.col("point"))
    bin_totals = (
        ordered.with_neighbours(points, TRACK_KEYS, ["point"])
        .groupBy(*_ROBOT_KEY, "time")
        .agg(F.count_if(is_first_of_day).alias("runs"), F.sum(step).alias("step"))
    )
    return bin_totals.groupBy(*_ROBOT_KEY, utc_date("time").alias("work_date")).agg(
        F.sum("runs").alias("runs"),
        floor_div(F.count("*") * to_micros(bin_width), 1000).alias("active_ms"),
        F.sum("step").alias("distance"),
    )


def detect_run_switches(readings: DataFrame) -> DataFrame:
    """Return each robot's stints (maximal spans of consecutive readings from one run), numbered chronologically.

    A single robot accounts for half of the table, so its readings are range-partitioned. Stints are detected within
    each range, and those split by a range boundary are merged during numbering.
    """
    order_by = ["start_time", *RUN_KEYS]
    aggregates = [*_span_aggregates(), F.min("run_uuid").alias("run_uuid")]

    def is_same_run(window: WindowSpec) -> Column:
        return F.lag("run_uuid").over(window) == F.col("run_uuid")

    def find_slice_stints(sliced: DataFrame) -> DataFrame:
        points = sliced.withColumn("stop_time", F.col("start_time"))
        return ordered.merge_adjacent_rows(
            points, [*_ROBOT_KEY, SLICE_COL], order_by, is_same_run, aggregates
        )

    reading_counts = readings.groupBy(
        *TRACK_KEYS, F.col("time").alias("start_time")
    ).agg(F.count("*").alias("readings"))
    partial_stints = ordered.assign_range_slices(
        reading_counts, _ROBOT_KEY, order_by, find_slice_stints
    ).withColumn("piece", F.struct(*order_by))
    with_previous = ordered.with_neighbours(
        partial_stints, _ROBOT_KEY, ["piece"], order_by
    )
    previous_run = F.col("piece_before.run_uuid")
    is_run_switch = ~previous_run.eqNullSafe(F.col("run_uuid"))
    return (
        ordered.with_running_sums(
            with_previous, _ROBOT_KEY, {"stint_no": is_run_switch.cast("int")}, order_by
        )
        .groupBy(*_ROBOT_KEY, "stint_no", *RUN_KEYS)
        .agg(
            *_span_aggregates(),
            F.max(F.when(is_run_switch, previous_run)).alias("previous_run_uuid")
        )
    )


def build_activity_spans(
    readings: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate readings into one span per track and ``gap``-wide time bucket, so no span contains a longer pause."""
    points = readings.withColumns(
        {"start_time": F.col("time"), "stop_time": F.col("time"), "readings": F.lit(1)}
    )
    return (
        points.groupBy(*TRACK_KEYS, bin_number("start_time", gap).alias("cell"))
        .agg(*_span_aggregates())
        .drop("cell")
    )


def join_sessions(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionise each track by merging spans that overlap or are at most ``gap`` apart.

    Spans are first merged within each hour they overlap. Only sessions near an hour boundary can continue into another
    hour, so only those (at most two per hour) are shuffled into a single partition per track.
    """

    def is_same_session(window: WindowSpec) -> Column:
        return micros_between(
            F.max("stop_time").over(ordered.preceding_frame(window)), "start_time"
        ) <= to_micros(gap)

    def to_hour_bucket(time_col: str, offset: timedelta = timedelta(0)) -> Column:
        return floor_div(
            F.unix_micros(time_col) + to_micros(offset), to_micros(timedelta(hours=1))
        )

    time_cols = ["start_time", "stop_time"]
    exploded = spans.withColumn(
        SLICE_COL,
        F.explode(
            F.sequence(to_hour_bucket("start_time"), to_hour_bucket("stop_time"))
        ),
    )
    count_in_first_slice = F.when(
        F.col(SLICE_COL) == to_hour_bucket("start_time"), F.col("readings")
    ).otherwise(0)
    sliced = exploded.withColumn("readings", count_in_first_slice)
    hourly_sessions = ordered.merge_adjacent_rows(
        sliced, [*TRACK_KEYS, SLICE_COL], time_cols, is_same_session, _span_aggregates()
    )
    marked = hourly_sessions.withColumn(
        "_inner",
        F.when(
            to_hour_bucket("start_time", -gap) == to_hour_bucket("stop_time", gap),
            F.col(SLICE_COL),
        ),
    )
    sessions = ordered.merge_adjacent_rows(
        marked, [*TRACK_KEYS, "_inner"], time_cols, is_same_session, _span_aggregates()
    )
    return sessions.select(
        *TRACK_KEYS,
        *time_cols,
        micros_between(*time_cols).alias("duration_us"),
        "readings"
    )


def reconcile_plant_records(
    statistics: DataFrame,
    assignments: DataFrame,
    production_runs: DataFrame,
    robots: Sequence[int] = DEFAULT_CONFIG.robots,
) -> DataFrame:
    """Reconcile statistics with assignments per run and robot as ``matched``, ``unassigned`` or ``no_readings``."""
    assigned = assignments.filter(F.col("robot_id").isin(*robots)).withColumn(
        "assigned", F.lit(True)
    )
    status = (
        F.when(F.isnull("start_time"), "no_readings")
        .when(F.isnull("assigned"), "unassigned")
        .otherwise("matched")
    )
    return (
        statistics.join(assigned, list(TRACK_KEYS), "full")
        .join(production_runs.select(*RUN_KEYS, "design_code"), list(RUN_KEYS), "left")
        .withColumn("status", status)
        .select(
            *TRACK_KEYS,
            "status",
            "total_runtime_us",
            "total_distance",
            "tool_code",
            "force_limit",
            "design_code"
        )
    )


def compute_cumulative_tool_distance(
    statistics: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Number each tool's uses by start time and add ``odometer``, its cumulative distance including the current use."""
    tool_keys = ["tool_code"]
    order_by = ["start_time", *TRACK_KEYS]
    tool_assignments = assignments.filter(F.isnotnull("tool_code"))
    tool_uses = statistics.join(tool_assignments, list(TRACK_KEYS)).select(
        *tool_keys, *order_by, "total_distance"
    )
    increments = {
        "use_no": F.lit(1),
        "odometer": F.coalesce("total_distance", F.lit(0.0)),
    }
    cumulative = ordered.with_running_sums(
        ordered.assign_range_slices(tool_uses, tool_keys, order_by),
        tool_keys,
        increments,
        order_by,
    )
    return cumulative.select(
        *tool_keys, "use_no", *TRACK_KEYS, "start_time", "total_distance", "odometer"
    )


def rank_by_distance(statistics: DataFrame) -> DataFrame:
    """Add ``distance_rank`` per robot, by descending distance with nulls last and ties by ascending ``run_uuid``."""
    order_by = [F.desc_nulls_last("total_distance"), F.asc("run_uuid")]
    ranked = ordered.with_row_numbers(
        ordered.assign_range_slices(statistics, _ROBOT_KEY, order_by),
        _ROBOT_KEY,
        order_by,
    )
    return ranked.select(*statistics.columns, F.col("place").alias("distance_rank"))


def _span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several spans of readings into one."""
    return [
        F.min("start_time").alias("start_time"),
        F.max("stop_time").alias("stop_time"),
        F.sum("readings").alias("readings"),
    ]

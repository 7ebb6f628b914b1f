"""Sensor calibration using a point-in-time join of readings to the calibration history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presstrace.functions.text import clean_text
from presstrace.operators.joins import LookupTable
from presstrace.operators.ordered import assign_range_slices, with_neighbours

_SENSOR_KEY = ("robot_id", "field")
_CALIBRATION_COLUMNS = ("calibration_id", "gain", "bias")

# Per-sensor entry limit, because the broadcast join scans a sensor's full history for each of its readings.
_MAX_BROADCAST_HISTORY = 256


def calibrate(readings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return each reading with its ``calibration_id`` and its ``calibrated`` value, ``value * gain + bias``.

    Uses the calibration for the same robot and field with the latest ``valid_from`` at or before the reading, breaking
    ties by highest ID. If no calibration matches or a coefficient is null, gain defaults to 1 and bias to 0.
    """
    deduplicated = (
        calibrations.withColumn("field", clean_text(F.col("field")))
        .groupBy(*_SENSOR_KEY, "valid_from")
        .agg(F.max(F.struct(*_CALIBRATION_COLUMNS)).alias("entry"))
    )
    history = LookupTable(deduplicated, [*_SENSOR_KEY, "valid_from"])
    long_histories = (
        history.table.groupBy(*_SENSOR_KEY)
        .count()
        .filter(F.col("count") > _MAX_BROADCAST_HISTORY)
    )
    join_strategy = (
        _broadcast_join_periods
        if history.is_small and long_histories.isEmpty()
        else _merge_by_time
    )
    joined = join_strategy(
        readings.select("time", "run_uuid", *_SENSOR_KEY, "value"), history.table
    )
    calibrated = F.col("value") * F.coalesce("entry.gain", F.lit(1.0)) + F.coalesce(
        "entry.bias", F.lit(0.0)
    )
    return joined.select(
        "time",
        "run_uuid",
        *_SENSOR_KEY,
        "value",
        "entry.calibration_id",
        calibrated.alias("calibrated"),
    )


def _broadcast_join_periods(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Join a small history by broadcasting its non-overlapping validity periods, to avoid shuffling the readings."""
    valid_until = F.lead("valid_from").over(
        Window.partitionBy(*_SENSOR_KEY).orderBy("valid_from")
    )
    periods = history.withColumn("valid_until", valid_until).withColumnsRenamed(
        {name: f"for_{name}" for name in _SENSOR_KEY}
    )
    join_conditions = [
        *(F.col(name) == F.col(f"for_{name}") for name in _SENSOR_KEY),
        F.col("time") >= F.col("valid_from"),
        F.isnull("valid_until") | (F.col("time") < F.col("valid_until")),
    ]
    return readings.join(F.broadcast(periods), join_conditions, "left")


def _merge_by_time(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Join a history of any size: union it with the readings, sort by time and forward-fill the calibrations."""
    change = F.struct("valid_from", "entry").alias("change")
    changes = history.select(*_SENSOR_KEY, F.col("valid_from").alias("time"), change)
    # The salt splits skewed timestamps. Calibrations have a null salt, so they sort before readings at the same time.
    salted = readings.withColumn("spread", F.xxhash64("run_uuid", "value"))
    order_cols = ["time", "spread"]
    merged = assign_range_slices(
        salted.unionByName(changes, allowMissingColumns=True), _SENSOR_KEY, order_cols
    )
    with_adjacent = with_neighbours(merged, _SENSOR_KEY, ["change"], order_cols)
    return with_adjacent.filter(F.isnull("change")).withColumn(
        "entry", F.col("change_before.entry")
    )

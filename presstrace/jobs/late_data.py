"""Late-arriving readings: assess their impact on loaded runs and build the input for reprocessing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG, Config, Layout
from presstrace.functions.instants import bin_start
from presstrace.functions.text import named
from presstrace.operators.cleaning import filter_by_fields
from presstrace.operators.downsample import latest_values
from presstrace.operators.joins import attach
from presstrace.operators.quality import accepted_readings
from presstrace.schema import RUN_KEYS, TRACK_KEYS, require_schema
from presstrace.sources.readings import get_column_type, cast_readings, with_run_ids


def get_readings_to_reprocess(
    history: DataFrame, late: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return all historical and late raw readings for the runs in ``late``, with normalised column names and run ids.

    Derivatives and distances depend on neighbouring readings, so a run is always reprocessed in full. Run ids are
    matched the same way as in the batch job: stored ids such as 7.0 and 7.75 both belong to run 7.

    Raises:
        SchemaError: A required column of either input is missing or has the wrong type.
    """
    for df in (history, late):
        require_schema(cast_readings(df, config.renames))
    history, late = (with_run_ids(df, config.renames) for df in (history, late))
    if get_column_type(history, "time") != get_column_type(late, "time"):
        history, late = (cast_readings(df, renames={}) for df in (history, late))
    aligned_late = late.filter(F.isnotnull("run_uuid")).drop(
        *set(late.columns) - set(history.columns)
    )
    minute = F.substring_index(F.col("time").cast("string"), ":", 2)
    affected_history = attach(
        history,
        aligned_late.select(*RUN_KEYS).distinct(),
        RUN_KEYS,
        "left_semi",
        spread=[minute],
    )
    return affected_history.select(*map(named, history.columns)).unionByName(
        aligned_late, allowMissingColumns=True
    )


def assess_late_data_impact(
    history: DataFrame, late: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the counts and time range of new and changed bins for each run and robot with valid late readings.

    The ``status`` is ``new`` if the track had no bins before, ``changed`` if a bin is added or updated, and
    ``unchanged`` if all its late readings are duplicates or superseded within their bin, so it needs no reload.
    """
    flagged_inputs = history.withColumn("is_late", F.lit(False)), late.withColumn(
        "is_late", F.lit(True)
    )
    readings = get_readings_to_reprocess(*flagged_inputs, config)
    previous_values = F.struct(
        *latest_values(config.fields, Layout(value="value_on_time"))
    )
    bins = (
        filter_by_fields(accepted_readings(readings, config), config.fields)
        .withColumn("value_on_time", F.when(~F.col("is_late"), F.col("value")))
        .groupBy(bin_start("time", config.bin_width).alias("time"), *TRACK_KEYS)
        .agg(
            F.count_if("is_late").alias("late_readings"),
            F.bool_and("is_late").alias("is_new"),
            (F.struct(*latest_values(config.fields)) != previous_values).alias(
                "differs"
            ),
        )
    )
    changed_at = F.when(F.col("differs"), F.col("time"))
    status = (
        F.when(F.bool_and("is_new"), "new")
        .when(F.bool_or("differs"), "changed")
        .otherwise("unchanged")
    )
    track_impact = bins.groupBy(*TRACK_KEYS).agg(
        status.alias("status"),
        F.sum("late_readings").alias("late_readings"),
        F.count_if("is_new").alias("new_bins"),
        F.count_if(F.col("differs") & ~F.col("is_new")).alias("changed_bins"),
        F.min(changed_at).alias("first_change"),
        F.max(changed_at).alias("last_change"),
    )
    return track_impact.filter(F.col("late_readings") > 0)

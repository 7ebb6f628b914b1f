"""Queries for batch loads and reprocessing late-arriving data. Each query writes to a new shared directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG
from presstrace.jobs import maintenance
from presstrace.jobs.batch import run_batch
from presstrace.jobs.compaction import (
    ROWS_PER_FILE,
    compact_derived,
    describe_file_layout,
)
from presstrace.jobs.deliveries import load_deliveries
from presstrace.jobs.late_data import assess_late_data_impact, get_readings_to_reprocess
from presstrace.operators.joins import attach
from presstrace.plans import statements as sql
from presstrace.plans.tables import create_empty_outputs, table
from presstrace.schema import FIELDS, RUN_KEYS, TRACK_KEYS
from presstrace.sinks.outputs import Outputs
from presstrace.workspace import new_scratch_path


def etl_derived_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return the stored feature dataset."""
    outputs = create_empty_outputs(spark)
    run_batch(table(spark, data_dir), outputs.config)
    return outputs.derived.read(bulk=True)


ETL_DERIVED_DATASET_SQL = f"SELECT * FROM {sql.DERIVED}"


def etl_statistics_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job for the statistics output only and return the stored dataset."""
    outputs = create_empty_outputs(spark)
    run_batch(table(spark, data_dir), outputs.config, only=["statistics"])
    return outputs.statistics.read(bulk=True).drop("total_runtime")


ETL_STATISTICS_DATASET_SQL = f"SELECT * FROM {sql.STATISTICS}"


def etl_load_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with diagnostics and join its coverage and null profile to stored bin counts and distances."""
    outputs = create_empty_outputs(spark)
    join_keys = list(TRACK_KEYS)
    reports = run_batch(
        table(spark, data_dir), outputs.config, diagnostics=True
    ).diagnostics
    stored_bins = outputs.stored_bins()
    return (
        reports["coverage"]
        .select(*TRACK_KEYS, *FIELDS)
        .join(
            reports["null_profile"].select(*TRACK_KEYS, "avg_null_field"),
            join_keys,
            "left",
        )
        .join(
            stored_bins.groupBy(*TRACK_KEYS).agg(F.count("*").alias("stored_bins")),
            join_keys,
            "left",
        )
        .join(
            outputs.statistics.read(bulk=True).select(*TRACK_KEYS, "total_distance"),
            join_keys,
            "left",
        )
        .fillna(0, "stored_bins")
    )


ETL_LOAD_DIAGNOSTICS_SQL = f"""
SELECT covered.*, avg_null_field, coalesce(bins, 0) AS stored_bins, total_distance
FROM (SELECT run_uuid, robot_id, {sql.expand_template("count(*) FILTER (field = '@') AS @")} FROM {sql.VALID} GROUP BY ALL) covered
LEFT JOIN (
    SELECT run_uuid, robot_id, count(*) AS bins, avg({sql.expand_template("(@ IS NULL)::INT", separator=" + ")}) AS avg_null_field
    FROM {sql.BINS} GROUP BY ALL
) USING (run_uuid, robot_id)
LEFT JOIN {sql.STATISTICS} USING (run_uuid, robot_id)
"""


def etl_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on a legacy logger export with floating-point run IDs and return the statistics."""
    outputs = create_empty_outputs(spark)
    run_batch(table(spark, data_dir, "legacy_readings"), outputs.config)
    return outputs.statistics.read(bulk=True).drop("total_runtime")


_TYPED_LEGACY = """(
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time, try_cast(trunc(run_uuid) AS BIGINT) AS run_uuid)
    FROM legacy_readings
)"""
ETL_LEGACY_EXPORT_SQL = (
    f"SELECT * FROM {sql.statistics_from(sql.bins_from(sql.valid_from(_TYPED_LEGACY)))}"
)


def etl_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each late delivery as a separate batch and return the delivery status log."""
    output_dir = new_scratch_path(spark, "deliveries")
    return load_deliveries(
        table(spark, data_dir, "late_readings"),
        DEFAULT_CONFIG.stored_in(output_dir),
        f"{output_dir}/log",
    )


ETL_DELIVERY_LOG_SQL = f"""
SELECT delivery_id, rows_in, rows_in - coalesce(kept, 0) AS rows_dropped, if(kept > 0, 'loaded', 'empty') AS status,
    coalesce(bins, 0) AS derived_rows, coalesce(tracks, 0) AS statistics_rows
FROM (SELECT delivery_id, count(*) AS rows_in FROM late_readings GROUP BY ALL)
LEFT JOIN (
    SELECT delivery_id, count(*) AS kept,
        count(DISTINCT (run_uuid, {sql.floor_timestamp("time", 10000)})) FILTER ({sql.IS_MEASUREMENT}) AS bins,
        count(DISTINCT (run_uuid, robot_id)) FILTER ({sql.IS_MEASUREMENT}) AS tracks
    FROM {sql.valid_from(sql.typed_from("late_readings"))} GROUP BY ALL
) USING (delivery_id)
"""


def etl_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between its two writes, retry it twice, and return the statistics and feature row counts."""
    raw = table(spark, data_dir)
    outputs = create_empty_outputs(spark)
    run_batch(raw, outputs.config, load="initial", only=["derived"])
    run_batch(raw, outputs.config, load="initial")
    run_batch(raw, outputs.config, load="initial")
    row_counts = (
        outputs.derived.read(bulk=True, columns=RUN_KEYS)
        .groupBy(*RUN_KEYS)
        .agg(F.count("*").alias("derived_rows"))
    )
    return (
        outputs.statistics.read(bulk=True)
        .drop("total_runtime")
        .join(row_counts, list(RUN_KEYS), "left")
    )


ETL_RESUME_AFTER_STOP_SQL = f"""
SELECT * FROM {sql.STATISTICS}
JOIN (SELECT run_uuid, count(DISTINCT time) AS derived_rows FROM {sql.BINS} GROUP BY ALL) USING (run_uuid)
"""


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bins that late readings add or change in each run, to identify runs that need reprocessing."""
    return assess_late_data_impact(
        table(spark, data_dir), table(spark, data_dir, "late_readings")
    )


LATE_DATA_IMPACT_SQL = f"""
WITH compared AS (
    SELECT run_uuid, robot_id, merged.time, initial.time IS NULL AS is_new,
        {sql.expand_template("merged.@ IS DISTINCT FROM initial.@", separator=" OR ")} AS differs
    FROM {sql.BINS_WITH_LATE} merged LEFT JOIN {sql.BINS} initial USING (run_uuid, robot_id, time)
), arrivals AS (
    SELECT run_uuid, robot_id, count(*) AS readings FROM {sql.valid_from(sql.typed_from("late_readings"))}
    WHERE {sql.IS_MEASUREMENT} GROUP BY ALL
)
SELECT run_uuid, robot_id,
    CASE WHEN bool_and(is_new) THEN 'new' WHEN bool_or(differs) THEN 'changed' ELSE 'unchanged' END AS status,
    readings AS late_readings, count(*) FILTER (is_new) AS new_bins,
    count(*) FILTER (differs AND NOT is_new) AS changed_bins,
    min(time) FILTER (differs) AS first_change, max(time) FILTER (differs) AS last_change
FROM compared JOIN arrivals USING (run_uuid, robot_id) GROUP BY run_uuid, robot_id, readings
"""


def etl_append_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, reprocess runs with late data in append mode, and return the statistics of both loads."""
    outputs = create_empty_outputs(spark)
    for raw in _read_initial_and_rerun_inputs(spark, data_dir):
        run_batch(raw, outputs.config)
    return outputs.statistics.read(bulk=True).drop("total_runtime")


_RERUN_STATISTICS = sql.statistics_from(sql.REPROCESSED_BINS)
ETL_APPEND_RERUN_SQL = (
    f"SELECT * FROM {sql.STATISTICS} UNION ALL SELECT * FROM {_RERUN_STATISTICS}"
)


def etl_replace_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, overwrite runs with late data in both outputs, and return the feature dataset."""
    outputs = create_empty_outputs(spark)
    initial_readings, rerun_readings = _read_initial_and_rerun_inputs(spark, data_dir)
    run_batch(initial_readings, outputs.config)
    run_batch(rerun_readings, outputs.config, replace=True)
    return outputs.derived.read(bulk=True)


ETL_REPLACE_RUNS_SQL = f"SELECT * FROM {sql.derived_from(sql.BINS_WITH_LATE)}"


def statistics_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate statistics appended by two loads, keeping one row per run and robot."""
    outputs = create_empty_outputs(spark)
    for raw in _read_initial_and_rerun_inputs(spark, data_dir):
        run_batch(raw, outputs.config, only=["statistics"])
    return maintenance.export_statistics(
        outputs, new_scratch_path(spark, "statistics")
    ).drop("total_runtime")


STATISTICS_DEDUP_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY run_uuid, robot_id) AS copies FROM ({ETL_APPEND_RERUN_SQL})
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_uuid, robot_id ORDER BY stop_time DESC, start_time, total_distance DESC NULLS LAST
)
"""


def derived_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate features appended by two loads, keeping the latest load's row per run and timestamp."""
    outputs = create_empty_outputs(spark)
    for raw in _read_initial_and_rerun_inputs(spark, data_dir):
        run_batch(raw, outputs.config, only=["derived"])
    return maintenance.deduplicate_derived(outputs, create_empty_outputs(spark))


DERIVED_DEDUP_SQL = f"""
SELECT * EXCLUDE (load_no), count(*) OVER (PARTITION BY run_uuid, time) AS copies
FROM (SELECT *, 1 AS load_no FROM {sql.DERIVED} UNION ALL SELECT *, 2 FROM {sql.derived_from(sql.REPROCESSED_BINS)})
QUALIFY load_no = max(load_no) OVER (PARTITION BY run_uuid, time)
"""


def derived_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late readings as a second load, compact the feature dataset, and return it with per-run file counts."""
    outputs = create_empty_outputs(spark)
    for table_name in ("sensor_readings", "late_readings"):
        run_batch(table(spark, data_dir, table_name), outputs.config, only=["derived"])
    compact_derived(outputs)
    file_counts = describe_file_layout(outputs.derived).select(
        *RUN_KEYS, F.col("files").alias("run_files")
    )
    return attach(outputs.derived.read(bulk=True), file_counts, RUN_KEYS)


_LATE_DERIVED = sql.derived_from(
    sql.bins_from(sql.valid_from(sql.typed_from("late_readings")))
)
DERIVED_COMPACTION_SQL = f"""
SELECT *, ceil(count(*) OVER (PARTITION BY run_uuid) / {ROWS_PER_FILE})::BIGINT AS run_files
FROM (SELECT * FROM {sql.DERIVED} UNION ALL SELECT * FROM {_LATE_DERIVED})
"""


def statistics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two loads into a statistics table keyed by run and robot; return each row with its second-load outcome."""
    statistics_table = maintenance.open_statistics_table(
        spark, new_scratch_path(spark, "statistics")
    )
    initial_readings, rerun_readings = _read_initial_and_rerun_inputs(spark, data_dir)
    maintenance.upsert_statistics(statistics_table, initial_readings, "initial")
    return maintenance.upsert_statistics(
        statistics_table, rerun_readings, "rerun"
    ).drop("total_runtime")


STATISTICS_UPSERT_SQL = f"""
SELECT merged.*, CASE WHEN initial.run_uuid IS NULL THEN 'inserted'
    WHEN merged.run_uuid IN (SELECT run_uuid FROM late_readings) THEN 'updated' ELSE 'kept' END AS outcome
FROM {sql.statistics_from(sql.BINS_WITH_LATE)} merged LEFT JOIN {sql.STATISTICS} initial USING (run_uuid, robot_id)
"""


def outputs_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the outputs after a partial reload that overwrote the features but not the statistics."""
    return maintenance.reconcile_statistics(_simulate_partial_reload(spark, data_dir))


OUTPUTS_RECONCILE_SQL = f"""
SELECT extents.*, start_time AS stored_start, stop_time AS stored_stop,
    CASE WHEN start_time IS NULL THEN 'missing'
        WHEN start_time = derived_start AND stop_time = derived_stop THEN 'ok' ELSE 'stale' END AS status
FROM (
    SELECT run_uuid, robot_id, count(*) AS bins, min(time) AS derived_start, max(time) AS derived_stop
    FROM {sql.BINS_WITH_LATE} GROUP BY ALL
) extents LEFT JOIN {sql.STATISTICS} USING (run_uuid, robot_id)
"""


def statistics_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild missing or stale statistics from the stored features after a partial reload."""
    outputs = _simulate_partial_reload(spark, data_dir)
    maintenance.repair_statistics(outputs)
    return outputs.statistics.read(bulk=True).drop("total_runtime")


STATISTICS_REPAIR_SQL = f"SELECT * FROM {sql.statistics_from(sql.BINS_WITH_LATE)}"


def derived_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a load that adds a third robot, then query all three robots' position and speed with schema merging."""
    outputs = create_empty_outputs(spark)
    run_batch(table(spark, data_dir), outputs.config, only=["derived"])
    three_robot_config = replace(outputs.config, robots=(1, 2, 3))
    if not run_batch(
        table(spark, data_dir, "late_readings"), three_robot_config, only=["derived"]
    ).written:
        # No file has the third robot's columns, so their schema must come from the config.
        outputs = Outputs(spark, three_robot_config)
    return outputs.query(
        f"SELECT run_uuid, time, {_THREE_ROBOT_MOTION_COLUMNS} FROM derived",
        merge_schema=True,
    )


_THREE_ROBOT_MOTION_COLUMNS = (
    "x_1, y_1, z_1, v_1, x_2, y_2, z_2, v_2, x_3, y_3, z_3, v_3"
)
_THREE_ROBOT_LATE_BINS = sql.bins_from(
    sql.valid_from(sql.typed_from("late_readings"), "1, 2, 3")
)
DERIVED_SCHEMA_MERGE_SQL = f"""
SELECT run_uuid, time, {_THREE_ROBOT_MOTION_COLUMNS}
FROM (SELECT * FROM {sql.DERIVED} UNION ALL BY NAME SELECT * FROM {sql.derived_from(_THREE_ROBOT_LATE_BINS, (1, 2, 3))})
"""


def _read_initial_and_rerun_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the initial input (on-time readings) and the rerun input (all readings of runs with late data)."""
    raw = table(spark, data_dir)
    return raw, get_readings_to_reprocess(raw, table(spark, data_dir, "late_readings"))


def _simulate_partial_reload(spark: SparkSession, data_dir: str) -> Outputs:
    """Create outputs in which runs with late data have updated features but stale statistics."""
    outputs = create_empty_outputs(spark)
    initial_readings, rerun_readings = _read_initial_and_rerun_inputs(spark, data_dir)
    run_batch(initial_readings, outputs.config)
    run_batch(rerun_readings, outputs.config, replace=True, only=["derived"])
    return outputs

"""Maintenance jobs that deduplicate, reconcile and repair the stored outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presstrace.config import DEFAULT_CONFIG, Config, SettingsError
from presstrace.files import SharedPath
from presstrace.functions.text import named
from presstrace.operators.downsample import downsample
from presstrace.operators.joins import LookupTable
from presstrace.operators.ordered import SLICE_COL
from presstrace.operators.quality import accepted_readings
from presstrace.operators.reshape import unpivot_robots
from presstrace.operators.travel import run_statistics
from presstrace.schema import RUN_KEYS, TRACK_KEYS
from presstrace.sinks import parquet
from presstrace.sinks.dataset import LOAD_NO, Dataset
from presstrace.sinks.merge_table import MergeTable, merge_by_upsert
from presstrace.sinks.outputs import (
    STATISTICS_SCHEMA,
    Outputs,
    repartition_by_output_file,
    measurement_columns,
)
from presstrace.workspace import cached, checkpoint


def get_deduplicated_statistics(outputs: Outputs) -> DataFrame:
    """Return one stored statistics row per run and robot, with the row count before deduplication in ``copies``.

    Keeps the row that covers most of the run: the latest stop, then the earliest start, then the greatest distance.
    """
    value_cols = [name for name in STATISTICS_SCHEMA.names if name not in TRACK_KEYS]
    ranking_key = F.struct(
        "stop_time", (-F.unix_micros("start_time")).alias("earliness"), "total_distance"
    )
    best_row = F.max_by(F.struct(*value_cols), ranking_key)
    stored = outputs.statistics.read(bulk=True)
    deduplicated = stored.groupBy(*TRACK_KEYS).agg(
        best_row.alias("best"), F.count("*").alias("copies")
    )
    return deduplicated.select(*TRACK_KEYS, "best.*", "copies")


def export_statistics(outputs: Outputs, path: str) -> DataFrame:
    """Export :func:`get_deduplicated_statistics` as a plain Parquet table for joins or database loads."""
    return parquet.write_and_read_back(get_deduplicated_statistics(outputs), path)


def deduplicate_statistics(
    source: Outputs, target: Outputs, load_id: str = "deduplicated"
) -> None:
    """Write :func:`get_deduplicated_statistics` by run, so the target can replace the source for later loads."""
    _require_distinct_paths(source.statistics, target.statistics)
    target.store_statistics(get_deduplicated_statistics(source), load_id)


def deduplicate_derived(
    source: Outputs, target: Outputs, load_id: str = "deduplicated"
) -> DataFrame:
    """Write and return the most recently loaded feature row per run and time, with its number of ``copies``.

    The source is never modified, so an interrupted job loses no data and can be rerun. Columns present in only
    some loads are preserved, and the operation is idempotent.
    """
    _require_distinct_paths(source.derived, target.derived)
    stored = source.derived.read(merge_schema=True, with_load_no=True, bulk=True).drop(
        "bin_date"
    )
    value_cols = [
        name
        for name in stored.columns
        if name not in (*RUN_KEYS, "time", "copies", LOAD_NO)
    ]
    copies = F.coalesce("copies", F.lit(1)) if "copies" in stored.columns else F.lit(1)
    # Cache the rows: they are counted twice before the shuffle, and each pass would reopen every run's files.
    with cached(stored) as rows:
        deduplicated = (
            repartition_by_output_file(rows, target.config)
            .groupBy(*RUN_KEYS, SLICE_COL, "time")
            .agg(
                F.max(F.struct(LOAD_NO, *map(named, value_cols))).alias("latest"),
                F.sum(copies).alias("copies"),
            )
            .select(*RUN_KEYS, "time", "latest.*", "copies")
            .drop(LOAD_NO)
        )
        target.store_derived(deduplicated, load_id)
    return target.derived.with_columns(deduplicated.schema).read()


def open_statistics_table(spark: SparkSession, path: str) -> MergeTable:
    """Open the statistics table keyed by run and robot, with each key's latest ``load`` and number of ``loads``.

    Rows are matched on the merge key alone, so no configuration can produce duplicate keys.
    """
    schema = (
        StructType(list(STATISTICS_SCHEMA)).add("load", "string").add("loads", "long")
    )
    return MergeTable(
        spark, path, schema, merge_by_upsert(TRACK_KEYS, summed=["loads"])
    )


def upsert_statistics(
    table: MergeTable, raw: DataFrame, load_id: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Upsert statistics for ``raw`` into a table from :func:`open_statistics_table`, skipping loads already merged.

    Returns the full table with each row's ``outcome`` for this load: ``inserted``, ``updated`` or ``kept``.
    """
    bins = downsample(accepted_readings(raw, config), config.bin_width, config.fields)
    lineage_cols = {"load": F.lit(load_id), "loads": F.lit(1).cast("bigint")}
    table.merge(
        run_statistics(bins, config.distance).withColumns(lineage_cols), load_id
    )
    outcome = (
        F.when(F.col("load") != load_id, "kept")
        .when(F.col("loads") > 1, "updated")
        .otherwise("inserted")
    )
    return table.read().withColumn("outcome", outcome).drop(*lineage_cols)


def reconcile_statistics(outputs: Outputs) -> DataFrame:
    """Report the statistics of each run and robot in the feature dataset as ``ok``, ``stale`` or ``missing``.

    If a run and robot has several statistics rows, the one covering most of the run is checked. Nothing is written.
    """
    stored_bins = outputs.stored_bins()
    derived_ranges = stored_bins.groupBy(*TRACK_KEYS).agg(
        F.count("*").alias("bins"),
        F.min("time").alias("derived_start"),
        F.max("time").alias("derived_stop"),
    )
    stored_ranges = get_deduplicated_statistics(outputs).select(
        *TRACK_KEYS,
        F.col("start_time").alias("stored_start"),
        F.col("stop_time").alias("stored_stop")
    )
    range_matches = (F.col("stored_start") == F.col("derived_start")) & (
        F.col("stored_stop") == F.col("derived_stop")
    )
    status = (
        F.when(F.isnull("stored_start"), "missing")
        .when(range_matches, "ok")
        .otherwise("stale")
    )
    return derived_ranges.join(stored_ranges, list(TRACK_KEYS), "left").withColumn(
        "status", status
    )


def repair_statistics(outputs: Outputs) -> None:
    """Overwrite a run's statistics if they are missing or their start, stop or distance differs from its features.

    They are recomputed from the latest load's positions in the feature dataset, so the source is not needed. Unlike
    :func:`reconcile_statistics`, this also detects late readings mid-run. Files of other runs are not modified.
    """
    config = outputs.config
    measurement_cols = measurement_columns(config)
    latest = (
        outputs.derived.read(
            with_load_no=True, bulk=True, columns=["time", *measurement_cols]
        )
        .groupBy("time", *RUN_KEYS)
        .agg(F.max(F.struct(LOAD_NO, *map(named, measurement_cols))).alias("latest"))
        .select(*RUN_KEYS, "time", "latest.*")
    )
    recomputed = run_statistics(
        unpivot_robots(latest, config.fields, config.robots), config.distance
    )
    stored = checkpoint(get_deduplicated_statistics(outputs).drop("copies"))
    stored_values = stored.select(
        *TRACK_KEYS,
        F.struct("start_time", "stop_time", "total_distance").alias("claim")
    )
    comparison = checkpoint(recomputed.join(stored_values, list(TRACK_KEYS), "left"))

    distance = F.col("total_distance")
    stored_distance = F.col("claim.total_distance")
    # Use a relative tolerance, because floating-point sums depend on the summation order.
    distance_matches = distance.eqNullSafe(stored_distance) | (
        F.abs(distance - stored_distance) <= 1e-12 * F.least(distance, stored_distance)
    )
    range_matches = (F.col("claim.start_time") == F.col("start_time")) & (
        F.col("claim.stop_time") == F.col("stop_time")
    )
    runs_to_repair = LookupTable(
        comparison.filter(~F.coalesce(range_matches & distance_matches, F.lit(False)))
        .select(*RUN_KEYS)
        .distinct(),
        RUN_KEYS,
    )
    if not runs_to_repair.is_empty:
        rows = comparison.drop("claim").unionByName(
            stored.filter(~F.col("robot_id").isin(*config.robots))
        )
        outputs.store_statistics(
            checkpoint(runs_to_repair.attach(rows, "left_semi", spread=["robot_id"])),
            replace=True,
        )


def _require_distinct_paths(source: Dataset, target: Dataset) -> None:
    if (
        SharedPath(source.spark, source.path).uri()
        == SharedPath(target.spark, target.path).uri()
    ):
        raise SettingsError("the cleaned dataset needs a path of its own")

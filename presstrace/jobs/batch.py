"""Batch job that builds the feature dataset and run statistics from raw long-format readings."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.config import Config
from presstrace.functions.instants import bin_start
from presstrace.functions.text import named
from presstrace.operators.cleaning import enforce_not_null
from presstrace.operators.downsample import latest_values
from presstrace.operators.kinematics import wide_features
from presstrace.operators.profiling import (
    compute_bin_completeness,
    with_missing_field_count,
)
from presstrace.operators.quality import (
    OUTCOME_KEPT,
    AlertHook,
    alert_on_dropped_rows,
    get_dropped_rows,
    aggregate_quality_counts,
    classify_readings,
)
from presstrace.operators.travel import run_statistics
from presstrace.schema import POSITION_FIELDS, RUN_KEYS, TRACK_KEYS, unique_column_name
from presstrace.session import estimate_write_partitions
from presstrace.sinks.dataset import LOAD_NO, Dataset
from presstrace.sinks.outputs import Outputs, repartition_by_output_file
from presstrace.workspace import cached, checkpoint

log = logging.getLogger(__name__)

OUTPUT_NAMES = ("derived", "statistics")


@dataclass(frozen=True)
class LoadReport:
    """Written outputs and quality counts for one job execution. Both are empty if no outputs were pending.

    When requested, ``diagnostics`` contains the ``coverage`` and ``null_profile`` reports.
    """

    written: tuple[str, ...] = ()
    counts: Mapping[str, int | bool] = field(default_factory=dict)
    diagnostics: Mapping[str, DataFrame] = field(default_factory=dict)


def run_batch(
    raw_df: DataFrame,
    config: Config,
    load: str | None = None,
    replace: bool = False,
    only: Sequence[str] = OUTPUT_NAMES,
    alert: AlertHook | None = None,
    diagnostics: bool = False,
) -> LoadReport:
    """Validate, clean and bin raw readings, then write their features and statistics. The source is read once.

    Args:
        load: Idempotency key for this input. Rerunning with the same key writes only the outputs that are not
            yet complete. Without a key, every execution appends.
        replace: Overwrite the existing rows for the runs in the input instead of appending.
        only: Names of the outputs to write.
        alert: Callback invoked with the number of dropped rows, if there are any.
        diagnostics: Also report field coverage and bin completeness per run and robot.

    Raises:
        SchemaError: A required column is missing or has the wrong type.
    """
    outputs = Outputs(raw_df.sparkSession, config)
    datasets = {name: getattr(outputs, name) for name in OUTPUT_NAMES if name in only}
    for dataset in datasets.values():
        dataset.settle()
    pending = tuple(name for name, dataset in datasets.items() if not dataset.has(load))
    if not pending:
        log.info("load %s is already stored", load)
        return LoadReport()

    classified_df = classify_readings(raw_df, config)
    positions_only = "derived" not in pending and not diagnostics
    with cached(
        downsample_with_counts(
            classified_df,
            config,
            positions_only=positions_only,
            count_fields=diagnostics,
        )
    ) as aggregated_df:
        counts = (
            aggregate_quality_counts(aggregated_df, F.count("time").alias("bins"))
            .first()
            .asDict()
        )
        alert_on_dropped_rows(counts["rows_dropped"], alert)
        if config.quarantine_path and counts["rows_dropped"]:
            _write_quarantine(
                get_dropped_rows(classified_df), config.quarantine_path, load
            )
        reports = (
            _build_diagnostics(aggregated_df, config.fields) if diagnostics else {}
        )
        if counts["is_empty"]:
            log.warning("the input holds no valid reading, so no output is written")
            return LoadReport((), counts, reports)
        write_outputs(aggregated_df, counts["bins"], outputs, pending, load, replace)
    return LoadReport(pending, counts, reports)


def downsample_with_counts(
    classified_df: DataFrame,
    config: Config,
    scope: Sequence[str] = (),
    positions_only: bool = False,
    count_fields: bool = False,
) -> DataFrame:
    """Downsample classified readings and count their ``rows`` per ``outcome`` in a single aggregation.

    Unbinned rows are counted under a null time. Unlike accumulator-based metrics, these counts stay exact when
    tasks are retried. ``scope`` lists additional grouping columns.
    ``positions_only`` produces the same bins with only the values needed for statistics. ``count_fields`` adds an
    ``n_FIELD`` reading count per field and preserves the run and robot keys for valid readings of other fields.
    """
    selected_fields = [
        name for name in config.fields if name in POSITION_FIELDS or not positions_only
    ]
    is_binned = (F.col("outcome") == OUTCOME_KEPT) & F.col("field").isin(*config.fields)
    keep_track_keys = (
        F.col("outcome") == OUTCOME_KEPT if count_fields else F.col("_binned")
    )
    bin_keys = [
        F.when(F.col("_binned"), bin_start("time", config.bin_width)).alias("time"),
        *(F.when(keep_track_keys, F.col(name)).alias(name) for name in TRACK_KEYS),
    ]
    field_counts = [
        F.count_if(F.col("field") == name).alias(f"n_{name}")
        for name in config.fields
        if count_fields
    ]
    return (
        classified_df.withColumn("_binned", is_binned)
        .groupBy(*bin_keys, *scope, "outcome")
        .agg(F.count("*").alias("rows"), *latest_values(selected_fields), *field_counts)
    )


def write_outputs(
    aggregated_df: DataFrame,
    bin_count: int,
    outputs: Outputs,
    output_names: Sequence[str] = OUTPUT_NAMES,
    load: str | None = None,
    replace: bool = False,
    scope: Sequence[str] = (),
) -> None:
    """Compute and write the requested outputs from the cached result of :func:`downsample_with_counts`.

    ``bin_count`` determines the number of write partitions.
    """
    config = outputs.config
    run_keys = [*scope, *RUN_KEYS]
    bins_df = aggregated_df.filter(F.isnotnull("time")).drop("outcome", "rows")
    num_partitions = estimate_write_partitions(bins_df, bin_count)
    if "derived" in output_names:
        features_df = wide_features(
            repartition_by_output_file(bins_df, config, run_keys, num_partitions),
            config,
            run_keys,
        )
        outputs.store_derived(enforce_not_null(features_df, ["time"]), load, replace)
    if "statistics" in output_names:
        outputs.store_statistics(
            run_statistics(bins_df, config.distance, [*scope, *TRACK_KEYS]),
            load,
            replace,
            num_partitions,
        )


def _write_quarantine(dropped_df: DataFrame, path: str, load: str | None) -> None:
    quarantine_df = dropped_df.withColumnRenamed(
        LOAD_NO, unique_column_name(dropped_df, LOAD_NO)
    )
    Dataset(quarantine_df.sparkSession, path, quarantine_df.schema).append(
        quarantine_df.hint("rebalance"), load
    )


def _build_diagnostics(
    aggregated_df: DataFrame, fields: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the coverage and null profile reports, checkpointed so they outlive the cached input."""
    field_counts = (F.sum(named(f"n_{name}")).alias(name) for name in fields)
    coverage_df = with_missing_field_count(
        aggregated_df.filter(F.col("outcome") == OUTCOME_KEPT)
        .groupBy(*TRACK_KEYS)
        .agg(*field_counts),
        fields,
    )
    null_profile_df = compute_bin_completeness(
        aggregated_df.filter(F.isnotnull("time")), fields
    )
    return {
        "coverage": checkpoint(coverage_df),
        "null_profile": checkpoint(null_profile_df),
    }

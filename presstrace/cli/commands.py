"""CLI command handlers. The first line of each docstring is used as the command's help text."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from presstrace.config import Config, SettingsError
from presstrace.jobs import maintenance
from presstrace.jobs.batch import run_batch
from presstrace.jobs.compaction import compact_derived
from presstrace.jobs.deliveries import load_deliveries
from presstrace.jobs.ingest import audit_quality, ingest_csv, ingest_messages
from presstrace.jobs.late_data import assess_late_data_impact, get_readings_to_reprocess
from presstrace.learning import inspection
from presstrace.operators import cadence, profiling
from presstrace.operators.downsample import downsample, compute_downsampling_loss
from presstrace.operators.quality import accepted_readings
from presstrace.plans.catalog import QUERIES
from presstrace.schema import RAW_READING_SCHEMA, build_schema_report
from presstrace.sinks import parquet
from presstrace.sinks.outputs import Outputs
from presstrace.sources import csv_files
from presstrace.sources.plant import get_force_limits, get_latest_inspection_results
from presstrace.sources.readings import read_source, cast_readings, with_run_ids
from presstrace.streaming.arrivals import MESSAGE_SCHEMA, read_parquet_stream
from presstrace.streaming.features import (
    StreamingBinsJob,
    StreamingFeaturesJob,
    StreamingStatisticsJob,
)
from presstrace.streaming.ingest import (
    CleanIngestJob,
    GatewayQualityJob,
    MessageDeduplicationJob,
)
from presstrace.streaming.job import PartitionSpec, StreamJob
from presstrace.streaming.monitoring import StreamingSessionsJob, OverloadAlertsJob

PROFILES = {
    "schema": lambda raw_df, config: build_schema_report(
        raw_df.sparkSession,
        {"raw": raw_df, "typed": cast_readings(raw_df, config.renames)},
    ),
    "columns": lambda raw_df, config: profiling.compute_column_profile(raw_df),
    "groups": lambda raw_df, config: profiling.count_by_group(
        cast_readings(raw_df, config.renames)
    ),
    "times": lambda raw_df, config: profiling.compute_time_profile(
        accepted_readings(raw_df, config)
    ),
    "coverage": lambda raw_df, config: profiling.compute_field_coverage(
        accepted_readings(raw_df, config), config.fields
    ),
    "cadence": lambda raw_df, config: cadence.compute_channel_cadence(
        accepted_readings(raw_df, config), config.fields
    ),
    "completeness": lambda raw_df, config: profiling.compute_bin_completeness(
        _bins(raw_df, config), config.fields
    ),
    "loss": lambda raw_df, config: compute_downsampling_loss(
        accepted_readings(raw_df, config), config.bin_width, config.fields
    ),
    "duplicates": lambda raw_df, config: profiling.find_duplicates(
        accepted_readings(raw_df, config)
    ),
}

_MERGING_JOBS = {
    "bins": StreamingBinsJob,
    "sessions": StreamingSessionsJob,
    "messages": MessageDeduplicationJob,
}
_PARTITIONED_JOBS = {
    "statistics": StreamingStatisticsJob,
    "features": StreamingFeaturesJob,
}
STREAM_JOBS = ("clean", *_MERGING_JOBS, *_PARTITIONED_JOBS, "gateways", "overloads")


def run(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Build the feature dataset and run statistics from raw readings."""
    raw_df = read_source(spark, config)
    if args.late:
        raw_df = get_readings_to_reprocess(
            raw_df, read_source(spark, config, args.late), config
        )
    report = run_batch(
        raw_df, config, args.load, args.replace, args.only, args.alert, args.diagnostics
    )
    print(f"wrote {' and '.join(report.written) or 'nothing'}")
    for name, count in report.counts.items():
        print(f"{name}: {count}")
    for name, df in report.diagnostics.items():
        print(f"{name}:")
        _save_or_show(df, args, name)


def impact(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Show which runs late-arriving readings would change, without reloading any data."""
    _save_or_show(
        assess_late_data_impact(
            read_source(spark, config), read_source(spark, config, args.late), config
        ),
        args,
    )


def deliveries(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Load each delivery_id in the source as a separate input and show the delivery log."""
    _save_or_show(
        load_deliveries(
            read_source(spark, config), config, args.log, args.load, args.alert
        ),
        args,
    )


def ingest(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Ingest readings from JSON messages or CSV files and quarantine invalid records."""
    if args.kind == "messages":
        result = ingest_messages(read_source(spark, config), args.folder, config)
    else:
        result = ingest_csv(
            csv_files.read_files(spark, config.required("source_path")),
            args.folder,
            config,
        )
    for name, df in result._asdict().items():
        if df is not None:
            print(f"{name}: {df.count()}")


def quality(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Quarantine the readings dropped during cleaning and count them by reason."""
    _save_or_show(
        audit_quality(
            read_source(spark, config),
            config.required("quarantine_path"),
            config,
            args.alert,
        ),
        args,
    )


def profile(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Profile the source data without loading it into the outputs."""
    _save_or_show(PROFILES[args.report](read_source(spark, config), config), args)


def bin_width(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Recommend a bin width based on the sampling interval of the slowest channel."""
    raw_df = read_source(spark, config)
    readings_df = accepted_readings(raw_df, config)
    width = cadence.recommend_bin_width(
        readings_df,
        config.fields,
        cadence.find_large_runs(with_run_ids(raw_df, config.renames)),
    )
    print(
        "no channel has two readings"
        if width is None
        else f"bin_width_ms = {width / timedelta(milliseconds=1)}"
    )


def sql(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Run a SQL query against derived, derived_per_robot and statistics."""
    _save_or_show(
        Outputs(spark, config).query(args.text, args.merge_schema, runs=args.runs), args
    )


def reconcile(spark: SparkSession, config: Config, args: Namespace) -> None:
    """List missing or stale statistics, optionally repairing them first."""
    outputs = Outputs(spark, config)
    if args.repair:
        maintenance.repair_statistics(outputs)
    _save_or_show(
        maintenance.reconcile_statistics(outputs).filter("status <> 'ok'"), args
    )


def dedup(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Copy both outputs, removing duplicates left by appended loads."""
    source = Outputs(spark, config)
    target = Outputs(spark, config.stored_in(args.into))
    maintenance.deduplicate_derived(source, target)
    maintenance.deduplicate_statistics(source, target)


def compact(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Compact the small files left in the feature dataset by appended loads."""
    compact_derived(Outputs(spark, config), args.rows_per_file)


def upsert(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Upsert the source's statistics into a table keyed by run and robot."""
    table = maintenance.open_statistics_table(spark, args.table)
    merged_df = maintenance.upsert_statistics(
        table, read_source(spark, config), args.load, config
    )
    merged_df.groupBy("outcome").count().show()


def train(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Train and save the model that predicts inspection failures."""
    inspection_results_df = get_latest_inspection_results(
        spark.read.parquet(args.inspections)
    )
    inspection.train_and_save_model(
        _bins(read_source(spark, config), config), inspection_results_df, args.model
    )


def predict(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Predict the probability of inspection failure for each run in the source."""
    _save_or_show(
        inspection.predict_failures(
            _bins(read_source(spark, config), config), args.model
        ),
        args,
    )


def stream(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Run a streaming job that updates a table from new Parquet files in the source directory."""
    schema = config.source_schema or (
        MESSAGE_SCHEMA if args.job in ("messages", "gateways") else RAW_READING_SCHEMA
    )
    stream_df = read_parquet_stream(
        spark, config.required("source_path"), schema, args.files
    )
    _build_stream_job(spark, config, args).start(
        stream_df, args.every
    ).awaitTermination()


def report(spark: SparkSession, config: Config, args: Namespace) -> None:
    """Run a predefined query against a directory of plant tables."""
    _save_or_show(QUERIES[args.name](spark, args.tables), args)


def _build_stream_job(
    spark: SparkSession, config: Config, args: Namespace
) -> StreamJob:
    if args.job == "clean":
        return CleanIngestJob(spark, args.folder, config)
    if args.job == "gateways":
        return GatewayQualityJob(spark, args.folder, config, args.alert)
    if args.job == "overloads":
        if not args.assignments:
            raise SettingsError("overloads needs --assignments")
        limits_df = get_force_limits(spark.read.parquet(args.assignments))
        return OverloadAlertsJob(spark, args.folder, config, limits=limits_df)
    if args.job in _PARTITIONED_JOBS:
        partition_spec = PartitionSpec(
            timedelta(minutes=args.period_minutes), args.buckets, args.key_buckets
        )
        return _PARTITIONED_JOBS[args.job](spark, args.folder, config, partition_spec)
    return _MERGING_JOBS[args.job](spark, args.folder, config)


def _bins(raw_df: DataFrame, config: Config) -> DataFrame:
    return downsample(
        accepted_readings(raw_df, config), config.bin_width, config.fields
    )


def _save_or_show(df: DataFrame, args: Namespace, name: str | None = None) -> None:
    if args.save:
        parquet.write_and_read_back(df, f"{args.save}/{name}" if name else args.save)
    else:
        df.show(args.show, truncate=False)

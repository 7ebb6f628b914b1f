"""Ingestion jobs that clean incoming readings and quarantine invalid rows.

Each job parses its input once and writes one Parquet folder partitioned by ``outcome``: ``outcome=kept`` holds the
cleaned readings, which can be used as the batch job's source, and the other partitions hold the quarantined rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.operators.quality import (
    OUTCOME_KEPT,
    AlertHook,
    alert_on_dropped_rows,
    get_dropped_rows,
    get_valid_rows,
    aggregate_quality_counts,
    classify_readings,
    classify_messages,
)
from presstrace.schema import READING_SCHEMA
from presstrace.sinks import parquet
from presstrace.sources.csv_files import check_headers, parse_lines, rejected_files


class IngestResult(NamedTuple):
    """Ingestion output: cleaned readings, quarantined rows with their ``outcome``, and any rejected files."""

    readings: DataFrame
    quarantine: DataFrame
    rejected_files: DataFrame | None = None


def ingest_messages(
    messages: DataFrame, output_dir: str, config: Config = DEFAULT_CONFIG
) -> IngestResult:
    """Ingest readings from a table of ``message_id`` and JSON ``payload``. Messages are not deduplicated."""
    return _write_ingested_rows(
        classify_messages(messages, config), ["message_id"], output_dir
    )


def ingest_csv(
    files: DataFrame, output_dir: str, config: Config = DEFAULT_CONFIG
) -> IngestResult:
    """Ingest readings from a table of ``file_id`` and CSV ``content``, and report rejected files with the reason."""
    checked_files = check_headers(files, config.renames)
    rejection_report = parquet.write_and_read_back(
        rejected_files(checked_files).hint("rebalance"), f"{output_dir}/rejected_files"
    )
    classified = classify_readings(
        parse_lines(checked_files), config, ["file_id", "line_no", "line"], "problem"
    )
    return _write_ingested_rows(classified, ["file_id"], output_dir)._replace(
        rejected_files=rejection_report
    )


def audit_quality(
    raw: DataFrame,
    quarantine_path: str,
    config: Config = DEFAULT_CONFIG,
    alert: AlertHook | None = None,
) -> DataFrame:
    """Quarantine the rows that cleaning would drop, alert if there are any, and return the counts per reason.

    Reasons are counted from the small quarantine table, so the source is parsed once; its row count reads no columns.
    """
    quarantined = parquet.write_and_read_back(
        get_dropped_rows(classify_readings(raw, config)).hint("rebalance"),
        quarantine_path,
    )
    dropped_count = quarantined.count()
    alert_on_dropped_rows(dropped_count, alert)
    valid_count_df = raw.agg(
        F.lit(OUTCOME_KEPT).alias("outcome"),
        (F.count("*") - dropped_count).alias("rows"),
    )
    return aggregate_quality_counts(
        quarantined.select("outcome", F.lit(1).alias("rows")).unionByName(
            valid_count_df
        )
    )


def _write_ingested_rows(
    classified: DataFrame, lineage_cols: Sequence[str], output_dir: str
) -> IngestResult:
    rows = classified.select(
        *lineage_cols, *READING_SCHEMA.names, "delivered", "outcome"
    )
    stored = parquet.write_and_read_back(rows, f"{output_dir}/readings", ["outcome"])
    return IngestResult(get_valid_rows(stored), get_dropped_rows(stored))

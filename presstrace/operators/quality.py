"""Data quality classification, metrics and alerts for rows dropped during cleaning."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.functions.text import clean_name, named
from presstrace.operators.cleaning import (
    DROP_REASONS,
    drop_reason,
    normalise,
    filter_valid_readings,
)
from presstrace.schema import require_schema, unique_column_name
from presstrace.sources.json_messages import parse_messages
from presstrace.sources.readings import cast_readings

log = logging.getLogger(__name__)

OUTCOME_KEPT = "kept"
# Aliases for source columns that collide with reserved names in classified rows. Normalised names have no spaces.
_RESERVED_COLUMN_ALIASES = {
    "outcome": "source outcome",
    "delivered": "source delivered",
}

# Called with a human-readable message and the number of dropped rows.
AlertHook = Callable[[str, int], None]
# Without a hook, alerts go to this logger, where a handler can forward them by email or pager.
ALERT_LOGGER = "presstrace.alerts"


def accepted_readings(raw_df: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Cast, validate and clean raw readings, for callers that do not need the dropped rows.

    Raises:
        SchemaError: A required column is missing or of the wrong type.
    """
    return filter_valid_readings(
        require_schema(cast_readings(raw_df, config.renames)), config.robots
    )


def classify_readings(
    raw_df: DataFrame,
    config: Config = DEFAULT_CONFIG,
    audit_cols: Sequence[str] | None = None,
    error_col: str | None = None,
) -> DataFrame:
    """Cast, validate and normalise raw readings, adding an ``outcome`` column without dropping any rows.

    The outcome is ``kept`` or the drop reason. For invalid rows, ``delivered`` holds the original values of
    ``audit_cols`` (all columns by default). ``error_col`` names a column of drop reasons already assigned by
    a parser.
    """
    temp_col = unique_column_name(
        raw_df.toDF(*map(clean_name, raw_df.columns)), "_delivered"
    )
    with_raw_values = raw_df.withColumn(
        temp_col, F.struct(*map(named, audit_cols or raw_df.columns))
    )
    normalised = normalise(
        require_schema(cast_readings(with_raw_values, config.renames))
    )
    readings = normalised.withColumnsRenamed(
        _RESERVED_COLUMN_ALIASES
    ).withColumnRenamed(temp_col, "delivered")
    outcome = F.coalesce(
        *([error_col] if error_col else []),
        drop_reason(config.robots),
        F.lit(OUTCOME_KEPT),
    )
    classified = readings.withColumn("outcome", outcome)
    return classified.withColumn(
        "delivered", F.when(F.col("outcome") != OUTCOME_KEPT, F.col("delivered"))
    )


def classify_messages(
    messages: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Parse JSON messages and apply :func:`classify_readings`; invalid ones retain ``message_id`` and ``payload``.

    ``envelope`` holds all non-payload columns in a struct so that string normalisation does not modify them.
    """
    with_envelope = messages.withColumn(
        "envelope", F.struct(*map(named, messages.drop("payload").columns))
    )
    return classify_readings(
        parse_messages(with_envelope), config, ["message_id", "payload"], "problem"
    )


def get_valid_rows(classified: DataFrame) -> DataFrame:
    """Return the valid readings from a classified DataFrame."""
    valid_df = classified.filter(F.col("outcome") == OUTCOME_KEPT).drop(
        *_RESERVED_COLUMN_ALIASES
    )
    return valid_df.withColumnsRenamed(
        {alias: name for name, alias in _RESERVED_COLUMN_ALIASES.items()}
    )


def get_dropped_rows(classified: DataFrame) -> DataFrame:
    """Return invalid rows with their original values and ``outcome`` (``_outcome`` if that name is taken)."""
    reason_col = unique_column_name(classified.select("delivered.*"), "outcome")
    return classified.filter(F.col("outcome") != OUTCOME_KEPT).select(
        "delivered.*", F.col("outcome").alias(reason_col)
    )


def aggregate_quality_counts(
    outcome_counts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``rows`` per ``outcome`` into one summary row with any ``extra_aggs``. Empty input gives zero counts."""
    outcome = F.col("outcome")
    totals = outcome_counts.agg(
        sum_rows_where(F.lit(True)).alias("rows_in"),
        *(sum_rows_where(outcome == reason).alias(reason) for reason in DROP_REASONS),
        sum_rows_where(outcome != OUTCOME_KEPT).alias("rows_dropped"),
        sum_rows_where(outcome == OUTCOME_KEPT).alias("rows_kept"),
        *extra_aggs,
    )
    return totals.withColumns(
        {"alert": F.col("rows_dropped") > 0, "is_empty": F.col("rows_kept") == 0}
    )


def sum_rows_where(condition: Column) -> Column:
    """Sum the ``rows`` column where ``condition`` holds, defaulting to zero."""
    return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))


def resolve_alert_hook(alert_hook: AlertHook | None) -> AlertHook:
    """Return the given hook, or a default that logs an error and can run on executors without this package."""
    return alert_hook or (
        lambda message, dropped_count: logging.getLogger(ALERT_LOGGER).error(
            "ALERT %s", message
        )
    )


def alert_on_dropped_rows(
    dropped_count: int, alert_hook: AlertHook | None = None
) -> None:
    """Log a warning and send an alert if any rows were dropped."""
    if dropped_count:
        message = f"{dropped_count} readings failed validation and were left out"
        log.warning(message)
        resolve_alert_hook(alert_hook)(message, dropped_count)

"""Batch loading of a delivery backlog, treating each delivery as an independent input."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from presstrace.config import Config
from presstrace.jobs.batch import downsample_with_counts, write_outputs
from presstrace.operators.quality import (
    OUTCOME_KEPT,
    AlertHook,
    alert_on_dropped_rows,
    resolve_alert_hook,
    sum_rows_where,
    classify_readings,
)
from presstrace.schema import TRACK_KEYS
from presstrace.sinks.dataset import Dataset
from presstrace.sinks.outputs import Outputs
from presstrace.workspace import cached

_DELIVERY_KEY = ("delivery_id",)


def load_deliveries(
    raw: DataFrame,
    config: Config,
    log_path: str,
    load_id: str | None = None,
    alert: AlertHook | None = None,
) -> DataFrame:
    """Append features and statistics for each ``delivery_id`` and return the log, with one row per delivery.

    The result is equivalent to running one batch job per delivery, but ``delivery_id`` is an extra grouping key in a
    single pass, so the cost does not depend on the number of deliveries. Output rows keep their ``delivery_id``, and
    a delivery with no valid rows writes none. Because there can be many deliveries, the executors log warnings and
    call ``alert``, so a task retry may send a duplicate alert. The driver also warns and alerts once with the total.
    Rows with a null id are assigned to delivery -1.
    """
    spark = raw.sparkSession
    readings = raw.withColumn("delivery_id", F.coalesce("delivery_id", F.lit(-1)))
    with cached(
        downsample_with_counts(
            classify_readings(readings, config), config, _DELIVERY_KEY
        )
    ) as bins_with_counts:
        log_entries = _build_delivery_log(bins_with_counts)
        delivery_log = Dataset(spark, log_path, log_entries.schema)
        if not delivery_log.has(load_id):
            bin_count = bins_with_counts.filter(F.isnotnull("time")).count()
            write_outputs(
                bins_with_counts,
                bin_count,
                Outputs(spark, config),
                load=load_id,
                scope=_DELIVERY_KEY,
            )
            with cached(log_entries) as log_entries:
                _alert_on_dropped_rows(log_entries, resolve_alert_hook(alert))
                delivery_log.append(log_entries.hint("rebalance"), load_id)
    return delivery_log.read()


def _build_delivery_log(bins_with_counts: DataFrame) -> DataFrame:
    is_valid = F.col("outcome") == OUTCOME_KEPT
    return bins_with_counts.groupBy(*_DELIVERY_KEY).agg(
        F.sum("rows").alias("rows_in"),
        sum_rows_where(~is_valid).alias("rows_dropped"),
        F.when(F.bool_or(is_valid), "loaded").otherwise("empty").alias("status"),
        F.count_distinct("run_uuid", "time").alias("derived_rows"),
        F.count_distinct(*TRACK_KEYS).alias("statistics_rows"),
    )


def _alert_on_dropped_rows(log_entries: DataFrame, alert: AlertHook) -> None:
    def send_alert(entry: Row) -> None:
        message = f"delivery {entry.delivery_id}: {entry.rows_dropped} of {entry.rows_in} readings were left out"
        if entry.status == "empty":
            message += ", so nothing is stored for it"
            logging.getLogger(__name__).warning(message)
        alert(message, entry.rows_dropped)

    log_entries.filter(F.col("rows_dropped") > 0).foreach(send_alert)
    dropped_count, empty_count = log_entries.agg(
        F.sum("rows_dropped"), F.count_if(F.col("status") == "empty")
    ).first()
    if empty_count:
        logging.getLogger(__name__).warning(
            "%d deliveries hold no valid reading, so nothing is stored for them",
            empty_count,
        )
    alert_on_dropped_rows(dropped_count, alert)

"""Streaming jobs that clean readings, deduplicate messages and monitor data quality."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.functions.instants import bin_start, to_micros, micros_between
from presstrace.operators.quality import (
    OUTCOME_KEPT,
    AlertHook,
    alert_on_dropped_rows,
    get_dropped_rows,
    get_valid_rows,
    classify_readings,
    classify_messages,
)
from presstrace.schema import CHANNEL_KEYS, RAW_READING_SCHEMA
from presstrace.sinks import parquet
from presstrace.sinks.merge_table import MergeTable, merge_by_aggregation
from presstrace.streaming.job import IncrementalMergeJob, StreamJob
from presstrace.workspace import cached

_UNIQUE_MESSAGE_SCHEMA = """
    message_id bigint, first_received_at timestamp,
    time timestamp, run_uuid bigint, robot_id bigint, field string, value double
"""
_GATEWAY_COUNT_COLUMNS = ("messages", "malformed", "invalid", "kept", "delayed")


class CleanIngestJob(StreamJob):
    """Appends cleaned readings and quarantined rows to one Parquet folder partitioned by ``outcome``.

    Spark's file sink commits both together, exactly once.
    """

    def read(self) -> DataFrame:
        return get_valid_rows(self._stored())

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows in their raw form, each with its ``outcome``."""
        return get_dropped_rows(self._stored())

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            classify_readings(stream, self.config)
            .writeStream.format("parquet")
            .partitionBy("outcome")
        )
        return writer.option("path", f"{self.folder}/readings")

    def _stored(self) -> DataFrame:
        empty_source = parquet.create_empty_df(
            self.spark,
            StructType.fromDDL(self.config.source_schema or RAW_READING_SCHEMA),
        )
        return parquet.read(
            self.spark,
            f"{self.folder}/readings",
            classify_readings(empty_source, self.config).schema,
        )


class MessageDeduplicationJob(IncrementalMergeJob):
    """Deduplicates readings by ``message_id``, keeping the earliest valid delivery, with no limit on lateness."""

    def absorb(self, batch: DataFrame, change_id: str) -> None:
        readings = get_valid_rows(
            classify_messages(batch, self.config)
        ).withColumnRenamed("received_at", "first_received_at")
        self._table.merge(_get_earliest_deliveries(readings), change_id)

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark,
            f"{self.folder}/messages",
            _UNIQUE_MESSAGE_SCHEMA,
            _get_earliest_deliveries,
        )


def _get_earliest_deliveries(readings: DataFrame) -> DataFrame:
    earliest = F.min(
        F.struct("first_received_at", "time", *CHANNEL_KEYS, "value")
    ).alias("earliest")
    return (
        readings.groupBy("message_id").agg(earliest).select("message_id", "earliest.*")
    )


class GatewayQualityJob(IncrementalMergeJob):
    """Counts malformed, invalid, kept and kept-but-delayed messages per gateway and UTC hour of receipt.

    The ``alert`` column flags the hours in which any message was dropped.
    """

    delay = timedelta(seconds=5)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: Config = DEFAULT_CONFIG,
        alert: AlertHook | None = None,
    ):
        """``alert`` is called after each batch that drops messages, and again if that batch is retried."""
        super().__init__(spark, folder, config)
        self._alert = alert

    def absorb(self, batch: DataFrame, change_id: str) -> None:
        outcome = F.col("outcome")
        conditions = {
            "messages": F.lit(True),
            "malformed": outcome == "malformed",
            "invalid": ~outcome.isin(OUTCOME_KEPT, "malformed"),
            "kept": outcome == OUTCOME_KEPT,
            "delayed": (outcome == OUTCOME_KEPT)
            & (micros_between("time", "received_at") > to_micros(self.delay)),
        }
        counts = (
            classify_messages(batch, self.config)
            .groupBy(
                "envelope.gateway",
                bin_start("received_at", timedelta(hours=1)).alias("hour_start"),
            )
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
        )
        with cached(counts) as counts:
            self._table.merge(counts, change_id)
            alert_on_dropped_rows(
                counts.agg(F.sum("messages") - F.sum("kept")).first()[0], self._alert
            )

    def read(self) -> DataFrame:
        return self._table.read().withColumn("alert", F.col("kept") < F.col("messages"))

    @cached_property
    def _table(self) -> MergeTable:
        schema = ", ".join(
            [
                "gateway string, hour_start timestamp",
                *(f"{name} bigint" for name in _GATEWAY_COUNT_COLUMNS),
            ]
        )
        sum_counts = merge_by_aggregation(
            ["gateway", "hour_start"],
            [F.sum(name).alias(name) for name in _GATEWAY_COUNT_COLUMNS],
        )
        return MergeTable(self.spark, f"{self.folder}/quality", schema, sum_counts)

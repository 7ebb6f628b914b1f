"""Streaming sessionization and overload alerts."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstrace.analytics.usage import build_activity_spans, join_sessions
from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.functions.instants import to_micros
from presstrace.operators.cleaning import filter_by_fields
from presstrace.operators.joins import LookupTable
from presstrace.operators.quality import accepted_readings
from presstrace.schema import FORCE_FIELDS, TRACK_KEYS
from presstrace.sinks.merge_table import MergeTable, merge_by_aggregation
from presstrace.streaming.job import IncrementalMergeJob

_SESSION_SCHEMA = """
    run_uuid bigint, robot_id bigint, start_time timestamp, stop_time timestamp, duration_us bigint, readings bigint
"""
_OVERLOAD_WINDOW_SCHEMA = "run_uuid bigint, robot_id bigint, window_start timestamp, excesses bigint, peak_force double"


class StreamingSessionsJob(IncrementalMergeJob):
    """Maintains each track's activity sessions, including the open one. A late reading may merge two sessions."""

    def absorb(self, batch_df: DataFrame, change_id: str) -> None:
        self._table.merge(
            join_sessions(
                build_activity_spans(accepted_readings(batch_df, self.config))
            ),
            change_id,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/sessions", _SESSION_SCHEMA, join_sessions
        )


class OverloadAlertsJob(IncrementalMergeJob):
    """Alerts on sliding windows in which a track's force components exceed its limit at least ``min_excesses`` times.

    Windows below that threshold are stored too, because late readings may still bring them up to it.
    """

    window = timedelta(seconds=1)
    slide = timedelta(milliseconds=500)
    min_excesses = 3

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: Config = DEFAULT_CONFIG,
        *,
        limits: DataFrame,
    ):
        """``limits`` has one ``force_limit`` per run and robot. It is read once, when the job is created."""
        super().__init__(spark, folder, config)
        self._limits = LookupTable(limits, TRACK_KEYS)

    def absorb(self, batch_df: DataFrame, change_id: str) -> None:
        sliding_window = F.window(
            "time",
            *(
                f"{to_micros(duration)} microseconds"
                for duration in (self.window, self.slide)
            ),
        )
        counts_df = (
            self._limits.attach(
                filter_by_fields(accepted_readings(batch_df, self.config), FORCE_FIELDS)
            )
            .filter(F.abs("value") > F.col("force_limit"))
            .groupBy(*TRACK_KEYS, sliding_window["start"].alias("window_start"))
            .agg(
                F.count("*").alias("excesses"),
                F.max(F.abs("value")).alias("peak_force"),
            )
        )
        self._table.merge(counts_df, change_id)

    def read(self) -> DataFrame:
        return self._table.read().filter(F.col("excesses") >= self.min_excesses)

    @cached_property
    def _table(self) -> MergeTable:
        aggregations = [
            F.sum("excesses").alias("excesses"),
            F.max("peak_force").alias("peak_force"),
        ]
        merge_fn = merge_by_aggregation([*TRACK_KEYS, "window_start"], aggregations)
        layout = f"windows of {self.window} every {self.slide}"
        return MergeTable(
            self.spark,
            f"{self.folder}/alerts",
            _OVERLOAD_WINDOW_SCHEMA,
            merge_fn,
            layout=layout,
        )

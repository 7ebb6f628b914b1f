"""Base classes and partitioning settings for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from presstrace.config import DEFAULT_CONFIG, Config, SettingsError
from presstrace.functions.instants import DAY, bin_number

_BYTES_PER_BUCKET = 16 << 30
_PERIODS_PER_DAY = (1, 4, 24, 144)
_MAX_BUCKETS = 1024


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning of the state that later batches look up. It is stored with the job's tables and cannot be changed.

    A batch writes only its own rows regardless of partitioning, but reads the partitions containing adjacent rows.

    Attributes:
        period: The time span of one bins partition. For a high-volume feed, use only a few trigger intervals.
        buckets: The number of hash buckets per period, across which runs are distributed.
        key_buckets: The number of hash buckets for the summaries, which are looked up by run alone.
    """

    period: timedelta = DAY
    buckets: int = 16
    key_buckets: int = 1024

    def __post_init__(self) -> None:
        if self.period <= timedelta(0) or DAY % self.period:
            raise SettingsError(f"the period must divide a day: {self.period}")
        if min(self.buckets, self.key_buckets) < 1:
            raise SettingsError("there must be at least one bucket")

    @classmethod
    def for_volume(cls, source_bytes: int) -> Self:
        """Choose a spec for a feed's total Parquet size, shortening the period before adding buckets."""
        target_partitions = 1 + source_bytes // _BYTES_PER_BUCKET
        periods_per_day = max(
            count for count in _PERIODS_PER_DAY if count <= target_partitions
        )
        return cls(
            DAY / periods_per_day,
            min(target_partitions // periods_per_day, _MAX_BUCKETS),
            min(target_partitions, _MAX_BUCKETS),
        )

    def by_run(self) -> Column:
        """Return the partition key for rows that are looked up by run."""
        return F.pmod(F.xxhash64("run_uuid"), F.lit(self.key_buckets))

    def by_time(self, time: Column) -> Column:
        """Return the partition key by period and run. Partition size does not grow with history or run length."""
        return F.concat_ws(
            "_",
            bin_number(time, self.period),
            F.pmod(F.xxhash64("run_uuid"), F.lit(self.buckets)),
        )


DEFAULT_PARTITION_SPEC = PartitionSpec()


class StreamJob(ABC):
    """A job that stores its output, state tables and stream checkpoint in one directory.

    When restarted on the same directory, it resumes from the checkpoint.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: Config = DEFAULT_CONFIG
    ):
        self.spark = spark
        self.folder = folder
        self.config = config

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"30 seconds"``. Without one, process available data and stop."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. :meth:`start` sets the trigger and checkpoint location."""


class IncrementalMergeJob(StreamJob):
    """A job that aggregates each micro-batch and merges it into stored tables.

    Readings may arrive days late and none may be dropped, so no watermark could safely evict rows from Spark's state
    store. State is kept in merge tables instead, to which each batch adds only its own aggregated rows.
    """

    @abstractmethod
    def absorb(self, batch_df: DataFrame, change_id: str) -> None:
        """Merge one batch. Must be idempotent: a failed batch is retried with the same rows and ``change_id``."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.absorb(batch_df, f"batch {batch_id}")
        )

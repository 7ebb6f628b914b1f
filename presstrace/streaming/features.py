"""Incrementally update bins, run statistics and the feature dataset from out-of-order readings.

No batch recomputes a whole run. Each run is split into time slices (*pieces*) of the configured ``file_span``. A piece
depends on a track's other pieces only through their summaries (*legs*), which hold the first point, the last point and
the distance travelled in between.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.functions.instants import bin_number, bin_start, to_micros
from presstrace.functions.text import named
from presstrace.operators.cleaning import filter_by_fields
from presstrace.operators.downsample import latest_sample
from presstrace.operators.joins import LookupTable
from presstrace.operators.kinematics import wide_features
from presstrace.operators.ordered import SLICE_COL
from presstrace.operators.quality import accepted_readings
from presstrace.operators.travel import summarise_legs, compute_statistics_from_legs
from presstrace.schema import POSITION_FIELDS, RUN_KEYS, TRACK_KEYS
from presstrace.session import estimate_write_partitions
from presstrace.sinks.dataset import Dataset
from presstrace.sinks.merge_table import (
    MergeTable,
    merge_by_aggregation,
    merge_by_upsert,
)
from presstrace.sinks.outputs import STATISTICS_SCHEMA, Outputs, derived_schema
from presstrace.streaming.job import (
    DEFAULT_PARTITION_SPEC,
    IncrementalMergeJob,
    PartitionSpec,
)
from presstrace.workspace import cached

_LEG_KEYS = [*TRACK_KEYS, "piece"]
_RUN_PIECE_KEYS = [*RUN_KEYS, "piece"]


class StreamingBinsJob(IncrementalMergeJob):
    """Maintains each track's bins. Values carry their event time, so the latest is kept regardless of arrival order."""

    def absorb(self, batch_df: DataFrame, change_id: str) -> None:
        self._bins.merge(self._binned(batch_df), change_id)

    def read(self) -> DataFrame:
        return self._values(self._bins.read()).drop("piece")

    def _binned(self, batch_df: DataFrame) -> DataFrame:
        fields = self.config.fields
        return (
            filter_by_fields(accepted_readings(batch_df, self.config), fields)
            .groupBy(
                bin_start("time", self.config.bin_width).alias("time"), *TRACK_KEYS
            )
            .agg(*(latest_sample(field).alias(field) for field in fields))
            .withColumn("piece", bin_number("time", self.config.file_span))
        )

    def _values(self, bins_df: DataFrame) -> DataFrame:
        return bins_df.select(
            *_LEG_KEYS,
            "time",
            *(named(field)["value"].alias(field) for field in self.config.fields),
        )

    @cached_property
    def _bins(self) -> MergeTable:
        return self._bins_table()

    def _bins_table(
        self, partition_expr: Column | None = None, parts: PartitionSpec | None = None
    ) -> MergeTable:
        config = self.config
        samples_ddl = ", ".join(
            f"`{field}` struct<time: timestamp, value: double>"
            for field in config.fields
        )
        schema = f"time timestamp, run_uuid bigint, robot_id bigint, piece bigint, {samples_ddl}"
        merge_fn = merge_by_aggregation(
            ["time", *_LEG_KEYS],
            [F.max(named(field)).alias(field) for field in config.fields],
        )
        layout = f"bins of {config.bin_width}, pieces of {config.file_span}, {parts or 'no parts'}"
        return MergeTable(
            self.spark, f"{self.folder}/bins", schema, merge_fn, partition_expr, layout
        )


class _StreamingLegsJob(StreamingBinsJob):
    """Also maintains one leg per track and piece. Bins and legs are partitioned so that a batch can prune its reads."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: Config = DEFAULT_CONFIG,
        parts: PartitionSpec = DEFAULT_PARTITION_SPEC,
    ):
        super().__init__(spark, folder, config)
        self.parts = parts

    @cached_property
    def _bins(self) -> MergeTable:
        piece_start = F.timestamp_micros(
            F.col("piece") * to_micros(self.config.file_span)
        )
        return self._bins_table(self.parts.by_time(piece_start), self.parts)

    @cached_property
    def _other_fields(self) -> list[str]:
        return [field for field in self.config.fields if field not in POSITION_FIELDS]

    @cached_property
    def _legs(self) -> MergeTable:
        values_ddl = ", ".join(
            f"`{field}`: double" for field in (*POSITION_FIELDS, *self._other_fields)
        )
        endpoints_ddl = f"first struct<time: timestamp, {values_ddl}>, last struct<time: timestamp, {values_ddl}>"
        metric = self.config.distance
        schema = f"run_uuid bigint, robot_id bigint, piece bigint, {endpoints_ddl}, inner_{metric} double"
        return MergeTable(
            self.spark,
            f"{self.folder}/legs",
            schema,
            merge_by_upsert(_LEG_KEYS),
            self.parts.by_run(),
            metric,
        )

    def _take_in(self, batch_df: DataFrame, change_id: str) -> DataFrame:
        """Merge the batch's bins, recompute the affected legs, and return all legs of the affected runs.

        For each updated leg, ``earliest`` and ``latest`` give the time range of the bins it received in this batch.
        """
        with cached(self._binned(batch_df)) as updates_df:
            self._bins.merge(updates_df, change_id)
            time_ranges_df = updates_df.groupBy(*_LEG_KEYS).agg(
                F.min("time").alias("earliest"), F.max("time").alias("latest")
            )
            affected_legs = LookupTable(time_ranges_df, _LEG_KEYS)
        bins_df = self._values(self._bins.matching(affected_legs))
        self._legs.merge(
            summarise_legs(
                bins_df, self.config.distance, _LEG_KEYS, self._other_fields
            ),
            change_id,
        )
        affected_runs = LookupTable(
            affected_legs.table.select(*RUN_KEYS).distinct(), RUN_KEYS
        )
        return affected_legs.attach(
            self._legs.matching(affected_runs, spread=["piece"]),
            "left",
            spread=["piece"],
        )


class StreamingStatisticsJob(_StreamingLegsJob):
    """Maintains one statistics row per run and robot. A late bin between two others splits their segment in two."""

    def absorb(self, batch_df: DataFrame, change_id: str) -> None:
        run_legs_df = self._take_in(batch_df, change_id).withColumnRenamed(
            "piece", SLICE_COL
        )
        self._statistics.merge(
            compute_statistics_from_legs(run_legs_df, self.config.distance), change_id
        )

    def read(self) -> DataFrame:
        return self._statistics.read()

    @cached_property
    def _statistics(self) -> MergeTable:
        return MergeTable(
            self.spark,
            f"{self.folder}/statistics",
            STATISTICS_SCHEMA,
            merge_by_upsert(TRACK_KEYS),
        )


class _PiecePartitionedOutputs(Outputs):
    """Outputs whose feature dataset is partitioned by run and piece."""

    @cached_property
    def derived(self) -> Dataset:
        schema = derived_schema(self.config).add("piece", "long")
        return Dataset(
            self.spark,
            self.config.required("derived_path"),
            schema,
            _RUN_PIECE_KEYS,
            sort_by=["time"],
        )


class StreamingFeaturesJob(_StreamingLegsJob):
    """Maintains the feature dataset by run. A batch overwrites only the pieces containing its bins or adjacent bins."""

    @cached_property
    def outputs(self) -> Outputs:
        """The stored dataset, for SQL and range queries."""
        return _PiecePartitionedOutputs(
            self.spark, replace(self.config.stored_in(self.folder), by_date=False)
        )

    def absorb(self, batch_df: DataFrame, change_id: str) -> None:
        with cached(_mark_stale(self._take_in(batch_df, change_id))) as marked_df:
            stale_pieces = LookupTable(
                marked_df.filter("stale").select(*_RUN_PIECE_KEYS).distinct(),
                _RUN_PIECE_KEYS,
            )
            endpoints_df = marked_df.filter("NOT stale").select(
                *_LEG_KEYS, F.inline(F.array("first", "last"))
            )
            # Cache the bins: the features scan them twice, and each scan would merge the stored deltas again.
            with cached(
                self._values(self._bins.matching(stale_pieces))
            ) as affected_bins_df:
                bins_df = affected_bins_df.unionByName(
                    endpoints_df, allowMissingColumns=True
                ).withColumnRenamed("piece", SLICE_COL)
                features_df = wide_features(
                    bins_df.repartition(
                        estimate_write_partitions(
                            affected_bins_df, affected_bins_df.count()
                        ),
                        *RUN_KEYS,
                        SLICE_COL,
                    ),
                    self.config,
                )
                output_df = features_df.withColumn(
                    "piece", bin_number("time", self.config.file_span)
                )
                self.outputs.derived.replace(
                    stale_pieces.attach(output_df, "left_semi", spread=["piece"]),
                    change_id,
                    levels=2,
                )

    def read(self) -> DataFrame:
        return self.outputs.derived.read().drop("piece")


def _mark_stale(run_legs_df: DataFrame) -> DataFrame:
    """Flag legs as ``stale`` if the features for their run and piece must be recomputed.

    A piece is stale if it received bins, or if the adjoining boundary bin of the track's previous or next piece did.
    """
    track_window = Window.partitionBy(*TRACK_KEYS).orderBy("piece")
    start_updated = F.col("earliest") == F.col("first.time")
    end_updated = F.col("latest") == F.col("last.time")
    is_affected = (
        F.isnotnull("earliest")
        | F.lead(start_updated).over(track_window)
        | F.lag(end_updated).over(track_window)
    )
    marked_df = run_legs_df.withColumn("stale", F.coalesce(is_affected, F.lit(False)))
    return marked_df.withColumn(
        "stale", F.max("stale").over(Window.partitionBy(*_RUN_PIECE_KEYS))
    )

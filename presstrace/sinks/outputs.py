"""The batch job's two output datasets and a SQL interface for querying them."""

import re
import threading
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DayTimeIntervalType,
    DoubleType,
    LongType,
    StructType,
    TimestampType,
)

from presstrace.config import Config
from presstrace.functions.instants import to_micros, utc_date
from presstrace.operators.kinematics import unpivot_robot_features, wide_feature_names
from presstrace.operators.ordered import SLICE_COL, assign_time_slices
from presstrace.operators.reshape import unpivot_robots
from presstrace.schema import RUN_KEYS
from presstrace.session import estimate_write_partitions
from presstrace.sinks.dataset import Dataset

# The runtime is also stored in microseconds because non-Spark readers do not recognise the interval type.
STATISTICS_SCHEMA = (
    StructType()
    .add("run_uuid", LongType())
    .add("robot_id", LongType())
    .add("start_time", TimestampType())
    .add("stop_time", TimestampType())
    .add("total_runtime", DayTimeIntervalType())
    .add("total_runtime_us", LongType())
    .add("total_distance", DoubleType())
)

_SPLIT_RUNS_PER_TASK = 2
# Temp views are session-scoped, so a query must be resolved before another thread replaces them.
_VIEW_NAME_LOCK = threading.Lock()


def repartition_by_output_file(
    bins: DataFrame,
    config: Config,
    keys: Sequence[str] = RUN_KEYS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Co-locate the bins that will share a file in the feature dataset. Also scans the bins to count them.

    Most runs get a single file, regardless of time gaps. To limit skew, the largest runs (a fixed number per task) are
    split into ``file_span`` slices, so any unsplit run is only a fraction of a task's workload. Pass
    ``num_partitions`` if the task count is already known.
    """
    valid_df = bins.filter(F.isnotnull("run_uuid"))
    num_partitions = num_partitions or estimate_write_partitions(
        valid_df, valid_df.count()
    )
    run_sizes_df = valid_df.groupBy(*RUN_KEYS).agg(F.count("*").alias("_size"))
    largest_df = run_sizes_df.orderBy(F.desc("_size"), *RUN_KEYS).limit(
        _SPLIT_RUNS_PER_TASK * num_partitions
    )
    joined_df = assign_time_slices(valid_df, config.file_span).join(
        F.broadcast(largest_df), list(RUN_KEYS), "left"
    )
    sliced_df = joined_df.withColumn(
        SLICE_COL, F.when(F.isnull("_size"), 0).otherwise(F.col(SLICE_COL))
    ).drop("_size")
    return sliced_df.repartition(num_partitions, *keys, SLICE_COL)


def derived_schema(config: Config) -> StructType:
    """Return the schema of the feature dataset."""
    schema = StructType().add("run_uuid", LongType()).add("time", TimestampType())
    for name in wide_feature_names(config):
        schema.add(name, DoubleType())
    return schema.add("bin_date", DateType()) if config.by_date else schema


def measurement_columns(config: Config) -> list[str]:
    """Return the names of the feature dataset columns that hold each robot's measured fields."""
    return [f"{field}_{robot}" for robot in config.robots for field in config.fields]


class Outputs:
    """The ``derived`` (wide features) and ``statistics`` (one row per run and robot) datasets, partitioned by run."""

    def __init__(self, spark: SparkSession, config: Config):
        self.spark = spark
        self.config = config
        self._listed: dict[tuple[str, bool], tuple[tuple, DataFrame]] = {}

    @cached_property
    def derived(self) -> Dataset:
        schema = derived_schema(self.config)
        partition_by = (*RUN_KEYS, "bin_date") if self.config.by_date else RUN_KEYS
        return Dataset(
            self.spark,
            self.config.required("derived_path"),
            schema,
            partition_by,
            sort_by=["time"],
        )

    @cached_property
    def statistics(self) -> Dataset:
        return Dataset(
            self.spark,
            self.config.required("statistics_path"),
            STATISTICS_SCHEMA,
            RUN_KEYS,
        )

    def store_derived(
        self, df: DataFrame, load_id: str | None = None, replace: bool = False
    ) -> None:
        """Write feature rows, which should be computed from bins partitioned by :func:`repartition_by_output_file`.

        ``replace`` overwrites all existing data for the runs in ``df``, across all dates.
        """
        output_df = (
            df.withColumn("bin_date", utc_date("time")) if self.config.by_date else df
        )
        (self.derived.replace if replace else self.derived.append)(output_df, load_id)

    def store_statistics(
        self,
        df: DataFrame,
        load_id: str | None = None,
        replace: bool = False,
        num_partitions: int | None = None,
    ) -> None:
        """Write one statistics file per run, using ``num_partitions`` tasks (estimated from data size by default)."""
        partitioned_df = df.repartition(
            num_partitions or estimate_write_partitions(df), *RUN_KEYS
        )
        (self.statistics.replace if replace else self.statistics.append)(
            partitioned_df, load_id
        )

    def stored_bins(self) -> DataFrame:
        """Read all measurements from the feature dataset, with one row per bin and robot that has any measurement."""
        wide_df = self.derived.read(
            bulk=True, columns=["time", *measurement_columns(self.config)]
        )
        return unpivot_robots(wide_df, self.config.fields, self.config.robots)

    def query(
        self,
        sql: str,
        merge_schema: bool = False,
        args: Mapping[str, object] | None = None,
        runs: Sequence[int] | None = None,
    ) -> DataFrame:
        """Run SQL on ``derived``, ``statistics`` and ``derived_per_robot``, as of the latest completed loads.

        A dataset's file listing is cached on the first query and refreshed only after a new load.

        Args:
            sql: The query to run. A filter on ``run_uuid`` reads only that run's files.
            merge_schema: Include columns that are not in the config, such as those of a robot added later.
            args: Values for the query's ``:name`` parameters.
            runs: Restrict the query to these runs, which avoids listing other partitions.

        Raises:
            ParseException: ``sql`` is not a query. Statements that write or drop data are rejected before execution.
        """
        view_loaders = {
            "derived": lambda: self._open(self.derived, merge_schema, runs),
            "derived_per_robot": lambda: unpivot_robot_features(
                self._open(self.derived, merge_schema, runs), self.config
            ),
            "statistics": lambda: self._open(self.statistics, merge_schema, runs),
        }
        # Opening a dataset lists its files, so open only those named in the query.
        views = {
            name: view_loaders[name]()
            for name in view_loaders.keys() & re.findall(r"\w+", sql.lower())
        }
        with _VIEW_NAME_LOCK:
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            self.spark.sql(f"DESCRIBE QUERY {sql}", args=dict(args or {}))
            return self.spark.sql(sql, args=dict(args or {}))

    def derived_between(
        self, start: Column, end: Column, runs: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the feature rows with ``start < time <= end``, optionally restricted to ``runs``.

        Files are sorted by time, so Parquet statistics allow data skipping. Out-of-range date partitions are pruned.
        """
        return self._between(self.derived.read(only=runs), start, end)

    def latest_derived(self, duration: timedelta) -> DataFrame:
        """Return the feature rows within ``duration`` of the dataset's latest timestamp, excluding the lower bound."""
        df = latest_df = self.derived.read()
        if self.config.by_date:
            latest_df = df.filter(
                F.col("bin_date") == df.agg(F.max("bin_date")).scalar()
            )
        end_us = F.lit(latest_df.agg(F.unix_micros(F.max("time"))).first()[0]).cast(
            "bigint"
        )
        return self._between(
            df,
            F.timestamp_micros(end_us - to_micros(duration)),
            F.timestamp_micros(end_us),
        )

    def _open(
        self, dataset: Dataset, merge_schema: bool, runs: Sequence[int] | None
    ) -> DataFrame:
        if runs is not None:
            return dataset.read(merge_schema, only=runs)
        cache_key = (dataset.path, merge_schema)
        version = dataset.version()
        if cache_key not in self._listed or self._listed[cache_key][0] != version:
            self._listed[cache_key] = version, dataset.read(merge_schema)
        return self._listed[cache_key][1]

    def _between(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        if self.config.by_date:
            df = df.filter(
                F.col("bin_date").between(utc_date(start), utc_date(end))
            ).drop("bin_date")
        return df.filter((F.col("time") > start) & (F.col("time") <= end))

"""Compaction of the small files left in the feature dataset by appended loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presstrace.config import SettingsError
from presstrace.functions.instants import floor_div
from presstrace.functions.text import named
from presstrace.operators.joins import LookupTable
from presstrace.operators.ordered import (
    preceding_frame,
    assign_time_slices,
    with_row_numbers,
)
from presstrace.session import estimate_write_partitions
from presstrace.sinks.dataset import Dataset
from presstrace.sinks.outputs import Outputs

ROWS_PER_FILE = 100_000


def describe_file_layout(dataset: Dataset) -> DataFrame:
    """Return the number of ``rows`` and ``files`` per partition, and whether any file time ranges ``overlap``.

    Ranges that share only a boundary timestamp do not count as overlapping.
    """
    partition_keys = list(dataset.partition_by)
    file_stats_df = (
        dataset.read()
        .select(*partition_keys, "time", F.input_file_name().alias("file"))
        .groupBy(*partition_keys, "file")
        .agg(
            F.count("*").alias("rows"),
            F.min("time").alias("start"),
            F.max("time").alias("stop"),
        )
    )
    prev_max_stop = F.max("stop").over(
        preceding_frame(Window.partitionBy(*partition_keys).orderBy("start", "stop"))
    )
    flagged_df = file_stats_df.withColumn(
        "overlap", F.coalesce(F.col("start") < prev_max_stop, F.lit(False))
    )
    aggregations = (
        F.sum("rows").alias("rows"),
        F.count("*").alias("files"),
        F.max("overlap").alias("overlap"),
    )
    return flagged_df.groupBy(*partition_keys).agg(*aggregations)


def compact_derived(outputs: Outputs, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact each run into the fewest files of at most ``rows_per_file`` rows, with non-overlapping time ranges.

    All rows, including duplicates across loads, are preserved with all their columns and load numbers. Runs that
    are already compact are skipped, so the operation is idempotent. If it is interrupted, readers still see each
    row exactly once. Datasets that are also partitioned by date are compacted within each date.
    """
    if rows_per_file < 1:
        raise SettingsError("a file must hold at least one row")
    dataset = outputs.derived
    dataset.settle()
    partition_keys = list(dataset.partition_by)
    row_count = F.col("rows")
    needs_compaction = F.col("overlap") | (
        F.col("files") > floor_div(row_count + rows_per_file - 1, rows_per_file)
    )
    partitions_to_compact = LookupTable(
        describe_file_layout(dataset)
        .filter(needs_compaction)
        .select(*partition_keys, row_count.alias("_rows")),
        partition_keys,
    )
    if partitions_to_compact.is_empty:
        return
    existing_df = dataset.read(merge_schema=True, with_load_no=True)
    to_compact_df = partitions_to_compact.attach(existing_df)
    columns = [named(name) for name in existing_df.columns]
    # Only runs that span multiple files need row numbers. The hash breaks timestamp ties deterministically.
    single_file_df = to_compact_df.filter(F.col("_rows") <= rows_per_file).select(
        *columns, F.lit(0).alias("_file")
    )
    multi_file_df = assign_time_slices(
        to_compact_df.filter(F.col("_rows") > rows_per_file)
    )
    numbered_df = with_row_numbers(
        multi_file_df, partition_keys, ["time", F.xxhash64(*columns)]
    )
    output_df = single_file_df.union(
        numbered_df.select(*columns, floor_div(F.col("place") - 1, rows_per_file))
    )
    num_partitions = estimate_write_partitions(
        output_df, partitions_to_compact.table.agg(F.sum("_rows")).first()[0]
    )
    dataset.rewrite(
        output_df.repartition(num_partitions, *partition_keys, "_file").drop("_file"),
        rows_per_file,
    )

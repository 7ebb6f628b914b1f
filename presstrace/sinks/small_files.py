"""Read and write large numbers of small Parquet partitions on a mounted file system.

On such a file system, Hadoop spawns a ``chmod`` process for every file and directory unless its native library is
available, and the driver moves each file into place. With one file per run, this overhead exceeds the compute time.
Instead, each task writes its own rows with Arrow, using the same directory layout.

Spark's Parquet reader copies the entire Hadoop configuration for every file, under a lock shared by all tasks on an
executor. For full scans, Spark therefore only lists the files and distributes them to tasks, which read them with Arrow.
"""

import os
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DayTimeIntervalType,
    DoubleType,
    IntegerType,
    LongType,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from presstrace.files import SharedPath
from presstrace.functions.text import named

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTEMPT_SCHEMA = "attempt string"
_CODECS = ("snappy", "gzip", "zstd")
# Values of these types need no escaping in partition directory names.
_KEY_TYPES = LongType | IntegerType | DateType
_VALUE_TYPES = _KEY_TYPES | DoubleType | TimestampType | DayTimeIntervalType
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCH_ROWS = 10_000


def can_write(df: DataFrame, target: SharedPath, partition_by: Sequence[str]) -> bool:
    """Return whether the target is mounted and partitioned, and the column types and codec are supported."""
    type_checks = (
        isinstance(f.dataType, _KEY_TYPES if f.name in partition_by else _VALUE_TYPES)
        for f in df.schema
    )
    is_partitioned = 0 < len(partition_by) < len(df.columns)
    return (
        target.mounted is not None
        and is_partitioned
        and all(type_checks)
        and _get_compression_codec(df) in _CODECS
    )


def append(
    df: DataFrame,
    target: SharedPath,
    partition_by: Sequence[str],
    rows_per_file: int = 0,
) -> None:
    """Append one file for each group of consecutive rows in a task that share a partition.

    A positive ``rows_per_file`` caps the rows in each file. Every task attempt writes to its own hidden staging
    directory. Files from the attempts that Spark accepted are committed only after all tasks succeed, so task retries
    do not duplicate rows.
    """
    spark = df.sparkSession
    root = target.mounted
    codec = _get_compression_codec(df)
    write_id = uuid.uuid4()
    data_schema = StructType(
        [field for field in df.schema if field.name not in partition_by]
    )
    footer = {
        "org.apache.spark.version": spark.version,
        "org.apache.spark.sql.parquet.row.metadata": data_schema.json(),
    }
    options = {
        "compression": codec,
        "use_dictionary": False,
        "write_page_checksum": True,
        "store_schema": False,
        # Arrow omits NaN from max statistics but Spark sorts it highest, so filter pushdown would skip matching rows.
        "write_statistics": [
            field.name
            for field in data_schema
            if not isinstance(field.dataType, DoubleType)
        ],
    }
    staging_path = target / f"_writing-{write_id}"
    staging_dir = staging_path.mounted

    def stage_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid.uuid4().hex[:16]
        os.mkdir(f"{staging_dir}/{attempt_id}")
        renamed = (batch.rename_columns(["", *data_schema.names]) for batch in batches)
        for (partition_dir, file_index), group in groupby(
            _split_batches_by_file(renamed, rows_per_file), itemgetter(0)
        ):
            name = quote(
                f"{partition_dir}/part-{attempt_id}-{write_id}.c{file_index:03}.{codec}.parquet",
                safe="",
            )
            file_batches = map(itemgetter(1), group)
            first_batch = next(file_batches)
            with pa.OSFile(
                f"{staging_dir}/{attempt_id}/{name}", "wb"
            ) as file, pa.BufferedOutputStream(file, 1 << 16) as sink:
                with pq.ParquetWriter(sink, first_batch.schema, **options) as writer:
                    writer.add_key_value_metadata(footer)
                    for file_batch in chain([first_batch], file_batches):
                        writer.write_batch(file_batch)
        yield pa.record_batch({"attempt": [attempt_id]})

    def commit_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for attempt_id in batch["attempt"].to_pylist():
                _move_files(f"{staging_dir}/{attempt_id}", root)
            yield batch

    path_segments = (
        F.concat(
            F.lit(f"{key}="),
            F.coalesce(named(key).cast("string"), F.lit(_NULL_PARTITION)),
        )
        for key in partition_by
    )
    # Rename columns by position because mapInArrow does not support dots in column names.
    output_df = df.select(
        F.concat_ws("/", *path_segments), *map(named, data_schema.names)
    ).toDF(*map(str, range(len(data_schema) + 1)))
    remove_staging = staging_path.make_folder()
    try:
        attempt_ids = pa.array(
            [
                row.attempt
                for row in output_df.mapInArrow(stage_files, _ATTEMPT_SCHEMA).collect()
            ],
            pa.string(),
        )
        spark.createDataFrame(
            pa.table({"attempt": attempt_ids}), _ATTEMPT_SCHEMA
        ).mapInArrow(commit_files, _ATTEMPT_SCHEMA).collect()
    finally:
        remove_staging()
    Path(root, "_SUCCESS").touch()


def can_read(source: SharedPath, schema: StructType) -> bool:
    """Return whether the source is mounted and the schema contains only supported numeric and temporal types."""
    return source.mounted is not None and all(
        isinstance(field.dataType, _VALUE_TYPES) for field in schema
    )


def read(
    files: DataFrame, partition_by: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the files listed by ``path`` and partition values in ``files``. Missing columns are filled with nulls."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    keys = [name for name in partition_by if name in schema.names]

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(zip(*batch.columns) for batch in batches)
        readers = (
            _read_file_batches(path.as_py(), dict(zip(keys, values)), arrow_schema)
            for path, *values in entries
        )
        return _coalesce_batches(chain.from_iterable(readers), arrow_schema)

    partition_cols = (named(key).cast(schema[key].dataType) for key in keys)
    paths_df = files.select(
        F.regexp_replace("path", "^file:", ""), *partition_cols
    ).toDF(*map(str, range(len(keys) + 1)))
    return paths_df.mapInArrow(read_files, schema)


def _read_file_batches(
    path: str, partition: Mapping[str, pa.Scalar], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the requested columns from one file. Column matching is case-insensitive, as in Spark."""
    options = {
        "page_checksum_verification": True,
        "coerce_int96_timestamp_unit": "us",
        "pre_buffer": False,
    }
    with pa.OSFile(path) as source, pq.ParquetFile(source, **options) as file:
        file_cols = {name.lower(): name for name in file.schema_arrow.names}
        names = [
            name
            for name in schema.names
            if name.lower() in file_cols and name not in partition
        ]
        for batch in file.iter_batches(
            _BATCH_ROWS,
            columns=[file_cols[n.lower()] for n in names],
            use_threads=False,
        ):
            arrays = dict(zip(names, batch.columns)) | {
                key: pa.repeat(v, len(batch)) for key, v in partition.items()
            }
            null_array = pa.nulls(len(batch))
            yield pa.record_batch(
                [arrays.get(name, null_array) for name in schema.names], schema=schema
            )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Combine small batches from many files into larger ones to reduce transfer overhead."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _BATCH_ROWS:
            yield from pa.Table.from_batches(
                buffer, schema
            ).combine_chunks().to_batches()
            buffer, num_rows = [], 0
    yield from pa.Table.from_batches(buffer, schema).combine_chunks().to_batches()


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split batches into slices keyed by partition directory (the first column) and output file index."""
    current_dir, file_index, capacity = None, -1, 0
    for batch in batches:
        encoded_dirs = pc.run_end_encode(batch.column(0))
        data_batch = batch.remove_column(0)
        start = 0
        for partition_dir, stop in zip(
            encoded_dirs.values.to_pylist(), encoded_dirs.run_ends.to_pylist()
        ):
            while start < stop:
                if partition_dir != current_dir or not capacity:
                    current_dir = partition_dir
                    file_index = file_index + 1
                    capacity = rows_per_file if rows_per_file > 0 else sys.maxsize
                length = min(stop - start, capacity)
                yield (partition_dir, file_index), data_batch.slice(start, length)
                start = start + length
                capacity = capacity - length


def _move_files(attempt_dir: str, root: str) -> None:
    """Move each staged file to the path under ``root`` that is URL-encoded in its name."""
    for name in os.listdir(attempt_dir):
        path = f"{root}/{unquote(name)}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        try:
            os.rename(f"{attempt_dir}/{name}", path)
        except FileNotFoundError:
            # Another attempt of this task may have already moved the file.
            if not os.path.exists(path):
                raise


def _get_compression_codec(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.parquet.compression.codec").lower()

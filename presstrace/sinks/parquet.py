"""Parquet read and write helpers shared by all jobs."""

import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presstrace.files import SharedPath
from presstrace.functions.text import named
from presstrace.session import temporary_settings
from presstrace.sinks import small_files

# Spark's default timestamp encoding has no usable statistics, which prevents data skipping on time filters.
_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# On a mounted file system, Hadoop writes a checksum file per data file, doubling the file count of outputs with one
# file per run. Parquet pages already have checksums. HDFS and object stores ignore these options.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}
# Vectored I/O helps on object stores, but on a mounted file system it starts threads for every file.
_NO_VECTORED_IO_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}
_MAX_RECORDS_PER_FILE_KEY = "maxRecordsPerFile"
_MIN_LISTING_TASKS = 8
# Files from the same write share an ID in their names and have the same schema.
_WRITE_ID_PATTERN = (
    r"/part-[0-9a-f]+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[.-]c\d+[^/]*$"
)
_MAX_SAMPLED_WRITES = 1024
_BINARY_FILE_COLUMNS = ("path", "modificationTime", "length", "content")
_STRING_PARTITIONS_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write to a path that must not exist yet, and return a DataFrame backed by the written files."""
    _write(rows, path, partition_by, "errorifexists")
    return read(rows.sparkSession, path, rows.schema)


def append(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    grouped: bool = False,
    **options: str,
) -> None:
    """Append rows without modifying existing files.

    Set ``grouped`` if each task's rows are sorted by partition, which enables the :mod:`small_files` writer.
    """
    spark = rows.sparkSession
    target = SharedPath(spark, path)
    if (
        grouped
        and options.keys() <= {_MAX_RECORDS_PER_FILE_KEY}
        and small_files.can_write(rows, target, partition_by)
    ):
        rows_per_file = options.get(_MAX_RECORDS_PER_FILE_KEY) or spark.conf.get(
            f"spark.sql.files.{_MAX_RECORDS_PER_FILE_KEY}"
        )
        small_files.append(rows, target, partition_by, int(rows_per_file))
    else:
        _write(rows, path, partition_by, "append", **options)


def read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    merge_schema: bool = False,
    partitions: Iterable[str] | None = None,
    bulk: bool = False,
) -> DataFrame:
    """Read a directory with an explicit schema, returning an empty DataFrame if it does not exist.

    Args:
        schema: The expected schema. Prevents type inference on partition columns.
        merge_schema: Include columns from all files, even those missing from ``schema``.
        partitions: Read only these partitions, such as ``run_uuid=7``. Unlike a filter, this avoids listing the rest.
        bulk: Indicates a full scan, which enables the :mod:`small_files` reader. Later filters then cannot skip files.
    """
    requested_paths = (
        [path]
        if partitions is None
        else [f"{path}/{partition}" for partition in partitions]
    )
    folders = [
        folder for folder in requested_paths if SharedPath(spark, folder).exists()
    ]
    if not folders:
        return create_empty_df(spark, schema)
    source = SharedPath(spark, path)
    options = _PAGE_CHECKSUM_OPTIONS | (
        _NO_VECTORED_IO_OPTIONS if source.mounted else {}
    )
    with _batched_listing(spark):
        if merge_schema:
            schema = merge_schemas(schema, _infer_merged_schema(spark, folders))
        if bulk and small_files.can_read(source, schema):
            with temporary_settings(spark, _STRING_PARTITIONS_CONF):
                files_df = spark.read.load(folders, "binaryFile", basePath=path)
            return small_files.read(
                files_df, files_df.drop(*_BINARY_FILE_COLUMNS).columns, schema
            )
        rows = (
            spark.read.schema(schema)
            .options(basePath=path, **options)
            .parquet(*folders)
        )
    return rows.select(*map(named, schema.names))


def read_matching_partitions(
    spark: SparkSession, path: str, pattern: str, schema: StructType
) -> DataFrame:
    """Read the partitions under ``path`` that match a glob pattern, returning an empty DataFrame if none match."""
    try:
        with _batched_listing(spark):
            rows = (
                spark.read.schema(schema)
                .options(basePath=path, **_PAGE_CHECKSUM_OPTIONS)
                .parquet(f"{path}/{pattern}")
            )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, schema)
    return rows.select(*map(named, schema.names))


def merge_schemas(schema: StructType, more: StructType) -> StructType:
    """Return ``schema`` extended with the fields of ``more`` that it does not already contain."""
    return StructType(
        [*schema, *(field for field in more if field.name not in schema.names)]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def _batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery parallelism, as Spark would otherwise launch one listing task per directory."""
    num_tasks = str(max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS))
    return temporary_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def _infer_merged_schema(spark: SparkSession, folders: Sequence[str]) -> StructType:
    """Infer the merged schema, including partition columns. For up to 1,024 writes, sample one file per write."""
    files_df = spark.read.format("binaryFile").load(list(folders))
    write_id = F.coalesce(
        F.nullif(F.regexp_extract("path", _WRITE_ID_PATTERN, 1), F.lit("")), "path"
    )
    sample_paths = [
        path
        for _, path in files_df.groupBy(write_id)
        .agg(F.min("path"))
        .take(_MAX_SAMPLED_WRITES + 1)
    ]
    if not sample_paths:
        return StructType()
    if len(sample_paths) > _MAX_SAMPLED_WRITES or any(
        re.search(r"[][{}*?\\]", path) for path in sample_paths
    ):
        return spark.read.parquet(*folders, mergeSchema=True).schema
    partition_schema = files_df.drop(*_BINARY_FILE_COLUMNS).schema
    return merge_schemas(
        spark.read.parquet(*sorted(sample_paths), mergeSchema=True).schema,
        partition_schema,
    )


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options: str
) -> None:
    writer = rows.write.mode(mode).options(**_NO_CHECKSUM_FILE_OPTIONS, **options)
    # Measurements rarely repeat, so only tables with string columns benefit from dictionary encoding.
    writer.option(
        "parquet.enable.dictionary",
        any(dtype == "string" for _, dtype in rows.drop(*partition_by).dtypes),
    )
    with temporary_settings(rows.sparkSession, _TIMESTAMP_CONF):
        writer.parquet(path, partitionBy=list(partition_by) or None)

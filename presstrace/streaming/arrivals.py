"""Read incoming files as a stream, and replay stored tables as file streams."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presstrace.files import SharedPath
from presstrace.functions.instants import floor_div
from presstrace.schema import RAW_READING_SCHEMA
from presstrace.session import tune_shuffles
from presstrace.sinks import parquet
from presstrace.streaming.job import StreamJob

# Schema of the messages delivered by the gateways.
MESSAGE_SCHEMA = (
    "message_id bigint, received_at timestamp, gateway string, payload string"
)
# Each replay batch has only a subset of the table's files. Small row groups let all cores read it in parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(1 << 20)}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str = RAW_READING_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay(
    job: StreamJob, path: str, schema: str = RAW_READING_SCHEMA, batches: int = 3
) -> None:
    """Replay a stored Parquet table through a streaming job, for backfills and test runs.

    Rows are delivered unchanged in at least ``batches`` micro-batches. A table with enough files is streamed in
    place. Otherwise it is first split into batches in the job's directory, and the job resumes from its checkpoint for
    each one. Call this again to replay additional tables.
    """
    source_df = tune_shuffles(job.spark.read.schema(schema).parquet(path))
    if (num_files := len(source_df.inputFiles())) >= max(batches, 2):
        job.start(
            read_parquet_stream(job.spark, path, schema, num_files // batches)
        ).awaitTermination()
        return
    row_index = F.col("_metadata.row_index")
    max_file_rows = (source_df.agg(F.max(row_index)).first()[0] or 0) + 1
    replay_id = uuid.uuid4().hex[:12]
    staging_dir = SharedPath(job.spark, f"{job.folder}/waiting/{replay_id}")
    landing_dir = SharedPath(job.spark, f"{job.folder}/arrived")
    batched_df = source_df.withColumn(
        "batch", floor_div(row_index * batches, max_file_rows)
    )
    parquet.append(batched_df, str(staging_dir), ["batch"], **_SMALL_ROW_GROUP_OPTIONS)
    for batch_index in range(batches):
        if (batch_dir := staging_dir / f"batch={batch_index}").exists():
            batch_dir.move_to(landing_dir / f"{replay_id}-{batch_index}")
            job.start(
                read_parquet_stream(job.spark, str(landing_dir), schema)
            ).awaitTermination()

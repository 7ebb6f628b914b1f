"""Build randomly ordered training shards with a two-pass external shuffle.

The first pass uses a seeded hash to partition the records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all records, and
each shard is a contiguous range of it. No global sort is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presstrace.llm.frames import (
    as_json,
    repartition_by_group,
    materialize,
    repeat_rows,
    sha256,
)
from presstrace.operators.ordered import SLICE_COL, with_running_sums

BUCKET_BYTES = 16 << 20


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one row. The order depends only on row content, ``shards``, ``seed`` and
    ``bucket_bytes``, not on input order, partitioning or the cluster. Null, empty and long values are preserved.
    Duplicate rows are all kept and shuffled independently. Existing ``shard`` or ``slot`` columns are replaced. With
    fewer rows than shards, the trailing shards are empty. Empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    records = df.drop("shard", "slot").select(F.struct("*").alias("record"))
    with_json = records.withColumn("written", as_json(F.col("record")))
    hashed = with_json.select(
        "record",
        sha256(F.col("written")).alias("digest"),
        F.octet_length("written").alias("size"),
    )
    digest_stats = materialize(
        hashed.groupBy("digest").agg(
            F.count("*").alias("copies"), F.sum("size").alias("size")
        )
    )
    totals = digest_stats.agg(
        F.count("*"), F.sum("copies"), F.sum(F.col("size") + 64 * F.col("copies"))
    ).first()
    num_distinct, num_rows, estimated_bytes = (value or 0 for value in totals)
    num_buckets = max(-(-estimated_bytes // bucket_bytes), shards)

    def assign_buckets(numbered: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(F.lit(seed), "digest", "copy")
        return numbered.withColumn(
            "bucket", F.pmod(row_hash, F.lit(num_buckets)).cast("int")
        )

    bucket_counts = (
        assign_buckets(repeat_rows(digest_stats, "copies", "copy", spread=True))
        .groupBy("bucket")
        .count()
    )
    sliced_counts = bucket_counts.withColumn(SLICE_COL, F.shiftright("bucket", 12))
    end_offsets = with_running_sums(
        sliced_counts, [], {"end": F.col("count")}, ["bucket"]
    )
    start_offsets = end_offsets.select(
        F.col("bucket").alias("pile"), (F.col("end") - F.col("count")).alias("start")
    )

    # Duplicate rows differ only by copy number. Without duplicates, every row is copy 0, which avoids a shuffle.
    if num_distinct == num_rows:
        numbered = hashed.select(
            "digest", "record", F.lit(0).cast("long").alias("copy")
        )
    else:
        deduplicated = hashed.groupBy("digest").agg(
            F.first("record").alias("record"), F.count("*").alias("copies")
        )
        numbered = repeat_rows(deduplicated, "copies", "copy", spread=True).drop(
            "copies"
        )

    def shuffle_bucket(bucket: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        canonical_order = pc.sort_indices(
            bucket, [("digest", "ascending"), ("copy", "ascending")]
        ).to_pylist()
        permutation = _fisher_yates(
            canonical_order,
            np.random.default_rng([seed % (1 << 64), bucket_offset["pile"][0].as_py()]),
        )
        shard, slot = _assign_shards_and_slots(
            bucket_offset["start"][0].as_py() + np.arange(len(permutation)),
            num_rows,
            shards,
        )
        return pa.table(
            {
                "record": bucket["record"].take(permutation),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    buckets = repartition_by_group(
        assign_buckets(numbered), "bucket", num_buckets
    ).groupBy("bucket")
    schema = (
        StructType([numbered.schema["record"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    sharded = buckets.cogroup(
        repartition_by_group(start_offsets, "pile", num_buckets).groupBy("pile")
    ).applyInArrow(shuffle_bucket, schema)
    return sharded.select("record.*", "shard", "slot")


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` to a new directory, partitioned by ``shard``, and read it back.

    Each bucket is shuffled and written by the same task. Each file holds consecutive slots in order.
    """
    sharded = shuffle_into_shards(df, shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _fisher_yates(items: list[int], rng: np.random.Generator) -> list[int]:
    indices = np.arange(len(items) - 1, 0, -1)
    for i, j in zip(indices.tolist(), rng.integers(0, indices + 1).tolist()):
        items[i], items[j] = items[j], items[i]
    return items


def _assign_shards_and_slots(
    positions: np.ndarray, num_rows: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global positions to shards and slots. Any remainder goes to the first shards, one extra row each."""
    base_size, remainder = divmod(num_rows, shards)
    shard_offsets = np.arange(shards) * base_size + np.minimum(
        np.arange(shards), remainder
    )
    shard = np.searchsorted(shard_offsets, positions, "right") - 1
    return shard, positions - shard_offsets[shard]

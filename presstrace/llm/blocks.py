"""Corpus-wide n-gram counts for every text, without creating a row per n-gram.

Rows are hash-partitioned into *blocks* of a few megabytes. Each block pre-aggregates its n-gram counts and shuffles
them to *buckets* by fingerprint range, at about four bytes each. Each bucket sums the counts and returns totals only
for n-grams that occur more than once. A block emits each n-gram once regardless of its frequency, and block assignment
depends only on the data, so a retried task produces the same output.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from presstrace.llm.arrays import find_in_sorted, find_run_offsets
from presstrace.llm.frames import repartition_by_group
from presstrace.llm.post import PackedShuffle

BLOCK_BYTES = 6 << 20

CountLookup = Callable[[np.ndarray], np.ndarray]


def with_corpus_counts(
    texts: DataFrame,
    extract_fingerprints: Callable[[pa.Table], np.ndarray],
    process_block: Callable[[pa.Table, CountLookup], pa.Table],
    schema: pa.Schema,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the output of ``extract_fingerprints`` across blocks, then map each block to rows with ``process_block``.

    ``texts`` has a ``text`` column plus any key columns. A block is a table of these rows with their ``block`` id.
    Identical rows are deduplicated, with their count in ``copies``. ``process_block`` also receives a function that
    looks up the corpus counts of the block's fingerprints. Buckets compare 32 bits, so hash collisions inflate about
    one count in 4,000. Counts are consistent across blocks and never too low: a count of 1 guarantees uniqueness.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    num_blocks = max(
        -(-total_bytes // block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_bits = (num_blocks - 1).bit_length()
    counts_shuffle = PackedShuffle(
        1 << bucket_bits, sender=np.uint32, keys=np.uint32, counts=np.uint32
    )
    totals_shuffle = PackedShuffle(
        num_blocks, bucket=np.uint32, keys=np.uint32, totals=np.uint32
    )

    def to_bucketed_keys(fingerprints: np.ndarray) -> np.ndarray:
        """Truncate each fingerprint to its bucket id followed by its 32-bit key within that bucket."""
        return fingerprints >> (32 - bucket_bits)

    def emit_partial_counts(block: pa.Table) -> pa.Table:
        sorted_keys = np.sort(to_bucketed_keys(extract_fingerprints(block)))
        block_id = block["block"][0].as_py()
        run_offsets = find_run_offsets(sorted_keys)
        distinct_keys = sorted_keys[run_offsets[:-1]]
        return counts_shuffle.pack(
            block_id, distinct_keys >> 32, block_id, distinct_keys, np.diff(run_offsets)
        )

    def sum_bucket_counts(partial_counts: pa.Table) -> pa.Table:
        (senders, keys, counts), bucket = (
            counts_shuffle.unpack(partial_counts),
            partial_counts["node"][0].as_py(),
        )
        _, key_indices = np.unique(keys, return_inverse=True)
        totals = np.minimum(
            np.bincount(key_indices, weights=counts), np.iinfo(np.uint32).max
        )[key_indices]
        is_repeated = totals > 1
        return totals_shuffle.pack(
            bucket, senders[is_repeated], bucket, keys[is_repeated], totals[is_repeated]
        )

    def process_with_totals(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        buckets, keys, totals = totals_shuffle.unpack(block_totals)
        repeated_keys, order = np.unique(
            buckets.astype(np.uint64) << 32 | keys, return_index=True
        )

        def lookup_counts(fingerprints: np.ndarray) -> np.ndarray:
            found, indices = find_in_sorted(
                repeated_keys, to_bucketed_keys(fingerprints)
            )
            counts = np.ones(len(fingerprints), np.uint32)
            counts[found] = totals[order[indices[found]]]
            return counts

        return process_block(block, lookup_counts)

    with_block_id = texts.withColumn(
        "block", F.pmod(F.xxhash64(*texts.columns), F.lit(num_blocks)).cast("int")
    )
    distinct_rows = (
        repartition_by_group(with_block_id, "block", num_blocks)
        .groupBy(*with_block_id.columns)
        .agg(F.count("*").alias("copies"))
    )
    blocks = distinct_rows.groupBy("block")
    corpus_totals = counts_shuffle.deliver(
        blocks.applyInArrow(emit_partial_counts, counts_shuffle.schema)
    ).applyInArrow(sum_bucket_counts, totals_shuffle.schema)
    return blocks.cogroup(totals_shuffle.deliver(corpus_totals)).applyInArrow(
        process_with_totals, from_arrow_schema(schema)
    )

"""Test that shards contain every row exactly once, in a random but reproducible order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from presstrace.llm import sharding
from presstrace.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    collect_row_counts,
    make_edge_case_documents,
    with_conflicting_columns,
)


def test_write_shards_preserves_edge_case_rows_in_contiguous_slots(frame, tmp_path):
    rows = [
        *((doc_id, f"text {doc_id}") for doc_id in range(100)),
        *make_edge_case_documents(),
    ]
    docs_df = with_conflicting_columns(frame(rows, DOCS_SCHEMA)).withColumn(
        "slot", F.lit("replaced")
    )
    sharded_df = write_shards(
        docs_df, str(tmp_path / "shards"), shards=7, bucket_bytes=50_000
    )
    assert collect_row_counts(sharded_df.drop("shard", "slot")) == Counter(
        (*row, *INTERNAL_COLUMN_NAMES) for row in rows
    )
    sizes = [len(range(shard, len(rows), 7)) for shard in range(7)]
    assert collect_row_counts(sharded_df.select("shard", "slot")) == Counter(
        (s, slot) for s in range(7) for slot in range(sizes[s])
    )
    for path in (tmp_path / "shards").glob("shard=*/*.parquet"):
        assert (np.diff(pq.read_table(path)["slot"].to_numpy()) == 1).all()


def test_shuffle_depends_on_seed_not_input_order(spark):
    def get_shuffled_ids(df, seed: int) -> list[int]:
        return [
            row.id
            for row in sorted(
                shuffle_into_shards(df, 4, seed).collect(), key=lambda row: row[1:]
            )
        ]

    shuffled_ids = get_shuffled_ids(spark.range(2000, numPartitions=2), seed=1)
    assert shuffled_ids == get_shuffled_ids(
        spark.range(1999, -1, -1, numPartitions=5), seed=1
    )
    assert abs(np.corrcoef(shuffled_ids, range(2000))[0, 1]) < 0.1
    assert (
        abs(
            np.corrcoef(
                np.argsort(shuffled_ids),
                np.argsort(get_shuffled_ids(spark.range(2000), seed=-2)),
            )[0, 1]
        )
        < 0.1
    )


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("id")
    )
    counts_df = (
        shuffle_into_shards(df, 10)
        .groupBy("shard")
        .agg(F.count_distinct("slot"), F.count_if(F.isnull("id")))
    )
    assert all(
        num_slots == 3000 and 850 < num_duplicates < 1150
        for _, num_slots, num_duplicates in counts_df.collect()
    )


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(19)
    permutation_counts = Counter(
        tuple(sharding._fisher_yates([0, 1, 2], rng)) for _ in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


@pytest.mark.parametrize("count", [0, 2])
def test_uses_lowest_shard_ids_when_fewer_rows_than_shards(frame, tmp_path, count):
    sharded_df = write_shards(
        frame([(1, None)] * count, DOCS_SCHEMA), str(tmp_path / "shards"), shards=5
    )
    assert sorted(collect_row_counts(sharded_df.select("shard", "slot"))) == [
        (shard, 0) for shard in range(count)
    ]

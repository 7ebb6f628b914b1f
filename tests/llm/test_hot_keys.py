"""Tests that hot keys are spread across tasks, even with broadcast joins and AQE skew join handling disabled."""

from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.llm import components, exact, frames, jaccard
from presstrace.session import temporary_settings
from tests.conftest import LARGE_TABLE_CONF
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_row_counts,
    replace_random_words,
    generate_words,
)
from tests.llm.test_exact import reference_exact_dedup
from tests.llm.test_jaccard import reference_jaccard_clusters

HOT_KEY_THRESHOLD = 100


@pytest.fixture
def shares(spark, monkeypatch) -> Iterator[list[float]]:
    """For each salted join with hot keys, record the largest fraction of a hot key's rows produced by one task."""
    max_shares = []

    def salted_join_spy(
        df: DataFrame, lookup_df: DataFrame, key: str, spread: str
    ) -> DataFrame:
        joined_df = frames.salted_join(df, lookup_df, key, spread)
        partition_counts = collect_row_counts(
            joined_df.select(F.xxhash64(key), F.spark_partition_id())
        )
        key_counts = Counter(key_hash for key_hash, _ in partition_counts.elements())
        if hot_key_shares := [
            count / key_counts[key_hash]
            for (key_hash, _), count in partition_counts.items()
            if key_counts[key_hash] >= HOT_KEY_THRESHOLD
        ]:
            max_shares.append(max(hot_key_shares))
        return joined_df

    monkeypatch.setattr(frames, "ROWS_PER_SALT", 2)
    for module in (components, exact, jaccard):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    with temporary_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        yield max_shares


def test_salted_join_matches_all_rows_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(frames, "MOST_TASKS", 5)
    df = spark.sql("SELECT id, int(sqrt(id)) AS root FROM range(400)")
    lookup_df = df.groupBy("root").agg(
        F.min("id").alias("square"), F.count("*").alias(frames.LOAD)
    )
    joined_df = frames.salted_join(
        df, frames.materialize(lookup_df), "root", spread="id"
    )
    assert collect_row_counts(joined_df) == Counter(
        (int(row_id**0.5), row_id, int(row_id**0.5) ** 2) for row_id in range(400)
    )


def test_exact_dedup_spreads_hot_text_across_tasks(frame, shares):
    rows = [
        (doc_id, f"text {doc_id}" if doc_id % 3 else "hot") for doc_id in range(900)
    ]
    assert collect_row_counts(
        exact.find_exact_duplicates(frame(rows, DOCS_SCHEMA))
    ) == reference_exact_dedup(rows, "smallest", False)
    assert shares and max(shares) < 0.4


def test_connected_components_spreads_hub_edges_across_tasks(frame, shares):
    edges_df = frame(
        [(500, spoke) for spoke in range(1000)], "one bigint, other bigint"
    )
    assert collect_row_counts(components.connected_components(edges_df)) == Counter(
        (node, 0) for node in range(1, 1000)
    )
    assert len(shares) >= 2 and max(shares) < 0.4


def test_near_dedup_spreads_large_groups_of_equal_and_similar_sets_across_tasks(
    frame, shares
):
    base_words = generate_words(7, 90)
    rows = [
        (seed, replace_random_words(base_words, seed, 1 + seed % 3))
        for seed in range(300)
    ]
    rows += [(1000 + i, "the same" if i % 2 else None) for i in range(600)]
    assert collect_row_counts(
        jaccard.cluster_near_duplicates(frame(rows, DOCS_SCHEMA), tile_weight=20_000)
    ) == reference_jaccard_clusters(rows)
    assert len(shares) >= 5 and max(shares) < 0.4

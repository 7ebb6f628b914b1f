"""Test the corpus queries on the sample tables against SQL, the tokenizer library, brute force and held-out labels."""

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from presstrace.llm import frames, queries
from tests import textbook
from tests.compare import to_pandas, to_sorted_tuples, assert_same_rows, run_sql
from tests.llm.corpus import collect_row_counts, digest, split_words
from tests.llm.test_neighbours import compute_recall


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.near_copies, queries.NEAR_DUPLICATES_SQL),
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["url_verdicts", "near_copies", "exact_copies", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_same_rows(query(spark, folder), run_sql(statement, folder))


def test_nearest_vectors_recall_is_at_least_90_percent(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(embeddings["embedding"].to_pylist())
    neighbours = to_sorted_tuples(
        queries.nearest_vectors(spark, str(data_root / "sf0.1"))
    )
    assert compute_recall(neighbours, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_token_digests_match_tokenizer_library(spark, folder, texts, tokenizer):
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert collect_row_counts(queries.token_digests(spark, folder)) == Counter(
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    )


def test_quality_scores_are_accurate_on_held_out_documents(spark, folder):
    scores = to_pandas(queries.quality_scores(spark, folder))
    assert scores.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        pq.read_table(f"{folder}/labels.parquet").to_pandas()
    )
    assert (holdout.predicted == holdout.quality).mean() >= 0.95
    assert textbook.roc_auc(holdout.score, holdout.quality) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, folder, name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    )
    assert np.array_equal(
        *(
            queries.train_quality_model(docs_df, df).weights
            for df in (labels_df, flipped_df)
        )
    )


def test_shard_listing_contains_all_documents_in_balanced_shards(spark, folder, texts):
    listing = to_pandas(queries.write_and_list_shards(spark, folder))
    expected = sorted(
        (doc_id, len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert sorted(zip(listing.doc_id, listing["size"], listing.text_crc32)) == expected
    slot_stats = listing.groupby("shard").slot.agg(["count", "nunique", "max"])
    assert (
        list(slot_stats.index) == list(range(24)) and np.ptp(slot_stats["count"]) <= 1
    )
    assert slot_stats["count"].equals(slot_stats["nunique"]) and slot_stats[
        "count"
    ].equals(slot_stats["max"] + 1)


def test_source_mix_is_within_tolerance_of_each_target(spark, folder, texts):
    mix = to_pandas(queries.source_mix(spark, folder))
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max", "source_size": "first"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (sources.target <= 2 * sources.source_size).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.source_mix])
def test_url_filters_and_source_mix_use_no_python_udfs(
    spark, folder, query, monkeypatch
):
    checkpointed_dfs = []
    original_checkpoint = frames.checkpoint
    monkeypatch.setattr(
        frames,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    result_df = query(spark, folder)
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*checkpointed_dfs, result_df]
    )
    assert checkpointed_dfs and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )

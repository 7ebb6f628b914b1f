"""Tests that corpus operators return the same rows when some of their tasks are rerun. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from presstrace.llm import frames, queries
from presstrace.llm.sharding import shuffle_into_shards
from tests.failures import ShuffleTracker
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_row_counts,
    replace_random_words,
    make_edge_case_documents,
    generate_words,
)


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory, tokenizer_dir) -> str:
    """Write a multi-file dataset that serves as documents, labels, pages, conversations and embeddings."""
    doc_rows = [
        (
            doc_id,
            replace_random_words(generate_words(doc_id % 40, 120), doc_id, doc_id % 3),
        )
        for doc_id in range(160)
    ] + make_edge_case_documents()
    vectors = np.random.default_rng(23).standard_normal((len(doc_rows), 20)).tolist()
    docs_df = frame(
        [(*row, vector) for row, vector in zip(doc_rows, vectors)],
        f"{DOCS_SCHEMA}, embedding array<float>",
    )
    derived_columns = {
        "source": "string(doc_id % 5)",
        "quality": "int(doc_id % 40 < 30)",
        "vec_id": "doc_id",
        "page_id": "doc_id",
        "url": "concat('https://example.org/en/', doc_id)",
        "conv_id": "doc_id div 4",
        "turn": "doc_id % 4",
        "role": "if(doc_id % 2 = 0, 'user', 'assistant')",
    }
    corpus_df = docs_df.withColumns(
        {name: F.expr(expression) for name, expression in derived_columns.items()}
    ).repartition(4)
    path = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        corpus_df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def chats(spark, folder):
    return queries.format_and_audit_chats(queries.read_corpus_table(spark, folder))


def shards(spark, folder):
    return shuffle_into_shards(
        queries.read_corpus_table(spark, folder).select("doc_id", "text"), 5
    )


@pytest.mark.parametrize(
    "query",
    [
        chats,
        queries.url_verdicts,
        queries.near_copies,
        queries.exact_copies,
        queries.nearest_vectors,
        queries.token_digests,
        queries.quality_scores,
        shards,
        queries.source_mix,
        queries.repeated_passages,
    ],
)
def test_results_are_unchanged_after_losing_half_the_shuffle_files_at_each_step(
    spark, folder, query, monkeypatch
):
    expected = collect_row_counts(query(spark, folder))
    tracker = ShuffleTracker(spark)
    original_checkpoint = frames.checkpoint
    loss_counts = []

    def inject_shuffle_loss(df):
        # A DataFrame reuses shuffle output across actions, so the next action reruns only tasks whose output was lost.
        df.collect()
        loss_counts.append(tracker.lose_half())
        return df

    monkeypatch.setattr(frames, "_RELEASE_SHUFFLES", {})
    monkeypatch.setattr(
        frames, "checkpoint", lambda df: original_checkpoint(inject_shuffle_loss(df))
    )
    assert collect_row_counts(inject_shuffle_loss(query(spark, folder))) == expected
    assert expected and sum(loss_counts) > 0

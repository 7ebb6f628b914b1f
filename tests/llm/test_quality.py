"""Tests for the quality classifier on held-out texts. All texts, including the low-quality ones, are synthetic."""

import numpy as np
import pytest

from presstrace.llm import quality
from presstrace.llm.quality import QualityModel, TrainingConfig, train_classifier
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_high_quality(doc_id: int) -> bool:
    return doc_id % 4 != 0


def make_text(doc_id: int) -> str:
    words = generate_words(doc_id, 20 + doc_id % 50)
    low_quality_variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 9)),
    ]
    return (
        " ".join(words) if is_high_quality(doc_id) else low_quality_variants[doc_id % 3]
    )


@pytest.fixture(scope="module")
def docs(frame):
    return with_conflicting_columns(
        frame(
            [
                *((doc_id, make_text(doc_id)) for doc_id in range(400)),
                *make_edge_case_documents(),
            ],
            DOCS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def labels(frame):
    edge_case_labels = [
        (None, 1),
        (300, None),
        (5000, 0),
        (900, 0),
        (901, 0),
        (911, 1),
        (911, 0),
        (911, 0),
    ]
    return with_conflicting_columns(
        frame(
            [
                *((doc_id, int(is_high_quality(doc_id))) for doc_id in range(300)),
                *edge_case_labels,
            ],
            LABELS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_classifier(docs, labels)


def find_misclassified_ids(model: QualityModel, docs) -> list[int]:
    scores = (
        docs.filter("doc_id BETWEEN 300 AND 399")
        .select("doc_id", model.score())
        .collect()
    )
    return [
        doc_id for doc_id, score in scores if (score >= 0.7) != is_high_quality(doc_id)
    ]


def test_classifies_held_out_texts_correctly(model, docs):
    assert find_misclassified_ids(model, docs) == []


def test_edge_case_scores_are_probabilities_and_null_is_scored_as_empty_text(
    model, docs
):
    scores = docs.select("text", model.score()).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]


def test_low_quality_suffix_lowers_score_of_long_text(model, frame):
    clean_prefix = " ".join(generate_words(1, 5000))
    df = frame(
        [(1, clean_prefix), (2, clean_prefix + " | ".join(generate_words(2, 50_000)))],
        DOCS_SCHEMA,
    )
    scores = dict(df.select("doc_id", model.score()).collect())
    assert scores[2] < 0.7 <= scores[1]


def test_sharded_training_is_invariant_to_row_order_and_duplicates(
    docs, labels, monkeypatch
):
    monkeypatch.setattr(quality, "_SHARD_BYTES", 40_000)
    baseline_model, shuffled_model = (
        train_classifier(df, labels) for df in (docs, docs.union(docs).repartition(3))
    )
    np.testing.assert_allclose(
        baseline_model.weights, shuffled_model.weights, atol=1e-9
    )
    assert find_misclassified_ids(baseline_model, docs) == []


def test_single_example_weights_match_update_rule(frame):
    config = TrainingConfig(
        max_examples=1, longest_ngram=1, epochs=1, alpha=2.0, beta=1.0, l1=0.1, l2=0.5
    )
    model = train_classifier(
        frame([(1, "one"), (2, "two")], DOCS_SCHEMA),
        frame([(1, 1), (2, 1)], LABELS_SCHEMA),
        config,
    )
    # Features: the word, its word shape, the two text boundaries, and the bias.
    gradients = [0.5 * np.sqrt(frequency) for frequency in (1 / 4, 1 / 4, 2 / 4, 1)]
    expected = [(gradient - 0.1) / ((1 + gradient) / 2 + 0.5) for gradient in gradients]
    assert sorted(model.weights[model.weights != 0]) == pytest.approx(expected)


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    assert (
        np.array_equal(loaded_model.weights, model.weights)
        and loaded_model.longest_ngram == model.longest_ngram
    )


def test_all_scores_are_one_half_without_training_examples(frame, docs):
    untrained_model = train_classifier(frame([], DOCS_SCHEMA), frame([], LABELS_SCHEMA))
    assert docs.select(untrained_model.score()).distinct().collect() == [(0.5,)]
    assert frame([], DOCS_SCHEMA).select(untrained_model.score()).isEmpty()

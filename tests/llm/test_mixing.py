"""Tests for corpus mixing, compared with hand-computed targets."""

from collections import Counter

import pytest

from presstrace.llm.mixing import CorpusMixer
from presstrace.session import temporary_settings
from tests.conftest import LARGE_TABLE_CONF
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    collect_row_counts,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)

SOURCED = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"
BUDGETS = [0.0, 0.25, 1.5, 3.0]


@pytest.fixture(scope="module")
def mixer(frame):
    """Return a mixer over sources of 2,000, 2,000, 6,000 and 10,000 words, with one to four words per document."""
    sources = ["a"] * 200 + ["B"] * 200 + ["é"] * 600 + [None] * 1000
    rows = [
        (4 * n + k, "w " * k, source)
        for n, source in enumerate(sources)
        for k in range(1, 5)
    ]
    return CorpusMixer(frame(rows, SOURCED))


@pytest.fixture(scope="module")
def plan(mixer):
    return mixer.plan(mixer.repeating_weights([5, 2, 1]), BUDGETS, max_epochs=2)


def test_redistributes_excess_budget_from_capped_sources(plan):
    targets = {(row.budget, row.source): row.target for row in plan.collect()}
    # Weights are assigned in code point order: B 5, a 2, é 1, null 5. Of 30,000 words, B and a are capped at 4,000 each.
    expected = {
        0.0: [0, 0, 0, 0],
        0.25: [5000 * weight / 13 for weight in (5, 2, 1, 5)],
        1.5: [4000, 4000, 22_000 / 6, 22_000 * 5 / 6],
        3.0: [4000, 4000, 12_000, 20_000],
    }
    assert targets == pytest.approx(
        {(b, s): t for b in BUDGETS for s, t in zip(["B", "a", "é", None], expected[b])}
    )


def test_source_totals_are_within_half_a_document_of_target_and_mixes_are_nested(
    mixer, plan
):
    report = mixer.report(plan).toPandas()
    source_totals = report.groupby(["budget", "source"], dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert (
        len(source_totals) == 16
        and (source_totals.taken - source_totals.target).abs().max() <= 2
    )
    copies = report.pivot(index="doc_id", columns="budget", values="copies")
    assert (
        len(copies) == 8000
        and copies.max().max() == 2
        and (copies.diff(axis=1).fillna(0) >= 0).all().all()
    )


def test_thresholds_are_unchanged_with_coarser_histograms_and_salted_joins(
    spark, mixer, plan
):
    with temporary_settings(spark, LARGE_TABLE_CONF):
        coarse_plan = mixer.plan(
            mixer.repeating_weights([5, 2, 1]), [1.5], max_epochs=2, bucket_bits=5
        )
    assert collect_row_counts(coarse_plan) == collect_row_counts(
        plan.where("budget = 1.5")
    )


def test_sampled_edge_case_rows_preserve_columns_and_match_reported_counts(frame):
    rows = [(*row, "odd") for row in make_edge_case_documents()]
    rows += [(1, "no weight", "left out"), (2, "", "no words"), (3, "x", None)]
    mixer = CorpusMixer(with_conflicting_columns(frame(rows, SOURCED)))
    weights_df = frame(
        [
            ("odd", 1.0),
            ("odd", 2.0),
            ("no words", 1.0),
            (None, 1.0),
            ("left out", None),
        ],
        WEIGHTS,
    )
    plan = mixer.plan(weights_df, [1.5], max_epochs=2)
    report = mixer.report(plan).collect()
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert {row.doc_id: row.copies for row in report if row.source != "odd"} == {
        1: 0,
        2: 0,
        3: 2,
    }
    sampled_rows = mixer.take(plan, 1.5).collect()
    assert {tuple(row) for row in sampled_rows} <= {
        (*row, *INTERNAL_COLUMN_NAMES) for row in rows
    }
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc_id for row in report for _ in range(row.copies)
    )


def test_empty_corpus_returns_empty_mix(frame):
    mixer = CorpusMixer(frame([], SOURCED))
    assert mixer.take(mixer.plan(mixer.repeating_weights([1]), [1.0]), 1.0).isEmpty()

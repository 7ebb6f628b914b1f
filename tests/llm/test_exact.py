"""Tests for exact deduplication, compared with a reference implementation that groups by the full text."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from presstrace.llm import exact
from presstrace.llm.exact import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    collect_row_counts,
    digest,
    lowercase_ascii,
    make_edge_case_documents,
    with_conflicting_columns,
)


def reference_exact_dedup(rows: list[tuple], keep: str, fold_case: bool) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text) if fold_case else text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = (min if keep == "smallest" else max)(
            set(ids) - {None}, default=None
        )
        expected.update(
            (
                member_id,
                canonical_id,
                len(ids),
                i == ids.index(canonical_id),
                digest(text),
            )
            for i, member_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(
    "keep, fold_case, shape",
    [("smallest", False, {}), ("largest", True, {"fan_in": 2, "node_entries": 100})],
)
def test_keeps_one_row_per_text_for_any_merge_tree_shape(frame, keep, fold_case, shape):
    rng = random.Random(10)
    rows = [
        (doc_id, rng.choice(["Hot", "hot", f"text {rng.randrange(700)}"]))
        for doc_id in range(-700, 800)
    ]
    rows += [*make_edge_case_documents(), (2**63 - 1, "least id")]
    result_df = find_exact_duplicates(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA)).repartition(5),
        keep,
        fold_case,
        **shape,
    )
    assert collect_row_counts(result_df) == reference_exact_dedup(rows, keep, fold_case)


def test_hash_collision_does_not_merge_texts_of_different_lengths():
    # Simulate a hash collision between two texts of different lengths.
    first_key, second_key = (
        bytes(32) + length.to_bytes(4) + bytes(4) for length in (1, 2)
    )
    runs = [
        [(first_key, False, 5, 0, 1), (second_key, False, 1, 1, 1)],
        [(first_key, False, 3, 2, 4)],
    ]
    packed_runs = pa.table(
        {"entries": [np.array(run, exact._ENTRY_DTYPE).tobytes() for run in runs]}
    )
    merged = exact._MergeTree(bits=1, digit_bits=1, prefer_largest=False).roots(
        packed_runs
    )
    assert [tuple(row.values()) for row in merged.to_pylist()] == [
        (first_key, 3, 2, 5),
        (second_key, 1, 1, 1),
    ]


def test_drop_exact_duplicates_preserves_all_columns(frame):
    expected_rows = [(3, "Same"), (3, "other"), (None, "no id"), (8, None)]
    duplicate_rows = [(3, "Same"), (1, "sAME"), (None, "other"), (7, "")]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(frame(duplicate_rows + expected_rows, DOCS_SCHEMA)),
        keep="largest",
        fold_case=True,
    )
    assert collect_row_counts(deduped_df) == Counter(
        (*row, *INTERNAL_COLUMN_NAMES) for row in expected_rows
    )


def test_empty_input_returns_no_groups(frame):
    assert find_exact_duplicates(frame([], DOCS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("settings", [{"keep": "first"}, {"fan_in": 3}, {"fan_in": 1}])
def test_rejects_invalid_settings(frame, settings):
    with pytest.raises(ValueError):
        find_exact_duplicates(frame([], DOCS_SCHEMA), **settings)

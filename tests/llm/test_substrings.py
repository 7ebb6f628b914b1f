"""Test substring deduplication against a brute-force count of every sliding window."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from presstrace.llm import substrings
from presstrace.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    replace_random_words,
    make_edge_case_documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    expected = Counter()
    for row, words in zip(rows, tokenized_docs):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_indices = {i + offset for i in starts for offset in range(window)}
        span_bounds = [
            i
            for i in range(len(words) + 1)
            if (i in removed_indices) != (i - 1 in removed_indices)
        ]
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected[
            *row,
            tuple(zip(span_bounds[::2], span_bounds[1::2])),
            len(words),
            len(removed_indices),
            kept_text,
        ] += 1
    return expected


def collect_result_counts(deduped_df) -> Counter:
    rows = deduped_df.select(
        "doc_id", "text", "repeated_spans", "n_words", "n_removed", "kept_text"
    ).collect()
    return Counter((*row[:2], tuple(map(tuple, row[2])), *row[3:]) for row in rows)


def test_removes_only_repeated_passages_of_at_least_window_length(frame):
    exact = generate_words(11, 35)
    short = generate_words(12, 34)
    halves = generate_words(13, 35)
    base = generate_words(14, 300)
    texts = [
        " ".join(generate_words(20 + n, 10) + passage + generate_words(30 + n, n))
        for n, passage in enumerate([exact, short] * 2)
    ]
    texts += [
        " ".join(halves[:20]),
        " ".join(halves[20:]),
        " ".join(halves),
        " ".join(exact).replace("Mi", "mi"),
    ]
    texts += [" ".join(base), "\t\n".join(replace_random_words(base, 1, 4).split())]
    texts += [" ".join(generate_words(15, 40) * 2), "a " * 35, "b " * 36]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA)),
        window=35,
        block_bytes=50_000,
    )
    assert deduped_df.columns[:-4] == ["doc_id", "text", *INTERNAL_COLUMN_NAMES]
    assert collect_result_counts(deduped_df) == reference_substring_dedup(rows, 35)


@pytest.mark.parametrize("window, alphabet", [(1, 3000), (4, 9), (17, 2)])
def test_extending_common_prefixes_does_not_change_result(
    frame, with_relays, window, alphabet
):
    rng = random.Random(window)
    texts = [
        " ".join(map(str, rng.choices(range(alphabet), k=rng.randrange(80))))
        for _ in range(100)
    ]
    rows = list(
        enumerate(
            [*texts, *(f"{text} {'hot ' * 30}{text[::-1]}" for text in texts[:40])]
        )
    )
    deduped_df = remove_repeated_passages(
        frame(rows, DOCS_SCHEMA), window, group_suffixes=300, block_bytes=5000
    )
    assert collect_result_counts(deduped_df) == reference_substring_dedup(rows, window)


def test_prefixes_are_extended_until_suffix_groups_are_within_limit(frame):
    random_hashes = np.random.default_rng(16).integers(1, 2**63, 6000).astype(np.uint64)
    random_hashes[::3] = 7
    hashes = np.concatenate((random_hashes, np.full(3000, 9, np.uint64)))
    passages_df = frame([(0, hashes.tobytes())], "address bigint, hashes binary")
    depths = [1, 4, 6]
    common_prefixes = substrings._find_common_prefixes(
        passages_df, depths, total=len(hashes) - 5, limit=100
    )
    assert [len(level) for level in common_prefixes] == [2, 1, 1]
    [(_, edges)] = substrings._iter_suffixes(passages_df.toArrow().to_batches(), depths)
    prefixes, max_depth_indices = substrings._find_shortest_rare_prefixes(
        edges, common_prefixes
    )
    assert len(max_depth_indices) == 2995
    assert (
        max(
            len(list(group))
            for _, group in itertools.groupby(
                np.sort(np.delete(prefixes, max_depth_indices))
            )
        )
        <= 100
    )


def test_empty_input_returns_empty_result(frame):
    assert remove_repeated_passages(frame([], DOCS_SCHEMA)).isEmpty()

"""Tests for the Jaccard similarity join, compared with a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter
from collections.abc import Iterator

import pytest

from presstrace.llm import jaccard
from presstrace.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    collect_row_counts,
    replace_random_words,
    lowercase_ascii,
    make_edge_case_documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def shingles_of(text: str | None, length: int = 5) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def linked(sets: list[set], percent: int = 80) -> Iterator[tuple[int, int]]:
    for a, b in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            yield a, b


def count_matches_per_row(sets: list[set], percent: int = 80) -> list[int]:
    match_counts = Counter(itertools.chain(*linked(sets, percent)))
    return [match_counts[i] for i in range(len(sets))]


def reference_jaccard_clusters(
    rows: list[tuple], length: int = 5, percent: int = 80
) -> Counter:
    sets = [shingles_of(text, length) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in linked(sets, percent):
        for i in (merged := clusters[a] | clusters[b]):
            clusters[i] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (doc_id, len(shingles), cluster_id)
        for (doc_id, _), shingles, cluster_id in zip(rows, sets, cluster_ids)
    )


def test_clustering_handles_edge_cases_transitive_matches_and_threshold_boundary(frame):
    chain_words = generate_words(1, 400)
    shared_prefix = generate_words(2, 60)
    base_words = generate_words(3, 104)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(shared_prefix + generate_words(seed, 3 * seed)) for seed in range(30)
    ]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[21:]),
        "\n".join(base_words).replace("k", "K"),
    ]
    texts += ["a " * 4, "a " * 5, "a " * 50, "a b c d", "a b c d e"]
    rows = [
        *zip(random.Random(6).sample(range(500), len(texts)), texts),
        *make_edge_case_documents(),
    ]
    assert collect_row_counts(
        cluster_near_duplicates(
            with_conflicting_columns(frame(rows, DOCS_SCHEMA)), block_bytes=50_000
        )
    ) == reference_jaccard_clusters(rows)


def test_splitting_large_group_into_tiles_preserves_all_matches(
    frame, like_a_large_table
):
    base_words = generate_words(7, 90)
    rows = [
        (seed, replace_random_words(base_words, seed, 1 + seed % 4))
        for seed in range(400)
    ]
    rows += [(1000 + n, "the same") for n in range(200)]
    expected = reference_jaccard_clusters(rows)
    assert 20 < len({cluster_id for _, _, cluster_id in expected}) < 380
    assert (
        collect_row_counts(
            cluster_near_duplicates(frame(rows, DOCS_SCHEMA), tile_weight=10_000)
        )
        == expected
    )


def test_matches_similar_sets_across_tiles(frame):
    rng = random.Random(8)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(22), 7)))) for doc_id in range(150)
    ]
    expected = reference_jaccard_clusters(rows, length=1, percent=70)
    assert 20 < len({cluster_id for _, _, cluster_id in expected}) < 148
    assert (
        collect_row_counts(
            cluster_near_duplicates(
                frame(rows, DOCS_SCHEMA), shingle_words=1, percent=70, tile_weight=1500
            )
        )
        == expected
    )


def test_tile_count_is_capped_at_number_of_oversized_texts(frame):
    base_words = generate_words(10, 20_000)
    docs_df = frame(
        [(seed, replace_random_words(base_words, seed, 20)) for seed in range(3)],
        DOCS_SCHEMA,
    )
    _, sets_df = jaccard._build_distinct_sets(docs_df, 5, 80, "doc_id", "text")
    assert (
        max(
            row.tiles
            for row in jaccard._assign_cells_and_tiles(
                sets_df, tile_weight=1000
            ).collect()
        )
        == 3
    )
    assert [
        row.component_id
        for row in cluster_near_duplicates(docs_df, tile_weight=1000).collect()
    ] == [0, 0, 0]


def test_each_similar_pair_of_distinct_sets_is_listed_once(frame):
    rng = random.Random(9)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(9), rng.randint(0, 6)))))
        for doc_id in range(120)
    ]
    sets = [frozenset(text.split()) for _, text in rows]
    set_ids = [
        sets.index(words) if words else doc_id for doc_id, words in enumerate(sets)
    ]
    distinct_ids = sorted({set_id for set_id in set_ids if sets[set_id]})
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(distinct_ids, 2)
    ]
    pairs_df, members_df = find_similar_pairs(
        frame(rows, DOCS_SCHEMA), shingle_words=1, percent=60, tile_weight=3000
    )
    assert collect_row_counts(pairs_df) == Counter(
        pair for pair in scored_pairs if pair[2] >= 0.6
    )
    assert collect_row_counts(members_df) == Counter(
        zip(
            range(120), map(len, sets), set_ids, count_matches_per_row(sets, percent=60)
        )
    )


def test_match_counts_include_duplicate_rows_and_ids_but_exclude_empty_texts(frame):
    rows = [
        *make_edge_case_documents(),
        (None, None),
        (1, " ".join(generate_words(911, 61))),
        (1, " ".join(generate_words(912, 62))),
    ]
    members_df = find_similar_pairs(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA))
    ).members
    ids, texts = zip(*rows)
    assert collect_row_counts(members_df.select("doc_id", "n_links")) == Counter(
        zip(ids, count_matches_per_row(list(map(shingles_of, texts))))
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(frame):
    base_words = generate_words(9, 200)
    expected_rows = [
        (1, replace_random_words(base_words, 1, 1)),
        (4, None),
        (5, ""),
        (1, "another text with the same id"),
        (None, "no id"),
    ]
    duplicate_rows = [
        expected_rows[0],
        (2, " ".join(base_words)),
        (3, replace_random_words(base_words, 2, 1)),
        (None, " ".join(base_words)),
        expected_rows[-1],
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(frame(duplicate_rows + expected_rows, DOCS_SCHEMA))
    )
    assert collect_row_counts(deduped_df) == Counter(
        (*row, *INTERNAL_COLUMN_NAMES) for row in expected_rows
    )


def test_empty_input_returns_no_clusters_or_pairs(frame):
    assert cluster_near_duplicates(frame([], DOCS_SCHEMA)).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(frame([], DOCS_SCHEMA)))


def test_rejects_zero_similarity_threshold(frame):
    with pytest.raises(ValueError, match="similarity"):
        cluster_near_duplicates(frame([], DOCS_SCHEMA), percent=0)

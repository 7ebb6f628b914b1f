"""Tests for word splitting, corpus counts, connected components and the R-tree, compared with direct computations."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from presstrace.llm.arrays import iter_chunk_slices
from presstrace.llm.blocks import with_corpus_counts
from presstrace.llm.components import connected_components
from presstrace.llm.frames import repeat_rows
from presstrace.llm.post import PackedShuffle
from presstrace.llm.rtree import CountTree
from presstrace.llm.words import Words, hash_ngrams
from tests.llm.corpus import DOCS_SCHEMA, collect_row_counts, split_words

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
fragments = st.sampled_from(["a", "b" * 7, "c" * 40, "é", "\0", " ", "\n", "\xa0"])
texts = st.lists(st.none() | st.lists(fragments).map("".join))


@hypothesis_settings
@given(texts)
def test_words_split_on_ascii_whitespace_and_hashes_match_iff_words_match(column):
    words = Words(pa.array(["cut off", *column], pa.string())[1:])
    expected = [split_words(text) for text in column]
    assert words.joined(np.ones(len(words.starts), bool)).to_pylist() == [
        " ".join(row_words) for row_words in expected
    ]
    pairs = set(zip(itertools.chain(*expected), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@hypothesis_settings
@given(st.lists(st.sampled_from("ab"), min_size=1, max_size=80), st.integers(1, 12))
def test_ngram_hashes_match_iff_ngrams_match(words, length):
    hashes = hash_ngrams(Words(pa.array([" ".join(words)])).hashes(), length).tolist()
    pairs = {
        (tuple(words[start : start + length]), hashes[start])
        for start in range(len(words) - length + 1)
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_chunk_slices_cover_column_and_end_once_limit_is_reached():
    column = pa.array(["aaa", None, "bb", "c" * 20, "d", "", "e"])
    assert list(iter_chunk_slices(column, limit=5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
    ]


@hypothesis_settings
@given(st.integers(0, 2**32), st.integers(1, 60), st.sampled_from([50, 80, 100]))
def test_rtree_candidates_include_every_similar_pair_once(seed, num_sets, percent):
    rng = random.Random(seed)
    universe = [rng.getrandbits(64) for _ in range(12)]
    sets = [set(rng.sample(universe, rng.randint(1, 12))) for _ in range(num_sets)]
    candidate_pairs = _find_candidate_pairs(sets, percent)
    similar_pairs = {
        (a, b)
        for a, b in itertools.combinations(range(num_sets), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert similar_pairs <= set(candidate_pairs) and len(candidate_pairs) == len(
        set(candidate_pairs)
    )


def test_rtree_prunes_unrelated_sets_of_equal_size():
    rng = random.Random(1)
    assert (
        _find_candidate_pairs(
            [{rng.getrandbits(64) for _ in range(100)} for _ in range(200)], 80
        )
        == []
    )


def _find_candidate_pairs(sets: list[set[int]], percent: int) -> list[tuple[int, int]]:
    sizes = np.array([len(tokens) for tokens in sets])
    set_ids = np.arange(len(sets))
    tree = CountTree(
        np.array([*itertools.chain(*sets)], np.uint64),
        np.cumsum([0, *sizes]),
        sizes,
        set_ids,
    )
    candidates = tree.search(set_ids, set_ids.copy(), percent)
    return [
        (min(member, probe), max(member, probe))
        for member, probes in candidates
        for probe in probes
    ]


def test_packed_shuffle_bounds_packet_count_and_balances_relays():
    shuffle = PackedShuffle(1_000_000, value=np.int64)
    receivers = np.arange(1_000_000)
    first, second = (shuffle.pack(sender, receivers, receivers) for sender in (0, 1))
    assert len(first) == 1000 and not set(first["node"].to_pylist()) & set(
        second["node"].to_pylist()
    )
    assert np.array_equal(shuffle.unpack(first)[0], receivers)


def test_each_block_receives_corpus_wide_word_counts(frame, with_relays):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(["common", *map(str, rng.choices(range(400), k=5))]))
        for doc_id in range(100)
    ]
    schema = pa.schema({"word": pa.string(), "count": pa.int64()})

    def hash_words(block):
        return Words(block["text"]).hashes()

    def build_word_counts(block, lookup_counts):
        words = " ".join(block["text"].to_pylist()).split()
        return pa.table(
            [words, lookup_counts(hash_words(block)).astype(np.int64)], schema=schema
        )

    counts_df = with_corpus_counts(
        frame(rows, DOCS_SCHEMA), hash_words, build_word_counts, schema, block_bytes=700
    )
    expected = Counter(word for _, text in rows for word in text.split())
    assert collect_row_counts(counts_df) == {
        (word, count): count for word, count in expected.items()
    }


def test_connected_components_handles_long_path_and_hub(frame):
    path = random.Random(3).sample(range(1000, 21_000), 20_000)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(200, 400)),
        (7, 7),
        (8, 9),
        (9, 8),
        (8, 9),
    ]
    expected = (
        dict.fromkeys(range(1001, 21_000), 1000)
        | dict.fromkeys([*range(201, 400), 500], 200)
        | {9: 8}
    )
    assert collect_row_counts(
        connected_components(frame(edges, "a int, b int"))
    ) == Counter(expected.items())


def test_repeat_rows_spreads_large_repeat_counts_across_tasks(
    frame, like_a_large_table
):
    df = frame(
        [("none", 0), ("few", 2), ("many", 50_000)], "name string, copies bigint"
    )
    repeated_df = repeat_rows(df, "copies", "copy", spread=True).withColumn(
        "task", F.spark_partition_id()
    )
    aggregates = F.count("*"), F.count_distinct("copy"), F.max("copy")
    summary_df = repeated_df.groupBy("name").agg(
        *aggregates, F.count_distinct("task") > 1
    )
    assert sorted(collect_row_counts(summary_df)) == [
        ("few", 2, 2, 1, False),
        ("many", 50_000, 50_000, 49_999, True),
    ]

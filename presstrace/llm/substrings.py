"""Substring deduplication using a word-level suffix tree partitioned by prefix (Mansour et al., 2011).

A window of words is repeated if and only if its suffix lies below an internal node whose depth is at least the window
length. The tree is therefore built only to that depth, and only where such nodes can occur:

1. A suffix whose first window contains a unique short n-gram ends in a leaf above that depth. Counting n-grams prunes
   such suffixes, leaving only the suffixes of candidate *passages*.
2. Prefixes are extended until each covers few enough suffixes, then partitioned into groups that fit in one task. A
   prefix that is still too common at full depth is itself a deep internal node.
3. Each group builds its subtrees top-down and emits the leaves below the deep internal nodes.
4. Overlapping windows within a document are merged into maximal repeated spans.

The tree branches at depths 1, 4, 16 and so on. Each edge is labelled with a 64-bit hash instead of its words, so a
suffix costs about 30 bytes to shuffle and no task needs to read text from another partition.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from presstrace.llm.arrays import (
    find_in_sorted,
    filter_offsets,
    iter_chunk_slices,
    count_remaining_in_segment,
    find_run_offsets,
    rows_to_arrow_table,
    unpack,
)
from presstrace.llm.blocks import BLOCK_BYTES, CountLookup, with_corpus_counts
from presstrace.llm.frames import (
    repartition_by_group,
    materialize,
    sha256,
    text_or_empty,
)
from presstrace.llm.post import PackedShuffle
from presstrace.llm.words import Words, combine_hashes, hash_ngrams
from presstrace.schema import unique_column_name

GROUP_SUFFIXES = 1 << 19

_PHRASE_WORDS = 8
_MOST_COMMON_PREFIXES = 1 << 22
_PASSAGE_BYTES = 4 << 20

# An address identifies a word in the corpus: block id in the high 32 bits, offset within the block in the low 32 bits.
_PASSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "key": pa.binary(),
        "first_word": pa.int64(),
        "hashes": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_SPANS_SCHEMA = pa.schema({"key": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_suffixes: int = GROUP_SUFFIXES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Adds ``n_words``, ``n_removed``, ``repeated_spans`` (the maximal removed spans, as ``start`` and exclusive ``stop``
    word offsets) and ``kept_text`` (the remaining words, joined by single spaces), replacing any columns with those
    names. Words are compared without normalisation, and all occurrences are removed, including the first.
    ``group_suffixes`` and ``block_bytes`` control task size and do not affect the result.

    Null text is treated as empty. Texts shorter than the window keep all their words, and long texts are never
    truncated. Ids may be null or non-unique. Duplicate rows count as repeated text. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text = text_or_empty(text_col)
    join_key = F.substring(sha256(F.concat_ws(" ", F.xxhash64(id_col), text)), 1, 16)
    spans = _find_repeated_spans(
        docs.select(join_key.alias("key"), text.alias("text")),
        window,
        group_suffixes,
        block_bytes,
    )

    key_col, spans_col, result_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "spans", "outcome")
    )
    docs_with_spans = docs.withColumn(key_col, join_key).join(
        spans.toDF(key_col, spans_col), key_col, "left"
    )
    spans_or_empty = F.coalesce(spans_col, F.array())
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    output_columns = {
        name: F.col(result_col)[name] for name in ("n_words", "n_removed", "kept_text")
    }
    cleaned = docs_with_spans.withColumn(
        result_col, remove_spans_udf(text, spans_or_empty)
    ).withColumns({"repeated_spans": spans_or_empty, **output_columns})
    return cleaned.drop(key_col, spans_col, result_col)


def _find_repeated_spans(
    texts: DataFrame, window: int, group_suffixes: int, block_bytes: int
) -> DataFrame:
    """Return the maximal repeated ``spans`` for each ``key``, omitting keys that have none."""
    passages = materialize(
        with_corpus_counts(
            texts,
            lambda block: _Phrases(block, window).counted,
            lambda block, count_lookup: _Phrases(block, window).passages(count_lookup),
            _PASSAGE_SCHEMA,
            block_bytes,
        )
    )
    sc = texts.sparkSession.sparkContext
    depths = [
        4**level for level in range(window.bit_length()) if 4**level < window
    ] + [window]
    passages_with_block = passages.withColumn(
        "block", F.shiftright("address", 32).cast("int")
    )
    stats = passages_with_block.agg(
        F.sum(F.octet_length("hashes") / 8 - (window - 1)), F.max("block")
    ).first()
    num_suffixes = int(stats[0] or 0)
    num_blocks = (stats[1] or 0) + 1
    num_groups = max(-(-num_suffixes // group_suffixes), sc.defaultParallelism)
    common_prefixes = sc.broadcast(
        _find_common_prefixes(passages, depths, num_suffixes, group_suffixes // 4)
    )
    suffix_shuffle = PackedShuffle(
        num_groups,
        address=np.int64,
        settled=bool,
        **{f"edge_{depth}": np.uint64 for depth in depths},
    )
    leaf_shuffle = PackedShuffle(num_blocks, address=np.int64)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for addresses, edges in _iter_suffixes(batches, depths):
            prefixes, full_depth_indices = _find_shortest_rare_prefixes(
                edges, common_prefixes.value
            )
            # These suffixes are already below a deep node and need no subtree, so salt them across all groups.
            is_known_repeat = np.zeros(len(addresses), bool)
            is_known_repeat[full_depth_indices] = True
            prefixes[is_known_repeat] = combine_hashes(
                prefixes[is_known_repeat], addresses[is_known_repeat].view(np.uint64)
            )
            yield from suffix_shuffle.pack(
                addresses >> 32,
                prefixes % num_groups,
                addresses,
                is_known_repeat,
                *edges,
            ).to_batches()

    def find_repeated_windows(group: pa.Table) -> pa.Table:
        addresses, is_known_repeat, *edges = suffix_shuffle.unpack(group)
        repeat_addresses = np.sort(
            np.concatenate(
                (
                    addresses[is_known_repeat],
                    addresses[
                        _find_deepest_leaves(np.flatnonzero(~is_known_repeat), edges)
                    ],
                )
            )
        )
        return leaf_shuffle.pack(
            group["node"][0].as_py(), repeat_addresses >> 32, repeat_addresses
        )

    def merge_block_windows(block: pa.Table, leaf_packets: pa.Table) -> pa.Table:
        return _merge_windows_into_spans(
            block.sort_by("address"),
            np.sort(leaf_shuffle.unpack(leaf_packets)[0]),
            window,
        )

    leaf_packets = suffix_shuffle.deliver(
        passages.mapInArrow(partition_suffixes, suffix_shuffle.schema)
    ).applyInArrow(find_repeated_windows, leaf_shuffle.schema)
    cogrouped = (
        repartition_by_group(passages_with_block.drop("hashes"), "block", num_blocks)
        .groupBy("block")
        .cogroup(leaf_shuffle.deliver(leaf_packets))
    )
    return materialize(
        cogrouped.applyInArrow(merge_block_windows, from_arrow_schema(_SPANS_SCHEMA))
    )


class _Phrases:
    """The short n-grams in a block of texts. ``counted`` holds a one-in-four hash sample to count across the corpus."""

    def __init__(self, block: pa.Table, window: int):
        # Two copies of a duplicate row are enough to detect the repetition.
        self._block = block.take(
            np.repeat(np.arange(len(block)), np.minimum(block["copies"].to_numpy(), 2))
        )
        self._window = window
        self._length = min(_PHRASE_WORDS, (window + 1) // 2)
        words = Words(self._block["text"])
        self._hashes = words.hashes()
        self._bounds = words.bounds
        self._left = count_remaining_in_segment(words.bounds)
        ngram_hashes = hash_ngrams(self._hashes, self._length)
        self._places = np.flatnonzero(
            (ngram_hashes & 3 == 0) & (self._left >= self._length)
        )
        self.counted = ngram_hashes[self._places]

    def passages(self, count_lookup: CountLookup) -> pa.Table:
        """Return the candidate passages: maximal runs of windows that contain no n-gram known to be unique."""
        is_unique = np.zeros(len(self._hashes) + self._window, np.int32)
        is_unique[self._places[count_lookup(self.counted) == 1] + 1] = 1
        unique_cumsum = is_unique.cumsum()
        starts = np.flatnonzero(self._left >= self._window)
        starts = starts[
            unique_cumsum[starts + self._window - self._length + 1]
            == unique_cumsum[starts]
        ]
        doc_indices = np.searchsorted(self._bounds, starts, "right") - 1
        base_address = self._block["block"][0].as_py() << 32
        keys = self._block["key"].to_pylist()
        rows = []
        for run_start, run_stop in pairwise(
            find_run_offsets(doc_indices, starts - np.arange(len(starts))).tolist()
        ):
            start = int(starts[run_start])
            doc_index = doc_indices[run_start]
            hashes = self._hashes[start : starts[run_stop - 1] + self._window]
            rows.append(
                (
                    base_address + start,
                    keys[doc_index],
                    start - int(self._bounds[doc_index]),
                    hashes.tobytes(),
                )
            )
        return rows_to_arrow_table(rows, _PASSAGE_SCHEMA)


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], depths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield suffix addresses and edge labels (one row per tree level), for a few megabytes of passages at a time."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["hashes"], _PASSAGE_BYTES):
            hashes, offsets = unpack(batch["hashes"][chunk], np.uint64)
            starts = np.flatnonzero(count_remaining_in_segment(offsets) >= depths[-1])
            base_addresses = np.repeat(
                batch["address"][chunk].to_numpy() - offsets[:-1], np.diff(offsets)
            )
            edges = [
                hash_ngrams(hashes, child_depth - parent_depth)[starts + parent_depth]
                for parent_depth, child_depth in pairwise([0, *depths])
            ]
            yield base_addresses[starts] + starts, np.stack(edges)


def _find_shortest_rare_prefixes(
    edges: np.ndarray, common_prefixes: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's shortest prefix not known to be common, and the indices of those common at every known level."""
    prefixes = edges[0].copy()
    active_indices = np.arange(edges.shape[1])
    for level, level_prefixes in enumerate(common_prefixes, start=1):
        active_indices = active_indices[
            find_in_sorted(level_prefixes, prefixes[active_indices])[0]
        ]
        if level < len(edges):
            prefixes[active_indices] = combine_hashes(
                prefixes[active_indices], edges[level, active_indices]
            )
    return prefixes, active_indices


def _find_common_prefixes(
    passages: DataFrame, depths: Sequence[int], total: int, limit: int
) -> list[np.ndarray]:
    """Return the sorted prefixes to extend per level: all with over ``limit`` suffixes, none with under half that many.

    A task emits a prefix only if its local count exceeds a proportional share of half the limit, so global counts are
    underestimated by at most half the limit. The limit is raised if needed to keep each level within
    ``_MOST_COMMON_PREFIXES`` prefixes (32 MiB).
    """
    half_limit = max(limit // 2, total // _MOST_COMMON_PREFIXES + 1)
    common_prefixes: list[np.ndarray] = []

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for addresses, edges in _iter_suffixes(batches, depths):
            prefixes, active_indices = _find_shortest_rare_prefixes(
                edges, common_prefixes
            )
            distinct_prefixes, counts = np.unique(
                prefixes[active_indices], return_counts=True
            )
            is_frequent = counts > len(addresses) * half_limit / total
            yield pa.record_batch(
                {
                    "prefix": distinct_prefixes[is_frequent].view(np.int64),
                    "suffixes": counts[is_frequent],
                }
            )

    while len(common_prefixes) < len(depths):
        grouped_counts = passages.mapInArrow(
            count_prefixes, "prefix long, suffixes long"
        ).groupBy("prefix")
        level_prefixes = (
            grouped_counts.agg(F.sum("suffixes").alias("suffixes"))
            .where(F.col("suffixes") > half_limit)
            .toArrow()
        )
        common_prefixes.append(
            np.sort(level_prefixes["prefix"].to_numpy().view(np.uint64))
        )
        if not len(level_prefixes):
            break
    return common_prefixes


def _find_deepest_leaves(leaves: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Build subtrees for the given suffixes level by level and return the leaves below full-depth internal nodes."""
    node_ids = np.zeros(len(leaves), np.int64)
    for labels in edges:
        order = np.lexsort((labels[leaves], node_ids))
        leaves = leaves[order]
        # Leaves with the same parent and edge label share a child node, which is internal if it has two or more leaves.
        leaf_counts = np.diff(find_run_offsets(node_ids[order], labels[leaves]))
        is_internal = np.repeat(leaf_counts > 1, leaf_counts)
        leaves = leaves[is_internal]
        node_ids = np.repeat(np.arange(len(leaf_counts)), leaf_counts)[is_internal]
    return leaves


def _merge_windows_into_spans(
    passages: pa.Table, addresses: np.ndarray, window: int
) -> pa.Table:
    """Merge a block's repeated windows into maximal spans per document. Both inputs must be sorted by address."""
    passage_addresses = passages["address"].to_numpy()
    passage_indices = np.searchsorted(passage_addresses, addresses, "right") - 1
    doc_addresses = (passage_addresses - passages["first_word"].to_numpy())[
        passage_indices
    ]
    keys, spans = passages["key"].to_pylist(), {}
    for run_start, run_stop in pairwise(
        find_run_offsets(
            doc_addresses, np.cumsum(np.diff(addresses, prepend=0) > window)
        ).tolist()
    ):
        span = (
            int(addresses[run_start] - doc_addresses[run_start]),
            int(addresses[run_stop - 1] - doc_addresses[run_start]) + window,
        )
        spans.setdefault(keys[passage_indices[run_start]], set()).add(span)
    return rows_to_arrow_table(
        [(key, sorted(doc_spans)) for key, doc_spans in spans.items()], _SPANS_SCHEMA
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given spans from each text and return its word count, removed word count and remaining text."""
    results = []
    for chunk in iter_chunk_slices(texts):
        words = Words(texts[chunk])
        chunk_spans = spans[chunk]
        doc_offsets = np.repeat(
            words.bounds[:-1], chunk_spans.value_lengths().to_numpy()
        )
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int8)
        coverage_deltas[
            doc_offsets + chunk_spans.flatten().field("start").to_numpy()
        ] += 1
        coverage_deltas[
            doc_offsets + chunk_spans.flatten().field("stop").to_numpy()
        ] -= 1
        keep_mask = coverage_deltas[:-1].cumsum() == 0
        columns = (
            np.diff(words.bounds),
            np.diff(filter_offsets(words.bounds, ~keep_mask)),
            words.joined(keep_mask),
        )
        results.append(
            pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
        )
    return pa.concat_arrays(results)

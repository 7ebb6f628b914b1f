"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using count-vector R-trees.

A corpus does not fit in a single tree, so shingle sets are first partitioned into overlapping *cells* such that any two
similar sets share at least one. Each cell gets its own tree, whose bound prunes most pairs. The remaining candidates
are verified by exact set intersection.

1. Prefix filtering: order all shingles by ascending frequency. At an 80% threshold, two similar sets share a shingle
   within the rarest fifth of each. Most sets have only unique shingles in that prefix and are filtered out. Identical
   sets are deduplicated.
2. Each prefix shingle maps to a cell keyed by the most typical set that contains it. A group of near duplicates
   therefore shares a few cells instead of one per shingle.
3. A cell that is too large for one task is split into *tiles*, each with a copy of the cell's representative set. Tiles
   are searched independently and emit a spanning forest instead of all pairs.
4. Sets that are still outside the largest cluster of their cell also probe the trees of the cell's other tiles.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.llm.arrays import (
    find_in_sorted,
    filter_offsets,
    offsets_to_segment_ids,
    count_remaining_in_segment,
    find_run_offsets,
    rows_to_arrow_table,
    unpack,
)
from presstrace.llm.blocks import BLOCK_BYTES, CountLookup, with_corpus_counts
from presstrace.llm.components import connected_components
from presstrace.llm.frames import (
    LOAD,
    deduplicate_matching_keys,
    materialize,
    repeat_rows,
    salted_join,
    text_or_empty,
)
from presstrace.llm.rtree import CountTree, meets_jaccard_threshold
from presstrace.llm.words import Words, combine_hashes, hash_ngrams

TILE_WEIGHT = 1 << 20

# A set's weight is its shared shingle count plus this overhead, so tile weight bounds both memory and set count.
_SET_WEIGHT = 256
_NULL_ID_SENTINEL = (1 << 63) - 1
_NODE_TYPE = "struct<id: bigint, text_hash: bigint>"
_TASK_KEY = ("cell", "tile", "lane")
_PAYLOAD_COLUMNS = ("rank", "node", "size", "shared")
_PROFILE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "text_hash": pa.int64(),
        "copies": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "rank": pa.int64(),
        "rare": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_weight: int = TILE_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each input row's integer id, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased. Two
    documents are linked if their Jaccard similarity is at least ``percent``; clusters are the connected components.
    Shingles are compared by 64-bit fingerprints. ``tile_weight`` and ``block_bytes`` affect task size, not the result.

    A text shorter than ``shingle_words`` becomes a single shingle. A text that is null or has no words has no shingles
    and no links. Texts are never truncated. Rows that share an id are separate documents, and duplicate rows are all
    returned. Rows with a null id are clustered, but ``component_id`` is null only if the component has no other id.
    Other columns are ignored, and empty input gives an empty result.
    """
    profiles, sets = _build_distinct_sets(
        docs, shingle_words, percent, id_col, text_col, block_bytes
    )
    return _expand_to_input_rows(
        _with_components(profiles, sets, percent, tile_weight), id_col, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per :func:`cluster_near_duplicates` component, preserving all columns."""
    clusters = _with_components(
        *_build_distinct_sets(docs, shingle_words, percent, id_col, text_col),
        percent,
        TILE_WEIGHT,
    )
    representatives = clusters.filter(F.col("node") == F.col("own")).select("node")
    return deduplicate_matching_keys(
        docs, F.struct(*_row_key_columns(id_col, text_col)), representatives
    )


class SimilarPairs(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets are represented by their smallest id."""

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_weight: int = TILE_WEIGHT // 4,
) -> SimilarPairs:
    """Return all similar pairs, using the same shingle sets and rules as :func:`cluster_near_duplicates`.

    ``pairs`` has one row per link between two distinct sets, with ``set_id``, ``other_set_id`` and ``jaccard``.
    ``members`` has each input row's id, ``n_shingles``, ``set_id`` and ``n_links``, the number of other rows that it
    is linked to, including its exact duplicates. Identical sets are not expanded into pairs, but a group of distinct
    near duplicates can produce a quadratic number of links. For deduplication, use the clusters instead.
    """
    profiles, sets = _build_distinct_sets(
        docs, shingle_words, percent, id_col, text_col
    )
    members = _assign_cells_and_tiles(sets, tile_weight).withColumnRenamed(
        "tile", "own"
    )
    # Compare each pair of tiles in a cell once: index the lower-numbered tile and probe it with the other.
    own, other = F.col("own"), F.col("other")
    task_rows = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).withColumns(
        {
            "tile": F.least(own, other),
            "lane": F.greatest(own, other),
            "indexed": own <= other,
            "probing": own >= other,
        }
    )
    matches = _find_all_links(
        task_rows.join(sets.select(*_PAYLOAD_COLUMNS), "rank"), percent
    )
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    links = materialize(matches.select(*endpoints, "jaccard").distinct())
    link_counts = _with_nodes(profiles, _with_link_counts(sets, links))
    duplicate_count = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
    link_counts = link_counts.withColumn(
        "n_links", F.coalesce("n_links", duplicate_count)
    )
    ids = _id_or_null("node.id").alias("set_id"), _id_or_null("other.id").alias(
        "other_set_id"
    )
    return SimilarPairs(
        links.select(*ids, "jaccard"),
        _expand_to_input_rows(link_counts, id_col, "set_id", "n_links"),
    )


def _row_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the columns that identify and order documents: the id (nulls last) and a text hash as tie-breaker."""
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text_hash")]


def _build_distinct_sets(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    id_col: str,
    text_col: str,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return a profile per distinct row, and the distinct candidate sets with their smallest row key as ``node``."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must lie in 1 to 100 percent"
        )
    texts = docs.select(
        *_row_key_columns(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    profiles = materialize(
        with_corpus_counts(
            texts,
            lambda block: _build_shingle_sets(block, shingle_words)[0],
            lambda block, count: _build_set_profiles(
                block, count, shingle_words, percent
            ),
            _PROFILE_SCHEMA,
            block_bytes,
        )
    )
    set_cols = (
        F.first(name).alias(name) for name in ("size", "rank", "rare", "shared")
    )
    counts = F.count("*").alias(LOAD), F.sum("copies").alias("holders")
    by_digest = profiles.filter(F.col("rank").isNotNull()).groupBy("digest")
    return profiles, materialize(
        by_digest.agg(
            F.min(F.struct("id", "text_hash")).alias("node"), *set_cols, *counts
        )
    )


def _with_components(
    profiles: DataFrame, sets: DataFrame, percent: int, tile_weight: int
) -> DataFrame:
    """Add ``node``, the smallest row key in the row's component, to each distinct row."""
    labels = _cluster_similar_sets(sets, percent, tile_weight)
    return _with_nodes(
        profiles, materialize(_relabel(sets.select("digest", "node", LOAD), labels))
    )


def _with_nodes(profiles: DataFrame, set_nodes: DataFrame) -> DataFrame:
    """Add its set's representative ``node`` to each distinct row. Rows that cannot match represent themselves."""
    keyed = profiles.drop("rare", "shared").withColumn(
        "own", F.struct("id", "text_hash")
    )
    singletons = keyed.filter(F.col("rank").isNull()).withColumn("node", F.col("own"))
    joined = salted_join(
        keyed.filter(F.col("rank").isNotNull()), set_nodes, "digest", spread="own"
    )
    return joined.unionByName(singletons, allowMissingColumns=True)


def _with_link_counts(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's keys with ``n_links``. A link to another set counts once per row that has that set."""
    row_counts = sets.select("node", "holders")
    edges = links.select("node", "other").union(links.select("other", "node"))
    targets = (
        edges.groupBy("other")
        .agg(F.count("*").alias(LOAD))
        .join(row_counts.toDF("other", "holders"), "other")
    )
    linked = (
        salted_join(edges, materialize(targets), "other", spread="node")
        .drop("other")
        .unionByName(row_counts)
    )
    link_counts = linked.groupBy("node").agg((F.sum("holders") - 1).alias("n_links"))
    return materialize(sets.select("digest", "node", LOAD).join(link_counts, "node"))


def _expand_to_input_rows(
    df: DataFrame, id_col: str, node_col: str, *more: str
) -> DataFrame:
    columns = (
        _id_or_null("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        _id_or_null("node.id").alias(node_col),
    )
    return repeat_rows(df, "copies", "copy").select(*columns, *more)


def _id_or_null(name: str) -> Column:
    return F.nullif(name, F.lit(_NULL_ID_SENTINEL))


def _build_shingle_sets(block: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as one flat array, with the offsets of each text."""
    words = Words(pc.ascii_lower(block["text"]))
    hashes = words.hashes()
    counts = np.diff(words.bounds)
    shingles = hash_ngrams(hashes, length)
    is_valid = count_remaining_in_segment(words.bounds) >= length
    for count in np.unique(counts[(counts > 0) & (counts < length)]).tolist():
        starts = words.bounds[:-1][counts == count]
        short_texts = hashes[(starts[:, None] + np.arange(count)).ravel()]
        shingles[starts], is_valid[starts] = (
            combine_hashes(hash_ngrams(short_texts, count)[::count], count),
            True,
        )
    shingles = shingles[is_valid]
    offsets = filter_offsets(words.bounds, is_valid)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_idx = find_run_offsets(offsets_to_segment_ids(offsets), shingles)[:-1]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _build_set_profiles(
    block: pa.Table, count: CountLookup, length: int, percent: int
) -> pa.Table:
    """Compute each set's size and digest, plus the join fields for sets that pass the prefix filter.

    ``rare`` holds the shared shingles in the prefix. ``rank`` is low for typical sets, whose rarest shingle is common.
    """
    shingles, offsets = _build_shingle_sets(block, length)
    counts, sizes = count(shingles), np.diff(offsets)
    min_overlap = -(-sizes * percent // 100)
    prefix_lengths = np.where(
        sizes > 0, np.diff(filter_offsets(offsets, counts > 1)) - min_overlap + 1, 0
    )
    row_metadata = zip(
        *(block[name].to_pylist() for name in ("id", "text_hash", "copies"))
    )
    rows = []
    for metadata, (start, stop), prefix_length in zip(
        row_metadata, pairwise(offsets.tolist()), prefix_lengths.tolist()
    ):
        doc_shingles = shingles[start:stop]
        frequency = counts[start:stop]
        digest = blake2b(doc_shingles, digest_size=16).digest()
        join_fields = (None, None, None)
        if prefix_length > 0:
            shared = doc_shingles[frequency > 1]
            prefix = shared[
                np.argsort(frequency[frequency > 1], kind="stable")[:prefix_length]
            ]
            rank = (63 - int(frequency.min()).bit_length()) << 56 | int.from_bytes(
                digest[:7]
            )
            join_fields = (rank, prefix.view(np.int64), shared.tobytes())
        rows.append((*metadata, stop - start, digest, *join_fields))
    return rows_to_arrow_table(rows, _PROFILE_SCHEMA)


def _cluster_similar_sets(sets: DataFrame, percent: int, tile_weight: int) -> DataFrame:
    """Return the component label of each set that is similar to at least one other."""
    members = _assign_cells_and_tiles(sets, tile_weight)
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiles = F.when(F.col("rank") == F.col("cell"), all_tiles).otherwise(F.array("tile"))
    assignments = members.select("cell", "rank", F.explode(tiles).alias("tile"))
    payload = sets.select(*_PAYLOAD_COLUMNS)
    roles = {"lane": F.lit(0), "indexed": F.lit(True), "probing": F.lit(True)}
    labels = connected_components(
        _find_spanning_links(
            assignments.join(payload, "rank").withColumns(roles), percent
        )
    )

    multi_tile_members = members.filter(F.col("tiles") > 1)
    if multi_tile_members.count() == 0:
        return labels
    cross_tile_links = _find_spanning_links(
        _route_across_tiles(multi_tile_members, payload, labels, percent, tile_weight),
        percent,
    )
    return connected_components(labels.union(cross_tile_links))


def _assign_cells_and_tiles(sets: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each set, keyed by ``rank``, to each ``cell`` it belongs in and to one ``tile`` of that cell's ``tiles``.

    If two ranks collide, both sets receive the assignments of either, so no pair is lost.
    """
    weight = (F.octet_length("shared") / 8 + _SET_WEIGHT).cast("long").alias("weight")
    postings = sets.select("rank", weight, "rare").select(
        "rank", "weight", F.explode("rare").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("rank").alias("cell"), F.count("*").alias(LOAD)
    )
    cells = materialize(shingle_stats.filter(F.col(LOAD) > 1))
    members = materialize(
        salted_join(postings, cells, "shingle", spread="rank")
        .drop("shingle")
        .distinct()
    )
    tile_counts = members.groupBy("cell").agg(
        _required_task_count(tile_weight).alias("tiles"), F.count("*").alias(LOAD)
    )
    tiled = salted_join(members, materialize(tile_counts), "cell", spread="rank")
    return materialize(
        tiled.withColumn("tile", F.pmod(F.xxhash64("cell", "rank"), "tiles"))
    )


def _required_task_count(tile_weight: int) -> Column:
    """Aggregate set weights into a task count. Each set is capped at one task, as more would only replicate others."""
    return F.ceil(F.sum(F.least("weight", F.lit(tile_weight))) / tile_weight)


def _route_across_tiles(
    multi_tile_members: DataFrame,
    payload: DataFrame,
    labels: DataFrame,
    percent: int,
    tile_weight: int,
) -> DataFrame:
    """Route each cell's candidate sets to its other tiles, in batches (*lanes*) of about ``tile_weight``.

    A candidate is outside the cell's largest cluster and has enough shared shingles to match the cell's smallest set.
    Each ``node`` in the result is a component label.
    """
    members = materialize(_relabel(multi_tile_members.join(payload, "rank"), labels))
    clusters = members.groupBy("cell", "node").agg(
        F.count("*").alias("sets"), F.min("size").alias("least")
    )
    largest = F.max(F.struct("sets", "node"))["node"].alias("largest")
    size_aggs = F.min("least").alias("least"), F.sum("sets").alias(LOAD)
    cell_stats = materialize(clusters.groupBy("cell").agg(largest, *size_aggs))
    max_overlap = F.col("weight") - _SET_WEIGHT
    can_match = meets_jaccard_threshold(
        max_overlap, F.col("size"), F.greatest("least", max_overlap), percent
    )
    outside_largest = F.col("node") != F.col("largest")
    candidates = materialize(
        salted_join(members, cell_stats, "cell", spread="rank").filter(
            outside_largest & can_match
        )
    )
    lanes = candidates.groupBy("cell").agg(
        _required_task_count(tile_weight).alias("lanes")
    )
    lanes = materialize(lanes.join(cell_stats.select("cell", LOAD), "cell"))

    def assign_tasks(
        df: DataFrame, tile: Column, lane: Column, indexed: bool
    ) -> DataFrame:
        roles = F.lit(indexed).alias("indexed"), F.lit(not indexed).alias("probing")
        task_key = "cell", tile.alias("tile"), lane.alias("lane")
        return salted_join(df, lanes, "cell", spread="rank").select(
            *task_key, "node", "size", "shared", *roles
        )

    other_tiles = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("tile"))
    )
    probe_side = assign_tasks(
        candidates, other_tiles, F.pmod(F.xxhash64("rank"), "lanes"), indexed=False
    )
    build_side = assign_tasks(
        members,
        F.col("tile"),
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)),
        indexed=True,
    )
    return build_side.union(probe_side)


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each ``node`` with its component label, if it has one."""
    return (
        df.join(labels, "node", "left")
        .withColumn("node", F.coalesce("component", "node"))
        .drop("component")
    )


class _Tile:
    """The sets compared in one task: ``indexed`` sets are loaded into a tree, and ``probing`` sets search it."""

    def __init__(self, task_rows: pa.Table):
        self.nodes = task_rows["node"].combine_chunks()
        self.sizes = task_rows["size"].to_numpy()
        self._tokens, self._bounds = unpack(task_rows["shared"], np.uint64)
        self._members, self._probes = (
            np.flatnonzero(task_rows[role].to_numpy())
            for role in ("indexed", "probing")
        )

    def matches(
        self, labels: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield indexed sets with their similar probing sets from other clusters and the verified overlap counts."""
        if not (len(self._members) and len(self._probes)):
            return
        sets = np.split(self._tokens, self._bounds[1:-1])
        lengths = np.diff(self._bounds)
        tree = CountTree(self._tokens, self._bounds, self.sizes, self._members)
        for member, candidates in tree.search(self._probes, labels, percent):
            is_shared, _ = find_in_sorted(
                sets[member], np.concatenate([sets[other] for other in candidates])
            )
            overlaps = np.diff(
                filter_offsets(
                    np.concatenate(([0], lengths[candidates].cumsum())), is_shared
                )
            )
            verified = meets_jaccard_threshold(
                overlaps, self.sizes[candidates], self.sizes[member], percent
            )
            yield member, candidates[verified], overlaps[verified]


def _find_spanning_links(task_rows: DataFrame, percent: int) -> DataFrame:
    """Return a spanning forest per tile, with the same connectivity as all its similar (probing, indexed) pairs."""

    def build_forest(rows: pa.Table) -> pa.Table:
        tile = _Tile(rows)
        node_keys = np.rec.fromarrays(
            [field.to_numpy() for field in tile.nodes.flatten()]
        )
        _, first_idx, labels = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        for member, neighbours, _ in tile.matches(labels, percent):
            merged = labels[np.append(neighbours, member)]
            labels[np.isin(labels, merged)] = merged.min()
        roots = first_idx[labels[first_idx]]
        is_child = roots != first_idx
        return pa.table(
            {
                "node": tile.nodes.take(first_idx[is_child]),
                "component": tile.nodes.take(roots[is_child]),
            }
        )

    return task_rows.groupBy(*_TASK_KEY).applyInArrow(
        build_forest, f"node {_NODE_TYPE}, component {_NODE_TYPE}"
    )


def _find_all_links(task_rows: DataFrame, percent: int) -> DataFrame:
    """Return every similar (probing, indexed) pair, once for each tile that contains both sets."""

    def list_pairs(rows: pa.Table) -> pa.Table:
        tile = _Tile(rows)
        matches = (
            np.stack(np.broadcast_arrays(*match))
            for match in tile.matches(np.arange(len(rows)), percent)
        )
        left, right, overlap = np.hstack([np.empty((3, 0), np.int64), *matches])
        jaccard = overlap / (tile.sizes[left] + tile.sizes[right] - overlap)
        return pa.table(
            {
                "node": tile.nodes.take(left),
                "other": tile.nodes.take(right),
                "jaccard": jaccard,
            }
        )

    return task_rows.groupBy(*_TASK_KEY).applyInArrow(
        list_pairs, f"node {_NODE_TYPE}, other {_NODE_TYPE}, jaccard double"
    )

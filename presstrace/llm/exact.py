"""Exact deduplication by merging sorted runs of digests along binomial trees.

Each partition sorts its digests into runs. In each round, ``fan_in`` nodes whose ids differ in one digit exchange and
merge runs, keeping one entry per text. A single tree would send all digests to one task, so each digest range has its
own tree with a different root. Every round, a node covers ``fan_in`` times as many partitions and a range ``fan_in``
times smaller, which keeps its load constant. Digests are shuffled instead of texts, and a text takes one entry per run
regardless of its duplicate count. A salted join maps the results back to the rows, splitting large groups across tasks.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from presstrace.llm.arrays import (
    argsort_by_receiver,
    find_run_offsets,
    rows_to_arrow_table,
    unpack,
)
from presstrace.llm.frames import (
    LOAD,
    repartition_by_group,
    deduplicate_matching_keys,
    materialize,
    salted_join,
    text_or_empty,
)

NODE_ENTRIES = 500_000

# A digest is a text's SHA-256 followed by two independent collision checks: its length and its CRC-32.
_DIGEST_BYTES = 32 + 4 + 4
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", f"S{_DIGEST_BYTES}"),
        ("no_id", "?"),
        ("id", "i8"),
        ("row", "i8"),
        ("size", "i8"),
    ]
)
_SORTED_RUN_SCHEMA = pa.schema({"node": pa.int32(), "entries": pa.binary()})
_GROUP_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "keep_id": pa.int64(),
        "keep_row": pa.int64(),
        "group_size": pa.int64(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fold_case: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_in: int = 8,
    node_entries: int = NODE_ENTRIES,
) -> DataFrame:
    """Return the integer id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each input row.

    Each group of identical texts keeps the row with the ``smallest`` or ``largest`` id. ``fold_case`` lowercases A-Z
    first. At every tree level, entries are merged only if their full SHA-256, length and CRC-32 all match. ``fan_in``
    (a power of two) and ``node_entries`` control the number of rounds and the task size without affecting the result.

    Null text is treated as empty, and text is never truncated. Non-null ids take precedence over null ids. Ties on
    text and id are broken so that exactly one row per group is ``kept``. Other columns are ignored, and empty input
    gives an empty result.
    """
    entries, groups = _run_tree_merge(
        docs, keep, fold_case, id_col, text_col, fan_in, node_entries
    )
    group_lookup = materialize(groups).withColumn(LOAD, F.col("group_size"))
    return salted_join(entries, group_lookup, "digest", spread="row").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fold_case: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the retained row of each :func:`find_exact_duplicates` group, with all its columns."""
    entries, groups = _run_tree_merge(
        docs, keep, fold_case, id_col, text_col, 8, NODE_ENTRIES
    )
    retained_keys = entries.join(
        groups.select(F.col("keep_row").alias("row")), "row"
    ).select(F.struct("id", "spelling"))
    return deduplicate_matching_keys(
        docs, F.struct(*_row_key_columns(id_col, text_col)), retained_keys
    )


def _row_key_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("spelling"),
    ]


def _run_tree_merge(
    docs: DataFrame,
    keep: str,
    fold_case: bool,
    id_col: str,
    text_col: str,
    fan_in: int,
    node_entries: int,
) -> tuple[DataFrame, DataFrame]:
    """Return a checkpointed entry per input row and a merged entry per distinct text."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("fan_in must be a power of two, and at least 2")

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        binary_values = (pc.ascii_lower(texts) if fold_case else texts).cast(
            pa.large_binary()
        )
        buffers = (value.as_buffer() for value in binary_values)
        return pa.array(
            [
                sha256(text).digest() + len(text).to_bytes(4) + crc32(text).to_bytes(4)
                for text in buffers
            ]
        )

    # Checkpoint the entries to fix their row ids and order, so a retried task emits the same runs.
    hashed_docs = docs.select(
        *_row_key_columns(id_col, text_col),
        digest(text_or_empty(text_col)).alias("digest"),
    )
    entries = materialize(
        hashed_docs.withColumn("row", F.monotonically_increasing_id())
    )
    min_nodes = max(
        -(-entries.count() // node_entries),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    tree = _MergeTree(
        (min_nodes - 1).bit_length(), fan_in.bit_length() - 1, keep == "largest"
    )

    def group_by_node(runs: DataFrame):
        return repartition_by_group(runs, "node", tree.nodes).groupBy("node")

    runs = entries.mapInArrow(tree.first_runs, from_arrow_schema(_SORTED_RUN_SCHEMA))
    for digit in range(1, tree.digits):
        runs = group_by_node(runs).applyInArrow(
            tree.relay(digit), from_arrow_schema(_SORTED_RUN_SCHEMA)
        )
    return entries, group_by_node(runs).applyInArrow(
        lambda received: tree.roots(received), from_arrow_schema(_GROUP_SCHEMA)
    )


class _MergeTree:
    """Merge steps for ``2 ** bits`` nodes, whose ids are split into digits of ``digit_bits`` bits."""

    def __init__(self, bits: int, digit_bits: int, prefer_largest: bool):
        self.nodes = 1 << bits
        self.digits = -(-bits // digit_bits)
        self._digit_bits = digit_bits
        self._prefer_largest = prefer_largest

    def first_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort each batch into a run, assigning batches to consecutive nodes so large partitions do not cause skew."""
        for node, batch in enumerate(batches, start=TaskContext.get().partitionId()):
            run = np.empty(len(batch), _ENTRY_DTYPE)
            run["digest"] = unpack(batch["digest"], _ENTRY_DTYPE["digest"])[0]
            run["no_id"], run["id"] = (
                batch["id"].is_null().to_numpy(False),
                batch["id"].fill_null(0).to_numpy(),
            )
            run["row"], run["size"] = batch["row"].to_numpy(), 1
            yield from self._exchange(
                self._merge(run), node % self.nodes, 0
            ).to_batches()

    def relay(self, digit: int):
        """Return a function that merges a node's incoming runs and routes the result by the given digit."""

        def merge_and_route(received: pa.Table) -> pa.Table:
            merged = self._merge(unpack(received["entries"], _ENTRY_DTYPE)[0])
            return self._exchange(merged, received["node"][0].as_py(), digit)

        return merge_and_route

    def roots(self, received: pa.Table) -> pa.Table:
        """Run the final merge, which combines the entries from all partitions for a node's digest range."""
        run = self._merge(unpack(received["entries"], _ENTRY_DTYPE)[0])
        buffers = [None, pa.py_buffer(run["digest"].tobytes())]
        digests = pa.Array.from_buffers(
            pa.binary(_DIGEST_BYTES), len(run), buffers
        ).cast(pa.binary())
        ids, row_ids, sizes, is_null_id = (
            run[name].copy() for name in ("id", "row", "size", "no_id")
        )
        return pa.table(
            [digests, pa.array(ids, mask=is_null_id), row_ids, sizes],
            schema=_GROUP_SCHEMA,
        )

    def _merge(self, runs: np.ndarray) -> np.ndarray:
        """Merge concatenated runs, keeping the preferred entry and total group size for each digest."""
        # NumPy's stable sort of byte strings is a natural merge sort: it finds the sorted runs and merges them.
        merged = runs[np.argsort(runs["digest"], kind="stable")]
        offsets = find_run_offsets(merged["digest"])
        starts, sizes = offsets[:-1], np.diff(offsets)
        keep_mask = np.ones(len(merged), bool)
        for sort_key in (
            merged["no_id"],
            ~merged["id"] if self._prefer_largest else merged["id"],
            merged["row"],
        ):
            values = np.where(
                keep_mask, sort_key.astype(np.int64), np.iinfo(np.int64).max
            )
            keep_mask &= values == np.minimum.reduceat(values, starts).repeat(sizes)
        deduplicated = merged[keep_mask]
        deduplicated["size"] = np.add.reduceat(merged["size"], starts)
        return deduplicated

    def _exchange(self, run: np.ndarray, node: int, digit: int) -> pa.Table:
        """Partition a run by receiver: this node's id with the given digit taken from each entry's root id."""
        roots = run["digest"].astype("S4").view(">u4").astype(np.int64)
        mask = (((1 << self._digit_bits) - 1) << (digit * self._digit_bits)) & (
            self.nodes - 1
        )
        receivers = (node & ~mask) | (roots & mask)
        order, offsets = argsort_by_receiver(receivers)
        return rows_to_arrow_table(
            [
                (int(receivers[order[start]]), run[order[start:stop]].tobytes())
                for start, stop in pairwise(offsets)
            ],
            _SORTED_RUN_SCHEMA,
        )

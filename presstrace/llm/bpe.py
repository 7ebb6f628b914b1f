"""BPE encoding by tree concatenation, and decoding.

Long texts are split into fixed-length leaves, regardless of token boundaries, and the leaves are encoded in parallel.
The encodings are then merged up a binary tree. Each merge re-encodes a window around the boundary, expanding it until
its ends match the existing tokens on both sides. The result is identical to encoding the whole text at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from presstrace.llm.arrays import to_contiguous_array, iter_chunk_slices
from presstrace.llm.frames import repeat_rows, sha256, text_or_empty
from presstrace.llm.vocabulary import Vocabulary

LEAF_CHARS = 1 << 15

_DECODE_ROWS = 1000
# A pre-tokenization boundary depends on at most this many surrounding characters.
_CONTEXT_TOKENS = 4


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = LEAF_CHARS,
    levels_per_shuffle: int = 6,
) -> DataFrame:
    """Return the id and ``token_ids`` of each input row. ``round_trip`` also adds the ``decoded`` text.

    Special-token strings are encoded as special tokens, but none are inserted. Texts of up to ``leaf_chars`` characters
    are encoded without a shuffle. Longer texts are shuffled, and each task merges ``levels_per_shuffle`` tree levels.
    Neither setting affects the result.

    Null text is treated as empty and yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Ids may be null or
    non-unique, and duplicate rows are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    # Check byte length first: it is an upper bound on character length and does not require scanning the text.
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    encoded = _encode_rows(texts.filter(~is_long), vocabulary, round_trip)

    max_length = texts.filter(is_long).agg(F.max(F.length("text"))).first()[0]
    if max_length:
        leaf_chunks = F.posexplode(
            F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
        )
        long_texts = texts.filter(is_long).withColumn("digest", sha256(F.col("text")))
        leaves = long_texts.select("id", "digest", leaf_chunks.alias("place", "text"))
        # This shuffle distributes a text's leaves across the cluster and lets duplicate rows share one tree.
        nodes = _encode_rows(
            leaves.groupBy(*leaves.columns).agg(F.count("*").alias("copies")),
            vocabulary,
            False,
        )
        for height in range(
            ((max_length - 1) // leaf_chars).bit_length(), 0, -levels_per_shuffle
        ):
            nodes = _merge_tree_levels(
                nodes,
                vocabulary,
                levels_per_shuffle,
                round_trip and height <= levels_per_shuffle,
            )
        encoded = encoded.unionByName(
            repeat_rows(nodes, "copies", "copy").select(*encoded.columns)
        )
    return encoded.withColumnRenamed("id", id_col)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, tokens_col: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column holding the text of each token id array, including special tokens.

    Null or empty arrays decode to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        starts = range(0, len(tokens), _DECODE_ROWS)
        return pa.concat_arrays(
            [
                vocabulary.decode(tokens[start : start + _DECODE_ROWS])
                for start in starts
            ]
        )

    return df.withColumn("decoded", decode(tokens_col))


def concat_encodings(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the encodings of two texts into the encoding of their concatenation.

    A token sequence is the canonical encoding of its text if and only if every adjacent pair is canonical. So once
    both ends of the re-encoded window match the existing tokens, nothing outside the window can change.
    """
    lookback = lookahead = vocabulary.longest_added_token + 2 * _CONTEXT_TOKENS
    while True:
        start = max(len(left) - lookback, 0)
        stop = min(lookahead, len(right))
        while start > 0 and not vocabulary.starts_character(left[start]):
            start -= 1
        while stop < len(right) and not vocabulary.starts_character(right[stop]):
            stop += 1
        window = vocabulary.reencode(np.concatenate((left[start:], right[:stop])))
        left_matches = start == 0 or np.array_equal(
            window[:_CONTEXT_TOKENS], left[start : start + _CONTEXT_TOKENS]
        )
        right_matches = stop == len(right) or np.array_equal(
            window[-_CONTEXT_TOKENS:], right[stop - _CONTEXT_TOKENS : stop]
        )
        if left_matches and right_matches:
            return np.concatenate((left[:start], window, right[stop:]))
        lookback = lookback if left_matches else 2 * lookback
        lookahead = lookahead if right_matches else 2 * lookahead


def _build_encoded_schema(df: DataFrame, round_trip: bool) -> StructType:
    schema = StructType(list(df.drop("text", "token_ids").schema)).add(
        "token_ids", ArrayType(IntegerType())
    )
    return schema.add("decoded", "string") if round_trip else schema


def _append_token_columns(
    batch: pa.Table | pa.RecordBatch,
    tokens: pa.Array,
    vocabulary: Vocabulary,
    round_trip: bool,
):
    batch = batch.append_column("token_ids", tokens)
    return (
        batch.append_column("decoded", vocabulary.decode(tokens))
        if round_trip
        else batch
    )


def _encode_rows(df: DataFrame, vocabulary: Vocabulary, round_trip: bool) -> DataFrame:
    """Replace the ``text`` column with its ``token_ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                tokens = vocabulary.encode(batch["text"][chunk])
                yield _append_token_columns(
                    batch[chunk].drop_columns("text"), tokens, vocabulary, round_trip
                )

    return df.mapInArrow(encode, _build_encoded_schema(df, round_trip))


def _merge_tree_levels(
    nodes: DataFrame, vocabulary: Vocabulary, levels: int, round_trip: bool
) -> DataFrame:
    """Merge the nodes of each tree into their ancestors the given number of ``levels`` up."""

    def merge_encodings(encodings: list[np.ndarray]) -> np.ndarray:
        mid = len(encodings) // 2
        return (
            concat_encodings(
                vocabulary,
                merge_encodings(encodings[:mid]),
                merge_encodings(encodings[mid:]),
            )
            if mid
            else encodings[0]
        )

    def merge_subtree(subtree: pa.Table) -> pa.Table:
        ids = merge_encodings(
            [
                encoding.values.to_numpy()
                for encoding in to_contiguous_array(
                    subtree.sort_by("child")["token_ids"]
                )
            ]
        )
        tokens = pa.ListArray.from_arrays([0, len(ids)], ids)
        return _append_token_columns(
            subtree.drop_columns(["child", "token_ids"])[:1],
            tokens,
            vocabulary,
            round_trip,
        )

    with_ancestor = nodes.withColumns(
        {"child": F.col("place"), "place": F.shiftright("place", levels)}
    )
    return with_ancestor.groupBy("id", "digest", "place").applyInArrow(
        merge_subtree, _build_encoded_schema(nodes, round_trip)
    )

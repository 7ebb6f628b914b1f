"""Vectorised encoding and decoding with a byte-level BPE vocabulary in the ``tokenizers`` file format."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from presstrace.llm.arrays import (
    ArrowArray,
    to_contiguous_array,
    iter_chunk_slices,
    get_bytes_and_offsets,
)
from presstrace.llm.words import is_ascii_whitespace

_MAX_FILE_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 14
_REMEMBERED_BYTES = 16 << 20
# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xA0, 0xC2))


class Vocabulary:
    """A BPE vocabulary loaded on the driver from a file of at most 64 MiB and broadcast to the executors.

    The tokenizer must be lossless: no normaliser, no prefix space, no dropout, and no added tokens that contain
    or strip whitespace. Its truncation and padding settings are ignored.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        definition = json.loads(tokenizer_json)
        if not _is_lossless_tokenizer(definition):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        added_tokens = [
            token["content"].encode() for token in definition["added_tokens"]
        ]
        self.longest_added_token = max(map(len, added_tokens), default=0)
        # Workers reuse the broadcast value across tasks, so it also caches their tokenizer and encoded words.
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_json, "spellings": _spellings(definition)}
        )

    def encode(self, texts: ArrowArray) -> pa.ListArray:
        """Encode each text as a list of token IDs. A null text yields an empty list.

        Tokens never span a transition from non-whitespace to whitespace, so texts are split into words at those
        positions. Most words are then served from the cache.
        """
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = (
            is_ascii_whitespace(data[2:])
            & (data[1:-1] > 0x20)
            & ((data[1:-1] < 0x80) | ~_IS_UNICODE_SPACE_BYTE[data[:-2]])
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        tokens = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            tokens.values,
        )

    def reencode(self, ids: np.ndarray) -> np.ndarray:
        """Decode ``ids`` and encode the text again. The sequence must start and end on character boundaries."""
        text = get_bytes_and_offsets(self._spellings.take(ids))[0].tobytes().decode()
        return self._ids([text])

    def starts_character(self, token_id: int) -> bool:
        """Return whether the token starts on a UTF-8 character boundary."""
        return self._spellings[token_id].as_py()[0] & 0xC0 != 0x80

    def decode(self, tokens: ArrowArray) -> pa.Array:
        """Decode each list of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        id_to_bytes = self._spellings
        tokens = to_contiguous_array(tokens)
        ids = tokens.flatten().fill_null(-1).to_numpy()
        token_bytes = id_to_bytes.take(
            np.where((ids >= 0) & (ids < len(id_to_bytes)), ids, len(id_to_bytes) - 1)
        )
        offsets = np.concatenate(
            ([0], tokens.value_lengths().fill_null(0).to_numpy().cumsum())
        )
        texts = pc.binary_join(pa.LargeListArray.from_arrays(offsets, token_bytes), b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    @property
    def _spellings(self) -> pa.Array:
        return self._shared.value["spellings"]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words, encoding only those missing from the per-process cache."""
        cache = self._shared.value.get("known") or self._encode_words(words[:0])
        if cache.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            cache = cache[: len(cache) // 2]
        word_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache) + np.arange(len(misses))
        cache = self._shared.value["known"] = pa.concat_batches(
            [cache, self._encode_words(words.take(misses))]
        )
        return cache["tokens"].take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        batches = (
            words[chunk].to_pylist()
            for chunk in iter_chunk_slices(words, _BYTES_PER_CALL)
        )
        ids = np.concatenate([np.empty(0, np.int32), *map(self._ids, batches)])
        offsets = np.searchsorted(
            get_bytes_and_offsets(self._spellings.take(ids))[1],
            get_bytes_and_offsets(words)[1],
        )
        return pa.record_batch(
            {"word": words, "tokens": pa.ListArray.from_arrays(offsets, ids)}
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        """Encode each text independently and return the concatenated token IDs."""
        if (tokenizer := self._shared.value.get("tokenizer")) is None:
            tokenizer = self._shared.value["tokenizer"] = Tokenizer.from_str(
                self._shared.value["definition"]
            )
            tokenizer.no_truncation()
            tokenizer.no_padding()
        [encoding] = tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def _is_lossless_tokenizer(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_token_flags = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in definition["added_tokens"]
    )
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(unsupported_token_flags)
    )


def _spellings(definition: dict) -> pa.Array:
    """Build an array of token bytes indexed by ID, with a trailing empty entry for unknown IDs."""
    # The file stores printable Latin-1 bytes unchanged and maps the rest to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    vocab = definition["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )

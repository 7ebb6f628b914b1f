"""Tests for BPE encoding by tree concatenation, compared with the tokenizer library's output on unsplit texts."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presstrace.llm.bpe import concat_encodings, decode_tokens, encode_texts
from presstrace.llm.queries import load_standard_vocabulary
from presstrace.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_words,
    with_conflicting_columns,
)

hypothesis_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)
FRAGMENTS = [
    *(
        "a",
        "s",
        "ll",
        "the",
        "ing",
        "=",
        "0",
        "17",
        "!",
        "'",
        "'s",
        "'re",
        "é",
        "ß",
        "語",
        "😀",
        "\0",
        "\x1c",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u2028",
        "\u205f",
        "\u3000",
    ),
    *(
        "<|endoftext|>",
        "<|",
        "endoftext",
        "|>",
        "a" * 70,
        "ab" * 40,
        "-" * 200,
        " " * 30,
        "\n" * 45,
        "'" * 31,
    ),
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=80
).map("".join)


@pytest.fixture(scope="module")
def vocabulary(spark, tokenizer_dir):
    return load_standard_vocabulary(spark, str(tokenizer_dir))


@hypothesis_settings
@given(st.lists(edge_case_texts, max_size=4))
def test_batch_encoding_matches_per_text_encoding(vocabulary, tokenizer, texts):
    tokens = vocabulary.encode(pa.array(texts, pa.string()))
    assert tokens.to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert vocabulary.decode(tokens).to_pylist() == texts


@hypothesis_settings
@given(edge_case_texts, st.floats(0, 1))
def test_concat_encodings_matches_full_text_encoding(
    vocabulary, tokenizer, text, split_fraction
):
    split_index = int(split_fraction * len(text))
    left, right = (
        part.values.to_numpy()
        for part in vocabulary.encode(
            pa.array([text[:split_index], text[split_index:]])
        )
    )
    assert (
        concat_encodings(vocabulary, left, right).tolist() == tokenizer.encode(text).ids
    )


@pytest.mark.parametrize(
    "shape", [{}, {"leaf_chars": 997, "levels_per_shuffle": 4}], ids=["usual", "deep"]
)
def test_edge_case_rows_round_trip(frame, vocabulary, tokenizer, shape):
    long_rows = [
        (1, "a😀" * 40_000),
        (2, "<|endoftext|>" * 3000),
        (3, "\n" * 40_001 + "a"),
        *[(None, "it's " * 9000)] * 2,
    ]
    rows = [*long_rows, *make_edge_case_documents()]
    encoded_df = encode_texts(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA)),
        vocabulary,
        round_trip=True,
        **shape,
    )
    expected = Counter(
        (doc_id, tuple(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )
    assert (
        Counter(
            (doc_id, tuple(ids), text) for doc_id, ids, text in encoded_df.collect()
        )
        == expected
    )


def test_word_cache_eviction_does_not_change_tokens(
    spark, tokenizer_dir, tokenizer, monkeypatch
):
    monkeypatch.setattr("presstrace.llm.vocabulary._REMEMBERED_BYTES", 2000)
    small_cache_vocabulary = load_standard_vocabulary(spark, str(tokenizer_dir))
    for seed in (1, 2, 1, 3, 2, 1):
        text = " ".join(generate_words(seed, 40))
        assert small_cache_vocabulary.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, cast(x'61ff62' AS string) AS text")
    assert (
        encode_texts(corrupt_df, vocabulary, round_trip=True).first().decoded
        == "a\ufffdb"
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    frame, vocabulary, tokenizer
):
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    token_id_lists = [[], [50256, 13], [13, *partial_char_ids, 13], [13, 99_999]]
    rows = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False))
        for ids in token_id_lists
    ]
    rows += [(None, ""), ([None, -1, 13], ".")]
    decoded_df = decode_tokens(
        with_conflicting_columns(frame(rows, "token_ids array<int>, expected string")),
        vocabulary,
    )
    assert all(row.decoded == row.expected for row in decoded_df.collect())


def test_short_texts_skip_shuffle_and_empty_input_returns_no_rows(frame, vocabulary):
    plan = (
        encode_texts(frame([(1, "short")], DOCS_SCHEMA), vocabulary)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan
    assert decode_tokens(
        encode_texts(frame([], DOCS_SCHEMA), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_vocabulary(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(spark, tokenizer_dir / "word_bpe_49k.json")

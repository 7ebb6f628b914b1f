"""Tests for the corpus pipeline on documents with known low-quality texts and duplicates. All texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from presstrace.llm.queries import read_corpus_table
from tests.awkward import write_table
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    digest,
    replace_random_words,
    make_edge_case_documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}

CLEAN_TEXTS = {
    doc_id: " ".join(generate_words(doc_id, 100 + doc_id)) for doc_id in range(120)
}
LOW_QUALITY_TEXTS = {
    doc_id: " | ".join(generate_words(doc_id, 80)) for doc_id in range(200, 260)
}
EXACT_DUPLICATES = {300: CLEAN_TEXTS[0], 301: CLEAN_TEXTS[1].replace("Mi", "mi")}
NEAR_DUPLICATES = {
    400: replace_random_words(split_words(CLEAN_TEXTS[2]), 0, 1),
    401: replace_random_words(split_words(CLEAN_TEXTS[2]), 1, 1),
}
TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | EXACT_DUPLICATES | NEAR_DUPLICATES


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tokenizer_dir):
    path = tmp_path_factory.mktemp("corpus")
    write_table(
        path,
        "documents",
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in TEXTS.items()],
    )
    write_table(
        path,
        "labels",
        LABELS_SCHEMA,
        [
            (doc_id, int(doc_id in CLEAN_TEXTS))
            for doc_id in [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS]
            if doc_id % 5
        ],
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, tokenizer, tmp_path):
    token_rows = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == read_corpus_table(spark, folder).dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter(TEXTS.keys() - LOW_QUALITY_TEXTS.keys())
    assert filtered - exact_deduped == Counter(
        [0, 1]
    ) and exact_deduped - near_deduped == Counter(NEAR_DUPLICATES.keys())
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(TEXTS[doc_id])) for doc_id in ids.elements())
        for ids in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert Counter(row.doc_id for row in token_rows) == mixed
    for row in token_rows:
        text = TEXTS[row.doc_id]
        assert (row.token_ids, row.decoded_sha256) == (
            tokenizer.encode(text).ids,
            digest(text),
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_passes_edge_case_rows_through_unchanged(
    spark, frame, folder, name, stage
):
    rows = [
        (*row, None if row[0] is None else "odd")
        for row in [*make_edge_case_documents(), *TEXTS.items()]
    ]
    result_df = stage(
        spark,
        with_conflicting_columns(
            frame(rows, "doc_id bigint, text string, source string")
        ),
        folder,
    )
    assert result_df.columns == [*DOCUMENTS_SCHEMA, *INTERNAL_COLUMN_NAMES]
    output_rows = set(map(tuple, result_df.collect()))
    assert output_rows <= {(*row, *INTERNAL_COLUMN_NAMES) for row in rows} and {
        910,
        911,
        None,
    } <= {row[0] for row in output_rows}


def test_quality_filter_keeps_all_documents_when_none_are_labelled(
    spark, frame, folder
):
    unlabelled_df = frame(
        [(9000, "never labelled", "a"), (9001, None, "a")],
        "doc_id bigint, text string, source string",
    )
    assert (
        corpus_pipeline.keep_good_documents(spark, unlabelled_df, folder).count() == 2
    )


def test_resume_runs_only_unfinished_stages(spark, folder, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name: str, condition) -> tuple:
        return name, lambda spark, docs, sf_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    first_stage = make_stage("first", "doc_id < 100")
    last_stage = make_stage("last", "doc_id % 2 = 0")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            first_stage,
            make_stage("middle", F.isnull(F.raise_error("stop"))),
            last_stage,
        ],
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("middle", "doc_id >= 90"), last_stage],
    )
    for _ in range(2):
        resumed_df = corpus_pipeline.run(spark, folder, str(tmp_path), resume=True)
        assert sorted(row.doc_id for row in resumed_df.collect()) == [
            90,
            92,
            94,
            96,
            98,
        ]
        assert started_stages == ["first", "middle", "middle", "last"]


def test_existing_output_dir_requires_resume_with_same_input(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("all", lambda spark, docs, sf_dir: docs)]
    )
    write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    corpus_pipeline.run(spark, folder, str(tmp_path / "output"))
    for input_dir, resume in [(folder, False), (str(tmp_path), True)]:
        with pytest.raises(FileExistsError):
            corpus_pipeline.run(spark, input_dir, str(tmp_path / "output"), resume)


def test_cli_runs_all_stages_on_empty_tables(spark, tokenizer_dir, tmp_path, capsys):
    write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    corpus_pipeline.main(
        ["--tables", str(tmp_path), "--output", str(tmp_path / "output")]
    )
    assert "encoded 0 documents" in capsys.readouterr().out

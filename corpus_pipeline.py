"""From raw documents to training tokens: filter, remove exact and near copies, mix the sources, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``labels.parquet``, and processes the full output of the previous stage. Every stage except the last preserves its
input columns, regardless of their names. Null text is treated as empty, ids and sources may be null or non-unique,
text is never truncated, and every stage accepts empty input.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstrace.files import SharedPath
from presstrace.llm.bpe import encode_texts
from presstrace.llm.exact import drop_exact_duplicates
from presstrace.llm.jaccard import drop_near_duplicates
from presstrace.llm.mixing import CorpusMixer
from presstrace.llm.queries import (
    QUALITY_THRESHOLD,
    MIX_BUDGET,
    read_corpus_table,
    train_quality_model,
    plan_standard_mix,
    load_standard_vocabulary,
)
from presstrace.session import start_session
from presstrace.workspace import new_scratch_path

log = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Duplicate rows are kept or dropped together. If no document is labelled, log a warning and return all documents.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    if not model.weights.any():
        log.warning(
            "no document in %s has a quality label to learn from, so none is rejected",
            sf_dir,
        )
        return docs
    return docs.filter(model.score() >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs, keep="largest", fold_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each row is dropped, kept or emitted twice."""
    mixer = CorpusMixer(docs)
    return mixer.take(plan_standard_mix(mixer), MIX_BUDGET)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as ``token_ids``, with a SHA-256 digest of the decoded text."""
    return encode_texts(docs, load_standard_vocabulary(spark), round_trip=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(
    spark: SparkSession, sf_dir: str, folder: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokens.

    Each stage writes Parquet to its own subdirectory of a new ``folder`` (a shared scratch path by default), and the
    next stage reads it back. ``resume`` continues an interrupted run and skips completed stages; the input tables must
    be unchanged. Partial output is left in place, and the retry writes to ``NAME-2``.

    Raises:
        FileExistsError: The folder contains a run on different tables, or is not empty and ``resume`` is false.
    """
    docs = read_corpus_table(spark, sf_dir)
    output = SharedPath(spark, folder or new_scratch_path(spark, "corpus"))
    _register_input_tables(output, SharedPath(spark, sf_dir).uri(), resume)
    for name, stage in STAGES:
        stage_path = _resolve_output_path(output, name)
        if not stage_path.exists():
            stage(spark, docs, sf_dir).write.parquet(str(stage_path))
        log.info("the result of %s is in %s", name, stage_path)
        docs = spark.read.parquet(str(stage_path))
    return docs


def _register_input_tables(output: SharedPath, tables: str, resume: bool) -> None:
    """Record the input URI in a marker file, or validate it on resume, so output from other inputs is never reused."""
    marker = output / "_tables"
    if not output.names():
        marker.create(tables)
    elif not (resume and marker.exists() and marker.text() == tables):
        raise FileExistsError(
            f"{output} is not empty, and can only be used to resume a run on the same tables"
        )


def _resolve_output_path(output: SharedPath, name: str) -> SharedPath:
    candidates = (
        output / (name if attempt == 1 else f"{name}-{attempt}") for attempt in count(1)
    )
    return next(
        path for path in candidates if (path / "_SUCCESS").exists() or not path.exists()
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        metavar="PATH",
        help="the folder of the documents and their labels",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new folder for the result of each stage",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that --output holds already",
    )
    args = parser.parse_args(argv)
    tokens = run(
        SparkSession.getActiveSession() or start_session("corpus"),
        args.tables,
        args.output,
        args.resume,
    )
    doc_count, token_count = tokens.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"encoded {doc_count} documents into {token_count or 0} tokens")


if __name__ == "__main__":
    main()

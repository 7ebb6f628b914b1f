"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding), each as ``NAME.parquet``. Each query takes ``(spark, data_dir)`` and returns
row-level results, with digests in place of long texts. The ``*_SQL`` constants are unoptimised DuckDB reference
implementations that the tests compare against.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presstrace.llm.bpe import encode_texts
from presstrace.llm.chat import ChatTemplate, audit_chats, format_chats
from presstrace.llm.exact import find_exact_duplicates
from presstrace.llm.frames import text_or_empty
from presstrace.llm.jaccard import cluster_near_duplicates
from presstrace.llm.mixing import CorpusMixer
from presstrace.llm.neighbours import build_index, find_nearest_neighbours
from presstrace.llm.quality import QualityModel, train_classifier
from presstrace.llm.sharding import write_shards
from presstrace.llm.substrings import remove_repeated_passages
from presstrace.llm.urls import apply_url_rules
from presstrace.llm.vocabulary import Vocabulary
from presstrace.workspace import new_scratch_path

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 24
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
PASSAGE_WORDS = 35
NEIGHBOURS, QUERY_STRIDE = 20, 20
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Vocabulary(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out the labels of a quarter of the documents."""
    return train_classifier(docs, labels.filter(~_is_held_out()))


def plan_standard_mix(mixer: CorpusMixer) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, cycling through weights 5, 2 and 1, with at most two epochs per source."""
    return mixer.plan(mixer.repeating_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_EPOCHS)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def format_and_audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations with loss on assistant text only, then summarise what can be parsed back from the output."""
    template = ChatTemplate(train_closing=False)
    return audit_chats(format_chats(turns, template), template)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT row_number() OVER () AS line, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the smallest id in its connected component at 80% similarity."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.reached)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id
FROM reach GROUP BY doc_id
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id per group is marked as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir), keep="largest", fold_case=True
    )


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product, excluding self, of each vector with an id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        NEIGHBOURS,
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return encode_texts(
        read_corpus_table(spark, data_dir),
        load_standard_vocabulary(spark),
        round_trip=True,
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and whether it was held out."""
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def write_and_list_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards in the shared scratch directory and return each one's shard and slot."""
    text = text_or_empty("text")
    return write_shards(
        read_corpus_table(spark, data_dir),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    mixer = CorpusMixer(read_corpus_table(spark, data_dir))
    return mixer.report(plan_standard_mix(mixer)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return per-document word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir), PASSAGE_WORDS
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = rf"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {PASSAGE_WORDS - 1} FOLLOWING) AS passage
    FROM placed),
judged AS (
    SELECT *, place + {PASSAGE_WORDS - 1} <= n AND count(*) OVER (PARTITION BY passage) > 1 AS recurs FROM windows),
covered AS (
    SELECT doc_id, place, word, bool_or(recurs) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN {PASSAGE_WORDS - 1} PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

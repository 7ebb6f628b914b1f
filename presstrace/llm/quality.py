"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presstrace.llm.arrays import (
    ArrowArray,
    offsets_to_segment_ids,
    iter_chunk_slices,
    count_remaining_in_segment,
    find_run_offsets,
)
from presstrace.llm.frames import repartition_by_group, materialize, text_or_empty
from presstrace.llm.words import Words, combine_hashes, hash_ngrams

_SHARD_BYTES = 12 << 20

# Word shapes map uppercase letters, lowercase letters, digits and non-ASCII bytes to one character class each.
_BYTE_SHAPE_CLASSES = np.arange(256, dtype=np.uint64)
(
    _BYTE_SHAPE_CLASSES[ord("A") : ord("Z") + 1],
    _BYTE_SHAPE_CLASSES[ord("a") : ord("z") + 1],
) = ord("A"), ord("a")
_BYTE_SHAPE_CLASSES[ord("0") : ord("9") + 1], _BYTE_SHAPE_CLASSES[0x80:] = (
    ord("0"),
    0x80,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses at most ``max_examples`` labelled ids, sampled by hash. N-grams of up to ``longest_ngram`` words are
    hashed to ``2 ** bits`` features. ``alpha`` and ``beta`` control the per-feature learning rate, and ``l1`` and ``l2``
    the regularisation strength.
    """

    max_examples: int = 20_000
    longest_ngram: int = 2
    bits: int = 18
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def __post_init__(self) -> None:
        if not (2 <= self.bits <= 22 and 1 <= self.max_examples <= 2_000_000):
            raise ValueError(
                "weights and sampled ids are broadcast: use 2 to 22 bits and 1 to 2,000,000 examples"
            )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature."""

    weights: np.ndarray
    longest_ngram: int

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of label 1 for each text. Texts are never truncated, and nulls are scored as empty."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)
        longest_ngram = self.longest_ngram

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            vectors = _iter_sparse_vectors(
                texts, longest_ngram, len(broadcast_weights.value)
            )
            logits = [
                np.add.reduceat(broadcast_weights.value[indices] * values, offsets[:-1])
                for indices, values, offsets in vectors
            ]
            return pa.array(_sigmoid(np.concatenate(logits)))

        return probability(text_or_empty(text_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        row = self.weights.astype("<f8").tobytes(), self.longest_ngram
        spark.createDataFrame([row], "weights binary, longest_ngram int").write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        weights, longest_ngram = spark.read.parquet(path).first()
        return cls(np.frombuffer(weights, "<f8"), longest_ngram)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a binary classifier on 0/1 labels, using only text features.

    Examples are hash-partitioned into shards of a few megabytes. In each epoch, every shard starts from the shared state
    and makes one update per example, and the resulting states are averaged. Sharding and order depend only on the data.

    Labels that are null, have a null id or match no document are ignored. Multiple labels for an id are averaged, and
    duplicate documents count once. Null text is treated as empty. With no examples, every score is 0.5. Other columns
    of either table are ignored.
    """
    config = config or TrainingConfig()
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).dropna()
    mean_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .withColumn("draw", F.xxhash64("id"))
    )
    sample_fraction = (
        2
        * config.max_examples
        / max(valid_labels.agg(F.approx_count_distinct("id")).first()[0], 1)
    )
    candidate_labels = mean_labels.filter(
        F.col("draw") <= 2.0**64 * (sample_fraction - 0.5)
    )
    sampled_labels = candidate_labels.orderBy("draw").limit(config.max_examples)
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id").withColumn(
        "draw", F.xxhash64("id", "text")
    )
    examples = materialize(labelled.distinct())

    num_shards = (
        examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _SHARD_BYTES + 1
    sharded = repartition_by_group(
        examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int")),
        "shard",
        num_shards,
    )
    state = np.zeros((2, 1 << config.bits))
    for _ in range(config.epochs):
        state = state + _train_epoch(sharded, state, config) / num_shards
    return QualityModel(config.weights(*state), config.longest_ngram)


def _train_epoch(
    sharded: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one epoch and return the state deltas summed over all shards. Collects at most one row per feature."""
    broadcast_state = sharded.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        z, n = broadcast_state.value.copy()
        labels = iter(shard["label"].to_pylist())
        for features, values, offsets in _iter_sparse_vectors(
            shard["text"], config.longest_ngram, len(z)
        ):
            for (start, stop), label in zip(pairwise(offsets.tolist()), labels):
                indices = features[start:stop]
                x = values[start:stop]
                old_z, old_n = z[indices], n[indices]
                weights = config.weights(old_z, old_n)
                gradient = (_sigmoid(weights @ x) - label) * x
                n[indices] = new_n = old_n + gradient**2
                z[indices] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
                )
        deltas = np.stack((z, n)) - broadcast_state.value
        updated_features = np.flatnonzero(deltas.any(axis=0))
        return pa.table(
            {
                "feature": updated_features,
                "z": deltas[0, updated_features],
                "n": deltas[1, updated_features],
            }
        )

    shard_deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature long, z double, n double"
    )
    summed_deltas = (
        shard_deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.unpersist()
    total_delta = np.zeros_like(state)
    total_delta[:, summed_deltas["feature"].to_numpy()] = (
        summed_deltas["z"].to_numpy(),
        summed_deltas["n"].to_numpy(),
    )
    return total_delta


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _iter_sparse_vectors(
    texts: ArrowArray, longest_ngram: int, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield feature vectors in CSR form (indices, values, row offsets), for a few megabytes of text at a time.

    Features are n-grams of both words and word shapes; shapes generalise to unseen words. Each value is the square root
    of the feature's relative frequency in the text, which L2-normalises the vectors. Feature 0 is the bias. Feature 1
    marks the start and end of any text that has words, so it contributes most in very short texts.
    """
    for chunk in iter_chunk_slices(texts):
        words = Words(texts[chunk])
        hashes = words.hashes()
        remaining = count_remaining_in_segment(words.bounds)
        base_keys = offsets_to_segment_ids(words.bounds) * size
        keys = [
            np.arange(len(words.bounds) - 1) * size,
            np.flatnonzero(np.diff(words.bounds)).repeat(2) * size + 1,
        ]
        for tokens in (hashes, _hash_word_shapes(words, hashes)):
            for length in range(1, longest_ngram + 1):
                features = np.maximum(hash_ngrams(tokens, length) & (size - 1), 2).view(
                    np.int64
                )
                keys.append((base_keys + features)[remaining >= length])
        sorted_keys = np.sort(np.concatenate(keys))
        run_offsets = find_run_offsets(sorted_keys)
        features = sorted_keys[run_offsets[:-1]] & (size - 1)
        counts = np.diff(run_offsets)
        offsets = np.append(np.flatnonzero(features == 0), len(features))
        non_bias_totals = np.maximum(np.diff(run_offsets[offsets]) - 1, 1)
        values = np.sqrt(counts / non_bias_totals.repeat(np.diff(offsets)))
        values[offsets[:-1]] = 1
        yield features, values, offsets


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first, second and last byte, and whether it repeats the previous word."""
    is_repeat = np.append(hashes == np.roll(hashes, 1), False)
    is_repeat[words.bounds] = False
    first, second, last = (
        _BYTE_SHAPE_CLASSES[words.data[positions]]
        for positions in (words.starts, words.starts + 1, words.ends - 1)
    )
    return combine_hashes(first << 16 | second << 8 | last, is_repeat[:-1])

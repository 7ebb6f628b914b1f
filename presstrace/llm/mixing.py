"""Weighted source mixing by hash-threshold sampling, in pure Spark SQL.

Every document gets a seeded hash, stored as ``draw``. A source contributes all its documents once per full epoch in its
target, plus one more copy of those whose hash is below a threshold. The threshold comes from a histogram of word counts
by hash, in which only the boundary bucket is refined. Documents are never sorted, and since all budgets use the same
hashes, the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstrace.llm.frames import materialize, repeat_rows, text_or_empty
from presstrace.llm.words import WORD_PATTERN
from presstrace.operators.joins import LookupTable
from presstrace.operators.ordered import (
    assign_range_slices,
    cumulative_frame,
    with_row_numbers,
)

_DRAW_BITS = 60


class CorpusMixer:
    """Plans and samples weighted mixes of a corpus, based on per-document word counts.

    A null text has zero words, and texts are never truncated. Rows with a null source are treated as one source.
    Ids may be null or duplicated. Rows with the same id and text get the same hash, so they are sampled equally often.
    Other columns do not affect sampling, and empty input gives empty results. Results are deterministic per ``seed``.
    """

    def __init__(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        text = text_or_empty(text_col)
        self._docs, self._id_col = docs, id_col
        self._key = _key(source_col)
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), id_col, text), 64 - _DRAW_BITS
        ).alias("draw")
        word_count = (
            F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size")
        )
        self._measured = materialize(
            docs.select(F.col(id_col).alias("id"), self._key, word_count, self._draw)
        )
        self._sources = materialize(
            self._measured.groupBy("key").agg(F.sum("size").alias("source_size"))
        )

    def repeating_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
        order = [F.col("key.source").asc_nulls_last()]
        ranked = with_row_numbers(
            assign_range_slices(self._sources, [], order), [], order
        )
        weight = F.array(*(F.lit(float(weight)) for weight in cycle))[
            ((F.col("place") - 1) % len(cycle)).cast("int")
        ]
        return ranked.select("key.source", weight.alias("weight"))

    def plan(
        self,
        weights: DataFrame,
        budgets: Sequence[float],
        max_epochs: float = 1.0,
        bucket_bits: int = 12,
    ) -> DataFrame:
        """Compute ``source_size``, ``target``, full ``epochs`` and ``threshold`` for each ``budget`` and ``source``.

        A budget is a multiple of the corpus size, split across sources by ``weights``. Each target is capped at
        ``max_epochs`` times the source size; the excess is redistributed by weight, or dropped if all are capped. A
        source with a missing, null or non-positive weight gets nothing, and multiple weights for a source are summed.

        Documents are never split, so a source misses its target by at most half the size of the boundary document,
        including its duplicate rows. Histograms have ``2 ** bucket_bits`` buckets, which affects only the pass count.
        """
        if not budgets or min(budgets) < 0 or max_epochs <= 0:
            raise ValueError(
                "give at least one budget, none negative, and a positive number of epochs"
            )
        valid_weights = (
            weights.filter(F.col("weight") > 0)
            .groupBy(_key("source"))
            .agg(F.sum("weight").alias("weight"))
        )
        weighted = self._sources.join(valid_weights, "key", "left").fillna(0, "weight")
        sources = materialize(
            weighted.withColumn("cap", F.col("source_size") * float(max_epochs))
        )
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
        allocations = (
            sources.withColumns(
                {
                    "budget": F.lit(budget),
                    "target": _allocate_word_budget(sources, budget * total_words),
                }
            )
            for budget in sorted(set(map(float, budgets)))
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = reduce(DataFrame.union, allocations).withColumn("epochs", epochs)
        remainder = F.col("target") - F.col("epochs") * F.col("source_size")
        quotas = targets.select("key", "budget", remainder.alias("need"))
        planned = targets.join(
            self._thresholds(quotas, bucket_bits), ["key", "budget"], "left"
        ).fillna(0, "threshold")
        return materialize(
            planned.select(
                "budget", "key.source", "source_size", "target", "epochs", "threshold"
            )
        )

    def report(self, plan: DataFrame) -> DataFrame:
        """Return the id, ``size``, source plan, ``copies`` and sampled words (``taken``) per document and budget."""
        report_df = _with_copy_counts(self._measured, plan).withColumn(
            "taken", F.col("copies") * F.col("size")
        )
        columns = "size", "budget", "source", "source_size", "target", "copies", "taken"
        return report_df.select(F.col("id").alias(self._id_col), *columns)

    def take(self, plan: DataFrame, budget: float) -> DataFrame:
        """Return the mix for one budget of the plan, with one row per sampled copy and all original columns."""
        records = self._docs.select(
            F.struct("*").alias("record"), self._key, self._draw
        )
        with_copies = _with_copy_counts(
            records, plan.filter(F.col("budget") == float(budget))
        )
        return repeat_rows(with_copies, "copies", "copy").select("record.*")

    def _thresholds(self, quotas: DataFrame, bucket_bits: int) -> DataFrame:
        """Find the hash threshold per source and budget that selects the word count closest to ``need``."""
        full_range = {
            "first": F.lit(0).cast("long"),
            "last": F.lit((1 << _DRAW_BITS) - 1),
        }
        pending = LookupTable(
            quotas.filter(F.col("need") > 0).withColumns(full_range), ["key"]
        )
        resolved = [
            quotas.filter(F.col("need") <= 0).select(
                "key", "budget", F.lit(0).cast("long").alias("threshold")
            )
        ]
        shift = _DRAW_BITS
        while not pending.is_empty:
            shift = max(shift - bucket_bits, 0)
            joined = pending.attach(
                self._measured.filter(F.col("size") > 0), spread=["draw"]
            )
            in_range = joined.filter(
                F.col("draw").between(F.col("first"), F.col("last"))
            )
            histogram = in_range.groupBy(
                "key", "budget", "need", F.shiftright("draw", shift).alias("bucket")
            ).agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("first"),
                F.max("draw").alias("last"),
            )
            running_total = F.sum("words").over(
                cumulative_frame(Window.partitionBy("key", "budget").orderBy("bucket"))
            )
            remaining = histogram.withColumn(
                "need", F.col("need") - (running_total - F.col("words"))
            )
            boundary = materialize(
                remaining.filter(
                    (F.col("need") > 0) & (F.col("need") <= F.col("words"))
                )
            )

            is_single_hash = F.col("first") == F.col("last")
            threshold = F.col("first") + (2 * F.col("need") >= F.col("words")).cast(
                "long"
            )
            resolved.append(
                boundary.filter(is_single_hash).select("key", "budget", threshold)
            )
            pending = LookupTable(
                boundary.filter(~is_single_hash).drop("bucket", "words"), ["key"]
            )
        return reduce(DataFrame.union, resolved)


def _key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("source")).alias("key")


def _allocate_word_budget(sources: DataFrame, word_budget: float) -> Column:
    """Allocate the budget by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    rate, prev_n_capped = 0.0, -1
    while True:
        target = F.least(F.col("cap"), F.col("weight") * rate)
        is_capped = F.col("cap") <= F.col("weight") * rate
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggs).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return target
        rate = max(rate, (word_budget - (capped_words or 0)) / float(uncapped_weight))
        prev_n_capped = n_capped


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = LookupTable(plan.withColumn("key", _key("source")), ["key"]).attach(
        df, spread=["draw"]
    )
    return joined.withColumn(
        "copies", F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")
    )

"""Joins between a large DataFrame and a lookup table that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.instants import bin_number
from presstrace.operators.ordered import SLICE_WIDTH
from presstrace.workspace import checkpoint

# Session config key for the maximum measured size, in bytes, at which a lookup table is broadcast.
BROADCAST_LIMIT_KEY = "spark.presstrace.broadcastLimit"
_DEFAULT_BROADCAST_LIMIT = 32 << 20
_SALT_BUCKETS = 4096

SaltColumns = Sequence[Column | str] | None


class LookupTable:
    """A table with one row per join key, checkpointed and sized once for reuse in joins with large DataFrames.

    A small table is broadcast. Otherwise the large side is salted, and each lookup row is replicated once per salt
    that actually occurs for its key. A short run therefore needs one copy, and a hot key is split over up to 4,096 tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self._keys = list(keys)
        # Measure the size as JSON, because Spark's own estimate ignores the actual length of strings and arrays.
        size_bytes = (
            self.table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT)
            )
        )

    def attach(
        self, df: DataFrame, how: str = "inner", spread: SaltColumns = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table using an inner, left, semi or anti join.

        The salt is a hash of the ``spread`` columns, which default to each row's run and minute.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        spread = spread or ("run_uuid", bin_number("time", SLICE_WIDTH))
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*spread), F.lit(_SALT_BUCKETS))
        )
        replicated_lookup = (
            salted.select(*self._keys, "_salt").distinct().join(self.table, self._keys)
        )
        return salted.join(replicated_lookup, [*self._keys, "_salt"], how).drop("_salt")


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: SaltColumns = None,
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable`."""
    return LookupTable(lookup, keys).attach(df, how, spread)

"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstrace.schema import unique_column_name
from presstrace.session import temporary_settings
from presstrace.workspace import checkpoint

MOST_TASKS = 200_000
LOAD = "load"
ROWS_PER_SALT = 4096

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_COPIES_PER_CHUNK = 4096


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up the shuffle files used to compute it."""
    with temporary_settings(df.sparkSession, _RELEASE_SHUFFLES):
        # The projection gives the checkpoint its own query plan, so ``df`` can still be executed afterwards.
        return checkpoint(df.select("*"))


def repartition_by_group(df: DataFrame, group_col: str, groups: int) -> DataFrame:
    """Give each zero-based group id its own partition. Above ``MOST_TASKS`` groups, partitions are shared evenly."""
    return df.repartitionById(min(groups, MOST_TASKS), group_col)


def salted_join(df: DataFrame, table: DataFrame, key: str, spread: str) -> DataFrame:
    """Join ``df`` to a materialized ``table``, salting hot keys to avoid skew.

    ``table`` has one row per ``key``, with that key's row count in ``load``. Each key gets one salt per 4,096 rows.
    Rows of ``df`` are salted by hashing the ``spread`` column, and rows of ``table`` are replicated for each salt.
    Each side is shuffled once. Up to 200,000 of the hottest keys are broadcast, so keys must be fixed-size. Any other
    key accounts for less than 1/200,000 of the rows, and all of its rows join on salt 0.
    """
    num_salts = F.least(F.ceil(F.col(LOAD) / ROWS_PER_SALT), F.lit(MOST_TASKS))
    hot_keys = (
        table.filter(num_salts > 1)
        .select(key, num_salts.alias("salts"))
        .orderBy(F.desc("salts"), key)
        .limit(MOST_TASKS)
    )
    salt = F.pmod(F.xxhash64(spread), F.coalesce("salts", F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), key, "left").withColumn("salt", salt)
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "salt"]).drop("salt", "salts", LOAD)


def text_or_empty(text: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def sha256(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a value."""
    return F.unhex(F.sha2(value, 256))


def as_json(record: Column) -> Column:
    """Convert a struct to JSON that is distinct for distinct records, regardless of the session time zone."""
    return F.to_json(record, _JSON_TIMESTAMP_OPTIONS)


def deduplicate_matching_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row for each ``key`` value present in the single-column ``keys_df``, shuffling ``df`` once.

    Rows are partially deduplicated before the shuffle. Ties are broken by a content hash, independent of row order.
    """
    key_col, tiebreak_col, rank_col = (
        unique_column_name(df, base_name) for base_name in ("key", "tie", "place")
    )
    keyed = df.select(
        "*", key.alias(key_col), F.xxhash64(as_json(F.struct("*"))).alias(tiebreak_col)
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreak_col))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(keys_df.toDF(key_col), key_col, "left_semi")
        .drop(key_col, tiebreak_col, rank_col)
    )


def repeat_rows(
    df: DataFrame, copies: str, index_col: str, spread: bool = False
) -> DataFrame:
    """Repeat each row by the count in the ``copies`` column, adding a zero-based copy index as ``index_col``.

    Copies are generated in chunks of 4,096 to bound memory use. With ``spread``, rows that need multiple chunks are
    expanded across tasks. This scans ``df`` twice, so it should be cheap to read.
    """
    chunk_start_col = unique_column_name(df, f"{index_col}_lane")
    count = F.col(copies).cast("long")
    chunks = df.filter(count > 0).withColumn(
        chunk_start_col,
        F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_CHUNK))),
    )
    if spread:
        chunks = chunks.filter(count <= _COPIES_PER_CHUNK).unionByName(
            chunks.filter(count > _COPIES_PER_CHUNK).repartition(
                chunk_start_col, copies
            )
        )
    indices = F.sequence(
        F.col(chunk_start_col),
        F.least(F.col(chunk_start_col) + _COPIES_PER_CHUNK, count) - 1,
    )
    return chunks.withColumn(index_col, F.explode(indices)).drop(chunk_start_col)

"""A Parquet table with keyed merges whose cost scales with the size of the change rather than the table."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from presstrace.config import SettingsError
from presstrace.files import SharedPath
from presstrace.functions.text import named
from presstrace.operators.joins import LookupTable, SaltColumns
from presstrace.sinks import parquet
from presstrace.sinks.journal import WriteJournal

DELTA, PART = "delta", "part"

# Merges rows from several deltas, each tagged with its delta number, into the rows of a single delta.
MergeFunction = Callable[[DataFrame], DataFrame]

_MIN_DELTAS_TO_COMPACT = 8
_MAX_EXPLICIT_PARTITIONS = 8192


def merge_by_aggregation(
    keys: Sequence[str], aggregates: Sequence[Column]
) -> MergeFunction:
    """Build a merge function that aggregates by key. Results must be re-aggregatable, such as sums and maxima."""
    return lambda df: df.groupBy(*keys).agg(*aggregates)


def merge_by_upsert(keys: Sequence[str], summed: Sequence[str] = ()) -> MergeFunction:
    """Build a merge function that upserts whole rows by key, including nulls. Only ``summed`` columns accumulate."""

    def upsert(df: DataFrame) -> DataFrame:
        values = F.struct(*map(named, df.drop(*keys, *summed, DELTA).columns))
        merged_df = df.groupBy(*keys).agg(
            F.max_by(values, DELTA).alias("row"), *(F.sum(c).alias(c) for c in summed)
        )
        return merged_df.select(*keys, "row.*", *summed)

    return upsert


class MergeTable:
    """A merge-on-read table that stores each change as a separate *delta*.

    A change is written once without reading existing data, and is committed when the journal marks it finished. Writes
    are therefore atomic, and retries with the same change ID are idempotent. When the newer deltas in a group of eight
    or more together reach the size of its oldest, the group is compacted into one delta. Both the number of deltas and
    the number of times a row is rewritten therefore grow logarithmically with table size.

    A writer deletes its own superseded deltas at the next compaction, so readers have until then to finish. Deltas
    written by earlier processes are not deleted; the latest delta's ``_state`` file lists the active ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: MergeFunction,
        partition_expr: Column | None = None,
        layout: str = "",
    ):
        """``partition_expr`` derives each row's partition from its key, for partition pruning in :meth:`matching`.

        ``layout`` describes all settings that affect keys and partitioning. It is stored with the table, and opening
        the table with a different layout raises :class:`SettingsError` on first use.
        """
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._combine = merge_fn
        self._part = partition_expr
        self._layout = layout
        self._journal = WriteJournal(spark, path)
        self._removers: dict[int, Callable[[], object]] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the latest commit."""
        delta_ids = list(self._deltas())
        return self._combined(self._stored(delta_ids), delta_ids)

    def matching(self, keys: LookupTable, spread: SaltColumns = None) -> DataFrame:
        """Merge and return only the rows matching ``keys``. The partition must be derivable from the key columns.

        If the keys span at most 8,192 partitions, files in other partitions are neither listed nor opened.
        """
        partitions_df = (
            keys.table.select(self._part.cast("string").alias(PART))
            .distinct()
            .limit(_MAX_EXPLICIT_PARTITIONS + 1)
        )
        count, names = partitions_df.agg(
            F.count("*"), F.concat_ws(",", F.collect_list(PART))
        ).first()
        delta_ids = list(self._deltas())
        stored_df = self._stored(
            delta_ids,
            f"/{PART}={{{names}}}" if count <= _MAX_EXPLICIT_PARTITIONS else "",
        )
        return self._combined(keys.attach(stored_df, "left_semi", spread), delta_ids)

    def merge(self, updates: DataFrame, change_id: str) -> None:
        """Apply ``updates`` unless ``change_id`` is already committed. The rows must already be merged by key."""
        deltas = self._deltas()
        if not self._journal.has_finished(change_id):
            deltas = self._commit(updates, deltas, change_id)
        sizes = list(deltas.values())
        for start in range(len(sizes) - _MIN_DELTAS_TO_COMPACT + 1):
            if sum(sizes[start + 1 :]) >= sizes[start]:
                self._fold(deltas, start)
                break

    def compact(self) -> None:
        """Compact all deltas into one so that the table can be read without a shuffle."""
        if len(deltas := self._deltas()) > 1:
            self._fold(deltas, 0)

    def _fold(self, deltas: dict[int, int], start: int) -> None:
        for delta_id in self._removers.keys() - deltas.keys():
            self._removers.pop(delta_id)()
        ids_to_compact = list(deltas)[start:]
        retained_deltas = {
            delta_id: size
            for delta_id, size in deltas.items()
            if delta_id not in ids_to_compact
        }
        self._commit(
            self._combine(self._stored(ids_to_compact)),
            retained_deltas,
            f"fold {uuid.uuid4().hex}",
        )

    def _commit(
        self, df: DataFrame, existing_deltas: dict[int, int], change_id: str
    ) -> dict[int, int]:
        delta_id = self._journal.begin(change_id)
        delta_dir = self._folder(delta_id)
        self._removers[delta_id] = delta_dir.make_folder()
        df = df.select(*map(named, self.schema.names))
        if self._part is None:
            parquet.append(df, str(delta_dir))
        else:
            parquet.append(
                df.withColumn(PART, self._part).hint("rebalance", PART),
                str(delta_dir),
                [PART],
            )
        deltas = existing_deltas | {delta_id: delta_dir.size()}
        (delta_dir / "_state").create(
            json.dumps({"layout": self._layout, "deltas": list(deltas.items())})
        )
        self._journal.finish(delta_id, change_id)
        return deltas

    def _deltas(self) -> dict[int, int]:
        """Return the size in bytes of each active delta, oldest first."""
        if not (delta_id := self._journal.last_finished()):
            return {}
        state = json.loads((self._folder(delta_id) / "_state").text())
        if state["layout"] != self._layout:
            raise SettingsError(
                f"{self.path} was made with {state['layout']!r} and cannot go on with {self._layout!r}"
            )
        return dict(state["deltas"])

    def _stored(self, delta_ids: Sequence[int], partition_glob: str = "") -> DataFrame:
        schema = StructType([*self.schema, StructField(DELTA, LongType())])
        ids = ",".join(map(str, delta_ids))
        return parquet.read_matching_partitions(
            self.spark, self.path, f"{DELTA}={{{ids}}}{partition_glob}", schema
        )

    def _combined(self, df: DataFrame, delta_ids: Sequence[int]) -> DataFrame:
        return (self._combine(df) if len(delta_ids) > 1 else df).select(
            *map(named, self.schema.names)
        )

    def _folder(self, delta_id: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{DELTA}={delta_id}")

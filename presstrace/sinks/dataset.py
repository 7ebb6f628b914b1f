"""A Parquet dataset with atomic, incremental loads."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from presstrace.files import SharedPath
from presstrace.sinks import parquet
from presstrace.sinks.journal import WriteJournal

LOAD_NO = "load_no"


class Dataset:
    """A partitioned Parquet dataset in which loads are atomic and named loads are idempotent.

    Every row carries ``load_no``, the journal's number for the attempt that wrote it. Readers filter out uncommitted
    attempts, so an interrupted load can be retried without cleanup.

    Overwrites are staged in ``_incoming``, and their partitions are moved into place only after the commit. Readers
    read any pending partitions from there. Nothing is ever deleted: old partitions are moved to ``_replaced``, which
    readers ignore and the dataset's owner may empty at any time.

    Writes add no shuffle: each task writes its own rows, sorted by the partition columns and ``sort_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._sort_by = sort_by
        self._root = SharedPath(spark, path)
        self._journal = WriteJournal(spark, path)

    def with_columns(self, schema: StructType) -> "Dataset":
        """Return the same dataset with its declared schema extended by any new columns in ``schema``."""
        return Dataset(
            self.spark,
            self.path,
            parquet.merge_schemas(self.schema, schema),
            self.partition_by,
            self._sort_by,
        )

    def has(self, load: str | None) -> bool:
        """Return whether the named load has been committed."""
        return load is not None and self._journal.has_finished(load)

    def version(self) -> tuple:
        """Return a version token that changes only when a load begins, commits or is moved into place."""
        return (
            self._journal.attempts(),
            tuple(self._journal.unfinished()),
            tuple(self._waiting()),
        )

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append ``df`` unless this load is already committed. Files from earlier loads are not modified."""
        self.settle()
        if not self.has(load):
            self._write(df.drop(LOAD_NO), load)

    def replace(self, df: DataFrame, load: str | None = None, levels: int = 1) -> None:
        """Overwrite the partitions present in ``df`` unless this load is already committed.

        Partitions are matched on the first ``levels`` partition columns and replaced along with their subpartitions.
        If this is interrupted, readers see either all the old rows or all the new ones.
        """
        if not 0 < levels <= len(self.partition_by):
            raise ValueError("only partitions can be replaced, never a whole dataset")
        self.settle()
        if not self.has(load):
            self._write(df.drop(LOAD_NO), load, levels)

    def rewrite(self, df: DataFrame, rows_per_file: int) -> None:
        """Rewrite whole partitions into new files, preserving ``load_no``, with the guarantees of :meth:`replace`."""
        self._write(
            df, None, len(self.partition_by), maxRecordsPerFile=str(rows_per_file)
        )

    def settle(self) -> None:
        """Move any staged partitions of committed overwrites into place."""
        for name in self._waiting():
            staging_dir = self._root / f"_incoming/{name}"
            archive_dir = self._root / f"_replaced/{name}"
            _swap_partitions(
                staging_dir, self._root, archive_dir, _parse_partition_depth(name)
            )
            staging_dir.move_to(archive_dir / "_emptied")

    def read(
        self,
        merge_schema: bool = False,
        with_load_no: bool = False,
        only: Iterable[int] | None = None,
        bulk: bool = False,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read all loads committed so far; ``merge_schema`` includes columns present in only some files.

        ``only`` selects values of the first partition column. Other partitions are pruned without being listed.
        ``bulk`` is for full scans: files are much cheaper to open, but filters and projections are not pushed down.
        Such callers can pass the declared ``columns`` they need in addition to the partition columns.
        """
        latest_attempt = self._journal.attempts()
        load_no = F.col(LOAD_NO)
        is_committed = load_no <= latest_attempt
        if uncommitted := list(self._journal.unfinished()):
            is_committed &= ~load_no.isin(uncommitted)
        selected_columns = (
            column
            for column in self.schema
            if columns is None or column.name in (*self.partition_by, *columns)
        )
        schema = StructType([*selected_columns, StructField(LOAD_NO, LongType())])
        partitions = (
            None
            if only is None
            else [f"{self.partition_by[0]}={value}" for value in set(only)]
        )
        pending_overwrites = self._waiting()
        stored_df = parquet.read(
            self.spark, self.path, schema, merge_schema, partitions, bulk
        )
        for name in pending_overwrites:
            staged_df = parquet.read(
                self.spark,
                f"{self.path}/_incoming/{name}",
                schema,
                merge_schema,
                partitions,
                bulk,
            )
            partition_keys = list(self.partition_by[: _parse_partition_depth(name)])
            unchanged_df = stored_df.join(
                staged_df.select(*partition_keys).distinct(),
                partition_keys,
                "left_anti",
            )
            stored_df = staged_df.unionByName(unchanged_df, allowMissingColumns=True)
        # Files from external writers have no load number and are always visible.
        visible_df = stored_df.filter(load_no.isNull() | is_committed)
        return visible_df if with_load_no else visible_df.drop(LOAD_NO)

    def _write(
        self, df: DataFrame, load: str | None, levels: int = 0, **options: str
    ) -> None:
        load = load or uuid.uuid4().hex
        attempt = self._journal.begin(load)
        tagged_df = (
            df
            if LOAD_NO in df.columns
            else df.withColumn(LOAD_NO, F.lit(attempt).cast("bigint"))
        )
        sort_columns = [*self.partition_by, *self._sort_by]
        target_path = (
            f"{self.path}/_incoming/{attempt}-{levels}" if levels else self.path
        )
        sorted_df = (
            tagged_df.sortWithinPartitions(*sort_columns) if sort_columns else tagged_df
        )
        parquet.append(
            sorted_df, target_path, self.partition_by, grouped=True, **options
        )
        self._journal.finish(attempt, load)
        self.settle()

    def _waiting(self) -> list[str]:
        """List the staging directories (``<attempt>-<levels>``) of committed overwrites not yet fully in place."""
        names = (self._root / "_incoming").names()
        return [
            name
            for name in names
            if int(name.split("-")[0]) not in self._journal.unfinished()
        ]


def _parse_partition_depth(name: str) -> int:
    return int(name.split("-")[1])


def _swap_partitions(
    staging_dir: SharedPath,
    target_dir: SharedPath,
    archive_dir: SharedPath,
    levels: int,
) -> None:
    """Move staged partitions at depth ``levels`` to ``target_dir``, and any they replace to ``archive_dir``."""
    for name in staging_dir.names():
        if "=" not in name:
            continue
        staged_partition = staging_dir / name
        target_partition = target_dir / name
        if not target_partition.exists():
            staged_partition.move_to(target_partition)
        elif levels > 1:
            _swap_partitions(
                staged_partition, target_partition, archive_dir / name, levels - 1
            )
        else:
            target_partition.move_to(archive_dir / name)
            staged_partition.move_to(target_partition)

"""A durable commit log for writes to a directory."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from presstrace.files import SharedPath


class WriteJournal:
    """Tracks each attempt at a named write as a numbered, empty marker file moved from ``open`` to ``finished``.

    The journal is stored in the ``_journal`` subdirectory, which Parquet readers ignore. A marker in ``latest`` is
    named after the last attempt number, so no operation has to list the full history. As with any Spark file output,
    a directory may have only one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._root = SharedPath(spark, f"{folder}/_journal")

    def attempts(self) -> int:
        """Return the latest attempt number, or 0 if there are no attempts."""
        return max([0, *map(int, (self._root / "latest").names()), *self.unfinished()])

    def unfinished(self) -> dict[int, str]:
        """Return the write name of each uncommitted attempt, keyed by attempt number."""
        entries = (entry.split("-", 1) for entry in (self._root / "open").names())
        return {int(attempt): unquote(write_name) for attempt, write_name in entries}

    def has_finished(self, write_name: str) -> bool:
        """Return whether any attempt at this write has been committed."""
        # Object stores move files by copying, so an attempt is only committed once its marker is gone from ``open``.
        attempts = {int(attempt) for attempt in self._finished(write_name).names()}
        return bool(attempts) and not attempts <= self.unfinished().keys()

    def last_finished(self) -> int:
        """Return the latest committed attempt number, or 0 if there is none."""
        attempt = self.attempts()
        uncommitted = self.unfinished()
        while attempt in uncommitted:
            attempt -= 1
        return attempt

    def begin(self, write_name: str) -> int:
        """Record a new attempt and return its number."""
        attempt = self.attempts() + 1
        self._open(attempt, write_name).create()
        latest_dir = self._root / "latest"
        if existing_markers := latest_dir.names():
            (latest_dir / existing_markers[0]).move_to(latest_dir / attempt)
        else:
            (latest_dir / attempt).create()
        return attempt

    def finish(self, attempt: int, write_name: str) -> None:
        """Mark an attempt as committed once all its data has been written."""
        self._open(attempt, write_name).move_to(self._finished(write_name) / attempt)

    def _open(self, attempt: int, write_name: str) -> SharedPath:
        return self._root / f"open/{attempt}-{quote(write_name, safe='')}"

    def _finished(self, write_name: str) -> SharedPath:
        return self._root / f"finished/write-{quote(write_name, safe='')}"

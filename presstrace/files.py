"""Path operations for any file system accessible to the cluster."""

import copy
import os
from collections.abc import Callable

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path that uses Hadoop for uniform access to local disks, HDFS and object stores.

    ``mounted`` is the local OS path, if there is one. Local directories are listed and moved directly, because
    a dataset has one directory per run and each Hadoop operation requires several JVM calls.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        uri = self._system.makeQualified(path).toUri()
        self.mounted: str | None = (
            uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None
        )

    @property
    def _path(self):
        return self._new_path(self._location)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: object) -> "SharedPath":
        child = copy.copy(self)
        child._location = f"{self._location}/{name}"
        child.mounted = self.mounted and f"{self.mounted}/{name}"
        return child

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return (
            os.path.exists(self.mounted)
            if self.mounted
            else self._system.exists(self._path)
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        if self._is_mounted_folder():
            # Exclude checksum files to match Hadoop's directory listing.
            return sorted(
                name
                for name in os.listdir(self.mounted)
                if not (name[0] == "." and name.endswith(".crc"))
            )
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def text(self) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> Callable[[], object]:
        """Create this directory, failing if it exists, and return a callback that deletes it.

        The callback is the only delete operation this class exposes.
        """
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)
        return lambda: self._system.delete(self._path, True)

    def move_to(self, target: "SharedPath") -> None:
        if self._is_mounted_folder() and target.mounted and not target.exists():
            os.makedirs(os.path.dirname(target.mounted), exist_ok=True)
            os.rename(self.mounted, target.mounted)
            return
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _is_mounted_folder(self) -> bool:
        return self.mounted is not None and os.path.isdir(self.mounted)

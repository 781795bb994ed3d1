"""Folder operations on any file system that Spark supports: local, HDFS or an object store."""

from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path with the Hadoop FileSystem operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolved
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolved
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self._resolved
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each file, excluding hidden files that Spark skips. The folder must exist."""
        file_system, path = self._resolved
        statuses = file_system.listStatus(path)
        return [
            status.getLen()
            for status in statuses
            if not status.getPath().getName().startswith(("_", "."))
        ]

    def is_empty(self) -> bool:
        """Return whether the folder is empty. The folder must exist."""
        file_system, path = self._resolved
        return not file_system.listStatusIterator(path).hasNext()

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / name)._resolved
        file_system.createNewFile(path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the folder. Raises `OSError` if `new_name` already exists or the rename fails."""
        file_system, path = (self / name)._resolved
        if (self / new_name).exists() or not file_system.rename(
            path, (self / new_name)._resolved[1]
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    @cached_property
    def _resolved(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A new folder with a random name. Only this class supports deletion, so caller-supplied paths are never deleted."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, (parent / uuid4().hex).path)
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = self._resolved
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        file_system, path = self._resolved
        file_system.deleteOnExit(path)

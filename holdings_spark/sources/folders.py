"""File system operations that Spark's reader and writer do not provide."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def matches(self, pattern: str) -> bool:
        """Return whether a glob pattern matches anything in the directory."""
        return bool(self._fs.globStatus(self._entry(pattern)))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.create_text(temp_name, text)
        if not self._fs.rename(self._entry(temp_name), self._entry(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def create_temporary(self) -> Callable[[], object]:
        """Create the directory, which must not exist, and mark it for deletion on application exit.

        Returns a cleanup function that deletes it immediately.
        """
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
        return lambda: self._fs.delete(self._root, True)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

"""File utilities for any Hadoop-compatible file system configured in Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(str(root))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(path).toString()

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def holds_data(self) -> bool:
        """Return whether the root path is a file or a non-empty directory."""
        return self.exists() and self._fs.listStatusIterator(self._path("")).hasNext()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern`` in sorted order."""
        return [
            self._relative(status)
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, without fetching the rest from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern))
        return self._relative(statuses[len(statuses) - 1]) if statuses else None

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a path unless the destination exists, and return whether it was renamed."""
        return not self.exists(new_name) and self._fs.rename(
            self._path(name), self._path(new_name)
        )

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self._create_subfolder(prefix)
        self._fs.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        path = self._create_subfolder(prefix)
        try:
            yield path.toString()
        finally:
            self._fs.delete(path, True)

    def _create_subfolder(self, prefix: str):
        path = self._path(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(path)
        return path

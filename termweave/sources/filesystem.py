"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.isDirectory(self._path)

    def has_match(self) -> bool:
        """Return whether this path matches anything as a glob pattern."""
        return bool(self._fs.globStatus(self._path))

    def names(self) -> list[str]:
        """List the entry names of a small directory; empty if the directory does not exist."""
        if not self.is_folder():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def n_files(self) -> int:
        """Count the files under this path recursively."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(text.encode())

    def rename_to(self, target: SharedPath) -> bool:
        """Rename this path to ``target`` unless it already exists; return whether it succeeded.

        Jobs that may race for the same target should lock it with ``claim``.
        """
        return not target.exists() and self._fs.rename(self._path, target._path)

    @contextmanager
    def claim(self) -> Iterator[bool]:
        """Try to acquire an exclusive lock on creating this path for the ``with`` block.

        Yields True if the lock was acquired and the path does not exist yet. The lock is a hidden
        sibling file that only one job can create.
        """
        # Spark's partition discovery treats any name containing '=' as a partition, even if hidden.
        name = self._path.getName().replace("=", "-")
        lock_file = SharedPath(self.spark, f"{self._path.getParent()}/_claim-{name}")
        acquired = lock_file._create_once()
        try:
            yield acquired and not self.exists()
        finally:
            if acquired:
                self._fs.delete(lock_file._path, False)

    def _create_once(self) -> bool:
        if self._fs.getUri().getScheme() == "file":
            # Hadoop's local file system does a non-atomic check-then-create, so jobs could race.
            return self._fs.pathToFile(self._path).createNewFile()
        try:
            self.write_bytes(b"")
        except Py4JJavaError as error:
            if "Already" not in error.java_exception.toString():
                raise
            return False
        return True

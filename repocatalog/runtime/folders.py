"""Utilities for small files and directories on any file system configured for Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Absolute paths created by this run. These are the only paths it is allowed to delete.
_created_in_this_run: set[str] = set()


class Folder:
    """A directory on a Hadoop-compatible file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(self.location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute_location(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for libraries other than Spark."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._path)

    def create(self) -> None:
        """Create the directory. Raises `FileExistsError` to avoid mixing with existing data."""
        if self._file_system.exists(self._path):
            raise FileExistsError(self.location)
        self._file_system.mkdirs(self._path)

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create the directory, which must not exist yet, and delete it on exit."""
        self.create()
        try:
            yield self.location
        finally:
            self._file_system.delete(self._path, True)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._file_system.exists(self._to_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._file_system.isDirectory(self._path):
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        if not (
            paths := file_util.stat2Paths(self._file_system.listStatus(self._path))
        ):
            return []
        # Fetch all paths as one `{a,b}` string to avoid several JVM calls per path.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        )

    def modified_at(self, name: str) -> float:
        """Return the modification time of a file or subdirectory, in epoch seconds."""
        status = self._file_system.getFileStatus(self._to_path(self._path, name))
        return status.getModificationTime() / 1000

    def n_bytes(self) -> int:
        """Return the total size of the directory in bytes, including subdirectories."""
        if not self._file_system.exists(self._path):
            return 0
        return self._file_system.getContentSummary(self._path).getLength()

    def claim(self, prefix: str, suffix: str = "") -> str:
        """Generate a unique subdirectory name and register it as owned by this run."""
        name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        _created_in_this_run.add(f"{self.absolute_location}/{name}")
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a file or subdirectory if this run owns it. Returns False if it does not."""
        if (location := f"{self.absolute_location}/{name}") not in _created_in_this_run:
            return False
        self._file_system.delete(self._to_path(self._path, name), True)
        _created_in_this_run.discard(location)
        return True

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._to_path(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(
            temp_path, self._to_path(self._path, name)
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")
        _created_in_this_run.add(f"{self.absolute_location}/{name}")

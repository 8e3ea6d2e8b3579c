"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        names = (entry.getPath().getName() for entry in self._matches("*"))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Return the number of entries matching a glob pattern, or 0 if the folder is missing."""
        return len(self._matches(pattern))

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._fs.exists(self._child(name))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if none match."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry into ``target`` as ``new_name``, failing if the destination exists."""
        destination = target._child(new_name)
        self._fs.mkdirs(target._path)
        if self._fs.exists(destination) or not self._fs.rename(
            self._child(name), destination
        ):
            raise FileExistsError(f"could not create {destination.toString()}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or ()

    def _child(self, name: str):
        return self._new_path(self._path, name)

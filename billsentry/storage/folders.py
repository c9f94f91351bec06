"""Basic file operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


class Folder:
    """A handle to a folder that may not exist yet. Names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List the names of the files and subfolders."""
        return [status.getPath().getName() for status in self._listing()]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{_escape_glob(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file. Fails if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file. Fails if the target already exists."""
        target = self._child(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def temporary_child(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = generate_unique_name()
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def _listing(self):
        return (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}])", r"\\\1", path)

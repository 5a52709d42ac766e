"""Folder operations on any Hadoop-compatible file system configured in Spark."""

import copy
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A path on a Hadoop-compatible file system. Deletion is limited to its own temporary data."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()
        self._temporary_root: str | None = None

    def __truediv__(self, child: str) -> "Folder":
        return self._at(f"{self.uri}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return self._at(self.uri.rpartition("/")[0])

    @property
    def is_temporary(self) -> bool:
        """Whether this path is inside a :meth:`temporary_child` created by this application."""
        return bool(self._temporary_root) and self.uri.startswith(
            f"{self._temporary_root}/"
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def temporary_child(self, prefix: str) -> "Folder":
        """Create an empty subfolder that is deleted when the application exits."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        child.create()
        self._files.deleteOnExit(child._path)
        child._temporary_root = child.uri
        return child

    def remove_temporary(self) -> None:
        """Delete this temporary folder without waiting for the application to exit."""
        if not self.is_temporary:
            raise PermissionError(f"{self.uri} was not made by this application")
        self._files.delete(self._path, True)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> "Folder | None":
        """Return the last result of :meth:`matches` without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return (
            self._at(statuses[len(statuses) - 1].getPath().toString())
            if statuses
            else None
        )

    def files(self, pattern: str) -> list[str]:
        """List files matching a glob, recursing into matching folders and skipping hidden paths."""
        file_paths = []
        pending = list(self._glob(pattern))
        while pending:
            status = pending.pop()
            path = status.getPath()
            if path.getName().startswith(_HIDDEN_PREFIXES):
                continue
            if status.isDirectory():
                pending.extend(self._files.listStatus(path))
            else:
                file_paths.append(path.toString())
        return sorted(file_paths)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not already exist."""
        target.parent.create()
        moved = not target.exists() and self._files.rename(self._path, target._path)
        # If a concurrent writer created the target after the check, Hadoop nests this folder in it.
        if not moved or (target / self.name).exists():
            raise OSError(
                f"cannot rename {self.uri} to {target.uri}; is another job writing?"
            )

    def merge_into(self, target: "Folder") -> None:
        """Move this folder to ``target``, or merge its non-hidden contents if ``target`` exists."""
        if not target.exists():
            self.move_to(target)
            return
        for child in map(self._at, self.matches("*")):
            if not child.name.startswith(_HIDDEN_PREFIXES):
                child.merge_into(target / child.name)

    def read_json(self, name: str) -> Any:
        stream = self._files.open((self / name)._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @property
    def _path(self):
        return self._hadoop_path(self.uri)

    def _at(self, uri: str) -> "Folder":
        """Return a folder at ``uri``, reusing the file system handle to avoid a JVM call."""
        other = copy.copy(self)
        other.uri = uri
        return other

    def _glob(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []

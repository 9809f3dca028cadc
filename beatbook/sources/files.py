"""File utilities for jobs, backed by the cluster's configured Hadoop file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = "") -> Any:
        return self._path_class(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._system.makeQualified(self._at()).toString()

    def has(self, name: str = "") -> bool:
        """Return whether the named entry (by default, the directory itself) exists."""
        return self._system.exists(self._at(name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden entries."""
        if not self.has():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._at())
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def stamps(self, name: str) -> list[tuple[str, int, int]]:
        """Recursively list the path, size and modification time of each file at or under `name`."""
        file_stats = []
        files = self._system.listFiles(self._at(name), True)
        while files.hasNext():
            status = files.next()
            path = status.getPath().toString()
            file_stats.append((path, status.getLen(), status.getModificationTime()))
        return sorted(file_stats)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._at())

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._at(old_name), self._at(new_name)):
            raise OSError(f"cannot rename {old_name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> dict:
        """Read a small JSON file."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file."""
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)


class VersionLog:
    """A commit log of numbered JSON files. The highest number is the current version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._newest: dict | None = None

    def latest(self) -> dict | None:
        """Return the latest version, including its `number`, or None if the log is empty.

        The directory is listed only until a version is cached. Later calls probe for the next
        version number instead.
        """
        if self._newest is None and (names := self._folder.names()):
            self._newest = self._folder.read_json(names[-1])
        while self._newest and self._folder.has(
            name := _file_name(self._newest["number"] + 1)
        ):
            self._newest = self._folder.read_json(name)
        return self._newest

    def history(self) -> list[dict]:
        """Return all versions, oldest first."""
        return [self._folder.read_json(name) for name in self._folder.names()]

    def add(self, content: dict, after: dict | None) -> None:
        """Commit the version following `after`. Raises `FileExistsError` on a write conflict."""
        number = after["number"] + 1 if after else 1
        self._folder.write_json(_file_name(number), {**content, "number": number})


def _file_name(number: int) -> str:
    return f"{number:010d}.json"

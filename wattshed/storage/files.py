"""Directory operations and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

# How many of its own document versions a long-running job retains for in-flight readers.
_RETAINED_VERSIONS = 3


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class ConcurrentWriteError(RuntimeError):
    """Another job committed a conflicting write first. Nothing was committed, so the job is safe to retry."""


class FileStore:
    """File system access for one run. Tracks the paths it creates and deletes only those."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._created: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of a possibly relative ``path``, including its scheme."""
        return (
            self._path(path)
            .makeQualified(self._system.getUri(), self._system.getWorkingDirectory())
            .toString()
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
        path = self._path(directory)
        statuses = (
            self._system.listStatus(path) if self._system.isDirectory(path) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``directory`` that matches the glob ``pattern``, if any."""
        matches = self._system.globStatus(self._path(f"{directory}/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def footprint(self, directories: Iterable[str]) -> StorageUsage:
        """Return the total file count and size in bytes of ``directories``."""
        summaries = [
            self._system.getContentSummary(self._path(directory))
            for directory in directories
        ]
        return StorageUsage(
            sum(s.getFileCount() for s in summaries),
            sum(s.getLength() for s in summaries),
        )

    def signature(self, path: str) -> str:
        """Return a file's fingerprint for change detection: its qualified path, size and modification time."""
        status = self._system.getFileStatus(self._path(path))
        return (
            f"{self.qualified(path)} {status.getLen()} {status.getModificationTime()}"
        )

    def new_path(self, directory: str, prefix: str) -> str:
        """Generate a unique path in ``directory`` and track it so that this run can delete it later."""
        path = f"{directory}/{prefix}{uuid.uuid4().hex}"
        self._created.add(path)
        return path

    def remove_own(self, path: str) -> bool:
        """Delete ``path`` if this run created it or its parent directory, and return whether it was deleted."""
        if path not in self._created and path.rpartition("/")[0] not in self._created:
            return False
        self._created.discard(path)
        self._system.delete(self._path(path), True)
        return True

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_path = self.new_path(path.rpartition("/")[0], ".draft-")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(path) and self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            self._created.discard(temp_path)
            self._created.add(path)
            return
        self.remove_own(temp_path)
        if self.exists(path):
            raise ConcurrentWriteError(f"{path} was written by someone else.")
        raise OSError(f"{path} could not be created.")


class VersionedDocument:
    """A JSON document stored as numbered version files in a directory. The highest version is current."""

    def __init__(self, files: FileStore, directory: str):
        self._files = files
        self.folder = directory

    def version(self) -> int:
        """Return the latest version number, or 0 if the document has never been saved."""
        latest_file = self._files.last_name(self.folder, "[0-9]*.json")
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    def load(self, version: int | None = None) -> dict | None:
        """Load the given ``version``, defaulting to the latest. Return None if nothing has been saved."""
        version = self.version() if version is None else version
        return (
            json.loads(self._files.read_text(self._file(version))) if version else None
        )

    def save(self, value: dict | None, after: int | None = None) -> None:
        """Save the next version. If ``after`` is given, fail unless it is the latest version (optimistic locking)."""
        version = self.version() + 1
        if after is not None and version != after + 1:
            raise ConcurrentWriteError(f"{self.folder} was changed by someone else.")
        self._files.create_text(
            self._file(version), json.dumps(value, indent=1, ensure_ascii=False)
        )
        self._files.remove_own(self._file(version - _RETAINED_VERSIONS))

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

# Unique file name prefix that identifies the data files written by the current run.
OWN_FILES = f"part-{uuid.uuid4().hex}"


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def _visible(self, subfolder: str) -> Iterator[str]:
        entries = (
            self._fs.listStatus(self._path(subfolder)) if self.has(subfolder) else ()
        )
        entry_names = (entry.getPath().getName() for entry in entries)
        return (name for name in entry_names if not name.startswith(("_", ".")))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, skipping hidden entries as Spark does."""
        return sorted(self._visible(subfolder))

    def has_entries(self, subfolder: str = "") -> bool:
        return any(self._visible(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.has(name) and self._fs.rename(temp_path, self._path(name))
        if not created:
            self._fs.delete(temp_path, False)
        return created

    def rename_all(self, renames: Sequence[Sequence[str]]) -> None:
        """Rename each (source, target) pair in order, skipping existing targets so the call is resumable.

        The source of one pair may be the target of a later pair.
        """
        for parent in {target.rpartition("/")[0] for _, target in renames}:
            self._fs.mkdirs(self._path(parent))
        for source, target in renames:
            target_path = self._path(target)
            if not self._fs.exists(target_path) and not self._fs.rename(
                self._path(source), target_path
            ):
                raise OSError(f"Could not rename {source} to {target} in {self.uri}")

    def remove_own_files(self, subfolder: str) -> bool:
        """Recursively delete this run's files under a subfolder, and any folders emptied as a result."""
        path, deleted = self._path(subfolder), []
        for entry in self._fs.listStatus(path) if self.has(subfolder) else ():
            name = entry.getPath().getName()
            if entry.isDirectory():
                deleted.append(self.remove_own_files(f"{subfolder}/{name}"))
            else:
                deleted.append(
                    name.startswith(OWN_FILES)
                    and self._fs.delete(entry.getPath(), False)
                )
        return bool(deleted) and all(deleted) and self._fs.delete(path, False)

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        return OwnedFolder(self._fs, self._path(name))


class OwnedFolder:
    """A folder created by the current run, and therefore safe to delete recursively."""

    def __init__(self, file_system, path):
        self._fs, self._path = file_system, path
        self.uri: str = path.toString()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

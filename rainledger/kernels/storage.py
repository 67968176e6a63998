"""Helpers for listing and reading files on shared storage from within a Spark task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

LISTING_SCHEMA = "folder string, file_name string, length bigint, modified_ns bigint, is_folder boolean"

CHUNK_BYTES = 2**20


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop URIs are unescaped and use ``s3a://`` for S3."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the entries of each ``path``, skipping hidden ones as Spark does."""
    for batch in batches:
        for folder in batch["path"].to_pylist():
            file_system, path = _resolve_uri(folder)
            entries = [
                {
                    "folder": folder,
                    "file_name": entry.base_name,
                    "length": entry.size or 0,
                    "modified_ns": entry.mtime_ns or 0,
                    "is_folder": entry.type == FileType.Directory,
                }
                for entry in file_system.get_file_info(FileSelector(path))
                if not entry.base_name.startswith(("_", "."))
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)


def digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``path`` with the file's SHA-256 ``digest``. A null path produces a null digest."""

    def compute_digest(uri: str) -> str:
        hasher = hashlib.sha256()
        with open_file(uri) as file:
            while chunk := file.read(CHUNK_BYTES):
                hasher.update(chunk)
        return hasher.hexdigest()

    for batch in batches:
        digests = pa.array(
            [uri and compute_digest(uri) for uri in batch["path"].to_pylist()],
            pa.string(),
        )
        yield batch.drop_columns("path").append_column("digest", digests)

"""Reading and writing binary files on shared storage from inside a task."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Hadoop prints its paths without escapes, and has a scheme of its own for S3."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and rename at the end, so that a lost task leaves no partial file.

    A task that runs twice must write the same bytes under the same name.
    """
    file_system, path = _resolve_uri(folder)
    file_system.create_dir(path)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(draft, f"{path}/{name}")

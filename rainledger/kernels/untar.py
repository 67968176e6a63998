"""Streaming text extraction from ``.tar.Z`` archives."""

from __future__ import annotations

import contextlib
import shutil
import subprocess
import tarfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa

from rainledger.kernels.storage import open_file

SCHEMA = (
    "archive_id bigint, folder string, file_name string, member string, first_line int,"
    " text string, reason string"
)
_ARROW_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "member": pa.string(),
        "first_line": pa.int32(),
        "text": pa.string(),
        "reason": pa.string(),
    }
)

COMPRESS_MAGIC = b"\x1f\x9d"
PIECE_BYTES = 2**20
BATCH_BYTES = 2**24
HELD_BYTES = 2**26


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt or truncated header, which ``tarfile`` would treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive):
        try:
            return super().fromtarfile(archive)
        except tarfile.InvalidHeaderError as error:
            raise tarfile.ReadError(error) from None

    @classmethod
    def frombuf(cls, buf, encoding, errors):
        if len(buf) < tarfile.BLOCKSIZE and any(buf):
            raise tarfile.ReadError("truncated header")
        return super().frombuf(buf, encoding, errors)


def _copy_to_pipe(pipe: BinaryIO, archive: pa.NativeFile) -> None:
    with contextlib.suppress(BrokenPipeError), pipe:
        archive.seek(0)
        shutil.copyfileobj(archive, pipe, PIECE_BYTES)


@contextlib.contextmanager
def _open_decompressed(archive: pa.NativeFile) -> Iterator[BinaryIO]:
    """Yield the decompressed byte stream. Raises ``ReadError`` on exit if the data was corrupt."""
    pipes = {
        "stdin": subprocess.PIPE,
        "stdout": subprocess.PIPE,
        "stderr": subprocess.DEVNULL,
    }
    gzip = subprocess.Popen(["gzip", "-dc"], **pipes)
    with ThreadPoolExecutor(1) as pool:
        copy_future = pool.submit(_copy_to_pipe, gzip.stdin, archive)
        try:
            yield gzip.stdout
        finally:
            with gzip.stdout:
                while gzip.stdout.read(PIECE_BYTES):
                    pass
            # A killed process or a failed read does not imply a corrupt archive, so fail the task to trigger a retry.
            if gzip.wait() < 0:
                raise ChildProcessError(f"gzip was ended by signal {-gzip.returncode}")
            copy_future.result()
    if gzip.returncode:
        raise tarfile.ReadError("corrupt compressed data")


def _iter_chunks(archive: pa.NativeFile) -> Iterator[dict]:
    """Yield line-aligned chunks of each regular file. For an invalid archive, the last record has a ``reason``."""
    if (magic := archive.read_at(len(COMPRESS_MAGIC), 0)) != COMPRESS_MAGIC:
        yield {"reason": "not_compressed" if magic else "empty", "text": ""}
        return
    reason = "not_tar"
    try:
        with _open_decompressed(archive) as stream, tarfile.open(
            None, "r|", stream, tarinfo=_StrictTarInfo
        ) as tar:
            reason = "broken_off"
            for member in filter(tarfile.TarInfo.isreg, tar):
                file, first_line = tar.extractfile(member), 1
                name = member.name.encode("utf-8", "replace").decode()
                while chunk := file.read(PIECE_BYTES) + file.readline():
                    yield {
                        "member": name,
                        "first_line": first_line,
                        "text": chunk.decode("utf-8", "replace"),
                    }
                    first_line += chunk.count(b"\n")
    except tarfile.TarError:
        yield {"reason": reason, "text": ""}


def _iter_validated_chunks(archive: pa.NativeFile) -> Iterator[dict]:
    """Return the chunks of a valid archive, or only the error record of an invalid one.

    An archive too large to buffer is validated first and then read a second time.
    """
    buffered, size = [], 0
    for chunk in _iter_chunks(archive):
        size += len(chunk["text"])
        if "reason" in chunk:
            return iter([chunk])
        if size <= HELD_BYTES:
            buffered.append(chunk)
    return iter(buffered) if size <= HELD_BYTES else _iter_chunks(archive)


def unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each archive, given by its ``path`` or ``content``, into rows of text chunks."""
    rows, size = [], 0
    for batch in batches:
        for index in range(batch.num_rows):
            (row,) = batch.slice(index, 1).to_pylist()
            with (
                open_file(row.pop("path"))
                if "path" in row
                else pa.BufferReader(row.pop("content"))
            ) as archive:
                for chunk in _iter_validated_chunks(archive):
                    rows.append(row | chunk)
                    size += len(chunk["text"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                        rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)

"""Read and write token files in the Zstandard seekable format, with one frame per document::

    frame ... frame | document table | seek table

Each frame stores a document's token ids as little-endian unsigned integers. Both tables are skippable
frames, so any zstd tool decompresses a file to the raw stream of token ids. The document table stores the
bytes per token id, the document count, each document's id, and a validity byte per document (0 for a null
id). The seek table stores the compressed size, uncompressed size and checksum of every preceding frame.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Constants of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FOOTER_FORMAT = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def compress_frames(
    documents: Iterable[np.ndarray], level: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the token count, checksum and compressed frame of each document."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return (
        (len(token_ids), _checksum(token_ids), compressor.compress(token_ids))
        for token_ids in documents
    )


class FrameWriter:
    """Appends frames to a stream, then writes the document table and seek table on :meth:`finish`."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._entries = array("I")
        self._doc_ids = array("q")
        self._has_id = bytearray()
        self.documents = self.tokens = self.size = 0

    def append(
        self, doc_id: int | None, num_tokens: int, checksum: int, frame: bytes
    ) -> None:
        self.size += self._stream.write(frame)
        self._entries.extend((len(frame), num_tokens * self._id_bytes, checksum))
        self.documents += 1
        self.tokens += num_tokens
        self._doc_ids.append(doc_id or 0)
        self._has_id.append(doc_id is not None)

    def distinct_ids(self) -> np.ndarray:
        return np.unique(np.asarray(self._doc_ids)[np.frombuffer(self._has_id, bool)])

    def finish(self) -> None:
        header = struct.pack("<II", self._id_bytes, self.documents)
        doc_table = _build_skippable_frame(
            SKIPPABLE_MAGIC,
            header + np.asarray(self._doc_ids, "<i8").tobytes() + self._has_id,
        )
        self._entries.extend((len(doc_table), 0, _checksum(b"")))
        footer = struct.pack(
            FOOTER_FORMAT, self.documents + 1, CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._stream.write(doc_table)
        self._stream.write(
            _build_skippable_frame(
                SEEK_TABLE_MAGIC, np.asarray(self._entries, "<u4").tobytes() + footer
            )
        )


class FrameReader:
    """Loads the seek table and document table from the end of a file, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, file.read_at(struct.calcsize(FOOTER_FORMAT), footer_offset)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums.")
        entries = np.frombuffer(
            file.read_at(12 * num_frames, footer_offset - 12 * num_frames), "<u4"
        )
        self._sizes, uncompressed_sizes, self._checksums = (
            entries.reshape(num_frames, 3).astype(np.int64).T
        )
        self._offsets = np.cumsum(self._sizes) - self._sizes
        doc_table = self._frame(num_frames - 1)
        id_bytes, num_docs = struct.unpack_from("<II", doc_table, 8)
        self._doc_ids = np.frombuffer(doc_table, "<i8", num_docs, 16)
        self._type = f"<u{id_bytes}"
        self._has_id = np.frombuffer(doc_table, bool, num_docs, 16 + 8 * num_docs)
        self._starts = (np.cumsum(uncompressed_sizes) - uncompressed_sizes) // id_bytes

    def _frame(self, frame_idx: int) -> bytes:
        return self._file.read_at(self._sizes[frame_idx], self._offsets[frame_idx])

    def documents(
        self, doc_ids: list[int] | None = None
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, token offset within the file and token ids, optionally filtered by ``doc_ids``."""
        frame_indices = range(len(self._sizes) - 1)
        if doc_ids is not None:
            frame_indices = np.flatnonzero(
                np.isin(self._doc_ids, doc_ids) & self._has_id
            ).tolist()
        for frame_idx in frame_indices:
            content = self._decompressor.decompress(self._frame(frame_idx))
            if _checksum(content) != self._checksums[frame_idx]:
                raise ValueError(
                    f"Frame {frame_idx} does not match its checksum in the seek table."
                )
            doc_id = int(self._doc_ids[frame_idx]) if self._has_id[frame_idx] else None
            yield doc_id, int(self._starts[frame_idx]), np.frombuffer(
                content, self._type
            )

"""Tokenize texts into compressed frames of token ids, and read and write frame files."""

from __future__ import annotations

import string
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from rainledger.llm.kernels.batches import (
    IS_NON_SPACE,
    rows_to_batches,
    slice_batches,
    batches_to_rows,
    split_words,
)
from rainledger.llm.kernels.frames import FrameReader, FrameWriter, compress_frames
from rainledger.llm.kernels.storage import new_file, open_file

# A full cache uses about 80 MB per Python worker.
WORD_CACHE_SIZE = 600_000


def encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids


class CachedWordEncoder(dict):
    """Encoder that caches token ids per word. The tokenizer must split on whitespace and punctuation."""

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_type = id_dtype
        self.added = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._endings = "".join(
            set(string.punctuation) - set(f"'_{self.added}")
        ).encode()
        self._ignores_case = encode_text(tokenizer, b"Rain DAY") == encode_text(
            tokenizer, b"rain day"
        )

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(self._endings)
        if stem != word and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        if self._ignores_case and word.isalpha() and not word.islower():
            return self[word.lower()]
        if word.isalpha() and word.islower():
            # Skip normalization and pre-tokenization: they are no-ops here and cost more than the model itself.
            ids = [token.id for token in self._model.tokenize(word.decode())]
        else:
            ids = encode_text(self._tokenizer, word)
        return self.setdefault(
            word, struct.pack(f"<{len(ids)}{self._id_type.char}", *ids)
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text by concatenating the cached token ids of its words."""
        if len(self) > WORD_CACHE_SIZE:
            # Evict the newest entries: frequent words are cached early, so these are the least likely to recur.
            while len(self) > WORD_CACHE_SIZE * 3 // 4:
                self.popitem()
        words, word_bounds = split_words(texts, IS_NON_SPACE)
        words = words.dictionary_encode()
        encoded = list(
            map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
        )
        _, offsets, data = (
            pa.array(encoded, pa.large_binary()).take(words.indices).buffers()
        )
        text_offsets = np.frombuffer(offsets, np.int64, len(words) + 1)[
            word_bounds
        ].tolist()
        return [
            np.frombuffer(data[start:stop], self._id_type)
            for start, stop in pairwise(text_offsets)
        ]


def _load(
    tokenizer_json: str, by_word: bool, end_id: int
) -> tuple[Callable[[pa.Array], Iterable], np.ndarray]:
    """Return a batch encoding function, and ``end_id`` as an array of the narrowest dtype that fits all ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    eos = np.array(
        [end_id],
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4",
    )
    if not by_word:
        return (
            lambda texts: (
                np.array(encode_text(tokenizer, text.as_py()), eos.dtype)
                for text in texts
            ),
            eos,
        )
    encoder = CachedWordEncoder(tokenizer, eos.dtype)
    sample_text = (
        f" It's  12\tDegrees,\r\nand\x0b\x0cdry... isn't it? {encoder.added} ".encode()
    )
    if encoder.encode(pa.array([sample_text]))[0].tolist() != encode_text(
        tokenizer, sample_text
    ):
        raise ValueError(
            "This tokenizer does not split at white space and punctuation, and drop the space."
        )
    return encoder.encode, eos


def encode_texts(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    shared: Broadcast,
    by_word: bool,
    end_id: int,
    level: int,
    part_bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each (place, doc_id, text) row, returning its output partition, bytes per id and compressed frame.

    ``shared`` broadcasts the tokenizer's JSON ``definition``. Each worker caches its encoder there across tasks.
    """
    if "loaded" not in shared.value:
        shared.value["loaded"] = _load(shared.value["definition"], by_word, end_id)
    encode, eos = shared.value["loaded"]
    for batch in slice_batches(batches, "text"):
        frames = compress_frames(
            (np.concatenate([ids, eos]) for ids in encode(batch["text"])), level
        )
        partition_ids = np.searchsorted(
            part_bounds, batch["place"].fill_null(-(2**63)).to_numpy()
        )
        id_widths = [eos.itemsize] * batch.num_rows
        columns = [
            batch["place"],
            partition_ids,
            id_widths,
            batch["doc_id"],
            *map(list, zip(*frames)),
        ]
        yield pa.record_batch(columns, schema=schema)


def write_frames(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write frames to files and return one metadata row per file. Input must be sorted by partition and position."""

    def write_files() -> Iterator[tuple]:
        for partition_id, rows in groupby(
            batches_to_rows(batches), key=lambda row: row[0]
        ):
            for file_index, first_row in enumerate(rows):
                file_name = f"tokens-{partition_id:06d}-{file_index:04d}.zst"
                with new_file(folder, file_name) as stream:
                    writer = FrameWriter(stream, id_bytes=first_row[1])
                    for row in chain([first_row], rows):
                        writer.append(*row[2:])
                        if writer.size >= file_bytes:
                            break
                    writer.finish()
                yield partition_id, writer.documents, writer.tokens, file_name, writer.distinct_ids()

    return rows_to_batches(write_files(), schema)


def read_frames(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read the documents for each (file name, start offset, requested ids) row. Null ids select all documents."""

    def read_documents() -> Iterator[tuple]:
        for file_name, file_start, requested_ids in batches_to_rows(batches):
            with open_file(f"{folder}/{file_name}") as file:
                for doc_id, start, ids in FrameReader(file).documents(requested_ids):
                    tokens = (
                        ids.astype("<u4").tobytes() if packed else ids.astype(np.int32)
                    )
                    yield doc_id, file_start + start, len(ids), file_name, tokens

    return rows_to_batches(read_documents(), schema)

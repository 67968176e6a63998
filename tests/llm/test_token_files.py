import io
import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rainledger.llm.kernels.frames import FrameReader
from rainledger.llm.kernels.tokens import CachedWordEncoder
from rainledger.llm.ordering import add_file_order_index
from rainledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sorted_rows

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKENIZERS = {path: Tokenizer.from_file(str(path)) for path in (WORD_BPE, BYTE_BPE)}

ROWS = [
    (3 * n - 30, text)
    for n, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(n, 80) for n in range(90))]
    )
]
ROWS += [
    (None, "no id"),
    (2**62, generate_text(1, 60_000)),
    (7, "a<|endoftext|>b"),
    *[(100, generate_text(2, 500))] * 5,
]
random.Random(1).shuffle(ROWS)


def encode(text, tokenizer_path=WORD_BPE, eos_id=2):
    return [
        *TOKENIZERS[tokenizer_path].encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def expected_rows():
    ordered_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    token_ids = [encode(text) for _, text in ordered_rows]
    return list(
        zip(
            (doc_id for doc_id, _ in ordered_rows),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(
        documents(spark, ROWS), str(path), WORD_BPE, 2, by_word=True, file_bytes=2000
    )
    return path


def test_round_trip(spark, folder):
    actual_df = read_token_files(spark, str(folder)).select("doc_id", "start", "tokens")
    assert sorted_rows(actual_df) == sorted_rows(expected_rows())


def test_standard_zstd_reader_returns_token_ids_in_document_order(folder):
    files = sorted(folder.glob("*.zst"))
    stream = io.BytesIO(b"".join(path.read_bytes() for path in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert len(files) > 8
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for *_, token_ids in expected_rows() for token in token_ids
    ]


def test_looks_up_documents_by_id_across_files(spark, folder):
    requested_ids = [*range(-40, 300, 2), 100, 2**62]
    ids_df = documents(spark, [(doc_id, None) for doc_id in [*requested_ids, None]])
    actual_df = read_token_files(spark, str(folder), ids_df).select(
        "doc_id", "start", "tokens"
    )
    assert sorted_rows(actual_df) == sorted_rows(
        row for row in expected_rows() if row[0] in requested_ids
    )


def test_order_col_preserves_source_file_order(spark, tmp_path):
    # Each file is larger than the previous one, so Spark reads them in reverse order.
    (tmp_path / "docs").mkdir()
    rows = sorted(ROWS, key=lambda row: len(row[1] or ""))
    for file_index, (start, end) in enumerate(pairwise([0, 5, 30, len(rows)])):
        arrow_table = pa.table(
            list(map(list, zip(*rows[start:end]))), ["doc_id", "text"]
        )
        pq.write_table(
            arrow_table, tmp_path / "docs" / f"{file_index}.parquet", row_group_size=7
        )
    docs_df = add_file_order_index(spark.read.parquet(str(tmp_path / "docs")), "place")
    output_path = str(tmp_path / "tokens")
    write_token_files(
        docs_df,
        output_path,
        WORD_BPE,
        2,
        by_word=True,
        file_bytes=2000,
        order_col="place",
    )

    token_ids = [encode(text) for _, text in rows]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )
    assert sorted_rows(
        read_token_files(spark, output_path).select("doc_id", "start", "tokens")
    ) == sorted_rows(expected)
    subset_df = read_token_files(
        spark, output_path, documents(spark, [(0, None), (100, None), (100, None)])
    )
    expected_subset = [row for row in expected if row[0] in (0, 100)]
    assert sorted_rows(subset_df.select("doc_id", "start", "tokens")) == sorted_rows(
        expected_subset
    )


@pytest.mark.parametrize("rows", [[(3, "c"), (None, None), (1, "a"), (1, "a")], []])
def test_file_order_index_preserves_order_and_columns_of_in_memory_rows(spark, rows):
    docs_df = documents(spark, rows)
    indexed_df = add_file_order_index(docs_df, "place")
    assert (
        indexed_df.orderBy("place").drop("place").collect()
        == docs_df.drop("place").collect()
    )


def test_corrupt_frame_is_detected_and_other_frames_remain_readable(folder):
    content = bytearray(sorted(folder.glob("tokens-000001-*.zst"))[0].read_bytes())
    first_doc, second_doc, *_ = FrameReader(pa.BufferReader(bytes(content))).documents()
    # Simulate corruption by flipping a byte in the first frame.
    content[10] ^= 0xFF
    reader = FrameReader(pa.BufferReader(bytes(content)))
    assert [
        token_ids.tolist() for *_, token_ids in reader.documents([second_doc[0]])
    ] == [second_doc[2].tolist()]
    with pytest.raises(zstandard.ZstdError):
        list(reader.documents([first_doc[0]]))


@given(
    st.lists(
        st.text(
            st.sampled_from(" \t\n\x1c\u00a0\u0301'sİΣaA1.#-")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = CachedWordEncoder(TOKENIZERS[WORD_BPE], np.dtype("<u2")).encode(
        pa.array(texts, pa.binary())
    )
    assert [[*token_ids.tolist(), 2] for token_ids in actual] == [
        encode(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_with_uint32_ids(spark, tmp_path):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    with pytest.raises(PythonException, match="ValueError: .*white space"):
        write_token_files(docs_df, str(tmp_path), BYTE_BPE, 70_000, by_word=True)
    write_token_files(docs_df, str(tmp_path), BYTE_BPE, 70_000)
    packed_rows = read_token_files(spark, str(tmp_path), packed=True).collect()
    actual = {
        row.doc_id: np.frombuffer(row.tokens, "<u4").tolist() for row in packed_rows
    }
    assert actual == {
        n: encode(text, BYTE_BPE, 70_000) for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), BYTE_BPE, 2)


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), WORD_BPE, 2).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert read_token_files(
        spark, str(tmp_path), documents(spark, [(1, None)])
    ).isEmpty()

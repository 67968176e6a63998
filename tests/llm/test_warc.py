import base64
import gzip
import hashlib
import io

import pytest

from rainledger.llm.kernels.warc_records import parse_records
from rainledger.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import PAGES_SCHEMA, generate_text, sorted_rows, table

# Synthetic pages, some of which contain text that mimics WARC syntax.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    (
        n,
        f"http://example.org/{n}",
        "<p>common</p>" if n % 3 == 0 else generate_text(n, 30),
    )
    for n in range(90)
]
ROWS += [
    (100, None, None),
    (101, "http://example.org/a b\r\nWARC-Type: forged", ""),
    (102, "http://example.org/é", WARC_LIKE_PAYLOAD),
    (None, "http://example.org/none", WARC_LIKE_PAYLOAD),
    (103, "http://example.org/long", generate_text(1, 400_000)),
    *ROWS[:2],
]
COLUMNS = [
    "page_id",
    "payload",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("revisit", original_id)
            if original_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        yield page_id, payload, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def stored(spark, archive_dir):
    return sorted_rows(
        resolve_revisits(read_archives(spark, str(archive_dir))).select(COLUMNS)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    write_archives(table(spark, ROWS, PAGES_SCHEMA), str(path), file_bytes=8000)
    return path


def test_round_trip(spark, folder):
    assert stored(spark, folder) == sorted_rows(expected(ROWS))


def test_payloads_are_deduplicated_and_revisits_reference_their_response(folder):
    files = [gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")]
    assert len(files) > 4 and all(
        file.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for file in files
    )
    assert b"".join(files).count(b"<p>common</p>") == 1
    headers_by_id = {
        headers["warc-record-id"]: headers
        for headers, _ in parse_records(io.BytesIO(b"".join(files)))
    }
    revisits = [
        headers
        for headers in headers_by_id.values()
        if headers["warc-type"] == "revisit"
    ]
    assert len(revisits) == 31
    for revisit in revisits:
        original = headers_by_id[revisit["warc-refers-to"]]
        assert original["warc-type"] == "response"
        assert original["warc-payload-digest"] == revisit["warc-payload-digest"]
        assert original["warc-target-uri"] == revisit["warc-refers-to-target-uri"]


def test_corrupt_records_are_rejected(folder):
    content = gzip.decompress(min(folder.glob("*.warc.gz")).read_bytes())
    # Synthetic corruption: truncation, modified content and leading junk.
    for corrupted in (
        content[:-20],
        content.replace(b"200 OK", b"404 No"),
        b"junk\r\n" + content,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupted)))


def test_small_payloads_stay_responses_until_the_archives_are_deduplicated(
    spark, tmp_path
):
    rows = ROWS[:92]
    write_archives(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path / "first"), min_revisit_bytes=13
    )
    assert stored(spark, tmp_path / "first") == sorted_rows(expected(rows, 13))
    deduplicate_archives(spark, str(tmp_path / "first"), str(tmp_path / "second"))
    assert stored(spark, tmp_path / "second") == sorted_rows(expected(rows))


def test_deduplication_preserves_capture_date_status_and_charset(spark, tmp_path):
    # Synthetic captures: the same Latin-1 payload, once as an error page and once as a success.
    http_heads = {
        "2015-03-01T10:00:00Z": b"HTTP/1.0 404 Not Found\r\nContent-Type: text/html; charset=ISO-8859-1\r\n\r\n",
        "2016-04-02T11:00:00Z": b"HTTP/1.1 200 OK\nServer: made-up\n\n",
    }
    header_template = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{0}>\r\nWARC-Date: {0}\r\nContent-Length: {1}\r\n\r\n"
    records = (
        header_template.format(date, len(head) + 4).encode() + head + b"caf\xe9\r\n\r\n"
        for date, head in http_heads.items()
    )
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))

    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path / "out"))).select(
        "date", "http_head", "payload"
    )
    assert sorted_rows(resolved_df) == [
        (date, head, b"caf\xe9") for date, head in http_heads.items()
    ]
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    headers_by_type = {
        headers["warc-type"]: headers
        for headers, _ in parse_records(io.BytesIO(content))
    }
    assert (
        headers_by_type["revisit"]["warc-refers-to"]
        == headers_by_type["response"]["warc-record-id"]
    )
    assert (
        headers_by_type["revisit"]["warc-refers-to-date"]
        == headers_by_type["response"]["warc-date"]
    )


def test_empty_table_writes_no_archives(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert stored(spark, tmp_path) == []

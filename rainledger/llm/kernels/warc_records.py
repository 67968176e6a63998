"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext

from rainledger.llm.kernels.batches import rows_to_batches, batches_to_rows
from rainledger.llm.kernels.storage import new_file, open_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_PATTERN = re.compile(rb"(?:HTTP/.*?(?:\r?\n\r?\n|\Z))?", re.DOTALL)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _sanitize_header_value(value: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value or "about:blank"
    )


def _make_record_id(
    page_id: int | None, url: str | None, digest: bytes, date: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest.hex()} {date}').urn}>"


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(None, file_name, b"", date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: rainledger\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(row: tuple, default_date: str) -> bytes:
    page_id, url, date, digest, length, original, http_header, payload = row
    date = _sanitize_header_value(date or default_date)
    if http_header is None:
        http_header = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % length
        )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_header_value(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "Content-Type": (
            "application/http; msgtype=response"
            if http_header
            else "application/octet-stream"
        ),
    }
    if original:
        original_date = _sanitize_header_value(original["date"] or default_date)
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest, original_date
            ),
            "WARC-Refers-To-Target-URI": _sanitize_header_value(original["url"]),
            "WARC-Refers-To-Date": original_date,
        }
    return _build_record(fields, http_header + (payload or b""))


def write_records(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to WARC files of about ``file_bytes``, and return one metadata row per file."""

    def write_files() -> Iterator[tuple]:
        rows = batches_to_rows(batches)
        for file_index, first_row in enumerate(rows):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            with new_file(folder, file_name) as stream:
                num_records, size = 0, stream.write(
                    gzip.compress(
                        _build_warcinfo_record(file_name, date), level, mtime=0
                    )
                )
                for row in chain([first_row], rows):
                    size += stream.write(
                        gzip.compress(_build_page_record(row, date), level, mtime=0)
                    )
                    num_records += 1
                    if size >= file_bytes:
                        break
            yield num_records, size, file_name

    return rows_to_batches(write_files(), schema)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"Expected a WARC record, but found {line[:40]!r}.")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t\r\n")
        length = int(fields["content-length"])
        block = stream.read(length)
        expected_digest = fields.get("warc-block-digest", "")
        is_verifiable = re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        if len(block) < length or (
            is_verifiable
            and expected_digest[5:] != _base32(hashlib.sha1(block).digest())
        ):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} is cut off or damaged."
            )
        yield fields, block


def read_records(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    """Stream the response and revisit records of each WARC file. Payload digests are recomputed for responses."""

    def record_to_row(fields: dict[str, str], block: bytes) -> tuple:
        payload = length = None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
        http_header = _HTTP_HEADER_PATTERN.match(block)[0]
        if fields["warc-type"] == "response":
            payload = block[len(http_header) :]
            digest = _base32(hashlib.sha1(payload).digest())
            length = len(payload)
        field_names = (
            "warc-type",
            "warc-record-id",
            "warc-target-uri",
            "warc-date",
            "warc-refers-to",
        )
        page_id = int(fields["warc-page-id"]) if "warc-page-id" in fields else None
        return (
            page_id,
            *map(fields.get, field_names),
            digest,
            length,
            http_header,
            payload if with_payloads else None,
        )

    def read_rows() -> Iterator[tuple]:
        for (uri,) in batches_to_rows(batches):
            with open_file(uri) as file:
                stream = (
                    pa.CompressedInputStream(file, "gzip")
                    if uri.endswith(".gz")
                    else file
                )
                for fields, block in parse_records(io.BufferedReader(stream, 2**18)):
                    if fields["warc-type"] in ("response", "revisit"):
                        yield uri.rpartition("/")[2], *record_to_row(fields, block)

    return rows_to_batches(read_rows(), schema)

"""Deduplicated WARC archives: each payload is stored once, and its other captures are revisit records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from rainledger.llm.columns import text_or_empty
from rainledger.llm.kernels.warc_records import read_records, write_records
from rainledger.llm.tasks import require_empty_folder, run_kernel
from rainledger.operators.skew import (
    broadcast_if_small,
    repartition_for_explode,
    salted_join,
    with_group_summary,
)
from rainledger.scratch import materialize

FILE_INDEX_PATH = "_index/files"

RECORD_COLUMNS = (
    "file string, page_id bigint, record_type string, record_id string, url string, date string,"
    " refers_to_record string, payload_digest string, payload_bytes bigint, http_head binary, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date_col: str | None = None,
    head_col: str | None = None,
) -> DataFrame:
    """Write one WARC record per page with new headers, and return the index of archive files.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id
    (then URL) is written as the response and the rest as revisits. Only headers are shuffled by digest, and
    a skewed digest is spread over many tasks. The index is also written under ``_index`` as the last step.

    ``date_col`` optionally holds each capture's WARC date, and ``head_col`` its HTTP status line and headers.
    If they are absent or null, a page is written as a successful UTF-8 response at ``captured_at`` (default: now).

    Null HTML is an empty payload, and a null URL is written as ``about:blank``. Ids are integers, stored
    in the ``WARC-Page-ID`` field; a null id sorts lowest. Exact duplicate rows produce duplicate records.
    A page of any length is a single record and is never split across archives. Other columns are
    ignored, and an empty table produces no archives.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, folder)
    captures = pages.select(
        col(id_col).cast("bigint").alias("page_id"),
        col(url_col).cast("string").alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
        (col(date_col) if date_col else lit(None)).cast("string").alias("date"),
        (col(head_col) if head_col else lit(None)).cast("binary").alias("head"),
    ).selectExpr(
        "*",
        "unhex(sha1(payload)) AS digest",
        "length(payload) AS payload_bytes",
        "struct(page_id, xxhash64(url, date, payload) AS content) AS capture",
    )
    headers = materialize(
        captures.drop("payload").filter(col("payload_bytes") >= min_revisit_bytes)
    )
    aggregations = [
        expr("max(struct(page_id, url, date)) AS original"),
        count("*").alias("captures"),
    ]
    duplicates = with_group_summary(
        headers, ["digest"], aggregations, ["capture"], having="captures > 1"
    )
    revisits = materialize(duplicates.filter("original != struct(page_id, url, date)"))
    responses = captures.join(
        broadcast_if_small(revisits.select("capture")), "capture", "left_anti"
    )
    records = responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "url",
        "date",
        "digest",
        "payload_bytes",
        "original",
        "head",
        "payload",
    )
    archives = run_kernel(
        # Sort for determinism: a task retried after executor loss must write the same archives.
        records.sortWithinPartitions("page_id", "url", "date", "digest", "head"),
        write_records,
        "n_records bigint, n_bytes bigint, file string",
        folder=folder,
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
        level=level,
    )
    archives.write.parquet(f"{folder}/{FILE_INDEX_PATH}")
    return spark.read.parquet(f"{folder}/{FILE_INDEX_PATH}")


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    Archives are streamed, so they may be of any size. A revisit has a null ``payload`` and
    ``payload_bytes`` until :func:`resolve_revisits` fills them in. A corrupt record fails the job.
    """
    files = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    return run_kernel(
        repartition_for_explode(files),
        read_records,
        RECORD_COLUMNS,
        with_payloads=with_payloads,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on digest to fill in the payload, its size and ``refers_to``.

    ``refers_to`` is the matching response's page id, and null for responses. If several responses match,
    the one with the highest id is used. A revisit without its own ``http_head`` inherits the response's.
    Unmatched revisits keep their nulls.
    """
    records = materialize(records)
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload"
    )
    revisit_digests = broadcast_if_small(
        materialize(revisits.select("payload_digest").distinct())
    )
    originals = (
        responses.join(revisit_digests, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(
            expr(
                "max(struct(page_id AS refers_to, payload_bytes, payload, http_head AS head)) AS original"
            )
        )
        .select("payload_digest", "original.*")
    )
    resolved = salted_join(
        revisits, originals, ["payload_digest"], ["record_id"], "left"
    )
    resolved = resolved.withColumn(
        "http_head", expr("coalesce(nullif(http_head, X''), head)")
    ).drop("head")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, **write_options
) -> DataFrame:
    """Rewrite archives of HTML pages so that each payload is stored once across all files.

    Each capture keeps its date, HTTP status and HTTP headers. Records without a page id are assigned a hash
    of their record id. Unresolved revisits raise ``ValueError``, as their payload would be lost.
    """
    records = resolve_revisits(read_archives(spark, source))
    if not records.filter("payload_bytes IS NULL").isEmpty():
        raise ValueError(
            f"Some revisits in {source} refer to responses that are not there."
        )
    pages = records.withColumn("page_id", coalesce("page_id", xxhash64("record_id")))
    return write_archives(
        pages,
        target,
        html_col="payload",
        date_col="date",
        head_col="http_head",
        **write_options,
    )

"""Queries that run each operator on a full table with its production settings.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, xxhash64

from rainledger.llm.collocations import top_collocations
from rainledger.llm.columns import literal_dataframe, text_or_empty
from rainledger.llm.decontamination import flag_contaminated
from rainledger.llm.filter_audit import audit_text_filters
from rainledger.llm.html_text import extract_main_text
from rainledger.llm.license_texts import TEMPLATES
from rainledger.llm.licenses import scan_licenses
from rainledger.llm.mixing import schedule_mixture
from rainledger.llm.near_duplicates import group_near_duplicates
from rainledger.llm.pii import find_personal_data, fit_span_model
from rainledger.llm.pii_candidates import BASE_KINDS
from rainledger.llm.pii_examples import generate_synthetic_examples
from rainledger.llm.quality import evaluate_quality
from rainledger.llm.sharding import assign_shards
from rainledger.llm.token_files import read_token_files, write_token_files
from rainledger.llm.url_rules import RULE_COLUMNS, apply_url_rules
from rainledger.llm.warc import read_archives, resolve_revisits, write_archives
from rainledger.scratch import create_scratch_folder, get_scratch_root
from rainledger.sources.files import Folder

log = logging.getLogger(__name__)

NUM_SHARDS = 8

# Sources are weighted by the square root of their size. A few small ones may be exhausted early.
MIXTURE_OPTIONS = {"temperature": 2.0, "idle_share": 0.1}

# Resolved relative to the directory in the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# License statements whose occurrences are counted individually.
BASE_STATEMENTS = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts together."""
    text_bytes = text_or_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(
        docs, NUM_SHARDS, size=col("size"), group=col("text_hash")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's segment in each block, with the block's release, deadline and mixture slot."""
    return schedule_mixture(
        read_table(spark, data_dir, "documents"), **MIXTURE_OPTIONS
    ).drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def write_and_list_tokens(
    docs: DataFrame, output_dir: str | None = None, order_col: str | None = None
) -> DataFrame:
    """Write token files, by default to a new shared scratch folder, and read back per-document metadata."""
    spark = docs.sparkSession
    output_dir = (
        output_dir or Folder(spark, get_scratch_root(spark)).new_subfolder("tokens").uri
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        docs,
        output_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
        order_col=order_col,
    )
    log.info("Token files are in %s", output_dir)
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(tokens) AS ids_crc32", "file"
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's start offset, token count and checksum, read back from its token file."""
    return write_and_list_tokens(read_table(spark, data_dir, "documents")).drop("file")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule that applies to each page's URL, and whether the URL is allowed or blocked."""
    rules = literal_dataframe(spark, URL_RULES, RULE_COLUMNS)
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, and read back each page's record."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, and the positions of the base statements."""
    base_template_ids = [
        template_id
        for template_id, template in enumerate(TEMPLATES)
        if template.text in BASE_STATEMENTS
    ]
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn(
        "base", F.filter("spans", lambda span: span.template.isin(base_template_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, and whether it passes the base rules and the cohort outlier check."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "cohort",
        "distance",
        "converged",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans: rule-based matches plus those added by the model."""

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = find_personal_data(
        read_table(spark, data_dir, "documents"),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that each of five filters removes per source, at every step of all 120 orderings."""
    return audit_text_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return top_collocations(
        read_table(spark, data_dir, "documents"), top=2000, min_count=100, max_words=5
    )

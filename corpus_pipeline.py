"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All but the last return the retained documents with their columns unchanged. Every stage processes texts
of any length without truncation, accepts extra columns of any name, and maps empty input to empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainledger.llm.decontamination import drop_contaminated
from rainledger.llm.mixing import mix_documents
from rainledger.llm.near_duplicates import drop_near_duplicates
from rainledger.llm.ordering import add_file_order_index
from rainledger.llm.quality import drop_low_quality
from rainledger.llm.queries import MIXTURE_OPTIONS, read_table, write_and_list_tokens
from rainledger.scratch import materialize_job


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers within their language and source.

    Null and empty texts are dropped. A null id, language or source is treated as a regular value.
    Duplicate rows are kept or dropped together, and a document exactly at the threshold is kept.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each near-duplicate group sharing 80% of its five-word shingles.

    The lowest id is kept, and exact duplicate rows collapse to one. Rows with a null id, a null text or
    no words are never treated as duplicates and are all kept. Other columns may be null.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Matching uses only the text, so rows with null or duplicate ids are
    evaluated independently, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources according to their target weights, dropping documents beyond a source's quota.

    A null source is treated as a regular source, and a null or empty text has size 1. A long document is
    emitted whole at the position of its first chunk. Ties go to the source with the higher weight, and
    duplicate rows share one position.
    """
    return mix_documents(docs, **MIXTURE_OPTIONS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each document's location in them.

    Documents keep their storage order, so any contiguous range of tokens reflects the source mixture.
    A null or empty text yields only the end token. Every row is written, even with a null or duplicate id.
    """
    return write_and_list_tokens(add_file_order_index(docs, "place"), order_col="place")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
    return docs

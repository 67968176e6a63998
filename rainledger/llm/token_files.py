"""Store token ids in seekable Zstandard files, so readers decompress only the documents they need.

The output folder contains the token files, whose names sort in stream order, and two Parquet tables
under ``_index``: a document-to-file mapping, and a file index with one row per file. The file index is
written last and serves as the completion marker. See ``kernels/frames.py`` for the file format.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, percentile_approx

from rainledger.llm.columns import text_or_empty
from rainledger.llm.kernels.tokens import encode_texts, read_frames, write_frames
from rainledger.llm.ordering import add_running_sum
from rainledger.llm.tasks import require_empty_folder, run_kernel
from rainledger.operators.skew import repartition_for_explode
from rainledger.scratch import materialize
from rainledger.sources.files import Folder

FILE_INDEX_PATH = "_index/files"
DOCUMENT_INDEX_PATH = "_index/documents"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    file_bytes: int = 2**28,
    compression_level: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    order_col: str | None = None,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_token_id``, write one token stream, and return the file index.

    Documents are sorted by the integer column ``order_col`` (default: document id), with ties broken by id.
    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library, and is read only on the driver. Set
    ``by_word`` for a tokenizer that splits on punctuation and drops whitespace: the output is the same, but
    each distinct word is encoded only once. Token ids are stored in two bytes if the vocabulary fits.

    Texts are encoded and compressed map-side, so only compressed frames are shuffled. A null or empty
    text produces only the EOS token. Document ids are integers, nulls sort first, and rows with duplicate
    ids are all written. Other columns are ignored. Empty input produces an empty index and no token files.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    texts = docs.select(
        col(order_col or id_col).cast("bigint").alias("place"),
        col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    # Range partitioning would encode everything twice because of its sampling pass. These bounds avoid reading the text.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / num_partitions for i in range(1, num_partitions + 1)]
    partition_bounds = np.array(
        texts.select(
            percentile_approx("place", quantiles, 100 * num_partitions)
        ).first()[0]
        or [],
        "i8",
    )
    frames = run_kernel(
        texts,
        encode_texts,
        "place bigint, part bigint, id_bytes int, doc_id bigint, n_tokens bigint, checksum bigint, frame binary",
        shared=spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text("utf-8")}
        ),
        by_word=by_word,
        end_id=eos_token_id,
        level=compression_level,
        part_bounds=partition_bounds[:-1],
    )
    partitioned_frames = frames.repartitionById(num_partitions, col("part").cast("int"))
    files = run_kernel(
        partitioned_frames.sortWithinPartitions(
            "part", "place", "doc_id", "frame"
        ).drop("place"),
        write_frames,
        "part bigint, n_docs bigint, n_tokens bigint, file string, doc_ids array<bigint>",
        folder=folder,
        file_bytes=file_bytes,
    )
    files = materialize(files)
    files.selectExpr("explode(doc_ids) AS doc_id", "file").write.parquet(
        f"{folder}/{DOCUMENT_INDEX_PATH}"
    )
    file_index = add_running_sum(
        files.drop("doc_ids"), "n_tokens", [], "part", ["file"], "start"
    )
    file_index.drop("part").write.parquet(f"{folder}/{FILE_INDEX_PATH}")
    return spark.read.parquet(f"{folder}/{FILE_INDEX_PATH}")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens``, ``file`` and ``tokens``.

    If ``doc_ids`` (a DataFrame with a ``doc_id`` column) is given, only those documents' frames are read;
    unknown, null and duplicate ids are ignored. ``tokens`` is an array or, with ``packed``, a binary value of
    little-endian unsigned 32-bit integers. A checksum mismatch in any frame read fails the job.
    """
    folder = Folder(spark, folder).uri
    file_index = spark.read.parquet(f"{folder}/{FILE_INDEX_PATH}")
    if doc_ids is None:
        read_requests = file_index.selectExpr(
            "file", "start", "CAST(NULL AS array<bigint>) AS wanted"
        )
    else:
        requested_ids = doc_ids.selectExpr("bigint(doc_id) AS doc_id").distinct()
        matched_docs = spark.read.parquet(f"{folder}/{DOCUMENT_INDEX_PATH}").join(
            requested_ids, "doc_id", "left_semi"
        )
        ids_by_file = matched_docs.groupBy("file").agg(
            collect_list("doc_id").alias("wanted")
        )
        read_requests = file_index.join(ids_by_file, "file").select(
            "file", "start", "wanted"
        )
    tokens_type = "binary" if packed else "array<int>"
    output_schema = f"doc_id bigint, start bigint, n_tokens bigint, file string, tokens {tokens_type}"
    return run_kernel(
        repartition_for_explode(read_requests),
        read_frames,
        output_schema,
        folder=folder,
        packed=packed,
    )

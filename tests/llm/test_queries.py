"""Test the predefined queries and the corpus pipeline against the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from rainledger.llm import queries, queries_sql
from rainledger.llm.mixing import schedule_mixture
from rainledger.scratch import materialize_job
from rainledger.session import run_concurrently
from tests.comparison import assert_matches_sql, get_query_plan
from tests.llm.corpus import documents, generate_text, sorted_rows
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_pii import BASE_RULES, base_spans
from tests.llm.test_quality import COUNT_COLUMNS, compute_base_counts
from tests.llm.test_token_files import encode


def read_sample_column(sample_dir, table_name, column):
    """Return a column of a sample table as a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def compute_token_digests(texts, ordered_doc_ids):
    tokens_by_doc = {doc_id: encode(texts[doc_id]) for doc_id in ordered_doc_ids}
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    return [
        (n, offset, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for (n, tokens), offset in zip(tokens_by_doc.items(), offsets)
    ]


@pytest.fixture(scope="module")
def texts(sample):
    return read_sample_column(sample, "documents", "text")


@pytest.fixture(scope="module")
def leaks(sample, texts):
    benchmark_texts = [
        text.casefold()
        for text in read_sample_column(sample, "benchmark", "text").values()
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(text.casefold().__contains__, benchmark_texts))
    }


@pytest.fixture
def without_python_tasks(monkeypatch):
    for name in ("mapInArrow", "mapInPandas", "rdd"):
        monkeypatch.setattr(DataFrame, name, None)


def test_document_shards(spark, sample, texts):
    rows = queries.document_shards(spark, sample).collect()
    shard_sizes = Counter()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for n, text in texts.items()
    ]
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())


def test_benchmark_contamination(spark, sample, leaks, without_python_tasks):
    rows = queries.benchmark_contamination(spark, sample).collect()
    assert leaks and {row.doc_id for row in rows if row.contaminated} == leaks


def test_source_mixture(spark, sample, texts, without_python_tasks):
    rows = queries.source_mixture(spark, sample).collect()
    source_sizes = Counter()
    assert sorted(row.doc_id for row in rows if row.start == 0) == sorted(texts)
    stream = sorted(
        (row for row in rows if row.on_target), key=lambda row: (row.slot, row.offset)
    )
    for source, weight in {(row.source, row.weight) for row in rows}:
        assert (
            max(
                map(
                    abs,
                    accumulate(
                        row.size * ((row.source == source) - weight) for row in stream
                    ),
                )
            )
            < 8192
        )
    for row in rows:
        source_sizes[row.source, row.weight] += row.size * row.selected
    assert all(
        size / source_sizes.total() == pytest.approx(weight, rel=0.2)
        for (_, weight), size in source_sizes.items()
    )


def test_page_texts(spark, sample):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return text, len(text)

    actual_df = queries.page_texts(spark, sample).select("page_id", "text", "n_chars")
    assert "Exchange" not in get_query_plan(actual_df)
    assert sorted_rows(actual_df) == sorted_rows(
        (n, *extract_article(p))
        for n, p in read_sample_column(sample, "pages", "html").items()
    )


def test_near_duplicate_groups(spark, sample):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        sample,
    )


def test_token_stream(spark, sample, texts):
    assert sorted_rows(queries.token_stream(spark, sample)) == sorted_rows(
        compute_token_digests(texts, sorted(texts))
    )


def test_url_verdicts(spark, sample, without_python_tasks):
    assert_matches_sql(
        queries.url_verdicts(spark, sample), queries_sql.URL_VERDICTS, sample
    )


def test_archived_pages(spark, sample):
    actual_df = queries.archived_pages(spark, sample).select("page_id", "payload_bytes")
    assert sorted_rows(actual_df) == sorted_rows(
        (n, len(p.encode()))
        for n, p in read_sample_column(sample, "pages", "html").items()
    )


def test_license_labels(spark, sample, texts):
    labels_by_phrase = {
        "Apache License, Version 2": "apache-2",
        "CC BY-NC": "cc-by-nc",
        "under the MIT License": "mit",
    }
    rows = queries.license_labels(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        assert row.base_labels == ",".join(
            label for phrase, label in labels_by_phrase.items() if phrase in text
        )
        assert row.n_base == sum(map(text.count, labels_by_phrase)) and (
            row.first_word is None
        ) == (row.n_base == 0)
        assert ("gpl-3" in row.labels) == ("General Public License, version 3" in text)


def test_quality_verdicts(spark, sample, texts, without_python_tasks):
    rows = queries.quality_verdicts(spark, sample).collect()
    quality_labels = read_sample_column(sample, "labels", "quality")
    expected = [(doc_id, *compute_base_counts(text)) for doc_id, text in texts.items()]
    assert sorted_rows(
        [row[name] for name in COUNT_COLUMNS] for row in rows
    ) == sorted_rows(expected)
    labeled_rows = [
        row for row in rows if row.doc_id in quality_labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in labeled_rows if quality_labels[row.doc_id]])
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in labeled_rows if not quality_labels[row.doc_id]])
        <= 0.05
    )


def test_personal_data_spans(spark, sample, texts, without_python_tasks):
    rows = queries.personal_data_spans(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text, expected_spans = texts[row.doc_id], base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans) for kind in BASE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert row.spans.count("secret") >= len(
            re.findall('token = "[0-9a-f]{40}"', text)
        )
        assert re.search("[0-9@]", text) or not row.spans


def test_filter_interactions(spark, sample):
    assert_matches_sql(
        queries.filter_interactions(spark, sample),
        queries_sql.FILTER_INTERACTIONS,
        sample,
    )


def test_phrase_collocations(spark, sample):
    assert_matches_sql(
        queries.phrase_collocations(spark, sample),
        queries_sql.PHRASE_COLLOCATIONS,
        sample,
    )


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample, texts, leaks, monkeypatch
):
    stage_outputs = []

    def materialize_job_spy(*args):
        stage_outputs.append(materialize_job(*args))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_job", materialize_job_spy)
    output_df = corpus_pipeline.run(spark, sample)
    assert all(
        df.dtypes == queries.read_table(spark, sample, "documents").dtypes
        for df in stage_outputs[:-1]
    )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixture_ids = (
        {row.doc_id for row in df.collect()} for df in stage_outputs[:-1]
    )

    assert filtered_ids < {
        doc_id for doc_id, text in texts.items() if not compute_base_counts(text)[-1]
    }
    assert deduplicated_ids == {
        row[0]
        for row in brute_force_clusters([(n, texts[n]) for n in filtered_ids], 5, 80)
        if row[-1]
    }
    assert (
        decontaminated_ids == deduplicated_ids - leaks < deduplicated_ids < filtered_ids
    )
    assert mixture_ids < decontaminated_ids and len(mixture_ids) > 0.7 * len(
        decontaminated_ids
    )
    schedule_df = (
        schedule_mixture(stage_outputs[2], **queries.MIXTURE_OPTIONS)
        .where("selected")
        .orderBy("slot", "offset")
    )
    interleaved_ids = [row.doc_id for row in schedule_df.collect()]
    assert set(interleaved_ids) == mixture_ids and interleaved_ids != sorted(
        mixture_ids
    )
    assert sorted_rows(output_df.drop("file")) == sorted_rows(
        compute_token_digests(texts, interleaved_ids)
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_stages_handle_edge_case_rows_and_empty_input(spark, sample, is_empty):
    valid_text = generate_text(1, 300)
    long_text = generate_text(2, 50_000)
    benchmark_text = read_sample_column(sample, "benchmark", "text")[1]
    rows = [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, long_text, None, "web"),
        (None, generate_text(3, 300), "en", None),
    ]
    rows += [
        (5, valid_text, "en", "web"),
        (5, valid_text, "en", "web"),
        (6, valid_text, "en", "web"),
        (None, benchmark_text, "xx", "web"),
    ]
    docs_df = documents(spark, [] if is_empty else rows)
    stage_outputs = run_concurrently(
        spark,
        lambda stage: stage[1](spark, docs_df, sample).collect(),
        corpus_pipeline.STAGES,
    )
    if is_empty:
        assert stage_outputs == [[]] * 5
        return

    def get_input_indices(output_rows):
        assert all(
            row.__fields__ == docs_df.columns and set(row[4:]) == {"extra"}
            for row in output_rows
        )
        return sorted(rows.index(row[:4]) for row in output_rows)

    filtered, deduplicated, decontaminated, mixture = map(
        get_input_indices, stage_outputs[:-1]
    )
    assert filtered[:5] == [2, 3, 4, 4, 6]
    assert deduplicated == [0, 1, 2, 3, 4, 7]
    assert decontaminated == [0, 1, 2, 3, 4, 4, 6]
    assert {0, 2, 3, 7} <= set(mixture) and mixture.count(4) != 1
    token_counts = [(row.doc_id, row.n_tokens) for row in stage_outputs[-1]]
    assert sorted_rows(token_counts) == sorted_rows(
        (row[0], len(encode(row[1]))) for row in rows
    )

"""Detect license statements and notices in documents, including reflowed or edited copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform

from rainledger.llm.columns import text_or_empty
from rainledger.llm.kernels.spans import TemplateMatcher, find_spans
from rainledger.llm.license_texts import TEMPLATES, LicenseTemplate
from rainledger.llm.tasks import run_kernel

# The automaton is sent to every task, and is about 200 MB at this limit.
MAX_TEMPLATE_CHARS = 3_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``n_words``, license ``spans``, their distinct ``labels``, and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A single pass
    through a suffix automaton of all templates finds matches of at least ``min_match`` words. Matches of
    the same template are chained in order, allowing gaps of up to ``max_gap`` words. A chain becomes a span
    if it covers ``min_coverage`` of its template and contains the phrases that identify the license and
    version. When chains overlap, the one covering the most words is kept, with ties broken by higher coverage
    and then template order. Every occurrence of an exact template produces a span. No shuffle is required.

    Each span has zero-based ``first_word`` and ``last_word`` positions, a ``template`` index, a
    ``coverage`` and a ``label``. The score is the maximum coverage, or 0 if there are no spans. Null or empty
    texts have no words or spans, and long texts are not truncated. Each input row produces one output row,
    regardless of its id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"One scan takes at most {MAX_TEMPLATE_CHARS} characters of templates."
        )
    matcher = TemplateMatcher(
        [(template.text, template.exact, template.names) for template in templates],
        min_match,
    )
    texts_df = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    span_type = (
        "struct<first_word: bigint, last_word: bigint, template: int, coverage: double>"
    )
    schema = f"doc_id bigint, n_words bigint, spans array<{span_type}>"
    spans_df = run_kernel(
        texts_df,
        find_spans,
        schema,
        matcher=matcher,
        max_gap=max_gap,
        min_coverage=min_coverage,
    )
    labels = lit([template.label for template in templates]).cast("array<string>")
    labeled_spans = transform(
        "spans", lambda span: span.withField("label", labels[span.template])
    )
    return spans_df.withColumn("spans", labeled_spans).selectExpr(
        "*",
        "sort_array(array_distinct(spans.label)) AS labels",
        "coalesce(array_max(spans.coverage), 0D) AS score",
    )

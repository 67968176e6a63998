"""PII detection and redaction: regexes generate candidate spans, and boosted trees classify them."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    element_at,
    encode,
    explode,
    expr,
    format_string,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from rainledger.llm import boosting
from rainledger.llm.columns import let, running, text_or_empty
from rainledger.llm.pii_candidates import KINDS, find_candidates, features
from rainledger.scratch import materialize

# One in this many texts is held out from training and used for calibration.
_HOLDOUT_MODULUS = 3


class SpanModel(NamedTuple):
    """Boosted trees, their calibration slope and intercept, and the probability threshold for each PII kind."""

    trees: Sequence[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit_span_model(
    examples: DataFrame,
    max_candidates: int = 100_000,
    num_trees: int = 30,
    max_depth: int = 5,
    miss_cost: float = 2.0,
) -> SpanModel:
    """Train a span classifier on ``text`` labeled with all its ground-truth ``spans`` (kind, start, end).

    A candidate is positive if it exactly matches a labeled span. At most ``max_candidates`` candidates are
    sampled by hash. Those from two thirds of the texts train the trees. The rest calibrate the scores and
    set each kind's threshold, with a false negative costing as much as ``miss_cost`` false positives.

    Null texts and null span lists are treated as empty, and duplicate rows count once. Raises ``ValueError``
    unless the training and holdout sets each contain both positive and negative candidates.
    """
    texts = examples.select(text_or_empty("text").alias("text"), "spans")
    label_sql = "exists(spans, given -> (given.kind, given.start, given.end) = (span.kind, span.start, span.end))"
    labeled = materialize(
        texts.withColumn("text_hash", xxhash64("text"))
        .withColumn("span", explode(find_candidates(col("text"))))
        .select(
            xxhash64("text_hash", "span").alias("draw"),
            expr(f"{label_sql} IS TRUE AS label"),
            (col("text_hash") % _HOLDOUT_MODULUS == 0).alias("held_out"),
            "span.kind",
            features(col("span")).alias("features"),
        )
        .distinct()
    )
    sample_modulus = max(math.ceil(labeled.count() / max_candidates), 1)
    rows = (
        labeled.filter(col("draw") % sample_modulus == 0)
        .orderBy("draw", "label")
        .take(max_candidates)
    )
    labels, is_holdout, kinds, feature_matrix = (
        np.array([row[column] for row in rows]) for column in range(1, 5)
    )
    if len(set(zip(labels, is_holdout))) < 4:
        raise ValueError(
            "The examples must give right and wrong candidates, both to fit and to calibrate on."
        )
    trees = boosting.fit_trees(
        feature_matrix[~is_holdout], labels[~is_holdout], num_trees, max_depth
    )
    scores, labels, kinds = (
        boosting.predict(trees, feature_matrix[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = boosting.fit_calibration(scores, labels)
    probs = boosting.sigmoid(slope * scores + intercept)
    thresholds = {
        kind: boosting.find_best_threshold(
            probs[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def find_personal_data(
    docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by start offset and then by ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` as zero-based code point offsets, the model's
    ``probability``, and a ``base`` flag. Base spans are well-formed email addresses, IPv4 addresses, card
    numbers and international phone numbers, and are always kept. Any other candidate must meet its kind's
    threshold, and is dropped if a selected span covers it. Among candidates with the same offsets, the most
    probable is kept. Detection runs in the scan stage, without a shuffle.

    A null or empty text has no spans, and long texts are not truncated. Every input row produces one output
    row, regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return _add_pii_spans(texts, model).drop("text")


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """
    texts = docs.select(struct("*").alias("row"), text_or_empty(text_col).alias("text"))
    row, spans = col("row"), col("spans")
    redacted = when(size(spans) > 0, _redact_spans(col("text"), spans)).otherwise(
        row[text_col]
    )
    return _add_pii_spans(texts, model).select(
        *(
            (redacted if name == text_col else row[name]).alias(name)
            for name in docs.columns
        )
    )


def _add_pii_spans(texts: DataFrame, model: SpanModel) -> DataFrame:
    log_odds_sql = f"{model.slope!r}D * {boosting.trees_to_sql(model.trees, 'span.features')} + {model.intercept!r}D"
    scored_span_sql = f"struct(span.kind, span.start, span.end, 1 / (1 + exp(-({log_odds_sql}))) AS probability, span.base)"
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )
    featurized_spans = transform(
        find_candidates(col("text")),
        lambda span: span.withField("features", features(span)),
    )
    selected_spans = F.filter(
        "spans", lambda span: span.base | (span.probability >= thresholds[span.kind])
    )
    return (
        texts.withColumn("spans", featurized_spans)
        .withColumn("spans", expr(f"transform(spans, span -> {scored_span_sql})"))
        .withColumn("spans", _drop_covered_spans(selected_spans))
    )


def _sort_spans_by(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(*key(span), span.alias("span")))
    ).span


def _drop_covered_spans(spans: Column) -> Column:
    """Drop spans that are fully contained in another span. Base spans are always kept."""

    def drop_covered(sorted_spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span.base
                | (i == 0)
                | (span.end > get(max_ends, i - 1)),
            )

        return let(running(sorted_spans.end, greatest), filter_by_end)

    remaining = let(
        _sort_spans_by(
            spans, lambda span: (span.start, -span.end, ~span.base, -span.probability)
        ),
        drop_covered,
    )
    return _sort_spans_by(
        remaining,
        lambda span: (span.start, array_position(lit(list(KINDS)), span.kind)),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as fixed-width UTF-32 for constant-time offset lookups."""

    def build_redacted_text(precomputed: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(precomputed.chars, 4 * start + 1, 4 * (end - start))
            # Prepend a byte order mark, or the decoder would consume a leading U+FEFF in the text as one.
            return decode(concat(lit("\ufeff".encode("utf-32-be")), encoded), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(precomputed.reach, i - 1), lit(0))
            return when(
                span.start >= prev_end,
                format_string(
                    "%s<%s>", slice_text(prev_end, span.start), upper(span.kind)
                ),
            )

        return concat_ws(
            "",
            transform(spans, render_segment),
            slice_text(element_at(precomputed.reach, -1), length(text)),
        )

    max_ends = running(spans.end, greatest)
    return let(
        struct(encode(text, "UTF-32").alias("chars"), max_ends.alias("reach")),
        build_redacted_text,
    )

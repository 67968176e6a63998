"""Quality filtering: two fixed rules, plus robust outlier detection per language and source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    get,
    least,
    lit,
    median,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from rainledger.llm.columns import WORD_PATTERN, find_all, group_key, let, text_or_empty
from rainledger.llm.joins import document_key, drop_documents, join_lookup_table
from rainledger.llm.robust import (
    quantize_point,
    chi_square_quantile,
    fit_minimum_covariance,
    shrink_nested_estimates,
    squared_mahalanobis_distance,
)
from rainledger.scratch import materialize

WINDOW_WORDS = 5

CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_punctuation": r"[\p{P}\p{S}]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}

# Maps each statistic to its number of trials. All use a variance-stabilizing transform, so their
# sampling variance is about 1 / (4 * trials).
STATISTICS = {
    "ln(word_chars / n_words)": "n_words",
    "asin(sqrt(n_symbols / word_chars))": "n_words",
    "asin(sqrt(n_punctuation / word_chars))": "n_words",
    "asin(sqrt(n_capitals / word_chars))": "n_words",
    "asin(sqrt(n_digits / word_chars))": "n_words",
    "asin(sqrt(n_dup_lines / n_lines))": "n_lines",
    "asin(sqrt(n_repeat_words / n_words))": f"n_words / {2 * WINDOW_WORDS}",
    "asin(sqrt(n_stutters / n_words))": "n_words",
}

# Free parameters in a mean vector and covariance matrix. Estimating them takes about as many texts.
NUM_FITTED_PARAMS = len(STATISTICS) * (len(STATISTICS) + 3) // 2


def evaluate_quality(
    docs: DataFrame,
    cohort_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-5,
    prior_strength: float = NUM_FITTED_PARAMS,
    max_steps: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's counts, ``base_failed``, ``kept``, ``cohort``, ``distance`` and ``converged``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated five-word windows. The rest are compared with their
    cohort: a minimum covariance determinant (MCD) fit on the innermost ``support_fraction`` gives a
    Mahalanobis ``distance``, and documents above the chi-square threshold for ``false_positive_rate``
    are rejected. Texts shorter than the median are allowed proportionally more sampling variance.

    Every cohort is fitted regardless of size, as are the parent cohorts formed by dropping cohort
    columns from the right. The fewer texts a cohort has relative to ``prior_strength``, the more it is
    shrunk toward its parent. ``converged`` is false if any of these fits was still improving after
    ``max_steps``.

    Null is treated as a regular language or source. A null or empty text has no words and fails.
    Duplicate texts and rows count once in the fit, but each gets an output row. Texts tied at the
    support boundary are weighted fractionally, and a distance equal to the threshold is kept. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    depths = range(len(cohort_cols) + 1)
    cohorts = array(*(group_key(*cohort_cols[:depth]) for depth in depths)).alias(
        "cohorts"
    )
    texts = docs.select(
        *document_key(id_col, text_col), cohorts, text_or_empty(text_col).alias("text")
    )
    base_failed_sql = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    counts_df = _compute_text_counts(texts).withColumn(
        "base_failed", expr(base_failed_sql)
    )
    point = when(
        ~col("base_failed"), quantize_point([expr(formula) for formula in STATISTICS])
    )
    features_df = materialize(counts_df).withColumns(
        {"point": point, "cohort": element_at("cohorts", -1)}
    )

    valid_df = features_df.filter("NOT base_failed").select(
        "cohorts", "text_hash", "n_words", "n_lines", "point"
    )
    points = materialize(valid_df.distinct())
    median_words, *median_trials = points.agg(
        *map(median, map(expr, ["n_words", *STATISTICS.values()]))
    ).first()
    weight = least(col("n_words") / (median_words or 1), lit(1.0))
    noise_variances = [1 / (4 * (trials or 1)) for trials in median_trials]
    models = _fit_cohort_models(
        points.withColumn("weight", weight),
        noise_variances,
        support_fraction,
        prior_strength,
        max_steps,
    )

    max_distance = chi_square_quantile(1 - false_positive_rate, len(STATISTICS)) ** 0.5
    return (
        join_lookup_table(
            features_df.withColumn("weight", weight),
            models,
            ["cohort"],
            ["doc_id"],
            "left",
        )
        .withColumn("distance", sqrt(squared_mahalanobis_distance(len(STATISTICS))))
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
        .select(
            *counts_df.drop("cohorts").columns,
            "kept",
            "cohort",
            "distance",
            "converged",
        )
    )


def drop_low_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **quality_options
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all their columns."""
    quality_df = evaluate_quality(
        docs, id_col=id_col, text_col=text_col, **quality_options
    )
    return drop_documents(docs, quality_df.filter("NOT kept"), id_col, text_col)


def _compute_text_counts(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its word, line and character counts."""
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized_df = texts.withColumns(
        {"words": find_all("text", WORD_PATTERN), "lines": lines}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_stutters": expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in CHARACTER_COUNT_PATTERNS.items()
        },
    }
    bigint_counts = {name: count.cast("bigint") for name, count in counts.items()}
    return tokenized_df.withColumns(bigint_counts).drop("text", "words", "lines")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_window_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.text == get(sorted_windows, i - 1).text) | (
                window.text == get(sorted_windows, i + 1).text
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(repeated_starts: Column) -> Column:
        lengths = transform(
            repeated_starts,
            lambda start, i: least(
                get(repeated_starts, i + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window_words(start)).alias("text"), start.alias("start")
        )

    # Fast path: if all hashes are distinct, no window repeats, so most texts skip the sort.
    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*get_window_words(start)))
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(distinct_hashes) == size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(
            let(
                let(
                    sort_array(transform(starts, build_window_struct)),
                    find_repeated_starts,
                ),
                count_covered_words,
            )
        )
    )


def _fit_cohort_models(
    points: DataFrame,
    noise_variances: Sequence[float],
    support_fraction: float,
    prior_strength: float,
    max_steps: int,
) -> DataFrame:
    """Fit the ``centre`` and ``precision`` of each leaf ``cohort``, shrunk toward its parent cohorts.

    A dimension with no spread in a cohort falls back to the corpus variance plus the sampling variance.
    """
    coordinates = (f"point[{dim}]" for dim in range(len(noise_variances)))
    variance_exprs = (
        f"avg(weight * {x} * {x}) - pow(avg(weight * {x}), 2) / avg(weight)"
        for x in coordinates
    )
    fallback_variances = [
        (variance or 0) + noise
        for variance, noise in zip(
            points.selectExpr(*variance_exprs).first(), noise_variances
        )
    ]
    cohort_points = points.select(explode("cohorts").alias("cohort"), "point", "weight")
    fits = fit_minimum_covariance(
        cohort_points, fallback_variances, support_fraction, max_steps=max_steps
    )
    cohort_levels = (
        points.select("cohorts")
        .distinct()
        .select("cohorts", posexplode("cohorts").alias("width", "cohort"))
    )
    nested_fits = (
        join_lookup_table(cohort_levels, fits, ["cohort"], ["cohorts"])
        .groupBy(element_at("cohorts", -1).alias("cohort"))
        .agg(
            expr(
                "sort_array(collect_list(struct(width, centre, scatter, evidence, converged))) AS fits"
            )
        )
    )
    return materialize(
        shrink_nested_estimates(nested_fits, noise_variances, prior_strength).drop(
            "scatter"
        )
    )

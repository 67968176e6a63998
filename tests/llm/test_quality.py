import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rainledger.llm import joins
from rainledger.llm.quality import drop_low_quality, evaluate_quality
from rainledger.llm.robust import (
    quantize_point,
    chi_square_quantile,
    consistency_factor,
    fit_minimum_covariance,
)
from rainledger.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sorted_rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_and_tiny_corpus_can_be_fitted(spark):
    rng = random.Random(1)
    filler = [f"w{n}" for n in range(40)]
    texts = [
        "".join(rng.choices(["a ", "b\t", "a\n", "é#\r\n", "\x0c", "<|> "], k=50))
        for _ in range(30)
    ]
    texts += [
        " ".join(["a b c d e", *filler[:n_filler], "a b c d e"])
        for n_filler in (40, 39)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x " * 50_000,
        f"{generate_text(1, 100_000)} {generate_text(1, 60)}",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(2, 10)),
        (None, generate_text(2, 9)),
        (0, texts[0]),
    ]
    results = (
        evaluate_quality(documents(spark, rows))
        .select(*COUNT_COLUMNS, "kept", "distance")
        .collect()
    )
    assert sorted_rows(row[:-2] for row in results) == sorted_rows(
        (n, *compute_base_counts(text)) for n, text in rows
    )
    assert all(
        (row.distance is None) == row.base_failed and not (row.kept and row.base_failed)
        for row in results
    )
    assert [
        row.kept
        for row in evaluate_quality(
            documents(spark, [(1, generate_text(1, 50))])
        ).collect()
    ] == [True]


@pytest.mark.parametrize("broadcast_rows", [joins.LOOKUP_ROWS, 0])
def test_outliers_are_detected_per_cohort(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "LOOKUP_ROWS", broadcast_rows)

    def make_delimited_text(seed):
        return " | ".join(generate_text(seed, 100).split())

    # Synthetic outliers: a fifth of the cohort's distinct texts, but most of its rows once duplicates are counted.
    outliers = [(make_delimited_text(n), "en", "web") for n in range(10)] + [
        (make_delimited_text(0), "en", "web")
    ] * 300
    outliers += [(generate_text(n, 100).upper(), "en", "web") for n in range(10)] + [
        (make_delimited_text(1), "en", "rare")
    ]
    inliers = [(generate_text(n, 20 + 9 * n), "en", "web") for n in range(80)] + [
        (generate_text(99, 90), "en", "rare")
    ]
    inliers += [(make_delimited_text(n), None, None) for n in range(60)]
    rows = [(n, *row) for n, row in enumerate(inliers + outliers)]
    filtered_df = drop_low_quality(documents(spark, rows))
    assert sorted_rows(filtered_df) == sorted_rows(
        documents(spark, rows[: len(inliers)])
    )


def test_detecting_correlation_outliers_requires_concentration_steps(spark, caplog):
    def make_text(seed, n_periods, n_capitals):
        rng = random.Random(seed)
        words = re.findall("[a-z]+", generate_text(seed, 400).lower())
        period_indices, capital_indices = (
            set(rng.sample(range(400), count)) for count in (n_periods, n_capitals)
        )
        return " ".join(
            (word.title() if n in capital_indices else word)
            + "." * (n in period_indices)
            for n, word in enumerate(words)
        )

    # Inliers vary in sentence length but have about one capital per period. The synthetic outliers
    # are within the normal range on each count and only break the correlation.
    inliers = [make_text(n, 10 + n % 70, 10 + n % 70 + n % 3) for n in range(700)]
    docs_df = documents(
        spark,
        enumerate(
            [*inliers, make_text(1, 25, 60), make_text(2, 60, 25), make_text(3, 30, 55)]
        ),
    )
    results = evaluate_quality(docs_df).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [700, 701, 702]
    assert all(row.converged for row in results) and "not converged" not in caplog.text
    assert all(
        row.kept and not row.converged
        for row in evaluate_quality(docs_df, max_steps=0).collect()
    )
    assert "3 of 3 cohorts have not converged" in caplog.text


def fit_cohorts(spark, points_by_cohort):
    rows = [
        (str(cohort), point)
        for cohort, points in points_by_cohort.items()
        for point in points.tolist()
    ]
    feature_cols = [col("raw")[i] for i in range(len(rows[0][1]))]
    points_df = create_literal_df(spark, rows, "cohort string, raw array<double>")
    points_df = points_df.select(
        "cohort", quantize_point(feature_cols).alias("point"), lit(1.0).alias("weight")
    )
    return {
        row.cohort: row
        for row in fit_minimum_covariance(
            points_df, [100.0] * len(feature_cols), 0.75, 0.002
        ).collect()
    }


def test_mcd_minimizes_determinant_and_regularizes_only_degenerate_features(spark):
    rng = np.random.default_rng(2)
    factor = consistency_factor(0.75, 2)

    def sample_points(n_outliers):
        inliers = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 12 - n_outliers)
        return (
            np.round(
                np.vstack([inliers, rng.normal([6, -6], 2, (n_outliers, 2))]) * 1024
            )
            / 1024
        )

    def compute_min_log_det(points):
        scatters = (
            factor * np.cov(np.transpose(subset), bias=True)
            for subset in combinations(points, 9)
        )
        return min(np.linalg.slogdet(scatter)[1] for scatter in scatters)

    points_by_cohort = {n: sample_points(n_outliers=3 - n % 2) for n in range(40)}
    fits = fit_cohorts(
        spark,
        points_by_cohort
        | {"flat": np.column_stack([rng.normal(size=500), np.arange(500) > 450])},
    )
    log_det_gaps = [
        fits[str(n)].log_det - compute_min_log_det(points)
        for n, points in points_by_cohort.items()
    ]
    # When an inlier must also be excluded, the concentration steps may reach a local minimum,
    # but never one much worse than the global minimum.
    assert log_det_gaps[::2] == pytest.approx([0] * 20, abs=1e-4)
    assert (
        min(log_det_gaps) > -1e-4
        and np.median(log_det_gaps[1::2]) < 0.1
        and max(log_det_gaps) < 1
    )
    assert np.diag(fits["flat"].scatter) == pytest.approx([1, 100], rel=0.5)


def test_mcd_recovers_distribution_despite_outlier_masking(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    clean = rng.multivariate_normal([5, -3, 0], covariance, 8000)
    contaminated = np.vstack([clean[:1600], rng.normal([9, -7, 0], 0.2, (400, 3))])
    fits = fit_cohorts(spark, {"pure": clean, "spoiled": contaminated})

    np.testing.assert_allclose(
        np.linalg.inv(fits["pure"].precision), covariance, rtol=0.1, atol=0.1
    )
    assert fits["pure"].log_det == pytest.approx(
        -np.linalg.slogdet(fits["pure"].precision)[1]
    )
    np.testing.assert_allclose(fits["spoiled"].centre, [5, -3, 0], atol=0.2)
    deviations = contaminated - fits["spoiled"].centre
    is_outlier = np.einsum(
        "ni,ij,nj->n", deviations, fits["spoiled"].precision, deviations
    ) > chi_square_quantile(0.9999, 3)
    assert is_outlier.tolist() == [False] * 1600 + [True] * 400


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 8) == pytest.approx(26.124, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()

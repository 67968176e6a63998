import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rainledger.llm.filter_audit import (
    audit_filters,
    audit_text_filters,
    evaluate_text_filters,
)
from rainledger.llm.kernels.subsets import count_survivors_by_subset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def brute_force_audit(rows, filter_names):
    """Audit rows of (group, failed filters, *tracked flags) by applying the filters in every possible order."""
    report, shapley = [], Counter()
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        for order in permutations(filter_names):
            remaining = group_rows
            for step, name in enumerate(order, start=1):
                removed, remaining = [row for row in remaining if name in row[1]], [
                    row for row in remaining if name not in row[1]
                ]
                redundant = sum(name in row[1] for row in group_rows) - len(removed)
                unique = sum(row[1] == {name} for row in group_rows)
                flag_counts = [
                    sum(bool(row[i]) for row in removed)
                    for i in range(2, len(group_rows[0]))
                ]
                report.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *flag_counts,
                        name,
                    )
                )
                shapley[group, name] += len(removed)
    return sorted_rows((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in report)


@given(
    st.dictionaries(
        st.integers(0, 31),
        st.tuples(st.integers(0, 2**50), st.integers(0, 9)),
        min_size=1,
    )
)
def test_counts_survivors_for_every_filter_subset(counts_by_mask):
    survivor_counts = count_survivors_by_subset(
        np.array(list(counts_by_mask)), np.array(list(counts_by_mask.values())), 5
    )
    for subset, actual in enumerate(survivor_counts.tolist()):
        assert actual == [
            sum(
                counts[i]
                for mask, counts in counts_by_mask.items()
                if not mask & subset
            )
            for i in (0, 1)
        ]


@pytest.mark.parametrize("names", ["x", "xyz"])
def test_custom_filter_audit_matches_brute_force(spark, names):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "", None]), *rng.choices([True, False, False, None], k=4))
        for _ in range(200)
    ]
    rows.append(("all pass", False, False, False, True))
    df = table(
        spark, rows, "part string, x boolean, y boolean, z boolean, mask boolean"
    )
    audit_df = audit_filters(
        df, {name: col(name) for name in names}, col("part"), {"lost": col("mask")}
    )
    reference_rows = [
        (row[0] or "", {name for name, fails in zip(names, row[1:]) if fails}, row[4])
        for row in rows
    ]
    assert sorted_rows(audit_df) == brute_force_audit(reference_rows, names)


def test_text_filters_at_threshold_boundaries(spark):
    words = [f"w{n:03d}" for n in range(100)]
    cases = {
        " ".join(words[:50]): "",
        "\x0b".join(words[:49]): "A",
        " ".join(words[:65] + words[:35]): "",
        " ".join(words[:64] + words[:36]): "B",
        " ".join(words).replace("w", "W", 25) + "\U0001f327": "",
        " ".join(words).replace("w", "W", 25): "C",
        " ".join(words).replace("w", "É"): "",
        " ".join(words) + "|": "D",
    }
    results = (
        evaluate_text_filters(documents(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert ["".join(name for name in "ABCDE" if row[name]) for row in results] == list(
        cases.values()
    )


def test_edge_case_documents_and_labels(spark):
    duplicate_text = generate_text(1, 80)
    long_text = generate_text(2, 200_000)
    rows = [(n, text, "en", None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (10, duplicate_text, "en", "web"),
        (10, duplicate_text, "en", "web"),
        (11, duplicate_text, "en", "books"),
    ]
    rows += [
        (None, duplicate_text, "en", ""),
        (12, long_text, None, "web"),
        (13, f"{long_text} #", None, "web"),
    ]
    failed_filters = ["A", "AE", "A", "A", "AC", "A", "AB", "", "", "E", "", "B", "BD"]
    labels_df = table(
        spark,
        [(1, 1, None), (11, 0, 1), (11, 1, 0), (12, None, 1), (99, 1, 1), (None, 1, 1)],
        LABELS_SCHEMA,
    )
    reference_rows = [
        (row[3] or "", set(failed), row[0] in (1, 11), row[0] in (11, 12))
        for row, failed in zip(rows, failed_filters)
    ]
    assert sorted_rows(
        audit_text_filters(documents(spark, rows), labels_df)
    ) == brute_force_audit(reference_rows, "ABCDE")
    assert audit_text_filters(documents(spark, []), labels_df).isEmpty()

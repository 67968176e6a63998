"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from rainledger.llm import boosting
from rainledger.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from rainledger.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    generate_example_rows,
    generate_synthetic_examples,
)
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    table,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    spans = []
    for kind, (pattern, is_valid) in BASE_RULES.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def find_pii_spans(spark, model, texts):
    return [
        row.spans
        for row in sorted(
            find_personal_data(documents(spark, enumerate(texts)), model).collect()
        )
    ]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"0145..--  @@+()_aZ\n\U0001f327é",
        "255",
        "256",
        "0" * 12,
        "4111 1111 ",
        "a.b",
        "1.2.",
        "+49 30",
        "x@y.z",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=80)) for _ in range(1500)),
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    actual = [
        [span[:3] for span in spans if span.base]
        for spans in find_pii_spans(spark, model, texts)
    ]
    assert actual == list(map(base_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(BASE_RULES)


def test_handles_long_inputs_and_many_spans_without_truncation(spark, model):
    long_prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 100_000,
        "x@y" + ".z" * 100_000,
        "+1" + "(" * 300_000,
    ]
    long_prefixes += [
        generate_text(1, 100_000),
        "1 Mr " + "Ab " * 100_000,
        "1 A" + "b" * 300_000,
    ]
    texts = [
        *(f"{prefix}; me@example.org" for prefix in long_prefixes),
        "é me@example.org" * 20_000,
    ]
    actual = find_pii_spans(spark, model, texts)
    assert [spans[-1][:3] for spans in actual] == [
        ("email", len(text) - 14, len(text)) for text in texts
    ]
    assert len(actual[-1]) == 20_000


def test_model_improves_recall_over_rules_and_is_calibrated(spark, model):
    texts, labels = zip(*generate_example_rows(3000, seed=99))
    expected = {(n, *span.values()) for n, spans in enumerate(labels) for span in spans}
    predicted = {
        (n, *span[:3]): span
        for n, spans in enumerate(find_pii_spans(spark, model, texts))
        for span in spans
    }
    model_probs = {
        key: span.probability for key, span in predicted.items() if not span.base
    }
    assert len(expected & (predicted.keys() - model_probs.keys())) < 0.4 * len(expected)
    assert len(expected & predicted.keys()) > 0.95 * len(expected)
    assert len(expected & model_probs.keys()) > 0.9 * len(model_probs)
    assert sum(model_probs.values()) == pytest.approx(
        len(expected & model_probs.keys()), rel=0.03
    )


def test_context_disambiguates_identical_values(spark, model):
    hex_string = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    cases = {
        f"export API_TOKEN='{hex_string}' first": "export API_TOKEN='<SECRET>' first",
        f"This was fixed in commit {hex_string} last week": None,
        "Please call me on 4155550132 tonight": "Please call me on <PHONE> tonight",
        "Your order 4155550132 has shipped": None,
        "Applicant SSN: 219099999.": "Applicant SSN: <SSN>.",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to <IBAN> soon",
        "\ufeff\U0001f327 jo [at] example [dot] org\ufeff!": "\ufeff\U0001f327 <EMAIL>\ufeff!",
        "Visa 4111 1111 1111 1111 12/29": "Visa <CARD> 12/29",
        "from 2001:db8::8a2e:7334 and 192.0.2.1@example.org": "from <IP> and <EMAIL>",
        "On 2019-04-17 at 10:45:07, 1 250 000 of them paid 19.99": None,
    }
    rows = [*enumerate([*cases, *EDGE_CASE_TEXTS]), (None, "a@b.c"), (None, "a@b.c")]
    redacted_df = redact_personal_data(documents(spark, rows), model)
    expected = [
        (n, "<EMAIL>" if n is None else cases.get(text) or text) for n, text in rows
    ]
    assert sorted_rows(redacted_df) == sorted_rows(documents(spark, expected))


def test_adjacent_values_are_detected_separately(spark, model):
    cases = {
        "Des +1 (826) 555-0181 192.0.2.204 du": "Des <PHONE> <IP> du",
        "then +44 20 7946 0958 4111111111111111 and": "then <PHONE> <CARD> and",
        "call 415-555-0132 415-555-0133 today": "call <PHONE> <PHONE> today",
        "seen +49 30 5550 1234 2021-03-04 at noon": "seen <PHONE> 2021-03-04 at noon",
        "paid 2024 5555 5555 5555 4444 in full": "paid 2024 <CARD> in full",
        "Amex 3782 822463 10005 12/29": "Amex <CARD> 12/29",
    }
    redacted_df = redact_personal_data(
        documents(spark, enumerate(cases)), model
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle_or_python_udf(
    spark, model, tmp_path
):
    documents(spark, []).write.parquet(str(tmp_path / "empty"))
    spans_df = find_personal_data(spark.read.parquet(str(tmp_path / "empty")), model)
    assert spans_df.isEmpty() and not re.search(
        "Exchange|Python|InArrow", get_query_plan(spans_df)
    )
    with pytest.raises(ValueError, match="right and wrong"):
        fit_span_model(
            table(spark, [("call 415 555 0132", None), (None, [])], EXAMPLE_SCHEMA)
        )


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(1).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = boosting.fit_trees(features[:400], labels[:400], trees=10, depth=3)
    scores = boosting.predict(trees, features[400:])
    assert ((scores > 0) == labels[400:]).all()
    scores_df = table(
        spark, zip(features[400:].tolist()), "point array<double>"
    ).selectExpr(boosting.trees_to_sql(trees, "point"))
    np.testing.assert_allclose([row[0] for row in scores_df.collect()], scores)


def test_higher_false_negative_cost_lowers_threshold():
    probabilities = np.array([0.1, 0.2, 0.3, 0.4, 0.9])
    labels = np.array([False, True, False, False, True])
    assert boosting.find_best_threshold(probabilities, labels, miss_cost=1) == 0.5
    assert boosting.find_best_threshold(
        probabilities, labels, miss_cost=3
    ) == pytest.approx(0.15)

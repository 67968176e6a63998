import random
import re

import pytest

from rainledger.llm import url_rules
from rainledger.llm.queries import URL_RULES
from rainledger.llm.url_rules import RULE_COLUMNS, drop_blocked, apply_url_rules
from tests.llm.corpus import PAGES_SCHEMA, sorted_rows, table

# Synthetic URLs, each followed by its expected host, path, matching rule and verdict.
CASES = [
    (
        "http://WWW.Example.ORG/es/x?q=/",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/17#top",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    (
        f"http://{'a.' * 5000}com/de/{'b' * 99_999}",
        f"{'a.' * 5000}com",
        f"/de/{'b' * 99_999}",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_known_cases_with_null_and_duplicate_pages_and_rules(spark):
    page_ids = [None, 1, *range(1, len(CASES) - 1)]
    rows = [(page_id, url, None) for page_id, (url, *_) in zip(page_ids, CASES)] * 2
    pages_df = table(spark, rows, PAGES_SCHEMA)
    rules_df = table(
        spark,
        [*URL_RULES, *URL_RULES, (None, "/", "block"), ("org", "/ES", None)],
        RULE_COLUMNS,
    )
    expected = [
        (page_id, *fields, url) for page_id, (url, *fields) in zip(page_ids, CASES)
    ] * 2
    assert sorted_rows(apply_url_rules(pages_df, rules_df)) == sorted_rows(expected)
    allowed_rows = [
        row for row, expected_row in zip(rows, expected) if expected_row[4] == "allow"
    ]
    assert sorted_rows(drop_blocked(pages_df, rules_df)) == sorted_rows(
        table(spark, allowed_rows, PAGES_SCHEMA)
    )


@pytest.mark.parametrize("stretch", [3, 128])
def test_nested_rules_match_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(url_rules, "KEYS_PER_STRETCH", stretch)
    rng = random.Random(stretch)

    def generate_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            "/".join(["", *rng.choices(["x", "xy", "!"], k=3)])[: rng.randint(0, 7)],
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(250)
    ]
    urls = ["http://" + "".join(generate_host_and_path(4)) for _ in range(1000)] + [
        "http://a.a/x/x"
    ] * 500

    def find_longest_match(url):
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (h, p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "review")
        )

    pages_df = table(
        spark, [(n, url, None) for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    actual_df = apply_url_rules(
        pages_df, table(spark, rules, RULE_COLUMNS), default="review"
    )
    expected = [(n, *find_longest_match(url)) for n, url in enumerate(urls)]
    assert sorted_rows(actual_df.select("page_id", "rule", "verdict")) == sorted_rows(
        expected
    )


def test_handles_empty_pages_and_rules(spark):
    pages_df = table(spark, [(1, CASES[0][0], None)], PAGES_SCHEMA)
    rules_df = table(spark, URL_RULES, RULE_COLUMNS)
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert [
        (row.rule, row.verdict)
        for row in apply_url_rules(pages_df, rules_df.limit(0)).collect()
    ] == [(None, "allow")]

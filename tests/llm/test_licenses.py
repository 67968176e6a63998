import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm.kernels.automaton import SuffixAutomaton
from rainledger.llm.kernels.spans import MatchChain, chain_matches
from rainledger.llm.license_texts import LICENSE_NOTICES, LicenseTemplate
from rainledger.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    sorted_rows,
)

SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=12).map(bytes)


@given(
    st.lists(SEQUENCE_STRATEGY, max_size=4),
    st.lists(st.integers(0, 3), max_size=30).map(bytes),
)
def test_matching_statistics_match_brute_force(sequences, text):
    def get_longest_match_length(end):
        return max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in sequence for sequence in sequences)
        )

    actual = [
        length for _, length in SuffixAutomaton(sequences).matching_statistics(text)
    ]
    assert actual == [get_longest_match_length(end + 1) for end in range(len(text))]


@given(
    st.sets(
        st.tuples(st.integers(0, 40), st.integers(0, 40), st.integers(1, 9)), max_size=7
    ),
    st.integers(0, 12),
)
def test_chain_matches_maximizes_coverage(raw_matches, max_gap):
    matches = sorted(
        MatchChain(first + length - 1, offset + length - 1, first, length)
        for first, offset, length in raw_matches
    )
    candidates = {match: set() for match in matches}
    for chain in (
        subset
        for size in range(len(matches))
        for subset in combinations(matches, size + 1)
    ):
        if all(
            a.last < b.last and a.at < b.at and b.first - a.last - 1 <= max_gap
            for a, b in pairwise(chain)
        ):
            added_words = sum(
                b.last - n > a.last and b.at - n > a.at
                for a, b in pairwise(chain)
                for n in range(b.covered)
            )
            candidates[chain[-1]].add((chain[0].covered + added_words, chain[0].first))
    for match, chain in zip(matches, chain_matches(matches, max_gap), strict=True):
        assert (
            chain.covered == max(candidates[match])[0]
            and (chain.covered, chain.first) in candidates[match]
        )


def test_distinguishes_license_notices_and_tolerates_edits(spark):
    texts = {
        label: notice.replace("\n", "\n * ").upper()
        for label, notice in LICENSE_NOTICES.items()
    }
    words = LICENSE_NOTICES["mit"].split()
    texts |= {
        "edited": edited(LICENSE_NOTICES["mit"], 4, seed=1).replace(
            "Software", "Software of Made Up Ltd", 1
        ),
        "a third": " ".join(words[:28]),
        "scattered": f"{' '.join(words[:40])} {generate_text(1, 100)} {' '.join(words[40:])}",
        "two": f"{LICENSE_NOTICES['isc']} {generate_text(2, 30)} {LICENSE_NOTICES['mpl-2']} All Rights Reserved.",
        "library": LICENSE_NOTICES["gpl-2"].replace("General", "Library General"),
        "first version": LICENSE_NOTICES["gpl-2"].replace("version 2", "version 1"),
        "at the very end": f"{generate_text(3, 300_000)} {LICENSE_NOTICES['unlicense']}",
    }
    rows = [
        (n, f"{generate_text(n, 10)} {text}") for n, text in enumerate(texts.values())
    ]
    results = dict(
        zip(texts, scan_licenses(documents(spark, rows)).orderBy("doc_id").collect())
    )

    for label in LICENSE_NOTICES:
        row = results[label]
        assert (row.labels, row.score) == ([label], 1.0)
        assert (row.spans[0].first_word, row.spans[0].last_word) == (
            10,
            row.n_words - 1,
        )
    assert results["edited"].labels == ["mit"] and 0.8 < results["edited"].score < 1
    assert results["a third"].labels == results["scattered"].labels == []
    assert results["two"].labels == ["all-rights-reserved", "isc", "mpl-2"]
    assert (results["library"].labels, results["first version"].labels) == (
        ["lgpl"],
        [],
    )
    assert results["at the very end"].labels == ["unlicense"]


def test_exact_phrase_positions_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    phrases = ["a a", "a a a", "a b a", "b", "é a b c"]
    texts = [
        "".join(rng.choices(["a ", "A-", "b\n", "c_", "é ", "É ", "x"], k=40))
        for _ in range(200)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a", "a"]),
        (None, "a a"),
        (0, texts[0]),
    ]

    def find_phrase_positions(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        return len(words), sorted(
            (start, template_index)
            for template_index, phrase in enumerate(map(str.split, phrases))
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        )

    scanned_df = scan_licenses(
        documents(spark, rows),
        [LicenseTemplate(phrase, phrase, exact=True) for phrase in phrases],
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            sorted((span.first_word, span.template) for span in row.spans),
        )
        for row in scanned_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *find_phrase_positions(text)) for doc_id, text in rows
    )


def test_empty_inputs(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert sorted_rows(scan_licenses(documents(spark, [(1, None)]))) == [
        (1, 0, [], [], 0.0)
    ]
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "...")])

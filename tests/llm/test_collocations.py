import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm import collocations
from rainledger.llm.collocations import count_phrases, score_phrases, top_collocations
from rainledger.llm.kernels import ngrams
from rainledger.llm.kernels.transducers import (
    Paths,
    accepted,
    build,
    compose,
    to_sorted_path_counts,
    pack_transducers,
    union,
    unpack,
)
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    table,
)

PATH_STRATEGY = st.lists(
    st.sampled_from([b"", b"a", b"a\x00", b"ab", b"\xc3\xa9"]), min_size=1, max_size=4
).map(tuple)
PATH_LIST_STRATEGY = st.lists(PATH_STRATEGY, min_size=1, max_size=30)


def count_prefixes(paths):
    return Counter(path[:end] for path in paths for end in range(1, len(path) + 1))


def transducer_of(paths):
    transducer, creator_indices = build(Paths.of(paths, 4).sorted())
    return unpack(*pack_transducers(transducer, [0, len(creator_indices)]))


def count_ngrams(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            windows = (words[start : start + max_words] for start in range(len(words)))
            phrases = (
                window[:end] for window in windows for end in range(len(window) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, phrase) for phrase in phrases
            )
    return counts


def ranked(counts, top_k, min_count, subsumption_percent):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + (start > 0))
        if 100 * count >= subsumption_percent * counts[lang, words[start:end]]
    }
    scored, rank_by_lang = [], Counter()
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, split, left, right = min(
            (1000 * count * total // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored.append((lang, " ".join(words), count, left, right, total, score, split))
    for lang, *row in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        if rank_by_lang[lang] <= top_k:
            yield lang, rank_by_lang[lang], *row


@given(
    st.lists(PATH_LIST_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 6),
    st.lists(PATH_STRATEGY, max_size=2),
)
def test_union_sums_shard_weights(shards, min_weight, exempt_paths):
    first, *others = map(transducer_of, shards)
    actual = [
        (path, weight)
        for weight, path in accepted(
            union([union([first]), *others], min_weight, exempt_paths)
        )
    ]
    totals = count_prefixes(sum(shards, [])).items()
    assert sorted(actual) == sorted(
        (path, n)
        for path, n in totals
        if n >= min_weight or path in count_prefixes(exempt_paths)
    )


@given(st.lists(PATH_LIST_STRATEGY, min_size=1, max_size=4))
def test_union_round_trips_through_path_counts(shards):
    paths, counts = to_sorted_path_counts(union(list(map(transducer_of, shards))), 4)
    rebuilt, _ = build(paths, times=counts)
    assert [(path, weight) for weight, path in accepted(rebuilt)] == sorted(
        count_prefixes(sum(shards, [])).items()
    )


def test_narrow_bundles_preserves_counts_beyond_32_bits():
    transducer, _ = build(Paths.of([(b"en", b"a")], 2), times=np.array([2**31]))
    batch = pa.record_batch(
        {"range": [0] * 5, "transducer": [*pack_transducers(transducer, [0, 2])] * 5}
    )
    (narrowed,) = ngrams.narrow_bundles(
        [batch], batch.schema, ngrams.PrefixRanges([], 2), span=1
    )
    assert (
        union(list(map(unpack, narrowed["transducer"].to_pylist()))).weight.tolist()
        == [5 * 2**31] * 2
    )


@given(PATH_LIST_STRATEGY, PATH_LIST_STRATEGY)
def test_compose_looks_up_count_of_every_prefix(indexed_paths, query_paths):
    transducer = transducer_of(indexed_paths)
    expected = count_prefixes(indexed_paths)
    actual = np.append(transducer.weight, 0)[
        compose(Paths.of(query_paths, 4), transducer)
    ]
    assert actual.tolist() == [
        [expected[path[:n]] * (n <= len(path)) for n in range(1, 5)]
        for path in query_paths
    ]


@given(st.lists(PATH_STRATEGY, max_size=6), PATH_LIST_STRATEGY)
def test_prefix_ranges_follow_lexicographic_order(bounds, paths):
    ranges = ngrams.PrefixRanges(bounds, 4)
    range_ids = ranges.locate(Paths.of(paths, 4)).tolist()
    assert range_ids == [sum(bound <= path for bound in set(bounds)) for path in paths]
    for range_id, path in zip(range_ids, paths):
        assert all(
            range_id in ranges.touched_by(prefix) for prefix in count_prefixes([path])
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    tokens = [
        "a ",
        "a ",
        "A\t",
        "b ",
        "b\x01 ",
        "é ",
        "É ",
        "～ ",
        "\U0001f327 ",
        ". ",
        "\r",
    ]
    texts = ["".join(rng.choices(tokens, k=200)) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS * 8,
        "x " * 60_000,
        f"{'y' * 50_000} z, " * 5,
        *["one fixed run of just six"] * 24,
    ]
    doc_rows = [
        (n, text, ["en", None, "und", "", "a b"][n % 5]) for n, text in enumerate(texts)
    ]
    return [*doc_rows, (None, texts[0], "en"), doc_rows[1]]


@pytest.mark.parametrize(
    "tiny_ranges, top, percent", [(False, 2000, 100), (True, 40, 60)]
)
def test_collocations_match_brute_force_regardless_of_range_partitioning(
    spark, rows, monkeypatch, tiny_ranges, top, percent
):
    if tiny_ranges:
        monkeypatch.setattr(collocations, "SAMPLES_PER_RANGE", 2)
        monkeypatch.setattr(collocations, "TEXT_BYTES_PER_RANGE", 1500)
        monkeypatch.setattr(collocations, "PHRASES_PER_RANGE", 100)
        monkeypatch.setattr(ngrams, "STATES_AT_ONCE", 10)
    result_df = top_collocations(
        documents(spark, [(*row, "web") for row in rows]).repartition(3),
        top,
        4,
        5,
        percent,
    )
    assert sorted_rows(result_df) == sorted_rows(
        ranked(count_ngrams(rows, 5), top, 4, percent)
    )


def test_phrase_counts_are_exact(spark, rows):
    actual = count_phrases(
        documents(spark, [(*row, "web") for row in rows]), min_count=1, max_words=3
    ).collect()
    assert {
        (lang, tuple(words)): count for lang, words, count in actual
    } == count_ngrams(rows, 3)


def test_phrase_counts_are_exact_with_multi_stage_shuffle(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FAN_OUT", 2)
    monkeypatch.setattr(collocations, "TEXT_BYTES_PER_RANGE", 5000)
    counts_df = count_phrases(
        documents(spark, [(*row, "web") for row in rows]).repartition(3), min_count=2
    )
    assert get_query_plan(counts_df).count("MapInArrow") >= 4
    expected = {
        phrase: count for phrase, count in count_ngrams(rows, 5).items() if count >= 2
    }
    assert {
        (lang, tuple(words)): count for lang, words, count in counts_df.collect()
    } == expected


def test_skewed_bigram_prefix_is_split_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TEXT_BYTES_PER_RANGE", 10_000)
    texts = [
        " ".join(f"of the {word}" for word in re.findall(r"\w+", generate_text(n, 100)))
        for n in range(200)
    ]
    samples = collocations._sample_phrases(documents(spark, enumerate(texts)), 5)
    ranges = collocations._compute_prefix_ranges(samples, 6)
    assert len(ranges.touched_by([b"en", b"of", b"the"])) > len(ranges) / 4 > 5


def test_scores_are_exact_beyond_64_bits(spark):
    total = 9 * 10**15 + 1
    left_count = 3 * 10**15 + 1
    right_count = 3 * 10**15 - 1
    phrase_count = 10**15 - 1
    counts = [
        ("en", [], total),
        ("en", ["a"], left_count),
        ("en", ["b"], right_count),
        ("en", ["a", "b"], phrase_count),
    ]
    scored_df = score_phrases(
        spark.createDataFrame(counts, "lang string, words array<string>, count bigint")
    )
    assert sorted_rows(scored_df) == [
        ("en", "a b", phrase_count, left_count, right_count, total, 999, 1)
    ]


def test_input_without_phrases_returns_no_rows(spark):
    assert top_collocations(documents(spark, [])).isEmpty()
    no_words_df = table(spark, [(None, None), ("..", "en")], "text string, lang string")
    assert top_collocations(no_words_df, min_count=1).isEmpty()

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from rainledger.llm import deadlines
from rainledger.llm.mixing import mix_blocks, mix_documents, schedule_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    table,
)

# Skewed weights: sorting by deadline alone would schedule the dominant source ahead of its target share.
WEIGHTS = {"a": Fraction(11, 20), "b": Fraction(3, 20)} | {
    name: Fraction(1, 20) for name in "cdefgh"
}


def make_corpus(spark, counts):
    sources = Counter(counts).elements()
    return documents(
        spark, [(n, f"text {n}", "en", source) for n, source in enumerate(sources)]
    )


def earliest_deadline_first(weights, n_slots):
    slot_counts = Counter()
    for slot in range(n_slots):
        released = [
            name
            for name, weight in weights.items()
            if math.floor(slot_counts[name] / weight) <= slot
        ]
        next_source = min(
            released,
            key=lambda name: (
                math.ceil((slot_counts[name] + 1) / weights[name]),
                -weights[name],
                name,
            ),
        )
        slot_counts[next_source] += 1
        yield next_source


def test_random_job_slots_match_sequential_schedule(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "FIRST_LEVELS", 3)
    monkeypatch.setattr(deadlines, "LATER_LEVELS", 3)
    rng, expected = random.Random(1), []
    windows = [
        (i - int(rng.paretovariate(0.5)), i + int(rng.paretovariate(0.5)))
        for i in range(1100)
        if i % 97
    ]
    jobs = [
        (job, max(release + 1, 0), deadline)
        for job, (release, deadline) in enumerate(windows)
    ]
    pending = set(jobs)
    for slot in range(1000):
        if released := [job for job in pending if job[1] <= slot]:
            pending.remove(next_job := min(released, key=lambda job: (job[2], job[0])))
            expected.append((*next_job, slot))
    schedule_df = deadlines.schedule_earliest_deadline_first(
        table(spark, jobs, "job int, release bigint, deadline bigint"), 1000
    )
    assert sorted_rows(schedule_df) == sorted_rows(expected)


def test_character_drift_stays_below_block_size_with_uneven_weights_and_long_documents(
    spark,
):
    weights = {
        "seventh": Fraction(1, 7),
        "trace": Fraction(1, 10_000),
        "third": Fraction(1, 3),
    }
    weights["rest"] = 1 - sum(weights.values())
    rng = random.Random(2)
    rows = [
        (n, "x" * rng.choice([3, 150, 900, 40_000]), "en", name)
        for n, name in enumerate([*weights] * 200)
    ]
    selected_df = schedule_mixture(
        documents(spark, rows), weights, block_size=100
    ).filter("selected")
    chunks = (
        selected_df.orderBy("slot", "offset")
        .select("slot", "source", "size", "on_target")
        .collect()
    )

    source_by_slot = dict(chunk[:2] for chunk in chunks)
    assert len(source_by_slot) > 30_000
    assert list(source_by_slot.items()) == list(
        enumerate(earliest_deadline_first(weights, len(source_by_slot)))
    )
    assert all(chunk.on_target for chunk in chunks)
    for name, weight in weights.items():
        assert (
            max(
                map(
                    abs,
                    accumulate(
                        chunk.size * ((chunk.source == name) - weight)
                        for chunk in chunks
                    ),
                )
            )
            < 100
        )


def test_text_blocks_are_full_and_reconstruct_documents(spark):
    rows = [
        (n, " ".join(generate_text(n, 3 * n).split()), "en", "ab"[n % 2])
        for n in range(40)
    ]
    rows += [(None, None, "en", "a"), rows[5]]
    blocks = mix_blocks(documents(spark, rows), block_size=64, idle_share=1).collect()
    assert [row.slot for row in blocks] == sorted({row.slot for row in blocks})
    for source in "ab":
        texts = [row.text for row in blocks if row.source == source]
        assert set(map(len, texts[:-1])) == {64}
        assert sorted("".join(texts).splitlines()) == sorted(
            row[1] or "" for row in rows if row[3] == source
        )


def test_stream_matches_sequential_schedule_with_drift_below_one_block(spark):
    docs_df = make_corpus(
        spark, {"a": 5000, "b": 900, "unweighted": 5} | dict.fromkeys("cdefgh", 250)
    )
    weights = {name: float(weight) for name, weight in WEIGHTS.items()} | {
        "absent": 0.5
    }
    rows = schedule_mixture(docs_df, weights, size=lit(1), block_size=1).collect()
    stream = sorted((row for row in rows if row.selected), key=lambda row: row.slot)

    assert [row.slot for row in stream] == list(range(5000))
    assert [row.source for row in stream] == list(
        earliest_deadline_first(WEIGHTS, 5000)
    )
    assert all(row.release <= row.slot < row.deadline for row in stream)
    for name, weight in WEIGHTS.items():
        cumulative_blocks = accumulate(row.source == name for row in stream)
        assert (
            max(
                abs(n_blocks - weight * n_slots)
                for n_slots, n_blocks in enumerate(cumulative_blocks, 1)
            )
            < 1
        )
    assert {(row.slot, row.selected) for row in rows if row.source == "unweighted"} == {
        (None, False)
    }


def test_edge_case_rows_are_packed_contiguously_into_blocks(spark):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(n, generate_text(n, 30), "en", "web") for n in range(10, 60)]
    rows += [(None, generate_text(1, 50_000), "en", "books"), rows[-1]]
    chunks = schedule_mixture(
        documents(spark, rows), block_size=500, idle_share=1
    ).collect()

    expected = Counter(
        (doc_id, source, i)
        for doc_id, text, _, source in rows
        for i in range(len(text or "") + 1)
    )
    assert (
        Counter(
            (*row[:2], row.start + i)
            for row in chunks
            if row.selected
            for i in range(row.size)
        )
        == expected
    )
    sqrt_sizes = {}
    for source in (None, "web", "books"):
        source_chunks = sorted(
            (row for row in chunks if row.source == source), key=lambda row: row.offset
        )
        *starts, total = accumulate((row.size for row in source_chunks), initial=0)
        assert [(row.offset, row.block) for row in source_chunks] == [
            (start, start // 500) for start in starts
        ]
        sqrt_sizes[source] = total**0.5
    for row in chunks:
        assert row.weight == pytest.approx(
            sqrt_sizes[row.source] / sum(sqrt_sizes.values()), rel=1e-12
        )


def test_mixed_documents_follow_stream_order_and_repeat_across_epochs(spark):
    docs_df = make_corpus(spark, {"large": 100, None: 10})
    mixed_df = mix_documents(
        docs_df, weights={"large": 2, None: 1}, epochs=2, size=lit(1), block_size=1
    )
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert [row.source for row in rows] == ["large", "large", None] * 20
    assert Counter(Counter(row.doc_id for row in rows).values()) == {1: 40, 2: 10}


def test_idle_share_lets_stream_continue_after_small_source_is_exhausted(spark):
    docs_df = make_corpus(spark, {"a": 90, "b": 200, "tiny": 1})
    schedule_df = schedule_mixture(
        docs_df, {"a": 9, "b": 9, "tiny": 2}, idle_share=0.1, size=lit(1), block_size=1
    )
    assert Counter(row.source for row in schedule_df.collect() if row.selected) == {
        "a": 90,
        "b": 90,
        "tiny": 1,
    }


def test_dominant_source_keeps_its_share_among_thousands_of_small_sources(spark):
    small_sources = [f"site {n}" for n in range(12_000)]
    docs_df = make_corpus(spark, {"heavy": 9000} | dict.fromkeys(small_sources, 1))
    weights = {"heavy": 0.9} | dict.fromkeys(small_sources, 0.1 / len(small_sources))
    rows = schedule_mixture(docs_df, weights, size=lit(1), block_size=1).collect()
    stream = sorted((row for row in rows if row.selected), key=lambda row: row.slot)

    assert [row.slot for row in stream] == list(range(len(stream)))
    assert all(row.release <= row.slot < row.deadline for row in stream)
    assert (sum(row.source == "heavy" for row in stream), len(stream)) == (9000, 10_000)


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, [])).isEmpty()

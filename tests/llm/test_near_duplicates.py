import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rainledger.llm import near_duplicates
from rainledger.llm.kernels.sketches import (
    fold_sketch,
    max_hamming_distance,
    build_odd_sketch,
)
from rainledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    sorted_rows,
)


def brute_force_clusters(rows, shingle_size, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            cluster_ids[a] != cluster_ids[b]
            and overlap
            and 100 * overlap
            >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return sorted_rows(
        (n, len(shingles[n]), cluster_ids[n], n == cluster_ids[n]) for n, _ in rows
    )


@pytest.fixture(scope="module")
def rows():
    """Return near-threshold variants, a transitive chain, exact duplicates, exact-threshold pairs and edge cases."""
    rng = random.Random(3)
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 30_000)
    texts = [edited(base_text, rng.randint(1, 6), seed) for seed in range(150)]
    chain = [generate_text(3, 200)]
    for seed in range(25):
        chain.append(edited(chain[-1], 3, seed))
    unique_words = [f"w{n}" for n in range(102)]
    texts += [
        *chain,
        *[generate_text(4, 40)] * 120,
        generate_text(4, 40).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:87]),
        " ".join(unique_words[16:]),
    ]
    texts += [
        long_text,
        edited(long_text, 600, 1),
        edited(long_text, 1100, 2),
        *(generate_text(seed, 60) for seed in range(10, 40)),
    ]
    rng.shuffle(texts)
    indexed_rows = list(enumerate(texts, -5))
    return indexed_rows + indexed_rows[:4]


@pytest.mark.parametrize(
    "width, percent, block, crowd", [(3, 85, 4, 0), (5, 80, 256, 32)]
)
def test_clusters_match_brute_force_across_block_sizes(
    spark, rows, monkeypatch, width, percent, block, crowd
):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block)
    clusters_df = group_near_duplicates(documents(spark, rows), width, percent / 100)
    assert sorted_rows(clusters_df) == brute_force_clusters(rows, width, percent)


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    original_verify = near_duplicates._confirmed
    pair_counts = []
    base_text = generate_text(5, 300)

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_spy)
    cluster_rows = [(n, edited(base_text, 1, n)) for n in range(2000)]
    edge_case_rows = [(None, base_text), (5000, None), (5001, None), (5002, "alone")]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [
                *cluster_rows,
                *edge_case_rows,
                cluster_rows[0],
                cluster_rows[1],
                edge_case_rows[-1],
            ],
        )
    )
    assert sorted_rows(deduplicated_df) == sorted_rows(
        documents(spark, [cluster_rows[0], *edge_case_rows])
    )
    assert sum(pair_counts) <= 2 * len(cluster_rows)


@pytest.mark.parametrize("size", [40, 1000, 1100, 20_000])
def test_odd_sketch_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(size):
    rng = np.random.default_rng(size)
    sizes = np.array([size])
    max_distance = max_hamming_distance(
        sizes, sizes, Fraction(85, 100), 8 * len(build_odd_sketch(np.arange(size)))
    )[0]

    def sample_hamming_distance(similarity):
        n_exclusive = int(size * (1 - similarity) / (1 + similarity))
        hashes = rng.integers(0, 2**64, size + n_exclusive, np.uint64)
        left, right = (
            int.from_bytes(build_odd_sketch(np.sort(subset)))
            for subset in (hashes[:size], hashes[n_exclusive:])
        )
        return (left ^ right).bit_count()

    assert (
        max(sample_hamming_distance(0.85) for _ in range(200))
        <= max_distance
        < min(sample_hamming_distance(0.6) for _ in range(200))
    )


def test_folded_sketch_is_comparable_to_smaller_sketch():
    hashes = np.random.default_rng(1).integers(0, 2**64, 1030, np.uint64)
    large_sketch = build_odd_sketch(hashes)
    small_sketch = build_odd_sketch(hashes[:1020])
    assert len(large_sketch) == 2 * len(small_sketch)
    assert (
        int.from_bytes(fold_sketch(large_sketch, 1024)) ^ int.from_bytes(small_sketch)
    ).bit_count() <= 10


def make_templated_documents(count, n_template_words, suffix_length_fn):
    template = generate_text(6, n_template_words)
    return [
        (n, f"{template} {generate_text(1000 + n, suffix_length_fn(n))}")
        for n in range(count)
    ]


def test_kernel_input_scales_linearly_on_templated_documents(spark, monkeypatch):
    original_run_kernel = near_duplicates.run_kernel
    input_row_counts = []

    def run_kernel_spy(df, *args, **kwargs):
        input_row_counts[-1] += df.count()
        return original_run_kernel(df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "run_kernel", run_kernel_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    for count in (150, 600):
        input_row_counts.append(0)
        clusters_df = group_near_duplicates(
            documents(spark, make_templated_documents(count, 1000, lambda n: 110)),
            3,
            0.85,
        )
        assert clusters_df.filter("kept").count() == count
    assert input_row_counts[1] < 5 * input_row_counts[0]


def test_prefix_filter_alone_finds_all_matches_in_large_buckets(spark, monkeypatch):
    original_tiles_within_blocks = near_duplicates._tiles_within_blocks
    monkeypatch.setattr(
        near_duplicates,
        "_tiles_within_blocks",
        lambda members: original_tiles_within_blocks(members.limit(0)),
    )
    monkeypatch.setattr(
        near_duplicates,
        "_cheaper_buckets",
        lambda _, prefix_buckets: near_duplicates._find_multi_group_buckets(
            prefix_buckets
        ),
    )
    monkeypatch.setattr(near_duplicates, "CROWD", 0)
    # Two documents match on the template if their suffixes total at most 60 words: 29 + 31 does, 29 + 32 does not.
    rows = make_templated_documents(
        80, 342, lambda n: [29, 31, 32][n] if n < 3 else 32 + n
    )
    rows += [(100 + n, edited(text, 4 + n % 12, n)) for n, text in rows[3:]]
    expected = brute_force_clusters(rows, 3, 85)
    assert (
        sorted_rows(group_near_duplicates(documents(spark, rows), 3, 0.85)) == expected
    )
    assert 80 < sum(row[-1] for row in expected) < 130


def test_template_shingles_are_looked_up_per_tile_not_per_document(spark, monkeypatch):
    original_run_kernel = near_duplicates.run_kernel
    lookup_counts = []

    def run_kernel_spy(df, *args, **kwargs):
        if "shingle" in df.columns:
            lookup_counts.append(df.filter("shingle IS NOT NULL").count())
        return original_run_kernel(df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "run_kernel", run_kernel_spy)
    # Synthetic documents: 40 template shingles, plus 20 shared only by documents 2n and 2n + 1.
    words = [
        [*(f"w{i}" for i in range(42)), *(f"p{n // 2}x{i}" for i in range(20))]
        for n in range(500)
    ]
    texts_df = documents(spark, list(enumerate(map(" ".join, words)))).selectExpr(
        "doc_id AS node", "text"
    )
    large_bucket_df = texts_df.selectExpr(
        "node",
        "node AS group",
        "60L AS n_shingles",
        "X'00' AS sketch",
        "7L AS bucket",
        "499 AS stray_load",
        "1 AS other_load",
    )
    buckets = {}
    for row in near_duplicates._build_prefix_filter_buckets(
        large_bucket_df, texts_df, 3, Fraction(85, 100)
    ).collect():
        buckets.setdefault(row["bucket"], []).append(row["node"])
    assert sorted(map(sorted, buckets.values())) == [
        [n, n + 1] for n in range(0, 500, 2)
    ]
    assert len(lookup_counts) == 1 and lookup_counts[0] <= 2 * 40 + 500 * 20


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()

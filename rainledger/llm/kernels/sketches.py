"""Compute MinHash bands and odd sketches of shingle sets, and use them to find similar pairs."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count, groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rainledger.llm.kernels.batches import (
    IS_NON_SPACE,
    rows_to_batches,
    slice_batches,
    batches_to_rows,
    split_words,
)

# Each set is sampled by its smallest hashes (bottom-k), and its sketch uses one to two bits per sample.
MAX_SAMPLES = 2**14
MIN_SKETCH_BITS = 1024

# A pair is filtered out only if it is this many standard deviations beyond the threshold.
MARGIN = 5.0

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct hashes of a text's shingles in ascending order."""
    num_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 29)) * _MULTIPLIER + word_hashes[
            offset : offset + num_shingles
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def build_odd_sketch(hashes: np.ndarray) -> bytes:
    """Build a sketch by flipping one bit per sampled hash. Samples shared by two sets cancel under XOR."""
    samples = hashes[:MAX_SAMPLES]
    num_bits = max(MIN_SKETCH_BITS, 2 ** (len(samples) - 1).bit_length())
    return np.packbits(
        np.bincount((samples % num_bits).astype(np.intp), minlength=num_bits) & 1
    ).tobytes()


def fold_sketch(sketch: bytes, num_bits: int) -> bytes:
    """XOR-fold a sketch down to ``num_bits`` so that sets of different sizes can be compared."""
    if 8 * len(sketch) == num_bits:
        return sketch
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint8).reshape(-1, num_bits // 8)
    ).tobytes()


def _iter_shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, bounds = split_words(pc.ascii_lower(texts), IS_NON_SPACE)
    words = words.dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
        words.indices.to_numpy()
    ]
    return (
        shingle_hashes(hashes[start:stop], width) for start, stop in pairwise(bounds)
    )


def hash_shingles(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, width: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with its shingle hashes."""
    for batch in slice_batches(batches, "text"):
        shingle_sets = [
            hashes.view(np.int64)
            for hashes in _iter_shingle_hashes(batch["text"], width)
        ]
        yield pa.record_batch(
            [*batch.drop_columns("text").columns, shingle_sets], schema=schema
        )


def _compute_band_keys(
    hashes: np.ndarray, permutations: np.ndarray, band_weights: np.ndarray
) -> np.ndarray:
    values = hashes.astype(np.uint32)
    chunks = (
        values[start : start + _SHINGLE_BATCH_SIZE]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
    )
    signature = np.minimum.reduce(
        [(permutations * chunk).min(axis=1) for chunk in chunks]
    )
    return (
        (signature.reshape(band_weights.shape) * band_weights)
        .sum(axis=1)
        .view(np.int64)
    )


def sketch_texts(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    width: int,
    bands: int,
    band_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with the size, digest, band keys and odd sketch of its shingle set."""
    seeds = np.array(
        [xxhash.xxh3_64_intdigest(b"", n) | 1 for n in range(2 * bands * band_rows)],
        np.uint64,
    )
    permutations = seeds[0::2, None].astype(np.uint32)
    band_weights = seeds[1::2].reshape(bands, band_rows)

    def build_sketch_row(hashes: np.ndarray) -> tuple:
        if not len(hashes):
            return 0, None, None, None
        band_keys = _compute_band_keys(hashes, permutations, band_weights)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            band_keys,
            build_odd_sketch(hashes),
        )

    for batch in slice_batches(batches, "text"):
        sketch_columns = zip(
            *map(build_sketch_row, _iter_shingle_hashes(batch["text"], width))
        )
        yield pa.record_batch(
            [*batch.drop_columns("text").columns, *map(list, sketch_columns)],
            schema=schema,
        )


def max_hamming_distance(
    size_a: np.ndarray, size_b: np.ndarray, threshold: Fraction, num_bits: int
) -> np.ndarray:
    """Return the maximum sketch distance for similar sets of these sizes, or -1 if they cannot be similar.

    Sets of up to ``MAX_SAMPLES`` shingles are sampled in full. For larger sets, the number of samples
    missing from the other set is hypergeometric. The mean and variance of the number of odd bits
    produced by d differing samples follow Mitzenmacher, Pagh and Pham (2014).
    """
    overlap_numerator = threshold.numerator
    overlap_denominator = threshold.numerator + threshold.denominator
    min_overlap = (
        overlap_numerator * (size_a + size_b) + overlap_denominator - 1
    ) // overlap_denominator

    def bound_differing_samples(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        sample_size = np.minimum(size, MAX_SAMPLES)
        unshared = np.maximum(size - min_overlap, 0)
        variance = (
            sample_size
            * (unshared / size)
            * (1 - unshared / size)
            * (1 - sample_size / size)
        )
        unshared_samples = (
            sample_size * unshared / size
            + MARGIN * np.sqrt(variance)
            + 2 * (size > MAX_SAMPLES)
        )
        return np.minimum(other_size, MAX_SAMPLES) - sample_size + 2 * unshared_samples

    differing_samples = np.maximum(
        bound_differing_samples(size_a, size_b), bound_differing_samples(size_b, size_a)
    )
    bias = np.exp(-2 * differing_samples / num_bits)
    variance = np.abs(num_bits / 4 * (1 - bias**2) - differing_samples * bias**2)
    max_distance = np.minimum(
        differing_samples, num_bits / 2 * (1 - bias) + MARGIN * np.sqrt(variance)
    )
    return np.where(min_overlap <= np.minimum(size_a, size_b), max_distance, -1)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        starts = np.unique(batch["tile"].to_numpy(), return_index=True)[1].tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def count_holders(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted (tile, mark, shingles) rows by tile and shingle into a set count and an XOR of ``mark``."""
    for sets in _iter_tiles(batches):
        shingles, inverse = np.unique(
            sets["shingles"].flatten().to_numpy(), return_inverse=True
        )
        parent_rows = pc.list_parent_indices(sets["shingles"]).to_numpy()
        mark_xor = np.zeros_like(shingles)
        np.bitwise_xor.at(mark_xor, inverse, sets["mark"].to_numpy()[parent_rows])
        tile = np.full_like(shingles, sets["tile"][0].as_py())
        yield pa.record_batch(
            [tile, shingles, np.bincount(inverse), mark_xor], schema=schema
        )


def rarest_buckets(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Prefix-filter each set: emit the buckets with enough shingles remaining to match, and the maximum partner size.

    A tile has two kinds of rows: its sets (node, shingles), and their shingles that occur in more than
    one set (shingle, holders, bucket).
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    for tile in _iter_tiles(batches):
        sets = tile.filter(tile["node"].is_valid())
        shared = tile.filter(tile["node"].is_null())
        if not len(shared):
            continue
        shared = shared.sort_by([("holders", "descending"), ("bucket", "ascending")])
        buckets = shared["bucket"].dictionary_encode()
        ranks = buckets.indices.take(
            pc.index_in(sets["shingles"].flatten(), shared["shingle"])
        )
        parent_rows = (
            pc.list_parent_indices(sets["shingles"]).filter(ranks.is_valid()).to_numpy()
        )
        keys, counts = np.unique(
            parent_rows * len(shared) + ranks.drop_null().to_numpy(), return_counts=True
        )
        row, rank = np.divmod(keys, len(shared))
        remaining = np.cumsum(counts) - np.searchsorted(parent_rows, row)
        size = pc.list_value_length(sets["shingles"]).to_numpy().astype(np.int64)[row]
        max_size = remaining * (numerator + denominator) // numerator - size
        result = pa.record_batch(
            [sets["node"].take(row), size, buckets.dictionary.take(rank), max_size],
            schema=schema,
        )
        yield result.filter(pa.array(max_size * denominator >= size * numerator))


def _find_similar_pairs(batch: pa.RecordBatch, threshold: Fraction) -> list[np.ndarray]:
    """Return row indices a and b and the sketch distance of close pairs on opposite sides of the same tile.

    Pairs that are already connected are skipped. Two sketches are compared at the length of the shorter one.
    """
    tile, side, label, size = (
        batch[name].to_numpy() for name in ("tile", "side", "label", "n_shingles")
    )
    lengths = 8 * pc.binary_length(batch["sketch"]).to_numpy()
    folded_by_length = []
    for num_bits in np.unique(lengths).tolist():
        mask = lengths >= num_bits
        sketches = b"".join(
            fold_sketch(sketch, num_bits)
            for sketch in batch["sketch"].filter(mask).to_pylist()
        )
        folded_by_length.append(
            (
                num_bits,
                np.cumsum(mask) - 1,
                np.frombuffer(sketches, np.uint64).reshape(-1, num_bits // 64),
            )
        )
    tile_end = np.searchsorted(tile, tile, side="right")
    rows, pairs = np.arange(len(tile)), []
    for offset in count(1):
        rows = rows[rows + offset < tile_end[rows]]
        candidates = rows[
            (side[rows] + side[rows + offset] == 0)
            & (label[rows] != label[rows + offset])
        ]
        min_lengths = np.minimum(lengths[candidates], lengths[candidates + offset])
        for num_bits, positions, folded in folded_by_length:
            a = candidates[min_lengths == num_bits]
            b = a + offset
            hamming = np.bitwise_count(folded[positions[a]] ^ folded[positions[b]]).sum(
                axis=1
            )
            is_close = hamming <= max_hamming_distance(
                size[a], size[b], threshold, num_bits
            )
            pairs.append(
                (a[is_close], b[is_close], (hamming / (size[a] + size[b]))[is_close])
            )
        if not len(rows):
            return [np.concatenate(column) for column in zip(*pairs)]


def screen_tiles(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    threshold: Fraction,
    exhaustive: bool,
) -> Iterator[pa.RecordBatch]:
    """Emit node pairs with close sketches: all if ``exhaustive``, else each row's smallest and closest partners."""
    for batch in _rebatch_by_tile(batches):
        tile, node, size = (
            batch[name].to_numpy() for name in ("tile", "node", "n_shingles")
        )
        a, b, distance = _find_similar_pairs(batch, threshold)
        if not exhaustive:
            a, b, distance = (
                np.concatenate([a, b]),
                np.concatenate([b, a]),
                np.tile(distance, 2),
            )
            orders = np.lexsort([node[b], size[b], a]), np.lexsort(
                [node[b], distance, a]
            )
            best = np.union1d(
                *(order[np.diff(a[order], prepend=-1) > 0] for order in orders)
            )
            a, b, distance = a[best], b[best], distance[best]
        yield pa.record_batch(
            [tile[a], node[a], node[b], size[b], distance], schema=schema
        )


def _build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def confirm_tiles(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    width: int,
    threshold: Fraction,
) -> Iterator[pa.RecordBatch]:
    """Verify the partners in sorted (tile, node, partners, text) rows by exact Jaccard similarity of their shingles."""

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    def iter_verified_partners() -> Iterator[tuple[int, list[int]]]:
        for _, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            texts_by_node, candidates = {}, {}
            for _, node, partners, text in rows:
                texts_by_node.setdefault(node, set()).add(text)
                candidates[node] = partners
            sets = {
                node: [_build_shingle_set(text, width) for text in texts]
                for node, texts in texts_by_node.items()
            }
            for a, partners in candidates.items():
                yield a, [
                    b
                    for b in partners
                    if any(is_similar(*pair) for pair in product(sets[a], sets[b]))
                ]

    return rows_to_batches(iter_verified_partners(), schema)

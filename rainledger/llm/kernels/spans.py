"""Match texts against a suffix automaton of templates, and chain the matches into spans."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainledger.llm.kernels.automaton import SuffixAutomaton
from rainledger.llm.kernels.batches import IS_ALPHANUMERIC, slice_batches, split_words


class MatchChain(NamedTuple):
    """Matches that occur in the same order in a text and a template. ``at`` is the end position in the template."""

    last: int
    at: int
    first: int
    covered: int


class TemplateMatcher:
    """Finds templates by their seeds: n-grams of ``min_match`` words, or the whole template if it is exact."""

    def __init__(
        self, templates: Sequence[tuple[str, bool, Sequence[str]]], min_match: int
    ):
        """Index templates given as (text, whether it must match exactly, required identifying phrases)."""
        texts = [text for body, _, names in templates for text in (body, *names)]
        words, bounds = split_words(
            pc.ascii_lower(pa.array(texts, pa.string())), IS_ALPHANUMERIC
        )
        words = words.dictionary_encode()
        encoded = {
            text: words.indices[start:stop].to_pylist()
            for text, (start, stop) in zip(texts, pairwise(bounds))
        }
        if not all(encoded.values()):
            raise ValueError(
                "Every template, and every name of one, needs at least one word."
            )
        sequences = [encoded[spec[0]] for spec in templates]
        exact = [spec[1] for spec in templates]
        self._names = [[encoded[name] for name in names] for _, _, names in templates]
        self.vocabulary = words.dictionary
        self.exact = exact
        self.lengths = list(map(len, sequences))
        self._automaton = SuffixAutomaton(sequences)
        # Seed length -> automaton state -> (template ID, end position) for each occurrence of the seed.
        self._seeds: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for template_id, sequence in enumerate(sequences):
            width = (
                len(sequence) if exact[template_id] else min(min_match, len(sequence))
            )
            for pos, (state, length) in enumerate(
                self._automaton.matching_statistics(sequence)
            ):
                if length >= width:
                    seed = self._automaton.suffix_state(state, width)
                    self._seeds.setdefault(width, {}).setdefault(seed, []).append(
                        (template_id, pos)
                    )
        self.shortest = min(self._seeds, default=1)

    def is_named(self, template_id: int, tokens: np.ndarray) -> bool:
        """Return whether the tokens contain all of the template's identifying phrases."""
        return all(
            any(
                tokens[pos : pos + len(name)].tolist() == name
                for pos in np.flatnonzero(tokens == name[0])
            )
            for name in self._names[template_id]
        )

    def matches(
        self, tokens: list[int], offset: int
    ) -> Iterator[tuple[int, MatchChain]]:
        """Yield (template ID, maximal match) pairs for tokens that start at word ``offset`` of their text."""
        starts: dict[tuple[int, int, int], int] = {}
        for last, (state, length) in enumerate(
            self._automaton.matching_statistics(tokens), offset
        ):
            if length < self.shortest:
                continue
            for width, occurrences in self._seeds.items():
                if length >= width:
                    for template_id, pos in occurrences.get(
                        self._automaton.suffix_state(state, width), ()
                    ):
                        starts[template_id, last, pos] = starts.pop(
                            (template_id, last - 1, pos - 1), last - width + 1
                        )
        for (template_id, last, pos), first in starts.items():
            yield template_id, MatchChain(last, pos, first, last - first + 1)


def chain_matches(matches: list[MatchChain], max_gap: int) -> list[MatchChain]:
    """For each match of a single template, return the chain ending in it that covers the most words."""
    chains: list[MatchChain] = []
    for match in sorted(matches):
        best = match
        for previous in reversed(chains):
            if match.first - previous.last > max_gap + 1:
                break
            gain = min(
                match.covered, match.last - previous.last, match.at - previous.at
            )
            if gain > 0 and previous.covered + gain > best.covered:
                best = match._replace(
                    first=previous.first, covered=previous.covered + gain
                )
        chains.append(best)
    return chains


def _select_spans(
    matcher: TemplateMatcher,
    tokens: np.ndarray,
    matches: dict[int, list[MatchChain]],
    max_gap: int,
    min_coverage: float,
) -> list[tuple[int, int, int, float]]:
    """Return all matches of exact templates, plus non-overlapping chains chosen greedily by words covered."""
    spans, candidates = [], []
    for template_id, template_matches in matches.items():
        if matcher.exact[template_id]:
            spans += [
                (match.first, match.last, template_id, 1.0)
                for match in template_matches
            ]
            continue
        for chain in chain_matches(template_matches, max_gap):
            coverage = chain.covered / matcher.lengths[template_id]
            if coverage >= min_coverage and matcher.is_named(
                template_id, tokens[chain.first : chain.last + 1]
            ):
                candidates.append(
                    (-chain.covered, -coverage, chain.first, chain.last, template_id)
                )
    used_positions: set[int] = set()
    for _, neg_coverage, first, last, template_id in sorted(candidates):
        if used_positions.isdisjoint(positions := range(first, last + 1)):
            used_positions.update(positions)
            spans.append((first, last, template_id, -neg_coverage))
    return sorted(spans)


def find_spans(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    matcher: TemplateMatcher,
    max_gap: int,
    min_coverage: float,
) -> Iterator[pa.RecordBatch]:
    """Map (doc_id, text) rows to each document's word count and (first, last, template, coverage) spans."""
    for batch in slice_batches(batches, "text"):
        words, bounds = split_words(pc.ascii_lower(batch["text"]), IS_ALPHANUMERIC)
        tokens = pc.index_in(words, matcher.vocabulary).fill_null(-1).to_numpy()
        spans = []
        for start, stop in pairwise(bounds):
            doc_tokens = tokens[start:stop]
            matches = defaultdict(list)
            # An out-of-vocabulary word resets the automaton, so only scan long enough runs of known words.
            runs = np.flatnonzero(
                np.diff(doc_tokens >= 0, prepend=False, append=False)
            ).reshape(-1, 2)
            for run_start, run_end in runs[
                runs[:, 1] - runs[:, 0] >= matcher.shortest
            ].tolist():
                for template_id, match in matcher.matches(
                    doc_tokens[run_start:run_end].tolist(), run_start
                ):
                    matches[template_id].append(match)
            spans.append(
                _select_spans(matcher, doc_tokens, matches, max_gap, min_coverage)
            )
        yield pa.record_batch([batch["doc_id"], np.diff(bounds), spans], schema=schema)

"""A generalised suffix automaton (Blumer et al., 1985) over sequences of token ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton that accepts every substring of the input sequences, using at most two states per token."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._edges: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def _new_state(
        self, max_length: int, suffix_link: int, edges: dict[int, int]
    ) -> int:
        self._edges.append(edges)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._edges) - 1

    def _solid_target(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self._edges[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._link[target], dict(self._edges[target])
        )
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(token) == target:
            self._edges[state][token] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self._edges[state]:
            return self._solid_target(state, token)
        new_state = self._new_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._edges[state]:
            self._edges[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        edges = self._edges
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state and token not in edges[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in edges[state]:
                state, length = edges[state][token], length + 1
            yield state, length

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` tokens of a match, which must be at least that long."""
        while self._longest[self._link[state]] >= length:
            state = self._link[state]
        return state

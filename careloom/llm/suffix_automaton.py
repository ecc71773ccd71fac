"""A generalised suffix automaton (Blumer et al., 1987) that indexes the substrings of multiple token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens ending at ``end`` in the stream and ``source_end`` in ``source`` (both exclusive)."""

    source: int
    end: int
    source_end: int
    length: int


class SuffixAutomaton:
    """A substring index whose states group substrings with the same end positions. State 0 is the empty string."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for source, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state:
                    self._ends[state].append((source, end))
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each token, yield the state and length of the stream's longest suffix found in any indexed sequence."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[int], min_length: int, offset: int = 0
    ) -> list[Match]:
        """Return the maximal exact matches of at least ``min_length`` tokens in a stream starting at ``offset``."""
        by_start = {}
        for end, (state, length) in enumerate(
            self.matching_statistics(tokens), offset + 1
        ):
            seen = set()
            # Follow suffix links to find positions where only a shorter suffix matches.
            while length >= min_length:
                for source, source_end in set(self._ends[state]) - seen:
                    by_start[source, end - length, source_end - length] = Match(
                        source, end, source_end, length
                    )
                seen.update(self._ends[state])
                state = self._link[state]
                length = self._longest[state]
        return list(by_start.values())

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning a state if needed."""
        successor = self._moves[state][token]
        if self._longest[successor] == self._longest[state] + 1:
            return successor
        clone = self._add_state(
            self._longest[state] + 1,
            self._link[successor],
            dict(self._moves[successor]),
        )
        self._link[successor] = clone
        while state >= 0 and self._moves[state].get(token) == successor:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

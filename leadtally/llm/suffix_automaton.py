"""Suffix automaton for matching substrings of a reference sequence (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state tables of transitions, suffix links, longest string lengths and first-occurrence end positions."""

    moves: list[dict[Hashable, int]]
    link: list[int]
    length: list[int]
    first_ends: list[int]

    @classmethod
    def of(cls, reference: Iterable[Hashable]) -> "SuffixAutomaton":
        """Build the automaton incrementally, in linear time and with fewer than two states per symbol."""
        transitions = [{}]
        link = [-1]
        length = [0]
        first_ends = [-1]
        last_state = 0
        for position, symbol in enumerate(reference):
            state, last_state = last_state, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(position + 1)
            first_ends.append(position)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last_state
                state = link[state]
            if state < 0:
                continue

            target = link[last_state] = transitions[state][symbol]
            if length[target] > length[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                link.append(link[target])
                length.append(length[state] + 1)
                first_ends.append(first_ends[target])
                link[target] = link[last_state] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = link[state]
        return cls(transitions, link, length, first_ends)

    def matching_statistics(
        self, symbols: Iterable[Hashable], max_length: int
    ) -> tuple[list[int], list[int]]:
        """Return the length of the longest match ending at each symbol and its first end position in the reference.

        Matches are capped at the last ``max_length`` symbols, as a longer match may first occur later than its suffix.
        """
        transitions, link, length, first_ends = self
        lengths, ends = [], []
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if state := transitions[state].get(symbol, 0):
                match_length += 1
            if match_length > max_length:
                match_length = max_length
                if length[link[state]] >= max_length:
                    state = link[state]
            lengths.append(match_length)
            ends.append(first_ends[state])
        return lengths, ends

"""Generalised suffix automaton (Blumer et al., 1985) for substring search in multiple sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A substring index in which each state represents substrings with the same end positions.

    Attributes:
        places: End positions for each state, as (sequence index, exclusive end offset) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_idx, sequence in enumerate(sequences):
            for end, state, _ in self.matching_statistics(sequence):
                while state > 0:
                    self.places[state].append((sequence_idx, end))
                    state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (exclusive end, state, length) for the longest match ending at each known token."""
        transitions = self._moves
        vocabulary = self._moves[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = self._links[state]
                length = self._lengths[state]
            state = transitions[state][token]
            length = length + 1
            yield end, state, length

    def suffixes(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (state, length) for a match, then follow its suffix links down to `min_length`."""
        while length >= max(min_length, 1):
            yield state, length
            state = self._links[state]
            length = self._lengths[state]

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._lengths[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest string is `state`'s plus `token`, cloning if necessary."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

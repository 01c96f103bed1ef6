"""Generalised suffix automaton: the minimal automaton matching all substrings of a set of sequences.

Based on Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985). It has
fewer than two states per token. Each state represents a set of token substrings, all suffixes of
the longest one. Its suffix link (`link`) points to the state of the next shorter suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """State 0 is the empty string. `longest` holds the length of each state's longest substring."""

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = match_length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def nearest(self, targets: Iterable[int]) -> list[int]:
        """Return each state's nearest target along suffix links (itself included), or 0 if none."""
        nearest_target = [0] * len(self.link)
        targets = set(targets)
        for state in sorted(
            range(1, len(nearest_target)), key=self.longest.__getitem__
        ):
            nearest_target[state] = (
                state if state in targets else nearest_target[self.link[state]]
            )
        return nearest_target

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add({}, self.longest[state] + 1, 0)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` followed by `token`.

        Clones the transition's target state if needed.
        """
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.longest[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.link) - 1

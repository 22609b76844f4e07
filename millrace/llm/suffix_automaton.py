"""A generalized suffix automaton: the minimal automaton that accepts every substring of a set of token sequences."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online in linear time.

    Each state represents the substrings with the same end positions. The longest has ``length[state]`` tokens, and
    ``link[state]`` is the suffix link. A state and a length therefore uniquely identify a substring.

    See Blumer et al., "The smallest automaton recognizing the subwords of a text".
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _add_state(self, length: int, suffix_link: int, transitions: dict) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.link) - 1

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        self.link[target] = clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self.length[state] + 1, ROOT, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def stream(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = match_length = ROOT
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                match_length = self.length[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                match_length = match_length + 1
            yield state, match_length


class WindowMatcher:
    """Matches sliding windows of the given sequences against a token stream. Each sequence has its own window width."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]], widths: Sequence[int]):
        self.automaton = automaton = SuffixAutomaton(sequences)
        self.owners: dict[tuple[int, int], list[int]] = defaultdict(list)
        self._widths: dict[int, list[int]] = defaultdict(list)
        for sequence_index, (sequence, width) in enumerate(zip(sequences, widths)):
            state = ROOT
            for prefix_length, token in enumerate(sequence, 1):
                state = automaton.moves[state][token]
                while automaton.length[automaton.link[state]] >= width:
                    state = automaton.link[state]
                if prefix_length >= width:
                    self.owners[state, width].append(sequence_index)
        for state, width in self.owners:
            self._widths[state].append(width)

        # Map each state to the nearest state in its suffix link chain (including itself) at which a window ends.
        self._nearest = [ROOT] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            self._nearest[state] = (
                state if state in self._widths else self._nearest[automaton.link[state]]
            )

    def find(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield each matched window's end offset, the length of the longest match ending there, and its `owners` key."""
        for end, (state, match_length) in enumerate(self.automaton.stream(tokens), 1):
            while (state := self._nearest[state]) != ROOT:
                yield from (
                    (end, match_length, (state, width))
                    for width in self._widths[state]
                    if width <= match_length
                )
                state = self.automaton.link[state]

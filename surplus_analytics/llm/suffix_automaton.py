"""Suffix automaton over sequences of hashable words, with occurrence counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Every run of words of the added sequences, and how often each occurs in them."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]

    def _state(self, length: int, steps: dict, link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.link) - 1

    def _split(self, before: int, word, state: int) -> int:
        """The state for the longest run that reaches ``state`` from ``before``."""
        if self.length[state] == self.length[before] + 1:
            return state
        copy = self._state(self.length[before] + 1, dict(self.steps[state]), self.link[state])
        self.link[state] = copy
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = copy
            before = self.link[before]
        return copy

    def add(self, words: Iterable, times: int = 1) -> None:
        """Add a sequence that occurs ``times`` times."""
        last = 0
        for word in words:
            known = self.steps[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
            else:
                new = self._state(self.length[last] + 1, {}, 0)
                before = last
                while before >= 0 and word not in self.steps[before]:
                    self.steps[before][word] = new
                    before = self.link[before]
                if before >= 0:
                    self.link[new] = self._split(before, word, self.steps[before][word])
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Sum up the counts; call once, after the last ``add``."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def occurrences(self, words: Sequence, window: int) -> Iterator[int]:
        """How often each run of ``window`` words of an added sequence occurs, from left to right."""
        state = 0
        for at, word in enumerate(words, 1):
            state = self.steps[state][word]
            while self.length[self.link[state]] >= window:
                state = self.link[state]
            if at >= window:
                yield self.count[state]

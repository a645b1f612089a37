"""Probabilistic automata learned from example strings by merging compatible prefix-tree states (ALERGIA).

The examples are put into a prefix tree that counts how often each symbol
follows and how often strings end. States whose futures look alike under
Hoeffding's bound are merged (Carrasco and Oncina, ICGI 1994), which turns the
tree into an automaton that gives a probability to strings it has never seen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence


class FormatAutomaton:
    """States by number with counts of visits, endings and next symbols; state 0 is the start."""

    def __init__(self, strings: Iterable[Sequence[str]], confidence: float = 0.05) -> None:
        self.visits, self.endings = [0], [0]
        self.following: list[Counter[str]] = [Counter()]
        self.next_state: list[dict[str, int]] = [{}]
        for string in strings:
            self._add(string)
        self._spread = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge()

    def _add(self, string: Sequence[str]) -> None:
        state = 0
        self.visits[0] += 1
        for symbol in string:
            self.following[state][symbol] += 1
            if symbol not in self.next_state[state]:
                self.next_state[state][symbol] = len(self.visits)
                self.visits.append(0)
                self.endings.append(0)
                self.following.append(Counter())
                self.next_state.append({})
            state = self.next_state[state][symbol]
            self.visits[state] += 1
        self.endings[state] += 1

    def _differ(self, count_a: int, total_a: int, count_b: int, total_b: int) -> bool:
        bound = self._spread * (1 / math.sqrt(total_a) + 1 / math.sqrt(total_b))
        return abs(count_a / total_a - count_b / total_b) > bound

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them have similar shares of endings and symbols."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if self._differ(self.endings[a], self.visits[a], self.endings[b], self.visits[b]):
                return False
            for symbol in self.following[a].keys() | self.following[b].keys():
                if self._differ(self.following[a][symbol], self.visits[a], self.following[b][symbol], self.visits[b]):
                    return False
                if symbol in self.next_state[a] and symbol in self.next_state[b]:
                    pairs.append((self.next_state[a][symbol], self.next_state[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of a tree state, and of all below it, to another state."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.visits[into] += self.visits[state]
            self.endings[into] += self.endings[state]
            self.following[into] += self.following[state]
            for symbol, child in self.next_state[state].items():
                if symbol in self.next_state[into]:
                    pairs.append((self.next_state[into][symbol], child))
                else:
                    self.next_state[into][symbol] = child

    def _merge(self) -> None:
        """Settle states outwards from the start: each is merged with a settled one, or settled itself."""
        settled = [0]
        at = 0
        while at < len(settled):
            parent = settled[at]
            for symbol in sorted(self.next_state[parent]):
                child = self.next_state[parent][symbol]
                if child in settled:
                    continue
                twin = next((state for state in settled if self._compatible(state, child)), None)
                if twin is None:
                    settled.append(child)
                else:
                    self.next_state[parent][symbol] = twin
                    self._fold(twin, child)
                    at = -1  # folding may have given any settled state a new child
                    break
            at += 1

    def score(self, string: Sequence[str]) -> float:
        """Mean natural log likelihood of each symbol and of the ending; minus infinity for an unknown format."""
        state, total = 0, 0.0
        for symbol in string:
            if symbol not in self.next_state[state]:
                return -math.inf
            total += math.log(self.following[state][symbol] / self.visits[state])
            state = self.next_state[state][symbol]
        if not self.endings[state]:
            return -math.inf
        return (total + math.log(self.endings[state] / self.visits[state])) / (len(string) + 1)

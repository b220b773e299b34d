"""Probabilistic automata for string formats, inferred from examples by state merging.

The examples form a prefix tree whose states count how often they are reached,
left by each character, and ended in.  States are merged where these shares lie
within Hoeffding bounds of each other, down to all their successors.  A fixed
prefix stays a chain of states; a random part becomes a loop.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict


def _kind(c: str) -> str:
    """Characters that can stand for each other where the examples are too few to have all."""
    return "0" if c.isdigit() else "a" if c in "abcdef" else "g" if c.islower() else "A" if c.isupper() else c


class Format:
    """``tolerance`` is the chance that the bounds keep equal states apart."""

    def __init__(self, examples: list[str], tolerance: float = 0.01) -> None:
        self.ends: list[int] = [0]
        self.uses: list[Counter[str]] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for text in examples:
            state = 0
            for c in text:
                self.uses[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.ends.append(0)
                    self.uses.append(Counter())
                    self.next.append({})
                state = self.next[state][c]
            self.ends[state] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / tolerance))
        self._merge()
        self._by_kind = [self._kinds(s) for s in range(len(self.next))]

    def _reached(self, state: int) -> int:
        return self.ends[state] + self.uses[state].total()

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._reached(a), self._reached(b)
            gap = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > gap:
                return False
            for c in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a][c] / n - self.uses[b][c] / m) > gap:
                    return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a state, which is the root of a tree, and all below it to another state."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.ends[into] += self.ends[state]
            self.uses[into] += self.uses[state]
            for c, below in self.next[state].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], below))
                else:
                    self.next[into][c] = below

    def _merge(self) -> None:
        settled = [0]
        while True:
            known = set(settled)
            edge = [(-self._reached(below), below, state, c) for state in settled for c, below in self.next[state].items() if below not in known]
            if not edge:
                return
            _, below, state, c = min(edge)
            for other in settled:
                if self._alike(other, below):
                    self.next[state][c] = other
                    self._fold(other, below)
                    break
            else:
                settled.append(below)

    def _kinds(self, state: int) -> dict[str, tuple[int, int, int]]:
        """For each kind of character: times used, distinct characters, and the commonest successor."""
        groups: dict[str, list[str]] = defaultdict(list)
        for c in self.uses[state]:
            groups[_kind(c)].append(c)
        return {k: (sum(self.uses[state][c] for c in cs), len(cs), self.next[state][max(cs, key=lambda c: (self.uses[state][c], c))]) for k, cs in groups.items()}

    def likelihood(self, text: str) -> float:
        """Average log probability of a character of ``text``.

        Half of a state's probability goes by character, most of the rest by
        kind of character, and a little to any character.
        """
        state, total = 0, 0.0
        for c in text:
            n, uses = self._reached(state), self.uses[state]
            of_kind, distinct, common = self._by_kind[state].get(_kind(c), (0, 1, state))
            total += math.log(0.5 * uses[c] / n + 0.45 * of_kind / n / max(distinct, 6) + 0.05 / 70 if n else 1 / 70)
            state = self.next[state].get(c, common)
        return total / max(1, len(text))

"""Probabilistic automata inferred from example strings by merging states.

The examples form a prefix tree with counts.  From the root on, each further state is merged with the
first accepted state whose frequencies agree with its own within the Hoeffding bound, also in all states
that follow; if none does, it is accepted as a state of its own.  Random parts of a format thereby turn
into loops, and fixed parts stay.
"""

from __future__ import annotations

import math

#: Characters that formats treat alike: hexadecimal and other letters in either case, and digits.
CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"]
CLASS_OF = {c: (k, len(chars)) for k, chars in enumerate(CLASSES) for c in chars}


def symbols(text: str) -> list[tuple[object, int]]:
    """Each character's class with the class's size; other characters stand for themselves."""
    return [CLASS_OF.get(c, (c, 1)) for c in text]


class FormatAutomaton:
    """How likely strings of one format are, character by character."""

    #: The probability of a character that no example has at its place.
    UNSEEN = 1e-4

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        #: Per state: strings that reach it, strings that end there, and [next state, strings] by symbol.
        self.seen, self.ended, self.edges = [len(examples)], [0], [{}]
        for text in examples:
            at = 0
            for symbol, _ in symbols(text):
                edge = self.edges[at].setdefault(symbol, [len(self.edges), 0])
                edge[1] += 1
                at = edge[0]
                if at == len(self.edges):
                    self.seen.append(0)
                    self.ended.append(0)
                    self.edges.append({})
                self.seen[at] += 1
            self.ended[at] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        accepted = {0: None}
        while edge := next((e for a in accepted for e in self.edges[a].values() if e[0] not in accepted), None):
            same = next((a for a in accepted if self._agree(a, edge[0])), None)
            if same is None:
                accepted[edge[0]] = None
            else:
                state, edge[0] = edge[0], same
                self._fold(same, state)

    def _differ(self, k: int, n: int, j: int, m: int) -> bool:
        return abs(k / n - j / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _agree(self, a: int, b: int) -> bool:
        """Whether two states are alike; ``b`` is the root of a tree, so this ends."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for symbol in self.edges[a].keys() | self.edges[b].keys():
                x, y = self.edges[a].get(symbol, (None, 0)), self.edges[b].get(symbol, (None, 0))
                if self._differ(x[1], n, y[1], m):
                    return False
                if x[1] and y[1]:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ended[a] += self.ended[b]
            for symbol, (state, n) in self.edges[b].items():
                if edge := self.edges[a].get(symbol):
                    edge[1] += n
                    pairs.append((edge[0], state))
                else:
                    self.edges[a][symbol] = [state, n]

    def score(self, text: str) -> float:
        """The mean binary logarithm of the probability of each character; higher is likelier."""
        at, total = 0, 0.0
        for symbol, size in symbols(text):
            edge = self.edges[at].get(symbol)
            total += math.log2(edge[1] / self.seen[at] if edge else self.UNSEEN) - math.log2(size)
            at = edge[0] if edge else at
        return total / max(1, len(text))

"""Finding and removing benchmark passages in training text.

The benchmark items, as sequences of normalised words, go into a generalised suffix automaton.
Each document streams through it: the automaton always knows the longest passage of any item that ends
at the current word, and that its state stands for.  A document word is hit when it lies in an
occurrence of an item's window of consecutive words.  Words that no item has can't belong to one, so
only runs of known words enter the automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.common import written

#: A-Z in lower case; digits, a-z and all bytes beyond ASCII stay; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOUND = "n_words long, spans array<array<int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class PassageAutomaton:
    """Suffix automaton of several word sequences that reports occurrences of their windows."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.shortest = min((min(window, len(codes)) for _, codes in coded), default=window)
        self._label(coded)

    def _extend(self, last: int, code: int) -> int:
        target = self.next[last].get(code)
        if target is not None and self.length[target] == self.length[last] + 1:
            return target
        if target is not None:
            return self._split(last, code, target)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and code not in self.next[at]:
            self.next[at][code] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][code]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, code, target)
        return new

    def _split(self, at: int, code: int, target: int) -> int:
        """Give the shorter passages of a state, which now also end elsewhere, their own state."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1)
        self.link[target] = copy
        while at >= 0 and self.next[at].get(code) == target:
            self.next[at][code] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _label(self, coded: list[tuple[str, list[int]]]) -> None:
        """Note at each state the windows that end there: their lengths and items."""
        windows: dict[int, dict[int, set[str]]] = {}
        for item, codes in coded:
            size = min(self.window, len(codes))
            state = length = 0
            for code in codes:
                state, length = self.next[state][code], length + 1
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    windows.setdefault(state, {}).setdefault(size, set()).add(item)
                    length = min(length, self.length[state])
        #: For each state, all windows that are suffixes of its passages, the longest first.
        self.windows: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple((size, frozenset(found)) for size, found in sorted(windows.get(state, {}).items(), reverse=True))
            self.windows[state] = own + self.windows[self.link[state]]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """The merged spans (end exclusive) that windows cover, and the items they come from."""
        known = np.fromiter(map(self.vocabulary.__contains__, words), bool, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, known, False].astype(np.int8)))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start < self.shortest:
                continue
            state = length = 0
            for at in range(start, end):
                code = self.vocabulary[words[at]]
                while state and code not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state].get(code, 0)
                length = length + 1 if state else 0
                for size, found in self.windows[state]:
                    if size <= length:
                        items |= found
                        from_ = at + 1 - size
                        while spans and spans[-1][1] >= from_:
                            from_ = min(from_, spans.pop()[0])
                        spans.append((from_, at + 1))
        return spans, sorted(items)


def item_blocks(items: DataFrame, item_id: str, text: str, max_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about ``max_words`` words, so that each automaton has a bounded size.

    Without any items there is one empty block.
    """
    block, size, blocks = [], 0, 0
    for row in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        words = words_of(row[1]) if row[0] is not None else []
        if block and size + len(words) > max_words:
            yield block
            block, size, blocks = [], 0, blocks + 1
        if words:
            block.append((row[0], words))
            size += len(words)
    if block or not blocks:
        yield block


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def _scanner(automaton):
    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        passages = automaton.value
        for batch in batches:
            rows = []
            for text, spans, items in zip(*batch, strict=True):
                words = words_of(text)
                new_spans, new_items = passages.scan(words)
                if len(spans):
                    new_spans = _merged([*new_spans, *((int(a), int(b)) for a, b in spans)])
                    new_items = sorted({*new_items, *items})
                rows.append((len(words), [[*x] for x in new_spans], new_items))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def with_benchmark_spans(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str,
                         to: str = "benchmark", window: int = 10, block_words: int = 100_000) -> DataFrame:
    """Add a struct ``to``: ``n_words``, the ``spans`` of words that items cover, and the ``items``.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.  Spans
    are merged pairs of word numbers from 0, the end exclusive; item ids are distinct and sorted as
    strings.  A null text has no words, and items without words or id match nothing.  Larger benchmarks
    are taken in blocks of ``block_words`` words, each of which meets all documents.
    """
    spans, found = F.array().cast("array<array<int>>"), F.array().cast("array<string>")
    for number, block in enumerate(item_blocks(items, item_id, item_text, block_words)):
        automaton = docs.sparkSession.sparkContext.broadcast(PassageAutomaton(block, window))
        docs = written(docs, "benchmark-block") if number else docs
        docs = docs.withColumn(to, _scanner(automaton)(F.col(text), spans, found))
        spans, found = F.col(to).spans, F.col(to).items
    return docs


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def one(text: str, cuts: list) -> str:
        data = text.encode()
        places = [m.span() for m in WORD.finditer(data)]
        kept, at = [], 0
        for start, end in cuts:
            kept.append(data[at:places[start][0]])
            at = places[end - 1][1]
        return b"".join([*kept, data[at:]]).decode()

    return pd.Series([one(*x) if len(x[1]) else x[0] for x in zip(texts, spans, strict=True)], dtype=object)


def without_benchmark_spans(docs: DataFrame, text: str, found: str = "benchmark", min_span: int = 10,
                            max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts and drop documents that mostly consist of them.

    Spans of ``min_span`` words or more are cut, from their first word to their last.  If all spans
    cover more than ``max_coverage`` of a text's words, the document goes.  Other texts stay as they are.
    """
    spans = F.col(found).spans
    hit = F.aggregate(spans, F.lit(0), lambda total, x: total + x[1] - x[0])
    long = F.filter(spans, lambda x: x[1] - x[0] >= min_span)
    docs = docs.where(hit <= F.col(found).n_words * F.lit(max_coverage))
    return docs.withColumn(text, F.when(F.size(long) == 0, F.col(text)).otherwise(F.pandas_udf(_cut, "string")(F.col(text), long)))

"""Encoding texts as byte-pair ids with word ends, and decoding them.

The ranks of a word's adjacent pairs are the leaves of a segment tree of minima.  Its root is the
leftmost pair of the lowest rank, which is merged; the merge changes three leaves, and each of them is
updated along its path to the root.  This goes on until the root holds no mergeable pair, so a word of n
symbols takes n log n steps, however long it is.  The trees of many new words are kept side by side in NumPy
arrays and make one merge each at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodcast.llm.common import WordIds, numbered, text_groups

WORD_END = "</w>"
#: The tokenizer's character for the byte 0.
ZERO = "Ā"
NEVER = 2**63 - 1
#: How the tokenizer splits lower-case printable ASCII without white space, here in lines.
ASCII_WORDS = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9\n]+")
#: Longer words are merged one at a time: side by side, few others would still be at work beside them.
LONG_WORD = 100
#: Nodes of segment trees that are in memory at a time.
FOREST = 4_000_000


class PairMerges:
    """The merge table of a byte-level tokenizer with word ends that drops white space.

    The library normalizes and splits texts; ASCII needs no more than lower case and a pattern for that.
    """

    def __init__(self, model: str):
        settings = json.loads(model)
        self.tokenizer = Tokenizer.from_str(model)
        ids, self.size = settings["model"]["vocab"], len(settings["model"]["vocab"])
        if settings["decoder"] or settings["model"]["end_of_word_suffix"] != WORD_END or any(x["normalized"] for x in settings["added_tokens"]):
            raise ValueError("only models with word ends, without a decoder and with plain special tokens are supported")
        merges = sorted((ids[a] * self.size + ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(settings["model"]["merges"]))
        self.pair_keys, self.pair_ranks, self.pair_merged = np.array(merges, np.int64).T.copy()
        characters = [x for x in ids if len(x) == 1]
        self.inner, self.last = np.full((2, max(map(ord, characters)) + 1), -1, np.int64)
        for x in characters:
            self.inner[ord(x)], self.last[ord(x)] = ids[x], ids[x + WORD_END]
        self.special = {x["content"].encode(): x["id"] for x in settings["added_tokens"]}
        self.specials = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")")
        names = ids | {x["content"]: x["id"] for x in settings["added_tokens"]}
        surface = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            surface[i] = name.encode() + b" "
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array([len(x) for x in surface])
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        self.chunks = WordIds(self._encode_chunks)

    def _merged(self, symbols: np.ndarray, leaves: int) -> None:
        """Merge the pairs of all words, one in each row of ``symbols``, in place.

        A row has a -1 before its word, and -1 fills it up to ``leaves + 1`` columns; merged symbols become -1.
        """
        words, width = symbols.shape
        tree, merged = np.full((words, 2 * leaves), NEVER), np.zeros((words, leaves), np.int64)
        after = np.tile(np.arange(1, width + 1), (words, 1))
        before = after - 2
        symbols, tree, merged, after, before = (x.reshape(-1) for x in (symbols, tree, merged, after, before))

        def rank(row: np.ndarray, leaf: np.ndarray) -> None:
            left, right = symbols[row * width + leaf], symbols[row * width + after[row * width + leaf]]
            key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            tree[row * 2 * leaves + leaves + leaf] = np.where(self.pair_keys[at] == key, self.pair_ranks[at] * leaves + leaf, NEVER)
            merged[row * leaves + leaf] = self.pair_merged[at]

        def update(row: np.ndarray, node: np.ndarray) -> None:
            row = row * 2 * leaves
            tree[row + node] = np.minimum(tree[row + 2 * node], tree[row + 2 * node + 1])

        row = np.arange(words)
        rank(np.repeat(row, leaves), np.tile(np.arange(leaves), words))
        level = leaves // 2
        while level:
            update(np.repeat(row, level), np.tile(np.arange(level, 2 * level), words))
            level //= 2
        while True:
            root = tree[row * 2 * leaves + 1]
            row, root = row[root < NEVER], root[root < NEVER]
            if not len(row):
                return
            start, at = row * width, root % leaves
            gone = after[start + at]
            then = after[start + gone]
            symbols[start + at], symbols[start + gone] = merged[row * leaves + at], -1
            after[start + at], before[start + then] = then, at
            rows, node = np.tile(row, 3), np.concatenate([before[start + at], at, gone])
            rank(rows, node)
            node = (node + leaves) // 2
            while node[0]:
                update(rows, node)
                node = node // 2

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pair_keys.tolist(), zip(self.pair_ranks.tolist(), self.pair_merged.tolist(), strict=True), strict=True))

    def _merged_alone(self, symbols: list[int]) -> list[int]:
        """Merge the pairs of one word with a tree of its own."""
        pairs, leaves = len(symbols) - 1, 1 << len(symbols).bit_length()
        tree, merged = [NEVER] * (2 * leaves), [0] * leaves
        before, after = list(range(-1, pairs + 1)), list(range(1, pairs + 3))

        def rank(leaf: int) -> int:
            right = after[leaf]
            found = self.merges.get(symbols[leaf] * self.size + symbols[right]) if right <= pairs and symbols[leaf] >= 0 else None
            if found is None:
                return NEVER
            merged[leaf] = found[1]
            return found[0] * leaves + leaf

        tree[leaves:leaves + pairs] = map(rank, range(pairs))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NEVER:
            at = tree[1] % leaves
            gone = after[at]
            symbols[at], symbols[gone], after[at] = merged[at], -1, after[gone]
            before[after[gone]] = at
            for leaf in {at, gone, max(before[at], 0)}:
                node = leaves + leaf
                tree[node] = rank(leaf)
                while node > 1:
                    node //= 2
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [x for x in symbols if x >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in the model's byte-level characters, all in a row, and how many each has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        end = np.cumsum(size)
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.inner[characters]
        symbols[end - 1] = self.last[characters[end - 1]]
        classes, done = np.ceil(np.log2(size + 1)).astype(np.int64), []
        for i in np.flatnonzero(size > LONG_WORD).tolist():
            ids = self._merged_alone(symbols[end[i] - size[i]:end[i]].tolist())
            done.append((np.full(len(ids), i), np.array(ids)))
        for power in np.unique(classes[size <= LONG_WORD]).tolist():
            leaves, same = 2**power, np.flatnonzero((classes == power) & (size <= LONG_WORD))
            for word in np.array_split(same, -(-len(same) * leaves // FOREST)):
                place = np.arange(leaves + 1) - 1
                inside = (place >= 0) & (place < size[word, None])
                table = np.where(inside, symbols[np.where(inside, (end - size)[word, None] + place, 0)], -1)
                self._merged(table, leaves)
                at, column = np.nonzero(table >= 0)
                done.append((word[at], table[at, column]))
        word, ids = (np.concatenate([x[k] for x in done] or [np.zeros(0, np.int64)]) for k in (0, 1))
        return ids[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))

    def _words(self, text: str) -> list[str]:
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of text without white space, all in a row, and how many each has."""
        texts = [x.decode() for x in chunks]
        plain = [i for i, x in enumerate(texts) if x.isascii() and x.isprintable()]
        other = sorted({*range(len(texts))}.difference(plain), key=lambda i: "\0" in texts[i])
        single = [i for i in other if "\0" in texts[i]]
        # A line break starts each chunk's words; the library is called once, with a sign of its own between chunks.
        words = ["\n", *ASCII_WORDS.findall("\n".join(texts[i] for i in plain).lower())] if plain else []
        if len(other) > len(single):
            found = self._words(" \0 ".join(texts[i] for i in other[:len(other) - len(single)]))
            words += ["\n", *("\n" if x == ZERO else x for x in found)]
        for i in single:
            words += ["\n", *self._words(texts[i])]
        number, distinct = numbered(words, len(words))
        ids, size = self.encode_words(distinct[1:])
        chunk = np.array(plain + other)[np.cumsum(number == 0) - 1]
        chunk, number = chunk[number > 0], number[number > 0] - 1
        order = np.argsort(chunk, kind="stable")
        chunk, number = chunk[order], number[order]
        sizes = size[number]
        at = np.repeat((np.cumsum(size) - size)[number] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return ids[at], np.bincount(chunk, sizes, len(chunks)).astype(np.int64)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text in UTF-8, without begin and end ids."""
        parts = [self.specials.split(x) for x in texts]  # every second part is a special token
        found = iter(self.chunks.of_texts([x.split() for part in parts for x in part[::2]]))
        return [next(found) if len(part) == 1 else np.concatenate(
            [np.array([self.special[x]], np.int32) if i % 2 else next(found) for i, x in enumerate(part)]) for part in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The names of the tokens with blanks between them, special tokens included."""
        size = self.surface_size[ids]
        ends = np.cumsum(size)
        data = self.surface[np.repeat(self.surface_start[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        return data[:-1].tobytes().decode()


@lru_cache(maxsize=1)
def _loaded(model: str) -> PairMerges:
    """The model, kept for the next tasks of a Python worker."""
    return PairMerges(model)


def _shared(rows: DataFrame, model_file: str):
    with open(model_file, encoding="utf-8") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def with_pair_ids(rows: DataFrame, text: str, model_file: str, to: str = "ids") -> DataFrame:
    """Add the array ``to`` of a text's ids, which are those that the tokenizers library gives.

    Null and empty texts, and texts of white space, have no ids.  A column named ``to`` is replaced.
    ``model_file`` is read by the driver only.
    """
    shared = _shared(rows, model_file)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _loaded(shared.value)
        try:
            for texts in batches:
                yield pd.Series([ids for group in text_groups(texts) for ids in model.encode(group)], dtype=object)
        finally:
            model.chunks.forget()  # the worker goes on to other stages

    return rows.withColumn(to, encode(F.col(text)))


def with_decoded_pairs(rows: DataFrame, ids: str, model_file: str, to: str = "decoded") -> DataFrame:
    """Add the text ``to`` that an array of ids stands for; null and empty arrays give an empty text."""
    shared = _shared(rows, model_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _loaded(shared.value)
        for column in batches:
            yield pd.Series(["" if x is None else model.decode(np.asarray(x, np.int64)) for x in column], dtype=object)

    return rows.withColumn(to, decode(F.col(ids)))

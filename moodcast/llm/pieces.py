"""Encoding texts as SentencePiece BPE ids and decoding them, in NumPy.

New words of a batch are encoded together.  Their characters lie in one flat array of
symbols.  Each round finds, for every word, the pair of neighbours that ranks first and merges its
leftmost occurrence, in all words at once; then the array is compacted.  Rounds go on until no word has
a pair that the model knows.  Words don't affect each other, because no piece holds a word's end and
the next one's beginning, so the ids are exactly those of merging one pair after another.
"""

from __future__ import annotations

import heapq
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.common import WordIds, free_memory, text_groups

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = np.iinfo(np.int32).max
#: Longer words are merged one by one with a queue: they would need as many rounds as merges.
LONG_WORD = 100
#: Bytes of text encoded at a time, and known words: a task's memory grows with both.
GROUP_BYTES = 500_000
KNOWN_WORDS = 100_000


class PieceModel:
    """The merge table of a BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        get, size = self.processor, self.processor.get_piece_size()
        normal = [i for i in range(size) if not (get.is_byte(i) or get.is_control(i) or get.is_unknown(i) or get.is_unused(i))]
        pieces = {get.id_to_piece(i): i for i in normal}
        self.byte_ids = np.full(256, -1, np.int32)
        for i in filter(get.is_byte, range(size)):
            self.byte_ids[int(get.id_to_piece(i)[3:5], 16)] = i
        if (self.byte_ids < 0).any() or any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("only models with byte fallback and with white space at the start of words are supported")
        self.size = size
        scores = np.array([-get.get_score(i) for i in normal])
        ranks = dict(zip(normal, np.unique(scores, return_inverse=True)[1].tolist(), strict=True))
        pairs = array("q")
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                if (left := pieces.get(piece[:k])) is not None and (right := pieces.get(piece[k:])) is not None:
                    pairs.extend((left * size + right, ranks[i], i))
        table = np.array(pairs).reshape(-1, 3)
        self.pair_keys, self.pair_ranks, self.pair_merged = table[np.argsort(table[:, 0])].T.copy()
        self.characters = -np.arange(1, 0x110001, dtype=np.int32)  # unknown: minus the code point, minus one
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

    @cached_property
    def words(self) -> WordIds:
        return WordIds(self.encode_words, KNOWN_WORDS)

    @cached_property
    def sorted_keys(self) -> array:
        """The keys of the pairs, for looking up one at a time."""
        return array("q", self.pair_keys.tobytes())

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, and the piece it merges to."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], NEVER), self.pair_merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        long = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
        size = np.array([len(w) for w in words], np.int64)
        size[long] = 0
        symbols = self.characters[np.frombuffer("".join(w for w in words if len(w) <= LONG_WORD).encode("utf-32-le"), np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(words)), size)
        done = [(np.full(len(x), i), x) for i in long if len(x := self._encode_long(words[i]))]

        def pairs_at(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            then = np.minimum(at + 1, len(symbols) - 1)
            rank, merged = self._pairs(symbols[at], symbols[then])
            return np.where((then > at) & (word[then] == word[at]), rank, NEVER), merged

        rank, merged = pairs_at(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.repeat(best, sizes)
            ended = best == NEVER
            done.append((word[ended], symbols[ended]))
            first = np.flatnonzero((rank == best) & ~ended)
            first = first[np.r_[True, word[first][1:] != word[first][:-1]]] if len(first) else first
            symbols[first] = merged[first]
            kept = ~ended
            kept[first + 1] = False
            changed = np.zeros(len(word), bool)
            changed[first] = True
            symbols, word, rank, merged, changed = (x[kept] for x in (symbols, word, rank, merged, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            rank[at], merged[at] = pairs_at(at)
        word, ids = (np.concatenate([x[k] for x in done] or [np.zeros(0, np.int64)]) for k in (0, 1))
        order = np.argsort(word, kind="stable")
        word, ids = self._with_bytes(word[order], ids[order])
        return ids.astype(np.int32), np.bincount(word, minlength=len(words))

    def _with_bytes(self, word: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell unknown characters as bytes."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return word, ids
        spelled = [self.byte_ids[np.frombuffer(chr(-i - 1).encode(), np.uint8)] for i in ids[unknown].tolist()]
        size = np.ones(len(ids), np.int64)
        size[unknown] = [len(x) for x in spelled]
        out = np.repeat(ids, size)
        out[np.repeat(ids < 0, size)] = np.concatenate(spelled)
        return np.repeat(word, size), out

    def _encode_long(self, text: str) -> np.ndarray:
        symbols = self.characters[np.frombuffer(text.encode("utf-32-le"), np.uint32)].tolist()
        after, before, queue, keys = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1)), [], self.sorted_keys

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and symbols[at] >= 0 and symbols[after[at]] >= 0:
                key = symbols[at] * self.size + symbols[after[at]]
                found = bisect_left(keys, key)
                if found < len(keys) and keys[found] == key:
                    heapq.heappush(queue, (int(self.pair_ranks[found]), at, symbols[at], symbols[after[at]], int(self.pair_merged[found])))

        for at in range(len(symbols)):
            offer(at)
        gone = bytearray(len(symbols))
        while queue:
            _, at, left, right, merged = heapq.heappop(queue)
            then = after[at]
            if gone[at] or then < 0 or symbols[at] != left or symbols[then] != right:
                continue
            symbols[at], gone[then], after[at] = merged, 1, after[then]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return np.array([s for s, g in zip(symbols, gone, strict=True) if not g], np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin and end ids."""
        return self.words.of_texts([WORD.findall(x) for x in self.processor.normalize(texts)])


class PieceTexts:
    """What each id of a model stands for."""

    def __init__(self, model: bytes):
        get = sentencepiece.SentencePieceProcessor(model_proto=model)
        surface = [b"" if get.is_control(i) else bytes([int(get.id_to_piece(i)[3:5], 16)]) if get.is_byte(i)
                   else " ⁇ ".encode() if get.is_unknown(i) else get.id_to_piece(i).replace(SPACE, " ").encode() for i in range(get.get_piece_size())]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array([len(x) for x in surface])
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size

    def decode(self, ids: np.ndarray) -> str:
        size = self.surface_size[ids]
        ends = np.cumsum(size)
        data = self.surface[np.repeat(self.surface_start[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        return data.tobytes().removeprefix(b" ").decode(errors="replace")


def _shared(rows: DataFrame, model_file: str):
    with open(model_file, "rb") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def with_piece_ids(rows: DataFrame, text: str, model_file: str, to: str = "ids") -> DataFrame:
    """Add the array ``to`` of a text's ids, which are those that the sentencepiece library gives.

    Null and empty texts have no ids.  ``model_file`` is read by the driver only.
    """
    shared = _shared(rows, model_file)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(shared.value)
        try:
            for texts in batches:
                yield pd.Series([ids for group in text_groups(texts, GROUP_BYTES) for ids in model.encode([x.decode() for x in group])],
                                dtype=object)
        finally:
            del model  # the worker goes on to other stages
            free_memory()

    return rows.withColumn(to, encode(F.col(text)))


def with_decoded_pieces(rows: DataFrame, ids: str, model_file: str, to: str = "decoded") -> DataFrame:
    """Add the text ``to`` that an array of ids stands for; null ids give an empty text."""
    shared = _shared(rows, model_file)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceTexts(shared.value)
        try:
            for column in batches:
                yield pd.Series(["" if x is None else model.decode(np.asarray(x, np.int64)) for x in column], dtype=object)
        finally:
            del model
            free_memory()

    return rows.withColumn(to, decode(F.col(ids)))

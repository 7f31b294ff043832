"""Tokenized documents in compressed files with random access.

Documents are sorted by range partitioning, encoded, and packed into blocks of consecutive ids.  A block
is compressed with a Re-Pair grammar: frequent pairs of neighbouring ids become nonterminals, again
and again.  The file format is Parquet with one row per block:

====================  ======================================================================
``part``, ``block``   the block's place; blocks in this order hold the documents in order
``keys``, ``ends``    the documents' keys, and where in the block each one's ids end
``base``              the first nonterminal; nonterminal ``base + k`` stands for rule ``k``
``rules``             pairs of symbols, little-endian unsigned 32-bit integers
``sizes``             how many ids each rule expands to, in the same format
``symbols``           the compressed ids, in the same format
====================  ======================================================================

The sizes locate any range of ids, so that one document is decoded without the rest of its block.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from moodcast.llm.common import WordIds, gathered, numbered, text_groups

BLOCK_IDS = 500_000
#: Words that a worker keeps the ids of, in about 150 MB: encoding them anew would take most of the time.
KNOWN_WORDS = 1_000_000
BLOCKS = ("part int, block int, keys array<long>, ends array<long>, base long, rules binary, sizes binary, symbols binary")


class WordTokenizer:
    """Encodes texts with a tokenizer that treats words apart, each distinct word once.

    This fits tokenizers that drop white space before they split a text into words.
    """

    #: A line with a word of letters and punctuation after it, between which the tokenizer splits itself, or any other line.
    PARTS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]*)$|(.+)", re.MULTILINE)
    #: Letters that no normalizer changes: they are composed and in lower case.
    PLAIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Plain words need no patterns and no normalizer, which take the library more time than the merges.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        normal = self.tokenizer.normalizer.normalize_str(self.PLAIN) if self.tokenizer.normalizer else self.PLAIN
        if self.tokenizer.pre_tokenizer.pre_tokenize_str(normal) != self.plain.pre_tokenizer.pre_tokenize_str(self.PLAIN):
            self.plain = self.tokenizer
        self.words = WordIds(self._encode_words, KNOWN_WORDS)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for core, tail, other in self.PARTS.findall(b"\n".join(words).decode()):
            # The lower case of some letters ends with a mark, which would join the punctuation.
            parts += (core, tail) if core.isascii() and core or core.lower().isalpha() else (other or core + tail, "")
        number, distinct = numbered(parts, len(parts))
        order, ids, sizes = self._encode_parts(distinct)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        number = place[number]
        return gathered(ids, sizes, number), sizes[number].reshape(-1, 2).sum(axis=1)

    def _encode_parts(self, parts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Encode distinct parts of words: their order, all ids in this order, and the number of ids of each.

        Those of letters only are joined to lines, as calls cost more than words.
        """
        is_plain = re.compile(f"[{self.PLAIN}]+").fullmatch
        kinds = np.array([0 if is_plain(x) else 1 if x.isalpha() else 2 for x in parts])
        plain, letters, alone = (np.flatnonzero(kinds == kind).tolist() for kind in range(3))
        order, ids, sizes = [], [], []
        for tokenizer, words in ((self.plain, plain), (self.tokenizer, letters)):
            lines = [words[i:i + 500] for i in range(0, len(words), 500)]
            for line, found in zip(lines, self._encode(tokenizer, [" ".join([parts[i] for i in x]) for x in lines]), strict=True):
                ends = np.flatnonzero(self.ends_word[found]) + 1
                if len(ends) == len(line):
                    order += line
                    ids.append(found)
                    sizes.append(np.diff(ends, prepend=0))
                else:
                    alone += line
        single = self._encode(self.tokenizer, [parts[i] for i in alone])
        return order + alone, np.concatenate([*ids, *single]), np.concatenate([*sizes, np.fromiter(map(len, single), np.int64, len(single))])

    @staticmethod
    def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes], end_id: int) -> list[np.ndarray]:
        """The ids of each text, with ``end_id`` after them."""
        # Lower case makes fewer distinct words; the tokenizer's special tokens, as <|name|>, depend on case.
        words = [(x if b"<|" in x else x.lower()).split() for x in texts]
        return [np.append(ids, np.int32(end_id)) for ids in self.words.of_texts(words)]


@lru_cache(maxsize=1)
def _loaded(model: str) -> WordTokenizer:
    """The tokenizer, kept for the next tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks use all cores already
    return WordTokenizer(model)


def compress(ids: np.ndarray, min_count: int = 16) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by nonterminals; returns the base, the rules, their sizes and the symbols.

    Each round replaces all pairs that occur at least ``min_count`` times, until there are none; where two of
    them overlap, the left one is replaced.
    """
    base = int(ids.max(initial=0)) + 1
    rules, sizes = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    symbols, newest = ids.astype(np.int64), 0
    while True:
        # After a round, only pairs with a symbol that it made can be frequent.
        new = symbols >= newest
        near = np.flatnonzero(new[:-1] | new[1:])
        left, right = symbols[near], symbols[near + 1]
        # Counts of hashed pairs rule most pairs out before the exact count.
        hashed = ((left * 1_000_003) ^ right) & 0xFFFFF
        chosen = np.bincount(hashed, minlength=1 << 20)[hashed] >= min_count
        likely, pairs = near[chosen], (left[chosen] << 32) | right[chosen]
        found, counts = np.unique(pairs, return_counts=True)
        frequent = found[counts >= min_count]
        if not len(frequent):
            break
        numbers = np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)
        hit = frequent[numbers] == pairs
        at, numbers = likely[hit], numbers[hit]
        run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
        kept = (at - np.repeat(at[run], np.diff(np.r_[run, len(at)]))) % 2 == 0
        new = np.stack([frequent >> 32, frequent & 0xFFFFFFFF], axis=1)
        newest = base + len(rules)
        symbols[at[kept]] = newest + numbers[kept]
        symbols = np.delete(symbols, at[kept] + 1)
        sizes = np.r_[sizes, _sizes(new, base, sizes).sum(axis=1)]
        rules = np.concatenate([rules, new])
    return base, rules, sizes, symbols


def _sizes(symbols: np.ndarray, base: int, sizes: np.ndarray) -> np.ndarray:
    """How many ids each symbol expands to."""
    return np.r_[1, sizes][np.maximum(symbols - base + 1, 0)]


def expand(base: int, rules: np.ndarray, sizes: np.ndarray, symbols: np.ndarray, start: int = 0,
           end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end`` (exclusive), from no more symbols than cover them."""
    if end is not None:
        ends = np.cumsum(_sizes(symbols, base, sizes))
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end)
        before = ends[first - 1] if first else 0
        return expand(base, rules, sizes, symbols[first:last + 1])[start - before:end - before]
    while len(at := np.flatnonzero(symbols >= base)):
        pairs = rules[symbols[at] - base]
        width = np.ones(len(symbols), np.int64)
        width[at] = 2
        left = (np.cumsum(width) - width)[at]
        symbols = np.repeat(symbols, width)
        symbols[left], symbols[left + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def write_tokens(docs: DataFrame, key: str, text: str, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Write the ids of all documents, in ascending order of ``key``, as blocks below ``folder``.

    A null text has only the end id.  Null keys come first, and repeated keys stay separate
    documents.  ``tokenizer_file`` is read by the driver only.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def pack(part: int, block: int, docs_: list[tuple]) -> pd.DataFrame:
        ids = [x for _, x in docs_]
        base, rules, sizes, symbols = compress(np.concatenate(ids))
        packed = [x.astype("<u4").tobytes() for x in (rules, sizes, symbols)]
        return pd.DataFrame([(part, block, [k for k, _ in docs_], np.cumsum([len(x) for x in ids]), base, *packed)],
                            columns=["part", "block", "keys", "ends", "base", "rules", "sizes", "symbols"])

    def blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part, block, size, waiting = _loaded(model.value), TaskContext.get().partitionId(), 0, 0, []
        for batch in batches:
            keys = iter(batch["keys"])
            for group in text_groups(batch["text"]):
                for ids in tokenizer.encode(group, end_id):
                    key_ = next(keys)
                    waiting.append((None if key_ is None or pd.isna(key_) else int(key_), ids))
                    size += len(ids)
                    if size >= BLOCK_IDS:
                        yield pack(part, block, waiting)
                        block, size, waiting = block + 1, 0, []
        if waiting:
            yield pack(part, block, waiting)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(parts, "k").sortWithinPartitions("k")
    # Keys travel as text: pandas would turn longs with nulls into doubles.
    ordered.select(F.col("k").cast("string").alias("keys"), "text").mapInPandas(blocks, BLOCKS).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """All documents of the files: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    The ids are an array or, ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    sizes = blocks.select("part", "block", F.element_at("ends", -1).alias("n"))
    # One row per part, then one per block of a part: neither window holds documents.
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.withColumn("start", before(Window.partitionBy("part").orderBy("block"))).drop("n").join(parts, "part")

    def documents(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rules, sizes_, symbols = (np.frombuffer(x, "<u4").astype(np.int64) for x in (row.rules, row.sizes, row.symbols))
                ids = expand(row.base, rules.reshape(-1, 2), sizes_, symbols)
                ends = np.asarray(row.ends)
                starts = np.r_[0, ends[:-1]]
                if packed:
                    data = ids.astype("<u4").tobytes()
                    each = [data[4 * i:4 * j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]
                else:
                    each = np.split(ids.astype(np.int32), ends[:-1])
                yield pd.DataFrame({"key": pd.array([None if k is None or k != k else int(k) for k in row.keys], "Int64"),
                                    "start": row.first + starts, "ids": each})

    placed = blocks.join(F.broadcast(starts), ["part", "block"]).withColumn("first", F.col("start") + F.col("part_start"))
    return placed.select("keys", "ends", "base", "rules", "sizes", "symbols", "first").mapInPandas(
        documents, f"key long, start long, ids {'binary' if packed else 'array<int>'}")

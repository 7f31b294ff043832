"""Quality rules on repetition within a text, from suffix arrays.

The texts of a batch share one suffix array over words, in which words of different texts differ.
It is built by prefix doubling in NumPy, and only suffixes that are still tied are sorted again.  The
longest common prefix of neighbouring suffixes gives, for each word, the longest repeated passage that
starts there.  The passages' union is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.common import numbered, text_groups

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\v\f"
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_covered long, longest_repeat long")


def repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each position, the words in the longest passage from there that its text repeats.

    ``words`` holds word numbers and ``text`` the number of the text of each word, rising.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    # A rank is the place of the first suffix of a group of ties; position n stands for the end.
    order = np.lexsort((words, text))
    starts = np.r_[True, (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])]
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.flatnonzero(starts)[np.cumsum(starts) - 1]
    rank[n] = -1
    end = np.searchsorted(text, text, side="right")
    levels, step = [], 1
    while True:
        tied = np.r_[~starts[1:], False] | ~starts
        if not tied.any():
            break
        levels.append(rank.copy())
        active = order[tied]
        then = active + step
        key = np.where(then < end[active], rank[np.minimum(then, n)], -1)
        group = rank[active]
        by = np.lexsort((key, group))
        active, key, group = active[by], key[by], group[by]
        order[tied] = active
        new = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
        starts[tied] = new
        places = np.flatnonzero(tied)
        rank[active] = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
        step *= 2
    # Passages of 2^k words are equal if their ranks at level k are.
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(left + common, n), np.minimum(right + common, n)
        common += (levels[k][a] == levels[k][b]).astype(np.int64) << k
    lengths = np.zeros(n, np.int64)
    lengths[left] = common
    lengths[right] = np.maximum(lengths[right], common)
    return lengths


def _covered(lengths: np.ndarray, at_least: int, size: int | None = None) -> np.ndarray:
    """Which words lie in a passage of ``at_least`` words or more (of exactly ``size``, if given)."""
    from_ = np.flatnonzero(lengths >= at_least)
    change = np.zeros(len(lengths) + 1, np.int64)
    change[from_] += 1
    np.subtract.at(change, from_ + (size or lengths[from_]), 1)
    return np.cumsum(change[:-1]) > 0


def _measure(group: list[bytes], min_repeat: int) -> pd.DataFrame:
    split = [data.split() for data in group]
    counts = np.array([len(x) for x in split])
    codes = numbered(chain.from_iterable(split), counts.sum())[0]
    text = np.repeat(np.arange(len(group)), counts)
    lengths = repeat_lengths(codes, text)
    total = lambda found: np.bincount(text, found, len(group)).astype(np.int64)
    longest = np.zeros(len(group), np.int64)
    np.maximum.at(longest, text, lengths)
    lines = [[x for x in data.split(b"\n") if x.strip()] for data in group]
    return pd.DataFrame({
        "n_words": counts,
        "word_chars": [len(data.decode()) - sum(data.count(c) for c in BLANKS) for data in group],
        "n_symbols": [sum(data.count(c) for c in SYMBOLS) for data in group],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": total(_covered(lengths, 3, 3)),
        "n_covered": total(_covered(lengths, min_repeat)),
        "longest_repeat": longest,
    })


def with_repetition(rows: DataFrame, text: str, to: str = "repetition", min_repeat: int = 10,
                    max_covered: float = 0.3, max_longest: int = 200) -> DataFrame:
    """Add a struct ``to`` of repetition measures and the verdict ``kept``.

    Words are separated by ASCII white space; a null text has none.  ``n_covered`` counts the words in
    repeated passages of ``min_repeat`` words or more, every occurrence included, and
    ``longest_repeat`` is the longest passage that occurs twice.  A text is kept while the covered share
    is at most ``max_covered`` and the longest passage has at most ``max_longest`` words.  The struct
    also has simpler counts: characters in words, symbols, lines equal to an earlier line, and words
    in three-word sequences that occur twice or more.
    """

    @F.pandas_udf(FIELDS)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([_measure(group, min_repeat) for group in text_groups(texts)], ignore_index=True)

    found = F.col(to)
    kept = (found.n_covered <= found.n_words * F.lit(max_covered)) & (found.longest_repeat <= max_longest)
    return rows.withColumn(to, measure(F.col(text))).withColumn(to, found.withField("kept", kept))

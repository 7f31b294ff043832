"""Repetition measures against a brute-force search."""

import random

import numpy as np

from moodcast.llm.repetition import repeat_lengths, with_repetition


def brute_force(words):
    def longest(i):
        best = 0
        for j in range(len(words)):
            n = 0
            while j != i and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best = max(best, n)
        return best

    return [longest(i) for i in range(len(words))]


def test_repeat_lengths_match_brute_force():
    pick = random.Random(5)
    texts = [[pick.randrange(k) for _ in range(n)] for k in (1, 2, 3, 30) for n in (0, 1, 2, 3, 17, 64, 65)]
    words = np.array([w for t in texts for w in t])
    number = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    assert repeat_lengths(words, number).tolist() == [n for t in texts for n in brute_force(t)]


def test_measures_and_verdict(spark):
    pick = random.Random(6)
    new = lambda n: " ".join(f"w{pick.randrange(10**9)}" for _ in range(n))
    passage = new(40)
    rows = [("clean", new(300)), ("copied", f"{passage} {new(5)} {passage} {new(5)}"), ("long", new(20000)),
            ("null", None), ("empty", ""), ("lines", "a #b\nc\n \n \na #b\n\x85\n\x85"), ("twice", new(3)), ("twice", "é é")]
    df = spark.createDataFrame(rows, "name string, text string")
    got = {r["name"]: r["repetition"] for r in with_repetition(df, "text").collect()}
    assert len(got) == len({n for n, _ in rows})
    assert got["clean"]["kept"] and got["clean"]["n_covered"] == 0
    assert not got["copied"]["kept"] and (got["copied"]["n_covered"], got["copied"]["longest_repeat"]) == (80, 40)
    assert got["long"]["kept"] and got["long"]["n_words"] == 20000
    assert got["null"]["n_words"] == got["empty"]["n_words"] == 0 and got["null"]["kept"]
    assert (got["lines"]["n_dup_lines"], got["lines"]["n_symbols"], got["lines"]["n_words"]) == (2, 2, 7)
    assert with_repetition(df.limit(0), "text").count() == 0

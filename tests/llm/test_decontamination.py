"""Benchmark passages against a brute-force search over windows."""

import random

from moodcast.llm.decontamination import with_benchmark_spans, without_benchmark_spans, words_of


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(window, len(own))
        grams = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size and item is not None else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_brute_force_in_one_block_and_in_many(spark):
    pick = random.Random(7)
    text = lambda n, k: " ".join(pick.choice("abcdefgh"[:k]) for _ in range(n))
    items = [(i, text(pick.randrange(1, 12), 4)) for i in range(12)] + [(2, "a b"), (90, None), (91, "-"), (None, "a"), (92, "É d")]
    docs = [(i, text(pick.randrange(0, 60), 5)) for i in range(150)] + [(900, None), (901, ""), (902, "c É, D!"), (903, text(20000, 6))]
    df = spark.createDataFrame(docs, "id long, text string")
    known = spark.createDataFrame(items, "id long, text string")
    want = {i: brute_force(t, items, 5) for i, t in docs}
    for words in (10_000, 20):
        got = with_benchmark_spans(df, "text", known, "id", "text", window=5, block_words=words).collect()
        assert {r["id"]: (r["benchmark"]["n_words"], sum(b - a for a, b in r["benchmark"]["spans"]), r["benchmark"]["items"])
                for r in got} == want
    none = with_benchmark_spans(df, "text", known.limit(0), "id", "text").collect()
    assert len(none) == len(docs) and not any(r["benchmark"]["spans"] for r in none)


def test_cutting_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rest = "Other words, which no benchmark has, stay exactly as they are: «é».\n"
    docs = [(1, rest + item.title().replace(" ", ", ") + "! " + rest), (2, item), (3, rest), (4, None)]
    known = spark.createDataFrame([(1, item)], "id long, text string")
    df = with_benchmark_spans(spark.createDataFrame(docs, "id long, text string"), "text", known, "id", "text")
    assert {r["id"]: r["text"] for r in without_benchmark_spans(df, "text").collect()} == {1: rest + "! " + rest, 3: rest, 4: None}

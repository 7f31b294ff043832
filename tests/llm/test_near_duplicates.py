"""Near-duplicate classes against a brute-force comparison of all pairs."""

import random
from collections import Counter

import numpy as np

from moodcast.llm.near_duplicates import components, duplicate_classes, plain_texts, signatures, without_near_duplicates


def bag(text):
    words = text.lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    a, b = bag(a), bag(b)
    return (a & b).total() / (a | b).total()


def test_signatures_estimate_the_weighted_similarity():
    for repeat in (1, 6):
        agreed = []
        for trial in range(60):
            words = [f"w{trial}x{i}" for i in range(400)]
            a = " ".join(words[:200] * repeat)
            b = " ".join(words[:200] * (repeat - 1) + words[:150] + words[250:300])
            first, second = signatures([a.encode(), b.encode()])
            agreed.append((first == second).mean())
        assert abs(np.mean(agreed) - similarity(a, b)) < 0.03


def test_classes_match_brute_force(spark):
    pick = random.Random(2)
    new = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    texts = []
    for size in (1, 1, 2, 5, 40):
        original = new(120)
        for k in range(size):
            words = original.copy()
            for _ in range(k % 3):
                words[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    passage = new(100)
    texts += [" ".join(passage + new(40)) for _ in range(25)] + ["short", "short one", "Short!", "", None, "x " * 30000]
    docs = [(i, t, "extra") for i, t in enumerate(texts)] + [(0, texts[0], "extra"), (None, texts[1], None)]
    df = spark.createDataFrame(docs, "id long, text string, node string")
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(texts):
        for j in range(i):
            clean = [(t or "").replace("!", "") for t in (a, texts[j])]
            if all(clean) and similarity(*clean) >= 0.8:
                root[max(find(i), find(j))] = min(find(i), find(j))
    kept = without_near_duplicates(df, "text", "id")
    assert kept.columns == df.columns
    assert sorted(r["id"] for r in kept.collect()) == sorted({find(i) for i in range(len(texts))})
    assert duplicate_classes(plain_texts(df.limit(0), "text", df.columns[0])).count() == 0


def test_links_beside_the_leader_are_found(spark):
    """Many texts near one original, most of them too far from it, some with close copies of their own."""
    pick = random.Random(5)
    original = [f"w{i}" for i in range(150)]

    def changed(words, n):
        words = words.copy()
        for at in pick.sample(range(len(words)), n):
            words[at] = f"new{pick.randrange(10**9)}"
        return words

    texts = [changed(original, pick.randrange(9)) for _ in range(120)]
    texts += [changed(texts[pick.randrange(len(texts))], pick.randrange(1, 4)) for _ in range(80)]
    texts += [words[:k] for words in texts[:20] for k in (115, 135)]
    texts = [" ".join(words) for words in texts]
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    bags = [bag(t) for t in texts]
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if (a & b).total() >= 0.8 * (a | b).total():
                root[max(find(i), find(j))] = min(find(i), find(j))
    want = {find(i) for i in range(len(texts))}
    assert 10 < len(want) < 150
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert {r["id"] for r in without_near_duplicates(df, "text", "id").collect()} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}

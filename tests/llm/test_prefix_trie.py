"""The trie of conversations against one built with sets of prefixes, and running sums against plain loops."""

import random
from hashlib import sha256

from moodcast.llm.prefix_trie import prefix_trie
from moodcast.llm.running import with_running_sums


def brute_force(conversations):
    members, found = {}, []
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    for node, names in members.items():
        subtree = [x for x in members if x[:len(node)] == node]
        inner = {x[:-1] for x in subtree if x}
        ends = ",".join(str(x) for x in sorted(names) if len(conversations[x]) == len(node))
        found.append((min(names), len(node), min(members[node[:-1]]) if node else None, len(names),
                      sum(len(x) == len(node) + 1 for x in subtree), sum(x not in inner for x in subtree),
                      sum((len(members[x]) - 1) * len(x[-1]) for x in subtree if x), sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def test_matches_brute_force(spark):
    # Conversations are made up: each turn is one of a few words.
    pick = random.Random(3)
    conversations = {i: [pick.choice(["a", "bb", "ccc"]) for _ in range(pick.randrange(6))] for i in range(60)}
    conversations |= {60: ["bb"] * 40, 61: ["bb"] * 40, 62: []}
    rows = [(i, turn or None, text, len(text)) for i, turns in conversations.items() for turn, text in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "a", 1)], "conversation long, turn long, content string, words long")
    names = spark.createDataFrame([(i,) for i in [*conversations, 60, None]], "conversation long")
    assert sorted(map(tuple, prefix_trie(turns, names).collect()), key=str) == brute_force(conversations)


def test_without_conversations(spark):
    turns = spark.createDataFrame([], "conversation long, turn long, content string, words long")
    assert prefix_trie(turns, turns.select("conversation")).count() == 0
    alone = prefix_trie(turns, spark.createDataFrame([(5,)], "conversation long")).collect()
    assert sorted(map(tuple, alone), key=str) == brute_force({5: []})


def test_running_sums_across_partitions(spark):
    pick = random.Random(4)
    rows = [(pick.choice("aaaabc"), i, pick.randrange(9), None if i % 3 else i) for i in range(2000)]
    df = spark.createDataFrame(rows, "name string, at long, size long, other long").repartition(5)
    want, totals = set(), {}
    for name, at, size, other in rows:
        place, before = totals.get(name, (0, 0))
        want.add((name, at, size, other, place, before))
        totals[name] = place + 1, before + size
    assert set(map(tuple, with_running_sums(df, "name", ["at"], ["size"]).collect())) == want
    assert with_running_sums(df.limit(0), "name", ["at"]).count() == 0

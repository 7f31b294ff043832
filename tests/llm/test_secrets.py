"""Credential search; all credentials here are random strings made up for the test."""

import random
import string

from moodcast.llm.automata import FormatAutomaton
from moodcast.llm.secrets import fit_formats, labelled_credentials, with_secrets, without_secrets

PICK = random.Random(4)
new = lambda signs, n: "".join(PICK.choice(signs) for _ in range(n))
key = lambda: "gk_" + new(string.ascii_letters + string.digits, 30)


def test_automaton_learns_a_format():
    automaton = FormatAutomaton([key() for _ in range(300)])
    assert len({e[0] for edges in automaton.edges for e in edges.values()}) < 9000
    good, bad = [automaton.score(key()) for _ in range(50)], [automaton.score(x) for x in ("12-34-56-78-90", "some/ordinary/path", "=" * 30)]
    assert min(good) > max(bad) + 1


def test_rules_learned_formats_and_odd_rows(spark):
    words = [new(string.ascii_lowercase, PICK.randrange(4, 12)) for _ in range(300)]
    labelled = spark.createDataFrame([("key", key()) for _ in range(200)] + [(None, w) for w in words], "kind string, value string")
    formats = fit_formats(labelled)
    unseen, hexes = key(), new("0123456789abcdef", 30)
    docs = [
        (1, f"é see {unseen} there"), (2, 'Password = "abc.123" token=x'), (3, f"TOKEN: {hexes}"), (4, "AKIA" + "Q" * 16 + " AKIAQ"),
        (5, None), (6, ""), (7, "plain words and 1234567890123456 numbers"), (8, f"{'word ' * 30000}{hexes}"), (8, "ſecret = 123456"),
    ]
    df = spark.createDataFrame(docs, "id long, text string")
    found = with_secrets(df, "text", formats)
    got = [(r["id"], [tuple(x) for x in r["secrets"]]) for r in found.collect()]
    assert got == [
        (1, [("format", 6, 39)]), (2, [("assign", 0, 19)]), (3, [("assign", 0, 37), ("hex", 7, 37)]), (4, [("access", 0, 20)]),
        (5, []), (6, []), (7, []), (8, [("hex", 150000, 150030)]), (8, []),
    ]
    clean = [r["text"] for r in without_secrets(found, "text").collect()]
    assert clean[:4] == ["é see [secret] there", '[secret]" token=x', "[secret]", "[secret] AKIAQ"]
    assert clean[4:7] == [None, "", docs[6][1]]


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([], "text string")
    formats = fit_formats(labelled_credentials(df, "text"))
    assert formats == {} and with_secrets(df, "text", formats).count() == 0


def test_formats_learned_from_assignments_are_found_without_a_name(spark):
    """Keys that only stand alone are found; version strings, times and paths of similar length are not."""
    word = lambda: new(string.ascii_lowercase, PICK.randrange(3, 12))
    decoys = [lambda: f"{word()}-{word()}-{PICK.randrange(100)}-{word()}", lambda: f"2024-01-{PICK.randrange(10, 30)}T10-{PICK.randrange(10, 60)}-00",
              lambda: f"/{word()}/{word()}/{word()}{PICK.randrange(10)}/{word()}"]
    text = lambda *more: " ".join([word() for _ in range(20)] + [PICK.choice(decoys)() for _ in range(3)] + list(more))
    teach = spark.createDataFrame([(text(f"api_key = {key()}"),) for _ in range(300)] + [(text(),) for _ in range(600)], "text string")
    formats = fit_formats(labelled_credentials(teach, "text"))
    planted = [key() for _ in range(200)]
    docs = spark.createDataFrame([(text(x, "end"),) for x in planted] + [(text(),) for _ in range(400)], "text string")
    found = [r["text"][x["start"]:x["end"]] for r in with_secrets(docs, "text", formats).collect() for x in r["secrets"]]
    hits = len(set(found) & set(planted))
    assert hits >= 0.9 * len(planted) and hits >= 0.95 * len(found), (hits, len(found), found[:5])

"""Personal data search against plain regular expressions; all data here is made up for the test."""

import random
import re

from moodcast.llm.personal_data import CANDIDATES, Judge, fit_judge, with_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def brute_force(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_rules_match_plain_patterns(spark):
    pick = random.Random(3)
    parts = ["a", "b.c", "@", "@x.org", "_", ".", "-", " ", "+", "1", "0255", "300", "10.0.0.1", "4111 1111 1111 1111", "5500-0000-0000-0004",
             "+1 (017) 555-5036", "é", "漢", "🙂", "\n", "%", "(", ")"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 14))) for _ in range(3000)]
    texts += [None, "", "1" * 5000, "a" * 20000 + "@", "x@y.z " * 500, "twice a@b.cd", "twice a@b.cd"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["id"]: [tuple(x) for x in r["personal"]] for r in with_personal_data(df, "text", None).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    # A judge that takes every candidate adds spans and keeps those of the rules.
    more = with_personal_data(df, "text", Judge([(1.0, 1.0)], 0.5)).collect()
    assert all([tuple(x) for x in r["personal"]][:len(got[r["id"]])] == got[r["id"]] for r in more)
    assert any(len(r["personal"]) > len(got[r["id"]]) for r in more)
    # No added span meets one of the rules, and none that stands apart is lost.
    for r in more:
        spans = [tuple(x)[1:] for x in r["personal"]]
        base = [x[1:] for x in got[r["id"]]]
        apart = [m.span() for p in CANDIDATES.values() for m in re.finditer(p, texts[r["id"]] or "")
                 if not any(a < m.end() and m.start() < b for a, b in base)]
        assert spans[len(base):] == apart


def test_long_tables_of_numbers(spark):
    """A text of many numbers takes time in proportion to them: spans stay right over all chunks."""
    part = "+1 (017) 555-5036 or 1234567, "
    df = spark.createDataFrame([(part * 20_000,)], "text string")
    (row,) = with_personal_data(df, "text", Judge([(1.0, 1.0)], 0.5)).collect()
    want = [("phone", i * len(part), i * len(part) + 17) for i in range(20_000)]
    assert [tuple(x) for x in row["personal"]] == want + [("number", a + 21, a + 28) for _, a, _ in want]


def test_judge_learns_phone_numbers_without_country_codes(spark):
    pick = random.Random(8)
    number = lambda: f"({pick.randrange(100, 999)}) 555-{pick.randrange(1000, 9999)}"
    docs = [(f"phone: +1 {number()} word{i}",) for i in range(300)] + [(f"size {pick.randrange(10**7, 10**8)} of item {i}",) for i in range(300)]
    judge = fit_judge(spark.createDataFrame(docs, "text string"), "text")
    assert judge is not None
    new = spark.createDataFrame([("phone: 0 (123) 555-9876 now",), ("size 12345678 of it",), (None,), ("or (321) 555-1234",)], "text string")
    assert [[x["kind"] for x in r["personal"]] for r in with_personal_data(new, "text", judge).collect()] == [["number"], [], [], ["number"]]
    assert fit_judge(new.limit(0), "text") is None


def test_judge_learns_from_every_text(spark):
    """Few of many texts hold numbers: all of those are needed to be sure of a threshold."""
    pick = random.Random(9)
    number = lambda: f"({pick.randrange(100, 999)}) 555-{pick.randrange(1000, 9999)}"
    docs = [(f"phone: +1 {number()} word{i}",) for i in range(200)] + [(f"size {pick.randrange(10**7, 10**8)} of item {i}",) for i in range(200)]
    plain = spark.range(60_000).selectExpr("concat('plain text ', translate(id, '0123456789', 'abcdefghij')) as text")
    assert fit_judge(spark.createDataFrame(docs, "text string").union(plain), "text") is not None
    # Copies add no evidence.
    assert fit_judge(spark.createDataFrame(docs[:20] * 30 + docs[200:220] * 30, "text string"), "text") is None

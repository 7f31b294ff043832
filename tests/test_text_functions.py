"""Column expressions for text, times and hashing, on small rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from moodcast.functions import hashing, text, times
from moodcast.sources.lines import parse_score, split_fields
from tests.helpers import murmur3_bytewise_tail


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "post, tokens",
    [
        ("RT @amy: Buy now! #btc https://t.co/a1", ["buy", "now"]),
        ("start buying", ["stabuying"]),
        ("going\nup", ["goingup"]),
        ("see https://x.io/p?ref=abc", ["see", "ref", "abc"]),
        ("café 10k a_b don't", ["caf", "don", "t"]),
        ("read https//pix.example.net/p/x1 now", ["read", "now"]),
        ("", []),
    ],
)
def test_word_tokens(spark, post, tokens):
    assert one(spark, lambda c: text.word_tokens(c), post) == tokens


@pytest.mark.parametrize(
    "post, tokens",
    [
        ("start buying", ["start", "buying"]),
        ("going\nup", ["going", "up"]),
        ("RT @amy: Buy now! art rt here", ["buy", "now", "art", "here"]),
    ],
)
def test_word_tokens_can_keep_words_whole(spark, post, tokens):
    assert one(spark, lambda c: text.word_tokens(c, keep_word_boundaries=True), post) == tokens


def test_word_tokens_drop_stop_words(spark):
    assert one(spark, lambda c: text.word_tokens(c, ["now"]), "buy now, buy") == ["buy", "buy"]


@pytest.mark.parametrize(
    "post, tokens",
    [
        ("Good good, GOOD bad", ["good", "good", "bad"]),
        ("good\n bad", ["bad"]),
        ("  two  spaces ", ["two", "spaces"]),
        ("naïve word 5x", ["word"]),
    ],
)
def test_space_tokens(spark, post, tokens):
    assert one(spark, lambda c: text.space_tokens(c), post) == tokens


def test_lexicon_score_rules(spark):
    pos, neg, stop = ["good", "best", "mixed"], ["bad", "mixed"], ["best"]

    def score(post):
        return one(spark, lambda c: text.lexicon_score(text.space_tokens(c, stop), pos, neg), post)

    assert score("Good good, GOOD bad") == 1
    assert score("good bad") == 0
    assert score("mixed") == 1  # a word in both lists counts as positive
    assert score("best") == 0  # a positive word hidden by the stop list
    assert score("") == 0


def test_normalize_and_cut_at_link(spark):
    got = one(spark, lambda c: text.cut_at_link(text.normalize_text(c)), "Up 5%! https://t.co/a more")
    assert got == "up 5   "
    assert one(spark, text.normalize_text, "a😀b") == "a b"


def test_feed_line(spark):
    df = spark.createDataFrame([(3, "ab\ncd"), (-12, "x" * 100), (1, "")], "s int, t string")
    lines = [r[0] for r in df.select(text.feed_line(F.col("s"), F.col("t"))).collect()]
    assert lines == ["[  3 ] ab...", "[ -12 ] " + "x" * 80 + "...", "[  1 ] ..."]


@pytest.mark.parametrize(
    "post, hit",
    [("#bitcoin rocks", True), ("Bitcoin!", True), ("bitcoin's", True), ("bitcoins", False),
     ("BTCbitcoin", False), ("a_bitcoin", False), (None, False)],
)
def test_keyword_whole_word(spark, post, hit):
    assert one(spark, lambda c: text.mentions_keyword(c, ["bitcoin"]), post) is hit


def test_hashtags_and_cashtags(spark):
    assert sorted(one(spark, text.hashtags, "#BTC and #btc, ##x #")) == ["btc", "x"]
    assert sorted(one(spark, text.cashtags, "$BTC. $btc2 $$EPL $")) == ["btc", "btc2", "epl"]


def test_bigrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],), (None,)], "t array<string>")
    got = [r[0] for r in df.select(text.bigrams(F.col("t"))).collect()]
    assert got == [["a b", "b c"], [], [], []]


def test_feed_time_parsing(spark):
    r = one(spark, times.parse_feed_time, "Tue Jan 02 23:30:00 -0500 2024")
    assert r["date"] == dt.date(2024, 1, 2)
    assert r["time"] == "23:30:00"
    assert r["ts"] == dt.datetime(2024, 1, 3, 4, 30)
    for bad in ["", "null", "Tue Jan 02 23:30:00 -0500", "Tue Feb 30 10:00:00 +0000 2024",
                "Tue Jan 02 25:00:00 +0000 2024", "Tue Foo 02 10:00:00 +0000 2024", None]:
        r = one(spark, times.parse_feed_time, bad)
        assert (r["date"], r["time"], r["ts"]) == (None, None, None), bad


@pytest.mark.parametrize(
    "raw, want",
    [
        ("2025-01-02T09:30:00", dt.datetime(2025, 1, 2, 9, 30)),
        ("2025-01-02 09:30:00Z", dt.datetime(2025, 1, 2, 9, 30)),
        ("2025-01-02T09:30:00.250Z", dt.datetime(2025, 1, 2, 9, 30, 0, 250000)),
        ("2025-01-02", None),
        ("2025-02-30T09:30:00", None),
        ("x", None),
    ],
)
def test_line_time(spark, raw, want):
    assert one(spark, times.parse_line_time, raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [("0.25", 0.25), (" -1 ", -1.0), ("1e-3", 0.001), ("x", None), ("", None), ("NaN", None),
     ("null", None), ("1e999", None), (".5", 0.5)],
)
def test_parse_score(spark, raw, want):
    assert one(spark, parse_score, raw) == want


def test_split_fields_first_and_last_delimiter(spark):
    r = one(spark, split_fields, "2025-01-02T09:30:00||a || b||0.5")
    assert (r["head"], r["body"], r["tail"]) == ("2025-01-02T09:30:00", "a || b", "0.5")
    assert one(spark, split_fields, "only||two") is None
    assert one(spark, split_fields, "a|||b") is None


def test_day_from_text(spark):
    assert one(spark, times.day_from_text, "2025/01/03") == dt.date(2025, 1, 3)
    assert one(spark, times.day_from_text, "2025-13-01") is None
    assert one(spark, times.day_from_text, "2025-1-3") is None


def test_term_bucket_matches_definition(spark):
    words = ["bitcoin", "a", "ab", "abc", "abcd", "abcde", "café", "naïve", "ビットコイン", "", "x" * 37]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["b"] for r in df.select("w", hashing.term_bucket(F.col("w")).alias("b")).collect()}
    for w in words:
        assert got[w] == murmur3_bytewise_tail(w.encode("utf-8")) % 1000, w


def test_split_fraction_matches_md5(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2),), (dt.date(2026, 12, 31),)], "d date")
    got = [r[0] for r in df.select(hashing.split_fraction(11, F.col("d"))).collect()]
    for d, g in zip(["2025-01-02", "2026-12-31"], got):
        want = int.from_bytes(hashlib.md5(f"11:{d}".encode()).digest()[:4], "big") / 2**32
        assert g == pytest.approx(want, abs=1e-15)

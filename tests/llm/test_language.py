"""Language identification on sentences made up for the test."""

import random

from moodcast.llm.language import fit_dictionaries, with_language

WORDS = {
    "en": "the house that stands near water has three small windows and one door which opens slowly when someone comes home".split(),
    "de": "das haus welches nahe am wasser steht hat drei kleine fenster und eine tür die sich langsam öffnet wenn jemand heimkommt".split(),
}


def sentences(lang, n, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS[lang], k=40)) for _ in range(n)]


def test_held_out_accuracy_and_odd_rows(spark):
    train = [(lang, text) for lang in WORDS for text in sentences(lang, 50, 1)] + [(None, "x y"), ("en", None)]
    found = fit_dictionaries(spark.createDataFrame(train, "lang string, text string"), "text", "lang", passages_per_label=20)
    assert set(found) == {"en", "de"}
    rows = [(lang, text.upper(), "extra") for lang in WORDS for text in sentences(lang, 50, 2)]
    odd = [("und", None, None), ("und", "", None), ("und", "123 :-)", None)]
    df = spark.createDataFrame(rows + odd, "want string, text string, language string")
    got = with_language(df, "text", found, to="guess").select("want", "guess.*", "text", "language").collect()
    assert len(got) == len(rows) + len(odd)
    assert all(r["lang"] == r["want"] and 0 <= r["score"] <= 1 for r in got)
    assert all(r["accepted"] == (r["want"] != "und") for r in got)
    mixed = spark.createDataFrame([(" ".join(sentences("en", 20, 3) + sentences("de", 20, 3)),)], "text string")
    assert with_language(mixed, "text", found).first()["language"]["margin"] < 0.2


def test_nothing_learned(spark):
    df = spark.createDataFrame([("some text",)], "text string")
    empty = spark.createDataFrame([], "lang string, text string")
    assert fit_dictionaries(empty, "text", "lang") == {}
    assert with_language(df, "text", {}).first()["language"]["lang"] == "und"
    assert with_language(df.limit(0), "text", {}).count() == 0

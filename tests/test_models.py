"""Naive Bayes scorer and price regression against brute-force computations."""

from __future__ import annotations

import hashlib
import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodcast.operators import regression as R
from moodcast.operators.sentiment import sentiment_price_correlation
from moodcast.operators.scorer import _improve, fit_text_scorer, label_posts, rounded_label
from tests.helpers import murmur3_bytewise_tail

# Made-up labelled posts: (label, tokens).  Includes a post without tokens,
# repeated tokens and a label used once.
POSTS = [
    (0.5, ["good", "gain", "good"]),
    (0.5, ["great", "gain"]),
    (-0.25, ["bad", "crash"]),
    (-0.25, ["weak", "bad", "bad"]),
    (0.0, ["flat", "coin"]),
    (0.0, []),
    (0.75, ["moon"]),
]


def bucket(w: str) -> int:
    return murmur3_bytewise_tail(w.encode("utf-8")) % 1000


def brute_force_model(posts, buckets=1000, lam=1.0):
    labels = sorted({p[0] for p in posts})
    n, k = len(posts), len(labels)
    n_c = Counter(p[0] for p in posts)
    tf = Counter()
    tot = Counter()
    for label, tokens in posts:
        for w in tokens:
            tf[(label, bucket(w))] += 1
            tot[label] += 1
    prior = {c: math.log(n_c[c] + lam) - math.log(n + k * lam) for c in labels}
    theta = {(c, b): math.log(tf[(c, b)] + lam) - math.log(tot[c] + buckets * lam)
             for c in labels for b in range(buckets)}
    return labels, prior, theta


def brute_force_label(tokens, labels, prior, theta):
    best, best_s = None, None
    for c in labels:  # ascending, so the first of equal scores wins
        s = round(prior[c] + sum(theta[(c, bucket(w))] for w in tokens), 9)
        if best_s is None or s > best_s:
            best, best_s = c, s
    return best


@pytest.fixture()
def training(spark):
    return spark.createDataFrame(POSTS, "label double, tokens array<string>")


def test_fit_matches_formulas(spark, training):
    labels, prior, theta = brute_force_model(POSTS)
    rows = fit_text_scorer(training).collect()
    assert len(rows) == len(labels) * 1000
    for r in rows:
        assert r["log_prior"] == pytest.approx(prior[r["label"]], abs=1e-12)
        assert r["log_theta"] == pytest.approx(theta[(r["label"], r["bucket"])], abs=1e-12)


@pytest.mark.parametrize("classes", [1, 2, 4096])
def test_labels_match_brute_force(spark, training, classes):
    labels, prior, theta = brute_force_model(POSTS)
    model = fit_text_scorer(training).persist()
    queries = [(1, ["good", "gain"]), (2, ["bad"]), (3, []), (4, ["unknown", "words"]), (5, ["moon", "moon"]),
               (6, ["good", "bad", "crash", "crash"]), (7, ["good", "moon"] * 5000)]
    posts = spark.createDataFrame(queries, "id long, tokens array<string>")
    got = {r["id"]: r["predicted_score"] for r in label_posts(posts, model, ["id"], classes=classes).collect()}
    for i, tokens in queries:
        assert got[i] == brute_force_label(tokens, labels, prior, theta), (i, tokens)


def test_no_token_post_gets_largest_prior(spark, training):
    labels, prior, _ = brute_force_model(POSTS)
    model = fit_text_scorer(training)
    posts = spark.createDataFrame([(1, [])], "id long, tokens array<string>")
    got = label_posts(posts, model, ["id"]).first()["predicted_score"]
    top = max(prior.values())
    assert got == min(c for c in labels if prior[c] == top)


def test_rounded_labels(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (-0.04,), (0.949,), (1.0,)], "s double")
    got = [r[0] for r in df.select(rounded_label(F.col("s"), 1)).collect()]
    assert got == [0.3, -0.3, 0.0, 0.9, 1.0]
    assert math.copysign(1, got[2]) == 1.0


def test_minmax_scaling(spark):
    days = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "d int, score double")
    got = [r["scaled_score"] for r in R.minmax_scaled_days(days).orderBy("d").collect()]
    assert got == [-10.0, 0.0, 10.0]
    flat = spark.createDataFrame([(1, 0.2), (2, 0.2)], "d int, score double")
    assert [r["scaled_score"] for r in R.minmax_scaled_days(flat).collect()] == [0.0, 0.0]


def test_no_intercept_fit(spark):
    days = spark.createDataFrame(
        [(1.0, 2.0, True), (2.0, 3.0, True), (-4.0, -9.0, True), (1.0, 1.0, False)],
        "scaled_score double, price_diff double, is_train boolean",
    )
    model = R.fit_no_intercept(days, "X", 0.0, 1.0)
    assert model.weight == pytest.approx(44 / 21)
    assert model.mse == pytest.approx((1 - 44 / 21) ** 2)
    assert (model.n_train, model.n_test) == (3, 1)


def test_fit_with_intercept(spark):
    days = spark.createDataFrame(
        [(0.0, 1.0, True), (1.0, 3.0, True), (2.0, 5.0, True), (3.0, 8.0, False)],
        "scaled_score double, price_diff double, is_train boolean",
    )
    weight, intercept, n, mse = R.fit_with_intercept(days)
    assert (weight, intercept, n) == (pytest.approx(2.0), pytest.approx(1.0), 3)
    assert mse == pytest.approx(1.0)


def test_gradient_descent_matches_per_day_iteration():
    xs, ys = [1.0, 2.0, -4.0, 0.5], [2.0, 3.0, -9.0, 0.0]
    sxx, sxy, m = sum(x * x for x in xs), sum(x * y for x, y in zip(xs, ys)), len(xs)
    # The iteration as defined, over the days one by one.
    w, t_run = 0.0, 0
    for t in range(1, 1001):
        g = sum((w * x - y) * x for x, y in zip(xs, ys)) / m
        new_w = w - g / math.sqrt(t)
        stop = t >= 2 and abs(new_w - w) < 0.001 * max(abs(new_w), 1.0)
        w, t_run = new_w, t
        if stop:
            break
    got_w, got_t = R.gradient_descent(sxx, sxy, m, 1000, 1.0, 0.001)
    assert got_t == t_run
    assert got_w == pytest.approx(w, rel=1e-12)


def test_md5_hasher_buckets_and_model_metadata(spark, training, scratch_dir):
    import hashlib

    from moodcast.functions.hashing import MD5, MURMUR3, term_bucket
    from moodcast.operators.scorer import scorer_metadata
    from moodcast.sinks.models import IncompatibleModel, load_text_scorer, save_text_scorer

    words = ["bitcoin", "café", "", "ビットコイン"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(term_bucket(F.col("w"), 1000, MD5)).collect()]
    want = [int.from_bytes(hashlib.md5(w.encode("utf-8")).digest()[:4], "big") % 1000 for w in words]
    assert got == want

    model = fit_text_scorer(training, hasher=MD5)
    save_text_scorer(model, scratch_dir, scorer_metadata(hasher=MD5))
    loaded, meta = load_text_scorer(spark, scratch_dir, 1000, hasher=MD5)
    assert meta["hasher"] == MD5 and loaded.count() == 4000
    with pytest.raises(IncompatibleModel):
        load_text_scorer(spark, scratch_dir, 1000, hasher=MURMUR3)
    posts = spark.createDataFrame([(1, ["good", "gain"]), (2, ["bad", "crash"])], "id long, tokens array<string>")
    labels = {r["id"]: r["predicted_score"] for r in label_posts(posts, loaded, ["id"], hasher=MD5).collect()}
    assert labels == {1: 0.5, 2: -0.25}


def test_correlation_of_constant_and_short_series_is_null(spark):
    days = [f"2025-01-0{d}" for d in range(1, 6)]
    change = {"moving": [1.0, 3.0, 2.0, 5.0, 4.0], "constant": [0.0] * 5, "one_day": [1.0]}
    rows = [(a, d, x) for a, values in change.items() for d, x in zip(days, values)]
    deltas = spark.createDataFrame(rows, "asset string, date string, price_diff double")
    daily = spark.createDataFrame(list(zip(days, [1.0, 2.0, 3.0, 4.0, 5.0])), "date string, avg_score double")
    out = sentiment_price_correlation(daily, deltas, deltas.withColumnRenamed("price_diff", "next_diff"), deltas.select("asset").distinct())
    got = {r["asset"]: (r["n_days"], r["corr_same_day"]) for r in out.collect()}
    assert got["constant"] == (5, None) and got["one_day"] == (1, None)
    assert abs(got["moving"][1] - 0.8) < 1e-12


def test_scorers_are_compared_on_held_out_lines(spark, data_root):
    """Each scorer's figures follow from its own predictions, computed here in plain Python."""
    from moodcast.functions.text import bigrams, word_tokens
    from moodcast.plans import models
    from moodcast.plans.inputs import Inputs

    folder = f"{data_root}/sf0.001"
    got = {r["scorer"]: r for r in models.text_scorer_comparison(spark, folder).collect()}
    inp = Inputs(spark, folder)
    stop = inp.lexicon.stop_nb
    plain, whole = (word_tokens(F.col("text"), stop, keep) for keep in (False, True))
    lines = inp.scored().select("line_no", "score", "text", plain.alias("words"), whole.alias("whole_words"),
                                F.concat(plain, bigrams(plain)).alias("bigrams")).collect()
    test = [r for r in lines if int(hashlib.md5(f"11:{r['line_no']}".encode()).hexdigest()[:8], 16) / 2**32 >= 0.6]
    held_out = {r["line_no"] for r in test}
    sign = lambda x: (x > 0) - (x < 0)
    for name in ("words", "whole_words", "bigrams"):
        model = brute_force_model([(r["score"], r[name]) for r in lines if r["line_no"] not in held_out])
        found = [brute_force_label(r[name], *model) for r in test]
        labels = [r["score"] for r in test]
        assert got[name]["n_test"] == len(test) > 50
        constant = len(set(found)) == 1  # such predictions have no correlation
        assert got[name]["correlation"] == (None if constant else pytest.approx(np.corrcoef(found, labels)[0, 1]))
        assert got[name]["direction_share"] == pytest.approx(np.mean([sign(a) == sign(b) for a, b in zip(found, labels, strict=True)]))
    assert got["word_lists"]["n_test"] == len(test) and set(got) == {"words", "whole_words", "bigrams", "word_lists"}


def test_scoring_takes_little_memory_at_a_time():
    """Scores of many posts against many classes are never held at once, which would make memory the slowest part."""
    rng = np.random.default_rng(5)
    theta, prior, labels = rng.integers(1, 9, (1000, 1500)).astype(float), np.zeros(1500), np.arange(1500.0)
    posts = [rng.integers(0, 1000, n % 20) for n in range(2000)] + [rng.integers(0, 1000, 3000)]
    best, found = np.full(len(posts), -np.inf), np.full(len(posts), np.nan)
    tracemalloc.start()
    try:
        _improve(best, found, posts, labels, prior, theta)
        assert tracemalloc.get_traced_memory()[1] < 4_000_000
    finally:
        tracemalloc.stop()
    assert all(found[i] == np.argmax(theta[x].sum(axis=0)) for i, x in enumerate(posts))


def test_training_reads_the_posts_once(spark, training):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    assert fit_text_scorer(training.mapInPandas(counted, training.schema)).count() == 4 * 1000
    assert read.value == len(POSTS)


def test_compared_lines_are_tokenized_once(spark, data_root):
    """All scorers take their tokens from one written table, not from the lines again."""
    from moodcast.plans import models

    read = models.text_scorer_comparison(spark, f"{data_root}/sf0.001").inputFiles()
    assert read and not any("scored_lines" in path for path in read)

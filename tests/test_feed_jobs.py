"""Feed jobs without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from moodcast.operators.sentiment import with_word_tokens
from moodcast.plans import feed, models, ticks
from moodcast.plans.inputs import Inputs
from moodcast.sources.tables import read_table
from tests.helpers import murmur3_bytewise_tail


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_hashed_term_counts_match_python_buckets(spark, tables):
    tokens = {r["id"]: r["tokens"] for r in feed.post_word_tokens(spark, tables).collect()}
    want = Counter()
    for pid, toks in tokens.items():
        for w in toks:
            want[(pid, murmur3_bytewise_tail(w.encode("utf-8")) % 1000)] += 1
    got = {(r["id"], r["bucket"]): r["tf"] for r in models.hashed_term_counts(spark, tables).collect()}
    assert got == dict(want)


def test_approx_top_words_bounds(spark, tables):
    k = 100
    tokens = [w for r in feed.post_word_tokens(spark, tables).collect() for w in r["tokens"]]
    exact, total = Counter(tokens), len(tokens)
    got = {r["word"]: r["n"] for r in feed.approx_top_words(spark, tables, k).collect()}
    assert len(got) <= k
    for w, c in exact.items():
        if c > total / k:
            assert w in got
    for w, n in got.items():
        assert exact[w] >= total / (2 * k)
        assert abs(n - exact[w]) <= total / (10 * k)


def test_approx_distinct_authors_within_five_percent(spark, tables):
    events = read_table(spark, tables, "post_events").where(F.col("user").isNotNull())
    times = feed.parsed_post_times(spark, tables).where(F.col("date").isNotNull()).select("id", "date")
    exact = {r["date"]: (r["a"], r["p"]) for r in events.join(times, "id").groupBy("date").agg(
        F.count_distinct("user.id").alias("a"), F.count_distinct("id").alias("p")).collect()}
    got = {r["date"]: (r["n_authors"], r["n_posts"]) for r in feed.approx_distinct_authors_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, (a, p) in exact.items():
        assert got[d][1] == p
        assert abs(got[d][0] - a) <= 0.05 * a


def test_approx_quartiles_rank_bound(spark, tables):
    valid = ticks.valid_price_ticks(spark, tables).withColumn("date", F.to_date("ts"))
    prices = {}
    for r in valid.select("asset", "date", "price").collect():
        prices.setdefault((r["asset"], r["date"]), []).append(r["price"])
    got = ticks.approx_daily_price_quantiles(spark, tables).collect()
    assert len(got) == len(prices)
    for r in got:
        xs = sorted(prices[(r["asset"], r["date"])])
        n = len(xs)
        assert r["n_ticks"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in xs
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            # Some rank of an equal price satisfies the bound.
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in range(lo, hi + 1)), (r, q)


def test_score_posts_match_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.001"
    model = {(r["label"], r["bucket"]): r for r in models.train_text_scorer(spark, tables).collect()}
    labels = sorted({k[0] for k in model})
    tokens = {r["id"]: r["tokens"] for r in feed.post_word_tokens(spark, tables).collect()}
    got = {r["id"]: (r["n_tokens"], r["predicted_score"]) for r in models.score_posts_with_model(spark, tables).collect()}
    assert set(got) == set(tokens)
    for pid, toks in tokens.items():
        buckets = [murmur3_bytewise_tail(w.encode("utf-8")) % 1000 for w in toks]
        best, best_s = None, -math.inf
        for c in labels:
            s = round(model[(c, 0)]["log_prior"] + sum(model[(c, b)]["log_theta"] for b in buckets), 9)
            if s > best_s:
                best, best_s = c, s
        assert got[pid] == (len(toks), best), pid


def test_text_scorer_evaluation_is_consistent(spark, data_root):
    r = models.text_scorer_evaluation(spark, f"{data_root}/sf0.01").first()
    good = Inputs(spark, f"{data_root}/sf0.01").scored().count()
    assert r["n_train"] + r["n_test"] == good
    assert 0.0 <= r["accuracy"] <= 1.0
    assert r["mse"] >= 0.0


def round_half_away(score: float) -> float:
    return float(Decimal(repr(score)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("job, label", [("train_text_scorer", lambda s: s), ("train_text_scorer_rounded", round_half_away)])
def test_scorer_tables_match_brute_force(spark, data_root, job, label):
    tables = f"{data_root}/sf0.001"
    inp = Inputs(spark, tables)
    lines = inp.scored().select("line_no", "score")
    tokens = with_word_tokens(inp.scored(), inp.lexicon)
    posts = [(label(r["score"]) + 0.0, r["tokens"]) for r in tokens.select("score", "tokens").collect()]
    assert len(posts) == lines.count()
    classes = sorted({c for c, _ in posts})
    n, k = len(posts), len(classes)
    n_c = Counter(c for c, _ in posts)
    tf, tot = Counter(), Counter()
    for c, toks in posts:
        for w in toks:
            tf[(c, murmur3_bytewise_tail(w.encode("utf-8")) % 1000)] += 1
            tot[c] += 1
    got = getattr(models, job)(spark, tables).collect()
    assert len(got) == k * 1000
    for r in got:
        c, b = r["label"], r["bucket"]
        assert r["log_prior"] == pytest.approx(math.log(n_c[c] + 1) - math.log(n + k), abs=1e-12)
        assert r["log_theta"] == pytest.approx(math.log(tf[(c, b)] + 1) - math.log(tot[c] + 1000), abs=1e-12)


def test_batch_forecast_matches_its_parts(spark, data_root):
    from moodcast.sinks.models import load_price_model

    tables = f"{data_root}/sf0.01"
    inp = Inputs(spark, tables)
    scorer, _ = models.text_scorer_model(inp)
    price, path = models.price_model(inp)
    rows = read_table(spark, tables, "capture_rows")
    labelled = models._label_feed_posts(inp, rows.where(F.col("text").isNotNull()).select("batch_no", "text"),
                                        scorer, ["batch_no"])
    labels = {}
    for r in labelled.collect():
        labels.setdefault(r["batch_no"], []).append(r["predicted_score"])
    model = load_price_model(spark, path)
    got = {r["batch_no"]: r for r in models.batch_forecast(spark, tables).collect()}
    assert set(got) == {r[0] for r in rows.select("batch_no").distinct().collect()}
    for b, r in got.items():
        xs = labels.get(b, [])
        assert r["n_posts"] == len(xs)
        if not xs:
            assert r["avg_score"] is None and r["predicted_diff"] is None
            continue
        avg = sum(xs) / len(xs)
        assert r["avg_score"] == pytest.approx(avg, abs=1e-12)
        span = model.score_max - model.score_min
        scaled = 0.0 if span == 0 else (avg - model.score_min) / span * 20 - 10
        assert r["predicted_diff"] == pytest.approx(model.weight * scaled + model.intercept, rel=1e-9, abs=1e-9)
    again = {r["batch_no"]: tuple(r) for r in models.model_round_trip(spark, tables).collect()}
    assert again == {b: tuple(r) for b, r in got.items()}


def test_text_scorer_evaluation_split_by_line_hash(spark, data_root):
    import hashlib

    tables = f"{data_root}/sf0.01"
    line_nos = [r[0] for r in Inputs(spark, tables).scored().select("line_no").collect()]
    n_train = sum(int.from_bytes(hashlib.md5(f"11:{n}".encode()).digest()[:4], "big") / 2**32 < 0.6 for n in line_nos)
    r = models.text_scorer_evaluation(spark, tables).first()
    assert (r["n_train"], r["n_test"]) == (n_train, len(line_nos) - n_train)


def test_tuple_lines_cover_every_row(spark, data_root):
    from moodcast.plans import history

    tables = f"{data_root}/sf0.01"
    inp = Inputs(spark, tables)
    lines = history.delta_tuple_lines(spark, tables)
    counts = {r["table"]: r["count"] for r in lines.groupBy("table").count().collect()}
    assert counts["deltas"] == inp.deltas().count()
    assert counts["scored"] == inp.scored().count()
    assert counts["bundles"] == history.day_bundles_with_price(spark, tables).count()
    assert lines.where(~F.col("line").rlike(r"^\(.*\)$")).count() == 0


def test_forecast_log_keeps_every_run(spark, data_root):
    tables = f"{data_root}/sf0.001"
    first = models.batch_forecast(spark, tables).count()
    before = models.forecast_log_report(spark, tables).count()
    models.batch_forecast(spark, tables)
    report = {r["run_id"]: r for r in models.forecast_log_report(spark, tables).collect()}
    assert len(report) == before + 1 >= 2
    assert models.forecast_log_report(spark, tables).count() == len(report)
    assert all(r["n_batches"] == first for r in report.values())
    assert all(r["n_forecasts"] <= r["n_batches"] for r in report.values())

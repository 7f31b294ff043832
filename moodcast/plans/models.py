"""Jobs that train, evaluate, save and apply the two models.

The text scorer is a naive Bayes model over 1,000 hashed term buckets,
trained on labelled lines (or on word-list scores of raw posts).  The price
model regresses a day's price change on its min-max scaled mean sentiment.
Forecasts label posts with the scorer, average the labels per group and
apply the price model.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.hashing import NUM_BUCKETS, split_fraction
from moodcast.functions.text import bigrams, word_tokens
from moodcast.operators import posts as P
from moodcast.operators import regression as R
from moodcast.operators import sentiment
from moodcast.operators.forecast import forecast
from moodcast.operators.scorer import (
    class_label,
    fit_text_scorer,
    hashed_tf,
    label_posts,
    rounded_label,
    scorer_metadata,
)
from moodcast.plans.inputs import DEFAULT_ASSET, Inputs
from moodcast.plans.model_store import fingerprint, model_folder
from moodcast.sinks.capture import write_capture_csv
from moodcast.session import path_exists, shared_root
from moodcast.sinks.models import (
    FORECAST_LOG_SCHEMA,
    append_forecast,
    load_price_model,
    load_text_scorer,
    save_price_model,
    save_text_scorer,
)
from moodcast.sources.capture import read_capture_csv
from moodcast.sources.lines import parse_raw_lines
from moodcast.sources.tables import table_path


# -- text scorer ------------------------------------------------------------

def _training_posts(inp: Inputs, label: F.Column, lines: DataFrame | None = None) -> DataFrame:
    scored = inp.scored() if lines is None else lines
    posts = scored.select(label.alias("label"), F.col("text"))
    return sentiment.with_word_tokens(posts, inp.lexicon).select("label", "tokens")


def _fit_and_save(inp: Inputs, posts: DataFrame, kind: str, label_source: str, inputs: list[str],
                  retrain: bool = False) -> tuple[DataFrame, str]:
    """Train and save a scorer, or reuse one saved for the same inputs."""
    meta = scorer_metadata(NUM_BUCKETS, 1.0, label_source)
    key = fingerprint(inp.spark, [table_path(inp.data_dir, t) for t in inputs], meta)

    def train(path: str) -> None:
        save_text_scorer(fit_text_scorer(posts, NUM_BUCKETS), path, meta)

    path = model_folder(inp.spark, kind, key, train, marker="meta", retrain=retrain)
    saved, _ = load_text_scorer(inp.spark, path, NUM_BUCKETS)
    return saved, path


def text_scorer_model(inp: Inputs, retrain: bool = False) -> tuple[DataFrame, str]:
    """The scorer fitted on all good labelled lines, saved; returns the saved table and folder."""
    posts = _training_posts(inp, class_label(F.col("score")))
    return _fit_and_save(inp, posts, "text_scorer", "score", ["scored_lines", "word_lists"], retrain)


def train_text_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes scorer, one class per distinct score, saved with its hasher and bucket count."""
    model, _ = text_scorer_model(Inputs(spark, data_dir), retrain=True)
    return model


def train_text_scorer_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer trained on scores rounded to one decimal (at most 21 classes)."""
    inp = Inputs(spark, data_dir)
    posts = _training_posts(inp, rounded_label(F.col("score"), 1))
    model, _ = _fit_and_save(inp, posts, "text_scorer_rounded", "score_rounded_1", ["scored_lines", "word_lists"],
                             retrain=True)
    return model


def train_scorer_from_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer trained on raw posts labelled by their word-list score."""
    inp = Inputs(spark, data_dir)
    raw = parse_raw_lines(inp.table("raw_post_lines")).where(~F.col("corrupt")).select("text")
    labelled = sentiment.with_lexicon_score(raw, inp.lexicon).select(
        class_label(F.col("score")).alias("label"), "text"
    )
    posts = sentiment.with_word_tokens(labelled, inp.lexicon).select("label", "tokens")
    model, _ = _fit_and_save(inp, posts, "text_scorer_lexicon", "lexicon_score", ["raw_post_lines", "word_lists"],
                             retrain=True)
    return model


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and hash bucket: the raw count of the post's tokens in that bucket."""
    inp = Inputs(spark, data_dir)
    posts = sentiment.with_word_tokens(sentiment.post_texts(inp.events), inp.lexicon)
    return hashed_tf(posts, "id", NUM_BUCKETS)


def _label_feed_posts(inp: Inputs, posts: DataFrame, model: DataFrame, keep: list[str],
                      saved_at: str | None = None) -> DataFrame:
    tokens = sentiment.with_word_tokens(posts, inp.lexicon)
    return label_posts(tokens.withColumn("n_tokens", F.size("tokens").cast("int")), model, keep + ["n_tokens"],
                       saved_at=saved_at)


def score_posts_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed post labelled with the scorer's most likely score class."""
    inp = Inputs(spark, data_dir)
    model, path = text_scorer_model(inp)
    labelled = _label_feed_posts(inp, sentiment.post_texts(inp.events), model, ["id"], saved_at=path)
    return labelled.select("id", "n_tokens", "predicted_score")


def _held_out_lines(inp: Inputs, seed: int, fraction: float) -> tuple[DataFrame, DataFrame]:
    """The labelled lines to train on and those to test on."""
    return _parts(_with_part(inp, seed, fraction))


def _with_part(inp: Inputs, seed: int, fraction: float) -> DataFrame:
    return inp.scored().withColumn("is_train", split_fraction(seed, F.col("line_no")) < F.lit(fraction))


def _parts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return lines.where("is_train"), lines.where(~F.col("is_train"))


def _fitted(inp: Inputs, train: DataFrame) -> DataFrame:
    """A scorer for ``score, tokens``, written so that it is fitted once."""
    path = inp.out("evaluated_scorer")
    fit_text_scorer(train.select(class_label(F.col("score")).alias("label"), "tokens"), NUM_BUCKETS).write.parquet(path)
    return inp.spark.read.parquet(path)


def text_scorer_evaluation(spark: SparkSession, data_dir: str, seed: int = 11, fraction: float = 0.6) -> DataFrame:
    """Train on a seeded share of labelled lines and measure accuracy and error on the rest."""
    inp = Inputs(spark, data_dir)
    train, test = (sentiment.with_word_tokens(x, inp.lexicon) for x in _held_out_lines(inp, seed, fraction))
    labelled = label_posts(test, _fitted(inp, train), ["line_no", "score"])
    n_train = train.count()
    stats = labelled.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted_score") == F.col("score")).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col("predicted_score") - F.col("score"), 2)).alias("mse"),
    )
    return stats.select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "accuracy", "mse")


def text_scorer_comparison(spark: SparkSession, data_dir: str, seed: int = 11, fraction: float = 0.6) -> DataFrame:
    """Compare four scorers on the same held-out lines.

    ``words`` is the deployed text scorer; ``whole_words`` keeps words whole when markup goes; ``bigrams`` adds pairs of
    words to its features; ``word_lists`` counts list words and is not trained.
    """
    inp = Inputs(spark, data_dir)
    words = {name: word_tokens(F.col("text"), inp.lexicon.stop_nb, keep).alias(name) for name, keep in (("words", False), ("whole_words", True))}
    lines = _with_part(inp, seed, fraction).select(F.col("score").alias("label"), "is_train", "text", *words.values())
    # Written, so that each line is parsed and tokenized once for all scorers.
    path = inp.out("compared_lines")
    sentiment.with_lexicon_score(lines, inp.lexicon).select(
        F.col("label").alias("score"), "is_train", *words, F.col("score").cast("double").alias("predicted_score")).write.parquet(path)
    train, test = _parts(spark.read.parquet(path))
    tokens = {name: F.col(name) for name in words} | {"bigrams": F.concat("words", bigrams(F.col("words")))}
    found = {name: label_posts(test.select("score", column.alias("tokens")), _fitted(inp, train.select("score", column.alias("tokens"))), ["score"])
             for name, column in tokens.items()}
    found["word_lists"] = test.select("score", "predicted_score")
    return reduce(DataFrame.union, [_agreement(predicted, name) for name, predicted in found.items()])


def _agreement(predicted: DataFrame, name: str) -> DataFrame:
    """One row: how far predicted scores follow the labels, and how often they have the same sign."""
    x, y = "predicted_score", "score"
    # A constant series has no correlation; corr() would divide by zero.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return predicted.agg(
        F.count(F.lit(1)).alias("n_test"), F.when(F.count(F.lit(1)) >= 2, correlation).alias("correlation"),
        F.avg((F.signum(x) == F.signum(y)).cast("double")).alias("direction_share"),
    ).select(F.lit(name).alias("scorer"), "n_test", "correlation", "direction_share")


# -- price model ------------------------------------------------------------

def _training_days(inp: Inputs, asset: str) -> DataFrame:
    return sentiment.training_table(inp.scored(), inp.asset_deltas(asset))


def _scaled_split_days(inp: Inputs, asset: str):
    """Training days with ``scaled_score``, ``h`` and ``is_train``, persisted, and the bounds."""
    days = _training_days(inp, asset).persist()
    mn, mx = R.score_bounds(days)
    scaled = R.with_split(days.withColumn("scaled_score", R.scaled(F.col("score"), mn, mx)))
    return scaled.persist(), mn, mx


def price_model(inp: Inputs, asset: str = DEFAULT_ASSET, retrain: bool = False) -> tuple[R.PriceModel, str]:
    """Fit the no-intercept regression and save it with its scaler bounds (or reuse a saved fit)."""
    params = {"asset": asset, "seed": R.SPLIT_SEED, "fraction": R.TRAIN_FRACTION}
    key = fingerprint(inp.spark, [table_path(inp.data_dir, t) for t in ("scored_lines", "market_days")], params)

    def train(path: str) -> None:
        days, mn, mx = _scaled_split_days(inp, asset)
        save_price_model(inp.spark, R.fit_no_intercept(days, asset, mn, mx), f"{path}/model")

    path = model_folder(inp.spark, "price_model", key, train, marker="model", retrain=retrain)
    return load_price_model(inp.spark, f"{path}/model"), f"{path}/model"


def minmax_scaled_days(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Training days with the mean score rescaled onto -10..10."""
    inp = Inputs(spark, data_dir)
    return R.minmax_scaled_days(_training_days(inp, asset))


def train_test_split_days(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET, seed: int = 11,
                          fraction: float = 0.6) -> DataFrame:
    """Each training day's seeded hash and its train or test assignment."""
    inp = Inputs(spark, data_dir)
    return R.with_split(_training_days(inp, asset), seed, fraction).select("date", "h", "is_train")


def train_price_model(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Fit, evaluate and save the price model; one row with weight, bounds and hold-out error."""
    inp = Inputs(spark, data_dir)
    model, path = price_model(inp, asset, retrain=True)
    return spark.read.parquet(path)


def price_model_with_intercept(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Exact least squares with an intercept on the training days."""
    inp = Inputs(spark, data_dir)
    days, _, _ = _scaled_split_days(inp, asset)
    weight, intercept, n_train, mse = R.fit_with_intercept(days)
    return spark.createDataFrame(
        [(asset, weight, intercept, n_train, mse)],
        "asset string, weight double, intercept double, n_train bigint, mse double",
    )


def price_model_predictions(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Each training day's actual change beside the saved model's prediction."""
    inp = Inputs(spark, data_dir)
    model, _ = price_model(inp, asset)
    days, _, _ = _scaled_split_days(inp, asset)
    predicted = R.predictions(model)
    return days.select(
        "date",
        "is_train",
        "scaled_score",
        F.col("price_diff").alias("actual"),
        predicted.alias("predicted"),
        (F.col("price_diff") - predicted).alias("error"),
    )


def sgd_price_model(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET, iterations: int = 1000,
                    step: float = 1.0, tolerance: float = 0.001) -> DataFrame:
    """The no-intercept regression fitted by full-batch gradient descent with a decaying step."""
    inp = Inputs(spark, data_dir)
    days, _, _ = _scaled_split_days(inp, asset)
    train = days.where("is_train")
    s = train.agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(F.col("scaled_score") * F.col("scaled_score")).alias("sxx"),
        F.sum(F.col("scaled_score") * F.col("price_diff")).alias("sxy"),
    ).first()
    weight, run = None, 0
    if s["m"]:
        weight, run = R.gradient_descent(float(s["sxx"]), float(s["sxy"]), int(s["m"]), iterations, step, tolerance)
    mse = R.test_mse(days, "scaled_score", "price_diff", weight, 0.0)
    return spark.createDataFrame(
        [(asset, weight, run, mse)], "asset string, weight double, iterations int, mse double"
    )


# -- forecasts --------------------------------------------------------------

def _forecast_batches(inp: Inputs, captured: DataFrame, scorer: DataFrame, model: R.PriceModel,
                      scorer_path: str | None = None) -> DataFrame:
    batches = captured.select("batch_no").distinct()
    posts = captured.where(F.col("text").isNotNull()).select("batch_no", "text")
    labelled = _label_feed_posts(inp, posts, scorer, ["batch_no"], saved_at=scorer_path)
    per_batch = forecast(labelled, model, ["batch_no"])
    joined = batches.join(per_batch, "batch_no", "left")
    return joined.select(
        "batch_no",
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        "avg_score",
        "predicted_diff",
    )


def _captured_batches(inp: Inputs) -> DataFrame:
    """The capture table as the collector leaves it: header CSVs, read back by their dotted names."""
    path = inp.out("capture_csv")
    write_capture_csv(inp.table("capture_rows"), path, mode="overwrite")
    return read_capture_csv(inp.spark, path)


def forecast_log_path(spark: SparkSession, data_dir: str) -> str:
    """The forecast log of one input folder: a table under the shared folder every run appends to."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark).rstrip('/')}/moodcast/forecast_log/{key}"


def batch_forecast(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET,
                   scorer_path: str | None = None, model_path: str | None = None,
                   log_path: str | None = None) -> DataFrame:
    """Forecast the price change for each captured batch and append it to the forecast log.

    Models are loaded from ``scorer_path`` and ``model_path``; without them
    both are trained and saved first.  Returns this run's rows of the log.
    """
    inp = Inputs(spark, data_dir)
    if scorer_path is None:
        _, scorer_path = text_scorer_model(inp)
    if model_path is None:
        _, model_path = price_model(inp, asset)
    scorer, _ = load_text_scorer(spark, scorer_path, NUM_BUCKETS)
    model = load_price_model(spark, model_path)
    result = _forecast_batches(inp, _captured_batches(inp), scorer, model, scorer_path)
    log = log_path or forecast_log_path(spark, data_dir)
    run_id = append_forecast(result, log)
    return (
        spark.read.schema(FORECAST_LOG_SCHEMA).parquet(log)
        .where(F.col("run_id") == F.lit(run_id))
        .select("batch_no", "n_posts", "avg_score", "predicted_diff")
    )


def forecast_log_report(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Per run of the batch forecast: when it ran, how many batches it covered and forecast.

    Summarises every run the log holds: batches, batches with a forecast,
    posts scored and the mean predicted change.  Reading the report adds
    nothing to the log; only where there is none yet, a first forecast runs.
    """
    path = forecast_log_path(spark, data_dir)
    if not path_exists(spark, path):
        batch_forecast(spark, data_dir, asset)
    log = spark.read.schema(FORECAST_LOG_SCHEMA).parquet(path)
    return log.groupBy("run_id").agg(
        F.min("run_at").alias("run_at"),
        F.count(F.lit(1)).alias("n_batches"),
        F.count("predicted_diff").alias("n_forecasts"),
        F.sum("n_posts").alias("n_posts"),
        F.avg("predicted_diff").alias("avg_predicted_diff"),
    )


def model_round_trip(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Save both models, reload them and forecast with the reloaded copies."""
    inp = Inputs(spark, data_dir)
    _, scorer_path = text_scorer_model(inp, retrain=True)
    _, model_path = price_model(inp, asset, retrain=True)
    scorer, _ = load_text_scorer(spark, scorer_path, NUM_BUCKETS)
    model = load_price_model(spark, model_path)
    return _forecast_batches(inp, _captured_batches(inp), scorer, model)


def daily_forecast_backtest(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Replay the forecast per posting day and compare it with the actual change."""
    inp = Inputs(spark, data_dir)
    scorer, scorer_path = text_scorer_model(inp)
    model, _ = price_model(inp, asset)
    posts = P.dated_posts(inp.events).select("date", "text")
    labelled = _label_feed_posts(inp, posts, scorer, ["date"], saved_at=scorer_path)
    daily = forecast(labelled, model, ["date"])
    actual = inp.asset_deltas(asset).select("date", F.col("price_diff").alias("actual_diff"))
    out = daily.join(actual, "date", "left")
    return out.select(
        "date", "n_posts", "avg_score", "predicted_diff", "actual_diff",
        (F.col("actual_diff") - F.col("predicted_diff")).alias("error"),
    )


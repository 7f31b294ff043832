"""Multinomial naive Bayes text scorer over hashed term counts.

Training is one pass over the posts: posts per class (with their token totals)
and token counts per class and bucket, gathered into one small map per
class, which are written, and from which the full class x bucket table is generated.  All are algebraic, so a class holding most
posts is combined on the map side.  With ``N`` posts, ``K`` classes, ``B``
buckets and smoothing ``l``:

    log_prior[c]   = ln(n_c + l)     - ln(N + K*l)
    log_theta[c,b] = ln(tf[c,b] + l) - ln(sum_b tf[c,b] + B*l)

Scoring picks, for every post, the class maximising
``log_prior[c] + sum_b tf[b] * log_theta[c,b]`` rounded to 9 decimals, the
smallest label winning ties.  The model is a ``K x B`` matrix, cut into blocks of
classes of a fixed size.  Each block is broadcast, and every task scores its posts with
NumPy against one block after the other, keeping the best class so far.  So a model may
have any number of classes, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.functions.hashing import HASHER_NAME, NUM_BUCKETS, term_bucket, token_buckets
from moodcast.session import job_dir

# Executors need not have this package installed to run the scoring tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_DECIMALS = 9
#: Classes per block: with 1,000 buckets, a block takes 32 MB.
CLASSES_PER_BLOCK = 4096
#: Posts that are scored at a time, each taking a row as wide as the block has classes.
POSTS_PER_CHUNK = 16

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("label", T.DoubleType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("log_prior", T.DoubleType()),
        T.StructField("log_theta", T.DoubleType()),
    ]
)


def class_label(score: F.Column) -> F.Column:
    """A score as a class label; 0 and -0 are one class."""
    return F.when(score == 0, F.lit(0.0)).otherwise(score.cast("double"))


def rounded_label(score: F.Column, decimals: int = 1) -> F.Column:
    """A score rounded half away from zero, as a class label (at most 21 classes for one decimal)."""
    return class_label(F.round(score.cast("decimal(38,18)"), decimals).cast("double"))


def hashed_tf(posts: DataFrame, key: str = "id", num_buckets: int = NUM_BUCKETS,
              hasher: str = HASHER_NAME) -> DataFrame:
    """Raw term counts per post and hash bucket: ``key, bucket, tf`` (no inverse document weight)."""
    return (
        posts.select(key, F.explode("tokens").alias("w"))
        .select(key, term_bucket(F.col("w"), num_buckets, hasher).cast("int").alias("bucket"))
        .groupBy(key, "bucket")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def fit_text_scorer(posts: DataFrame, num_buckets: int = NUM_BUCKETS, smoothing: float = 1.0,
                    hasher: str = HASHER_NAME) -> DataFrame:
    """Fit on ``label double, tokens array<string>``; one row per class and bucket."""
    spark = posts.sparkSession
    # One pass: bucket -1 stands for the post itself.  A plain explode would also filter on the tokens' number, and so
    # tokenize each text again.
    buckets = F.coalesce(token_buckets(F.col("tokens"), num_buckets, hasher), F.array().cast("array<int>"))
    counts = posts.select("label", F.explode_outer(F.concat(F.array(F.lit(-1)), buckets)).alias("bucket")).groupBy(
        "label", "bucket").agg(F.count(F.lit(1)).alias("tf"))
    # Seen (class, bucket) counts, one map of at most ``num_buckets`` entries
    # per class; the dense class x bucket table is then generated per class
    # without joining the grid against the counts.
    of_tokens = F.col("bucket") >= 0
    path = job_dir(spark, "scorer_classes")
    counts.groupBy("label").agg(
        F.sum(F.when(~of_tokens, F.col("tf"))).alias("n_c"), F.coalesce(F.sum(F.when(of_tokens, F.col("tf"))), F.lit(0)).alias("tokens_c"),
        F.map_from_entries(F.collect_list(F.when(of_tokens, F.struct("bucket", "tf")))).alias("tf_map"),
    ).write.parquet(path)
    classes = spark.read.parquet(path)
    totals = classes.agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n_posts, n_classes = int(totals["n"] or 0), int(totals["k"] or 0)
    if n_classes == 0:
        return spark.createDataFrame([], MODEL_SCHEMA)
    lam = float(smoothing)
    grid = classes.select(
        "label", "n_c", "tokens_c", "tf_map",
        F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias("bucket"),
    )
    seen = F.coalesce(F.try_element_at(F.col("tf_map"), F.col("bucket")), F.lit(0))
    model = grid.select(
        "label",
        "bucket",
        (F.log(F.col("n_c") + lam) - F.log(F.lit(n_posts + n_classes * lam))).alias("log_prior"),
        (F.log(seen + lam) - F.log(F.col("tokens_c") + num_buckets * lam)).alias("log_theta"),
    )
    return model


def arrow_to_pandas(df: DataFrame) -> pd.DataFrame:
    """``toPandas`` through Arrow batches, restoring the session setting afterwards."""
    conf = df.sparkSession.conf
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return df.toPandas()
    finally:
        conf.set(key, before)


def model_blocks(model: DataFrame, num_buckets: int = NUM_BUCKETS, classes: int = CLASSES_PER_BLOCK,
                 saved_at: str | None = None) -> list[Broadcast]:
    """A model as broadcast blocks of classes: ascending labels, priors and a ``B x K`` matrix each.

    The driver holds one block at a time.  ``saved_at`` names the folder of a saved, immutable model, whose blocks
    are kept for the next job of this session that scores with it.
    """
    context = model.sparkSession.sparkContext
    key = (context.applicationId, saved_at, num_buckets, classes)
    if saved_at is not None and key in _LOADED:
        return _LOADED[key]
    labels = np.sort([row["label"] for row in model.select("label").distinct().collect()]).astype(float)
    blocks = []
    for start in range(0, len(labels), classes):
        own = labels[start:start + classes]
        rows = arrow_to_pandas(model.where(F.col("label").between(float(own[0]), float(own[-1])))
                               .select("label", "bucket", "log_prior", "log_theta"))
        at = np.searchsorted(own, rows["label"].to_numpy())
        theta_t, prior = np.zeros((num_buckets, len(own))), np.zeros(len(own))
        theta_t[rows["bucket"].to_numpy(), at] = rows["log_theta"].to_numpy()
        prior[at] = rows["log_prior"].to_numpy()
        blocks.append(context.broadcast((own, prior, theta_t)))
    if saved_at is not None:
        _LOADED.clear()
        _LOADED[key] = blocks
    return blocks


_LOADED: dict = {}


def _improve(best: np.ndarray, found: np.ndarray, buckets: Sequence[np.ndarray], labels: np.ndarray, prior: np.ndarray,
             theta_t: np.ndarray) -> None:
    """Compare each post's best score so far with a block's classes; ``best`` and ``found`` change in place.

    A post's class scores are the priors plus the matrix rows of its tokens.  Few posts are taken at a time, so that
    their scores stay in the processor's cache.
    """
    scores = np.empty((POSTS_PER_CHUNK, len(labels)))
    for start in range(0, len(buckets), POSTS_PER_CHUNK):
        chunk = buckets[start:start + POSTS_PER_CHUNK]
        own = scores[:len(chunk)]
        for row, tokens in zip(own, chunk, strict=True):
            if len(tokens) > len(theta_t):  # a long post: its rows would take more memory than the matrix
                np.matmul(np.bincount(tokens, minlength=len(theta_t)).astype(float), theta_t, out=row)
            else:
                np.add.reduce(theta_t[tokens], axis=0, out=row)
        own += prior
        top = np.argmax(own, axis=1)
        score = own[np.arange(len(chunk)), top]
        # Only classes this close to the best can equal it once rounded; the first of them wins.
        close = np.argmax(own >= score[:, None] - 2 * 10.0**-SCORE_DECIMALS, axis=1)
        for i in np.flatnonzero(close != top):
            top[i] = np.argmax(np.round(own[i], SCORE_DECIMALS))
        score = np.round(score, SCORE_DECIMALS)
        posts = np.arange(start, start + len(chunk))
        better = score > best[posts]
        best[posts[better]], found[posts[better]] = score[better], labels[top[better]]


def label_posts(posts: DataFrame, model: DataFrame | Sequence[Broadcast], keep: Sequence[str], tokens_col: str = "tokens",
                num_buckets: int = NUM_BUCKETS, saved_at: str | None = None, hasher: str = HASHER_NAME,
                classes: int = CLASSES_PER_BLOCK) -> DataFrame:
    """Add ``predicted_score`` to posts holding a token array.

    ``model`` is a model table or its :func:`model_blocks`.  ``keep`` names the columns carried through (they must have
    flat types).  A model without classes gives NULL.
    """
    keep = list(keep)
    blocks = model_blocks(model, num_buckets, classes, saved_at) if isinstance(model, DataFrame) else list(model)
    staged = posts.select(*keep, token_buckets(F.col(tokens_col), num_buckets, hasher).alias("_buckets"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = [np.asarray([] if x is None else x, np.int64) for x in batch["_buckets"]]
            best, found = np.full(len(batch), -np.inf), np.full(len(batch), np.nan)
            for block in blocks if len(batch) else ():
                _improve(best, found, buckets, *block.value)
                if len(blocks) > 1 and hasattr(block, "_path"):
                    vars(block).pop("_value", None)  # a worker holds one block at a time
            yield batch[keep].assign(predicted_score=found)

    fields = [f for f in staged.schema.fields if f.name in keep]
    return staged.mapInPandas(run, T.StructType([*fields, T.StructField("predicted_score", T.DoubleType())]))


def scorer_metadata(num_buckets: int = NUM_BUCKETS, smoothing: float = 1.0, label_source: str = "score",
                    hasher: str = HASHER_NAME) -> dict:
    return {
        "hasher": hasher,
        "num_buckets": num_buckets,
        "smoothing": smoothing,
        "label_source": label_source,
    }

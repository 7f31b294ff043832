"""The one-feature price regression: scaling, split, fits, predictions.

The regression explains a day's price change by that day's mean sentiment,
min-max scaled onto [-10, 10].  Its inputs are one row per day, so every fit
reduces to a handful of sums computed in one Spark aggregation; only those
sums reach the driver.  Gradient descent, the classic trainer for this
model, is replayed on the driver from the same sums (the full-batch
gradient of a no-intercept least-squares fit depends on the data only
through ``sum(x*x)``, ``sum(x*y)`` and the day count).
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions.hashing import split_fraction

SCALE_LO = -10.0
SCALE_HI = 10.0
SPLIT_SEED = 11
TRAIN_FRACTION = 0.6


@dataclass
class PriceModel:
    """A fitted price model with the scaler bounds it was trained with."""

    asset: str
    weight: float | None
    intercept: float | None
    score_min: float | None
    score_max: float | None
    n_train: int
    n_test: int
    mse: float | None

    def as_row(self) -> dict:
        return asdict(self)


def score_bounds(days: DataFrame, col: str = "score") -> tuple[float | None, float | None]:
    r = days.agg(F.min(col).alias("mn"), F.max(col).alias("mx")).first()
    return r["mn"], r["mx"]


def scaled(x: F.Column, mn: float | None, mx: float | None, lo: float = SCALE_LO, hi: float = SCALE_HI) -> F.Column:
    """Min-max scaling onto [lo, hi]; a constant column maps to the midpoint."""
    if mn is None or mx is None:
        return F.lit(None).cast("double")
    if mx == mn:
        return F.when(x.isNotNull(), F.lit((lo + hi) / 2.0))
    return (x - F.lit(mn)) / F.lit(mx - mn) * F.lit(hi - lo) + F.lit(lo)


def minmax_scaled_days(days: DataFrame, lo: float = SCALE_LO, hi: float = SCALE_HI) -> DataFrame:
    mn, mx = score_bounds(days)
    return days.withColumn("scaled_score", scaled(F.col("score"), mn, mx, lo, hi))


def with_split(days: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION,
               key: str = "date") -> DataFrame:
    """Add ``h`` and ``is_train``: a seeded hash of the key decides, independent of partitioning."""
    h = split_fraction(seed, F.col(key))
    return days.withColumn("h", h).withColumn("is_train", F.col("h") < F.lit(fraction))


def _sums(days: DataFrame, x: str, y: str):
    tr = F.col("is_train")
    te = ~F.col("is_train")
    return days.agg(
        F.count_if(tr).alias("m"),
        F.count_if(te).alias("n_test"),
        F.sum(F.when(tr, F.col(x) * F.col(x))).alias("sxx"),
        F.sum(F.when(tr, F.col(x) * F.col(y))).alias("sxy"),
        F.sum(F.when(tr, F.col(x))).alias("sx"),
        F.sum(F.when(tr, F.col(y))).alias("sy"),
    ).first()


def test_mse(days: DataFrame, x: str, y: str, weight: float | None, intercept: float | None) -> float | None:
    if weight is None or intercept is None:
        return None
    err = F.col(y) - (F.lit(weight) * F.col(x) + F.lit(intercept))
    return days.where(~F.col("is_train")).agg(F.avg(err * err).alias("mse")).first()["mse"]


def fit_no_intercept(days: DataFrame, asset: str, mn, mx, x: str = "scaled_score", y: str = "price_diff") -> PriceModel:
    """Exact least squares through the origin: ``weight = sum(x*y) / sum(x*x)`` over training days."""
    s = _sums(days, x, y)
    weight = None
    if s["m"] and s["sxx"]:
        weight = float(s["sxy"]) / float(s["sxx"])
    mse = test_mse(days, x, y, weight, 0.0)
    return PriceModel(asset, weight, 0.0, mn, mx, int(s["m"]), int(s["n_test"]), mse)


def fit_with_intercept(days: DataFrame, x: str = "scaled_score", y: str = "price_diff"):
    """Exact least squares with an intercept; NULLs with fewer than two days or constant x."""
    s = _sums(days, x, y)
    m = int(s["m"])
    weight = intercept = None
    if m >= 2:
        # Centered moments through Spark's numerically stable aggregates.
        stats = days.where("is_train").agg(
            F.var_pop(x).alias("var"), F.covar_pop(x, y).alias("cov"), F.avg(x).alias("mx"), F.avg(y).alias("my")
        ).first()
        var, cov = stats["var"], stats["cov"]
        if var is not None and var > 0:
            weight = cov / var
            intercept = stats["my"] - weight * stats["mx"]
    mse = test_mse(days, x, y, weight, intercept)
    return weight, intercept, m, mse


def gradient_descent(sxx: float, sxy: float, m: int, iterations: int = 1000, step: float = 1.0,
                     tolerance: float = 0.001) -> tuple[float, int]:
    """Full-batch gradient descent on the no-intercept least-squares loss.

    ``g = (w * sxx - sxy) / m`` equals the mean of ``(w*x - y) * x`` over the
    ``m`` training days.  The step decays as ``step / sqrt(t)``; iteration
    stops early once the relative change of ``w`` drops under ``tolerance``.
    """
    w = 0.0
    t = 0
    for t in range(1, iterations + 1):
        g = (w * sxx - sxy) / m
        new_w = w - (step / math.sqrt(t)) * g
        converged = t >= 2 and abs(new_w - w) < tolerance * max(abs(new_w), 1.0)
        w = new_w
        if converged:
            break
    return w, t


def predictions(model: PriceModel, x: str = "scaled_score") -> F.Column:
    if model.weight is None:
        return F.lit(None).cast("double")
    return F.lit(model.weight) * F.col(x) + F.lit(model.intercept or 0.0)


def walk_forward(days: DataFrame, min_days: int = 30) -> DataFrame:
    """Forecast each day's ``next_diff`` from the asset's earlier days only, as a trader would have had to.

    ``days`` has ``asset, date, score, next_diff``.  Scores are scaled onto [-10, 10] by the bounds of the earlier days,
    which change daily; the day's own score may lie outside.  The scaling is linear, so the sums over the scaled past
    follow from running sums over the raw one, and no day needs a refit.  Days with fewer than ``min_days`` before
    them give no row; ``weight`` is NULL while all earlier scores are equal.
    """
    by_day = Window.partitionBy("asset").orderBy("date")
    past = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # Scores are taken relative to the first one, which keeps the sums small where scores hardly differ.
    shifted = days.withColumn("s", F.col("score") - F.first("score").over(by_day))
    sums = shifted.withColumns({
        "n": F.count(F.lit(1)).over(past), "mn": F.min("s").over(past), "mx": F.max("s").over(past),
        "s1": F.sum("s").over(past), "s2": F.sum(F.col("s") * F.col("s")).over(past),
        "d": F.sum("next_diff").over(past), "sd": F.sum(F.col("s") * F.col("next_diff")).over(past)})
    slope = F.try_divide(F.lit(SCALE_HI - SCALE_LO), F.col("mx") - F.col("mn"))
    fit = sums.where(F.col("n") >= min_days).withColumn("slope", slope).withColumn("base", F.lit(SCALE_LO) - F.col("slope") * F.col("mn"))
    a, b = F.col("slope"), F.col("base")
    xy = a * F.col("sd") + b * F.col("d")
    xx = a * a * F.col("s2") + 2 * a * b * F.col("s1") + b * b * F.col("n")
    fit = fit.withColumn("weight", xy / xx)  # a scaled past holds -10 and 10, so its squares add up to 200 or more
    return fit.select("asset", "date", "score", "next_diff", "weight", (F.col("weight") * (a * F.col("s") + b)).alias("predicted_diff"))


def latest_forecasts(days: DataFrame) -> DataFrame:
    """Fit every asset on its own days in one grouped aggregation and forecast from its latest day.

    ``days`` has ``asset, date, score, next_diff``; days without a ``next_diff`` take no part in the fit.  One row per
    asset; ``weight`` is NULL without days to fit or if their scores are equal.
    """
    asset = Window.partitionBy("asset")
    fits = F.col("next_diff").isNotNull()
    fit_score = F.when(fits, F.col("score"))
    mn, mx = F.min(fit_score).over(asset), F.max(fit_score).over(asset)
    x = F.try_divide(F.col("score") - mn, mx - mn) * (SCALE_HI - SCALE_LO) + SCALE_LO
    fitted = days.withColumn("x", x).groupBy("asset").agg(
        F.count_if(fits).alias("n_fit_days"),
        F.try_divide(F.sum(F.when(fits, F.col("x") * F.col("next_diff"))), F.sum(F.when(fits, F.col("x") * F.col("x")))).alias("weight"),
        F.max_by(F.struct("date", "score", "x"), "date").alias("last"))
    return fitted.select("asset", "n_fit_days", "weight", "last.date", "last.score",
                                                   (F.col("weight") * F.col("last.x")).alias("predicted_diff"))

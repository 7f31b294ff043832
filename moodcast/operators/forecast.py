"""Forecasts: labelled posts -> mean score -> scaled -> predicted price change.

The price model is a handful of numbers, so applying it is a column
expression with the model's values as literals.  That keeps the forecast
inside generated code and lets the same expression run on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.regression import SCALE_HI, SCALE_LO, PriceModel


def scaled_with(model: PriceModel, avg: Column, lo: float = SCALE_LO, hi: float = SCALE_HI) -> Column:
    """Scale a mean score with the bounds the model was trained with."""
    mn, mx = model.score_min, model.score_max
    if mn is None or mx is None:
        return F.lit(None).cast("double")
    if mx == mn:
        return F.when(avg.isNotNull(), F.lit((lo + hi) / 2.0))
    return (avg - F.lit(mn)) / F.lit(mx - mn) * F.lit(hi - lo) + F.lit(lo)


def predicted_diff(model: PriceModel, avg: Column, apply_scaler: bool = True, multiplier: float = 1.0) -> Column:
    """``weight * scaled(avg) + intercept``; NULL when the mean or the weight is NULL.

    ``apply_scaler=False, multiplier=5000`` gives the dashboard's display
    formula, which applies the weight to the raw mean and scales the result.
    """
    if model.weight is None:
        return F.lit(None).cast("double")
    x = scaled_with(model, avg) if apply_scaler else avg
    pred = F.lit(model.weight) * x + F.lit(model.intercept or 0.0)
    return F.when(avg.isNotNull(), pred * F.lit(float(multiplier)))


def forecast(labelled: DataFrame, model: PriceModel, group_cols: list[str]) -> DataFrame:
    """Per group: number of labelled posts, their mean label and the predicted change."""
    agg = labelled.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("predicted_score").alias("avg_score")
    )
    return agg.withColumn("predicted_diff", predicted_diff(model, F.col("avg_score")))

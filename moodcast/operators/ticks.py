"""Exchange trade ticks: validation, daily bars and the latest price.

Ticks are the largest price input and one asset may carry a third of all
rows.  Every aggregate here is algebraic (count, sum, min, max, ``min_by``,
``max_by``, sketches), so Spark combines partial results on the map side and
a hot asset never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions.times import utc_date


def is_valid_tick() -> F.Column:
    return F.col("price").isNotNull() & (F.col("price") > 0)


def valid_price_ticks(ticks: DataFrame) -> DataFrame:
    """One row per trade with a positive price; repeated ticks (same id) collapse."""
    return ticks.where(is_valid_tick()).dropDuplicates(["tick_id"])


def invalid_price_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks set aside: NULL, zero or negative price."""
    return ticks.where(~F.coalesce(is_valid_tick(), F.lit(False)))


def daily_bars(valid_ticks: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume and tick count per asset (UTC days).

    Open and close are the prices of the ticks with the smallest and largest
    ``(ts, tick_id)``, so late arrival does not matter.
    """
    order = F.struct("ts", "tick_id")
    return (
        valid_ticks.withColumn("date", utc_date(F.col("ts")))
        .groupBy("asset", "date")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("n_ticks"),
        )
    )


def bar_deltas(bars: DataFrame) -> DataFrame:
    """Close minus the asset's previous day with ticks; NULL on its first day."""
    w = Window.partitionBy("asset").orderBy("date")
    return bars.select("asset", "date", "close", (F.col("close") - F.lag("close").over(w)).alias("price_diff"))


def latest_price(ticks: DataFrame) -> DataFrame:
    """Per asset the valid tick with the largest ``(ts, tick_id)``: its ts, price, id."""
    order = F.struct("ts", "tick_id")
    latest = (
        ticks.where(is_valid_tick())
        .groupBy("asset")
        .agg(F.max_by(F.struct("ts", "price", "tick_id"), order).alias("t"))
    )
    return latest.select("asset", "t.ts", "t.price", "t.tick_id")


def daily_price_quantiles(valid_ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per asset and UTC day: exact tick count and approximate quartiles of price.

    ``percentile_approx`` keeps a mergeable sketch per group; with accuracy
    ``a`` each returned value is a tick price whose rank is within ``n / a``
    of the exact one.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = (
        valid_ticks.withColumn("date", utc_date(F.col("ts")))
        .groupBy("asset", "date")
        .agg(F.count(F.lit(1)).alias("n_ticks"), q.alias("q"))
    )
    return out.select("asset", "date", "n_ticks", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))

"""Daily price series from market rows: clean prices, deltas, extents.

Market rows are one per asset and day, so these tables grow with the
number of assets and days, not with the post volume.  Windows partition by
asset over the already-aggregated daily rows, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.sources.market import market_day_rows


def daily_prices(market_rows: DataFrame) -> DataFrame:
    """One price per asset and readable day: the largest non-null price.

    Repeated and restated days collapse; rows with a NULL price or an
    unreadable date are ignored.
    """
    rows = market_day_rows(market_rows)
    return (
        rows.where(F.col("date").isNotNull() & F.col("price").isNotNull())
        .groupBy("asset", "date")
        .agg(F.max("price").alias("price"))
    )


def price_delta(prices: DataFrame) -> DataFrame:
    """Add ``price_diff``: price minus the asset's previous present day's price.

    The first day of an asset has NULL; a missing calendar day is skipped,
    so the change spans the gap.
    """
    w = Window.partitionBy("asset").orderBy("date")
    return prices.select("asset", "date", "price", (F.col("price") - F.lag("price").over(w)).alias("price_diff"))


def price_delta_history(market_rows: DataFrame) -> DataFrame:
    """``asset, date, price, price_diff`` from raw market rows."""
    return price_delta(daily_prices(market_rows))


def next_day_delta(prices: DataFrame) -> DataFrame:
    """Add ``next_diff``: the asset's next present day's price minus today's; NULL last."""
    w = Window.partitionBy("asset").orderBy("date")
    return prices.select("asset", "date", "price", (F.lead("price").over(w) - F.col("price")).alias("next_diff"))


def complete_price_series(prices: DataFrame, closes: DataFrame) -> DataFrame:
    """A price for every calendar day between an asset's first and last one, so that each change spans one day.

    A day takes its market price, else the day's last trade from ``closes`` (``asset, date, close``), else the price
    of the day before.  ``source`` says which: ``market``, ``ticks`` or ``carried``.
    """
    days = prices.groupBy("asset").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    found = days.join(prices.select("asset", "date", F.col("price").alias("market_price")), ["asset", "date"], "left").join(
        closes.select("asset", "date", F.col("close").alias("tick_close")), ["asset", "date"], "left")
    known = F.coalesce("market_price", "tick_close")
    w = Window.partitionBy("asset").orderBy("date")
    filled = found.withColumn("price", F.last(known, ignorenulls=True).over(w)).withColumn(
        "source", F.when(F.col("market_price").isNotNull(), "market").when(F.col("tick_close").isNotNull(), "ticks").otherwise("carried"))
    return filled.select("asset", "date", "market_price", "tick_close", "price", "source",
                         (F.col("price") - F.lag("price").over(w)).alias("price_diff"))


def series_extents(market_rows: DataFrame) -> DataFrame:
    """Per asset: date range, price range and largest exchange volume, for chart axes."""
    rows = market_day_rows(market_rows).where(F.col("date").isNotNull())
    return rows.groupBy("asset").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("exchange_volume").alias("max_exchange_volume"),
    )


def for_asset(deltas: DataFrame, asset: str) -> DataFrame:
    return deltas.where(F.col("asset") == F.lit(asset)).drop("asset")

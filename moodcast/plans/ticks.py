"""Jobs over exchange ticks: validation, daily bars, latest price, hourly returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from moodcast.operators import sentiment
from moodcast.operators import ticks as K
from moodcast.plans.inputs import DEFAULT_ASSET, Inputs


def valid_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trade with a positive price; invalid ticks are written aside."""
    inp = Inputs(spark, data_dir)
    K.invalid_price_ticks(inp.ticks).write.parquet(f"{inp.out('tick_quarantine')}/ticks")
    return K.valid_price_ticks(inp.ticks)


def daily_close_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low, close, volume and tick count per asset."""
    return K.daily_bars(K.valid_price_ticks(Inputs(spark, data_dir).ticks))


def tick_daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day close changes per asset from the tick-built series."""
    return K.bar_deltas(K.daily_bars(K.valid_price_ticks(Inputs(spark, data_dir).ticks)))


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's most recent valid trade."""
    return K.latest_price(Inputs(spark, data_dir).ticks)


def approx_daily_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per asset and day: tick count and approximate price quartiles."""
    return K.daily_price_quantiles(K.valid_price_ticks(Inputs(spark, data_dir).ticks), accuracy)


def hourly_sentiment_with_returns(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Per UTC hour: the feed's mean word-list mood beside the asset's hourly return."""
    inp = Inputs(spark, data_dir)
    mood = sentiment.hourly_feed_mood(inp.events, inp.lexicon)
    # Repeated ticks don't change a closing price, so they need no shuffle of their own.
    returns = sentiment.hourly_returns(inp.ticks.where(K.is_valid_tick()), asset)
    return mood.join(returns, "hour").select("hour", "n_posts", "avg_score", "close", "ret")



"""Jobs over labelled history: scored lines, market prices and daily tables.

Each job takes the Spark session and the folder holding the input tables,
and returns a DataFrame.  Jobs whose product is a written table write it
under the session's shared folder and return the table read back, which
also cuts the lineage for whatever runs next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.text import normalize_text
from moodcast.functions.times import day_from_text
from moodcast.operators import prices, sentiment
from moodcast.operators.evaluation import forecast_skill
from moodcast.operators.lexicon import learn_word_lists as learn_lists
from moodcast.operators.regression import walk_forward
from moodcast.operators.ticks import daily_bars, is_valid_tick
from moodcast.plans.inputs import DEFAULT_ASSET, Inputs
from moodcast.sinks.text import write_csv, write_text
from moodcast.sources.daily_series import read_daily_series
from moodcast.sources.lines import parse_raw_lines, parse_scored_lines
from moodcast.sources.market import market_day_rows as parse_market_rows
from moodcast.sources.word_lists import NEGATIVE, POSITIVE


def scored_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labelled lines; write good rows and quarantine bad ones with their line number."""
    inp = Inputs(spark, data_dir)
    out = inp.out("scored_post_history")
    parsed = parse_scored_lines(inp.table("scored_lines"))
    parsed.where("good").select("line_no", "ts", "date", "text", "score").write.parquet(f"{out}/scored")
    parsed.where(~F.col("good")).select("line_no", "line").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/scored")


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: number, sum and mean of labelled scores."""
    return sentiment.daily_sentiment(Inputs(spark, data_dir).scored())


def mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of all labelled scores."""
    return sentiment.mean_sentiment(Inputs(spark, data_dir).scored())


def market_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rows with normalised dates and a ``corrupt`` flag."""
    return parse_market_rows(Inputs(spark, data_dir).market)


def price_delta_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean price and day-over-day change per asset and day; written as the delta table."""
    inp = Inputs(spark, data_dir)
    out = inp.out("price_delta_history")
    inp.deltas().write.parquet(f"{out}/deltas")
    return spark.read.parquet(f"{out}/deltas")


def next_day_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset and day: next present day's price minus today's, the forecasting target."""
    inp = Inputs(spark, data_dir)
    return prices.next_day_delta(prices.daily_prices(inp.market))


def series_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: date range, price range and largest exchange volume."""
    return prices.series_extents(Inputs(spark, data_dir).market)


def scores_with_price(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Every labelled line on a priced day, with that day's price and change."""
    inp = Inputs(spark, data_dir)
    return sentiment.scores_with_price(inp.scored(), inp.asset_deltas(asset))


def day_bundles_with_price(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Per priced day: all its (text, score) pairs in one sorted list, with price and change."""
    inp = Inputs(spark, data_dir)
    return sentiment.day_bundles_with_price(inp.scored(), inp.asset_deltas(asset))


def training_table(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Per day: mean labelled score and that day's price change; written as one ordered CSV."""
    inp = Inputs(spark, data_dir)
    table = sentiment.training_table(inp.scored(), inp.asset_deltas(asset)).orderBy("date")
    out = inp.out("training_table")
    write_csv(table, f"{out}/csv", single_file=True, order_by="date")
    return read_daily_series(spark, f"{out}/csv").orderBy("date")


def daily_series_read(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """The training table written as one headerless CSV and read back with declared types."""
    inp = Inputs(spark, data_dir)
    out = inp.out("daily_series")
    table = sentiment.training_table(inp.scored(), inp.asset_deltas(asset)).orderBy("date")
    write_csv(table, f"{out}/csv", single_file=True, order_by="date")
    return read_daily_series(spark, f"{out}/csv")


def next_day_training_table(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Per day: mean labelled score and the following day's price change."""
    inp = Inputs(spark, data_dir)
    nxt = prices.for_asset(prices.next_day_delta(prices.daily_prices(inp.market)), asset)
    return sentiment.next_day_training_table(inp.scored(), nxt)


def ordered_training_preview(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET,
                             n: int = 20) -> DataFrame:
    """The ``n`` earliest days of the training table, in date order."""
    inp = Inputs(spark, data_dir)
    return sentiment.ordered_series(sentiment.training_table(inp.scored(), inp.asset_deltas(asset)), "date", n)


def sentiment_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: correlation of daily mean labelled score with same-day and next-day change."""
    inp = Inputs(spark, data_dir)
    daily = sentiment.daily_sentiment(inp.scored())
    daily_prices = prices.daily_prices(inp.market)
    return sentiment.sentiment_price_correlation(
        daily, prices.price_delta(daily_prices), prices.next_day_delta(daily_prices), inp.assets()
    )


def raw_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines split into author, text and time, short or unreadable lines flagged."""
    parsed = parse_raw_lines(Inputs(spark, data_dir).table("raw_post_lines"))
    return parsed.select("line_no", "user", "text", "ts", "corrupt")


def raw_posts_with_price(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Raw posts with normalised text, paired with their day's price and change.

    Lines with too few fields or an unreadable day are written aside.
    """
    inp = Inputs(spark, data_dir)
    parsed = parse_raw_lines(inp.table("raw_post_lines"))
    day_text = F.regexp_extract(F.col("time_text"), r"\A([^T ]*)", 1)
    dated = parsed.withColumn("date", F.when(~day_text.contains("/"), day_from_text(day_text)))
    bad = dated.where(F.col("date").isNull())
    out = inp.out("raw_posts_with_price")
    bad.select("line_no").write.parquet(f"{out}/quarantine")
    good = dated.where(F.col("date").isNotNull())
    joined = sentiment.posts_with_price(good, inp.asset_deltas(asset))
    return joined.select("line_no", "date", "user", "price", "price_diff", normalize_text(F.col("text")).alias("text"))


def delta_tuple_lines(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Write the delta, scored and bundle tables as tuple lines; return all lines with their table."""
    inp = Inputs(spark, data_dir)
    out = inp.out("tuple_lines")
    asset_deltas = inp.asset_deltas(asset)
    tables = {
        "deltas": inp.deltas().select("asset", "date", "price", "price_diff"),
        "scored": inp.scored().select("line_no", "date", "text", "score"),
        "bundles": sentiment.day_bundles_with_price(inp.scored(), asset_deltas),
    }
    for name, df in tables.items():
        write_text(df, f"{out}/{name}")
    read = [spark.read.text(f"{out}/{name}").select(F.lit(name).alias("table"), F.col("value").alias("line"))
            for name in tables]
    result = read[0]
    for df in read[1:]:
        result = result.unionByName(df)
    return result


def complete_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price for every calendar day of each asset, gaps closed from trades or carried forward."""
    inp = Inputs(spark, data_dir)
    # Repeated ticks don't change a closing price, so they need no shuffle of their own.
    closes = daily_bars(inp.ticks.where(is_valid_tick())).select("asset", "date", "close")
    return prices.complete_price_series(prices.daily_prices(inp.market), closes)


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every next-day price change per asset from what was known on that day."""
    inp = Inputs(spark, data_dir)
    daily = inp.scored().groupBy("date").agg(F.avg("score").alias("score"))
    changes = prices.next_day_delta(prices.daily_prices(inp.market)).where("next_diff is not null")
    return walk_forward(changes.join(daily, "date").select("asset", "date", "score", "next_diff"))


def forecast_skill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell whether the walk-forward forecast beats simple guesses, per asset."""
    return forecast_skill(walk_forward_forecast(spark, data_dir), Inputs(spark, data_dir).deltas())


def learn_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative words learned from labelled lines, each list written as the live scorer loads it."""
    inp = Inputs(spark, data_dir)
    out = inp.out("learned_word_lists")
    learn_lists(sentiment.with_space_tokens(inp.scored(), inp.lexicon)).write.parquet(f"{out}/words")
    words = spark.read.parquet(f"{out}/words")
    for name in (POSITIVE, NEGATIVE):
        words.where(F.col("list") == name).select("word").write.text(f"{out}/{name}")
    return words

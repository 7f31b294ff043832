"""Sentiment tables: word-list scores of feed posts and labelled daily series.

Labelled lines and feed posts are the large inputs; prices are one row per
asset and day.  Joins to prices therefore happen after posts are reduced
to one row per day wherever the result allows it, and per-post joins leave
the join strategy to adaptive execution, which broadcasts the daily side
once its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.functions.text import feed_line, lexicon_score, space_tokens, word_tokens
from moodcast.functions.times import utc_hour
from moodcast.operators.posts import dated_posts, distinct_posts
from moodcast.sources.word_lists import Lexicon


# -- word-list scoring of feed posts ----------------------------------------

def with_space_tokens(posts: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    return posts.withColumn("tokens", space_tokens(F.col(text_col), lex.stop))


def with_word_tokens(posts: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    return posts.withColumn("tokens", word_tokens(F.col(text_col), lex.stop_nb))


def with_lexicon_score(posts: DataFrame, lex: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``score`` from the live scorer's tokens and the mood lists."""
    tokens = space_tokens(F.col(text_col), lex.stop)
    return posts.withColumn("_tokens", tokens).withColumn(
        "n_tokens", F.size("_tokens").cast("int")
    ).withColumn("score", lexicon_score(F.col("_tokens"), lex.positive, lex.negative).cast("int")).drop("_tokens")


def post_texts(events: DataFrame) -> DataFrame:
    """Distinct posts with non-null text: ``id, text``."""
    return distinct_posts(events.where(F.col("text").isNotNull()), ("text",)).select("id", "text")


def post_lexicon_scores(events: DataFrame, lex: Lexicon) -> DataFrame:
    """``id, n_tokens, score`` per distinct post with text."""
    return with_lexicon_score(post_texts(events), lex).select("id", "n_tokens", "score")


def drop_empty_posts(scored: DataFrame) -> DataFrame:
    """Posts with at least one token left after stop-word removal."""
    return scored.where(F.col("n_tokens") > 0)


def drop_neutral_posts(scored: DataFrame) -> DataFrame:
    """Posts whose word-list score is not 0."""
    return scored.where(F.col("score") != 0)


def nonneutral(scored: DataFrame) -> DataFrame:
    """Posts with at least one token left and a non-zero score."""
    return drop_neutral_posts(drop_empty_posts(scored))


def with_feed_line(scored: DataFrame, text_col: str = "text") -> DataFrame:
    return scored.withColumn("line", feed_line(F.col("score"), F.col(text_col)))


def feed_lines(events: DataFrame, lex: Lexicon) -> DataFrame:
    """``id, line`` for every non-neutral feed post."""
    scored = nonneutral(with_lexicon_score(post_texts(events), lex))
    return with_feed_line(scored).select("id", "line")


def daily_feed_mood(events: DataFrame, lex: Lexicon) -> DataFrame:
    """Per posting day: number of posts and mean word-list score (zeros included)."""
    posts = with_lexicon_score(dated_posts(events), lex)
    return posts.groupBy("date").agg(F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score"))


def hourly_feed_mood(events: DataFrame, lex: Lexicon) -> DataFrame:
    """Per UTC hour of posting: number of posts and mean word-list score."""
    posts = with_lexicon_score(dated_posts(events), lex)
    return posts.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score")
    )


# -- labelled lines and daily series ----------------------------------------

def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Per day: number, sum and mean of labelled scores; repeats count again."""
    return scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("score").alias("sum_score"),
        (F.sum("score") / F.count(F.lit(1))).alias("avg_score"),
    )


def mean_sentiment(scored: DataFrame) -> DataFrame:
    """One row: number of labelled posts and their plain mean score."""
    return scored.agg(F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score"))


def scores_with_price(scored: DataFrame, asset_deltas: DataFrame) -> DataFrame:
    """Every labelled line on a day with a price row, with that day's price and change."""
    return scored.join(asset_deltas, "date").select("line_no", "date", "score", "price", "price_diff")


def posts_with_price(posts: DataFrame, asset_deltas: DataFrame) -> DataFrame:
    """Posts joined to their day's price row; days without one are dropped."""
    return posts.join(asset_deltas, "date")


def ordered_series(df: DataFrame, by: str = "date", limit: int | None = None) -> DataFrame:
    """A daily table in ``by`` order, optionally only its first ``limit`` rows (a preview)."""
    out = df.orderBy(by)
    return out.limit(limit) if limit is not None else out


def day_bundles(scored: DataFrame) -> DataFrame:
    """Per day: all ``(text, score)`` pairs, sorted by text (binary order) then score.

    A day's pairs become one array in one row, so a day must fit in a task's
    memory; daily means and the training table never go through bundles.
    """
    return scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sort_array(F.collect_list(F.struct(F.col("text"), F.col("score")))).alias("posts"),
    )


def day_bundles_with_price(scored: DataFrame, asset_deltas: DataFrame) -> DataFrame:
    # Days without a price row are removed before bundling (a semi join
    # against the small daily table), so no array is built for nothing.
    priced_days = asset_deltas.select("date")
    bundles = day_bundles(scored.join(priced_days, "date", "left_semi"))
    return bundles.join(asset_deltas, "date").select("date", "price", "price_diff", "n_posts", "posts")


def training_table(scored: DataFrame, asset_deltas: DataFrame) -> DataFrame:
    """Per day with labelled posts and a non-null change: mean score and that day's change."""
    daily = scored.groupBy("date").agg(F.avg("score").alias("score"))
    deltas = asset_deltas.where(F.col("price_diff").isNotNull()).select("date", "price_diff")
    return daily.join(deltas, "date").select("date", "score", "price_diff")


def next_day_training_table(scored: DataFrame, asset_next: DataFrame) -> DataFrame:
    """Per day with labelled posts and a next day: mean score and the next day's change."""
    daily = scored.groupBy("date").agg(F.avg("score").alias("score"))
    nxt = asset_next.where(F.col("next_diff").isNotNull()).select("date", "next_diff")
    return daily.join(nxt, "date").select("date", "score", "next_diff")


def sentiment_price_correlation(daily: DataFrame, deltas: DataFrame, next_deltas: DataFrame,
                                assets: DataFrame) -> DataFrame:
    """Per asset: Pearson correlation of daily mean score with same-day and next-day change.

    ``daily`` has ``date, avg_score``; ``deltas`` and ``next_deltas`` are per
    asset and day.  Every asset in ``assets`` gets a row.
    """
    both = deltas.join(next_deltas.select("asset", "date", "next_diff"), ["asset", "date"], "left")
    joined = both.join(daily.select("date", "avg_score"), "date")

    def corr(x: str) -> F.Column:
        ok = F.col(x).isNotNull()
        n = F.count_if(ok)
        score, change = F.when(ok, F.col("avg_score")), F.when(F.col("avg_score").isNotNull(), F.col(x))
        # A constant series has no correlation; corr() would divide by zero.
        return n, F.when(n >= 2, F.try_divide(F.covar_pop(score, change), F.stddev_pop(score) * F.stddev_pop(change)))

    n_same, c_same = corr("price_diff")
    n_next, c_next = corr("next_diff")
    stats = joined.groupBy("asset").agg(
        n_same.alias("n_days"), c_same.alias("corr_same_day"), n_next.alias("n_next"), c_next.alias("corr_next_day")
    )
    out = assets.join(stats, "asset", "left")
    return out.select(
        "asset",
        F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        "corr_same_day",
        F.coalesce("n_next", F.lit(0)).cast("long").alias("n_next"),
        "corr_next_day",
    )


def hourly_returns(valid_ticks: DataFrame, asset: str | None = None) -> DataFrame:
    """Per asset and UTC hour with ticks: close (largest ``(ts, tick_id)``) and return on the previous such hour.

    The window runs per asset over hourly closes, so its partitions hold one
    row per hour of the span; ``asset`` keeps one asset and drops the column.
    """
    ticks = valid_ticks if asset is None else valid_ticks.where(F.col("asset") == F.lit(asset))
    bars = ticks.groupBy("asset", utc_hour(F.col("ts")).alias("hour")).agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("close")
    )
    w = Window.partitionBy("asset").orderBy("hour")
    out = bars.select("asset", "hour", "close", (F.col("close") / F.lag("close").over(w) - 1).alias("ret"))
    return out if asset is None else out.drop("asset")

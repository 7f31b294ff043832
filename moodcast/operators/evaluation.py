"""Judging moods and forecasts by the price changes that followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What the original chart page multiplied the model's weight and the mood by.
PAGE_FACTOR = 5000.0


def forecast_skill(forecasts: DataFrame, changes: DataFrame) -> DataFrame:
    """Errors of the forecast and of simple guesses, per asset and ``method``, all on the same days.

    ``forecasts`` has ``asset, date, score, next_diff, weight, predicted_diff``, and ``changes`` each day's own
    ``price_diff``.  Days without a prediction are left out.  A guess of 0 has the right direction only if the price
    stayed the same; a balanced mood can be off 0 by the error of summing doubles, so guesses are rounded for that.
    """
    days = forecasts.where("predicted_diff is not null").join(changes.select("asset", "date", "price_diff"), ["asset", "date"])
    guesses = {"model": F.col("predicted_diff"), "page": PAGE_FACTOR * F.col("weight") * F.col("score"), "no_change": F.lit(0.0),
               "last_change": F.col("price_diff")}
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("method"), guess.alias("guess")) for name, guess in guesses.items())))
    error = F.col("guess") - F.col("next_diff")
    return days.select("asset", "next_diff", each.alias("g")).select("asset", "next_diff", "g.*").groupBy("asset", "method").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg((F.signum(F.round("guess", 9)) == F.signum("next_diff")).cast("double")).alias("direction_share"))


def author_track_record(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """How often each author's mood of a day matched the direction of the next price change.

    ``posts`` has ``id, date, score, user_id, user_name``, and ``changes`` one asset's ``date, next_diff``.  Days with a
    balanced mood, and days without a following change, don't count; authors without a counted day are left out.
    """
    # Summed up per author and day first, so an account that posts all day is one row in the join.
    calls = posts.groupBy("user_id", "date").agg(
        F.sum("score").alias("mood"), F.max(F.struct("id", "user_name")).alias("last"))
    judged = calls.join(changes.select("date", "next_diff"), "date", "left")
    counts: Column = (F.col("mood") != 0) & F.coalesce(F.col("next_diff") != 0, F.lit(False))
    hit = counts & (F.signum("mood") == F.signum("next_diff"))
    return judged.groupBy("user_id").agg(
        F.max("last").user_name.alias("user_name"), F.count_if(counts).alias("n_calls"), F.count_if(hit).alias("n_hits"),
    ).where("n_calls > 0").withColumn("hit_share", F.col("n_hits") / F.col("n_calls"))


def words_behind_moves(posts: DataFrame, changes: DataFrame, days: int = 20, words: int = 10, min_posts: int = 5) -> DataFrame:
    """The words that stood out in the posts of the days with the largest price changes, against all other days.

    ``posts`` has ``date`` and distinct ``words``, and ``changes`` one asset's ``date, price_diff``.  ``strength`` is the
    log-likelihood ratio of the word's posts on the day and on other days.
    """
    sizes = posts.groupBy("date").agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    moves = sizes.join(changes.where("price_diff is not null").select("date", "price_diff"), "date").orderBy(
        F.abs("price_diff").desc(), "date").limit(days)
    # At most one count for each of the days, and one for all others, is gathered per word.
    counted = posts.join(moves.select("date", F.lit(True).alias("moved")), "date", "left").select(
        F.when(F.col("moved"), F.col("date")).alias("date"), F.explode("words").alias("word")).groupBy("word", "date").agg(F.count(F.lit(1)).alias("n"))
    per_word = counted.groupBy("word").agg(
        F.sum("n").alias("all"), F.collect_list(F.when(F.col("date").isNotNull(), F.struct("date", "n"))).alias("on"))
    found = per_word.select("word", "all", F.explode("on").alias("x")).select("word", "all", "x.date", F.col("x.n").alias("a")).where(
        F.col("a") >= min_posts).join(moves, "date")
    a, b, expected = F.col("a"), F.col("all") - F.col("a"), F.col("all") * (F.col("size") / F.lit(total))
    rest = F.when(b > 0, b * F.log(b / (F.col("all") - expected))).otherwise(0.0)
    strong = found.where(a > expected).withColumn("strength", F.round(2 * (a * F.log(a / expected) + rest), 6))
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("strength"), "word"))
    return strong.withColumn("rank", rank).where(F.col("rank") <= words).select(
        "date", "price_diff", "rank", "word", F.col("a").alias("n_posts"), "strength")

"""Mass-repeated messages in the feed, and the mood without them.

Posts carry the same message if their tokens are equal.  Posts are counted per message and day first, so a
message that makes up a large part of the feed is a few rows per day before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_TOKENS = 4
MIN_POSTS = 10


def message_days(posts: DataFrame) -> DataFrame:
    """Per message and day: posts and their summed score; ``posts`` has ``date, tokens, score``."""
    message = F.when(F.size("tokens") >= MIN_TOKENS, F.array_join("tokens", " "))
    return posts.groupBy(message.alias("message"), "date").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))


def campaign_messages(days: DataFrame) -> DataFrame:
    """Messages of at least ``MIN_TOKENS`` tokens that ``MIN_POSTS`` posts or more carry, with their days."""
    counted = days.where("message is not null").groupBy("message").agg(
        F.sum("n").alias("n_posts"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return counted.where(F.col("n_posts") >= MIN_POSTS)


def campaign_table(posts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each campaign with its number of distinct authors; posts without an author count for none."""
    authors = posts.where(F.size("tokens") >= MIN_TOKENS).select(F.array_join("tokens", " ").alias("message"), "user_id").distinct()
    per_message = authors.groupBy("message").agg(F.count("user_id").alias("n_authors"))
    return campaigns.join(per_message, "message").select("message", "n_posts", "n_authors", "first_date", "last_date")


def mood_without_campaigns(days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per day: posts, those that carry a campaign, and the mean score with and without them."""
    marked = days.join(campaigns.select("message", F.lit(True).alias("campaign")), "message", "left")
    other = F.col("campaign").isNull()
    n_other, total_other = F.sum(F.when(other, F.col("n"))), F.sum(F.when(other, F.col("total")))
    return marked.groupBy("date").agg(
        F.sum("n").alias("n_posts"),
        F.coalesce(F.sum(F.when(~other, F.col("n"))), F.lit(0)).cast("long").alias("n_campaign_posts"),
        (F.sum("total") / F.sum("n")).alias("avg_score"),
        (total_other / n_other).alias("avg_score_without"))

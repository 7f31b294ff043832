"""Word lists learned from labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.sources.word_lists import NEGATIVE, POSITIVE


def learn_word_lists(lines: DataFrame, min_lines: int = 10, min_z: float = 3.0) -> DataFrame:
    """Words whose posts score higher or lower than chance explains.

    ``lines`` has ``tokens`` and ``score``.  A word's ``z`` is the distance of its posts' mean score from the mean of all, in
    standard errors of a mean of that many posts.  Words need ``min_lines`` posts and a ``z`` of ``min_z`` either way.
    No word stands out where all scores are equal.
    """
    overall = lines.agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).first()
    words = lines.select(F.explode(F.array_distinct("tokens")).alias("word"), "score").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("score").alias("mean_score"))
    spread = overall["spread"] or None
    z = (F.col("mean_score") - F.lit(overall["mean"]).cast("double")) / (F.lit(spread).cast("double") / F.sqrt("n_lines"))
    found = words.where(F.col("n_lines") >= min_lines).withColumn("z", z)
    name = F.when(F.col("z") >= min_z, POSITIVE).when(F.col("z") <= -min_z, NEGATIVE)
    return found.withColumn("list", name).where("list is not null").select("word", "list", "n_lines", "mean_score", "z")

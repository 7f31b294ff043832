"""Word lists: stop words for either tokenizer and the two mood lexicons.

A list arrives as rows ``(list, word)``.  Cleaning trims white space,
lower-cases and drops empty or repeated words.  Scorers need the lists on
every executor; they are small dictionaries that do not grow with the post
volume, and ``load_words`` checks that bound before a list is shipped inside
the query plan as a hashed ``IN`` set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STOP = "stop"
STOP_NB = "stop_nb"
POSITIVE = "positive"
NEGATIVE = "negative"

# Largest list shipped to executors inside a plan.  A larger list is
# refused here; token filtering by join (moodcast.operators.tokens) covers it.
MAX_LIST_WORDS = 200_000


class WordListTooLarge(ValueError):
    pass


def clean_word_lists(lists: DataFrame) -> DataFrame:
    """One row per list and cleaned word: trimmed, lower-cased, non-empty, distinct."""
    word = F.lower(F.regexp_replace(F.col("word"), r"\A\s+|\s+\z", ""))
    return (
        lists.select("list", word.alias("word"))
        .where(F.col("word") != "")
        .dropDuplicates(["list", "word"])
    )


def read_word_list_file(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """A one-word-per-line file as rows of a named list."""
    return spark.read.text(path).select(F.lit(list_name).alias("list"), F.col("value").alias("word"))


def load_words(clean_lists: DataFrame, list_name: str, limit: int = MAX_LIST_WORDS) -> list[str]:
    """The words of one cleaned list, after checking the list's size bound."""
    rows = clean_lists.where(F.col("list") == list_name).select("word").limit(limit + 1).collect()
    if len(rows) > limit:
        raise WordListTooLarge(f"word list {list_name!r} has more than {limit} words")
    return sorted(r.word for r in rows)


class Lexicon:
    """The four cleaned lists, loaded once per job with one bounded read."""

    def __init__(self, clean_lists: DataFrame, limit: int = MAX_LIST_WORDS):
        wanted = [STOP, STOP_NB, POSITIVE, NEGATIVE]
        rows = (
            clean_lists.where(F.col("list").isin(wanted))
            .select("list", "word")
            .limit(len(wanted) * limit + 1)
            .collect()
        )
        if len(rows) > len(wanted) * limit:
            raise WordListTooLarge(f"word lists hold more than {len(wanted) * limit} words")
        by_list: dict[str, list[str]] = {name: [] for name in wanted}
        for r in rows:
            by_list[r["list"]].append(r["word"])
        for name, words in by_list.items():
            if len(words) > limit:
                raise WordListTooLarge(f"word list {name!r} has more than {limit} words")
        self.stop = sorted(by_list[STOP])
        self.stop_nb = sorted(by_list[STOP_NB])
        self.positive = sorted(by_list[POSITIVE])
        self.negative = sorted(by_list[NEGATIVE])

    @classmethod
    def from_table(cls, word_lists: DataFrame) -> "Lexicon":
        return cls(clean_word_lists(word_lists))

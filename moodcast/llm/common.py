"""Small helpers shared by the text operators."""

from __future__ import annotations

import gc
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.session import shared_root

#: Rows an executor hands to Python at a time.  Web texts vary from bytes to megabytes, so
#: batches are kept short to bound a task's memory.
ROWS_PER_BATCH = 500


def short_batches(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> None:
    """Bound the rows per Arrow batch for jobs that send whole texts to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder for one table of this run, on the storage that all executors share."""
    return f"{shared_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    This cuts the lineage, survives lost executors, and gives the optimizer the true size, so
    that it broadcasts the table in later joins only when it is small.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(texts: Iterable[str | None], max_bytes: int = 2_000_000) -> Iterator[list[bytes]]:
    """Consecutive texts as UTF-8 (null: empty), in lists of about ``max_bytes`` or one longer text."""
    group, size = [], 0
    for text in texts:
        data = text.encode() if text else b""
        if group and size + len(data) > max_bytes:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield group


def free_memory() -> None:
    """Give freed memory back to the system, at the end of a task.

    Spark keeps Python workers for later tasks and takes them in turns, so what each of them holds adds up.
    """
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def numbered(values: Iterable, n: int) -> tuple[np.ndarray, list]:
    """Number the ``n`` values by first appearance; returns the numbers and the distinct values."""
    numbers: defaultdict = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, values), np.int64, n), list(numbers)


def gathered(ids: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of the given words in a row, from those of all words and the number of ids of each."""
    chosen = sizes[words]
    ends = np.cumsum(chosen)
    return ids[np.repeat((np.cumsum(sizes) - sizes)[words] - ends + chosen, chosen) + np.arange(chosen.sum())]


class WordIds:
    """The ids of words, each distinct word encoded once.

    ``encode`` takes new words and returns all their ids in a row and the number of ids of each.  When
    more than ``max_words`` are known, they are forgotten, which bounds the memory.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], max_words: int = 200_000):
        self.encode, self.max_words = encode, max_words
        self.forget()

    def forget(self) -> None:
        """Free the memory; words are encoded anew from here on."""
        self.numbers: defaultdict = defaultdict(count().__next__)
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def of_texts(self, texts: list[list]) -> list[np.ndarray]:
        """The ids of each text, given as a list of words."""
        if len(self.numbers) > self.max_words:
            self.forget()
        counts = np.array([len(x) for x in texts], np.int64)
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        if len(self.numbers) > len(self.sizes):
            ids, sizes = self.encode(list(islice(self.numbers, len(self.sizes), None)))
            self.ids, self.sizes = np.r_[self.ids, ids.astype(np.int32)], np.r_[self.sizes, sizes]
        ends = np.r_[0, np.cumsum(self.sizes[words])][np.cumsum(counts)]
        return np.split(gathered(self.ids, self.sizes, words), ends[:-1]) if texts else []


def bounded_sample(rows: DataFrame, column: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` distinct values of a column for fitting a model, spread over tasks.

    Those with the smallest hashes are taken, so the sample depends on the values alone.
    """
    hashed = F.xxhash64(column)
    # Only about twice as many hashes as needed are sorted.
    highest = min(2**63 - 1, 2**64 * 2 * max_rows // max(1, rows.count()) - 2**63)
    smallest = rows.select(hashed.alias("h")).where(F.col("h") <= highest).distinct().orderBy("h").limit(max_rows)
    return rows.where(hashed <= F.lit(smallest.agg(F.max("h")).first()[0])).select(column).distinct()

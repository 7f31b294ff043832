"""Result tables of live jobs: exactly once, with one row of each key, and compacted on request.

An aggregation in update mode emits, per micro-batch, the rows whose value changed.  A table is a folder of
versions::

    batches/batch_id=N    the rows that micro-batch N changed
    merged/upto=N         one row of each key up to micro-batch N

A key's row is its newest one, but columns named ``least_...`` hold the smallest value of all its rows.  A job that
needs no more than that writes its input row by row and keeps no state of its own, however many keys there are.

``upsert_writer`` overwrites a micro-batch's own folder when a restarted query replays it, so a replay never
duplicates rows.  ``read_latest`` takes the newest merged version and the micro-batches after it.  ``compact`` adds a merged
version; readers see either the old versions or the new one, as it counts only once it is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.session import folder_bytes, remove_folder, subfolders

BATCH_COL = "batch_id"
#: Columns with such names are merged by their smallest value.
LEAST = "least_"
#: Compacted files are no larger than the one and, if all cores shall write, no smaller than the other.
LARGE_FILE, SMALL_FILE = 128 << 20, 8 << 20
#: The version folders that this process has written, the only ones that it may remove.
_OWN: set[str] = set()


def upsert_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each micro-batch, after ``prepare`` if given."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batches/{BATCH_COL}={batch_id}"
        _OWN.add(folder)
        (prepare(batch) if prepare else batch).write.mode("overwrite").parquet(folder)

    return write


def _versions(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """The numbers of the merged versions and of all micro-batches that are there."""
    return tuple(sorted(int(name.split("=")[1]) for name in subfolders(spark, f"{path}/{kind}") if "=" in name)
                 for kind in ("merged", "batches"))


def next_batch_id(spark: SparkSession, path: str) -> int:
    """The number after the last micro-batch, for jobs that add to a table outside of a stream."""
    merged, batches = _versions(spark, path)
    return max([-1, *merged, *batches]) + 1


def _current(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The folders that a reader needs: the newest merged version, if any, and the micro-batches after it."""
    merged, batches = _versions(spark, path)
    return ([f"{path}/merged/upto={merged[-1]}"] if merged else [],
            [f"{path}/batches/{BATCH_COL}={n}" for n in batches if not merged or n > merged[-1]])


def _all_rows(spark: SparkSession, path: str) -> DataFrame:
    parts, new = _current(spark, path)
    tables = [spark.read.parquet(*parts)] if parts else []
    if new or not parts:
        tables.append(spark.read.option("basePath", f"{path}/batches").parquet(*(new or [f"{path}/batches"]))
                      .withColumn(BATCH_COL, F.col(BATCH_COL).cast("long")))
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])


def _merged_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    least = [c for c in table.columns if c.startswith(LEAST)]
    values = [c for c in table.columns if c not in keys and c != BATCH_COL and c not in least]
    newest = F.max_by(F.struct(*values, BATCH_COL), F.col(BATCH_COL)) if values else F.struct(F.max(BATCH_COL).alias(BATCH_COL))
    return table.groupBy(*keys).agg(*[F.min(c).alias(c) for c in least], newest.alias("v")).where("v is not null").select(*keys, *least, "v.*")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The row of each key (without keys: the only row) across all versions."""
    table = _all_rows(spark, path)
    # A merged version alone has one row per key already.
    return (_merged_rows(table, keys) if _current(spark, path)[1] else table).drop(BATCH_COL)


def file_count(spark: SparkSession, path: str, keys: Sequence[str]) -> int:
    """How many files a reader of the table opens."""
    return len(_all_rows(spark, path).inputFiles())


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Merge a table's versions into one with a single row of each key, in at most half as many files.

    Readers that have planned before still read the old versions.  So these stay until the next call, which removes
    those that this process has written; versions left by earlier runs are for the owner of the storage to remove.
    The live job can go on meanwhile: its later micro-batches come after the merged version.  Compacting again changes
    no row.
    """
    merged, batches = _versions(spark, path)
    old = [f"{path}/merged/upto={n}" for n in merged[:-1]]
    old += [f"{path}/batches/{BATCH_COL}={n}" for n in batches if merged and n <= merged[-1]]
    if batches and (not merged or batches[-1] > merged[-1]):
        folder = f"{path}/merged/upto={batches[-1]}"
        table, size = _all_rows(spark, path), sum(folder_bytes(spark, x) for x in chain(*_current(spark, path)))
        files = max(size // LARGE_FILE, min(size // SMALL_FILE, spark.sparkContext.defaultParallelism))
        files = max(1, min(files, len(table.inputFiles()) // 2))
        # Rows are dealt by key once, for merging and for the files alike.
        dealt = table.repartition(files, *keys) if keys else table
        _merged_rows(dealt, keys).write.mode("overwrite").parquet(folder)
        _OWN.add(folder)
    for folder in _OWN.intersection(old):
        remove_folder(spark, folder)
        _OWN.discard(folder)

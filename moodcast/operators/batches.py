"""Numbering posts into fixed-size capture batches without a global sort task.

The k-th post in landing order (first landing time, then id) belongs to
batch ``floor((k-1)/size)``.  A global ``row_number`` would pull the whole
feed into one task, so the rank is built the way a distributed zip-with-index
is: posts are range-partitioned on the unique key ``(time, id)`` (Spark
samples the key to balance the ranges, so even an hour holding a third of
all posts is split across tasks), sorted within each partition, and given
their position inside the partition.  Each partition's offset is the running
total of the row counts of the partitions before it; those counts, one per
partition, are the only thing gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.session import shared_root

_POSITION_BITS = 33  # monotonically_increasing_id: partition index above, row position below


def rank_in_landing_order(posts: DataFrame, time_col: str = "first_received_at", id_col: str = "id",
                          start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``k`` (from ``start + 1``): the post's rank by ``(time_col, id_col)``, which must be unique."""
    spark = posts.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = posts.repartitionByRange(n, time_col, id_col).sortWithinPartitions(time_col, id_col)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    # Positions are read twice (counts and ranks); a reliable checkpoint in the
    # shared folder fixes them once, also if a task has to run again.
    shared_root(spark)
    tagged = tagged.checkpoint(eager=True)
    # One count per partition: a table as small as the partition count.
    counts = sorted((r["_part"], r["_n"]) for r in
                    tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    rows, running = [], 0
    for part, n_rows in counts:
        rows.append((part, running))
        running += n_rows
    offsets = spark.createDataFrame(rows, "_part long, _offset long")
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn("k", F.col("_offset") + F.col("_pos") + F.lit(1 + start)).drop(
        "_mid", "_part", "_pos", "_offset"
    )


def assign_batches(posts: DataFrame, size: int, first_batch: int = 0, total: int | None = None,
                   time_col: str = "first_received_at") -> DataFrame:
    """Add ``batch_no``, ``position`` (1..size) and ``complete`` to posts.

    Numbering starts at batch ``first_batch``.  ``complete`` marks batches
    holding ``size`` posts; ``total`` is the number of posts (counted when
    not given).
    """
    if total is None:
        total = posts.count()
    full_batches = total // size
    ranked = rank_in_landing_order(posts, time_col=time_col)
    rel = F.floor((F.col("k") - 1) / F.lit(size))
    return (
        ranked.withColumn("batch_no", (rel + F.lit(first_batch)).cast("long"))
        .withColumn("position", (F.col("k") - rel * F.lit(size)).cast("int"))
        .withColumn("complete", rel < F.lit(full_batches))
        .drop("k")
    )

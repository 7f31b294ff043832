"""Contiguous shards of equal byte size.

Rows are put in order by range partitioning.  Every partition reports its row count and byte
total; running sums of those few totals give each partition its global offset, so the prefix sum
of a row needs only its own partition.  The byte axis is cut at equal targets: a row belongs to
the shard in which the middle of its bytes falls.  A shard therefore misses its target by at most
one row's size, and no step gathers rows in one task, however many share a source or a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.session import shared_root


def assign_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) to each row.

    ``size`` names a positive long column.  ``order`` names the columns whose order the shards
    follow; nulls come first, and rows equal in all of them keep one arbitrary fixed order.
    Repeated rows are separate rows.  An empty table stays empty.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)
    # The checkpoint fixes the place of each row, which the totals and the sums both rely on.
    placed = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
              .checkpoint())
    totals = placed.groupBy("_part").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).orderBy("_part").collect()
    offsets, n, total = [], 0, 0
    for part in totals:  # one row per partition
        offsets.append((part["_part"], n, total))
        n, total = n + part["n"], total + part["bytes"]
    starts = spark.createDataFrame(offsets, "_part int, _rows long, _bytes long")

    before = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    middle = (F.col("_bytes") + F.coalesce(F.sum(size).over(before), F.lit(0))) * 2 + F.col(size)
    summed = (placed.join(F.broadcast(starts), "_part")
              .withColumn("_row", F.col("_rows") + F.count("*").over(before))
              .withColumn("_middle", middle.cast("decimal(20,0)"))
              # Whole numbers throughout: a rounded quotient would put the last rows in a shard too many.
              .withColumn("shard", F.expr(f"cast(_middle * {shards} div {2 * max(total, 1)}BD as int)")))
    first = summed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (summed.join(F.broadcast(first), "shard")
            .withColumn("slot", F.col("_row") - F.col("_first"))
            .select(*rows.columns, "shard", "slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard below its own ``shard=N`` folder; large shards get several files."""
    sharded.write.partitionBy("shard").parquet(folder)

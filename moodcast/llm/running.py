"""Places and running sums over a sorted table of any size.

Rows are sorted by range partitioning and stay where they are.  Each partition reports one row, what its last
group adds up to; from these few rows follows what each partition has to carry over from those before it.  So a
group may span many partitions, and no task holds more than a batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.session import shared_root


def _runs(batch: pa.RecordBatch, group: str) -> tuple[np.ndarray, np.ndarray]:
    """The groups of a batch's rows, and where the runs of equal ones start."""
    values = batch.column(group).to_numpy(zero_copy_only=False)
    return values, np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def with_running_sums(rows: DataFrame, group: str, order: list[str], sums: Iterable[str] = ()) -> DataFrame:
    """Add ``place``, which counts each group's rows from 0 in the given order, and running sums.

    For each long column ``x`` of ``sums``, ``x_before`` is its total over the group's rows before this one.
    ``group`` is a column without nulls; in ``order``, nulls come first and ties stand in one arbitrary fixed
    order.  All columns pass through Python, so they should be few and small.  An empty table stays empty.
    """
    spark, sums = rows.sparkSession, list(sums)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)
    # The checkpoint fixes the place of each row, which the totals and the sums both rely on.
    placed = (rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A partition's first and last group, whether they are one, and the last one's totals."""
        part = first = last = None
        whole, totals = True, np.zeros(1 + len(sums), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            values, starts = _runs(batch, group)
            start = starts[-1]
            if part is None:
                part, first = batch.column("_part")[:1], batch.column(group)[:1]
            elif start or values[0] != last:
                totals[:] = 0
            whole = whole and not start and (last is None or values[0] == last)
            last = values[-1]
            totals += [batch.num_rows - start, *(batch.column(x).to_numpy()[start:].sum() for x in sums)]
            last_group = batch.column(group)[-1:]
        if part is not None:
            yield pa.RecordBatch.from_arrays([part, first, last_group, pa.array([bool(whole)]), pa.array([totals.tolist()])],
                                             names=["part", "first", "last", "whole", "totals"])

    kind = rows.schema[group].dataType.simpleString()
    carried, before, open_group = {}, np.zeros(1 + len(sums), np.int64), None
    found = placed.select("_part", group, *sums).mapInArrow(ends, f"part int, first {kind}, last {kind}, whole boolean, totals array<long>")
    for part, first, last, whole, totals in sorted(found.collect()):  # one row per partition
        carried[part] = before if first == open_group else np.zeros_like(before)
        before = np.array(totals) + (carried[part] if whole else 0)
        open_group = last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = carry = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values, starts = _runs(batch, group)
            if carry is None:
                carry = carried[batch.column("_part")[0].as_py()]
            elif values[0] != last:
                carry = np.zeros_like(carry)
            sizes, added, after = np.diff(np.r_[starts, len(values)]), [], []
            for k, steps in enumerate([np.ones(len(values), np.int64), *(batch.column(x).to_numpy() for x in sums)]):
                total = np.cumsum(steps)
                base = (total - steps)[starts]
                base[0] -= carry[k]
                until = total - np.repeat(base, sizes)
                added.append(pa.array(until - steps))
                after.append(until[-1])
            last, carry = values[-1], np.array(after)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in own), *added], names=names)

    new = ["place", *(f"{x}_before" for x in sums)]
    own, names = rows.columns, [*rows.columns, *new]
    return placed.mapInArrow(run, T.StructType([*rows.schema.fields, *(T.StructField(x, T.LongType()) for x in new)]))

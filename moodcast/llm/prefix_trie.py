"""The trie of conversations: what conversations have in common from their first turn on.

A node is a distinct sequence of first turns.  Nodes are named by adding up hashes of the turns with their places,
so that a conversation's prefixes are running sums and need no task of their own.  Facts about subtrees come from an
Euler tour: each node has an arc that enters it and one that leaves it, and the tour goes around the whole trie.  The
arcs are ranked by pointer jumping; then a subtree's total is the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.common import written
from moodcast.llm.running import with_running_sums

#: One arc in so many is a stop on the way to the tour's end.
STOPS = 32
PARTS = [f"part{i}" for i in range(4)]


def _node(depth: Column, parts: list[Column]) -> Column:
    return F.md5(F.concat_ws(",", depth, *parts).cast("binary"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """The node that each turn leads to and the one before it: ``conversation, depth, node, parent, words``."""
    placed = with_running_sums(turns.select("conversation", "turn", "content", "words"), "conversation", ["turn", "content"])
    # Four sums of 32-bit hashes; 2^31 turns in a conversation can't overflow them.
    first, second = (F.xxhash64(F.lit(salt), "place", "content") for salt in (1, 2))
    halves = [F.shiftrightunsigned(first, 32), first.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(second, 32), second.bitwiseAND(0xFFFFFFFF)]
    hashed = placed.select("conversation", F.col("place").alias("turn"), "words", *(x.alias(name) for x, name in zip(halves, PARTS, strict=True)))
    summed = with_running_sums(hashed, "conversation", ["turn"], PARTS)
    before = [F.col(f"{x}_before") for x in PARTS]
    return summed.select("conversation", (F.col("place") + 1).alias("depth"), "words", _node(F.col("place"), before).alias("parent"),
                         _node(F.col("place") + 1, [x + F.col(name) for x, name in zip(before, PARTS, strict=True)]).alias("node"))


def _jumped(arcs: DataFrame, stop: Callable[[Column], Column]) -> DataFrame:
    """Move each arc's ``next`` ahead to the first stop or the tour's end (null), adding up the ``steps``."""
    arcs = written(arcs, "arcs")
    while True:
        going = F.col("next").isNotNull() & ~stop(F.col("next"))
        active = arcs.where(going)
        if active.isEmpty():
            return arcs
        ahead = arcs.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more"))
        moved = active.join(ahead, "next").select("arc", F.col("then").alias("next"), (F.col("steps") + F.col("more")).alias("steps"))
        arcs = written(arcs.where(~going).unionByName(moved), "arcs")


def ranked(arcs: DataFrame) -> DataFrame:
    """How many arcs follow each one, ``left``, in a list given as ``arc`` and ``next`` (null at its end).

    Pointers first jump to the next of some scattered stops, which takes few rounds; then only the stops jump on.
    """
    is_stop = lambda arc: F.pmod(F.xxhash64(arc), F.lit(STOPS)) == 0
    near = _jumped(arcs.select("arc", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("steps")), is_stop)
    far = _jumped(near.where(is_stop(F.col("arc"))), lambda arc: F.lit(False))
    ended, stopped = near.where("next is null"), near.where("next is not null")
    rest = far.select(F.col("arc").alias("next"), F.col("steps").alias("more"))
    return ended.select("arc", F.col("steps").alias("left")).union(stopped.join(rest, "next").select("arc", F.col("steps") + F.col("more")))


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour of nodes ``id``, ``parent_id`` (null: the root) as ``arc`` and ``next``; 2 id enters, 2 id + 1 leaves."""
    inner = nodes.where("parent_id is not null").select("parent_id", "id")
    placed = written(with_running_sums(inner, "parent_id", ["id"]), "siblings")
    following = placed.select("parent_id", (F.col("place") - 1).alias("place"), F.col("id").alias("sibling"))
    leaving = placed.join(following, ["parent_id", "place"], "left").select(
        (2 * F.col("id") + 1).alias("arc"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent_id") + 1).alias("next"))
    firsts = placed.where("place = 0").select(F.col("parent_id").alias("id"), F.col("id").alias("child"))
    entering = nodes.select("id").join(firsts, "id", "left").select(
        (2 * F.col("id")).alias("arc"), F.coalesce(2 * F.col("child"), 2 * F.col("id") + 1).alias("next"))
    root = nodes.where("parent_id is null").select((2 * F.col("id") + 1).alias("arc"), F.lit(None).cast("long").alias("next"))
    return entering.union(leaving).union(root)


def _over_subtrees(nodes: DataFrame, weights: list[str]) -> DataFrame:
    """The totals of long columns over each node's subtree: ``id`` and the columns."""
    left = ranked(_tour(nodes)).select("arc", "left", F.floor(F.col("arc") / 2).alias("id"), (F.col("arc") % 2 == 0).alias("enters"))
    weighed = left.join(nodes.select("id", *weights), "id").select(
        F.lit(0).alias("tour"), (-F.col("left")).alias("at"), "id", *(F.when(F.col("enters"), F.col(x)).otherwise(0).alias(x) for x in weights))
    summed = with_running_sums(weighed, "tour", ["at"], weights)
    return summed.groupBy("id").agg(*((F.max(f"{x}_before") - F.min(f"{x}_before")).alias(x) for x in weights))


def _ends_digest(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each ``node``'s conversations, ascending and joined by commas.

    This digest can only be computed from the first to the last conversation.  They are joined in blocks first, and
    the blocks of a node stream through one task, which holds one batch of them at a time.
    """
    blocks = ends.groupBy("node", F.floor(F.col("conversation") / 10_000).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conversation")), lambda x: x.cast("string")), ",").alias("joined"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = hashed = None
        for batch in batches:
            names, values = [], []
            for name, joined in zip(batch.column("node").to_pylist(), batch.column("joined").to_pylist(), strict=True):
                if name == node:
                    hashed.update(b"," + joined.encode())
                    continue
                if node is not None:
                    names.append(node)
                    values.append(hashed.hexdigest())
                node, hashed = name, sha256(joined.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.string())], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([hashed.hexdigest()])], names=["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInArrow(digests, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie's nodes, one row each.

    ``turns`` has the columns ``conversation`` (long), ``turn`` (which orders a conversation's turns, nulls first),
    ``content`` (a short string that is equal for equal turns, such as a digest; it also orders turns of equal
    ``turn``) and ``words`` (long), a turn's length.  ``conversations`` has a row for each ``conversation``, those without
    turns included.  Turns without a conversation belong to none.  Without conversations there are no nodes.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the parent's ``conv_id`` (null for the
    root); ``n_convs``, the members; ``n_children``; ``n_leaves``, the subtree's nodes without children;
    ``saved_tokens``, what storing the subtree's turns once saves; ``ends_sha256``, a digest of the members that end here.
    """
    root = _node(F.lit(0), [F.lit(0)] * len(PARTS))
    steps = written(_prefixes(turns.where("conversation is not null")), "prefixes")
    known = conversations.where("conversation is not null").select("conversation").distinct()
    lengths = steps.groupBy("conversation").agg(F.max("depth").alias("depth"), F.max_by("node", "depth").alias("node"))
    ends = known.join(lengths, "conversation", "left").select("conversation", F.coalesce("node", root).alias("node"))
    inner = steps.groupBy("node").agg(F.min("conversation").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                      F.count("*").alias("n_convs"), F.first("words").alias("words"))
    top = known.agg(F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string").alias("parent"), "n_convs",
        F.lit(0).cast("long").alias("words"))
    nodes = written(inner.unionByName(top).withColumn("id", F.monotonically_increasing_id()), "nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    linked = nodes.join(children, "node", "left").join(above, "parent", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    linked = written(linked.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "nodes")
    totals = _over_subtrees(linked, ["n_leaves", "saved_tokens"])
    found = linked.drop("n_leaves", "saved_tokens").join(totals, "id").join(_ends_digest(ends), "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))

"""A Merkle manifest of a dataset: digests that prove each row to belong to it.

Every group of rows (a source, say) has a tree of its own.  Its leaves are the rows' digests in order; each run
of ``FANOUT`` nodes is hashed to a node of the next level, up to the tree's root.  The groups' roots are the
leaves of one more tree, whose root stands for the whole dataset.

Leaves lie in blocks of a few thousand, hashed each in one task.  The blocks then climb their tree by a
butterfly exchange: in each round the blocks whose numbers differ in one digit (in base ``FANOUT``) swap the roots
they have reached, and all of them hash the common parent.  In the end each block knows the root and all the
siblings on its way there, so that no pass down the tree is needed.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.common import written
from moodcast.llm.running import with_running_sums

FANOUT = 3


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values: ``-`` for null, else the bytes' number, a colon, and the value in UTF-8."""
    encoded = [F.coalesce(F.concat(F.octet_length(x.cast("string")).cast("string"), F.lit(":"), x.cast("string")), F.lit("-")) for x in columns]
    return F.sha2(F.concat(*encoded).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level.left, digest, level.right).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.left, level.right)), "").cast("binary"), 256)


def _levels(digests: list[str], height: int | None) -> list[list[str]]:
    """The levels of a block's tree up to a height; without one, up to the level of one node."""
    levels = [digests]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_roots(leaves: pa.Table, height: int) -> pa.Table:
    digests = leaves.sort_by("place")["digest"].to_pylist()
    return pa.table({"tree": leaves["tree"][:1], "block": leaves["block"][:1],
                     "alone": [_levels(digests, None)[-1][0]], "full": [_levels(digests, height)[-1][0]]})


def _leaf_proofs(leaves: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """The proofs of a block's leaves, each with the block's own proof on top."""
    leaves, above = leaves.sort_by("place"), above.to_pylist()[0]
    levels = _levels(leaves["digest"].to_pylist(), None if above["blocks"] == 1 else height)[:-1]
    n, found = leaves.num_rows, {}
    for side in ("left", "right"):
        pool, places = [], []
        for k, nodes in enumerate(levels):
            places.append(len(pool) + np.arange(n) // FANOUT**k)
            for i in range(len(nodes)):
                run = i - i % FANOUT
                pool.append("".join(nodes[run:i] if side == "left" else nodes[i + 1:run + FANOUT]))
        places += [np.full(n, len(pool) + k) for k in range(len(above[side]))]
        values = pa.array(pool + above[side], pa.string()).take(pa.array(np.ravel(places, order="F").astype(np.int64)))
        found[side] = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(places)), values)
    kept = leaves.drop_columns(["tree", "block", "digest", "place"])
    for name, column in {"subroot": [above["subroot"]] * n, "root": [above["root"]] * n, **found}.items():
        kept = kept.append_column(name, column if isinstance(column, pa.Array) else pa.array(column, pa.string()))
    return kept


def _exchanged(blocks: DataFrame, width: int) -> DataFrame:
    """One round: blocks swap roots with those whose number differs in the digit that ``width`` stands for.

    Where a part of ``width`` blocks is cut short by the end of the tree, its blocks take turns in sending.
    """
    digit = F.floor(F.col("block") / width) % FANOUT
    start = F.col("block") - F.col("block") % width
    sent = []
    for other in range(FANOUT):
        there = start + (other - digit) * width
        # How many blocks either part has; each sender serves every so-many-th block of the other part.
        here_size, there_size = F.least(F.lit(width), F.col("blocks") - start), F.least(F.lit(width), F.col("blocks") - there)
        first = F.col("block") - start
        to = F.when((digit != other) & (first < there_size), F.sequence(there + first, there + there_size - 1, here_size))
        sent.append(blocks.select("tree", F.explode(to).alias("block"), F.struct(digit.alias("digit"), "root").alias("node")))
    got = reduce(DataFrame.union, sent).groupBy("tree", "block").agg(F.sort_array(F.collect_list("node")).alias("nodes"))  # FANOUT - 1 at most
    joined = blocks.join(got, ["tree", "block"], "left").withColumn("nodes", F.coalesce("nodes", F.array().cast("array<struct<digit:long,root:string>>")))
    side = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda x: x.root), "")
    level = joined.withColumns({"before": side(lambda x: x.digit < digit), "after": side(lambda x: x.digit > digit), "rises": F.col("blocks") > width})
    return level.select("tree", "block", "blocks", *(
        F.when(F.col("rises"), now).otherwise(F.col(name)).alias(name) for name, now in (
            ("root", F.sha2(F.concat("before", "root", "after").cast("binary"), 256)),
            ("left", F.array_append("left", F.col("before"))), ("right", F.array_append("right", F.col("after"))))))


def _proven(leaves: DataFrame, height: int, overall: bool) -> DataFrame:
    """Proofs for leaves ``tree``, ``place`` and ``digest``; all other columns stay.

    They lead to the tree's root, or with ``overall`` through it to the root over all trees.
    """
    leaves = written(leaves.withColumn("block", F.floor(F.col("place") / FANOUT**height)), "leaves")
    roots = written(leaves.select("tree", "block", "place", "digest").groupBy("tree", "block").applyInArrow(
        lambda block: _block_roots(block, height), "tree string, block long, alone string, full string"), "blocks")
    sizes = roots.groupBy("tree").agg((F.max("block") + 1).alias("blocks"))
    none = F.array().cast("array<string>")
    blocks = roots.join(sizes, "tree").select(
        "tree", "block", "blocks", F.when(F.col("blocks") == 1, F.col("alone")).otherwise(F.col("full")).alias("root"),
        none.alias("left"), none.alias("right"))
    most, width = sizes.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        blocks = written(_exchanged(blocks, width), "blocks")
        width *= FANOUT
    blocks = blocks.withColumn("subroot", F.col("root"))
    if overall:
        trees = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
        top = _proven(with_running_sums(trees, "tree", ["name"]), height, False).select(
            F.col("name").alias("tree"), F.col("root").alias("top"), F.col("left").alias("top_left"), F.col("right").alias("top_right"))
        blocks = blocks.join(top, "tree").select("tree", "block", "blocks", "subroot", F.col("top").alias("root"),
                                                 F.concat("left", "top_left").alias("left"), F.concat("right", "top_right").alias("right"))
    kept = [f"`{x.name}` {x.dataType.simpleString()}" for x in leaves.schema if x.name not in ("tree", "block", "place", "digest")]
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        lambda block, above: _leaf_proofs(block, above, height), ", ".join([*kept, "subroot string, root string, left array<string>, right array<string>"]))


def with_proofs(rows: DataFrame, group: str, order: list[str], digest: str, height: int = 7) -> DataFrame:
    """Add to each row its group's root, the dataset's ``root``, and the ``proof`` that leads there.

    ``group`` names a string column, whose null is a group of its own and the first; ``digest`` names the rows'
    digests (see :func:`row_digest`).  The leaves of a group stand in the order of the columns ``order``, nulls
    first, and then of the digests.  Repeated rows are leaves of their own.  The new columns are ``subroot``, ``root``
    and ``proof``, one element for each level with the joined digests ``left`` and ``right`` of a node; columns of
    these names are replaced.  ``height`` sets the size of the blocks that one task hashes, ``FANOUT ** height``
    leaves, and changes no result.  Rows pass through Python, so leave out texts.  An empty table stays empty.
    """
    own = [x for x in rows.columns if x not in ("subroot", "root", "proof")]
    # The first character tells null from the empty string, and puts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-")).alias("tree")
    leaves = rows.select(F.struct(*own).alias("row"), tree, F.col(digest).alias("digest"), *(F.col(x).alias(f"order{i}") for i, x in enumerate(order)))
    placed = with_running_sums(leaves, "tree", [*(f"order{i}" for i in range(len(order))), "digest"])
    found = _proven(placed.select("row", "tree", "digest", "place"), height, True)
    return found.select("row.*", "subroot", "root", F.arrays_zip("left", "right").alias("proof"))

"""Merkle proofs against a tree built level by level in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from moodcast.llm.manifest import folded_root, row_digest, with_proofs


def digest(*inputs):
    return sha256("".join(inputs).encode()).hexdigest()


def tree(level):
    """The root over a list of digests, and each one's siblings on every level."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, place in enumerate(at):
            run = place - place % 3
            proofs[i].append(("".join(level[run:place]), "".join(level[place + 1:run + 3])))
            at[i] = place // 3
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


@pytest.mark.parametrize("height", [1, 3])
def test_proofs_lead_to_the_root(spark, height):
    sizes = {None: 3, "": 1, "b": 100, "é": 55, "a": 28, "c": 2, "d": 82}
    rows = [(i, source, digest(str(source), str(i)), "x") for source, n in sizes.items() for i in range(n)]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "id long, source string, leaf string, root string")
    found = with_proofs(df, "source", ["id"], "leaf", height).withColumn("folded", folded_root(F.col("leaf"), F.col("proof")))
    got = {(r["source"], r["id"]): r for r in found.collect()}
    assert len(got) == len(rows)
    order = sorted(sizes, key=lambda source: (source is not None, (source or "").encode()))
    leaves = {source: [digest(str(source), str(i)) for i in range(sizes[source])] for source in order}
    root, above = tree([tree(leaves[source])[0] for source in order])
    for source, top in zip(order, above, strict=True):
        subroot, proofs = tree(leaves[source])
        for i, proof in enumerate(proofs):
            row = got[source, i]
            assert (row["subroot"], row["root"], row["folded"]) == (subroot, root, root)
            assert [tuple(level) for level in row["proof"]] == proof + top


def test_repeated_rows_nulls_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "id long, source string")
    leaves = df.withColumn("leaf", row_digest(F.col("id"), F.col("source")))
    rows = with_proofs(leaves, "source", ["id"], "leaf").withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == 4 and {r["folded"] for r in rows} == {rows[0]["root"]}
    assert {r["leaf"] for r in rows} == {digest("1:11:a"), digest("-1:a"), digest("--")}
    assert with_proofs(leaves.limit(0), "source", ["id"], "leaf").count() == 0

"""Shards against a prefix sum over the whole sorted table."""

from moodcast.llm.sharding import assign_shards


def brute_force(rows, shards):
    total, end, out, slots = sum(r[1] for r in rows), 0, {}, {}
    for key, size in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        shard = (2 * end + size) * shards // (2 * total)
        out.setdefault(key, []).append((shard, slots.setdefault(shard, 0)))
        slots[shard] += 1
        end += size
    return out


def test_matches_a_global_prefix_sum(spark):
    rows = [(i * 7 % 501, 16 + (i * i) % 97 + (5000 if i == 250 else 0)) for i in range(501)] + [(None, 20)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, size long, shard_ string")
    got = {}
    for r in assign_shards(df, "size", ["id"], 7).collect():
        got.setdefault(r["id"], []).append((r["shard"], r["slot"]))
    assert got == brute_force(rows, 7)


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, 16)] * 100, "id long, size long")
    got = sorted((r["shard"], r["slot"]) for r in assign_shards(df, "size", ["id"], 4).collect())
    assert got == [(s, i) for s in range(4) for i in range(25)]
    assert assign_shards(df.limit(0), "size", ["id"], 4).count() == 0


def test_a_tiny_last_row_of_a_huge_table(spark):
    rows = [(i, 10**9) for i in range(100)] + [(100, 2000)]
    df = spark.createDataFrame(rows, "id long, size long")
    got = {}
    for r in assign_shards(df, "size", ["id"], 40).collect():
        got.setdefault(r["id"], []).append((r["shard"], r["slot"]))
    assert got == brute_force(rows, 40) and got[100][0][0] == 39

"""Near-duplicate texts by weighted MinHash, and the classes they form.

Texts are compared as bags of five-word shingles, by the weighted Jaccard similarity of their counts.
The signature is a BagMinHash: every shingle owns Poisson processes over intervals of its weight, which double
in width, and only points below the shingle's count matter.  Each component keeps the earliest point that
falls to it, so two texts agree in a component with exactly their similarity as the probability.

Copies of the same words are one node throughout.  Nodes that agree in a band of components are
candidates.  In each bucket of candidates the most connected node, its leader, is compared with all others,
which links groups of copies to their original.  A link between two others matters only if one of them, y,
isn't linked to the leader.  Then y differs from the leader by so much that any text x similar to y must share
a known part of x's own differences from the leader.  So x is looked up by its rarest differences only, as
many as leave less than that part, and few texts meet that aren't similar.  Links to leaders are joined to classes first,
and texts of one class aren't compared again.  No link between classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.common import text_groups, written

SHINGLE = 5
BANDS, ROWS = 20, 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The lower-case words of a text with single blanks between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))


def plain_texts(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Each document's ``key`` and plain ``words``, and the words' MD5 as its ``node``, written for further passes.

    Texts without words have no node.
    """
    rows = docs.select(F.col(key).alias("key"), plain_words(F.col(text)).alias("words"))
    return written(rows.withColumn("node", F.when(F.col("words") != "", F.md5(F.col("words").cast("binary")))), "plain-texts")


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed hash of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte, and the odd base of the words' polynomial hash with its inverse modulo 2^64.
LETTERS = _mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and how many words each text has."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.full(len(data) + 1, BASE, np.uint64)
    np.cumprod(sums, out=sums)
    sums[1:] = LETTERS[data] * sums[:-1]
    sums[0] = 0
    np.cumsum(sums, out=sums)
    words = _mix((sums[ends] - sums[starts]) * np.power(np.uint64(INVERSE), starts.astype(np.uint64)))
    text = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), starts, side="right")
    return words, np.bincount(text, minlength=len(texts))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingles of all texts, and each one's text; a shorter text is one shingle."""
    hashed, counts = _hashed_words(texts)
    # Blanks fill up the texts that are shorter than a shingle.
    sizes = np.where(counts > 0, np.maximum(counts, SHINGLE), 0)
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = np.zeros(len(text), np.uint64)
    values[place < counts[text]] = hashed
    n = max(0, len(values) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        out = _mix(out + values[k:k + n] + np.uint64(k))
    inside = place[:n] + SHINGLE <= sizes[text[:n]]
    return out[inside], text[:n][inside]


def signatures(texts: list[bytes]) -> np.ndarray:
    """One row of components for each text; texts without words keep infinity."""
    size = BANDS * ROWS
    out = np.full((len(texts), size), np.inf)
    found, text = shingles(texts)
    _, first, count = np.unique(found ^ _mix(text.astype(np.uint64)), return_index=True, return_counts=True)
    found, text = found[first], text[first]
    # Interval 0 is [0, 1), interval k is [2^(k-1), 2^k); each has a process of its own.
    parts, low, width = [], 0.0, 1.0
    while len(at := np.flatnonzero(count > low)):
        parts.append((text[at], _mix(found[at] + np.uint64(len(parts) + 1)), np.full(len(at), low), np.full(len(at), width), count[at]))
        low, width = low + width, low + width
    if not parts:
        return out
    text, seed, low, width, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    time, flat = np.zeros(len(text)), out.reshape(-1)
    while len(text):
        seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
        place = _mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / width
        counts_ = low + width * ((place >> np.uint64(32)).astype(float) * 2.0**-32) < count
        component = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(flat, (text * size + component)[counts_], time[counts_])
        going = time < out.max(axis=1)[text]
        text, seed, low, width, count, time = (x[going] for x in (text, seed, low, width, count, time))
    return out


def _bands(texts: pd.Series) -> pd.Series:
    out = []
    for group in text_groups(texts):
        values = signatures(group).view(np.uint64).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
        for row in range(ROWS):
            keys = _mix(keys * np.uint64(31) + values[:, :, row])
        out += list(keys.view(np.int64))
    return pd.Series(out, dtype=object)


def _elements(text: bytes) -> np.ndarray:
    """The sorted shingles of a text as a set, in which the repeats of a shingle are elements of their own."""
    found, counts = np.unique(shingles([text])[0], return_counts=True)
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(_mix(np.repeat(found, counts) + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def _compared(batches: Iterable[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Compare the texts of each pair; see ``COMPARED``.

    Sets of n and m elements are similar if they differ in no more than ``share * (n + m)`` elements.
    """
    share = (1 - threshold) / (1 + threshold)
    for batch in batches:
        name, elements, rows = None, None, []
        for a, b, text_a, text_b, grouped in batch[["a", "b", "text_a", "text_b", "grouped"]].itertuples(index=False):
            if a != name:
                name, elements = a, _elements(text_a.encode())
            other = _elements(text_b.encode())
            differ = np.setxor1d(elements, other, assume_unique=True)
            both, n = len(elements) + len(other), len(differ)
            similar = both - n >= threshold * (both + n)
            # Differences from other leaders are other elements.
            own = _mix(differ ^ np.uint64(int(a[:16], 16))).view(np.int64) if grouped else differ[:0].view(np.int64)
            rows.append((a, b, similar, n, n - share * both, n + share * (len(other) - len(elements)), own))
        yield pd.DataFrame(rows, columns=["a", "b", "similar", "n", "excess", "reach", "differences"])


#: A compared pair: how many elements differ, by how many that is too much, and twice the place (by rarity) of
#: the last difference by which a text must be found that has no excess.
COMPARED = "a string, b string, similar boolean, n long, excess double, reach double, differences array<long>"


def _level(excess: Column) -> Column:
    """A coarse scale for an excess: 0 below 2, 1 below 8, 2 below 32 and so on."""
    return F.least(F.floor(F.log(4.0, F.greatest(2 * excess, F.lit(1.0)))), F.lit(6)).cast("int")


def _sharing_differences(compared: DataFrame) -> DataFrame:
    """Pairs of different ``class`` that share enough differences from a leader to be similar, one of them not linked to it.

    If y exceeds the limit by ``excess``, a similar x shares at least ``n - (reach - excess) / 2`` of its n
    differences, and so one of those up to the place ``(reach - excess) / 2``.
    """
    several = compared.groupBy("a").agg(F.count("*").alias("members"), F.bool_and("similar").alias("all_similar"))
    open_ = compared.join(several.where("members > 1 and not all_similar").select("a"), "a", "left_semi")
    differences = open_.select("pair", F.explode("differences").alias("element"))
    counts = differences.groupBy("element").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = differences.join(counts, "element")
    # Differences of one text only come first; nothing is found by them.
    pair = Window.partitionBy("pair")
    ranked = shared.select("pair", "element", F.row_number().over(pair.orderBy("texts", "element")).alias("rank"),
                           F.count("*").over(pair).alias("shared"))
    place = F.col("n") - F.col("shared") + F.col("rank") - 1
    placed = written(ranked.join(compared.drop("a", "differences"), "pair").select(
        "element", "b", "class", "similar", "excess", (F.col("reach") - 2 * place + 1e-6).alias("most")), "differences")
    # Texts that aren't linked have an excess above 0, far above the rounding error that "most" allows for.
    wanted = placed.where("most > 2e-6").select("element", F.col("b").alias("x"), F.col("class").alias("x_class"), _level(F.col("most")).alias("level"))
    asking = placed.where("not similar").select("element", F.col("b").alias("y"), F.col("class").alias("y_class"), F.explode(F.sequence(_level(F.col("excess")), F.lit(6))).alias("level"))
    return wanted.join(asking, ["element", "level"]).where("x_class != y_class").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The classes that links ``a``, ``b`` form: each linked ``node`` with its class's smallest, ``root``.

    Every node hooks to its smallest neighbour, chains are shortened by pointer jumping, and the links are
    drawn again between what remains, until none is left.
    """
    links = written(links.distinct(), "links")
    roots = written(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "roots")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hooks = written(both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")), "hooks")
        while True:
            ahead = hooks.select(F.col("a").alias("to"), F.col("to").alias("next"))
            jumped = written(hooks.join(ahead, "to").select("a", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "hooks")
            hooks = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        of = lambda name: hooks.select(F.col("a").alias(name), F.col("to").alias(f"{name}_root"))
        roots = written(roots.join(of("root"), "root", "left").select("node", F.coalesce("root_root", "root").alias("root")), "roots")
        links = written(links.join(of("a"), "a").join(of("b"), "b").where("a_root != b_root").select(
            F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "links")
    return roots


def duplicate_classes(plain: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Classes of near-duplicates among :func:`plain_texts`: each ``node`` with its class's ``root``.

    Two texts are linked from a similarity of ``threshold`` on, and links join their classes.  Nodes
    without a link are left out; so are texts without words, which are duplicates of nothing.
    """
    words = plain.where("node is not null").select("node", "words")
    signed = words.select("node", F.pandas_udf(_bands, "array<long>")("words").alias("bands"))
    buckets = written(signed.select("node", F.explode("bands").alias("bucket")).distinct(), "buckets")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = written(buckets.join(shared, "bucket"), "members")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    members = written(members.drop("n").join(weights, "node"), "members")
    texts = written(words.join(weights.select("node"), "node", "left_semi")
                    .groupBy("node").agg(F.first("words").alias("words")), "candidate-texts")

    def compared(pairs: DataFrame) -> DataFrame:
        side = lambda name: texts.select(F.col("node").alias(name), F.col("words").alias(f"text_{name}"))
        return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b", "grouped").mapInPandas(
            lambda batches: _compared(batches, threshold), COMPARED)

    leaders = members.groupBy("bucket").agg(F.max_by("node", F.struct("weight", "node")).alias("a"))
    pairs = members.join(leaders, "bucket").where("node != a").select("a", F.col("node").alias("b")).distinct()
    grouped = pairs.groupBy("a").agg((F.count("*") > 1).alias("grouped"))
    first = written(compared(pairs.join(grouped, "a")).withColumn("pair", F.monotonically_increasing_id()), "compared")
    classes = components(first.where("similar").select("a", "b"))
    placed = first.join(classes.select(F.col("node").alias("b"), F.col("root").alias("class")), "b", "left").withColumn("class", F.coalesce("class", "b"))
    second = compared(_sharing_differences(placed).withColumn("grouped", F.lit(False)))
    # A class is a star of links to its root here.
    return components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).union(second.where("similar").select("a", "b")))


def without_near_duplicates(docs: DataFrame, text: str, key: str, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each class of near-duplicates: the one with the smallest ``key``.

    Rows that repeat this key within the class go too.  Null keys come last, and texts without words all stay.
    """
    plain = plain_texts(docs, text, key)
    roots = duplicate_classes(plain, threshold)
    words = plain_words(F.col(text))
    marked = docs.withColumn("_node", F.when(words != "", F.md5(words.cast("binary"))))
    root = F.coalesce("root", "_node").alias("_root")
    light = plain.where("node is not null").select(F.col("node").alias("_node"), F.col("key").alias("_key"))
    light = light.groupBy("_node").agg(F.min("_key").alias("_key"), F.count("*").alias("n"))
    classes = light.join(roots.withColumnRenamed("node", "_node"), "_node", "left").select("_node", root, "_key", "n")
    best = classes.groupBy("_root").agg(F.min("_key").alias("_best"), F.sum("n").alias("n")).where("n > 1").drop("n")
    doubtful = written(classes.join(best, "_root").select("_node", "_root", "_best"), "classes")
    joined = marked.join(doubtful, "_node", "left")
    alone = joined.where("_root is null").select(docs.columns)
    chosen = joined.where(F.col("_root").isNotNull() & F.col(key).eqNullSafe(F.col("_best"))).dropDuplicates(["_root"])
    return alone.unionByName(chosen.select(docs.columns))

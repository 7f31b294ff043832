"""Language identification by compression.

A text is compressed once per language, each time with a Zstandard dictionary of raw content in
that language.  The smallest result names the language, because known letter sequences become
short references to the dictionary.  The text is cut into blocks that are compressed apart;
otherwise a long text would soon refer to itself and tell nothing about its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK_BYTES = 1000
LEVEL = 6
#: Lower-case ASCII letters and all bytes of other characters stay; the rest separates words.
LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _plain(text: str | None) -> bytes:
    """The text in lower case with single blanks between its words; empty if it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def fit_dictionaries(rows: DataFrame, text: str, label: str, passages_per_label: int = 1000,
                     passage_chars: int = 1000) -> dict[str, bytes]:
    """Gather dictionary content for each label from a bounded random sample of its passages.

    All texts are cut into passages of ``passage_chars`` characters, and at most ``passages_per_label`` distinct
    ones are taken, so a dictionary holds about a megabyte at most.  Rows without text or label teach
    nothing.  The sample depends on the texts alone, not on how they are partitioned.
    """
    known = rows.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(label).alias("label"), F.col(text).alias("text"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.sum(F.ceil(F.length("text") / passage_chars)).alias("n")).collect()}
    # Thin each label to about twice the sample first, so that only few rows are ranked.
    keep = F.lit(False)
    for name, n in counts.items():
        share = min(1.0, 2 * passages_per_label / max(1, n))
        keep = keep | ((F.col("label") == name) & (F.pmod("_order", F.lit(1_000_000)) < int(share * 1_000_000) + 1))
    passages = known.select("label", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{passage_chars}}}"), F.lit(0))).alias("text"))
    ranked = passages.withColumn("_order", F.xxhash64("text")).where(keep).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_order", "text"))
    sample = ranked.withColumn("_rank", rank).where(F.col("_rank") <= passages_per_label)
    found: dict[str, list[bytes]] = {}
    for row in sample.orderBy("label", "_rank").collect():
        found.setdefault(row["label"], []).append(_plain(row["text"]))
    by_count = sorted(found, key=lambda name: (-counts[name], name))
    return {name: content for name in by_count if (content := b" ".join(found[name]).strip())}


def with_language(rows: DataFrame, text: str, dictionaries: dict[str, bytes], to: str = "language",
                  min_margin: float = 0.01) -> DataFrame:
    """Add a struct ``to`` of ``lang``, ``score`` (0 to 1), ``margin`` and ``accepted``.

    ``margin`` is how much larger the second smallest result is, as a share of it.  A prediction is
    accepted from ``min_margin`` on; below it, the text is as close to another language, as are
    texts of one repeated word.  A null text or one without letters is ``und`` with score 0 and isn't
    accepted; the same holds for every text when there are no dictionaries.  Ties go to the first
    dictionary, which :func:`fit_dictionaries` makes that of the most frequent label.
    """
    shared = rows.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang string, score double, margin double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for name, content in shared.value.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False)

        def one(text: str | None) -> tuple:
            plain = _plain(text)
            if not plain or not compressors:
                return UNKNOWN, 0.0, 0.0, False
            blocks = [plain[i:i + BLOCK_BYTES] for i in range(0, len(plain), BLOCK_BYTES)]
            sizes = sorted(((sum(len(c.compress(b)) for b in blocks), name) for name, c in compressors.items()),
                           key=lambda found: found[0])
            score = 1 / sum(2.0 ** max(-1000, sizes[0][0] - size) for size, _ in sizes)
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], score, margin, margin >= min_margin

        for texts in batches:
            yield pd.DataFrame([one(x) for x in texts], columns=["lang", "score", "margin", "accepted"])

    return rows.withColumn(to, identify(F.col(text)))

"""Finding credentials in text, by fixed rules and by formats learned from labelled credentials.

The rules find assignments to telling names, access keys and long hexadecimal strings.  For the rest,
every long token of letters and digits is a candidate.  One probabilistic automaton per kind of credential
and one for ordinary words score each candidate; it is reported if a credential's format explains it
clearly better than ordinary text does, and as well as it explains its own examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.automata import FormatAutomaton
from moodcast.llm.common import bounded_sample

NAMES = ("password", "passwd", "secret", "token", "api")
#: Each rule's pattern, the group that holds the credential, and the characters it needs.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "format"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
WORDS = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
FOUND = "array<struct<kind:string,start:int,end:int>>"


def by_rules(text: str) -> list[tuple[str, int, int, str]]:
    """The rules' spans with their credentials, by start, then in the order of the rules."""
    found = []
    lower = text.lower()
    for order, (kind, (pattern, group, size)) in enumerate(RULES.items()):
        if kind != "assign" or any(name in lower for name in NAMES):
            found += [(m.start(), order, kind, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= size]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


def labelled_credentials(rows: DataFrame, text: str, max_texts: int = 50_000) -> DataFrame:
    """Examples from a bounded sample of texts: ``kind`` and ``value``; the kind of other words is null.

    A credential is an example without the name it is assigned to, so that its format is found elsewhere too.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = set()
            for value in batch["text"]:
                found = by_rules(value)
                out.update((kind, credential) for kind, _, _, credential in found)
                if not found:
                    out.update((None, word) for word in WORDS.findall(value))
            yield pd.DataFrame(list(out), columns=["kind", "value"])

    texts = rows.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    return bounded_sample(texts, "text", max_texts).mapInPandas(examples, "kind string, value string")


def fit_formats(labelled: DataFrame, per_kind: int = 500, max_length: int = 100) -> dict[str | None, tuple[FormatAutomaton, float]]:
    """One automaton per ``kind`` from at most ``per_kind`` distinct ``value``s, and the score it asks for.

    A null kind stands for ordinary words.  A format asks for the score that 95 % of
    its examples reach, seen on a fifth of them that is held out.
    Kinds with fewer than 10 examples teach nothing, and neither do values of more than ``max_length`` characters.
    """
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    sample = (labelled.where(F.length("value").between(1, max_length)).select("kind", "value").distinct()
              .withColumn("_rank", rank).where(F.col("_rank") <= per_kind))
    examples: dict[str | None, list[str]] = {}
    for row in sample.orderBy("kind", "_rank").collect():
        examples.setdefault(row["kind"], []).append(row["value"])
    formats = {}
    for kind, values in examples.items():
        if len(values) >= 10:
            held_out = values[::5]
            automaton = FormatAutomaton([value for i, value in enumerate(values) if i % 5])
            formats[kind] = automaton, sorted(map(automaton.score, held_out))[len(held_out) // 20]
    return formats


def with_secrets(rows: DataFrame, text: str, formats: dict[str | None, tuple[FormatAutomaton, float]],
                 to: str = "secrets", min_gain: float = 1.0) -> DataFrame:
    """Add the array ``to`` of all spans: ``kind``, ``start`` and ``end`` in characters, by start.

    All spans of the rules are reported, and in the kind ``format`` the candidates outside them that a
    learned format explains by at least ``min_gain`` bits a character better than ordinary words.
    Without formats or ordinary words to compare with, only the rules count.  A null text has no spans.
    """
    shared = rows.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = dict(shared.value)
        words = known.pop(None, None)

        def likely(value: str) -> bool:
            needed = words[0].score(value) + min_gain
            return any((score := automaton.score(value)) >= least and score >= needed for automaton, least in known.values())

        def one(value: str | None) -> list[dict]:
            spans = [(kind, start, end) for kind, start, end, _ in by_rules(value)] if value else []
            if value and words and known:
                spans += [(LEARNED, *m.span()) for m in CANDIDATE.finditer(value)
                          if not any(start < m.end() and m.start() < end for _, start, end in spans) and likely(m[0])]
                spans.sort(key=lambda span: span[1])
            return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]

        for texts in batches:
            yield pd.Series([one(x) for x in texts], dtype=object)

    return rows.withColumn(to, find(F.col(text)))


def without_secrets(rows: DataFrame, text: str, found: str = "secrets", mark: str = "[secret]") -> DataFrame:
    """Replace each span, or each run of overlapping spans, by ``mark``."""

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(value: str, cuts: list) -> str:
            kept, at = [], 0
            for span in cuts:
                if span["start"] >= at:
                    kept += [value[at:span["start"]], mark]
                at = max(at, span["end"])
            return "".join([*kept, value[at:]])

        return pd.Series([one(*x) if len(x[1]) else x[0] for x in zip(texts, spans, strict=True)], dtype=object)

    return rows.withColumn(text, F.when(F.size(found) == 0, F.col(text)).otherwise(F.pandas_udf(cut, "string")(text, found)))

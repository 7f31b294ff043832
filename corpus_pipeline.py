"""Turning raw documents into training text, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; :func:`run` writes
every stage's result to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm import decontamination, language, near_duplicates, pieces, secrets
from moodcast.llm.common import short_batches, written
from moodcast.llm.queries import tokenizer_path
from moodcast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; learned from the labelled documents."""
    short_batches(spark)
    found = language.with_language(docs, "text", language.fit_dictionaries(docs, "text", "lang"), "_language")
    return found.where("_language.accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    short_batches(spark)
    return near_duplicates.without_near_duplicates(docs, "text", "doc_id")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents that mostly consist of them."""
    short_batches(spark)
    items = read_table(spark, data_dir, "benchmark")
    found = decontamination.with_benchmark_spans(docs, "text", items, "item_id", "text", "_benchmark")
    return _measured(decontamination.without_benchmark_spans(found, "text", "_benchmark"), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    short_batches(spark)
    formats = secrets.fit_formats(secrets.labelled_credentials(docs, "text"))
    found = secrets.with_secrets(docs, "text", formats, "_secrets")
    return _measured(secrets.without_secrets(found, "text", "_secrets"), docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text; the text becomes what these ids decode to."""
    short_batches(spark)
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = pieces.with_piece_ids(docs.drop("ids"), "text", model)
    return pieces.with_decoded_pieces(encoded, "ids", model, "text")


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the number of characters as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

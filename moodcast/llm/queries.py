"""The text operators applied to the whole tables of a folder.

Each function takes ``(spark, data_dir)`` and returns one row per input row, with digests that
state the operator's result compactly.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm import byte_pairs, decontamination, language, near_duplicates, personal_data, pieces, repetition, secrets, sharding, token_files, warc
from moodcast.llm.common import fresh_path, short_batches
from moodcast.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Documents in shards of nearly equal bytes (UTF-8 text plus 16 each), in order of their ids."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, "size", ["doc_id", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives and read back: payload size, digest and revisited page."""
    short_batches(spark)
    folder = fresh_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder, "page_id", "url", "html")
    page = lambda urn: F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "intact")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that nothing was learned from, for measuring accuracy.
    """
    short_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    dictionaries = language.fit_dictionaries(docs.where(~held_out), "text", "lang")
    found = language.with_language(docs.select("doc_id", "text"), "text", dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.margin", "language.accepted")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document, and whether it passes the quality rules.

    Texts of under 50 words fail, and so do those with more than half of their words in three-word
    sequences that occur twice or more; the others are judged by their repeated passages.
    """
    short_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repetition.with_repetition(docs, "text").select("doc_id", "repetition.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("kept")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered", "longest_repeat")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    short_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_spans(
        docs, "text", read_table(spark, data_dir, "benchmark"), "item_id", "text").select("doc_id", "benchmark.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x[1] - x[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def piece_round_trip(spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Each document encoded to SentencePiece ids and decoded again, as a count and two digests."""
    short_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.with_piece_ids(docs, "text", tokenizer_path(model)).select("doc_id", "ids")
    decoded = pieces.with_decoded_pieces(encoded, "ids", tokenizer_path(model))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def pair_round_trip(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Each document encoded to byte-pair ids and decoded again, as a count and two digests."""
    short_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.with_pair_ids(docs, "text", tokenizer_path(tokenizer)).select("doc_id", "ids")
    decoded = byte_pairs.with_decoded_pairs(encoded, "ids", tokenizer_path(tokenizer))

    @F.pandas_udf("string")
    def sha256(column: pd.Series) -> pd.Series:
        return column.map(lambda ids: hashlib.sha256(np.asarray(ids).astype("<u4").tobytes()).hexdigest())

    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256("ids").alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 2) -> DataFrame:
    """Documents tokenized, written to compressed token files in order of their ids, and read back."""
    short_batches(spark)
    folder = fresh_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_path(tokenizer), end_id, folder)

    return token_files.read_tokens(spark, folder, packed=True).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _joined_spans(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: spans that the rules find, and those of learned formats."""
    short_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    formats = secrets.fit_formats(secrets.labelled_credentials(docs, "text"))
    found = secrets.with_secrets(docs, "text", formats).select("doc_id", "secrets").withColumn(
        "base", F.filter("secrets", lambda x: x.kind != secrets.LEARNED))
    return found.select("doc_id", *(_count("base", kind) for kind in secrets.RULES), F.sha2(_joined_spans("base").cast("binary"), 256).alias("base_sha256"),
                        _joined_spans("secrets").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: spans that the rules find, and those that boosted trees select."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, "text", personal_data.fit_judge(docs, "text")).select("doc_id", "personal").withColumn(
        "base", F.filter("personal", lambda x: x.kind.isin(*personal_data.RULES)))
    return found.select("doc_id", *(_count("base", kind) for kind in personal_data.RULES),
                        F.sha2(_joined_spans("base").cast("binary"), 256).alias("base_sha256"), _joined_spans("personal").alias("spans"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, named by the smallest id in it."""
    short_batches(spark)
    plain = near_duplicates.plain_texts(read_table(spark, data_dir, "documents"), "text", "doc_id")
    roots = near_duplicates.duplicate_classes(plain)
    placed = plain.select(F.col("key").alias("doc_id"), "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))

"""Capture CSV writer: one folder of header CSV files per batch number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.sources.capture import CAPTURE_CSV_OPTIONS


def capture_columns(df: DataFrame) -> DataFrame:
    """Rename flat author columns to the dotted capture header, keeping ``batch_no``."""
    return df.select(
        "batch_no",
        "created_at",
        "text",
        F.col("user_id_str").alias("user.id_str"),
        F.col("user_name").alias("user.name"),
        F.col("user_location").alias("user.location"),
        F.col("user_followers_count").alias("user.followers_count"),
    )


def write_capture_csv(df: DataFrame, path: str, mode: str = "append", replace_batches: bool = False) -> None:
    """Write flat capture rows as ``path/batch_no=N/*.csv`` with the dotted header.

    Quotes are doubled and fields with commas or newlines quoted (RFC 4180);
    NULL is written as an empty field and an empty string as ``""`` so both
    survive a read-back.  With ``replace_batches`` only the batch folders
    present in ``df`` are replaced, so re-running a batch is idempotent.
    """
    opts = {k: v for k, v in CAPTURE_CSV_OPTIONS.items() if k != "multiLine"}
    writer = capture_columns(df).write.partitionBy("batch_no").options(**opts)
    if replace_batches:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.csv(path)

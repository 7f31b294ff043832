"""Captured feed batches: the flattened six-field capture CSV.

The collector writes each batch with a header whose author fields are
dotted (``user.id_str``); readers rename them to ``user_id_str`` and so on.
Text may hold commas, doubled quotes and newlines, so the CSV is read with
RFC 4180 quoting and multi-line records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.functions.times import parse_feed_time

# Header of a capture CSV file, in file order.
CAPTURE_HEADER = (
    "created_at",
    "text",
    "user.id_str",
    "user.name",
    "user.location",
    "user.followers_count",
)

# RFC 4180 quoting; blanks around a field are data, never trimmed.
CAPTURE_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def capture_file_schema(with_batch: bool = True) -> T.StructType:
    fields = [
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user.id_str", T.StringType()),
        T.StructField("user.name", T.StringType()),
        T.StructField("user.location", T.StringType()),
        T.StructField("user.followers_count", T.LongType()),
    ]
    if with_batch:
        fields.append(T.StructField("batch_no", T.LongType()))
    return T.StructType(fields)


def read_capture_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of capture CSVs (one ``batch_no=N`` folder per batch).

    Returns ``batch_no, created_at, text, user_id_str, user_name,
    user_location, user_followers_count``.
    """
    # Written files hold NULL as an empty field and '' as a quoted empty field.
    # A null marker that never occurs keeps the two apart on the way back.
    raw = (
        spark.read.schema(capture_file_schema())
        .options(**CAPTURE_CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .csv(path)
    )
    return raw.select(
        "batch_no",
        "created_at",
        "text",
        F.col("`user.id_str`").alias("user_id_str"),
        F.col("`user.name`").alias("user_name"),
        F.col("`user.location`").alias("user_location"),
        F.col("`user.followers_count`").alias("user_followers_count"),
    )


def capture_post_rows(rows: DataFrame) -> DataFrame:
    """Capture rows with the posting time parsed and the follower count renamed."""
    t = parse_feed_time(F.col("created_at"))
    return rows.select(
        "batch_no",
        t["ts"].alias("ts"),
        t["date"].alias("date"),
        "text",
        "user_id_str",
        "user_name",
        "user_location",
        F.col("user_followers_count").alias("followers_count"),
    )

"""Input tables of the workload and their declared schemas.

Jobs read their inputs as Parquet tables named after the dataset inside one
folder (``<folder>/<name>.parquet``).  Schemas are declared, never inferred,
so a job fails fast on a changed input instead of silently re-typing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ]
)

POST_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", USER_SCHEMA),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CAPTURE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user_id_str", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_location", T.StringType()),
        T.StructField("user_followers_count", T.LongType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

PRICE_TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("asset", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("venue", T.StringType()),
    ]
)

MARKET_MEASURES = (
    "tx_volume",
    "tx_count",
    "market_cap",
    "price",
    "exchange_volume",
    "generated_coins",
    "fees",
)

MARKET_DAY_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("asset", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MARKET_MEASURES]
)

WORD_LIST_SCHEMA = T.StructType(
    [T.StructField("list", T.StringType()), T.StructField("word", T.StringType())]
)

SCHEMAS = {
    "post_events": POST_EVENT_SCHEMA,
    "capture_rows": CAPTURE_ROW_SCHEMA,
    "scored_lines": LINE_SCHEMA,
    "raw_post_lines": LINE_SCHEMA,
    "price_ticks": PRICE_TICK_SCHEMA,
    "market_days": MARKET_DAY_SCHEMA,
    "word_lists": WORD_LIST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))

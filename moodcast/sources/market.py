"""Daily market rows: one row per asset and day with eight measures.

The date arrives as ``yyyy-MM-dd`` or ``yyyy/MM/dd``; rows whose date cannot
be read are kept and flagged, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.functions.times import day_from_text
from moodcast.sources.tables import MARKET_MEASURES


def market_day_rows(rows: DataFrame) -> DataFrame:
    """Normalise the date and flag unreadable ones in ``corrupt``; nothing dropped."""
    day = day_from_text(F.col("date"))
    return rows.select(
        "asset",
        day.alias("date"),
        *[F.col(m).cast("double").alias(m) for m in MARKET_MEASURES],
        day.isNull().alias("corrupt"),
    )


def read_market_csv(spark: SparkSession, path: str, asset: str, header: bool = False) -> DataFrame:
    """Read the daily market CSV of one asset with a declared schema.

    The files end each row with an extra comma, so the schema carries one
    trailing column that is discarded; PERMISSIVE mode keeps every row.
    """
    schema = T.StructType(
        [T.StructField("date", T.StringType())]
        + [T.StructField(m, T.DoubleType()) for m in MARKET_MEASURES]
        + [T.StructField("_trailing", T.StringType())]
    )
    raw = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)
    return raw.select("date", F.lit(asset).alias("asset"), *MARKET_MEASURES)

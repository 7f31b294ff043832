"""Daily series written as headerless CSV: the training table and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRAINING_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("price_diff", T.DoubleType()),
    ]
)


def read_daily_series(spark: SparkSession, path: str, schema: T.StructType = TRAINING_SERIES_SCHEMA,
                      header: bool = False) -> DataFrame:
    """Read a daily series with a declared schema (never inferred)."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )

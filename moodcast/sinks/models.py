"""Persisted models and the forecast log.

A text scorer is saved as its Parquet model table plus a one-row metadata
table naming the hasher, bucket count, smoothing and label source, so a
loader can refuse a model built with another feature space.  A price model
is one Parquet row holding its weight, intercept and scaler bounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.functions.hashing import HASHER_NAME
from moodcast.operators.regression import PriceModel

PRICE_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("score_min", T.DoubleType()),
        T.StructField("score_max", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("mse", T.DoubleType()),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("hasher", T.StringType()),
        T.StructField("num_buckets", T.IntegerType()),
        T.StructField("smoothing", T.DoubleType()),
        T.StructField("label_source", T.StringType()),
    ]
)

FORECAST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("n_posts", T.LongType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("predicted_diff", T.DoubleType()),
    ]
)


class IncompatibleModel(ValueError):
    pass


def save_text_scorer(model: DataFrame, path: str, meta: dict) -> None:
    spark = model.sparkSession
    model.write.mode("overwrite").parquet(f"{path}/model")
    row = (meta["hasher"], int(meta["num_buckets"]), float(meta["smoothing"]), meta["label_source"])
    spark.createDataFrame([row], META_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")


def load_text_scorer(spark: SparkSession, path: str, num_buckets: int | None = None,
                     hasher: str = HASHER_NAME) -> tuple[DataFrame, dict]:
    """Load a saved scorer, refusing one built with another hasher or bucket count."""
    meta = spark.read.schema(META_SCHEMA).parquet(f"{path}/meta").first().asDict()
    if meta["hasher"] != hasher:
        raise IncompatibleModel(f"model at {path} uses hasher {meta['hasher']!r}, not {hasher!r}")
    if num_buckets is not None and meta["num_buckets"] != num_buckets:
        raise IncompatibleModel(f"model at {path} has {meta['num_buckets']} buckets, not {num_buckets}")
    return spark.read.parquet(f"{path}/model"), meta


def save_price_model(spark: SparkSession, model: PriceModel, path: str) -> None:
    row = model.as_row()
    values = tuple(row[f.name] for f in PRICE_MODEL_SCHEMA.fields)
    spark.createDataFrame([values], PRICE_MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_price_model(spark: SparkSession, path: str) -> PriceModel:
    r = spark.read.schema(PRICE_MODEL_SCHEMA).parquet(path).first()
    return PriceModel(**r.asDict())


def append_forecast(forecasts: DataFrame, path: str, run_id: str | None = None) -> str:
    """Append one typed row per forecast group, tagged with a run id; returns the id."""
    run_id = run_id or uuid.uuid4().hex
    out = forecasts.select(
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("run_at"),
        F.col("batch_no").cast("long"),
        F.col("n_posts").cast("long"),
        F.col("avg_score").cast("double"),
        F.col("predicted_diff").cast("double"),
    )
    out.write.mode("append").parquet(path)
    return run_id

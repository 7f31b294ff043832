"""Feed events: JSON lines as the live collector lands them.

Batch jobs read a landed folder with ``read_post_json`` or the Parquet
table; live jobs open the landing folder as a stream with
``read_post_stream``.  Both use the declared event schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodcast.session import is_folder
from moodcast.sources.tables import POST_EVENT_SCHEMA, PRICE_TICK_SCHEMA


def read_post_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POST_EVENT_SCHEMA).json(path)


def _stream(spark: SparkSession, schema, folder: str, file_glob: str | None, fmt: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob and is_folder(spark, f"{folder.rstrip('/')}/{file_glob}"):
        folder = f"{folder.rstrip('/')}/{file_glob}"
    elif file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_post_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed events landing in ``folder`` as an unbounded DataFrame.

    ``file_glob`` restricts the stream to matching file names, so a folder
    holding several datasets can serve as a landing zone for one of them.  If it
    names a table stored as a folder, all files of that folder are read.
    """
    return _stream(spark, POST_EVENT_SCHEMA, folder, file_glob, fmt, max_files_per_trigger)


def read_tick_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Exchange trades landing in ``folder`` as an unbounded DataFrame."""
    return _stream(spark, PRICE_TICK_SCHEMA, folder, file_glob, fmt, max_files_per_trigger)

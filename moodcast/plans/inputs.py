"""Shared access to a folder of input tables for the jobs in this package."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodcast.operators.prices import for_asset, price_delta_history
from moodcast.session import job_dir, use_utc
from moodcast.sources.lines import good_scored_lines
from moodcast.sources.tables import read_table
from moodcast.sources.word_lists import Lexicon

DEFAULT_ASSET = "BTC"

# Tables whose rows carry text that jobs clean and tokenize row by row.
TEXT_TABLES = ("post_events", "scored_lines", "raw_post_lines", "capture_rows")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read in fewer partitions than the cluster has cores.

    Text cleaning is CPU-bound per row; a small or unsplittable file would
    otherwise leave it to one task.  A table already read in at least as
    many partitions as there are cores (any large table) is left as it is,
    so no shuffle is added where it would not pay.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df



class Inputs:
    """Tables of one data folder, read on first use with declared schemas.

    Creating it pins the session time zone to UTC, the zone every day and
    hour in this package is defined in.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        if name in TEXT_TABLES:
            df = spread(df)
        return df

    @property
    def events(self) -> DataFrame:
        return self.table("post_events")

    @property
    def ticks(self) -> DataFrame:
        return self.table("price_ticks")

    @property
    def market(self) -> DataFrame:
        return self.table("market_days")

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon.from_table(self.table("word_lists"))

    def scored(self) -> DataFrame:
        """Good labelled lines: ``line_no, ts, date, text, score``."""
        return good_scored_lines(self.table("scored_lines"))

    def deltas(self) -> DataFrame:
        return price_delta_history(self.market)

    def asset_deltas(self, asset: str = DEFAULT_ASSET) -> DataFrame:
        return for_asset(self.deltas(), asset)

    def assets(self) -> DataFrame:
        return self.market.select("asset").distinct()

    def out(self, job: str) -> str:
        return job_dir(self.spark, job)

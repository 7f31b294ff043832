"""Plan and partitioning invariants of the batch jobs."""

from __future__ import annotations

import pytest

from moodcast.plans import feed, history, ticks
from tests.helpers import spark_rows

# Jobs built from column expressions only: no Python runs in their plans.
JVM_ONLY = [
    history.daily_sentiment, history.training_table, history.price_delta_history, history.raw_posts_with_price,
    history.day_bundles_with_price, history.sentiment_price_correlation,
    feed.post_word_tokens, feed.post_lexicon_scores, feed.feed_lines, feed.clean_feed_posts,
    feed.feed_validation_report, feed.cashtag_mentions_daily, feed.top_posters, feed.bigram_counts,
    ticks.daily_close_from_ticks, ticks.latest_price, ticks.hourly_sentiment_with_returns,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [history.training_table, feed.feed_validation_report, feed.capture_batches,
                                 feed.top_author_share_daily, ticks.tick_daily_deltas],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partition_count(spark, data_root, job):
    data = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(job(spark, data)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

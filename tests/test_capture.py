"""Capture CSVs survive a round trip; capture batches number posts without loss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from moodcast.operators import posts as P
from moodcast.operators.batches import assign_batches
from moodcast.plans import feed
from moodcast.sinks.capture import write_capture_csv
from moodcast.sources.capture import read_capture_csv
from moodcast.sources.tables import POST_EVENT_SCHEMA, read_table
from tests.helpers import spark_rows


def test_capture_csv_round_trip_keeps_quotes_newlines_nulls(spark, data_root, scratch_dir):
    rows = read_table(spark, f"{data_root}/odd", "capture_rows")
    # Made-up rows with the awkward cases spelled out.
    extra = spark.createDataFrame(
        [(99, "Tue Jan 02 09:30:00 +0000 2024", 'they said "buy", ok\nnext line', "7", "", None, None),
         (99, "Tue Jan 02 09:30:00 +0000 2024", None, "8", "amy", " ", 0)],
        rows.schema,
    )
    rows = rows.unionByName(extra)
    write_capture_csv(rows, scratch_dir, mode="overwrite")
    back = read_capture_csv(spark, scratch_dir)
    assert spark_rows(back) == spark_rows(rows.select(*back.columns))


def made_up_feed(spark, n, start_id=0, minutes_from=0):
    """Made-up tracked English posts, one a minute, each landing twice."""
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        t = base + dt.timedelta(minutes=minutes_from + i)
        created = t.strftime("%a %b %d %H:%M:%S +0000 %Y")
        user = (7, "7", "amy", None, 12)
        for late in (0, 30):
            rows.append((start_id + i, created, None, f"bitcoin post {i}, \"quoted\"", "en", user,
                         t + dt.timedelta(seconds=late)))
    return spark.createDataFrame(rows, POST_EVENT_SCHEMA)


def test_capture_batches_complete_pending_and_restart(spark, scratch_dir):
    tables, state = f"{scratch_dir}/tables", f"{scratch_dir}/state"
    made_up_feed(spark, 1250).write.parquet(f"{tables}/post_events.parquet")
    got = feed.capture_batches(spark, tables, size=500, state_dir=state)
    summary = {r["batch_no"]: (r["n"], r["c"]) for r in
               got.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"), F.min("complete").alias("c")).collect()}
    assert summary == {0: (500, True), 1: (500, True), 2: (250, False)}
    written = read_capture_csv(spark, f"{state}/batches")
    assert sorted(r[0] for r in written.select("batch_no").distinct().collect()) == [0, 1]
    assert written.count() == 1000

    # More posts land; the pending 250 and 300 new ones continue the numbering.
    more = made_up_feed(spark, 1250).unionByName(made_up_feed(spark, 300, start_id=5000, minutes_from=2000))
    more.write.parquet(f"{scratch_dir}/tables2/post_events.parquet")
    again = feed.capture_batches(spark, f"{scratch_dir}/tables2", size=500, state_dir=state)
    summary = {r["batch_no"]: (r["n"], r["c"]) for r in
               again.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"), F.min("complete").alias("c")).collect()}
    assert summary == {0: (500, True), 1: (500, True), 2: (500, True), 3: (50, False)}
    assert again.select("id").distinct().count() == 1550
    assert read_capture_csv(spark, f"{state}/batches").count() == 1500


def test_batch_numbers_equal_a_global_ranking(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.01", "post_events")
    posts = P.distinct_posts(events.where(P.is_tracked()), ())
    got = assign_batches(posts, 37).select("id", "batch_no", "position")
    w = Window.orderBy("first_received_at", "id")
    k = F.row_number().over(w)
    want = posts.select("id", F.floor((k - 1) / 37).cast("long").alias("batch_no"),
                        ((k - 1) % 37 + 1).cast("int").alias("position"))
    assert spark_rows(got) == spark_rows(want)

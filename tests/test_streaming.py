"""Live jobs equal their batch counterparts, also across a restart."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodcast.operators import posts as P
from moodcast.operators import sentiment
from moodcast.operators.ticks import latest_price
from moodcast.sources.feed import read_post_stream, read_tick_stream
from moodcast.sources.tables import read_table
from moodcast.sources.word_lists import Lexicon
from moodcast.streaming import live
from moodcast.session import subfolders
from moodcast.sources.capture import read_capture_csv
from moodcast.streaming.state_tables import compact, file_count, read_latest
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def odd_tables(data_root):
    return f"{data_root}/odd"


def land_in_two_parts(df, folder, order_col):
    """Write the rows in two files, the second one landing later."""
    ranked = df.withColumn("_k", F.row_number().over(Window.orderBy(order_col)))
    n = df.count()
    first = ranked.where(F.col("_k") <= n // 2).drop("_k")
    second = ranked.where(F.col("_k") > n // 2).drop("_k")
    return first, second


def run_twice(spark, df, order_col, make_stream, start_query, landing):
    first, second = land_in_two_parts(df, landing, order_col)
    first.coalesce(1).write.parquet(f"{landing}/part=1")
    start_query(make_stream())
    second.coalesce(1).write.parquet(f"{landing}/part=2")
    start_query(make_stream())


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_sentiment_stream_restarts_and_equals_batch(spark, odd_tables, scratch_dir, newest_first):
    """Landings of one id differ here, so the order of arrival would show."""
    events = read_table(spark, odd_tables, "post_events")
    lex = Lexicon.from_table(read_table(spark, odd_tables, "word_lists"))
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"

    def stream():
        return live.scored_post_stream(read_post_stream(spark, landing, "*.parquet"), lex)

    run_twice(spark, events, F.desc("received_at") if newest_first else "received_at", stream,
              lambda s: live.drain(live._upsert(s, out)), landing)
    posts = live._counted_posts(spark, out)
    got = live.daily_mood(posts)
    want = sentiment.daily_feed_mood(events, lex)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


@pytest.mark.parametrize("newest_first", [False, True])
def test_first_landings_once_across_restart(spark, tables, scratch_dir, newest_first):
    """An earlier landing in a later file wins."""
    events = read_table(spark, tables, "post_events")
    halves = land_in_two_parts(events, None, F.desc("received_at") if newest_first else "received_at")
    for half in halves:
        half.write.mode("append").parquet(f"{scratch_dir}/in/post_events.parquet")
        got = live.live_unique_posts(spark, f"{scratch_dir}/in", f"{scratch_dir}/state")
    rows = {r["id"]: r for r in got.collect()}
    assert got.count() == len(rows) == events.select("id").distinct().count()
    earliest: dict = {}
    for r in events.collect():
        earliest.setdefault(r["id"], []).append(r)
    for key, landings in earliest.items():
        first = min(r["received_at"] for r in landings)
        assert rows[key]["received_at"] == first
        assert (rows[key]["created_at"], rows[key]["time"], rows[key]["text"]) in {
            (r["created_at"], r["time"], r["text"]) for r in landings if r["received_at"] == first}


def test_latest_price_stream_with_late_ticks(spark, tables, scratch_dir):
    ticks = read_table(spark, tables, "price_ticks")
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    run_twice(spark, ticks, "tick_id",
              lambda: live.latest_price_stream(read_tick_stream(spark, landing, "*.parquet")),
              lambda s: live.drain(live._upsert(s, out)), landing)
    got = read_latest(spark, f"{out}/table", ["asset"])
    assert spark_rows(got) == spark_rows(latest_price(ticks).select(*got.columns))


def test_lexicon_lines_stream_is_stateless_and_exact(spark, tables, scratch_dir):
    events = read_table(spark, tables, "post_events")
    lex = Lexicon.from_table(read_table(spark, tables, "word_lists"))
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"

    def start(s):
        live.drain(s.writeStream.format("parquet").option("checkpointLocation", f"{out}/_chk")
                   .option("path", f"{out}/lines"))

    run_twice(spark, events, "received_at", lambda: live.lexicon_lines(read_post_stream(spark, landing, "*.parquet"), lex),
              start, landing)
    got = spark.read.parquet(f"{out}/lines")
    assert spark_rows(got) == spark_rows(live.lexicon_lines(events, lex))


def test_archive_round_trip_keeps_events_whole(spark, tables, scratch_dir):
    events = read_table(spark, tables, "post_events")
    landing = f"{scratch_dir}/landing"
    events.coalesce(1).write.parquet(landing)
    writer = live.archive_writer(read_post_stream(spark, landing, "*.parquet"), f"{scratch_dir}/archive",
                                 f"{scratch_dir}/_chk")
    live.drain(writer)
    got = live.read_archive(spark, f"{scratch_dir}/archive")
    want = events.where(P.is_tracked(["bitcoin"], None))
    assert spark_rows(got) == spark_rows(want)


def test_post_count_and_rate_keep_state_across_restart(spark, tables, scratch_dir):
    events = read_table(spark, tables, "post_events")
    landing = f"{scratch_dir}/landing"
    count_out, rate_out = f"{scratch_dir}/count", f"{scratch_dir}/rate"

    first, second = land_in_two_parts(events, landing, "received_at")
    for part, df in ((1, first), (2, second)):
        df.coalesce(1).write.parquet(f"{landing}/part={part}")
        live.drain(live._upsert(live.post_count_stream(read_post_stream(spark, landing, "*.parquet")), count_out,
                                "complete"))
        live.drain(live._upsert(live.post_rate_stream(read_post_stream(spark, landing, "*.parquet")), rate_out))

    tracked = events.where(P.is_tracked())
    assert read_latest(spark, f"{count_out}/table", []).first()["n_posts"] == tracked.count()
    got = read_latest(spark, f"{rate_out}/table", ["window_start"])
    want = events.groupBy(F.window("received_at", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(P.is_tracked()).alias("n_tracked")
    )
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


@pytest.fixture()
def landed(spark, odd_tables, scratch_dir):
    """A folder of tables into which feed and trades arrive in two parts, the newest first."""
    folder = f"{scratch_dir}/in"
    for name in ("word_lists", "scored_lines", "market_days"):
        spark.read.parquet(f"{odd_tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")

    def land(part):
        for name, order in (("post_events", "received_at"), ("price_ticks", "ts")):
            half = land_in_two_parts(read_table(spark, odd_tables, name), None, F.desc(order))[part]
            half.repartition(2).write.mode("append").parquet(f"{folder}/{name}.parquet")
        return folder

    return land


def test_stream_forecast_restart_equals_batch(spark, odd_tables, landed, scratch_dir):
    from moodcast.functions.times import utc_hour
    from moodcast.operators.forecast import predicted_diff
    from moodcast.operators.scorer import label_posts
    from moodcast.plans import models
    from moodcast.plans.inputs import Inputs

    for part in (0, 1):
        folder = landed(part)
        got = live.stream_forecast(spark, folder, f"{scratch_dir}/state", files_per_batch=1)
    inp = Inputs(spark, folder)
    scorer, _ = models.text_scorer_model(inp)
    model, _ = models.price_model(inp)
    posts = P.dated_posts(read_table(spark, odd_tables, "post_events"), ("text",), P.is_tracked())
    labelled = label_posts(sentiment.with_word_tokens(posts, inp.lexicon), scorer, ["id", "ts"], classes=100)
    want = labelled.groupBy(utc_hour(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("predicted_score").alias("avg_score")
    ).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_posts",
        "avg_score", predicted_diff(model, F.col("avg_score")).alias("predicted_diff"),
    )
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_forecast_check_grades_every_hour_whatever_arrives_first(spark, odd_tables, landed, scratch_dir):
    state, grades_dir = f"{scratch_dir}/state", f"{scratch_dir}/grades"
    for part in (0, 1):
        folder = landed(part)
        got = {r["window_start"]: r for r in live.live_forecast_check(spark, folder, grades_dir, state).collect()}
    forecasts = live.stream_forecast(spark, folder).collect()
    assert len(got) == len(forecasts) > 0
    ticks = sorted((r["ts"], r["tick_id"], r["price"]) for r in read_table(spark, odd_tables, "price_ticks").collect()
                   if r["asset"] == "BTC" and r["price"] is not None and r["price"] > 0)
    before = lambda at: next((price for ts, _, price in reversed(ticks) if ts < at), None)
    day, open_ends = dt.timedelta(days=1), 0
    for forecast in forecasts:
        row, end = got[forecast["window_start"]], forecast["window_end"]
        later = before(end + day) if ticks[-1][0] >= end + day else None
        open_ends += later is None
        change = None if None in (before(end), later) else later - before(end)
        assert (row["n_posts"], row["price_then"], row["price_later"], row["actual_diff"]) == (forecast["n_posts"], before(end), later, change)
        sign = lambda x: (x > 0) - (x < 0)
        known = change is not None and row["predicted_diff"] is not None
        assert row["hit"] == (sign(change) == sign(row["predicted_diff"]) if known else None)
    assert open_ends < len(forecasts)


def test_capture_batches_go_on_after_a_stop(spark, odd_tables, landed, scratch_dir):
    state, size, given = f"{scratch_dir}/state", 7, {}
    for part in (0, 1, None):
        folder = landed(part) if part is not None else folder
        rows = live.live_capture_batches(spark, folder, state, size, files_per_batch=1).collect()
        now = {r["id"]: (r["batch_no"], r["position"]) for r in rows}
        assert len(now) == len(rows) and given.items() <= now.items()
        assert sorted(now.values()) == [(i // size + 1, i % size + 1) for i in range(len(now))]
        assert all(r["complete"] == (r["batch_no"] <= len(now) // size) for r in rows)
        given = now
    assert set(given) == {r["id"] for r in read_table(spark, odd_tables, "post_events").where(P.is_tracked()).collect()}
    written = read_capture_csv(spark, f"{state}/batches").groupBy("batch_no").count().collect()
    assert {r["batch_no"]: r["count"] for r in written} == dict.fromkeys(range(1, len(given) // size + 1), size)


def test_a_replayed_micro_batch_keeps_its_numbers(spark, odd_tables, scratch_dir):
    events = read_table(spark, odd_tables, "post_events")
    events.repartition(3).write.parquet(f"{scratch_dir}/in/post_events.parquet")
    state = f"{scratch_dir}/state"
    live.live_capture_batches(spark, f"{scratch_dir}/in", state, 7, files_per_batch=1)
    first = spark_rows(spark.read.parquet(f"{state}/numbered").drop("batch_id"))
    # The stream stopped before it noted that its last micro-batch was done.
    last = max(Path(f"{state}/_chk/commits").glob("[0-9]*"), key=lambda x: int(x.name))
    last.rename(f"{scratch_dir}/commit")
    (last.parent / f".{last.name}.crc").rename(f"{scratch_dir}/commit.crc")
    live.live_capture_batches(spark, f"{scratch_dir}/in", state, 7, files_per_batch=1)
    assert spark_rows(spark.read.parquet(f"{state}/numbered").drop("batch_id")) == first


def test_compacting_changes_no_row_and_the_job_goes_on(spark, landed, scratch_dir):
    state = f"{scratch_dir}/state"
    table, keys = f"{state}/table", ["id"]
    folder = landed(0)
    before = spark_rows(live.live_daily_sentiment(spark, folder, state, files_per_batch=1))
    rows, files, reader = spark_rows(read_latest(spark, table, keys)), file_count(spark, table, keys), read_latest(spark, table, keys)
    compact(spark, table, keys)
    assert spark_rows(read_latest(spark, table, keys)) == rows == spark_rows(reader)  # a reader that had planned before
    assert file_count(spark, table, keys) < files
    compact(spark, table, keys)
    assert spark_rows(read_latest(spark, table, keys)) == rows and not subfolders(spark, f"{table}/batches")
    assert spark_rows(live.live_daily_sentiment(spark, folder, state)) == before
    landed(1)
    after = spark_rows(live.live_daily_sentiment(spark, folder, state, files_per_batch=1))
    assert after == spark_rows(live.live_daily_sentiment(spark, folder)) != before


def test_moods_need_no_memory_per_post(spark, landed, scratch_dir):
    """The posts so far are in the table only, so executors hold none of them between micro-batches."""
    live.live_daily_sentiment(spark, landed(0), f"{scratch_dir}/state")
    live.live_lexicon_mood(spark, f"{scratch_dir}/in", f"{scratch_dir}/minutes")
    assert Path(f"{scratch_dir}/state/_chk/commits").exists() and Path(f"{scratch_dir}/minutes/_chk/commits").exists()
    assert not Path(f"{scratch_dir}/state/_chk/state").exists() and not Path(f"{scratch_dir}/minutes/_chk/state").exists()


def test_live_jobs_read_folder_tables_and_resume(spark, data_root, scratch_dir):
    """A table of several files, the newest landing first, gives the batch result across restarts."""
    events = spark.read.parquet(f"{data_root}/sf0.001/post_events.parquet")
    halves = events.withColumn("late", F.ntile(2).over(Window.orderBy("received_at")) == 2)
    table = f"{scratch_dir}/in/post_events.parquet"
    spark.read.parquet(f"{data_root}/sf0.001/word_lists.parquet").write.parquet(f"{scratch_dir}/in/word_lists.parquet")
    for late in (True, False):
        halves.where(F.col("late") == late).drop("late").repartition(2).write.mode("append").parquet(table)
        rate = live.live_post_rate(spark, f"{scratch_dir}/in", f"{scratch_dir}/rate")
        archive = live.archive_post_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/archive")
        landed = spark.read.parquet(table)
        assert rate.agg(F.sum("n_rows")).first()[0] == landed.count()
        assert archive.count() == landed.where(P.is_tracked(P.DEFAULT_KEYWORDS, lang=None)).count() > 0

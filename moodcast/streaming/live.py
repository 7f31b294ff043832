"""Live jobs over the feed and the tick stream (Structured Streaming).

Every job is a streaming DataFrame built from the same column expressions
as the batch jobs, written with a checkpoint so a restart neither loses nor
repeats input.  ``start_*`` functions return the running query; the
``(spark, data_dir)`` functions run a query over what has landed in
``data_dir`` until it is drained and return the resulting table.

State: counts and prices keep one row per key (minute or asset).  Posts count however late they land.  So jobs
about moods write each landing to their result table and keep no state; the table is merged to the earliest landing of
each post on compaction and on reading.  Forecasts and unique posts keep each post's earliest landing so far in
state that grows with the posts.  Days, minutes and hours are summed up by whoever reads a table, so a landing
that arrives late, but came first, corrects the post wherever it was counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodcast.functions.text import feed_line, lexicon_score, space_tokens
from moodcast.operators import posts as P
from moodcast.operators.batches import rank_in_landing_order
from moodcast.operators.forecast import predicted_diff
from moodcast.operators.regression import PriceModel
from moodcast.operators.scorer import label_posts, model_blocks
from moodcast.operators.sentiment import with_lexicon_score, with_word_tokens
from moodcast.operators.ticks import is_valid_tick
from moodcast.plans.inputs import DEFAULT_ASSET, Inputs
from moodcast.plans.models import price_model, text_scorer_model
from moodcast.session import path_exists, subfolders
from moodcast.sinks.capture import write_capture_csv
from moodcast.sinks.models import load_price_model, load_text_scorer
from moodcast.sources.feed import read_post_stream, read_tick_stream
from moodcast.sources.tables import POST_EVENT_SCHEMA
from moodcast.sources.word_lists import Lexicon
from moodcast.streaming.state_tables import BATCH_COL, next_batch_id, read_latest, upsert_writer

FEED_FILES = "post_events.parquet"
TICK_FILES = "price_ticks.parquet"
MICRO_BATCH = "5 seconds"
SCORES = ("n_tokens", "score")
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def drain(writer: DataStreamWriter, processing_time: str | None = None) -> None:
    """Run a query until everything that has landed is processed, then stop it."""
    if processing_time is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime=processing_time).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# -- stateless --------------------------------------------------------------

def lexicon_lines(events: DataFrame, lex: Lexicon) -> DataFrame:
    """Per landed row with text: id, score and display line of non-neutral posts."""
    tokens = space_tokens(F.col("text"), lex.stop)
    scored = events.where(F.col("text").isNotNull()).select(
        "id", "text", tokens.alias("tokens")
    ).select(
        "id", "text", F.size("tokens").alias("n_tokens"),
        lexicon_score(F.col("tokens"), lex.positive, lex.negative).cast("int").alias("score"),
    )
    kept = scored.where((F.col("n_tokens") > 0) & (F.col("score") != 0))
    return kept.select("id", "score", feed_line(F.col("score"), F.col("text")).alias("line"))


def start_lexicon_scores(events: DataFrame, lex: Lexicon, out: str, checkpoint: str,
                         processing_time: str = MICRO_BATCH) -> StreamingQuery:
    writer = lexicon_lines(events, lex).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=processing_time).start(out)


def live_lexicon_scores(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Display lines of non-neutral posts, scored in five-second micro-batches."""
    inp = Inputs(spark, data_dir)
    lex = inp.lexicon  # loaded once; the lists travel inside the plan
    out = state_dir or inp.out("live_lexicon_scores")
    events = read_post_stream(spark, data_dir, FEED_FILES)
    writer = lexicon_lines(events, lex).writeStream.format("parquet").option("checkpointLocation", f"{out}/_chk")
    drain(writer.option("path", f"{out}/lines"), MICRO_BATCH)
    return spark.read.parquet(f"{out}/lines")


def archive_writer(events: DataFrame, path: str, checkpoint: str,
                   keywords: Sequence[str] = P.DEFAULT_KEYWORDS) -> DataStreamWriter:
    """Append matching events unchanged as JSON lines (any language)."""
    matching = events.where(P.is_tracked(keywords, lang=None))
    return (
        matching.writeStream.format("json")
        .option("timestampFormat", JSON_TIMESTAMP)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POST_EVENT_SCHEMA).option("timestampFormat", JSON_TIMESTAMP).json(path)


def archive_post_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every landed event mentioning the keyword, archived whole as JSON lines and read back."""
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("post_archive")
    drain(archive_writer(read_post_stream(spark, data_dir, FEED_FILES), f"{out}/archive", f"{out}/_chk"))
    return read_archive(spark, f"{out}/archive")


# -- stateful: running totals and keyed tables ------------------------------

def _upsert(df: DataFrame, out: str, mode: str = "update",
            prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataStreamWriter:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(upsert_writer(f"{out}/table", prepare))
        .option("checkpointLocation", f"{out}/_chk")
    )


def post_count_stream(events: DataFrame, keywords: Sequence[str] = P.DEFAULT_KEYWORDS,
                      lang: str | None = "en") -> DataFrame:
    return events.where(P.is_tracked(keywords, lang)).groupBy().agg(F.count(F.lit(1)).alias("n_posts"))


def live_post_count(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running total of tracked landings (repeats count), kept across restarts."""
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("live_post_count")
    drain(_upsert(post_count_stream(read_post_stream(spark, data_dir, FEED_FILES)), out, "complete"))
    return read_latest(spark, f"{out}/table", [])


def latest_price_stream(ticks: DataFrame) -> DataFrame:
    order = F.struct("ts", "tick_id")
    latest = ticks.where(is_valid_tick()).groupBy("asset").agg(
        F.max_by(F.struct("ts", "price", "tick_id"), order).alias("t")
    )
    return latest.select("asset", "t.ts", "t.price", "t.tick_id")


def live_latest_price(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Each asset's latest valid trade, updated per micro-batch; late ticks win only if later."""
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("live_latest_price")
    drain(_upsert(latest_price_stream(read_tick_stream(spark, data_dir, TICK_FILES, max_files_per_trigger=files_per_batch)), out))
    return read_latest(spark, f"{out}/table", ["asset"])


def scored_post_stream(events: DataFrame, lex: Lexicon) -> DataFrame:
    """Each landing's posting time and word-list score, to be merged to posts by whoever reads the table."""
    return P.landing_rows(with_lexicon_score(events, lex), SCORES)


def _counted_posts(spark: SparkSession, out: str) -> DataFrame:
    """The posts of a live table of scores that have content and a readable posting time."""
    return P.posts_of_landings(read_latest(spark, f"{out}/table", ["id"]), SCORES).where("found and ts is not null")


def daily_mood(posts: DataFrame) -> DataFrame:
    return posts.groupBy("date").agg(F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score"))


def live_daily_sentiment(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per posting day: distinct posts and their mean word-list score, late posts included."""
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("live_daily_sentiment")
    feed = read_post_stream(spark, data_dir, FEED_FILES, max_files_per_trigger=files_per_batch)
    drain(_upsert(scored_post_stream(feed, inp.lexicon), out))
    return daily_mood(_counted_posts(spark, out))


def post_rate_stream(events: DataFrame) -> DataFrame:
    """Landed rows and tracked rows per minute of landing time.

    Files can arrive in any order, so no landing is ever too late to count; the state is one row
    per minute.
    """
    tracked = P.is_tracked(P.DEFAULT_KEYWORDS, "en")
    return (
        events.groupBy(F.window("received_at", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(tracked).alias("n_tracked"))
        .select(F.col("w.start").alias("window_start"), "n_rows", "n_tracked")
    )


def live_post_rate(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Feed throughput: landed and tracked rows per minute."""
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("live_post_rate")
    drain(_upsert(post_rate_stream(read_post_stream(spark, data_dir, FEED_FILES)), out))
    return read_latest(spark, f"{out}/table", ["window_start"])


def minute_mood(posts: DataFrame) -> DataFrame:
    """Per minute of posting time: non-neutral posts, their score sum and mean."""
    kept = posts.where((F.col("n_tokens") > 0) & (F.col("score") != 0))
    return (
        kept.groupBy(F.window("ts", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("score").cast("long").alias("sum_score"))
        .select(
            F.col("w.start").alias("window_start"), "n_posts", "sum_score",
            (F.col("sum_score") / F.col("n_posts")).alias("avg_score"),
        )
    )


def live_lexicon_mood(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per minute of posting time: non-neutral posts, their score sum and mean."""
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("live_lexicon_mood")
    drain(_upsert(scored_post_stream(read_post_stream(spark, data_dir, FEED_FILES), inp.lexicon), out))
    return minute_mood(_counted_posts(spark, out))


# -- first landings, exactly once -------------------------------------------

def first_landing_stream(events: DataFrame) -> DataFrame:
    """Each post as its earliest landing so far; ties resolve as in batch jobs.

    The state keeps that landing, so an earlier one in a later file replaces it.
    """
    return P.distinct_posts(events, ("created_at", "time", "text")).select(
        "id", F.col("first_received_at").alias("received_at"), "created_at", "time", "text"
    )


def live_unique_posts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each post once, from its earliest landing; seen posts are kept in checkpointed state."""
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("live_unique_posts")
    drain(_upsert(first_landing_stream(read_post_stream(spark, data_dir, FEED_FILES)), out))
    return read_latest(spark, f"{out}/table", ["id"])


# -- forecasts per hour -----------------------------------------------------

def labelled_post_writer(events: DataFrame, out: str, lex: Lexicon, scorer: Sequence[Broadcast],
                         keywords: Sequence[str] = P.DEFAULT_KEYWORDS, lang: str | None = "en") -> DataStreamWriter:
    """Write each tracked post's posting time and the text scorer's label, from the landings so far."""
    posts = P.posts_so_far(events, ("text",), P.is_tracked(keywords, lang))

    def label(changed: DataFrame) -> DataFrame:
        tracked = with_word_tokens(changed.where("found"), lex)  # once tracked, a post stays so
        return label_posts(tracked, scorer, ["id", "ts", "found"])

    return _upsert(posts, out, prepare=label)


def hourly_forecasts(labelled: DataFrame, model: PriceModel) -> DataFrame:
    """Labelled posts averaged per posting hour, and the price change that the mean predicts."""
    hourly = labelled.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("predicted_score").alias("avg_score")
    )
    return hourly.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_posts",
        "avg_score",
        predicted_diff(model, F.col("avg_score")).alias("predicted_diff"),
    )


def stream_forecast(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                    asset: str = DEFAULT_ASSET, files_per_batch: int | None = None) -> DataFrame:
    """Hourly forecasts from live tracked posts, using both saved models loaded once."""
    inp = Inputs(spark, data_dir)
    _, scorer_path = text_scorer_model(inp)
    _, model_path = price_model(inp, asset)
    scorer, _ = load_text_scorer(spark, scorer_path)
    model = load_price_model(spark, model_path)
    out = state_dir or inp.out("stream_forecast")
    feed = read_post_stream(spark, data_dir, FEED_FILES, max_files_per_trigger=files_per_batch)
    drain(labelled_post_writer(feed, out, inp.lexicon, model_blocks(scorer, saved_at=scorer_path)))
    return hourly_forecasts(read_latest(spark, f"{out}/table", ["id"]).where("found and ts is not null"), model)


# -- forecasts against the prices that followed -----------------------------

def hourly_close_stream(ticks: DataFrame, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Per hour with valid trades of an asset: the last trade's price and time."""
    own = ticks.where(is_valid_tick() & (F.col("asset") == F.lit(asset)))
    last = own.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.max_by(F.struct("ts", "price"), F.struct("ts", "tick_id")).alias("t"))
    return last.select(F.col("w.end").alias("hour_end"), F.col("t.ts").alias("last_ts"), "t.price")


def graded_forecasts(forecasts: DataFrame, closes: DataFrame, ahead: str = "24 hours") -> DataFrame:
    """Hourly forecasts beside the price change over the time ``ahead`` of them.

    Forecasts end on full hours, so the price at such an instant is the close of the latest earlier hour with trades.
    Both tables have one row per hour of the time span, few enough for one window in order of time.
    """
    later = F.expr(f"window_end + INTERVAL {ahead}")
    asked = forecasts.select(F.explode(F.array(F.col("window_end"), later)).alias("at"))
    hours = closes.select(F.col("hour_end").alias("at"), "price").unionByName(asked, allowMissingColumns=True)
    prices = hours.groupBy("at").agg(F.max("price").alias("price")).select(
        "at", F.last("price", ignorenulls=True).over(Window.orderBy("at")).alias("price"))
    latest = closes.agg(F.max("last_ts").alias("latest")).first()["latest"]
    then = prices.select(F.col("at").alias("window_end"), F.col("price").alias("price_then"))
    follow = prices.select(F.col("at").alias("later"), F.col("price").alias("price_later"))
    over = F.col("later") <= F.lit(latest).cast("timestamp")  # else the time isn't over yet
    graded = forecasts.withColumn("later", later).join(then, "window_end", "left").join(follow, "later", "left").withColumn(
        "price_later", F.when(over, F.col("price_later"))).withColumn("actual_diff", F.col("price_later") - F.col("price_then"))
    return graded.select("window_start", "window_end", "n_posts", "predicted_diff", "price_then", "price_later", "actual_diff",
                         (F.signum("actual_diff") == F.signum("predicted_diff")).alias("hit"))


def live_forecast_check(spark: SparkSession, data_dir: str, grades_dir: str | None = None, state_dir: str | None = None,
                        asset: str = DEFAULT_ASSET, files_per_batch: int | None = None) -> DataFrame:
    """Grade each hourly live forecast against the price change of the 24 hours that followed.

    Posts and trades are read as two streams, each with a table of its own below ``state_dir``; late ones correct earlier
    grades.  The grades are a table in ``grades_dir`` (see :mod:`moodcast.streaming.state_tables`) that each call brings
    up to date.
    """
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("live_forecast_check")
    forecasts = stream_forecast(spark, data_dir, f"{out}/posts", asset, files_per_batch)
    ticks = read_tick_stream(spark, data_dir, TICK_FILES, max_files_per_trigger=files_per_batch)
    drain(_upsert(hourly_close_stream(ticks, asset), f"{out}/ticks"))
    grades_dir = grades_dir or f"{out}/grades"
    grades = graded_forecasts(forecasts, read_latest(spark, f"{out}/ticks/table", ["hour_end"]))
    upsert_writer(grades_dir)(grades, next_batch_id(spark, grades_dir))
    return read_latest(spark, grades_dir, ["window_start"])


# -- capture batches --------------------------------------------------------

def capture_writer(events: DataFrame, out: str, size: int = 500) -> DataStreamWriter:
    """Number tracked posts in the order of their micro-batches and write each full batch as capture CSV.

    A post counts at its first tracked landing to arrive; its id stays in the stream's state.  Each micro-batch leaves
    three tables: ``numbered``, its posts with their numbers; ``waiting``, the posts of the unfinished batch; and
    ``progress``, how many posts there are so far.  A replayed micro-batch keeps the numbers that it has given before.
    """
    posts = events.where(P.is_tracked()).dropDuplicates(["id"]).select(
        "id", "received_at", P.posting_time_text().alias("created_at"), "text", F.col("user.id_str").alias("user_id_str"),
        F.col("user.name").alias("user_name"), F.col("user.location").alias("user_location"),
        F.col("user.followers_count").alias("user_followers_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = [int(x) for x in subfolders(spark, f"{out}/progress") if int(x) < batch_id]
        last = max(done, default=None)
        before = 0 if last is None else spark.read.parquet(f"{out}/progress/{last}").first()["posts"]
        numbered = f"{out}/numbered/{BATCH_COL}={batch_id}"
        if not path_exists(spark, f"{numbered}/_SUCCESS"):
            ranked = rank_in_landing_order(batch, "received_at", start=before)
            ranked.withColumn("batch_no", F.expr(f"(k - 1) div {size} + 1")).withColumn(
                "position", F.expr(f"cast((k - 1) % {size} + 1 as int)")).drop("k").write.mode("overwrite").parquet(numbered)
        else:
            batch.write.format("noop").mode("overwrite").save()  # the stream's state has to follow the micro-batch
        new = spark.read.parquet(numbered)
        total = before + new.count()
        open_ = new if last is None else new.unionByName(spark.read.parquet(f"{out}/waiting/{last}"))
        full = F.col("batch_no") <= total // size
        write_capture_csv(open_.where(full), f"{out}/batches", replace_batches=True)
        open_.where(~full).write.mode("overwrite").parquet(f"{out}/waiting/{batch_id}")
        spark.createDataFrame([(total,)], "posts long").write.mode("overwrite").parquet(f"{out}/progress/{batch_id}")

    return posts.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_chk")


def live_capture_batches(spark: SparkSession, data_dir: str, state_dir: str | None = None, size: int = 500,
                         files_per_batch: int | None = None) -> DataFrame:
    """Tracked posts in numbered batches of ``size``, cut while they arrive; ``batches/`` holds the full ones as CSV."""
    inp = Inputs(spark, data_dir)
    out = state_dir or inp.out("live_capture_batches")
    drain(capture_writer(read_post_stream(spark, data_dir, FEED_FILES, max_files_per_trigger=files_per_batch), out, size))
    numbered = spark.read.parquet(f"{out}/numbered")
    total = numbered.count()
    return numbered.select("id", "batch_no", "position", (F.col("batch_no") <= total // size).alias("complete"))

"""Jobs over the landed feed: cleaning, tracking, validation and text counts.

Feed events repeat; every job that counts posts first collapses landings to
one row per post id with ``distinct_posts`` (one aggregation on an
evenly spread key), carrying only the columns it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodcast.functions.text import cashtags
from moodcast.operators import campaigns, evaluation, sentiment, textstats
from moodcast.operators import posts as P
from moodcast.operators.batches import assign_batches
from moodcast.operators.prices import daily_prices, for_asset, next_day_delta, price_delta
from moodcast.operators.regression import latest_forecasts
from moodcast.plans.inputs import DEFAULT_ASSET, Inputs
from moodcast.session import path_exists
from moodcast.sinks.capture import write_capture_csv
from moodcast.sources.capture import capture_post_rows as parse_capture_rows
from moodcast.sources.capture import read_capture_csv
from moodcast.sources.word_lists import NEGATIVE, POSITIVE, STOP, STOP_NB, clean_word_lists


def parsed_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id: the posting time as written, its day and clock, and the UTC instant."""
    return P.parsed_post_times(Inputs(spark, data_dir).events)


def flatten_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per post with the author's id, name, location and follower count."""
    return P.flatten_feed_posts(Inputs(spark, data_dir).events)


def tracked_posts(spark: SparkSession, data_dir: str, keywords: Sequence[str] = P.DEFAULT_KEYWORDS,
                  lang: str | None = "en") -> DataFrame:
    """Posts a tracking request for ``keywords`` in ``lang`` would deliver."""
    return P.tracked_posts(Inputs(spark, data_dir).events, keywords, lang)


def unique_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id: first landing time and number of landings."""
    return P.unique_feed_posts(Inputs(spark, data_dir).events)


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: repeats, missing text, unreadable times and late rows; bad rows set aside."""
    inp = Inputs(spark, data_dir)
    P.quarantined_events(inp.events).write.parquet(f"{inp.out('feed_quarantine')}/events")
    return P.feed_validation_report(inp.events)


def clean_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts as day, clock time and link-free normalised text; writes both tables.

    Events without text or with an unreadable time are written aside.
    """
    inp = Inputs(spark, data_dir)
    out = inp.out("clean_feed_posts")
    events = inp.events
    P.quarantined_events(events).write.parquet(f"{out}/quarantine")
    P.clean_posts(P.dated_posts(P.readable_landings(events)), with_time=True).write.parquet(f"{out}/day_time_text")
    stored = spark.read.parquet(f"{out}/day_time_text")
    stored.select("date", "text").write.parquet(f"{out}/day_text")
    return stored


def top_posters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most active authors with their share of all posts."""
    inp = Inputs(spark, data_dir)
    counts = P.author_post_counts(inp.events)
    total = counts.agg(F.sum("n_posts").alias("t")).first()["t"] or 0
    order = [F.col("n_posts").desc(), F.col("user_id").asc()]
    # The window ranks only the k rows left after the top-k limit.
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    share = (F.col("n_posts") / F.lit(total)) if total else F.lit(None).cast("double")
    return ranked.select(F.col("rank").cast("int"), "user_id", "user_name", "n_posts", share.alias("share"))


def approx_distinct_authors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: distinct authors of landed rows with an author, and distinct posts."""
    inp = Inputs(spark, data_dir)
    events = inp.events
    dates = P.parsed_post_times(events).where(F.col("date").isNotNull()).select("id", "date")
    rows = events.where(F.col("user").isNotNull()).select("id", F.col("user.id").alias("user_id"))
    return textstats.distinct_authors_daily(rows.join(dates, "id"))


def post_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: lower-case letter-only words after markup and stop words are removed."""
    inp = Inputs(spark, data_dir)
    return sentiment.with_word_tokens(sentiment.post_texts(inp.events), inp.lexicon).select("id", "tokens")


def post_space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: space-split lower-case letter-only words without stop words."""
    inp = Inputs(spark, data_dir)
    return sentiment.with_space_tokens(sentiment.post_texts(inp.events), inp.lexicon).select("id", "tokens")


def post_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: token count and word-list score."""
    inp = Inputs(spark, data_dir)
    return sentiment.post_lexicon_scores(inp.events, inp.lexicon)


def nonneutral_lexicon_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with words left after stop-word removal and a non-zero score."""
    inp = Inputs(spark, data_dir)
    return sentiment.nonneutral(sentiment.post_lexicon_scores(inp.events, inp.lexicon))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A display line for every non-neutral post."""
    inp = Inputs(spark, data_dir)
    return sentiment.feed_lines(inp.events, inp.lexicon)


def _word_token_posts(inp: Inputs) -> DataFrame:
    return sentiment.with_word_tokens(sentiment.post_texts(inp.events), inp.lexicon)


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every adjacent word pair over all posts."""
    return textstats.bigram_counts(_word_token_posts(Inputs(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent scorer words with their counts."""
    return textstats.top_words(_word_token_posts(Inputs(spark, data_dir)), k)


def hashtag_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day and hashtag: distinct posts carrying it."""
    return textstats.hashtag_counts_daily(P.dated_posts(Inputs(spark, data_dir).events))


def cashtag_mentions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day and asset: distinct posts naming its cashtag, beside the day's change."""
    inp = Inputs(spark, data_dir)
    return textstats.cashtag_mentions_daily(P.dated_posts(inp.events), inp.assets(), inp.deltas())


def feed_sentiment_with_price(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Per day: the feed's mean word-list mood beside the day's and the next day's change."""
    inp = Inputs(spark, data_dir)
    mood = sentiment.daily_feed_mood(inp.events, inp.lexicon)
    day_prices = daily_prices(inp.market)
    deltas = for_asset(price_delta(day_prices), asset)
    nxt = for_asset(next_day_delta(day_prices), asset).select("date", "next_diff")
    return mood.join(deltas, "date").join(nxt, "date", "left").select(
        "date", "n_posts", "avg_score", "price_diff", "next_diff"
    )


def capture_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured batch rows with the posting time parsed and the follower count renamed."""
    return parse_capture_rows(Inputs(spark, data_dir).table("capture_rows"))


def capture_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write captured batches as header CSVs, one folder per batch, and read them back."""
    inp = Inputs(spark, data_dir)
    out = inp.out("capture_csv")
    write_capture_csv(inp.table("capture_rows"), out, mode="overwrite")
    return read_capture_csv(spark, out)


def capture_batches(spark: SparkSession, data_dir: str, size: int = 500, state_dir: str | None = None,
                    keywords: Sequence[str] = P.DEFAULT_KEYWORDS, lang: str | None = "en") -> DataFrame:
    """Cut tracked posts into numbered batches; write complete batches as capture CSVs.

    ``state_dir`` keeps the written batches (``batches/``) and the ids they
    hold (``assigned/``).  A later run over a grown feed numbers only posts
    not yet written, continuing after the last written batch; the pending
    remainder is never written and is numbered again next time.
    """
    inp = Inputs(spark, data_dir)
    state = state_dir or inp.out("capture_batches")
    events = inp.events
    tracked = P.distinct_posts(events.where(P.is_tracked(keywords, lang)), ("created_at", "time", "text", "user"))

    assigned_path = f"{state}/assigned"
    if path_exists(spark, assigned_path):
        assigned = spark.read.parquet(assigned_path)
        last = assigned.agg(F.max("batch_no").alias("b")).first()["b"]
        first_batch = 0 if last is None else int(last) + 1
        fresh = tracked.join(assigned.select("id"), "id", "left_anti")
    else:
        assigned = None
        first_batch = 0
        fresh = tracked

    # This run's numbering and result are written before the state changes,
    # so nothing read later depends on files this run appends to.
    run_dir = f"{state}/runs/{uuid.uuid4().hex}"
    assign_batches(fresh, size, first_batch=first_batch).write.parquet(f"{run_dir}/numbered")
    numbered = spark.read.parquet(f"{run_dir}/numbered")
    result = numbered.select("id", "batch_no", "position", "complete")
    if assigned is not None:
        result = assigned.select("id", "batch_no", "position", F.lit(True).alias("complete")).unionByName(result)
    result.write.parquet(f"{run_dir}/result")

    complete = numbered.where("complete")
    rows = complete.select(
        "batch_no",
        P.posting_time_text().alias("created_at"),
        "text",
        F.col("user.id_str").alias("user_id_str"),
        F.col("user.name").alias("user_name"),
        F.col("user.location").alias("user_location"),
        F.col("user.followers_count").alias("user_followers_count"),
    )
    write_capture_csv(rows, f"{state}/batches", replace_batches=True)
    complete.select("id", "batch_no", "position").write.mode("append").parquet(assigned_path)
    return spark.read.parquet(f"{run_dir}/result")


def word_list_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists as clean sets: trimmed, lower-case, non-empty, distinct."""
    return clean_word_lists(Inputs(spark, data_dir).table("word_lists"))


def word_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose list membership changes scores: in both mood lists, or hidden by a stop list."""
    lists = clean_word_lists(Inputs(spark, data_dir).table("word_lists"))
    member = lists.groupBy("word").agg(F.collect_set("list").alias("lists"))
    def has(name: str) -> F.Column:
        return F.array_contains("lists", name)

    mood = has(POSITIVE) | has(NEGATIVE)
    kinds = F.array_compact(
        F.array(
            F.when(has(POSITIVE) & has(NEGATIVE), F.lit("both")),
            F.when(mood & has(STOP), F.lit("stop_hides")),
            F.when(mood & has(STOP_NB), F.lit("nb_stop_hides")),
        )
    )
    return member.select("word", F.explode(kinds).alias("kind"))


def feed_mood_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day and language: distinct posts and their mean word-list score.

    The word lists are English; a language whose posts mostly score 0 shows
    where the lists cannot read the feed.  A post without a language is
    reported under NULL.
    """
    inp = Inputs(spark, data_dir)
    posts = P.dated_posts(inp.events, extra=("text", "lang"))
    scored = sentiment.with_lexicon_score(posts, inp.lexicon)
    return scored.groupBy("date", "lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("score").alias("avg_score"),
        F.avg((F.col("score") == 0).cast("double")).alias("neutral_share"),
    )


def top_author_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: the most active author and the share of the day's posts they wrote.

    Promotional accounts can crowd the feed; this shows on which days one
    author dominates.  Ties go to the smaller author id.  Counting per day
    and author is algebraic, so a prolific author is combined map-side.
    """
    inp = Inputs(spark, data_dir)
    events = inp.events.where(F.col("user").isNotNull())
    posts = P.with_posting_time(P.distinct_posts(events, ("created_at", "time", "user")))
    dated = posts.where(F.col("date").isNotNull()).select("date", F.col("user.id").alias("user_id"))
    per_author = dated.groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_author.groupBy("date").agg(
        F.sum("n").alias("n_posts"),
        F.max_by(F.struct("n", "user_id"), F.struct(F.col("n"), -F.col("user_id"))).alias("top"),
    )
    return per_day.select(
        "date", "n_posts", F.col("top.user_id").alias("top_user_id"), F.col("top.n").alias("top_posts"),
        (F.col("top.n") / F.col("n_posts")).alias("top_share"),
    )


def mood_without_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: the feed's mood with and without mass-repeated messages; writes the list of these messages."""
    inp = Inputs(spark, data_dir)
    out = inp.out("mood_without_campaigns")
    posts = P.dated_posts(P.readable_landings(inp.events), extra=("text", "user"))
    scored = sentiment.with_word_tokens(sentiment.with_lexicon_score(posts, inp.lexicon), inp.lexicon)
    scored.select("date", "tokens", "score", F.col("user.id").alias("user_id")).write.parquet(f"{out}/posts")
    written = spark.read.parquet(f"{out}/posts")
    campaigns.message_days(written).write.parquet(f"{out}/message_days")
    days = spark.read.parquet(f"{out}/message_days")
    campaigns.campaign_table(written, campaigns.campaign_messages(days)).write.parquet(f"{out}/campaigns")
    return campaigns.mood_without_campaigns(days, spark.read.parquet(f"{out}/campaigns"))


def asset_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each asset's next price change from the mood of the posts that mention its cashtag."""
    inp = Inputs(spark, data_dir)
    posts = sentiment.with_lexicon_score(P.dated_posts(P.readable_landings(inp.events)), inp.lexicon)
    tags = posts.select("date", "score", F.explode(cashtags(F.col("text"))).alias("tag"))
    # Summed up per day and tag before the join, so a hot asset is a few rows per day.
    moods = tags.groupBy("date", "tag").agg(F.avg("score").alias("score"))
    changes = next_day_delta(daily_prices(inp.market)).withColumn("tag", F.lower("asset"))
    return latest_forecasts(changes.join(moods, ["date", "tag"]).select("asset", "date", "score", "next_diff"))


def author_track_record(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Find whose posts foresee the market: each author's daily moods against the price changes that followed."""
    inp = Inputs(spark, data_dir)
    landings = P.readable_landings(inp.events).where("user.id is not null")
    posts = sentiment.with_lexicon_score(P.dated_posts(landings, extra=("text", "lang", "user")), inp.lexicon)
    changes = next_day_delta(for_asset(daily_prices(inp.market), asset).withColumn("asset", F.lit(asset)))
    return evaluation.author_track_record(
        posts.select("id", "date", "score", F.col("user.id").alias("user_id"), F.col("user.name").alias("user_name")), changes)


def words_behind_price_moves(spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Explain the largest price moves of an asset by the words that stood out in the feed on those days."""
    inp = Inputs(spark, data_dir)
    out = inp.out("words_behind_price_moves")
    posts = sentiment.with_word_tokens(P.dated_posts(P.readable_landings(inp.events)), inp.lexicon)
    posts.select("date", F.array_distinct("tokens").alias("words")).write.parquet(f"{out}/posts")
    return evaluation.words_behind_moves(spark.read.parquet(f"{out}/posts"), inp.asset_deltas(asset))

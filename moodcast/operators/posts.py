"""Feed events to posts: de-duplication, flattening, tracking and times.

The same event can land several times.  Posts are keyed by ``id``; landings of one
id mostly differ in ``received_at`` only, but can differ in anything.  ``distinct_posts`` collapses them with one
aggregation on ``id`` (ids are spread evenly, so no task gets a hot key)
and carries only the columns the caller asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions.text import cut_at_link, mentions_keyword, normalize_text
from moodcast.functions.times import parse_feed_time, utc_date

DEFAULT_KEYWORDS = ("bitcoin",)
LATE_AFTER = "1 hour"


def posting_time_text() -> F.Column:
    """The posting time as written: ``created_at``, or ``time`` from older collectors."""
    return F.coalesce(F.col("created_at"), F.col("time"))


def landing_order(columns: Sequence[str] = ()) -> F.Column:
    """The order of an id's landings; the smallest one is the post.

    It goes by landing time.  Landings of one time resolve the same way on every run: those with a
    posting time go first, then the smallest text, posting time, language and author win, nulls last.  Language and
    author are compared only if they are among the ``columns`` that the caller takes from the landing.
    """
    written = posting_time_text()
    parts = [F.col("received_at"), written.isNull()]
    fields = [F.col("text"), written]
    if "lang" in columns:
        fields.append(F.col("lang"))
    if "user" in columns:
        fields += [F.col(f"user.{name}") for name in ("id", "name", "location", "followers_count")]
    for field in fields:
        parts += [field.isNull(), field]
    return F.struct(*(part.alias(f"k{i}") for i, part in enumerate(parts)))


def distinct_posts(events: DataFrame, columns: Sequence[str] = ("created_at", "time", "text")) -> DataFrame:
    """One row per post id from its earliest landing.

    Returns ``id``, ``first_received_at``, ``n_landings`` and the requested
    event columns taken from the first landing by :func:`landing_order`.
    """
    cols = list(columns)
    aggs = [F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("n_landings")]
    if cols:
        aggs.append(F.min_by(F.struct(*cols), landing_order(cols)).alias("_first"))
    out = events.groupBy("id").agg(*aggs)
    return out.select("id", "first_received_at", "n_landings", *[F.col(f"_first.{c}").alias(c) for c in cols])


def unique_feed_posts(events: DataFrame) -> DataFrame:
    """``id, first_received_at, n_landings`` per distinct post id."""
    return distinct_posts(events, columns=())


def with_posting_time(posts: DataFrame) -> DataFrame:
    """Add ``raw``, ``date``, ``time`` (as written) and ``ts`` (true UTC instant)."""
    t = parse_feed_time(posting_time_text())
    return posts.withColumn("raw", posting_time_text()).withColumn("_t", t).select(
        "*", F.col("_t.date").alias("date"), F.col("_t.time").alias("time_of_day"), F.col("_t.ts").alias("ts")
    ).drop("_t")


def parsed_post_times(events: DataFrame) -> DataFrame:
    """``id, raw, date, time, ts`` per distinct post id."""
    posts = with_posting_time(distinct_posts(events, ("created_at", "time")))
    return posts.select("id", "raw", "date", F.col("time_of_day").alias("time"), "ts")


def posts_so_far(events: DataFrame, extra: Sequence[str] = ("text",), counts: F.Column | None = None) -> DataFrame:
    """Each post's posting time and content, from the landings seen so far, on batch and streaming input alike.

    The posting time is that of the earliest landing.  The ``extra`` columns come from the earliest landing that
    ``counts``, by default one with text.  Without a readable time, or a landing that counts, ``date`` or ``found``
    say so; a later landing can change either, so rows are only dropped by who reads the final table.
    """
    counts = F.col("text").isNotNull() if counts is None else counts
    order = landing_order(extra)
    first = events.groupBy("id").agg(
        F.min_by(posting_time_text(), order).alias("_raw"),
        F.min_by(F.struct(*extra), F.when(counts, order)).alias("_first"),
    )
    t = parse_feed_time(F.col("_raw"))
    return first.withColumn("_t", t).select(
        "id", F.col("_t.date").alias("date"), F.col("_t.time").alias("time_of_day"), F.col("_t.ts").alias("ts"),
        F.col("_first").isNotNull().alias("found"), *[F.col(f"_first.{c}").alias(c) for c in extra])


def landing_rows(events: DataFrame, extra: Sequence[str] = ("text",), counts: F.Column | None = None) -> DataFrame:
    """Each landing as a row that can be merged with others of its post, in any order and in any number of steps.

    A landing that ``counts`` (by default one with text) fills ``least_counted``, any other ``least_other``.  The smallest
    value of each column is that of the earliest landing; :func:`posts_of_landings` makes posts of them.
    """
    counts = F.col("text").isNotNull() if counts is None else counts
    landed = [landing_order(extra).alias("landed"), F.col("_t.date").alias("date"), F.col("_t.ts").alias("ts")]
    return events.withColumn("_t", parse_feed_time(posting_time_text())).select(
        "id", F.when(counts, F.struct(*landed, *extra)).alias("least_counted"), F.when(~counts, F.struct(*landed)).alias("least_other"))


def posts_of_landings(merged: DataFrame, extra: Sequence[str] = ("text",)) -> DataFrame:
    """The posts of merged :func:`landing_rows`, as :func:`posts_so_far` defines them, without ``time_of_day``."""
    other_first = F.col("least_counted").isNull() | (F.col("least_other.landed") < F.col("least_counted.landed"))
    timed = [F.when(other_first, F.col(f"least_other.{c}")).otherwise(F.col(f"least_counted.{c}")).alias(c) for c in ("date", "ts")]
    return merged.select("id", *timed, F.col("least_counted").isNotNull().alias("found"), *[F.col(f"least_counted.{c}").alias(c) for c in extra])


def dated_posts(events: DataFrame, extra: Sequence[str] = ("text",), counts: F.Column | None = None) -> DataFrame:
    """Distinct posts with text (or another landing that ``counts``) and a readable posting time.

    Returns ``id, date, time_of_day, ts`` and the ``extra`` columns.
    """
    posts = posts_so_far(events, extra, counts)
    return posts.where(F.col("found") & F.col("date").isNotNull()).drop("found")


def readable_landings(events: DataFrame) -> DataFrame:
    """Landings with text and a readable posting time, so that a post isn't lost to its first, broken one."""
    return events.where(F.col("text").isNotNull() & parse_feed_time(posting_time_text()).getField("date").isNotNull())


def clean_posts(dated: DataFrame, with_time: bool = True) -> DataFrame:
    """Posts as (date, time, text) or (date, text) with link-free normalised text.

    ``dated`` holds ``dated_posts`` rows; the text is lower-cased, every
    character outside ASCII letters, digits and underscore becomes a space,
    and everything from the first ``https`` on is dropped.
    """
    text = cut_at_link(normalize_text(F.col("text"))).alias("text")
    if with_time:
        return dated.select("id", "date", F.col("time_of_day").alias("time"), text)
    return dated.select("id", "date", text)


def flatten_feed_posts(events: DataFrame) -> DataFrame:
    """One row per post id with the author's id, name, location and follower count."""
    posts = distinct_posts(events, ("created_at", "time", "text", "lang", "user"))
    return posts.select(
        "id",
        posting_time_text().alias("created_at"),
        "text",
        "lang",
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("user_name"),
        F.col("user.location").alias("location"),
        F.col("user.followers_count").alias("followers_count"),
    )


def is_tracked(keywords: Sequence[str] = DEFAULT_KEYWORDS, lang: str | None = "en") -> F.Column:
    """Whether an event qualifies for a tracking request: keyword as a whole word, language."""
    cond = mentions_keyword(F.col("text"), keywords)
    if lang is not None:
        cond = cond & F.coalesce(F.col("lang") == F.lit(lang), F.lit(False))
    return cond


def tracked_posts(events: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                  lang: str | None = "en") -> DataFrame:
    """``id, lang, text`` of distinct posts a tracking request would deliver.

    The filter runs before de-duplication, so only matching landings shuffle.
    """
    posts = distinct_posts(events.where(is_tracked(keywords, lang)), ("lang", "text"))
    return posts.select("id", "lang", "text")


def feed_quality_flags(events: DataFrame) -> DataFrame:
    """Per landed row: landing day and flags for null text, bad time and late arrival."""
    t = parse_feed_time(posting_time_text())
    late = t["ts"].isNotNull() & (F.col("received_at") > t["ts"] + F.expr(f"INTERVAL {LATE_AFTER}"))
    return events.select(
        "*",
        utc_date(F.col("received_at")).alias("day"),
        F.col("text").isNull().alias("null_text"),
        t["ts"].isNull().alias("bad_time"),
        late.alias("late"),
    )


def feed_validation_report(events: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct ids, null texts, bad times and late rows."""
    flags = feed_quality_flags(events)
    # Two algebraic passes instead of a DISTINCT aggregate: first per day and
    # id (repeats combine map-side), then per day.
    per_id = flags.groupBy("day", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("null_text").alias("n_null_text"),
        F.count_if("bad_time").alias("n_bad_time"),
        F.count_if("late").alias("n_late"),
    )
    return per_id.groupBy("day").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        F.sum("n_null_text").alias("n_null_text"),
        F.sum("n_bad_time").alias("n_bad_time"),
        F.sum("n_late").alias("n_late"),
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    """Landed rows set aside: null text or an unreadable posting time."""
    flags = feed_quality_flags(events)
    return flags.where(F.col("null_text") | F.col("bad_time")).drop("day", "late")


def author_post_counts(events: DataFrame) -> DataFrame:
    """``user_id, user_name, n_posts`` over distinct posts with an author.

    The name comes from the author's post with the largest id.  Counting is
    a partial-then-final aggregation, so a very active author is summed on
    the map side first.
    """
    posts = distinct_posts(events.where(F.col("user").isNotNull()), ("user",))
    return posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.max_by(F.col("user.name"), F.col("id")).alias("user_name"),
        F.count(F.lit(1)).alias("n_posts"),
    )

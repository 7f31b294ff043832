"""Double-pipe text lines: labelled posts and raw posts.

A labelled line reads ``TIME||TEXT||SCORE`` and a raw line ``USER||TEXT||TIME``.
The text may itself hold ``||``, so a line splits at its first and its last
delimiter.  Malformed lines are never fatal: parsers flag them so jobs can
set them aside with their line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.times import parse_line_time, utc_date

# A finite decimal number, exponent form allowed.
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """``struct<head, body, tail>`` of a line with at least two delimiters, else NULL.

    ``head`` ends at the first ``||`` and ``tail`` starts after the last one;
    the two delimiters must not overlap.
    """
    first = F.instr(line, "||")
    tail = F.substring_index(line, "||", -1)
    last = F.length(line) - F.length(tail) - 1
    ok = (first > 0) & (last >= first + 2)
    return F.when(
        ok,
        F.struct(
            F.substring(line, F.lit(1), first - 1).alias("head"),
            F.substring(line, first + 2, last - first - 2).alias("body"),
            tail.alias("tail"),
        ),
    )


def parse_score(text: Column) -> Column:
    """A finite decimal after trimming blanks, else NULL ('NaN', 'x', 'null', '' are NULL)."""
    trimmed = F.regexp_replace(text, r"\A\s+|\s+\z", "")
    value = F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_scored_lines(lines: DataFrame) -> DataFrame:
    """Labelled lines -> ``line_no, line, ts, date, text, score, good``.

    ``good`` is false when the line has fewer than two delimiters, an
    unreadable time or a score that is not a finite number.
    """
    parts = split_fields(F.col("line"))
    ts = parse_line_time(parts["head"])
    score = parse_score(parts["tail"])
    return lines.select(
        "line_no",
        "line",
        ts.alias("ts"),
        utc_date(ts).alias("date"),
        parts["body"].alias("text"),
        score.alias("score"),
        (parts.isNotNull() & ts.isNotNull() & score.isNotNull()).alias("good"),
    )


def good_scored_lines(lines: DataFrame) -> DataFrame:
    """The good labelled lines: ``line_no, ts, date, text, score``."""
    return parse_scored_lines(lines).where("good").select("line_no", "ts", "date", "text", "score")


def bad_scored_lines(lines: DataFrame) -> DataFrame:
    return parse_scored_lines(lines).where(~F.col("good")).select("line_no", "line")


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Raw lines -> ``line_no, user, text, time_text, ts, corrupt``.

    ``corrupt`` is true when the line has fewer than two delimiters (user,
    text and ts are then NULL) or its time is unreadable.
    """
    parts = split_fields(F.col("line"))
    ts = parse_line_time(parts["tail"])
    return lines.select(
        "line_no",
        parts["head"].alias("user"),
        parts["body"].alias("text"),
        parts["tail"].alias("time_text"),
        ts.alias("ts"),
        (parts.isNull() | ts.isNull()).alias("corrupt"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of lines as ``line_no, line``.

    ``line_no`` rises in file order across the files of a folder but is not
    contiguous; it is unique, which is all the parsers need.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def read_scored_posts(spark: SparkSession, path: str) -> DataFrame:
    """Labelled post lines from text files, parsed; see ``parse_scored_lines``."""
    return parse_scored_lines(read_lines(spark, path))


def read_raw_posts(spark: SparkSession, path: str) -> DataFrame:
    """Raw post lines from text files, parsed; see ``parse_raw_lines``."""
    return parse_raw_lines(read_lines(spark, path))

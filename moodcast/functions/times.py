"""Time parsing and UTC calendar helpers, as column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and works the same on batch and streaming
DataFrames.  Results never depend on the session time zone: instants are
parsed with an explicit offset and calendar days are cut from epoch
microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations of the feed's posting-time format, in calendar order.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Feed posting time: 'EEE MMM dd HH:mm:ss +hhmm yyyy'; the weekday is not checked.
_FEED_TIME = (
    r"\A[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})\z"
)

# Line time: yyyy-MM-dd, 'T' or a space, HH:mm:ss, optional fraction, optional 'Z'.
_ISO_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?Z?\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_feed_time(raw: Column) -> Column:
    """Parse a feed posting time into ``struct<date, time, ts>``.

    ``date`` and ``time`` are the calendar day and clock exactly as written
    (the offset is ignored); ``ts`` is the true UTC instant, the written time
    minus the offset.  All three are NULL when the text does not match the
    format or names an impossible date, time or offset.

    One regular expression checks the shape; the fields then sit at fixed
    positions, and ISO casts (which validate calendar dates) build the values.
    """
    ok_shape = raw.rlike(_FEED_TIME)
    mon = F.substring(raw, 5, 3)
    month = ((F.instr(F.lit(MONTH_ABBREVIATIONS), mon) - 1) / 3 + 1).cast("int")
    day_text = F.concat(F.substring(raw, 27, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
                        F.substring(raw, 9, 2))
    clock = F.substring(raw, 12, 8)
    offset = F.concat(F.substring(raw, 21, 3), F.lit(":"), F.substring(raw, 24, 2))
    local = F.concat(day_text, F.lit("T"), clock).try_cast("timestamp_ntz")
    instant = F.concat(day_text, F.lit("T"), clock, offset).try_cast("timestamp")
    ok = ok_shape & local.isNotNull() & instant.isNotNull()
    return F.struct(
        F.when(ok, local.cast("date")).alias("date"),
        F.when(ok, clock).alias("time"),
        F.when(ok, instant).alias("ts"),
    )


def parse_line_time(raw: Column) -> Column:
    """Parse an ISO-like line time as a UTC timestamp, NULL when malformed.

    Accepted: ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an optional
    fraction (kept to the microsecond) and an optional ``Z``.
    """
    ok = raw.rlike(_ISO_TIME)
    frac = F.when(F.substring(raw, 20, 1) == ".", F.regexp_extract(raw, r"\.([0-9]+)", 1)).otherwise(F.lit(""))
    frac6 = F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0")))
    iso = F.concat(F.substring(raw, 1, 10), F.lit("T"), F.substring(raw, 12, 8), frac6, F.lit("Z"))
    return F.when(ok, iso.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def day_from_text(text: Column) -> Column:
    """A ``yyyy-MM-dd`` day from text where ``/`` may stand for ``-``; NULL when invalid."""
    norm = F.translate(text, "/", "-")
    return F.when(
        norm.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        utc_date(F.try_to_timestamp(F.concat(norm, F.lit(" 00:00:00+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))),
    )

"""Strict date and time parsing that never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_TS = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"
DAY_TEXT = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
SECOND_TS = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
CLOCK_TEXT = r"\A([0-9]{1,2}):([0-9]{2})\z"

MICROS_PER_DAY = 86_400_000_000
GST_OFFSET_MICROS = 4 * 3_600_000_000


def _grp(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx).cast("int")


def parse_minute_ts(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm' as the whole string, a real calendar time, else null."""
    ok = col.rlike(MINUTE_TS)
    ts = F.try_make_timestamp_ntz(
        _grp(col, MINUTE_TS, 1), _grp(col, MINUTE_TS, 2), _grp(col, MINUTE_TS, 3),
        _grp(col, MINUTE_TS, 4), _grp(col, MINUTE_TS, 5), F.lit(0).cast("decimal(16,6)"))
    return F.when(ok, ts)


def parse_second_ts(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with a space or 'T', as a wall-clock timestamp."""
    ok = col.rlike(SECOND_TS)
    ts = F.try_make_timestamp_ntz(
        _grp(col, SECOND_TS, 1), _grp(col, SECOND_TS, 2), _grp(col, SECOND_TS, 3),
        _grp(col, SECOND_TS, 4), _grp(col, SECOND_TS, 5),
        _grp(col, SECOND_TS, 6).cast("decimal(16,6)"))
    return F.when(ok, ts)


def parse_day(col: Column) -> Column:
    """'yyyy-MM-dd' as the whole string and a real date, else null."""
    return F.when(col.rlike(DAY_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def clock_minutes(col: Column) -> Column:
    """Minutes after midnight of an 'H:mm' clock text, else null."""
    h = _grp(col, CLOCK_TEXT, 1)
    m = _grp(col, CLOCK_TEXT, 2)
    return F.when(col.rlike(CLOCK_TEXT) & (h < 24) & (m < 60), h * 60 + m)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def gst_day(ts: Column) -> Column:
    """Calendar day of an instant in GST (UTC+4), whatever the session time zone."""
    shifted = F.unix_micros(ts) + F.lit(GST_OFFSET_MICROS)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_utc_iso(col: Column) -> Column:
    """ISO text with a trailing 'Z' (optional fraction) as an instant, else null."""
    return F.coalesce(
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def utc_text(ts: Column) -> Column:
    """An instant as 'yyyy-MM-ddTHH:mm:ss.SSSSSSZ', whatever the session time zone."""
    micros = F.unix_micros(ts)
    rest = F.pmod(micros, F.lit(1_000_000))
    seconds = ((micros - rest) / F.lit(1_000_000)).cast("decimal(18,6)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.concat(F.replace(wall.cast("string"), F.lit(" "), F.lit("T")), F.lit("."),
                    F.lpad(rest.cast("string"), 6, "0"), F.lit("Z"))

"""Time parsing, formatting and calendar parts, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with an offset: a 'T' or a blank between date and time,
# optional fraction of a second, and the offset as 'Z' or '+hh:mm'.
ISO_INSTANT_PATTERN = "yyyy-MM-dd['T'][' ']HH:mm:ss[.SSSSSS]XXX"
# The common export form, parsed first because a pattern without optional
# sections is markedly cheaper.
EXPORT_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Text form for timestamps handed to systems that take no offset.
PLAIN_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str, pattern: str = ISO_INSTANT_PATTERN) -> Column:
    """Text with an offset to a UTC timestamp at whole seconds; unparseable text is null.

    The plain export form is tried first; only text it rejects goes through
    the general pattern.
    """
    c = _col(text)
    plain = F.try_to_timestamp(c, F.lit(EXPORT_INSTANT_PATTERN))
    general = F.date_trunc("second", F.try_to_timestamp(c, F.lit(pattern)))
    return F.coalesce(plain, general)


def epoch_micros(ts_text: str) -> int:
    """Microseconds since 1970-01-01 UTC of 'yyyy-MM-dd HH:mm:ss' text taken as UTC."""
    import datetime

    moment = datetime.datetime.strptime(ts_text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=datetime.timezone.utc)
    return int(moment.timestamp()) * 1_000_000


def within(ts: Column | str, lo: str, hi: str) -> Column:
    """lo <= ts <= hi (UTC text bounds) with ts referenced once.

    ``|2t - (lo + hi)| <= hi - lo`` in integer microseconds is the same test;
    a filter that names the timestamp once lets Spark evaluate an expensive
    timestamp expression (such as parsing) once per row instead of twice.
    A null time is not within.
    """
    lo_us, hi_us = epoch_micros(lo), epoch_micros(hi)
    us = F.unix_micros(_col(ts))
    return F.abs(us * 2 - F.lit(lo_us + hi_us)) <= F.lit(hi_us - lo_us)


def format_timestamp(ts: Column | str, pattern: str = PLAIN_TIMESTAMP_PATTERN) -> Column:
    """Timestamp to text with no offset, in the session zone (UTC)."""
    return F.date_format(_col(ts), pattern)


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts))


def month_of(ts: Column | str) -> Column:
    return F.month(_col(ts))


def hour_of(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def iso_weekday(ts: Column | str) -> Column:
    """Day of week with 1 = Monday to 7 = Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


def hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def month_start(ts: Column | str) -> Column:
    return F.date_trunc("month", _col(ts))


def year_range(year: int) -> tuple[str, str]:
    """Half-open bounds of a calendar year, so a year filter stays a plain range."""
    return f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00"


def in_year(ts: Column | str, year: int) -> Column:
    lo, hi = year_range(year)
    c = _col(ts)
    return (c >= F.lit(lo).cast("timestamp")) & (c < F.lit(hi).cast("timestamp"))


def hours_in_month(year: Column, month: Column) -> Column:
    """Number of clock hours in a calendar month (672 to 744)."""
    first = F.make_date(year, month, F.lit(1))
    return (F.datediff(F.add_months(first, 1), first) * 24).cast("int")


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def bucket_start(ts: Column | str, width_seconds: int) -> Column:
    """Start of the fixed-width bucket holding ts, counted from 1970-01-01 UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(width_seconds)))

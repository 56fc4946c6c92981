"""Time helpers whose results do not depend on the session time zone.

Change feeds carry wall-clock text in UTC.  Spark parses and formats text in
the session zone, so these helpers pin the zone explicitly: parsing appends a
``Z`` offset, formatting converts to a UTC ``TIMESTAMP_NTZ`` first, and
literal instants are built from epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_pattern_regex(pattern: str) -> str:
    """Anchored regex for the shape of text a datetime pattern describes."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "'":
            j = pattern.index("'", i + 1)
            out.append(re.escape(pattern[i + 1:j]))
            i = j + 1
            continue
        j = i
        while j < len(pattern) and pattern[j] == ch:
            j += 1
        run = j - i
        if ch in "yMdHhmsS":
            out.append(r"\d{%d}" % run)
        else:
            out.append(re.escape(pattern[i:j]))
        i = j
    return "^" + "".join(out) + "$"


def utc_instant(text: str) -> Column:
    """Literal TIMESTAMP for ``'YYYY-MM-DD HH:MM:SS[.ffffff]'`` read as UTC."""
    value = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def parse_utc(text: Column, pattern: str, zone: str = "none") -> Column:
    """Parse text with a Java datetime pattern as an instant.

    ``zone="none"``: the text must match the pattern exactly and carries no
    offset; it is read as UTC.  ``zone="optional"``: an offset such as ``Z`` or
    ``+01:00`` may follow; text without one is read as UTC.  Returns NULL for
    text that does not parse.
    """
    with_offset = pattern + "XXX"
    as_utc = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(with_offset))
    if zone == "none":
        shaped = text.rlike(_java_pattern_regex(pattern))
        return F.when(shaped, as_utc)
    if zone == "optional":
        return F.coalesce(F.try_to_timestamp(text, F.lit(with_offset)), as_utc)
    raise ValueError(f"zone must be 'none' or 'optional', not {zone!r}")


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def format_utc(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text with a Java datetime pattern."""
    return F.date_format(utc_wall(ts), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def ntz_as_utc(ntz: Column) -> Column:
    """Read a ``TIMESTAMP_NTZ`` wall-clock value as a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as DOUBLE with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6

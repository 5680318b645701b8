"""Strict, time-zone-safe parsing of text into typed values.

Malformed text becomes NULL instead of failing the job, whatever the
session's ANSI setting. Timestamps written as text are read as UTC whatever
the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is year-month-day, optionally followed by a space or 'T' and anything.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$"


def parse_date(c: Column) -> Column:
    """Text to DATE, accepting only ``yyyy-M-d`` with an optional time part."""
    return F.when(c.rlike(ISO_DATE_PREFIX), c.try_cast("date"))


def parse_utc_timestamp(c: Column) -> Column:
    """Text holding a UTC wall-clock time to TIMESTAMP, NULL if unparsable."""
    ntz = c.try_cast("timestamp_ntz")
    return utc_from_wall_clock(ntz)


def utc_from_wall_clock(ntz: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall-clock time, as an instant."""
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz),
        F.hour(ntz), F.minute(ntz), F.date_part(F.lit("SECOND"), ntz),
        F.lit("UTC"),
    )


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of a TIMESTAMP, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return F.to_date(utc_wall_clock(ts))


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to DECIMAL(p, s); surrounding white space allowed, overflow gives NULL."""
    return c.try_cast(f"decimal({precision},{scale})")


def parse_money(c: Column, precision: int, scale: int) -> Column:
    """Currency-formatted text ('$1,234.50', ' 12 ') to DECIMAL, NULL if not a number."""
    stripped = F.regexp_replace(c, r"[\s\u00A0\u202F$,]", "")
    return F.when(stripped != "", stripped.try_cast(f"decimal({precision},{scale})"))


def cast_step(c: Column, target_type: str) -> Column:
    """The cast of a spec step: strict dates, UTC timestamps, NULL on bad input."""
    t = target_type.strip().lower()
    if t == "date":
        return parse_date(c)
    if t == "timestamp":
        return parse_utc_timestamp(c)
    return c.try_cast(t)


# Date layouts accepted by the format standardiser, tried in this order.
STANDARD_DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "MMM dd, yyyy", "yyyy-MM-dd'T'HH:mm:ss"]


def parse_date_formats(c: Column, formats: list[str] | None = None) -> Column:
    """Trimmed text read with the first layout that matches the whole value, else NULL.

    Month names match in any case.
    """
    text = F.regexp_replace(c, r"^[\s\u00A0]+|[\s\u00A0]+$", "")
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in (formats or STANDARD_DATE_FORMATS)])

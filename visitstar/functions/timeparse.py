"""Time handling that does not depend on the session time zone.

Event times arrive as ISO-8601 text with or without a zone.  Zone-less text
means UTC, so it gets an explicit ``Z`` before the cast; days, months and
folder names are computed from epoch values rather than from the session
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: a date, optionally 'T' or ' ' and a time with optional
# seconds and fraction, then an optional zone (Z or +hh:mm, +hhmm, +hh).
_ISO = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?$"
)

_MICROS_PER_DAY = 86_400_000_000


def iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to TIMESTAMP; zone-less text is UTC; else NULL."""
    # Only one pattern is matched; in a text that fits it, every part has its place.
    has_time = F.substring(text, 11, 1).isin("T", " ")
    time = F.substring(text, 12, 40)
    has_zone = has_time & (time.contains("Z") | time.contains("+") | time.contains("-"))
    # The cast wants seconds before a zone.
    seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 40)))
    with_time = F.when(has_time, seconds).otherwise(F.concat(text, F.lit("T00:00:00")))
    zoned = F.when(has_zone, with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(text.rlike(_ISO), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    micros = F.unix_micros(ts)
    # In whole numbers: a double cannot hold the microseconds of far days.
    days = F.call_function("div", micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)), F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: Column) -> Column:
    """UTC month of an instant as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_stamp(ts: Column) -> Column:
    """UTC wall-clock text ``yyyyMMddTHHmmssZ`` of an instant, also where local clocks are changed."""
    second = F.pmod(F.call_function("div", F.unix_micros(ts), F.lit(1_000_000)), F.lit(86_400))
    part = lambda value: F.lpad(value.cast("int").cast("string"), 2, "0")
    hour, minute = F.floor(second / 3600), F.pmod(F.floor(second / 60), F.lit(60))
    day = F.replace(utc_date(ts).cast("string"), F.lit("-"), F.lit(""))
    return F.concat(day, F.lit("T"), part(hour), part(minute), part(F.pmod(second, F.lit(60))), F.lit("Z"))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of the given length holding the instant."""
    micros = F.unix_micros(ts)
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))

"""Time helpers: parsing recorded time text and calendar fields, all on the wall clock.

Times are ``timestamp_ntz`` throughout: a recorded ``...Z`` or ``-05:00`` suffix
is dropped without converting, so hours and weekdays are those written in the
file. Conversions to a named zone are explicit (:func:`local_wall_clock`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, wall clock with optional fraction, optional zone suffix.
_TIME_TEXT = r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)\s*(Z|[+-]\d{2}(:?\d{2})?)?\s*$"

MICROS_PER_MINUTE = 60_000_000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: str | Column) -> Column:
    """Parse ISO-8601 time text to ``timestamp_ntz``, dropping any zone suffix unconverted.

    Fractions are kept to the microsecond; text that is not a valid date and
    time gives null instead of an error.
    """
    t = _col(text)
    date_part = F.regexp_extract(t, _TIME_TEXT, 1)
    clock = F.regexp_extract(t, _TIME_TEXT, 2)
    fraction = F.regexp_extract(clock, r"\.(\d+)$", 1)
    whole = F.regexp_replace(clock, r"\.\d+$", "")
    micros = F.when(fraction == "", F.lit("")).otherwise(
        F.concat(F.lit("."), F.substring(F.rpad(fraction, 6, "0"), 1, 6))
    )
    stamp = F.concat(date_part, F.lit(" "), whole, micros)
    return F.when(date_part == "", F.lit(None).cast("timestamp_ntz")).otherwise(
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).cast("timestamp_ntz")
    )


def truncate_to_second(ts: str | Column) -> Column:
    """Cut the fraction off a wall-clock time (no rounding)."""
    return truncate_ntz("second", ts)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end - start in microseconds (negative when the clock ran backwards)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds with microsecond fractions."""
    return micros_between(start, end) / 1_000_000.0


def rounded_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, rounded half to even (30 s -> 0, 90 s -> 2)."""
    return F.bround(micros_between(start, end) / MICROS_PER_MINUTE, 0).cast("long")


def weekday_name(ts: str | Column) -> Column:
    """Full English day name of the wall-clock time ('Monday'); null for null."""
    return F.date_format(_col(ts), "EEEE")


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 of the wall-clock time as a long; null for null."""
    return F.hour(_col(ts)).cast("long")


def local_wall_clock(ts: str | Column, zone: str) -> Column:
    """Read a wall-clock time as UTC and give the wall clock of ``zone`` (DST rules applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts)).cast("timestamp_ntz")


def truncate_ntz(unit: str, ts: str | Column) -> Column:
    """Truncate a wall-clock time to 'second', 'minute', 'hour' or 'day', staying ``timestamp_ntz``.

    Built from its own fields rather than ``date_trunc``, which goes through the
    session time zone and can move times that fall in a daylight-saving gap.
    """
    t = _col(ts)
    parts = {
        "second": (F.hour(t), F.minute(t), F.second(t)),
        "minute": (F.hour(t), F.minute(t), F.lit(0)),
        "hour": (F.hour(t), F.lit(0), F.lit(0)),
        "day": (F.lit(0), F.lit(0), F.lit(0)),
    }[unit]
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), *parts)

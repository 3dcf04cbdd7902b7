"""Text renderings of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(value: str | Column) -> Column:
    """Shortest round-trip digits of a double in plain notation with at least one decimal.

    Spark's double-to-text cast already yields the shortest digits that read back
    as the same double, but switches to scientific notation (``1.0E-4``) for
    very small or large magnitudes; those are re-expanded by moving the decimal
    point in the digit string, so no precision is lost.
    """
    text = _col(value).cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3))
    digits = F.regexp_replace(digits, r"(?<=\d)0+$", "")
    exp = F.regexp_extract(text, pattern, 4).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.rpad(digits, exp + 1, "0")
    rest = F.substring(digits, exp + 2, 1 << 20)
    large = F.concat(sign, F.substring(whole, 1, exp + 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    expanded = F.when(exp < 0, small).otherwise(large)
    return F.when(text.contains("E"), expanded).otherwise(text)


def coordinate_key(lat: str | Column, lon: str | Column) -> Column:
    """'latitude, longitude' as sent to a geocoding service; null if either is null."""
    return F.concat(plain_decimal(lat), F.lit(", "), plain_decimal(lon))

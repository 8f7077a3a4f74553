"""Numeric rounding and text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, digits: int) -> Column:
    """Round half to even, as Python's round() and the usual report formats do."""
    return F.bround(c, digits)


def pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 × part / whole rounded half-even; 0.0 when whole is 0."""
    return F.when(whole > 0, round_even(part * F.lit(100.0) / whole, digits)).otherwise(F.lit(0.0))


def plain_decimal(c: Column) -> Column:
    """Shortest decimal text of a double, without exponent and without a trailing '.0'.

    NaN is written 'NaN' and infinities 'Infinity' / '-Infinity'.
    """
    s = c.cast("string")
    # Text with an exponent: its digits, with the point moved to where the exponent puts it.
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(s, "E", 1), r"[-.]", ""), r"(?<=.)0+$", "")
    whole = F.coalesce(F.try_element_at(F.split(s, "E"), F.lit(2)).try_cast("int"), F.lit(0)) + 1
    moved = F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)) \
        .when(F.length(digits) <= whole, F.rpad(digits, whole, F.lit("0"))) \
        .otherwise(F.concat(F.substring(digits, F.lit(1), whole), F.lit("."), F.substring(digits, whole + 1, F.length(digits))))
    expanded = F.concat(F.when(c < 0, "-").otherwise(""), moved)
    plain = F.when(s.contains("E"), expanded).otherwise(F.regexp_replace(s, r"\.0$", ""))
    return F.when(F.isnan(c), F.lit("NaN")).when(c.isNull(), F.lit(None)).otherwise(
        F.when(F.abs(c) == F.lit(float("inf")), s).otherwise(plain)
    )


def decimal_with_fraction(c: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit, no exponent."""
    p = plain_decimal(c)
    return F.when(p.rlike(r"^-?[0-9]+$"), F.concat(p, F.lit(".0"))).otherwise(p)

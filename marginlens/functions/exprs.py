"""Scalar building blocks.

All divisions go through ``try_divide``: ANSI mode raises on a zero divisor,
and every report here wants NULL (or an explicit default) instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last day of the real history; entries dated later are typing errors.
DEFAULT_AS_OF = dt.date(2025, 12, 31)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    return col_(c).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE; NULL when den is 0 or NULL."""
    return F.try_divide(as_double(num), as_double(den))


def pct(num: str | Column, den: str | Column, default: float | None = None) -> Column:
    """100 * num / den; ``default`` (or NULL) when den is 0 or NULL."""
    value = F.lit(100.0) * ratio(num, den)
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def sum_or_zero(c: str | Column) -> Column:
    """SUM that yields 0 instead of NULL for an empty or all-NULL input."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast("double")


def period_key(d: str | Column) -> Column:
    """'yyyy-MM' month key of a date; lexicographic order is chronological."""
    return F.date_format(col_(d), "yyyy-MM")


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col_(d), "month")


def monday_week_label(d: str | Column) -> Column:
    """'YYYY-Www' with Monday-first weeks; days before the first Monday are week 00.

    Week number = floor((day_of_year - 1 + 7 - weekday) / 7) where weekday is
    0 for Monday.  Spark has no pattern letter for this numbering.
    """
    d = col_(d)
    monday_based = F.weekday(d)  # 0 = Monday ... 6 = Sunday
    week = F.floor((F.dayofyear(d) - 1 + 7 - monday_based) / 7)
    return F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero (Spark ``round``), as DOUBLE."""
    return F.round(col_(c), scale).cast("double")


def month_of(as_of_date: str | dt.date) -> str:
    """The month ('yyyy-MM') of a date or ISO date text; later months count as stray entries."""
    return str(as_of_date)[:7]

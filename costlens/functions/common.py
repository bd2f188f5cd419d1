"""Column expressions shared by the reports.

Money stays decimal end to end; ratios are rounded once, half away from
zero (Spark's ``round`` on decimals), after an exact decimal division.
Sums are divided in their natural ``sum`` precision and only cast to the
published ``decimal(38, s)`` at the end, so the quotient keeps enough
digits for the single rounding step to be exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def as_date(value: dt.date | str | None) -> dt.date:
    """Accept a date or an ISO string; ``None`` means the default reporting date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_year_of(col: str | Column, as_of: dt.date) -> Column:
    """``col`` falls in the calendar year of ``as_of`` (a range, so it prunes and pushes down)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(dt.date(as_of.year, 1, 1))) & (c < F.lit(dt.date(as_of.year + 1, 1, 1)))


def dec(col: str | Column, precision: int = 38, scale: int = 2) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")


def rounded(col: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals, typed ``decimal(38, scale)``."""
    return F.round(col, scale).cast(f"decimal(38,{scale})")


def exact_ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` in decimal; NULL when ``whole`` is 0 or NULL."""
    return F.when(whole != 0, F.try_divide(dec(part, 24, 2), dec(whole, 24, 2)))


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 × part / whole`` rounded to ``scale``; NULL when ``whole`` is 0 or NULL."""
    hundred = F.lit(100).cast("decimal(3,0)")
    quotient = F.try_divide(dec(part, 24, 2) * hundred, dec(whole, 24, 2))
    return F.when(whole != 0, rounded(quotient, scale))


def financial_type(is_capex: str | Column = "is_capex") -> Column:
    """'CapEx' for ``is_capex = 1``, otherwise 'OpEx' (NULL included)."""
    c = F.col(is_capex) if isinstance(is_capex, str) else is_capex
    return F.when(c == 1, F.lit("CapEx")).otherwise(F.lit("OpEx"))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def month_start(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def unused_name(wanted: str, columns: list[str]) -> str:
    """``wanted``, with underscores added until none of ``columns`` has that name in any letter case."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted

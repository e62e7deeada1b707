"""Small Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_number(c) -> Column:
    """True when the value is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def valid_price(c) -> Column:
    """True for a usable price: not null, not NaN and strictly positive."""
    c = col(c)
    return valid_number(c) & (c > 0)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(col(num), col(den))


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when den is 0 or null; the Sharpe convention."""
    den = col(den)
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(col(num) / den)


def ratio_or_null(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    den = col(den)
    return F.when(den.isNotNull() & (den != 0), col(num) / den)


def sigmoid(margin) -> Column:
    return 1.0 / (1.0 + F.exp(-col(margin)))


def strip(c) -> Column:
    """Text without white space of any kind (tabs, line ends, no-break and
    other Unicode spaces) at its ends."""
    return F.regexp_replace(col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / 86_400_000_000).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")

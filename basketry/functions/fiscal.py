"""Retail (fiscal) calendar arithmetic as Spark column expressions.

A fiscal year is named after the calendar year it ends in and starts on the
first Thursday strictly after 28 April of the year before. Ad weeks run
Thursday to Wednesday, so a year has 52 or 53 seven-day weeks. Everything
here is a pure function of a date column: no lookup table, no join, no
window, so it scales with the data at no shuffle cost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fiscal year starts on the first Thursday strictly after this month/day
# of the previous calendar year.
FISCAL_ANCHOR_MONTH = 4
FISCAL_ANCHOR_DAY = 28

DAYS_PER_WEEK = 7
DAYS_PER_QUARTER = 91
DAYS_PER_PERIOD = 28
MAX_QUARTER = 4
MAX_PERIOD = 13


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year_start(fiscal_year: str | Column) -> Column:
    """First day (a Thursday) of fiscal year ``fiscal_year``."""
    fy = _col(fiscal_year)
    return F.next_day(
        F.make_date(fy - 1, F.lit(FISCAL_ANCHOR_MONTH), F.lit(FISCAL_ANCHOR_DAY)), "THU"
    )


def fiscal_year_of(day: str | Column) -> Column:
    """Fiscal year that contains ``day``."""
    d = _col(day)
    y = F.year(d)
    return F.when(d >= fiscal_year_start(y + 1), y + 1).otherwise(y)


def day_of_fiscal_year(day: str | Column) -> Column:
    """Zero-based day number of ``day`` inside its fiscal year."""
    d = _col(day)
    return F.datediff(d, fiscal_year_start(fiscal_year_of(d)))


def two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def fiscal_fields(day: str | Column) -> dict[str, Column]:
    """Imputed ``year``, ``week``, ``QUARTER``, ``PERIOD`` and ``YEAR_WK`` of a day."""
    d = _col(day)
    fy = fiscal_year_of(d)
    n = day_of_fiscal_year(d)
    week = two_digits(F.floor(n / DAYS_PER_WEEK) + 1)
    quarter = F.least(F.lit(MAX_QUARTER), F.floor(n / DAYS_PER_QUARTER) + 1).cast("int")
    period = F.concat(
        fy.cast("string"),
        F.lit("P"),
        two_digits(F.least(F.lit(MAX_PERIOD), F.floor(n / DAYS_PER_PERIOD) + 1)),
    )
    return {
        "year": fy.cast("int"),
        "week": week,
        "QUARTER": quarter,
        "PERIOD": period,
        "YEAR_WK": F.concat(fy.cast("string"), week),
    }


def python_fiscal_year_start(fiscal_year: int) -> dt.date:
    """Driver-side twin of :func:`fiscal_year_start` for parameters and tests."""
    anchor = dt.date(fiscal_year - 1, FISCAL_ANCHOR_MONTH, FISCAL_ANCHOR_DAY)
    # Thursday is weekday 3; "strictly after" the anchor.
    ahead = (3 - anchor.weekday()) % 7 or 7
    return anchor + dt.timedelta(days=ahead)


def utc_midnight(day: str | Column, plus_days: int = 0) -> Column:
    """Instant of midnight UTC starting ``day + plus_days``, independent of the session time zone."""
    d = _col(day)
    return F.timestamp_seconds((F.unix_date(d) + F.lit(plus_days)).cast("bigint") * 86400)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    t = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def weeks_before(as_of: dt.date, weeks: int) -> dt.date:
    return as_of - dt.timedelta(weeks=weeks)

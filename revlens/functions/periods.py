"""Calendar helpers: months, ISO weeks, dataset versions and printable labels.

All are time-zone free: they work on ``date`` values or on epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.metrics import col_


def month_label(d: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col_(d), "yyyy-MM")


def iso_week_start(d: str | Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    # dayofweek: Sunday=1 .. Saturday=7, so Monday maps to 0 days back.
    return F.date_sub(col_(d), (F.dayofweek(col_(d)) + F.lit(5)) % F.lit(7))


def months_from(first: str | Column, d: str | Column) -> Column:
    """Calendar months from the month of ``first`` to the month of ``d`` (days ignored)."""
    return (F.lit(12) * (F.year(col_(d)) - F.year(col_(first)))
            + F.month(col_(d)) - F.month(col_(first)))


def program_version(first_version_id: str | Column, first_version_date: str | Column,
                    d: str | Column) -> Column:
    """Dataset version a report ending on date ``d`` reads: it rises by one each month."""
    return (col_(first_version_id) + months_from(first_version_date, d)).cast("int")


def month_start(month: str | Column) -> Column:
    """First day of a 'yyyy-MM' month."""
    return F.to_date(F.concat(col_(month), F.lit("-01")))


def previous_month(month: str | Column) -> Column:
    """'yyyy-MM' of the month before a 'yyyy-MM' month."""
    return month_label(F.add_months(month_start(month), -1))


def month_name(d: str | Column) -> Column:
    """English full month name ('March')."""
    return F.date_format(col_(d), "MMMM")


def whole_days_between(d: str | Column, ts: str | Column) -> Column:
    """Whole days (rounded down) from midnight UTC starting date ``d`` to instant ``ts``."""
    seconds = F.unix_seconds(col_(ts)) - F.unix_date(col_(d)).cast("bigint") * F.lit(86400)
    return F.floor(seconds / F.lit(86400))


def whole_hours_between(d: str | Column, ts: str | Column) -> Column:
    """Whole hours (rounded down) from midnight UTC starting date ``d`` to instant ``ts``."""
    seconds = F.unix_seconds(col_(ts)) - F.unix_date(col_(d)).cast("bigint") * F.lit(86400)
    return F.floor(seconds / F.lit(3600))

"""Display formatting of report values as Spark expressions.

``format_number`` rounds like Python's ``{:,.2f}``; the currency symbol comes
before the sign (``$-5.00``); a null value prints as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.metrics import col_


def money(value: str | Column, symbol: Column | None = None) -> Column:
    """Symbol, then the amount with comma thousands and two decimals.

    ``symbol`` is a column (for example ``F.col("symbol")`` or ``F.lit("$")``).
    """
    sym = F.lit("") if symbol is None else symbol
    return F.when(col_(value).isNull(), F.lit("")).otherwise(F.concat(sym, F.format_number(col_(value), 2)))


def percent(fraction: str | Column, decimals: int = 1) -> Column:
    """A fraction as a percentage with ``decimals`` places and a '%' sign, no separators."""
    v = col_(fraction)
    digits = F.regexp_replace(F.format_number(v * F.lit(100), decimals), ",", "")
    return F.when(v.isNull(), F.lit("")).otherwise(F.concat(digits, F.lit("%")))


def count(value: str | Column) -> Column:
    """A whole count with comma thousands."""
    v = col_(value)
    return F.when(v.isNull(), F.lit("")).otherwise(F.format_number(v, 0))


def only_value(c: str | Column) -> Column:
    """Aggregate: the single distinct non-null value of a group, else ''.

    The distinct values are collected as a set (hash-based, small for a
    currency), which avoids a separate distinct-count pass.
    """
    values = F.collect_set(col_(c))
    return F.when(F.size(values) == 1, F.element_at(values, 1)).otherwise(F.lit(""))

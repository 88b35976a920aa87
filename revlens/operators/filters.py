"""Row filters: member lists, literal substrings and stored per-seller filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.stored import null_on_zero_division


def include_exclude(rules: Mapping[str, tuple[bool, Sequence[str]]]) -> Column:
    """AND of one IN (include) or NOT IN (exclude) test per dimension.

    ``rules`` maps a dimension to ``(include, values)``.  Comparison is exact
    and a null member fails its test either way.  An empty include list keeps
    nothing; an empty exclude list keeps every non-null member.
    """
    cond = F.lit(True)
    for dim, (include, values) in rules.items():
        c = F.col(dim)
        test = c.isin(list(values)) if values else F.lit(False)
        test = test if include else ~test
        cond = cond & c.isNotNull() & F.coalesce(test, F.lit(False))
    return cond


def member_filter(dim: str, kind: str, param) -> Column:
    """Pick members by list (``is_any_of``), literal substring (``contains``) or prefix."""
    c = F.col(dim)
    if kind == "is_any_of":
        return c.isin(list(param)) if param else F.lit(False)
    if kind == "contains":
        return F.contains(c, F.lit(param))
    if kind == "starts_with":
        return c.startswith(param)
    raise ValueError(f"unknown member filter {kind!r}")


def stored_filter_condition(filters: DataFrame, filter_col: str) -> Column:
    """Each row's own stored SQL filter, chosen by halving the sorted filter texts.

    ``filters`` holds the stored boolean Spark SQL expressions in ``filter_col``;
    the rows to be filtered must carry their own text in a column of the same
    name (joined from the registry).  A null or blank text keeps the row, and a
    row where its expression is null or false is dropped.  Only the distinct
    expression texts reach the driver: they are configuration.  A row compares
    its text with about log2 of them.
    """
    texts = [r[0] for r in (filters.select(F.trim(F.col(filter_col)).alias("f"))
                            .filter("f IS NOT NULL AND f != ''").distinct().collect())]
    texts.sort()
    own = F.trim(F.col(filter_col))

    def among(low: int, high: int) -> Column:
        if high - low == 1:
            return F.coalesce(F.expr(texts[low]), F.lit(False))
        middle = (low + high) // 2
        return F.when(own < F.lit(texts[middle]), among(low, middle)).otherwise(among(middle, high))

    return F.when(own != "", among(0, len(texts))).otherwise(F.lit(True)) if texts else F.lit(True)


def with_stored_filter(rows: DataFrame, filters: DataFrame, filter_col: str, name: str) -> DataFrame:
    """Add ``name``, whether a row passes its own stored filter; a division by zero in a filter counts as null."""
    with null_on_zero_division(rows.sparkSession):
        return rows.withColumn(name, stored_filter_condition(filters, filter_col))

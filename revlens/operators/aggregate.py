"""Grouping, pivots and totals.

Results stay in long form — keys, groups, metrics — with boolean total flags
until presentation, so totals never collide with a real member named ``all``
or with a null key.  Pivots are built with explicit group values, which keeps
the schema stable and skips Spark's value-discovery job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Aggregate functions accepted by name in report definitions.
AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "median": F.median,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "nunique": F.count_distinct,
}


def agg_column(name: str, how: str | Column) -> Column:
    """One aggregate: a function name applied to column ``name``, or a ready Column."""
    if isinstance(how, Column):
        return how.alias(name)
    try:
        fn = AGGREGATES[how]
    except KeyError:
        raise ValueError(f"unknown aggregate {how!r}") from None
    return fn(F.col(name)).alias(name)


def group_aggregate(df: DataFrame, keys: Sequence[str], values: Mapping[str, str | Column]) -> DataFrame:
    """Group by ``keys`` with one aggregate per value; no keys gives one row.

    With no values the rows pass through unchanged.
    """
    if not values:
        return df
    aggs = [agg_column(n, h) for n, h in values.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def pivot_metrics(df: DataFrame, keys: Sequence[str], group: str, group_values: Sequence,
                  values: Mapping[str, str | Callable[[Column], Column]], names: Sequence[str] | None = None) -> DataFrame:
    """Keys by group values for several metrics, as columns ``<metric>_<name>``.

    An aggregate is a name, or a function of the cell's column such as ``F.median``.

    Cells are conditional aggregates over the explicit ``group_values``; absent
    cells are null.  ``names`` gives the column suffix of each group value.
    """
    names = list(names) if names is not None else [str(v) for v in group_values]
    aggs = []
    for metric, how in values.items():
        fn = AGGREGATES[how] if isinstance(how, str) else how
        for gv, gname in zip(group_values, names):
            cell = F.when(F.col(group) == F.lit(gv), F.col(metric))
            aggs.append(fn(cell).alias(f"{metric}_{gname}"))
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def with_margins(df: DataFrame, keys: Sequence[str], groups: Sequence[str],
                 values: Mapping[str, str | Column], key_flag: str = "key_total",
                 group_flag: str = "group_total", by: Sequence[str] = ()) -> DataFrame:
    """Cells plus totals over keys, over groups and the grand total, in one aggregate.

    Totals aggregate the underlying rows (so a total ratio is computed later
    from summed inputs).  ``key_flag`` marks rows totalled over all keys and
    ``group_flag`` rows totalled over all groups.  ``by`` columns (such as the
    seller or program a report is for) stay in every grouping, so totals
    never mix two reports.
    """
    keys, groups, by = list(keys), list(groups), list(by)
    sets = []
    for s_ in (by + keys + groups, by + groups, by + keys, by):
        if s_ not in sets:
            sets.append(s_)
    aggs = [agg_column(n, h) for n, h in values.items()]
    marks = [
        ((F.grouping(keys[0]) == 1) if keys else F.lit(False)).alias(key_flag),
        ((F.grouping(groups[0]) == 1) if groups else F.lit(False)).alias(group_flag),
    ]
    cols = by + keys + groups
    if not cols:
        return df.agg(*aggs).withColumn(key_flag, F.lit(False)).withColumn(group_flag, F.lit(False))
    if not keys and not groups:
        out = df.groupBy(*by).agg(*aggs)
        return out.withColumn(key_flag, F.lit(False)).withColumn(group_flag, F.lit(False))
    return df.groupingSets(sets, *cols).agg(*aggs, *marks)

"""A report element in one call, and the small operators it is made of.

``summarize`` applies a report definition in a fixed order:

    pre-filter -> aggregate (with margins) -> derived metrics -> shares and
    evolution -> post-filter -> select -> sort -> limit

Results stay long: keys, groups, metrics and the boolean flags ``key_total``
and ``group_total``; pivoting into a wide table is the last step of
presentation (``operators.aggregate.pivot_metrics``).  Totals aggregate the
underlying rows, ratios are derived from the summed inputs, and shares and
evolution are windows over the aggregated result.  Hidden rows (post-filter)
stay in every denominator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.aggregate import agg_column, with_margins
from revlens.operators.compare import evolution, share_of_total, with_share_of_total

KEY_TOTAL, GROUP_TOTAL = "key_total", "group_total"


def select_outputs(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keep the keys and the listed columns (helper metrics stay hidden)."""
    return df.select(*dict.fromkeys([*keys, *columns]))


def rename_metrics(df: DataFrame, mapping: Mapping[str, str] | None = None, suffix: str = "") -> DataFrame:
    """Rename columns by ``mapping``, or add ``suffix`` to the mapped ones' new names."""
    mapping = dict(mapping or {})
    return df.withColumnsRenamed({k: f"{v}{suffix}" for k, v in mapping.items() if k in df.columns})


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True,
              tie_keys: Sequence[str] = (), totals_last: Sequence[str] = (),
              leading: Sequence[str] = ()) -> DataFrame:
    """Sort by ``by`` (nulls last), then by ``tie_keys``; rows flagged in ``totals_last`` go last.

    ``leading`` columns (the report a row belongs to) sort before everything.
    """
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_last() for c in leading]
    order += [F.col(f).asc() for f in totals_last]
    order += [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)]
    order += [F.col(k).asc_nulls_last() for k in tie_keys if k not in by]
    return df.orderBy(*order)


def limit_rows(df: DataFrame, n: int | None) -> DataFrame:
    """First ``n`` rows; a negative or missing ``n`` means no limit and 0 means no rows."""
    if n is None or n < 0:
        return df
    return df.limit(n)


def top_k(df: DataFrame, k: int, by: str, ascending: bool = False, partition_by: Sequence[str] = (),
          tie_keys: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows by ``by``, overall or within each partition, with their rank.

    Overall it plans as a single take-ordered step; per partition the rank
    filter lets Spark keep only each task's top rows before the window shuffle.
    """
    order = [F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()]
    order += [F.col(t).asc_nulls_last() for t in tie_keys]
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    if not partition_by:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank_col, F.row_number().over(w))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def attach_single_row(df: DataFrame, single: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach the columns of a one-row table (such as a period control total) to every row.

    Each value is a scalar subquery, so no join is planned.
    """
    out = df
    for c in columns:
        out = out.withColumn(c, single.select(c).scalar())
    return out


def benchmark_join(aggregate: DataFrame, control: DataFrame, keys: Sequence[str],
                   measures: Sequence[str]) -> DataFrame:
    """Join an aggregate to the control aggregate on its keys (other than ``channel``).

    Control measures get the suffix ``_bc``; keys without control rows drop out
    (inner join).  Without keys the single control row is attached as scalars.
    """
    keys = [k for k in keys if k != "channel"]
    ctrl = control.select(*keys, *[F.col(m).alias(f"{m}_bc") for m in measures])
    if not keys:
        return attach_single_row(aggregate, ctrl, [f"{m}_bc" for m in measures])
    return aggregate.join(ctrl, list(keys), "inner")


def kpi_extract(df: DataFrame, report_keys: Sequence[str],
                fields: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Pick named cells per report: ``fields`` maps a name to (metric, row condition).

    One aggregate per report key; a cell that does not exist is null.
    """
    cells = [F.max(F.when(cond, F.col(metric))).alias(name) for name, (metric, cond) in fields.items()]
    return df.groupBy(*report_keys).agg(*cells) if report_keys else df.agg(*cells)


def summarize(df: DataFrame, keys: Sequence[str] = (), groups: Sequence[str] = (),
              values: Mapping[str, str | Column] | None = None,
              derived: Mapping[str, Column] | None = None,
              pre_filter: Column | str | None = None, margins: bool = False,
              shares: Sequence[tuple[str, str, str | None]] = (),
              evolutions: Sequence[tuple[str, object]] = (),
              post_filter: Column | str | None = None, select: Sequence[str] | None = None,
              sort: Sequence[str] | None = None, ascending: bool | Sequence[bool] = True,
              limit: int | None = -1, by: Sequence[str] = ()) -> DataFrame:
    """Build one report element from rows, for every value of ``by`` at once.

    ``values`` maps a column to its aggregate (a name such as ``sum`` or a
    Column); ``derived`` adds metrics computed from the aggregates.
    ``shares`` lists ``(metric, axis, denominator)``: axis ``keys`` divides by
    the total over all keys of the same group, ``groups`` by the total over all
    groups of the same key; the result is ``<metric>_share_of_voice``.
    ``evolutions`` lists ``(metric, base group value)`` giving
    ``<metric>_evolution`` against that group of the first group column.
    ``by`` columns (a seller, a program) are kept in every grouping, total
    and window, so one job builds the element of every report.  ``limit``
    applies to the whole result; per report use ``top_k``.
    """
    keys, groups, by = list(keys), list(groups), list(by)
    values = dict(values or {})
    if pre_filter is not None:
        df = df.filter(pre_filter)
    if margins:
        t = with_margins(df, keys, groups, values, KEY_TOTAL, GROUP_TOTAL, by=by)
    else:
        aggs = [agg_column(n, h) for n, h in values.items()]
        cols = by + keys + groups
        t = (df.groupBy(*cols).agg(*aggs) if cols else df.agg(*aggs))
        t = t.withColumn(KEY_TOTAL, F.lit(False)).withColumn(GROUP_TOTAL, F.lit(False))
    for name, expr in (derived or {}).items():
        t = t.withColumn(name, expr)
    added = []
    for metric, axis, denominator in shares:
        if axis == "keys":
            part = [*by, GROUP_TOTAL, *groups]
            excl = F.col(KEY_TOTAL)
        elif axis == "groups":
            if not groups:
                raise ValueError("a share across groups needs group columns")
            part = [*by, KEY_TOTAL, *keys]
            excl = F.col(GROUP_TOTAL)
        else:
            raise ValueError(f"unknown share axis {axis!r}")
        name = f"{metric}_share_of_voice"
        if axis == "keys":
            # Few, large partitions (one per group): totals by aggregate and join.
            t = with_share_of_total(t, metric, part, name, denominator, exclude=excl)
        else:
            t = t.withColumn(name, share_of_total(metric, part, denominator, exclude=excl))
        added.append(name)
    for metric, base in evolutions:
        if not groups:
            raise ValueError("evolution needs group columns")
        is_base = (F.col(groups[0]) == F.lit(base)) & ~F.col(GROUP_TOTAL)
        name = f"{metric}_evolution"
        # The all-groups total compares with nothing, so its evolution is null.
        t = t.withColumn(name, F.when(~F.col(GROUP_TOTAL), evolution(metric, [*by, KEY_TOTAL, *keys], is_base)))
        added.append(name)
    if post_filter is not None:
        t = t.filter(post_filter)
    outputs = list(select) if select is not None else [*values, *(derived or {}), *added]
    t = select_outputs(t, [*by, *keys, *groups, KEY_TOTAL, GROUP_TOTAL], outputs)
    if sort:
        t = sort_rows(t, sort, ascending, tie_keys=[*keys, *groups], totals_last=[KEY_TOTAL, GROUP_TOTAL],
                      leading=by)
    return limit_rows(t, limit)

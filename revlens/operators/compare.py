"""Comparisons inside an aggregated result: shares, evolution and segments.

Shares and evolution are windows over an already aggregated (small) result,
partitioned by the report's keys, so no window ever sees raw log lines.
Segment comparisons tag each line with every segment it belongs to and
aggregate once, instead of aggregating twice and unioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.aggregate import agg_column


def share_of_total(value: str, partition_by: Sequence[str], denominator: str | None = None,
                   exclude: Column | None = None) -> Column:
    """``value`` divided by the total of ``denominator`` (default ``value``) in its partition.

    ``exclude`` marks rows (such as margins) kept out of the denominator.
    An empty ``partition_by`` means the grand total of the result.
    """
    den = F.col(denominator or value)
    if exclude is not None:
        den = F.when(~exclude, den)
    total = F.sum(den).over(Window.partitionBy(*partition_by))
    return F.try_divide(F.col(value), total)


def evolution(value: str, partition_by: Sequence[str], is_base: Column) -> Column:
    """(cell - base) / base, with base the value of the row marked ``is_base`` in the partition.

    The base row itself has not moved (0); a missing or zero base gives null elsewhere.
    """
    base = F.max(F.when(is_base, F.col(value))).over(Window.partitionBy(*partition_by))
    return F.when(is_base, F.lit(0.0)).otherwise(F.try_divide(F.col(value) - base, base))


def segment_vs_all(df: DataFrame, keys: Sequence[str], dim: str, members: Sequence[str],
                   values: Mapping[str, str | Column], all_label: str = "ALL",
                   merged_label: str | None = None, segment: str = "segment") -> DataFrame:
    """Chosen members of ``dim`` next to an ``ALL`` row covering every member.

    Each row is tagged with ``ALL`` and, when its member is chosen, with that
    member (or with ``merged_label`` when the chosen members are merged), then
    one aggregate runs over the tags.  Members compare exactly.
    """
    chosen = F.col(dim).isin(list(members)) if members else F.lit(False)
    own = F.lit(merged_label) if merged_label is not None else F.col(dim)
    tags = F.when(chosen, F.array(F.lit(all_label), own)).otherwise(F.array(F.lit(all_label)))
    tagged = df.withColumn(segment, F.explode(tags))
    return tagged.groupBy(*keys, segment).agg(*[agg_column(n, h) for n, h in values.items()])


def with_share_of_total(df: DataFrame, value: str, partition_by: Sequence[str], name: str,
                        denominator: str | None = None, exclude: Column | None = None) -> DataFrame:
    """Add ``name`` = ``value`` / total of ``denominator`` per ``partition_by``, via an aggregate and a join.

    Use this form when the partitions are few and large (a share across all
    keys of a month, or of the whole result): the totals are a small
    aggregate joined back (broadcast when small), so no single task has to
    hold a whole partition as a window would.  Partition values match
    null-safely, so total rows with null keys find their own totals.
    """
    den = F.col(denominator or value)
    if exclude is not None:
        den = F.when(~exclude, den)
    tot = f"_total_{name}"
    if not partition_by:
        total = df.agg(F.sum(den)).scalar()
        return df.withColumn(name, F.try_divide(F.col(value), total))
    totals = df.groupBy(*[F.col(c).alias(f"_p_{c}") for c in partition_by]).agg(F.sum(den).alias(tot))
    cond = None
    for c in partition_by:
        eq = df[c].eqNullSafe(totals[f"_p_{c}"])
        cond = eq if cond is None else cond & eq
    out = df.join(totals, cond, "left")
    return (out.withColumn(name, F.try_divide(F.col(value), F.col(tot)))
            .drop(tot, *[f"_p_{c}" for c in partition_by]))

"""Measured-versus-control aggregation: the core of every uplift report.

The baseline ("benchmark") of a seller is its control arm.  For any
grouping keys, the measured population is every arm of the seller's product
(control included) and the control population is the control arm alone.

Plan shape, chosen for scale:

1. lines are pre-aggregated to ``(seller_id, channel, *keys)``; Spark's partial
   aggregation means only per-task partial sums cross the shuffle, and the
   result is smaller than the log by orders of magnitude;
2. that small aggregate is joined to the sellers' arms (11 rows per seller),
   which also filters out channels that belong to no measured arm;
3. one conditional aggregate gives measured and control sums side by side
   (``sum(x)`` and ``sum(x) filter (control)``), so the control side needs no
   second scan and no self join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("revenue", "ad_requests", "imps")


def _sum(c: str | Column, name: str) -> Column:
    return F.sum(c).alias(name)


def channel_rollup(lines: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Pre-aggregate current lines to seller, channel and the report keys.

    Besides the measure sums it keeps ``n_rows``, the number of lines.
    """
    aggs = [_sum(m, m) for m in measures] + [F.count(F.lit(1)).alias("n_rows")]
    return lines.groupBy("seller_id", "channel", *keys).agg(*aggs)


def measured_and_control(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Aggregates of rolled-up lines joined to their arms: measured sums, control sums with suffix ``_bc``,
    ``n_rows`` of measured lines and ``has_control``."""
    return [*[_sum(m, m) for m in measures],
            *[_sum(F.when(F.col("is_control"), F.col(m)), f"{m}_bc") for m in measures],
            _sum("n_rows", "n_rows"), F.bool_or("is_control").alias("has_control")]


def measured_vs_control(rollup: DataFrame, arms: DataFrame, keys: Sequence[str],
                        measures: Sequence[str] = MEASURES, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Measured and control sums per ``(seller_id, *keys)``.

    ``arms`` holds ``(seller_id, channel, is_control)`` for every measured
    channel (see ``product_channels``).  The output has one row per seller and
    key with at least one measured row, the measured sums under the measure
    names, the control sums with suffix ``_bc`` (null without control rows),
    ``n_rows`` of measured lines and ``has_control``.  Columns of ``arms``
    beyond the join keys (such as ``arm`` or ``prefix``) may serve as keys.
    """
    joined = rollup.join(arms, ["seller_id", "channel"])
    return joined.groupBy("seller_id", *keys).agg(*measured_and_control(measures), *extra_aggs)


def uplift_table(lines: DataFrame, arms: DataFrame, keys: Sequence[str],
                 measures: Sequence[str] = MEASURES, require_control: bool = True) -> DataFrame:
    """Measured and control sums per seller and keys, from current clean lines.

    With ``require_control`` only keys having at least one control row remain,
    like an inner join of the measured aggregate to the control aggregate.
    """
    out = measured_vs_control(channel_rollup(lines, keys, measures), arms, keys, measures)
    if require_control:
        out = out.filter("has_control")
    return out

"""What moved a seller's revenue between two months: which sites, devices, countries and buyers, by volume or by price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.metrics import safe_div
from revlens.sources.auction_log import CURRENT_LINES_SQL, current_clean_lines
from revlens.sources.registry import registered
from revlens.sources.tables import Scope, Tables

DIMENSIONS = ("site", "device", "country", "buyer")


def revenue_change_drivers(lines: DataFrame, base_month: str, month: str) -> DataFrame:
    """Per seller, dimension and member (null is one too): revenue and impressions of both months, and the change in two parts.

    ``price_effect`` is what the later month's impressions earned beyond the base month's price, 0 without
    impressions in either month; ``volume_effect`` is the rest.  Over a dimension's members both add up
    to the seller's revenue change.
    """
    later = F.date_format("date", "yyyy-MM") == month
    sums = [F.coalesce(F.sum(F.when(in_month, F.col(m))), F.lit(0)).alias(name)
            for in_month, prefix in ((~later, "base_"), (later, ""))
            for m, name in (("revenue", f"{prefix}revenue"), ("imps", f"{prefix}imps"))]
    sets = lines.groupingSets([["seller_id", d] for d in DIMENSIONS], "seller_id", *DIMENSIONS)
    own = [F.grouping(d) == 0 for d in DIMENSIONS]
    dimension = F.coalesce(*[F.when(o, F.lit(d)) for o, d in zip(own, DIMENSIONS)])
    cells = sets.agg(*sums, dimension.alias("dimension")).withColumn("member", F.coalesce(*DIMENSIONS))
    price = F.col("revenue") - safe_div(F.col("imps") * F.col("base_revenue"), "base_imps")
    cells = cells.withColumn("price_effect", F.when((F.col("base_imps") != 0) & (F.col("imps") != 0), price).otherwise(0.0))
    return cells.select("seller_id", "dimension", "member", "base_revenue", "revenue", "base_imps", "imps",
                        (F.col("revenue") - F.col("base_revenue") - F.col("price_effect")).alias("volume_effect"), "price_effect")


def run_revenue_change_drivers(spark: SparkSession, root: str, month: str = "2024-03", base_month: str = "2024-02") -> DataFrame:
    """Drivers of each registered seller's revenue change from ``base_month`` to ``month`` (yyyy-MM)."""
    t = Tables(spark, root)
    chosen = Scope.of_month(base_month).of(t.auction_rows).union(Scope.of_month(month).of(t.auction_rows))
    lines = current_clean_lines(registered(chosen, t.sellers),
                                ("seller_id", "date", *DIMENSIONS, "imps", "ad_e_cpm", "estimated_revenue"))
    return revenue_change_drivers(lines, base_month, month)


# Checking SQL (DuckDB)
REVENUE_CHANGE_DRIVERS_SQL = "WITH " + CURRENT_LINES_SQL + """,
u AS (
    SELECT seller_id, d.dimension, date >= DATE '2024-03-01' AS later, revenue, imps,
           CASE d.dimension WHEN 'site' THEN site WHEN 'device' THEN device WHEN 'country' THEN country ELSE buyer END AS member
    FROM lines, (SELECT unnest(['site', 'device', 'country', 'buyer']) AS dimension) d
    WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31' AND seller_id IN (SELECT seller_id FROM sellers)),
g AS (
    SELECT seller_id, dimension, member, coalesce(sum(revenue) FILTER (WHERE NOT later), 0) AS r0,
           coalesce(sum(revenue) FILTER (WHERE later), 0) AS r1,
           coalesce(sum(imps) FILTER (WHERE NOT later), 0)::BIGINT AS i0, coalesce(sum(imps) FILTER (WHERE later), 0)::BIGINT AS i1
    FROM u GROUP BY ALL),
p AS (SELECT *, CASE WHEN i0 = 0 OR i1 = 0 THEN 0 ELSE r1 - i1 * r0 / i0 END AS price FROM g)
SELECT seller_id, dimension, member, r0 AS base_revenue, r1 AS revenue, i0 AS base_imps, i1 AS imps,
       r1 - r0 - price AS volume_effect, price AS price_effect
FROM p"""

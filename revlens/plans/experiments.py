"""Experiment arms against the control arm: which one to roll out, and whether the control arm is a fair one.

Revenue per thousand requests swings from day to day, so arms are compared day by day with the control arm
of the same day.  The test is sequential: a report may be read every day of an experiment, and an arm
without a gain still has at most the stated chance of ever being recommended.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.metrics import rpm, safe_div
from revlens.operators.benchmark import channel_rollup, measured_vs_control
from revlens.plans.uplift import MEASURED_LINES_SQL, UpliftInputs
from revlens.sources.tables import EVERYTHING, Scope

# Arms that may be rolled out; "opt" already is.
CANDIDATES = tuple(f"ex{i}" for i in range(9))
ERROR_RATE = 0.05
# The bound is tightest around this many days; the normal approximation needs the least number.
TYPICAL_DAYS = 60
LEAST_DAYS = 14
# A gain must still show in the latest days, or it didn't last.
RECENT_DAYS = 28


def bound_width(days: Column, deviation: Column, error_rate: float, typical_days: int = TYPICAL_DAYS) -> Column:
    """How far the mean of ``days`` differences may lie above the truth at any time, but for ``error_rate``.

    One-sided asymptotic confidence sequence with a normal mixture over the size of the effect.
    """
    spread = (-2 * math.log(error_rate) + math.log(-2 * math.log(error_rate)) + 1) / typical_days
    scale = days * F.lit(spread) + 1
    return deviation * F.sqrt(2 * scale / (days * days * F.lit(spread)) * F.log(1 + F.sqrt(scale) / F.lit(2 * error_rate)))


def daily_gains(rollup: DataFrame, arms: DataFrame) -> DataFrame:
    """Per seller, candidate arm and day, revenue per thousand requests above that of the control arm on the same day."""
    per_arm = (rollup.join(arms, ["seller_id", "channel"]).groupBy("seller_id", "date", "arm", "is_control")
               .agg(F.sum("revenue").alias("revenue"), F.sum("ad_requests").alias("ad_requests")))
    control = F.max(F.when(F.col("is_control"), rpm())).over(Window.partitionBy("seller_id", "date"))
    return (per_arm.withColumn("gain", rpm() - control).filter(F.col("arm").isin(*CANDIDATES) & F.col("gain").isNotNull())
            .select("seller_id", "arm", "date", "gain", "ad_requests"))


def arm_recommendation(lines: DataFrame, arms: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Per seller with measured lines, the arm with the largest assured gain; null while none stands out from noise.

    ``gain`` is its mean daily gain in revenue per thousand requests over the control arm and ``assured_gain``
    the part that noise doesn't explain; ``days`` counts the days compared and ``n_tested`` the arms with
    enough of them.  ``revenue_a_day`` is what the gain is worth on all of the seller's measured requests.
    The chance to recommend any arm of a seller without a gain is at most ``error_rate``.
    """
    rollup = channel_rollup(lines, ["date"])
    gains = daily_gains(rollup, arms)
    latest = F.max("date").over(Window.partitionBy("seller_id", "arm"))
    recent = F.when(F.col("date") > F.date_sub("latest", RECENT_DAYS), F.col("gain"))
    tested = (gains.withColumn("latest", latest).groupBy("seller_id", "arm")
              .agg(F.count("gain").alias("days"), F.avg("gain").alias("gain"), F.stddev_samp("gain").alias("deviation"),
                   F.avg(recent).alias("recent_gain"))
              .filter(F.col("days") >= LEAST_DAYS)
              .withColumn("assured_gain", F.col("gain") - bound_width(F.col("days"), F.col("deviation"), error_rate / len(CANDIDATES))))
    good = (F.col("assured_gain") > 0) & (F.col("recent_gain") > 0)
    best = F.max(F.when(good, F.struct("assured_gain", "arm", "gain", "days"))).alias("best")
    choice = tested.groupBy("seller_id").agg(best, F.count(F.lit(1)).alias("n_tested"))
    traffic = measured_vs_control(rollup, arms, []).join(
        rollup.groupBy("seller_id").agg(F.count_distinct("date").alias("n_days")), "seller_id")
    return traffic.join(choice, "seller_id", "left").select(
        "seller_id", "best.arm", "best.gain", "best.assured_gain", "best.days",
        F.coalesce("n_tested", F.lit(0)).alias("n_tested"),
        (F.col("best.gain") * safe_div("ad_requests", "n_days") / 1000).alias("revenue_a_day"))


def run_arm_recommendation(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    """The experiment arm to roll out next for each registered seller, if any."""
    i = UpliftInputs(spark, root, scope=scope)
    return arm_recommendation(i.lines, i.arms)


# ------------------------------------------------------------ fairness of the control arm

CELL = ("device", "country")


def control_arm_fairness(lines: DataFrame, arms: DataFrame) -> DataFrame:
    """Per seller with measured lines, how the control arm's traffic mix differs and what uplift is left once it is matched.

    Cells are pairs of device and country.  ``mix_distance`` is 0 for equal mixes and 1 for mixes with nothing in
    common.  ``matched_uplift_perc`` holds each cell against the control lines of the same cell; ``coverage``
    is the share of requests in cells that have them.
    """
    cells = measured_vs_control(channel_rollup(lines, CELL), arms, CELL)
    seller = Window.partitionBy("seller_id")

    def part(requests: str) -> Column:
        whole = F.sum(requests).over(seller)
        return F.when(whole != 0, F.coalesce(requests, F.lit(0)) / whole)

    matched = (F.col("ad_requests_bc") > 0) & F.col("revenue_bc").isNotNull()
    expected = safe_div(F.col("ad_requests") * F.col("revenue_bc"), "ad_requests_bc")
    sums = (cells.withColumn("apart", F.abs(part("ad_requests") - part("ad_requests_bc"))).groupBy("seller_id")
            .agg((F.sum("apart") / 2).alias("mix_distance"),
                 *[F.sum(m).alias(m) for m in ("revenue", "ad_requests", "revenue_bc", "ad_requests_bc")],
                 F.sum(F.when(matched, F.col("ad_requests"))).alias("matched_requests"), F.count_if(matched).alias("n_matched"),
                 F.sum(F.when(matched, F.col("revenue"))).alias("matched_revenue"),
                 F.sum(F.when(matched, expected)).alias("matched_expected")))
    coverage = F.when(F.col("n_matched") == 0, 0.0).otherwise(safe_div("matched_requests", "ad_requests"))
    return sums.select("seller_id", "mix_distance", coverage.alias("coverage"),
                       (safe_div(F.col("revenue") * F.col("ad_requests_bc"), F.col("revenue_bc") * F.col("ad_requests")) - 1).alias("uplift_perc"),
                       (safe_div("matched_revenue", "matched_expected") - 1).alias("matched_uplift_perc"))


def run_control_arm_fairness(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    """Whether each seller's control arm got the same kind of traffic as the measured arms."""
    i = UpliftInputs(spark, root, CELL, scope=scope)
    return control_arm_fairness(i.lines, i.arms)


# Checking SQL (DuckDB)
CONTROL_ARM_FAIRNESS_SQL = MEASURED_LINES_SQL + """,
c AS (
    SELECT seller_id, device, country, sum(revenue) AS R, sum(ad_requests) AS Q,
           sum(revenue) FILTER (WHERE is_control) AS Rb, sum(ad_requests) FILTER (WHERE is_control) AS Qb
    FROM m GROUP BY ALL),
t AS (SELECT seller_id, sum(R) AS tR, sum(Q) AS tQ, sum(Rb) AS tRb, sum(Qb) AS tQb FROM c GROUP BY ALL)
SELECT seller_id, sum(abs(coalesce(Q, 0) / nullif(tQ, 0) - coalesce(Qb, 0) / nullif(tQb, 0))) / 2 AS mix_distance,
       CASE WHEN count(*) FILTER (WHERE Qb > 0 AND Rb IS NOT NULL) = 0 THEN 0
            ELSE sum(Q) FILTER (WHERE Qb > 0 AND Rb IS NOT NULL) / nullif(any_value(tQ), 0) END AS coverage,
       any_value(tR * tQb / nullif(tRb * tQ, 0) - 1) AS uplift_perc,
       sum(R) FILTER (WHERE Qb > 0 AND Rb IS NOT NULL)
           / nullif(sum(Q * Rb / Qb) FILTER (WHERE Qb > 0 AND Rb IS NOT NULL), 0) - 1 AS matched_uplift_perc
FROM c JOIN t USING (seller_id) GROUP BY seller_id"""

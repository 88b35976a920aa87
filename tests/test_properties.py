"""Laws the reports must keep, checked on the regular and the odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from views import data_dir
from revlens.functions.metrics import derived
from revlens.operators.aggregate import with_margins
from revlens.operators.benchmark import channel_rollup
from revlens.operators.summarize import benchmark_join
from revlens.plans import market as M
from revlens.plans import reporting as R
from revlens.plans import uplift as U
from revlens.sources.market import drop_incomplete
from revlens.sources.registry import product_channels
from revlens.sources.tables import EVERYTHING, Tables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_shares_add_to_one(spark, scale):
    df = R.run_device_share_of_day(spark, data_dir(scale))
    sums = df.groupBy("seller_id", "date").agg(F.sum("share").alias("s"), F.sum("revenue").alias("r"))
    bad = sums.filter((F.col("r") != 0) & (F.abs(F.col("s") - 1) > 1e-9)).count()
    assert bad == 0


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_is_baseline_plus_uplift(spark, scale):
    for r in U.run_uplift_daily(spark, data_dir(scale)).collect():
        if r["revenue"] is not None and r["baseline_revenue"] is not None:
            assert math.isclose(r["revenue"], r["baseline_revenue"] + r["uplift_cur"], rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_labelling_keeps_rows_and_sums(spark, scale):
    t = Tables(spark, data_dir(scale))
    before = drop_incomplete(t.market_rows).groupBy("version").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_resold").alias("r"))
    after = M.label_dimensions(t.market_rows, t.label_maps).groupBy("version").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_resold").alias("r"))
    b = {r["version"]: (r["n"], r["r"]) for r in before.collect()}
    a = {r["version"]: (r["n"], r["r"]) for r in after.collect()}
    assert b.keys() == a.keys()
    for v in b:
        assert b[v][0] == a[v][0] and math.isclose(b[v][1], a[v][1], rel_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_fused_uplift_equals_joined_uplift(spark, scale):
    i = U.UpliftInputs(spark, data_dir(scale))
    fused = {(r["seller_id"], r["date"]): r["uplift_cur"] for r in U.uplift_daily(i.lines, i.arms).collect()}
    rollup = channel_rollup(i.lines, ["date"]).join(i.arms, ["seller_id", "channel"])
    measured = rollup.groupBy("seller_id", "date").agg(*[F.sum(m).alias(m) for m in ["revenue", "ad_requests"]])
    control = (rollup.filter("is_control").groupBy("seller_id", "date")
               .agg(*[F.sum(m).alias(m) for m in ["revenue", "ad_requests"]]))
    joined = benchmark_join(measured, control, ["seller_id", "date"], ["revenue", "ad_requests"])
    got = {(r["seller_id"], r["date"]): r["uplift_cur"] for r in joined.select("seller_id", "date", derived("uplift_cur")).collect()}
    assert fused.keys() == got.keys()
    for k in fused:
        a, b = fused[k], got[k]
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_all_sellers_equal_separate_runs(spark, sf001):
    t = Tables(spark, sf001)
    i = U.UpliftInputs(spark, sf001)
    every = U.uplift_daily(i.lines, i.arms)
    for sid in [r[0] for r in t.sellers.select("seller_id").orderBy("seller_id").limit(3).collect()]:
        one_sellers = t.sellers.filter(F.col("seller_id") == sid)
        alone = U.uplift_daily(i.lines.filter(F.col("seller_id") == sid), product_channels(one_sellers, t.products))
        a = sorted(tuple(r) for r in alone.collect())
        b = sorted(tuple(r) for r in every.filter(F.col("seller_id") == sid).collect())
        assert a == b


def test_margins_equal_sums_of_cells(spark, sf001):
    lines = R._lines(spark, sf001, EVERYTHING, "seller_id", "date", "device", "imps", "ad_e_cpm", "estimated_revenue")
    m = with_margins(lines.withColumn("month", F.date_format("date", "yyyy-MM")), ["device"], ["month"],
                     {"revenue": "sum"}).collect()
    cells = sum(r["revenue"] or 0 for r in m if not r["key_total"] and not r["group_total"])
    grand = [r["revenue"] for r in m if r["key_total"] and r["group_total"]]
    assert len(grand) == 1 and math.isclose(cells, grand[0], rel_tol=1e-9)
    by_month = {}
    for r in m:
        if not r["key_total"] and not r["group_total"]:
            by_month[r["month"]] = by_month.get(r["month"], 0) + (r["revenue"] or 0)
    for r in m:
        if r["key_total"] and not r["group_total"]:
            assert math.isclose(by_month[r["month"]], r["revenue"], rel_tol=1e-9)

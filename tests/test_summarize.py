"""The report-element pipeline on hand-computed cases (market figures and segments)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.functions.metrics import cpm
from revlens.operators.compare import segment_vs_all
from revlens.operators.summarize import (
    benchmark_join, kpi_extract, limit_rows, sort_rows, summarize, top_k, union_by_name,
)

# Made-up market rows: two months, three sales channels, one brand labelled Unknown.
MARKET = [
    ("2024-04", "Deal", "A", "X", 100.0, 100.0, 20000),
    ("2024-04", "Open", "B", "Y", 300.0, 0.0, 180000),
    ("2024-05", "Deal", "A", "X", 150.0, 150.0, 25000),
    ("2024-05", "Deal", "Unknown", "Y", 50.0, 50.0, 15000),
    ("2024-05", "Open", "B", "Y", 250.0, 0.0, 150000),
    ("2024-05", "Direct", "C", "X", 50.0, 0.0, 10000),
]
SCHEMA = ("month string, sales_channel string, brand string, buyer string, revenue_resold double, "
          "revenue_deal double, imps_resold bigint")


@pytest.fixture(scope="module")
def market(spark):
    return spark.createDataFrame(MARKET, SCHEMA)


def test_market_figures_with_margins_shares_and_evolution(market):
    t = summarize(
        market, keys=["sales_channel"], groups=["month"],
        values={"revenue_resold": "sum", "revenue_deal": "sum", "imps_resold": "sum"},
        derived={"cpm_resold": cpm("revenue_resold", "imps_resold")}, margins=True,
        shares=[("revenue_resold", "keys", None)],
        evolutions=[("revenue_resold", "2024-04"), ("imps_resold", "2024-04"), ("cpm_resold", "2024-04"),
                    ("revenue_deal", "2024-04")])
    may = {(r["sales_channel"], r["key_total"]): r for r in t.filter("month = '2024-05'").collect()}
    deal, direct, open_, total = may[("Deal", False)], may[("Direct", False)], may[("Open", False)], may[(None, True)]
    assert (deal["revenue_resold"], deal["cpm_resold"], deal["revenue_resold_evolution"]) == (200, 5, 1)
    assert deal["imps_resold_evolution"] == 1 and deal["cpm_resold_evolution"] == 0 and deal["revenue_deal_evolution"] == 1
    assert direct["revenue_resold_evolution"] is None and direct["cpm_resold_evolution"] is None
    assert round(open_["cpm_resold"], 6) == 1.666667 and round(open_["revenue_resold_evolution"], 6) == -0.166667
    assert open_["revenue_deal_evolution"] is None
    assert (total["revenue_resold"], total["cpm_resold"], total["revenue_resold_evolution"]) == (500, 2.5, 0.25)
    assert total["imps_resold_evolution"] == 0 and total["cpm_resold_evolution"] == 0.25
    assert [deal["revenue_resold_share_of_voice"], direct["revenue_resold_share_of_voice"],
            open_["revenue_resold_share_of_voice"], total["revenue_resold_share_of_voice"]] == [0.4, 0.1, 0.5, 1]


def test_share_across_groups(market):
    t = summarize(market, keys=["sales_channel"], groups=["month"], values={"revenue_resold": "sum"},
                  margins=True, shares=[("revenue_resold", "groups", None)])
    may = {(r["sales_channel"], r["key_total"]): r["revenue_resold_share_of_voice"]
           for r in t.filter("month = '2024-05'").collect()}
    assert round(may[("Deal", False)], 6) == 0.666667 and may[("Direct", False)] == 1
    assert round(may[("Open", False)], 6) == 0.454545 and round(may[(None, True)], 6) == 0.555556


def test_segments_of_brands(market):
    may = market.filter("month = '2024-05'")
    each = {r["segment"]: r["revenue_resold"] for r in
            segment_vs_all(may, [], "brand", ["A", "C"], {"revenue_resold": "sum"}).collect()}
    assert each == {"A": 150, "C": 50, "ALL": 500}
    merged = {r["segment"]: r["revenue_resold"] for r in
              segment_vs_all(may, [], "brand", ["A", "C"], {"revenue_resold": "sum"}, merged_label="A+C").collect()}
    assert merged == {"A+C": 200, "ALL": 500}


def test_filters_sort_limit_and_top_k(market):
    t = summarize(market, keys=["brand"], values={"revenue_deal": "sum", "revenue_resold": "sum"},
                  pre_filter="month = '2024-05'", shares=[("revenue_deal", "keys", "revenue_resold")],
                  post_filter="brand != 'Unknown'", sort=["revenue_deal_share_of_voice"], ascending=False,
                  limit=5)
    got = [(r["brand"], r["revenue_deal_share_of_voice"]) for r in t.collect()]
    assert got == [("A", 0.3), ("B", 0.0), ("C", 0.0)]
    assert limit_rows(t, 0).count() == 0 and limit_rows(t, -1).count() == 3
    top = top_k(market.filter("month = '2024-05'"), 2, "revenue_resold", tie_keys=["brand"]).collect()
    assert [r["brand"] for r in top] == ["B", "A"] and [r["rank"] for r in top] == [1, 2]
    by_month = top_k(market, 1, "revenue_resold", partition_by=["month"]).collect()
    assert sorted((r["month"], r["brand"]) for r in by_month) == [("2024-04", "B"), ("2024-05", "B")]


def test_sort_puts_totals_last_and_nulls_last(spark):
    df = spark.createDataFrame([(None, 1.0, False), ("a", None, False), ("b", 2.0, False), (None, 9.0, True)],
                               "k string, v double, key_total boolean")
    got = [(r["k"], r["v"]) for r in sort_rows(df, ["v"], False, ["k"], ["key_total"]).collect()]
    assert got == [("b", 2.0), (None, 1.0), ("a", None), (None, 9.0)]


def test_union_join_and_kpi_cells(spark, market):
    a = market.select("month", "revenue_resold")
    b = market.select("month", "imps_resold")
    assert union_by_name(a, b).count() == 12
    agg = market.groupBy("month").agg(F.sum("revenue_resold").alias("revenue_resold"))
    ctrl = market.filter("sales_channel = 'Deal'").groupBy("month").agg(F.sum("revenue_resold").alias("revenue_resold"))
    j = {r["month"]: r["revenue_resold_bc"] for r in benchmark_join(agg, ctrl, ["month"], ["revenue_resold"]).collect()}
    assert j == {"2024-04": 100, "2024-05": 200}
    total = market.agg(F.sum("revenue_resold").alias("revenue_resold"))
    single = benchmark_join(agg, total, [], ["revenue_resold"]).collect()
    assert {r["revenue_resold_bc"] for r in single} == {900}
    cells = kpi_extract(agg, [], {"may": ("revenue_resold", F.col("month") == "2024-05"),
                                  "june": ("revenue_resold", F.col("month") == "2024-06")}).collect()[0]
    assert cells["may"] == 500 and cells["june"] is None

"""No limit changes an answer: many stored filters, small distinct counts, long integers, early stops.  Rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from views import data_dir, duck

from revlens.operators.aggregate import pivot_metrics
from revlens.operators.filters import stored_filter_condition
from revlens.plans import market
from revlens.plans.reporting import approx_distinct_sites, top_sites


def test_each_row_meets_its_own_stored_filter(spark):
    texts = [f"v > {i}" for i in range(40)] + ["v IS NULL", "device = 'tv'", None, " "]
    rows = spark.createDataFrame([(i, t, v, "tv" if v == 5 else None) for i, t in enumerate(texts) for v in (5, 20, None)],
                                 "i int, f string, v int, device string")
    got = {(r["i"], r["v"]) for r in rows.filter(stored_filter_condition(rows, "f")).collect()}
    want = {(i, v) for i in range(40) for v in (5, 20) if v > i} | {(40, None), (41, 5)} | {(i, v) for i in (42, 43) for v in (5, 20, None)}
    assert got == want


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(0, 5000 * 10).select(
        F.format_string("s%d", F.floor(F.col("id") / 10)).alias("seller_id"), F.lit("2024-01-01").cast("date").alias("date"),
        F.format_string("site %d", F.pmod("id", 1 + F.pmod(F.floor(F.col("id") / 10), F.lit(10))) + F.col("id") * 0).alias("site"),
        F.lit("f").alias("source_file"), F.lit(1).cast("long").alias("delivery_id"), F.lit("2024-01-02").cast("timestamp").alias("loaded_at"))
    exact = rows.groupBy("seller_id").agg(F.count_distinct("site").alias("n"))
    assert approx_distinct_sites(rows).join(exact, "seller_id").where("sites <> n").count() == 0


def test_pivot_applies_a_function_to_each_cell(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "y", 5)], "k string, g string, v long")
    got = pivot_metrics(rows, ["k"], "g", ["x", "y"], {"v": F.sum}).first()
    assert (got["v_x"], got["v_y"]) == (1, 5)


def test_top_sites_share_counts_every_site(spark):
    lines = spark.createDataFrame([("s", f"site{i}", float(i)) for i in range(1, 5)] + [("s", None, 10.0)], "seller_id string, site string, revenue double")
    got = [(r["rank"], r["site"], r["share"]) for r in top_sites(lines, 2).orderBy("rank").collect()]
    assert got == [(1, "site4", 0.2), (2, "site3", 0.15)]



@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chosen_buyers_next_to_all(spark, scale):
    root = data_dir(scale)
    assert_same(market.run_buyer_segment_vs_all(spark, root), duck(root), market.BUYER_SEGMENT_VS_ALL_SQL)

"""Report tables over the current auction log against their DuckDB statements."""

from __future__ import annotations

import math

import pytest

from compare import assert_same
from views import data_dir, duck
from revlens.plans import reporting as R
from revlens.sources import auction_log as A
from revlens.sources import registry as G
from revlens.sources.tables import Tables

CASES = [
    (R.run_channel_daily_metrics, R.CHANNEL_DAILY_METRICS_SQL),
    (R.run_revenue_repair_audit, R.REVENUE_REPAIR_AUDIT_SQL),
    (R.run_orphan_sellers, R.ORPHAN_SELLERS_SQL),
    (R.run_segment_vs_all, R.SEGMENT_VS_ALL_SQL),
    (R.run_segment_group_vs_all, R.SEGMENT_GROUP_VS_ALL_SQL),
    (R.run_segment_vs_all_wide, R.SEGMENT_VS_ALL_WIDE_SQL),
    (R.run_buyer_filter_contains, R.BUYER_FILTER_CONTAINS_SQL),
    (R.run_include_exclude_filter, R.INCLUDE_EXCLUDE_FILTER_SQL),
    (R.run_device_pivot_row, R.DEVICE_PIVOT_ROW_SQL),
    (R.run_weekly_reaggregate, R.WEEKLY_REAGGREGATE_SQL),
    (R.run_device_share_of_day, R.DEVICE_SHARE_OF_DAY_SQL),
    (R.run_buyer_revenue_mix, R.BUYER_REVENUE_MIX_SQL),
    (R.run_top_sites, R.TOP_SITES_SQL),
    (R.run_custom_metric, R.CUSTOM_METRIC_SQL),
    (R.run_revenue_anomalies, R.REVENUE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, run, sql, scale):
    root = data_dir(scale)
    assert_same(run(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registry_and_curated_log(spark, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    con = duck(root)
    assert_same(A.curate_auction_log(t.auction_rows), con, A.CURATED_AUCTION_LOG_SQL)
    assert_same(G.seller_registry(t.sellers, t.products), con, G.SELLER_REGISTRY_SQL)
    assert_same(G.product_channels(t.sellers, t.products), con, G.PRODUCT_CHANNELS_SQL)
    assert_same(G.report_recipients(t.sellers), con, G.REPORT_RECIPIENTS_SQL)


def test_custom_filter_matches_row_by_row_evaluation(spark, sf001):
    """Each seller's stored filter, evaluated by Spark SQL per seller, gives the same sums."""
    t = Tables(spark, sf001)
    got = {r["seller_id"]: r for r in R.run_custom_filter_revenue(spark, sf001).collect()}
    lines = A.current_clean_lines(t.auction_rows)
    lines.createOrReplaceTempView("check_lines")
    for s in t.sellers.collect():
        where = s["custom_filter"] if s["custom_filter"] and s["custom_filter"].strip() else "true"
        want = spark.sql(
            f"SELECT sum(revenue) r, sum(ad_requests) q, count(*) n FROM check_lines "
            f"WHERE seller_id = '{s['seller_id']}' AND coalesce(({where}), false)").collect()[0]
        n_all = spark.sql(f"SELECT count(*) FROM check_lines WHERE seller_id = '{s['seller_id']}'").collect()[0][0]
        if n_all == 0:
            assert s["seller_id"] not in got
            continue
        g = got[s["seller_id"]]
        assert g["n_all"] == n_all and g["n_kept"] == want["n"]
        assert g["ad_requests"] == want["q"]
        assert (g["revenue"] is None and want["r"] is None) or math.isclose(g["revenue"], want["r"], rel_tol=1e-9)


def test_approximations_stay_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        "WITH " + A.CURRENT_LINES_SQL + " SELECT seller_id, strftime(date, '%Y-%m'), "
        "count(DISTINCT site) FROM cur GROUP BY ALL").fetchall())
    got = R.run_approx_distinct_sites(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["seller_id"], r["month"])]
        assert r["sites"] == e if e <= 10 else abs(r["sites"] - e) <= 0.05 * e
    values = {}
    for sid, v in con.execute("WITH " + A.CURRENT_LINES_SQL + " SELECT seller_id, 1000 * revenue / ad_requests "
                              "FROM lines WHERE ad_requests > 0 AND revenue IS NOT NULL").fetchall():
        values.setdefault(sid, []).append(v)
    for r in R.run_approx_rpm_quantiles(spark, sf001).collect():
        vs = sorted(values[r["seller_id"]])
        n = len(vs)
        assert r["n_values"] == n
        for q, got_v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if math.isclose(v, got_v, rel_tol=1e-12)]
            assert any(abs(rk - target) <= 0.01 * n + 1e-9 for rk in ranks)

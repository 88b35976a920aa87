"""Market reports against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from views import data_dir, duck
from revlens.plans import market as M

CASES = [
    (M.run_label_dictionary, M.LABEL_DICTIONARY_SQL),
    (M.run_label_conflicts, M.LABEL_CONFLICTS_SQL),
    (M.run_program_version, M.PROGRAM_VERSION_SQL),
    (M.run_report_period_labels, M.REPORT_PERIOD_LABELS_SQL),
    (M.run_label_dimensions, M.LABEL_DIMENSIONS_SQL),
    (M.run_curate_market_month, M.CURATE_MARKET_MONTH_SQL),
    (M.run_unlabelled_ids, M.UNLABELLED_IDS_SQL),
    (M.run_brand_share_by_month, M.BRAND_SHARE_BY_MONTH_SQL),
    (M.run_market_version_diff, M.MARKET_VERSION_DIFF_SQL),
    (M.run_market_row_audit, M.MARKET_ROW_AUDIT_SQL),
    (M.run_market_figures, M.MARKET_FIGURES_SQL),
    (M.run_top_brands_by_deal_share, M.TOP_BRANDS_BY_DEAL_SHARE_SQL),
    (M.run_top_buyers_by_deal_share, M.TOP_BUYERS_BY_DEAL_SHARE_SQL),
    (M.run_period_summary, M.PERIOD_SUMMARY_SQL),
    (M.run_market_margins_pivot, M.MARKET_MARGINS_PIVOT_SQL),
    (M.run_market_newsletter_tables, M.MARKET_NEWSLETTER_TABLES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, run, sql, scale):
    root = data_dir(scale)
    assert_same(run(spark, root), duck(root), sql)


def test_approx_distinct_brands_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute("""
        SELECT r.program_id, strftime(r.day, '%Y-%m'), count(DISTINCT brand_id), count(*)
        FROM market_rows r JOIN programs p USING (program_id)
        WHERE r.version = p.first_version_id + 12 * (year(r.day) - year(p.first_version_date))
                          + month(r.day) - month(p.first_version_date)
        GROUP BY ALL""").fetchall()}
    got = M.run_approx_distinct_brands(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        brands, n = exact[(r["program_id"], r["month"])]
        assert r["n_rows"] == n
        assert r["brands"] == brands if brands <= 10 else abs(r["brands"] - brands) <= 0.05 * brands


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_brand_month_comparison(spark, scale):
    root = data_dir(scale)
    assert_same(M.run_brand_month_comparison(spark, root), duck(root), M.BRAND_MONTH_COMPARISON_SQL)

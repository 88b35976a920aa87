"""Uplift reports against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from views import duck
from revlens.plans import uplift as U

CASES = [
    (U.run_uplift_summary, U.UPLIFT_SUMMARY_SQL),
    (U.run_uplift_daily, U.UPLIFT_DAILY_SQL),
    (U.run_uplift_by_product, U.UPLIFT_BY_PRODUCT_SQL),
    (U.run_uplift_daily_pooled, U.UPLIFT_DAILY_POOLED_SQL),
    (U.run_uplift_by_arm, U.UPLIFT_BY_ARM_SQL),
    (U.run_uplift_by_device, U.UPLIFT_BY_DEVICE_SQL),
    (U.run_uplift_by_country, U.UPLIFT_BY_COUNTRY_SQL),
    (U.run_uplift_weekly, U.UPLIFT_WEEKLY_SQL),
    (U.run_seller_month_summary, U.SELLER_MONTH_SUMMARY_SQL),
    (U.run_control_gaps, U.CONTROL_GAPS_SQL),
    (U.run_all_sellers_report_tables, U.ALL_SELLERS_REPORT_TABLES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, run, sql, scale):
    from views import data_dir
    root = data_dir(scale)
    assert_same(run(spark, root), duck(root), sql)


@pytest.mark.parametrize("run,sql", [(U.run_kpi_messages, U.KPI_MESSAGES_SQL),
                                     (U.run_format_report_table, U.FORMAT_REPORT_TABLE_SQL)],
                         ids=["kpi_messages", "format_report_table"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_formatted_outputs_match_sql(spark, run, sql, scale):
    from compare import assert_same_formatted
    from views import data_dir
    root = data_dir(scale)
    assert_same_formatted(run(spark, root), duck(root), sql)


def test_money_and_percent_formats(spark):
    from pyspark.sql import functions as F
    from revlens.functions import formatting as fmt
    df = spark.createDataFrame([(1234567.125, -5.0, 0.1234, 1234567), (None, 0.0, None, None)],
                               "a double, b double, p double, n bigint")
    got = df.select(fmt.money("a", F.lit("$")).alias("a"), fmt.money("b", F.lit("€")).alias("b"),
                    fmt.percent("p").alias("p"), fmt.count("n").alias("n")).collect()
    assert tuple(got[0]) == ("$1,234,567.12", "€-5.00", "12.3%", "1,234,567")
    assert tuple(got[1]) == ("", "€0.00", "", "")


def test_fixture_uplift_values(spark):
    """A hand-computed seller: repair below 60, zero control denominators, days without control.

    The rows are made up for the test.
    """
    from revlens.functions.metrics import repaired_revenue
    from pyspark.sql import functions as F
    rows = [
        ("s", "2024-03-01", "ad_opt", 80000, 40000, 2.50, 100.00),
        ("s", "2024-03-01", "ad_ex0", 10000, 4001, 2.50, 10.00),
        ("s", "2024-03-01", "ad_bc", 10000, 5000, 2.00, 10.00),
        ("s", "2024-03-01", "ada_opt", 5000, 1000, 1.00, 1.00),
        ("s", "2024-03-02", "ad_opt", 50000, 20001, 3.00, 60.00),
        ("s", "2024-03-02", "ad_bc", 10000, 5000, 3.00, 15.00),
        ("s", "2024-03-03", "ad_opt", 20000, 10000, 2.00, 20.00),
        ("s", "2024-03-05", "ad_opt", 1000, 500, 2.00, 1.00),
        ("s", "2024-03-05", "ad_bc", 1000, 0, 0.00, 0.00),
    ]
    lines = (spark.createDataFrame(rows, "seller_id string, d string, channel string, ad_requests bigint, "
                                         "imps bigint, ad_e_cpm double, estimated_revenue double")
             .withColumn("date", F.to_date("d")).withColumn("revenue", repaired_revenue()))
    from revlens.sources.tables import SCHEMAS
    sellers = spark.createDataFrame([("s", None, "tam", None, None, None, None, None)], SCHEMAS["sellers"])
    products = spark.createDataFrame([("display", "ad", "Display")], SCHEMAS["products"])
    from revlens.sources.registry import product_channels
    daily = {r["date"].isoformat(): r for r in U.uplift_daily(lines, product_channels(sellers, products)).collect()}
    assert sorted(daily) == ["2024-03-01", "2024-03-02", "2024-03-05"]
    d1 = daily["2024-03-01"]
    assert round(d1["revenue"], 6) == 120.0025 and round(d1["uplift_perc"], 6) == 0.200025
    assert round(daily["2024-03-02"]["uplift_cur"], 6) == -15
    d5 = daily["2024-03-05"]
    assert d5["uplift_perc"] is None and d5["cpm_bc"] is None and d5["rpm_bc"] == 0
    period = U.uplift_summary(lines, sellers, products).collect()[0]
    assert round(period["revenue"], 6) == 216.0025 and round(period["uplift_cur"], 6) == -0.664167
    assert round(period["uplift_perc"], 6) == -0.003065


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_uplift_by_site(spark, scale):
    from views import data_dir
    root = data_dir(scale)
    assert_same(U.run_uplift_by_site(spark, root), duck(root), U.UPLIFT_BY_SITE_SQL)

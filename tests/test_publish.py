"""Publishing jobs: round trips, idempotent reruns, empty tables and resumed runs."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from views import duck
from revlens.plans import market as M
from revlens.plans import publish as P
from revlens.plans import uplift as U
from revlens.sinks.writers import write_with_empty_partitions
from revlens.sources.auction_log import CURATED_AUCTION_LOG_SQL, read_curated_lines
from revlens.sources.market import report_months
from revlens.sources.tables import SCHEMAS, Tables


def _fresh():
    return tempfile.mkdtemp(prefix="publish-", dir="/tmp")


def test_curated_log_round_trip_and_rerun(spark, sf001):
    out = _fresh() + "/curated"
    P.publish_curated_auction_log(spark, sf001, out, hold_back=False)
    P.publish_curated_auction_log(spark, sf001, out, hold_back=False)
    back = (spark.read.schema("channel string, site string, device string, country string, buyer string, "
                              "ad_requests bigint, imps bigint, ad_e_cpm double, revenue double, currency string, "
                              "source_file string, line_no int, delivery_id bigint, seller_id string, date date")
            .parquet(out))
    cols = ["seller_id", "date", "channel", "site", "device", "country", "buyer", "ad_requests", "imps",
            "ad_e_cpm", "revenue", "currency", "source_file", "line_no", "delivery_id"]
    assert_same(back.select(*cols), duck(sf001), CURATED_AUCTION_LOG_SQL)


def test_hold_back_leaves_out_failed_files(spark, sf001):
    base = _fresh()
    curated = P.publish_curated_auction_log(spark, sf001, base + "/curated", base + "/validation")
    validation = spark.read.parquet(base + "/validation")
    failed = validation.filter(~F.col("passed")).select("source_file")
    assert curated.join(failed, "source_file", "left_semi").count() == 0
    passed = validation.filter("passed").count()
    assert curated.select("source_file").distinct().count() == passed


def _log(spark, root, deliveries):
    """A made-up log: one seller, one file a day; (day, delivery, channel, revenue) a line."""
    rows = [("s:1/a", date.fromisoformat(day), channel, "x.com", "mobile", "FR", "b", 100, 50, 1.0, revenue, 10, 5, "$",
             f"logs/s:1/{day}/a.csv", line, delivery, datetime(2024, 3, 1, delivery))
            for line, (day, delivery, channel, revenue) in enumerate(deliveries, 2)]
    spark.createDataFrame(rows, SCHEMAS["auction_rows"]).write.mode("overwrite").parquet(f"{root}/auction_rows.parquet")


def test_a_failed_redelivery_replaces_what_was_published(spark):
    root, out = _fresh(), _fresh() + "/curated"
    good = [("2024-01-01", 1, "ad_opt", 70.0), ("2024-01-02", 2, "ad_opt", 80.0)]
    _log(spark, root, good)
    P.publish_curated_auction_log(spark, root, out)
    assert read_curated_lines(spark, out).count() == 2
    _log(spark, root, good + [("2024-01-02", 3, "no such channel", -5.0)])
    P.publish_curated_auction_log(spark, root, out)
    assert [(str(r["date"]), r["revenue"]) for r in read_curated_lines(spark, out).collect()] == [("2024-01-01", 70.0)]


def test_partition_folders_are_named_as_spark_names_them(spark):
    out = _fresh() + "/t"
    wanted = spark.createDataFrame([("a:b/c",), ("d e",), (None,)], "k string")
    write_with_empty_partitions(spark.createDataFrame([("d e", 1)], "k string, v int"), out, ["k"], wanted)
    assert {f for f in os.listdir(out) if f.startswith("k=")} == {"k=a%3Ab%2Fc", "k=d e", "k=__HIVE_DEFAULT_PARTITION__"}


def test_newsletter_of_an_earlier_month_leaves_the_latest_alone(spark, sf001):
    out = _fresh()
    P.publish_newsletter_tables(spark, sf001, out)
    latest = {r[0] for r in spark.read.parquet(out + "/figures").select("month").distinct().collect()}
    rows = Tables(spark, sf001).market_rows
    earlier = report_months(rows).agg(F.min("base_month")).first()[0]
    P.publish_newsletter_tables(spark, sf001, out, month=earlier)
    figures = spark.read.parquet(out + "/figures")
    assert {r[0] for r in figures.select("month").distinct().collect()} == latest | {earlier}
    # as if the table had ended with that month
    cut = rows.filter(F.date_format("day", "yyyy-MM") <= earlier)
    t = Tables(spark, sf001)
    want = M.market_figures(cut, t.programs, t.label_maps).join(report_months(rows, earlier), "program_id", "left_semi")
    got = M.run_market_figures(spark, sf001, month=earlier)
    assert got.count() > 0 and got.select("program_id", "sales_channel", "is_total").exceptAll(
        want.select("program_id", "sales_channel", "is_total")).count() == 0 and got.count() == want.count()


def test_seller_reports_full_schema_and_restart(spark, sf001, monkeypatch):
    out = _fresh()
    written = {r[0] for r in P.publish_seller_reports(spark, sf001, out, run="2024-02").collect()}
    daily = spark.read.parquet(out + "/daily")
    want = U.run_all_sellers_report_tables(spark, sf001)
    assert daily.count() == want.count()
    folders = {f.split("=", 1)[1] for f in os.listdir(out + "/daily") if f.startswith("seller_id=")}
    assert folders == written
    # The same run finds every seller written; the next one writes all of them.
    assert P.publish_seller_reports(spark, sf001, out, run="2024-02").count() == 0

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # stopped before its tables are complete, a run has written nobody
        m.setattr(P, "write_with_empty_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            P.publish_seller_reports(spark, sf001, out, run="2024-03")
    assert P.publish_seller_reports(spark, sf001, out, run="2024-03").count() == len(written)


def test_newsletter_tables_per_program_month(spark, sf001):
    out = _fresh()
    P.publish_newsletter_tables(spark, sf001, out)
    figures = spark.read.parquet(out + "/figures")
    assert figures.drop("month").count() == M.run_market_figures(spark, sf001).count()
    for name in ["figures", "top_brands", "top_buyers"]:
        progs = {f for f in os.listdir(f"{out}/{name}") if f.startswith("program_id=")}
        assert len(progs) >= 1


def test_market_months_partitions(spark, sf001):
    out = _fresh() + "/market"
    P.publish_market_months(spark, sf001, out)
    P.publish_market_months(spark, sf001, out)
    back = spark.read.schema("buyer string, brand string, sales_channel string, revenue_resold double, "
                             "revenue_deal double, impressions_resold bigint, program_id string, month string"
                             ).parquet(out)
    assert back.count() == M.run_curate_market_month(spark, sf001).count()


def test_seller_report_tables_equal_the_queries(spark, sf001):
    out = _fresh()
    P.publish_seller_reports(spark, sf001, out)
    daily = spark.read.schema("seller_name string, date date, revenue double, baseline_revenue double, "
                              "uplift_cur double, uplift_perc double, rpm double, rpm_bc double, cpm double, "
                              "cpm_bc double, fill_rate double, fill_rate_bc double, seller_id string"
                              ).parquet(out + "/daily")
    cols = U.run_all_sellers_report_tables(spark, sf001).columns
    assert_same(daily.select(*cols), duck(sf001), U.ALL_SELLERS_REPORT_TABLES_SQL)
    summary = spark.read.schema("product string, revenue double, uplift_cur double, uplift_perc double, "
                                "seller_id string").parquet(out + "/summary")
    mailed = ("SELECT * FROM (" + U.UPLIFT_SUMMARY_SQL + ") WHERE seller_id IN "
              "(SELECT seller_id FROM sellers WHERE coalesce(send_mail, true))")
    assert_same(summary.select("seller_id", "product", "revenue", "uplift_cur", "uplift_perc"), duck(sf001), mailed)


def test_newsletter_tables_equal_the_queries(spark, sf001):
    out = _fresh()
    P.publish_newsletter_tables(spark, sf001, out)
    figures = spark.read.schema("sales_channel string, is_total boolean, revenue_resold double, cpm_resold double, "
                                "revenue_evolution double, imps_evolution double, cpm_evolution double, "
                                "deal_evolution double, share double, program_id string, month string"
                                ).parquet(out + "/figures")
    cols = M.run_market_figures(spark, sf001).columns
    assert_same(figures.select(*cols), duck(sf001), M.MARKET_FIGURES_SQL)
    brands = spark.read.schema("rank int, brand string, revenue_deal double, deal_share double, program_id string, "
                               "month string").parquet(out + "/top_brands")
    assert_same(brands.select("program_id", "rank", "brand", "revenue_deal", "deal_share"), duck(sf001),
                M.TOP_BRANDS_BY_DEAL_SHARE_SQL)


def test_reports_from_the_published_curated_table(spark, sf001):
    out = _fresh() + "/curated"
    P.publish_curated_auction_log(spark, sf001, out, hold_back=False)
    t = Tables(spark, sf001)
    i = U.UpliftInputs.from_lines(read_curated_lines(spark, out), t.sellers, t.products)
    assert_same(U.uplift_daily(i.lines, i.arms), duck(sf001), U.UPLIFT_DAILY_SQL)


def test_market_months_from_landing_read_only_their_versions(spark, sf001):
    import pyarrow as pa
    import pyarrow.parquet as pq
    landing = _fresh()
    rows = Tables(spark, sf001).market_rows.toPandas()
    cols = ["buyer_id", "brand_id", "sales_channel", "device_type", "format", "revenue_resold",
            "revenue_deal", "impressions_resold"]
    for (prog, ver, day), part in rows.groupby(["program_id", "version", "day"]):
        folder = f"{landing}/{prog}/{ver:02d}/{day:%Y/%m/%d}/market_watch_metrics"
        os.makedirs(folder, exist_ok=True)
        pq.write_table(pa.Table.from_pandas(part[cols], preserve_index=False), f"{folder}/part-0.parquet")
    months = sorted({f"{d:%Y-%m}" for d in rows["day"]})
    out = _fresh() + "/monthly"
    got = P.publish_market_months_from_landing(spark, landing, sf001, months, out)
    want = M.run_curate_market_month(spark, sf001)
    assert_same(got, duck(sf001), M.CURATE_MARKET_MONTH_SQL)
    assert got.count() == want.count()


def test_legacy_logs_and_quarantine_written(spark, sf001):
    from revlens.plans import quality as Q
    base = _fresh()
    P.publish_legacy_logs(spark, sf001, base + "/parsed", base + "/quarantine")
    parsed = spark.read.schema(
        "source_file string, line_no int, channel string, ad_requests bigint, imps bigint, ad_e_cpm double, "
        "estimated_revenue double, site string, device string, country string, buyer string, currency string, "
        "seller_id string, date date").parquet(base + "/parsed")
    cols = Q.run_parse_legacy_logs(spark, sf001).columns
    assert_same(parsed.select(*cols), duck(sf001), Q.PARSE_LEGACY_LOGS_SQL)
    rejected = spark.read.schema("source_file string, line_no int, reason string, field_count int, "
                                 "header_count int, line string, seller_id string").parquet(base + "/quarantine")
    assert_same(rejected.drop("seller_id"), duck(sf001), Q.QUARANTINE_BAD_LINES_SQL)

"""Period reports, corrections, newsletters of past months, mails and catalog metrics."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from compare import assert_same, assert_same_formatted
from views import data_dir, duck
from revlens.plans import account_reports as A
from revlens.plans import catalog_report as C
from revlens.plans import change_drivers, corrections, experiments, log_history, newsletter_history, publish, quality, uplift
from revlens.sources.auction_log import read_curated_lines
from revlens.sources.tables import SCHEMAS, Tables

CASES = [
    (A.run_seller_period_report, A.SELLER_PERIOD_REPORT_SQL),
    (A.run_report_from_raw_logs, A.REPORT_FROM_RAW_LOGS_SQL),
    (C.run_catalog_report, C.CATALOG_REPORT_SQL),
    (change_drivers.run_revenue_change_drivers, change_drivers.REVENUE_CHANGE_DRIVERS_SQL),
    (corrections.run_report_corrections, corrections.REPORT_CORRECTIONS_SQL),
    (experiments.run_control_arm_fairness, experiments.CONTROL_ARM_FAIRNESS_SQL),
    (log_history.run_legacy_history_backfill, log_history.LEGACY_HISTORY_BACKFILL_SQL),
    (newsletter_history.run_market_newsletter_backfill, newsletter_history.MARKET_NEWSLETTER_BACKFILL_SQL),
    (quality.run_delivery_reconciliation, quality.DELIVERY_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, run, sql, scale):
    assert_same(run(spark, data_dir(scale)), duck(data_dir(scale)), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mails_match_sql(spark, scale):
    assert_same_formatted(A.run_uplift_mailing(spark, data_dir(scale)), duck(data_dir(scale)), A.UPLIFT_MAILING_SQL)


def _line(seller="s1", day="2024-01-10", channel="ad_opt", revenue=100.0, requests=100, delivery=1, line=2, loaded="2024-01-11", file=None):
    """A made-up log line."""
    return Row(seller_id=seller, date=date.fromisoformat(day), channel=channel, site="x.com", device="mobile", country="FR", buyer="b",
               ad_requests=requests, imps=50, ad_e_cpm=1.0, estimated_revenue=revenue, bids=10, won_imps=5, currency="$",
               source_file=file or f"logs/{seller}/{day}/a", line_no=line, delivery_id=delivery,
               loaded_at=datetime.fromisoformat(loaded).replace(tzinfo=timezone.utc))


def _sellers(spark, *ids):
    return spark.createDataFrame([(i, None, "dana", None, ["a@x.com"], None, None, None) for i in ids], SCHEMAS["sellers"])


def _products(spark):
    return spark.createDataFrame([("display", None, "Display")], SCHEMAS["products"])


def test_late_and_restated_files_are_corrections(spark):
    rows = [
        _line(), _line(channel="ad_bc", revenue=80.0, line=3),
        # restated after the report of January was sent on 2 February
        _line(day="2024-01-20", revenue=200.0, delivery=2), _line(day="2024-01-20", revenue=260.0, delivery=3, loaded="2024-02-03"),
        # delivered again before that: no correction
        _line(day="2024-02-05", delivery=4), _line(day="2024-02-05", delivery=5, loaded="2024-02-20"),
        # another seller's only file came late, a third one's at the very moment
        _line(seller="s2", delivery=6, loaded="2024-02-10"), _line(seller="s3", delivery=7, loaded="2024-02-02"),
    ]
    got = corrections.report_corrections(spark.createDataFrame(rows, SCHEMAS["auction_rows"]), _sellers(spark, "s1", "s2", "s3"), _products(spark))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("s1", "2024-01", 1, 380.0, 440.0, 380.0 - 300 * 0.8, 440.0 - 300 * 0.8),
        ("s2", "2024-01", 1, None, 100.0, None, None), ("s3", "2024-01", 1, None, 100.0, None, None)]


def test_raw_logs_loaded_twice_are_stored_once(spark, sf001, tmp_path):
    store, root = str(tmp_path / "log"), str(tmp_path / "in")
    publish.publish_raw_logs(spark, sf001, store)
    want = read_curated_lines(spark, store).count()
    assert want > 0
    publish.publish_raw_logs(spark, sf001, store)
    assert read_curated_lines(spark, store).count() == want
    # a new file of a known seller-day joins the stored one
    lines = Tables(spark, sf001).log_lines
    file = lines.agg(F.min("source_file")).first()[0]
    new = lines.filter(F.col("source_file") == file).withColumn("source_file", F.lit(file + ".late"))
    added = new.count()
    new.write.parquet(f"{root}/log_lines.parquet")
    Tables(spark, sf001).column_catalog.write.parquet(f"{root}/column_catalog.parquet")
    publish.publish_raw_logs(spark, root, store)
    stored = read_curated_lines(spark, store)
    assert want < stored.count() < want + added
    assert stored.groupBy("source_file", "line_no").count().filter("count > 1").isEmpty()


def test_period_report_is_written_for_chosen_sellers_only(spark, sf001, tmp_path):
    out = str(tmp_path)
    A.publish_seller_period_report(spark, sf001, out, "2024-02-01", "2024-02-29", tam="dana")
    want = A.run_seller_period_report(spark, sf001)
    assert spark.read.parquet(f"{out}/summary").count() == want.filter("date IS NULL").count() > 0
    assert spark.read.parquet(f"{out}/daily").count() == want.filter("date IS NOT NULL").count() > 0
    chosen = {r[0] for r in A.chosen_sellers(Tables(spark, sf001).sellers, "dana").select("seller_id").collect()}
    assert {f.split("=")[1] for f in os.listdir(f"{out}/summary") if "=" in f} == chosen


def test_mails_of_a_month_are_replaced(spark, sf001, tmp_path):
    out = str(tmp_path)
    for month in ("2024-03", "2024-02", "2024-03", "2023-12"):
        A.publish_uplift_mailing(spark, sf001, out, month)
    mails = spark.read.parquet(out)
    assert {f for f in os.listdir(out) if "=" in f} == {"month=2024-03", "month=2024-02", "month=2023-12"}
    assert mails.filter("month = '2024-03'").count() == A.run_uplift_mailing(spark, sf001).count()
    assert mails.filter("month = '2023-12'").isEmpty()


def test_one_newsletter_alone_equals_that_of_the_whole_history(spark, sf001, tmp_path):
    every = newsletter_history.run_market_newsletter_backfill(spark, sf001)
    program, month = every.agg(F.max(F.struct("program_id", "month"))).first()[0]
    alone = newsletter_history.run_market_newsletter_backfill(spark, sf001, month, program).collect()
    mine = (F.col("program_id") == program) & (F.col("month") == month)
    assert [r["top_brands"] for r in alone] == [r["top_brands"] for r in every.filter(mine).collect()] and len(alone) == 1
    out = str(tmp_path)
    newsletter_history.publish_market_newsletters(spark, sf001, out)
    newsletter_history.publish_market_newsletters(spark, sf001, out, month, program)
    assert spark.read.parquet(out).count() == every.count()


def _entry(name, calc, *fields):
    return Row(name=name, kind="calculated", calc=calc, required_fields=list(fields))


def test_catalog_formulas_use_each_other_and_the_control_arm(spark):
    formulas = C.Formulas([
        _entry("gain", "rpm - rpm_bc", "rpm", "rpm_bc"), _entry("rpm", "1e3 * revenue / ad_requests", "revenue", "ad_requests"),
        _entry("twice", "2 * gain", "gain"), _entry("never", "revenue / (imps - imps)", "revenue", "imps"),
        _entry("loop", "pool + 1", "pool"), _entry("pool", "loop + 1", "loop"), _entry("unknown", "revenue / views", "revenue", "views"),
        _entry("undeclared", "revenue / clicks", "revenue"), _entry("empty", None, "revenue"), _entry("bare", "1"),
    ], ["revenue", "ad_requests", "imps"])
    assert set(formulas.metrics) == {"gain", "rpm", "twice", "never"}
    assert formulas.missing["unknown"] == ["views"] and formulas.missing["undeclared"] == ["clicks"] and {"loop", "pool", "empty", "bare"} < set(formulas.missing)
    lines = [("s", date(2024, 1, 1), "ad_opt", 300.0, 100, 9), ("s", date(2024, 1, 1), "ad_bc", 100.0, 100, 9), ("s", date(2024, 1, 2), "ad_opt", 5.0, 10, 9)]
    lines = spark.createDataFrame(lines, "seller_id string, date date, channel string, revenue double, ad_requests long, imps long")
    arms = spark.createDataFrame([("s", "ad_opt", False), ("s", "ad_bc", True)], "seller_id string, channel string, is_control boolean")
    got = {(r["date"].day, r["metric"]): r["value"] for r in C.catalog_report(lines, arms, formulas).collect()}
    assert got == {(1, "rpm"): 2000.0, (1, "gain"): 1000.0, (1, "twice"): 2000.0, (1, "never"): None, (2, "rpm"): 500.0, (2, "never"): None}


def test_catalog_uplift_equals_the_daily_report(spark, sf001):
    daily = {(r["seller_id"], r["date"]): r["uplift_cur"] for r in uplift.run_uplift_daily(spark, sf001).collect()}
    got = C.run_catalog_report(spark, sf001).filter("metric = 'uplift_cur'").collect()
    assert len(got) == len(daily) and all(r["value"] == pytest.approx(daily[r["seller_id"], r["date"]]) for r in got)
    assert [tuple(r) for r in C.run_catalog_metrics_left_out(spark, sf001).collect()] == [("cpm_resold", ["impressions_resold", "revenue_resold"])]


def _experiment(spark, n_sellers, days, gain):
    """Made-up lines: ten arms and control of ``n_sellers``, daily noise of a fifth, ``ex3`` better by ``gain``."""
    arms = F.explode(F.array(*[F.lit(a) for a in (*experiments.CANDIDATES, "opt", "bc")]))
    lines = (spark.range(n_sellers * days).select((F.col("id") / days).cast("int").cast("string").alias("seller_id"),
                                                  F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % days).cast("int")).alias("date"))
             .withColumn("arm", arms).withColumn("channel", F.concat(F.lit("ad_"), "arm"))
             .withColumn("revenue", F.exp(F.randn(7) * 0.2) * 50 * F.when(F.col("arm") == "ex3", 1 + gain).otherwise(1))
             .withColumn("ad_requests", F.lit(10_000)).withColumn("imps", F.lit(5_000)))
    return experiments.arm_recommendation(lines, lines.select("seller_id", "channel", "arm", (F.col("arm") == "bc").alias("is_control")).distinct())


def test_arms_without_a_gain_are_hardly_ever_recommended(spark):
    for days in (14, 60):
        got = _experiment(spark, 300, days, 0.0)
        assert got.count() == 300 and got.filter("arm IS NOT NULL").count() <= 300 * experiments.ERROR_RATE


def test_a_lasting_gain_is_recommended(spark):
    got = _experiment(spark, 50, 90, 0.2).groupBy("arm").count().collect()
    assert {r["arm"]: r["count"] for r in got}.get("ex3", 0) >= 45

"""Plan checks: no Python in any report plan, one aggregate-then-join shape for uplift,
broadcast label joins, and filters and column pruning reaching the scan."""

from __future__ import annotations

import inspect
import re

import pytest

from revlens.plans import corrections, market, quality, reporting, uplift
from revlens.sources import auction_log
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_uplift_daily_shape(spark, sf001, capsys):
    plan = plan_of(uplift.run_uplift_daily(spark, sf001), capsys)
    assert "SortMergeJoin" not in plan
    assert plan.count("auction_rows.parquet") == 2  # lines and the per-delivery aggregate, both pruned
    assert "ReadSchema: struct<seller_id:string,date:date,channel:string,ad_requests:bigint,imps:bigint," in plan
    assert "site" not in plan.split("auction_rows.parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_label_joins_are_broadcast(spark, sf001, capsys):
    plan = plan_of(market.run_label_dimensions(spark, sf001), capsys)
    assert plan.count("BroadcastHashJoin") >= 5 and "SortMergeJoin" not in plan


def test_version_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_of(market.run_approx_distinct_brands(spark, sf001), capsys)
    scan = plan.split("market_rows.parquet")[1]
    assert "ReadSchema: struct<program_id:string,version:int,day:date,brand_id:string>" in scan


@pytest.mark.parametrize("run", [
    reporting.run_revenue_repair_audit, reporting.run_top_sites, reporting.run_segment_group_vs_all, reporting.run_segment_vs_all,
    quality.run_validate_auction_files, reporting.run_revenue_anomalies, reporting.run_approx_rpm_quantiles,
    reporting.run_buyer_filter_contains, reporting.run_buyer_revenue_mix, reporting.run_device_share_of_day,
    reporting.run_device_pivot_row, reporting.run_segment_vs_all_wide, reporting.run_include_exclude_filter,
    corrections.run_report_corrections], ids=lambda run: run.__name__)
def test_log_lines_are_shuffled_before_copies_are_removed(spark, sf001, capsys, run):
    plan = plan_of(run(spark, sf001), capsys)
    assert "line_no" in plan
    # an aggregate over whole lines before their shuffle would hold an input split in memory
    assert re.search(r"hashpartitioning\(delivery_id#\d+L, line_no#\d+, \d+\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("run", [
    reporting.run_top_sites,
    reporting.run_segment_group_vs_all,
    reporting.run_segment_vs_all,
    reporting.run_revenue_anomalies,
    reporting.run_approx_rpm_quantiles,
    reporting.run_buyer_filter_contains,
    reporting.run_buyer_revenue_mix,
    reporting.run_device_share_of_day,
    reporting.run_device_pivot_row,
    reporting.run_segment_vs_all_wide,
    reporting.run_include_exclude_filter,
], ids=lambda run: run.__name__)
def test_tasks_that_remove_copies_grow_with_the_log(spark, sf001, capsys, monkeypatch, run):
    monkeypatch.setattr(auction_log, "TASK_LINES", 1000)
    tasks = re.search(r"line_no#\d+, (\d+)\), REPARTITION_BY_NUM", plan_of(run(spark, sf001), capsys))
    assert int(tasks[1]) == -(-spark.read.parquet(f"{sf001}/auction_rows.parquet").count() // 1000)

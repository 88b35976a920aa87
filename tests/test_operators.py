"""Small hand-made cases for grouping, pivots, member filters, labelling and versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.functions.periods import iso_week_start, program_version
from revlens.operators.aggregate import group_aggregate, pivot_metrics
from revlens.operators.filters import include_exclude, member_filter
from revlens.sources.market import apply_labels, drop_incomplete, label_dictionary
from revlens.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up log rows with a null device, a null country and an excluded country.
    return spark.createDataFrame(
        [("s1", "Mobile", "FR", 10.0, 100), ("s1", "Desktop", "DE", 5.0, 50), ("s1", "Mobile", "DE", 1.0, 10),
         ("s2", "Tablet", None, 2.0, 20), ("s2", None, "XX", 4.0, 40)],
        "seller_id string, device string, country string, revenue double, ad_requests bigint")


def test_group_aggregate_by_name_and_without_keys(rows):
    got = {r["seller_id"]: (r["revenue"], r["ad_requests"]) for r in
           group_aggregate(rows, ["seller_id"], {"revenue": "sum", "ad_requests": "max"}).collect()}
    assert got == {"s1": (16.0, 100), "s2": (6.0, 40)}
    one = group_aggregate(rows, [], {"revenue": "avg", "ad_requests": "nunique"}).collect()
    assert len(one) == 1 and one[0]["revenue"] == 4.4 and one[0]["ad_requests"] == 5
    assert group_aggregate(rows, ["seller_id"], {}).count() == rows.count()
    with pytest.raises(ValueError):
        group_aggregate(rows, [], {"revenue": "mode_of_the_day"})


def test_pivot_with_and_without_keys(rows):
    wide = {r["seller_id"]: r for r in pivot_metrics(rows, ["seller_id"], "device", ["Mobile", "Desktop"],
                                                     {"revenue": "sum"}).collect()}
    assert wide["s1"]["revenue_Mobile"] == 11.0 and wide["s1"]["revenue_Desktop"] == 5.0
    assert wide["s2"]["revenue_Mobile"] is None
    one = pivot_metrics(rows, [], "device", ["Tablet", "Connected TV"], {"revenue": "sum"},
                        names=["tablet", "connected_tv"]).collect()
    assert len(one) == 1 and one[0]["revenue_tablet"] == 2.0 and one[0]["revenue_connected_tv"] is None


def test_member_and_include_exclude_filters(rows):
    assert rows.filter(member_filter("device", "is_any_of", ["Mobile"])).count() == 2
    assert rows.filter(member_filter("device", "is_any_of", [])).count() == 0
    assert rows.filter(member_filter("device", "contains", "ob")).count() == 2
    assert rows.filter(member_filter("device", "starts_with", "Ta")).count() == 1
    kept = rows.filter(include_exclude({"device": (True, ["Mobile", "Tablet"]), "country": (False, ["XX"])}))
    # The Tablet row has a null country, which fails the exclude test.
    assert sorted(r["revenue"] for r in kept.collect()) == [1.0, 10.0]


def test_labelling_cases(spark):
    # Made-up label maps: house and platform ids, a duplicate key, a blank and a padded label.
    maps = spark.createDataFrame(
        [("house", None, None, "1", "A"), ("platform", "p1", "brand_id", "1", "B"),
         ("platform", "p2", "brand_id", "1", "C"), ("platform", "p1", "buyer_id", "9", "X"),
         ("platform", "p1", "brand_id", "2", "D"), ("platform", "p1", "brand_id", "2", "E"),
         ("platform", "p1", "brand_id", "3", "  "), ("platform", "p1", "brand_id", "4", " Open ")],
        SCHEMAS["label_maps"])
    facts = spark.createDataFrame(
        [("house-1", 1.0), ("p1-1", 2.0), ("p2-1", 3.0), ("p1-9", 4.0), ("p1-2", 5.0), ("p1-3", 6.0),
         ("p1-4", 7.0), (None, 8.0)], "brand_id string, revenue_resold double")
    facts = facts.withColumn("buyer_id", F.lit("b")).withColumn("sales_channel", F.lit("c"))
    out = apply_labels(drop_incomplete(facts), label_dictionary(maps), {"brand_id": "brand_id"})
    got = sorted((r["brand_id"], r["revenue_resold"]) for r in out.collect())
    assert got == [("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", 5.0), ("Open", 7.0), ("p1-3", 6.0), ("p1-9", 4.0)]


def test_versions_and_weeks(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 30),), (dt.date(2023, 12, 1),), (dt.date(2024, 5, 1),)], "d date")
    got = [r[0] for r in df.select(program_version(F.lit(3), F.lit(dt.date(2023, 11, 30)), F.col("d"))).collect()]
    assert got == [3, 4, 9]
    weeks = spark.createDataFrame([(dt.date(2024, 3, d),) for d in (3, 4, 10)], "d date")
    assert [r[0] for r in weeks.select(iso_week_start("d")).collect()] == [
        dt.date(2024, 2, 26), dt.date(2024, 3, 4), dt.date(2024, 3, 4)]

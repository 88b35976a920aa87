"""More source round trips: label-map files, JSON registries, mixed files, path columns, grids."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from views import duck
from revlens.sources import landing as L
from revlens.sources import market as MK
from revlens.sources import registry as G
from revlens.sources.tables import Tables


def _tmp():
    return tempfile.mkdtemp(prefix="sources-", dir="/tmp")


def test_label_map_files_round_trip(spark, sf001):
    base = _tmp()
    maps = Tables(spark, sf001).label_maps
    keep_blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    maps.filter("map_type = 'house'").select("id", "label").write.options(**keep_blanks).csv(f"{base}/house")
    (maps.filter("map_type = 'platform'").select("id", "label", "platform_code", "dimension")
     .write.options(**keep_blanks).partitionBy("platform_code", "dimension").csv(f"{base}/platform"))
    back = MK.scan_label_map_files(spark, f"{base}/house", f"{base}/platform")
    # CSV cannot tell an empty label from a null one, so both sides compare after that folding.
    fold = "CASE WHEN label = '' THEN NULL ELSE label END AS label"
    got = back.selectExpr("map_type", "platform_code", "dimension", "id", fold)
    assert_same(got, duck(sf001), f"SELECT map_type, platform_code, dimension, id, {fold} FROM label_maps "
                                  "WHERE map_type IN ('house', 'platform') AND (map_type = 'house' OR "
                                  "(platform_code IS NOT NULL AND dimension IS NOT NULL))")


def test_registry_json_round_trip(spark, sf001):
    base = _tmp()
    for kind in ["sellers", "programs", "products"]:
        rows = getattr(Tables(spark, sf001), kind).toPandas()
        rows.to_json(f"{base}/{kind}.json", orient="records", date_format="iso", force_ascii=False)
        back = G.read_registry(spark, f"{base}/{kind}.json", kind)
        assert_same(back, duck(sf001), f"SELECT * FROM {kind}")


def test_mixed_files_align_by_name(spark):
    base = _tmp()
    with open(f"{base}/a.csv", "w") as fh:
        fh.write("x,y\n1,2\n3,4\n")
    with open(f"{base}/b.csv", "w") as fh:
        fh.write("y,z,x\n5,6,7\n")
    got = sorted(tuple(r[c] for c in ["x", "y", "z"]) for r in
                 L.scan_mixed_files(spark, [f"{base}/a.csv", f"{base}/b.csv"]).collect())
    assert got == [("1", "2", None), ("3", "4", None), ("7", "5", "6")]
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{base}/p1")
    spark.createDataFrame([(2, 3.5)], "k int, w double").write.parquet(f"{base}/p2")
    merged = L.scan_mixed_files(spark, [f"{base}/p1", f"{base}/p2"], fmt="parquet")
    assert sorted(merged.columns) == ["k", "v", "w"] and merged.count() == 2


def test_path_columns_and_grid(spark):
    df = spark.createDataFrame([("s3://bucket/a/logs/123/2024-03-05/rtb/auctions/f.csv",)], "p string")
    r = L.path_columns(df, L.DAILY_LOG_PATH, F.col("p")).collect()[0]
    assert (r["seller_id"], r["date"], r["file_name"]) == ("123", dt.date(2024, 3, 5), "f.csv")
    sellers = spark.createDataFrame([("a",), ("b",)], "seller_id string")
    grid = L.seller_day_grid(sellers, F.lit(dt.date(2024, 1, 30)), F.lit(dt.date(2024, 2, 2)))
    assert grid.count() == 8
    assert L.seller_day_grid(sellers, F.lit(dt.date(2024, 2, 2)), F.lit(dt.date(2024, 1, 30))).count() == 0


def test_product_channel_filter(spark):
    df = spark.createDataFrame([("ad_opt",), ("ad_bc",), ("ada_bc",), ("adg_ex3",), (None,)], "channel string")
    assert df.filter(G.product_channel_filter(["ad"])).count() == 2
    assert df.filter(G.product_channel_filter(["ad", "ada"], "control")).count() == 2
    assert df.filter(G.product_channel_filter(["adg"], ["ex3"])).count() == 1
    assert df.filter(G.product_channel_filter([], "all")).count() == 0


def test_market_month_scan_reads_only_its_version(spark, sf001):
    import pyarrow as pa
    import pyarrow.parquet as pq
    base = _tmp()
    rows = Tables(spark, sf001).market_rows.toPandas()
    cols = ["buyer_id", "brand_id", "sales_channel", "device_type", "format", "revenue_resold",
            "revenue_deal", "impressions_resold"]
    for (prog, ver, day), part in rows.groupby(["program_id", "version", "day"]):
        folder = f"{base}/{prog}/{ver:02d}/{day:%Y/%m/%d}/market_watch_metrics"
        os.makedirs(folder, exist_ok=True)
        pq.write_table(pa.Table.from_pandas(part[cols], preserve_index=False), f"{folder}/part-0.parquet")
    prog, ver, day = rows.iloc[0][["program_id", "version", "day"]]
    month = f"{day:%Y-%m}"
    got = MK.scan_market_month(spark, base, prog, int(ver), month).drop("source_file")
    sql = (f"SELECT program_id, version, day, {', '.join(cols)} FROM market_rows WHERE program_id = '{prog}' "
           f"AND version = {int(ver)} AND strftime(day, '%Y-%m') = '{month}'")
    assert_same(got, duck(sf001), sql)


def test_headers_normalised_cast_and_currency(spark, sf001):
    from revlens.sources.catalog import Catalog, cast_semantic_types, currency_of_headers, normalize_headers
    cat = Catalog(Tables(spark, sf001).column_catalog)
    base = _tmp()
    # Made-up export: reordered headers, a bare amount header, an unknown column and bad numbers.
    with open(f"{base}/x.tsv", "w") as fh:
        fh.write("Ad requests\tChannels\tEstimated revenue (€)\tAd eCPM\tViewable\n")
        fh.write("1,234\tad_opt\t2.5\t1.1\t7\n12\tad_bc\tn/a\t0.5\t8\n")
    raw = spark.read.option("sep", "\t").option("header", "true").csv(f"{base}/x.tsv")
    assert currency_of_headers(raw.columns, cat) == "€"
    df = cast_semantic_types(normalize_headers(raw, cat), cat.types)
    assert df.columns == ["ad_requests", "channel", "estimated_revenue", "ad_e_cpm", "Viewable"]
    rows = [tuple(r) for r in df.orderBy("channel").collect()]
    assert rows == [(12, "ad_bc", None, 0.5, "8"), (None, "ad_opt", 2.5, 1.1, "7")]


def test_mixed_files_without_header(spark):
    base = _tmp()
    with open(f"{base}/a.csv", "w") as fh:
        fh.write("1;2\n3;4;5\n")
    got = sorted(tuple(r[c] for c in ["_c0", "_c1", "_c2"]) for r in
                 L.scan_mixed_files(spark, [f"{base}/a.csv"], sep=";", header=False).collect())
    assert got == [("1", "2", None), ("3", "4", "5")]


def test_command_line_lists_and_runs(spark, sf001, capsys):
    from revlens.__main__ import main, reports
    assert {"uplift_daily", "market_figures", "parse_legacy_logs"} <= set(reports())
    assert main(["list"]) == 0
    assert "uplift_daily" in capsys.readouterr().out
    out = _tmp() + "/summary"
    assert main(["uplift_summary", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_command_line_takes_period_sellers_and_month(spark, sf001):
    from revlens.__main__ import main
    seller = spark.read.parquet(f"{sf001}/sellers.parquet").join(
        spark.read.parquet(f"{sf001}/auction_rows.parquet"), "seller_id", "left_semi").agg({"seller_id": "min"}).first()[0]
    out = _tmp() + "/daily"
    assert main(["channel_daily_metrics", sf001, out, "--start", "2024-02-01", "--end", "2024-02-10", "--seller", seller]) == 0
    got = spark.read.parquet(out)
    from revlens.plans.reporting import run_channel_daily_metrics
    want = run_channel_daily_metrics(spark, sf001).filter(
        f"seller_id = '{seller}' AND date BETWEEN '2024-02-01' AND '2024-02-10'")
    keys = ["date", "channel", "ad_requests", "imps", "n_rows"]
    assert got.count() == want.count() > 0 and got.select(*keys).exceptAll(want.select(*keys)).count() == 0
    with pytest.raises(SystemExit):
        main(["market_figures", sf001, out, "--start", "2024-02-01"])
    with pytest.raises(SystemExit):
        main(["market_figures", sf001, out, "--month", "2024-13"])


def test_period_and_sellers_reach_both_scans_of_the_log(spark, sf001):
    from revlens.plans.uplift import run_uplift_daily
    from revlens.sources.tables import Scope
    plan = run_uplift_daily(spark, sf001, Scope("2024-02-01", "2024-02-10", ("1", "2")))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "delivery_id" in line]
    assert len(scans) == 2 and all("GreaterThanOrEqual(date" in line and "seller_id" in line.split("PushedFilters")[1] for line in scans)


def test_quoted_separators_stay_in_their_field(spark):
    base = _tmp()
    with open(f"{base}/a.csv", "w") as fh:
        fh.write('k,v\n"x,1",2\n,3\n')
    with open(f"{base}/b.csv", "w") as fh:
        fh.write('v,"w, z"\n5,6\n')
    got = L.scan_mixed_files(spark, [f"{base}/a.csv", f"{base}/b.csv"])
    assert {(r["k"], r["v"], r["w, z"]) for r in got.collect()} == {("x,1", "2", None), (None, "3", None), (None, "5", "6")}


def test_lines_with_extra_fields_are_left_out_even_if_empty(spark, sf001):
    # Made-up log: full, one empty field too many, two too many, one missing, and a 20-digit integer.
    folder = f"{_tmp()}/1/2024-01-01/rtb/auctions"
    os.makedirs(folder)
    header = "Channels\tAd requests\tSites"
    with open(f"{folder}/x.tsv", "w") as fh:
        fh.write(f"{header}\na\t1\ts\nb\t1\ts\t\nc\t1\ts\t\t9\n\nd\t1\ne\t12345678901234567890\ts\n")
    files = spark.createDataFrame([(f"{folder}/x.tsv", header)], "path string, header string")
    got = L.scan_logs_by_header(spark, files, Tables(spark, sf001).column_catalog)
    assert {(r["channel"], r["ad_requests"], r["site"]) for r in got.collect()} == {("a", 1, "s"), ("d", 1, None), ("e", None, "s")}

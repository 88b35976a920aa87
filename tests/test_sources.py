"""Source round trips: log files written in the landing layout and read back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import assert_same
from views import duck
from revlens.plans import quality as Q
from revlens.sources import landing as L
from revlens.sources.legacy_logs import parse_log_lines, read_log_files
from revlens.sources.tables import Tables


def _write_layout(spark, root):
    """Write each stored legacy line back into its file, in the landing layout."""
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    files = {}
    for r in Tables(spark, root).log_lines.collect():
        files.setdefault(r["source_file"], {})[r["line_no"]] = r["line"]
    for rel, lines in files.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines[i] for i in range(1, max(lines) + 1)) + "\n")
    return base, files


def test_log_files_round_trip(spark, sf001):
    base, files = _write_layout(spark, sf001)
    lines = read_log_files(spark, f"{base}/legacy/*/*/rtb/auctions/*")
    catalog = Tables(spark, sf001).column_catalog
    assert_same(parse_log_lines(lines, catalog), duck(sf001), Q.PARSE_LEGACY_LOGS_SQL)


def test_scan_daily_logs_by_range_and_sellers(spark, sf001):
    base, files = _write_layout(spark, sf001)
    catalog = Tables(spark, sf001).column_catalog
    some = sorted(files)[0].split("/")
    seller, day = some[1], dt.date.fromisoformat(some[2])
    got = L.scan_daily_logs(spark, f"{base}/legacy", catalog, day - dt.timedelta(days=3),
                            day + dt.timedelta(days=3), [seller])
    con = duck(sf001)
    sql = (f"SELECT * FROM ({Q.PARSE_LEGACY_LOGS_SQL}) WHERE seller_id = '{seller}' "
           f"AND date BETWEEN DATE '{day}' - INTERVAL 3 DAY AND DATE '{day}' + INTERVAL 3 DAY")
    assert_same(got, con, sql)
    assert L.scan_daily_logs(spark, f"{base}/legacy", catalog, day, day - dt.timedelta(days=1)).count() == 0
    empty = L.scan_daily_logs(spark, f"{base}/legacy", catalog, dt.date(1999, 1, 1), dt.date(1999, 1, 2))
    assert empty.count() == 0 and len(empty.columns) == 14


def test_list_landing_files_skips_markers(spark, sf001):
    base, files = _write_layout(spark, sf001)
    marker = os.path.join(base, os.path.dirname(sorted(files)[0]), "_SUCCESS")
    open(marker, "w").close()
    got = {r["path"].split(base + "/", 1)[1] for r in L.list_landing_files(spark, base).collect()}
    assert got == set(files)


def test_logs_by_header_round_trip(spark, sf001):
    """Current lines written as headed files in each file's own column order, then read back."""
    import math
    from pyspark.sql import functions as F
    from revlens.sources.auction_log import current_rows
    from revlens.sources.catalog import Catalog
    t = Tables(spark, sf001)
    cat = Catalog(t.column_catalog)
    base = tempfile.mkdtemp(prefix="headed-", dir="/tmp")
    manifest = (t.auction_files.filter("header IS NOT NULL AND size_bytes > 0")
                .groupBy("path").agg(F.max_by("header", F.struct("delivered_at", "delivery_id")).alias("header")))
    headers = {r["path"]: r["header"] for r in manifest.collect()}
    cur = current_rows(t.auction_rows).collect()
    by_file = {}
    for r in cur:
        by_file.setdefault(r["source_file"], []).append(r)
    written = []

    def text(v):
        return "" if v is None else (repr(v) if isinstance(v, float) else str(v))
    for path, header in headers.items():
        rows = by_file.get(path)
        if not rows:
            continue
        fields = header.split("\t")
        names = [cat.canonical(f) for f in fields]
        full = os.path.join(base, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.write(header + "\n")
            for r in sorted(rows, key=lambda r: r["line_no"]):
                fh.write("\t".join(text(r[n]) if n in r.asDict() else "" for n in names) + "\n")
        written.append((os.path.join(base, path), header))
    files = spark.createDataFrame(written, "path string, header string")
    got = L.scan_logs_by_header(spark, files, t.column_catalog).collect()
    want = [r for p in headers for r in by_file.get(p, [])]
    assert len(got) == len(want)
    key = lambda r: (r["seller_id"], str(r["date"]), r["channel"] or "", r["ad_requests"] or -1,
                     r["imps"] or -1, r["estimated_revenue"] if r["estimated_revenue"] is not None else -1.0)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        for c in ["seller_id", "date", "channel", "ad_requests", "imps", "site", "device", "buyer"]:
            assert g[c] == w[c], (c, g[c], w[c])
        for c in ["ad_e_cpm", "estimated_revenue"]:
            assert (g[c] is None and w[c] is None) or math.isclose(g[c], w[c], rel_tol=1e-12)


def test_logs_by_header_drops_long_lines_and_pads_short_ones(spark, sf001):
    base = tempfile.mkdtemp(prefix="headed-", dir="/tmp")
    folder = os.path.join(base, "logs", "42", "2024-03-01", "rtb", "auctions")
    os.makedirs(folder)
    header = "Channels\tAd requests\tEstimated revenue (£)\tUnknown column"
    # Made-up lines: one too long, one short, one with a thousands separator, one blank.
    with open(os.path.join(folder, "f.csv"), "w") as fh:
        fh.write(header + "\nad_opt\t10\t1.5\tx\nad_bc\t5\t0.5\tx\textra\nad_ex0\t7\n\nad_ex1\t1,234\t2\ty\n")
    files = spark.createDataFrame([(os.path.join(folder, "f.csv"), header)], "path string, header string")
    got = sorted((r["channel"], r["ad_requests"], r["estimated_revenue"], r["currency"], r["seller_id"])
                 for r in L.scan_logs_by_header(spark, files, Tables(spark, sf001).column_catalog).collect())
    assert got == [("ad_ex0", 7, None, "£", "42"), ("ad_ex1", None, 2.0, "£", "42"), ("ad_opt", 10, 1.5, "£", "42")]

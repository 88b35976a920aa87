"""Landing-area and data-quality views: file inventory, coverage, headers,
currencies, late and repeated deliveries, file validation and legacy parsing.

These read the delivery manifest (``auction_files``), the delivered rows or the
raw legacy lines, and each is one aggregate-centred Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.periods import whole_hours_between
from revlens.sources.auction_log import copies_together, latest_deliveries, latest_rows
from revlens.sources.landing import SUCCESS_MARKER
from revlens.sources.legacy_logs import REVENUE_HEADER_PREFIX, parse_log_lines, rejected_log_lines, split_tabs
from revlens.sources.tables import Tables

# Canonical channel after trim and lower case: product prefix and arm.
CANONICAL_CHANNEL = r"^(ad|ada|adg)_(opt|ex[0-8]|bc)$"
LATE_HOURS = 48


def data_objects(files: DataFrame) -> DataFrame:
    """Manifest rows of data files, completion markers left out."""
    return files.filter(F.col("file_name") != SUCCESS_MARKER)


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Per seller: days with a log present, empty or missing over the span, and the share present."""
    counts = [F.count(F.when(F.col("status") == s, F.lit(1))).alias(f"days_{s}")
              for s in ("present", "empty", "missing")]
    g = coverage.groupBy("seller_id").agg(*counts, F.count(F.lit(1)).alias("days"),
                                          F.min(F.when(F.col("status") != "present", F.col("date")))
                                          .alias("first_gap"))
    return g.withColumn("present_share", F.try_divide(F.col("days_present"), F.col("days")))


def file_inventory(files: DataFrame) -> DataFrame:
    """One row per data-file path with its latest delivery's size and its delivery count."""
    latest = F.max_by(F.struct("size_bytes", "delivery_id", "delivered_at"),
                      F.struct("delivered_at", "delivery_id"))
    g = data_objects(files).groupBy("path", "seller_id", "date", "file_name").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("n_deliveries"))
    return g.select("path", "seller_id", "date", "file_name", "l.size_bytes", "l.delivery_id",
                    "l.delivered_at", "n_deliveries")


def partition_coverage(sellers: DataFrame, files: DataFrame) -> DataFrame:
    """For each registered seller and day of the span: present, empty or missing log.

    The span's bounds are scalar subqueries, so the seller-day grid is generated
    per seller with ``sequence`` (no join to build it); it is then left-joined
    to the per-seller-day object counts.
    """
    lo = files.select(F.min("date")).scalar()
    hi = files.select(F.max("date")).scalar()
    grid = sellers.select("seller_id", F.explode(F.sequence(lo, hi)).alias("date"))
    objs = data_objects(files).groupBy("seller_id", "date").agg(
        F.count(F.lit(1)).alias("n_objects"), F.max(F.col("size_bytes") > 0).alias("_any_data"))
    status = (F.when(F.col("_any_data"), F.lit("present"))
              .when(F.col("n_objects") > 0, F.lit("empty")).otherwise(F.lit("missing")))
    return (grid.join(objs, ["seller_id", "date"], "left")
            .select("seller_id", "date", status.alias("status"),
                    F.coalesce("n_objects", F.lit(0)).alias("n_objects")))


def header_audit(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct header lines: how many files and sellers use them, when, and unknown fields."""
    known = catalog.select(F.flatten(F.collect_list(F.coalesce("ext_names", F.array().cast("array<string>"))))).scalar()
    g = files.filter(F.col("header").isNotNull()).groupBy("header").agg(
        F.count_distinct("path").alias("n_files"), F.count_distinct("seller_id").alias("n_sellers"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return g.withColumn("unknown_fields", F.sort_array(F.array_except(split_tabs("header"), known)))


def header_currency(header: str = "header") -> F.Column:
    """Currency of a header: inside the parentheses of its first ``Estimated revenue (...)`` field, else '$'."""
    fields = F.split(F.col(header), "\t", -1)
    rev = F.try_element_at(F.filter(fields, lambda x: x.startswith(REVENUE_HEADER_PREFIX) & x.endswith(")")), F.lit(1))
    return F.coalesce(F.regexp_extract(rev, r"^Estimated revenue \((.*)\)$", 1), F.lit("$"))


def detect_currency(files: DataFrame) -> DataFrame:
    """Currency of each seller-day's log from its header, and whether the seller's currency changes."""
    latest = (files.filter(F.col("header").isNotNull())
              .groupBy("path").agg(F.max_by(F.struct("seller_id", "date", "header"),
                                            F.struct("delivered_at", "delivery_id")).alias("l"))
              .select("l.seller_id", "l.date", "l.header"))
    per_file = latest.withColumn("currency", header_currency())
    g = per_file.groupBy("seller_id", "date").agg(F.min("currency").alias("currency"))
    seller = Window.partitionBy("seller_id")
    n_cur = F.size(F.collect_set("currency").over(seller))
    return g.withColumn("changes", n_cur > 1)


def late_deliveries(files: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Per data file: first delivery time, whole hours after the logged day ended, late flag."""
    data = data_objects(files).filter(F.col("size_bytes") > 0)
    g = data.groupBy("path", "seller_id", "date").agg(
        F.min("delivered_at").alias("first_delivered_at"), F.count(F.lit(1)).alias("n_deliveries"))
    hours = (whole_hours_between("date", "first_delivered_at") - F.lit(24)).cast("bigint")
    return (g.withColumn("hours_late", hours)
            .select("path", "seller_id", "date", "first_delivered_at", "hours_late",
                    (F.col("hours_late") >= late_hours).alias("late"), "n_deliveries"))


def validate_auction_files(rows: DataFrame, max_bad_share: float = 0.01) -> DataFrame:
    """Per delivered file (latest delivery): line counts and data-quality failures."""
    measures = ["ad_requests", "imps", "ad_e_cpm", "estimated_revenue"]
    cols = ["source_file", "seller_id", "date", "delivery_id", "line_no", "channel", "currency", *measures]
    # Replayed lines are exact copies, so after this grouping each line is one row.
    lines = copies_together(latest_rows(rows).select(*cols), rows).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    null_measure = F.lit(False)
    for m in measures:
        null_measure = null_measure | F.col(m).isNull()
    channel = F.lower(F.trim("channel"))
    bad_channel = channel.isNull() | ~channel.rlike(CANONICAL_CHANNEL)
    # Seller, day and the chosen delivery are constant within a file's current
    # delivery, so they are grouping keys: every aggregate stays hash-based.
    g = lines.groupBy("source_file", "seller_id", "date", "delivery_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("_copies") - 1).alias("n_replayed"),
        F.count(F.when(null_measure, F.lit(1))).alias("n_null_measure"),
        F.count(F.when(F.col("imps") > F.col("ad_requests"), F.lit(1))).alias("n_imps_over_requests"),
        F.count(F.when(bad_channel, F.lit(1))).alias("n_bad_channel"),
        F.count(F.when(F.col("currency").isNull(), F.lit(1))).alias("n_no_currency"))
    passed = (F.col("n_null_measure") + F.col("n_bad_channel")) <= F.lit(max_bad_share) * F.col("n_lines")
    return g.withColumn("passed", passed)


def hold_back_failed(curated: DataFrame, validation: DataFrame) -> DataFrame:
    """Keep curated lines of files that passed validation only."""
    ok = validation.filter("passed").select("source_file")
    return curated.join(ok, "source_file", "left_semi")


def redelivery_changes(rows: DataFrame) -> DataFrame:
    """For files delivered more than once: rows, impressions and revenue of the first and latest delivery."""
    lines = copies_together(rows.select("source_file", "delivery_id", "line_no", "loaded_at", "imps", "estimated_revenue"), rows).distinct()
    per = lines.groupBy("source_file", "delivery_id").agg(
        F.min("loaded_at").alias("t"), F.count(F.lit(1)).alias("rows"),
        F.sum("imps").alias("imps"), F.sum("estimated_revenue").alias("revenue"))
    d = F.struct("delivery_id", "rows", "imps", "revenue")
    g = per.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min_by(d, F.struct("t", "delivery_id")).alias("f"),
        F.max_by(d, F.struct("t", "delivery_id")).alias("l"))
    return (g.filter(F.col("n_deliveries") >= 2)
            .select("source_file", "n_deliveries",
                    F.col("f.delivery_id").alias("first_delivery"), F.col("l.delivery_id").alias("last_delivery"),
                    F.col("f.rows").alias("first_rows"), F.col("l.rows").alias("last_rows"),
                    F.col("f.imps").alias("first_imps"), F.col("l.imps").alias("last_imps"),
                    F.col("f.revenue").alias("first_revenue"), F.col("l.revenue").alias("last_revenue"),
                    (F.col("l.revenue") - F.col("f.revenue")).alias("revenue_change")))


def delivery_reconciliation(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every log file listed in the manifest or loaded, with its newest delivery on both sides.

    ``status`` is ``current`` when both are the same delivery, ``mismatch`` when they differ (a newest
    delivery that arrived empty, or wasn't loaded), ``no_rows`` when only listed and ``unlisted`` when only loaded.
    """
    newest = F.max_by(F.struct("delivery_id", "size_bytes"), F.struct("delivered_at", "delivery_id"))
    listed = (data_objects(files).groupBy("path").agg(newest.alias("l"))
              .select("path", F.col("l.delivery_id").alias("listed_delivery"), "l.size_bytes"))
    current = latest_deliveries(rows).select("source_file", F.col("delivery_id").alias("loaded_delivery"))
    lines = (copies_together(rows.select("source_file", "delivery_id", "line_no"), rows).distinct()
             .groupBy("source_file", F.col("delivery_id").alias("loaded_delivery")).agg(F.count("line_no").alias("n_lines")))
    loaded = current.join(lines, ["source_file", "loaded_delivery"]).withColumnRenamed("source_file", "path")
    status = (F.when(F.col("listed_delivery").isNull(), "unlisted").when(F.col("loaded_delivery").isNull(), "no_rows")
              .when(F.col("listed_delivery") == F.col("loaded_delivery"), "current").otherwise("mismatch"))
    return listed.join(loaded, "path", "full").select(
        "path", status.alias("status"), "listed_delivery", "loaded_delivery", "size_bytes",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


# ------------------------------------------------------------ table level

def run_delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_reconciliation(t.auction_files, t.auction_rows)


def run_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return file_inventory(Tables(spark, root).auction_files)


def run_partition_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return partition_coverage(t.sellers, t.auction_files)


def run_seller_day_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage_summary(partition_coverage(t.sellers, t.auction_files))


def run_header_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return header_audit(t.auction_files, t.column_catalog)


def run_detect_currency(spark: SparkSession, root: str) -> DataFrame:
    return detect_currency(Tables(spark, root).auction_files)


def run_late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return late_deliveries(Tables(spark, root).auction_files)


def run_validate_auction_files(spark: SparkSession, root: str) -> DataFrame:
    return validate_auction_files(Tables(spark, root).auction_rows)


def run_redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    return redelivery_changes(Tables(spark, root).auction_rows)


def run_parse_legacy_logs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return parse_log_lines(t.log_lines, t.column_catalog)


def run_quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return rejected_log_lines(Tables(spark, root).log_lines)


def run_curate_auction_log(spark: SparkSession, root: str) -> DataFrame:
    from revlens.sources.auction_log import curate_auction_log
    return curate_auction_log(Tables(spark, root).auction_rows)


# ------------------------------------------------------------ checking SQL
# DuckDB statements of what each view returns, over views named after the
# tables.  Tests compare the Spark jobs with them.

FILE_INVENTORY_SQL = """
SELECT path, any_value(seller_id) AS seller_id, any_value(date) AS date, any_value(file_name) AS file_name,
       arg_max(size_bytes, (delivered_at, delivery_id)) AS size_bytes,
       arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id,
       max(delivered_at) AS delivered_at, count(*) AS n_deliveries
FROM auction_files WHERE file_name <> '_SUCCESS' GROUP BY path"""

PARTITION_COVERAGE_SQL = """
WITH days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
              FROM auction_files),
o AS (SELECT seller_id, date, count(*) AS n, bool_or(size_bytes > 0) AS any_data
      FROM auction_files WHERE file_name <> '_SUCCESS' GROUP BY ALL)
SELECT s.seller_id, d.date,
       CASE WHEN o.any_data THEN 'present' WHEN o.n > 0 THEN 'empty' ELSE 'missing' END AS status,
       coalesce(o.n, 0) AS n_objects
FROM sellers s CROSS JOIN days d LEFT JOIN o ON o.seller_id = s.seller_id AND o.date = d.date"""

SELLER_DAY_COVERAGE_SUMMARY_SQL = """
WITH c AS (""" + PARTITION_COVERAGE_SQL + """)
SELECT seller_id, count(*) FILTER (WHERE status = 'present') AS days_present,
       count(*) FILTER (WHERE status = 'empty') AS days_empty,
       count(*) FILTER (WHERE status = 'missing') AS days_missing, count(*) AS days,
       min(date) FILTER (WHERE status <> 'present') AS first_gap,
       count(*) FILTER (WHERE status = 'present') / count(*) AS present_share
FROM c GROUP BY seller_id"""

HEADER_AUDIT_SQL = """
WITH known AS (SELECT DISTINCT unnest(ext_names) AS f FROM column_catalog),
h AS (SELECT header, count(DISTINCT path) AS n_files, count(DISTINCT seller_id) AS n_sellers,
             min(date) AS first_date, max(date) AS last_date
      FROM auction_files WHERE header IS NOT NULL GROUP BY header)
SELECT h.*, coalesce((SELECT list_sort(list_distinct(list(x))) FROM unnest(string_split(h.header, chr(9))) t(x)
                      WHERE x NOT IN (SELECT f FROM known)), []::VARCHAR[]) AS unknown_fields
FROM h"""

DETECT_CURRENCY_SQL = """
WITH l AS (SELECT path, arg_max(seller_id, (delivered_at, delivery_id)) AS seller_id,
                  arg_max(date, (delivered_at, delivery_id)) AS date,
                  arg_max(header, (delivered_at, delivery_id)) AS header
           FROM auction_files WHERE header IS NOT NULL GROUP BY path),
c AS (SELECT seller_id, date,
             coalesce((SELECT x[20:length(x) - 1]
                       FROM unnest(string_split(header, chr(9))) WITH ORDINALITY t(x, i)
                       WHERE starts_with(x, 'Estimated revenue (') AND ends_with(x, ')')
                       ORDER BY i LIMIT 1), '$') AS currency
      FROM l),
g AS (SELECT seller_id, date, min(currency) AS currency FROM c GROUP BY ALL)
SELECT *, count(DISTINCT currency) OVER (PARTITION BY seller_id) > 1 AS changes FROM g"""

LATE_DELIVERIES_SQL = """
SELECT path, any_value(seller_id) AS seller_id, any_value(date) AS date,
       min(delivered_at) AS first_delivered_at,
       floor((epoch(min(delivered_at)) - epoch(any_value(date) + INTERVAL 1 DAY)) / 3600)::BIGINT AS hours_late,
       floor((epoch(min(delivered_at)) - epoch(any_value(date) + INTERVAL 1 DAY)) / 3600) >= 48 AS late,
       count(*) AS n_deliveries
FROM auction_files WHERE file_name <> '_SUCCESS' AND size_bytes > 0 GROUP BY path"""

_LATEST_DELIVERY_SQL = """
latest AS (
    SELECT delivery_id FROM (
        SELECT source_file, delivery_id,
               row_number() OVER (PARTITION BY source_file
                                  ORDER BY max(loaded_at) DESC, delivery_id DESC) AS rn
        FROM auction_rows GROUP BY source_file, delivery_id)
    WHERE rn = 1)"""

VALIDATE_AUCTION_FILES_SQL = "WITH " + _LATEST_DELIVERY_SQL + """,
k AS (SELECT * FROM auction_rows WHERE delivery_id IN (SELECT delivery_id FROM latest)),
g AS (SELECT source_file, any_value(seller_id) AS seller_id, any_value(date) AS date,
             any_value(delivery_id) AS delivery_id, count(DISTINCT line_no) AS n_lines,
             count(*) - count(DISTINCT line_no) AS n_replayed,
             count(DISTINCT line_no) FILTER (WHERE ad_requests IS NULL OR imps IS NULL OR ad_e_cpm IS NULL
                                             OR estimated_revenue IS NULL) AS n_null_measure,
             count(DISTINCT line_no) FILTER (WHERE imps > ad_requests) AS n_imps_over_requests,
             count(DISTINCT line_no) FILTER (WHERE channel IS NULL OR NOT regexp_full_match(
                 lower(trim(channel)), '(ad|ada|adg)_(opt|ex[0-8]|bc)')) AS n_bad_channel,
             count(DISTINCT line_no) FILTER (WHERE currency IS NULL) AS n_no_currency
      FROM k GROUP BY source_file)
SELECT *, n_null_measure + n_bad_channel <= 0.01 * n_lines AS passed FROM g"""

REDELIVERY_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM auction_rows),
d AS (SELECT source_file, delivery_id, min(loaded_at) AS t, count(*) AS rows, sum(imps)::BIGINT AS imps,
             sum(estimated_revenue) AS revenue
      FROM l GROUP BY ALL),
g AS (SELECT source_file, count(*) AS n_deliveries,
             arg_min(delivery_id, (t, delivery_id)) AS first_delivery,
             arg_max(delivery_id, (t, delivery_id)) AS last_delivery
      FROM d GROUP BY source_file HAVING count(*) >= 2)
SELECT g.source_file, n_deliveries, first_delivery, last_delivery, f.rows AS first_rows, x.rows AS last_rows,
       f.imps AS first_imps, x.imps AS last_imps, f.revenue AS first_revenue, x.revenue AS last_revenue,
       x.revenue - f.revenue AS revenue_change
FROM g JOIN d f ON f.delivery_id = g.first_delivery JOIN d x ON x.delivery_id = g.last_delivery"""

_HEADERS_SQL = """
heads AS (SELECT source_file, string_split(line, chr(9)) AS hf FROM log_lines WHERE line_no = 1),
body AS (SELECT l.source_file, l.line_no, l.line, h.hf, len(h.hf) AS header_count,
                CASE WHEN l.line = '' THEN 0 ELSE len(string_split(l.line, chr(9))) END AS field_count,
                string_split(l.line, chr(9)) AS f
         FROM log_lines l JOIN heads h USING (source_file) WHERE l.line_no > 1)"""

QUARANTINE_BAD_LINES_SQL = "WITH " + _HEADERS_SQL + """
SELECT source_file, line_no, CASE WHEN field_count = 0 THEN 'blank' ELSE 'too_many_fields' END AS reason,
       field_count::INT AS field_count, header_count::INT AS header_count, line
FROM body WHERE field_count = 0 OR field_count > header_count"""

_FIELD_SQL = """(SELECT nullif(f[min(i)], '') FROM unnest(hf) WITH ORDINALITY t(x, i)
         WHERE list_contains((SELECT ext_names FROM column_catalog WHERE name = '{name}'), x))"""


def _int_sql(name: str) -> str:
    v = _FIELD_SQL.format(name=name)
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN CAST({v} AS BIGINT) END AS {name}"


def _amount_sql(name: str) -> str:
    v = _FIELD_SQL.format(name=name)
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({v} AS DOUBLE) END AS {name}")


PARSE_LEGACY_LOGS_SQL = "WITH " + _HEADERS_SQL + """
SELECT source_file, line_no, split_part(source_file, '/', 2) AS seller_id,
       CAST(split_part(source_file, '/', 3) AS DATE) AS date,
       """ + _FIELD_SQL.format(name="channel") + """ AS channel,
       """ + _int_sql("ad_requests") + """,
       """ + _int_sql("imps") + """,
       """ + _amount_sql("ad_e_cpm") + """,
       """ + _amount_sql("estimated_revenue") + """,
       """ + _FIELD_SQL.format(name="site") + """ AS site,
       """ + _FIELD_SQL.format(name="device") + """ AS device,
       """ + _FIELD_SQL.format(name="country") + """ AS country,
       """ + _FIELD_SQL.format(name="buyer") + """ AS buyer,
       (SELECT x[20:length(x) - 1] FROM unnest(hf) WITH ORDINALITY t(x, i)
        WHERE starts_with(x, 'Estimated revenue (') AND ends_with(x, ')') ORDER BY i LIMIT 1) AS currency
FROM body WHERE field_count > 0 AND field_count <= header_count"""

DELIVERY_RECONCILIATION_SQL = """
WITH l AS (
    SELECT path, arg_max(delivery_id, (delivered_at, delivery_id)) AS listed_delivery,
           arg_max(size_bytes, (delivered_at, delivery_id)) AS size_bytes
    FROM auction_files WHERE file_name <> '_SUCCESS' GROUP BY path),
r AS (
    SELECT source_file AS path, delivery_id, max(loaded_at) AS last_load, count(DISTINCT line_no) AS n
    FROM auction_rows GROUP BY ALL),
d AS (SELECT path, delivery_id AS loaded_delivery, n FROM r QUALIFY row_number() OVER (PARTITION BY path ORDER BY last_load DESC, delivery_id DESC) = 1)
SELECT path, CASE WHEN listed_delivery IS NULL THEN 'unlisted' WHEN loaded_delivery IS NULL THEN 'no_rows'
                  WHEN listed_delivery = loaded_delivery THEN 'current' ELSE 'mismatch' END AS status,
       listed_delivery, loaded_delivery, size_bytes, coalesce(n, 0) AS n_lines
FROM l FULL JOIN d USING (path)"""

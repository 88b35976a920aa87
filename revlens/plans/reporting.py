"""Report tables over the current auction log: plain aggregates, segments,
filters, pivots, shares, top-k and data-quality views.

Each report is one Spark job over all sellers.  Lines are pre-aggregated to the
report grain first (partial aggregation before every shuffle), and windows
(shares, ranks, history) run on that small aggregate, partitioned by seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.metrics import cpm, fill_rate, rpm
from revlens.functions.periods import iso_week_start, month_label
from revlens.functions.stored import null_on_zero_division
from revlens.operators.compare import segment_vs_all, share_of_total
from revlens.operators.filters import include_exclude, member_filter, with_stored_filter
from revlens.sources.auction_log import CURRENT_LINES_SQL, current_clean_lines, latest_deliveries
from revlens.sources.tables import EVERYTHING, Scope, Tables


def _lines(spark: SparkSession, root: str, scope: Scope, *columns: str) -> DataFrame:
    return current_clean_lines(Tables(spark, root, scope).auction_rows, columns)


# ------------------------------------------------------------ plain aggregates

def channel_daily_metrics(lines: DataFrame) -> DataFrame:
    """Requests, impressions, revenue and ratios per seller, day and normalised channel."""
    g = lines.groupBy("seller_id", "date", "channel").agg(
        F.sum("ad_requests").alias("ad_requests"), F.sum("imps").alias("imps"),
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_rows"))
    return g.select("seller_id", "date", "channel", "ad_requests", "imps", "revenue",
                    rpm().alias("rpm"), cpm().alias("cpm"), fill_rate().alias("fill_rate"), "n_rows")


def revenue_repair_audit(lines: DataFrame) -> DataFrame:
    """Reported, always-recomputed and threshold-repaired revenue per seller and day."""
    recomputed = F.col("imps") * F.col("ad_e_cpm") / F.lit(1000)
    below = (F.col("estimated_revenue") < 60) & F.col("imps").isNotNull() & F.col("ad_e_cpm").isNotNull()
    return lines.groupBy("seller_id", "date").agg(
        F.sum("estimated_revenue").alias("reported"),
        F.sum(recomputed).alias("recomputed"),
        F.sum("revenue").alias("repaired"),
        F.count(F.when(below, F.lit(1))).alias("n_repaired"))


def orphan_sellers(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sellers sending logs but missing from the registry, with their volume."""
    g = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("revenue").alias("revenue"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return g.join(sellers.select("seller_id"), "seller_id", "left_anti")


# ------------------------------------------------------------ segments and filters

COUNTRIES_CHOSEN = ["FR", "DE"]


def segment_report(lines: DataFrame, merged_label: str | None = None) -> DataFrame:
    """Chosen countries (or their merge) next to an ALL row, per seller."""
    t = segment_vs_all(lines, ["seller_id"], "country", COUNTRIES_CHOSEN,
                       {"revenue": "sum", "ad_requests": "sum"}, merged_label=merged_label)
    return t.select("seller_id", "segment", "revenue", "ad_requests", rpm().alias("rpm"))


def segment_vs_all_wide(lines: DataFrame) -> DataFrame:
    """Revenue of FR, DE and all countries side by side per seller-day, absent as 0."""
    def rev(country):
        return F.coalesce(F.sum(F.when(F.col("country") == country, F.col("revenue"))), F.lit(0.0))
    g = lines.groupBy("seller_id", "date").agg(
        rev("FR").alias("revenue_fr"), rev("DE").alias("revenue_de"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_all"),
        F.sum("ad_requests").alias("ad_requests"))
    return g.select("seller_id", "date", "revenue_fr", "revenue_de", "revenue_all",
                    rpm("revenue_all").alias("rpm_all"))


BUYER_TEXT = "Net"


def buyer_filter_contains(lines: DataFrame, text: str = BUYER_TEXT) -> DataFrame:
    """Per seller, buyers whose name contains ``text`` literally (case-sensitive)."""
    return (lines.filter(member_filter("buyer", "contains", text))
            .groupBy("seller_id", "buyer")
            .agg(F.sum("revenue").alias("revenue"), F.sum("imps").alias("imps"),
                 F.count(F.lit(1)).alias("n_rows")))


DEVICE_RULES = {"device": (True, ["Desktop", "Mobile"]), "country": (False, ["XX"])}


def include_exclude_report(lines: DataFrame, rules=None) -> DataFrame:
    """Per seller and device, revenue after include and exclude lists, ANDed."""
    return (lines.filter(include_exclude(rules or DEVICE_RULES))
            .groupBy("seller_id", "device")
            .agg(F.sum("revenue").alias("revenue"), F.sum("ad_requests").alias("ad_requests")))


DEVICE_COLUMNS = [("desktop", "Desktop"), ("mobile", "Mobile"), ("tablet", "Tablet"),
                  ("connected_tv", "Connected TV")]


def device_pivot_row(lines: DataFrame) -> DataFrame:
    """One row: revenue per device category and the total (a pivot without keys)."""
    cells = [F.sum(F.when(F.col("device") == value, F.col("revenue"))).alias(name)
             for name, value in DEVICE_COLUMNS]
    return lines.agg(*cells, F.sum("revenue").alias("total"))


def custom_filter_revenue(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per registered seller, period revenue after the seller's own stored filter."""
    filters = sellers.select("seller_id", "custom_filter")
    tagged = with_stored_filter(lines.join(filters, "seller_id"), filters, "custom_filter", "_keep")
    return tagged.groupBy("seller_id").agg(
        F.sum(F.when(F.col("_keep"), F.col("revenue"))).alias("revenue"),
        F.sum(F.when(F.col("_keep"), F.col("ad_requests"))).alias("ad_requests"),
        F.count(F.when(F.col("_keep"), F.lit(1))).alias("n_kept"),
        F.count(F.lit(1)).alias("n_all"))


# ------------------------------------------------------------ re-aggregation and metrics

def weekly_reaggregate(lines: DataFrame) -> DataFrame:
    """Daily per-channel rows rolled up to seller and ISO week.

    Amounts are summed; the daily RPMs are averaged as they stand (a coarse
    view kept for continuity) and RPM is also recomputed from the week's sums.
    """
    daily = (lines.groupBy("seller_id", "date", "channel")
             .agg(F.sum("revenue").alias("revenue"), F.sum("ad_requests").alias("ad_requests"))
             .withColumn("daily_rpm", rpm()))
    weekly = (daily.withColumn("week", iso_week_start("date"))
              .groupBy("seller_id", "week")
              .agg(F.sum("revenue").alias("revenue"), F.sum("ad_requests").alias("ad_requests"),
                   F.avg("daily_rpm").alias("avg_daily_rpm")))
    return weekly.select("seller_id", "week", "revenue", "ad_requests", "avg_daily_rpm", rpm().alias("rpm"))


def calculated_metrics(spark: SparkSession, catalog: DataFrame, available: list[str]) -> list[tuple[str, str, list[str]]]:
    """Calculated catalog metrics whose required fields are all in ``available``.

    The catalog is a small fixed configuration table, read to the driver.
    """
    rows = (catalog.filter(F.col("kind") == "calculated")
            .select("name", "calc", "required_fields").collect())
    out = []
    for r in sorted(rows, key=lambda r: r["name"]):
        fields = list(r["required_fields"] or [])
        if r["calc"] and fields and all(f in available for f in fields):
            out.append((r["name"], r["calc"], fields))
    return out


def custom_metric(spark: SparkSession, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per seller and day, every calculated metric computable from the log, in long form."""
    metrics = calculated_metrics(spark, catalog, lines.columns)
    fields = sorted({f for _, _, fs in metrics for f in fs})
    sums = lines.groupBy("seller_id", "date").agg(*[F.sum(f).alias(f) for f in fields])
    with null_on_zero_division(spark):
        cells = [F.struct(F.lit(name).alias("metric"), F.expr(calc).cast("double").alias("value"))
                 for name, calc, _ in metrics]
        out = sums.select("seller_id", "date", F.explode(F.array(*cells)).alias("m"))
        out = out.select("seller_id", "date", "m.metric", "m.value")
    return out


# ------------------------------------------------------------ shares and rankings

def device_share_of_day(lines: DataFrame) -> DataFrame:
    """Each device's share of its seller-day revenue (null device is its own group)."""
    g = lines.groupBy("seller_id", "date", "device").agg(F.sum("revenue").alias("revenue"))
    return g.withColumn("share", share_of_total("revenue", ["seller_id", "date"]))


def buyer_revenue_mix(lines: DataFrame) -> DataFrame:
    """Each buyer's share of the seller's period revenue (null buyer is its own group)."""
    g = lines.groupBy("seller_id", "buyer").agg(F.sum("revenue").alias("revenue"))
    return g.withColumn("share", share_of_total("revenue", ["seller_id"]))


def top_sites(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per seller, the ``k`` sites with most revenue and their share of the seller's revenue.

    The rank filter lets Spark cut each seller's candidates before the window
    shuffle (window group limit), so only the top rows of every task move.
    """
    g = lines.groupBy("seller_id", "site").agg(F.sum("revenue").alias("revenue"))
    totals = g.groupBy("seller_id").agg(F.sum("revenue").alias("total"))
    order = Window.partitionBy("seller_id").orderBy(F.col("revenue").desc_nulls_last(), F.col("site").asc())
    ranked = g.filter(F.col("site").isNotNull()).withColumn("rank", F.row_number().over(order))
    return (ranked.filter(F.col("rank") <= k).join(totals, "seller_id")
            .select("seller_id", "rank", "site", "revenue", F.try_divide("revenue", "total").alias("share")))


# ------------------------------------------------------------ history and approximation

def revenue_anomalies(lines: DataFrame, days: int = 28, min_history: int = 7,
                      threshold: float = 3.0) -> DataFrame:
    """Seller-days whose revenue departs from the seller's previous ``days`` days.

    The history is a range window over the day number, so it counts calendar
    days and skips absent ones.
    """
    daily = (lines.groupBy("seller_id", "date").agg(F.sum("revenue").alias("revenue"))
             .withColumn("_day", F.unix_date("date")))
    hist = Window.partitionBy("seller_id").orderBy("_day").rangeBetween(-days, -1)
    t = (daily.withColumn("n_history", F.count(F.lit(1)).over(hist).cast("int"))
         .withColumn("mean", F.avg("revenue").over(hist))
         .withColumn("sd", F.stddev_samp("revenue").over(hist)))
    z = F.when((F.col("n_history") >= min_history) & (F.col("sd") > 0),
               (F.col("revenue") - F.col("mean")) / F.col("sd"))
    t = t.withColumn("z", z)
    return t.select("seller_id", "date", "revenue", "n_history", "mean", "sd", "z",
                    (F.abs("z") > threshold).alias("anomaly"))


def approx_distinct_sites(rows: DataFrame, log_entries: int = 15) -> DataFrame:
    """Per seller and month, an approximate distinct count of sites.

    A theta sketch is exact up to its number of entries.  Replayed lines don't change a
    distinct count, so they stay in.
    """
    cur = rows.join(latest_deliveries(rows).select("delivery_id"), "delivery_id", "left_semi")
    return (cur.groupBy("seller_id", month_label("date").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("site", log_entries)).alias("sites")))


def approx_rpm_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per seller, approximate median and 90th percentile of line-level RPM."""
    values = (lines.filter((F.col("ad_requests") > 0) & F.col("revenue").isNotNull())
              .withColumn("v", F.lit(1000) * F.col("revenue") / F.col("ad_requests")))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (values.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("seller_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# ------------------------------------------------------------ table level

def run_channel_daily_metrics(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return channel_daily_metrics(_lines(spark, root, scope, "seller_id", "date", "channel", "ad_requests",
                                        "imps", "ad_e_cpm", "estimated_revenue"))


def run_revenue_repair_audit(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return revenue_repair_audit(_lines(spark, root, scope, "seller_id", "date", "imps", "ad_e_cpm",
                                       "estimated_revenue"))


def run_orphan_sellers(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, root, scope)
    lines = current_clean_lines(t.auction_rows, ["seller_id", "date", "imps", "ad_e_cpm", "estimated_revenue"])
    return orphan_sellers(lines, t.sellers)


_SEGMENT_COLS = ("seller_id", "country", "ad_requests", "imps", "ad_e_cpm", "estimated_revenue")


def run_segment_vs_all(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return segment_report(_lines(spark, root, scope, *_SEGMENT_COLS))


def run_segment_group_vs_all(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return segment_report(_lines(spark, root, scope, *_SEGMENT_COLS), merged_label="FR+DE")


def run_segment_vs_all_wide(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return segment_vs_all_wide(_lines(spark, root, scope, "date", *_SEGMENT_COLS))


def run_buyer_filter_contains(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return buyer_filter_contains(_lines(spark, root, scope, "seller_id", "buyer", "imps", "ad_e_cpm",
                                        "estimated_revenue"))


def run_include_exclude_filter(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return include_exclude_report(_lines(spark, root, scope, "seller_id", "device", "country", "ad_requests",
                                         "imps", "ad_e_cpm", "estimated_revenue"))


def run_device_pivot_row(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return device_pivot_row(_lines(spark, root, scope, "device", "imps", "ad_e_cpm", "estimated_revenue"))


def run_custom_filter_revenue(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, root, scope)
    lines = current_clean_lines(t.auction_rows, ["seller_id", "date", "channel", "site", "device",
                                                 "country", "buyer", "ad_requests", "imps",
                                                 "ad_e_cpm", "estimated_revenue"])
    return custom_filter_revenue(lines, t.sellers)


def run_weekly_reaggregate(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return weekly_reaggregate(_lines(spark, root, scope, "seller_id", "date", "channel", "ad_requests",
                                     "imps", "ad_e_cpm", "estimated_revenue"))


def run_custom_metric(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, root, scope)
    lines = current_clean_lines(t.auction_rows, ["seller_id", "date", "channel", "ad_requests", "imps",
                                                 "ad_e_cpm", "estimated_revenue", "bids", "won_imps"])
    return custom_metric(spark, lines, t.column_catalog)


def run_device_share_of_day(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return device_share_of_day(_lines(spark, root, scope, "seller_id", "date", "device", "imps", "ad_e_cpm",
                                      "estimated_revenue"))


def run_buyer_revenue_mix(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return buyer_revenue_mix(_lines(spark, root, scope, "seller_id", "buyer", "imps", "ad_e_cpm",
                                    "estimated_revenue"))


def run_top_sites(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return top_sites(_lines(spark, root, scope, "seller_id", "site", "imps", "ad_e_cpm", "estimated_revenue"))


def run_revenue_anomalies(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, root, scope)
    lines = current_clean_lines(t.auction_rows, ["seller_id", "date", "imps", "ad_e_cpm", "estimated_revenue"])
    lines = lines.join(t.sellers.select("seller_id"), "seller_id", "left_semi")
    return revenue_anomalies(lines)


def run_approx_distinct_sites(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return approx_distinct_sites(Tables(spark, root, scope).auction_rows)


def run_approx_rpm_quantiles(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    return approx_rpm_quantiles(_lines(spark, root, scope, "seller_id", "ad_requests", "imps", "ad_e_cpm",
                                       "estimated_revenue"))


# ------------------------------------------------------------ checking SQL
# DuckDB statements of what each report returns, over views named after the
# tables.  Tests compare the Spark reports with them.

_W = "WITH " + CURRENT_LINES_SQL

CHANNEL_DAILY_METRICS_SQL = _W + """,
g AS (SELECT seller_id, date, channel, sum(ad_requests)::BIGINT AS ad_requests,
             sum(imps)::BIGINT AS imps, sum(revenue) AS revenue, count(*) AS n_rows
      FROM lines GROUP BY ALL)
SELECT seller_id, date, channel, ad_requests, imps, revenue,
       1000 * revenue / nullif(ad_requests, 0) AS rpm, 1000 * revenue / nullif(imps, 0) AS cpm,
       imps / nullif(ad_requests, 0) AS fill_rate, n_rows
FROM g"""

REVENUE_REPAIR_AUDIT_SQL = _W + """
SELECT seller_id, date, sum(estimated_revenue) AS reported,
       sum(imps * ad_e_cpm / 1000) AS recomputed, sum(revenue) AS repaired,
       count(*) FILTER (WHERE estimated_revenue < 60 AND imps IS NOT NULL
                        AND ad_e_cpm IS NOT NULL) AS n_repaired
FROM lines GROUP BY ALL"""

ORPHAN_SELLERS_SQL = _W + """
SELECT seller_id, count(*) AS n_rows, sum(revenue) AS revenue, min(date) AS first_date,
       max(date) AS last_date
FROM lines WHERE seller_id NOT IN (SELECT seller_id FROM sellers) GROUP BY seller_id"""

_SEG = """
SELECT seller_id, segment, revenue, ad_requests, 1000 * revenue / nullif(ad_requests, 0) AS rpm
FROM (
  SELECT seller_id, {label} AS segment, sum(revenue) AS revenue, sum(ad_requests)::BIGINT AS ad_requests
  FROM lines WHERE country IN ('FR', 'DE') GROUP BY ALL
  UNION ALL
  SELECT seller_id, 'ALL', sum(revenue), sum(ad_requests)::BIGINT FROM lines GROUP BY seller_id)"""

SEGMENT_VS_ALL_SQL = _W + _SEG.format(label="country")
SEGMENT_GROUP_VS_ALL_SQL = _W + _SEG.format(label="'FR+DE'")

SEGMENT_VS_ALL_WIDE_SQL = _W + """
SELECT seller_id, date,
       coalesce(sum(revenue) FILTER (WHERE country = 'FR'), 0) AS revenue_fr,
       coalesce(sum(revenue) FILTER (WHERE country = 'DE'), 0) AS revenue_de,
       coalesce(sum(revenue), 0) AS revenue_all,
       1000 * coalesce(sum(revenue), 0) / nullif(sum(ad_requests), 0) AS rpm_all
FROM lines GROUP BY ALL"""

BUYER_FILTER_CONTAINS_SQL = _W + """
SELECT seller_id, buyer, sum(revenue) AS revenue, sum(imps)::BIGINT AS imps, count(*) AS n_rows
FROM lines WHERE contains(buyer, 'Net') GROUP BY ALL"""

INCLUDE_EXCLUDE_FILTER_SQL = _W + """
SELECT seller_id, device, sum(revenue) AS revenue, sum(ad_requests)::BIGINT AS ad_requests
FROM lines WHERE device IN ('Desktop', 'Mobile') AND country NOT IN ('XX') GROUP BY ALL"""

DEVICE_PIVOT_ROW_SQL = _W + """
SELECT sum(revenue) FILTER (WHERE device = 'Desktop') AS desktop,
       sum(revenue) FILTER (WHERE device = 'Mobile') AS mobile,
       sum(revenue) FILTER (WHERE device = 'Tablet') AS tablet,
       sum(revenue) FILTER (WHERE device = 'Connected TV') AS connected_tv,
       sum(revenue) AS total
FROM lines"""

WEEKLY_REAGGREGATE_SQL = _W + """,
d AS (SELECT seller_id, date, channel, sum(revenue) AS revenue, sum(ad_requests)::BIGINT AS ad_requests
      FROM lines GROUP BY ALL)
SELECT seller_id, date_trunc('week', date)::DATE AS week, sum(revenue) AS revenue,
       sum(ad_requests)::BIGINT AS ad_requests,
       avg(1000 * revenue / nullif(ad_requests, 0)) AS avg_daily_rpm,
       1000 * sum(revenue) / nullif(sum(ad_requests), 0) AS rpm
FROM d GROUP BY ALL"""

DEVICE_SHARE_OF_DAY_SQL = _W + """,
g AS (SELECT seller_id, date, device, sum(revenue) AS revenue FROM lines GROUP BY ALL)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY seller_id, date), 0) AS share FROM g"""

BUYER_REVENUE_MIX_SQL = _W + """,
g AS (SELECT seller_id, buyer, sum(revenue) AS revenue FROM lines GROUP BY ALL)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY seller_id), 0) AS share FROM g"""

TOP_SITES_SQL = _W + """,
g AS (SELECT seller_id, site, sum(revenue) AS revenue FROM lines GROUP BY ALL),
s AS (SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY seller_id), 0) AS share FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY seller_id
                                   ORDER BY revenue DESC NULLS LAST, site ASC)::INT AS rank
      FROM s WHERE site IS NOT NULL)
SELECT seller_id, rank, site, revenue, share FROM r WHERE rank <= 10"""

CUSTOM_METRIC_SQL = _W + """,
g AS (SELECT seller_id, date, sum(revenue) AS revenue, sum(ad_requests) AS ad_requests,
             sum(imps) AS imps, sum(bids) AS bids, sum(won_imps) AS won_imps
      FROM lines GROUP BY ALL)
SELECT seller_id, date, 'cpm' AS metric, 1000 * revenue / nullif(imps, 0) AS value FROM g
UNION ALL SELECT seller_id, date, 'fill_rate', imps / nullif(ad_requests, 0) FROM g
UNION ALL SELECT seller_id, date, 'rpm', 1000 * revenue / nullif(ad_requests, 0) FROM g
UNION ALL SELECT seller_id, date, 'win_rate', won_imps / nullif(bids, 0) FROM g"""

REVENUE_ANOMALIES_SQL = _W + """,
d AS (SELECT seller_id, date, sum(revenue) AS revenue FROM lines
      WHERE seller_id IN (SELECT seller_id FROM sellers) GROUP BY ALL),
h AS (SELECT d.seller_id, d.date, any_value(d.revenue) AS revenue, count(p.date)::INT AS n_history,
             avg(p.revenue) AS mean, stddev_samp(p.revenue) AS sd
      FROM d LEFT JOIN d p ON p.seller_id = d.seller_id
                          AND p.date BETWEEN d.date - INTERVAL 28 DAY AND d.date - INTERVAL 1 DAY
      GROUP BY d.seller_id, d.date)
SELECT seller_id, date, revenue, n_history, mean, sd,
       CASE WHEN n_history >= 7 AND sd > 0 THEN (revenue - mean) / sd END AS z,
       abs(CASE WHEN n_history >= 7 AND sd > 0 THEN (revenue - mean) / sd END) > 3 AS anomaly
FROM h"""

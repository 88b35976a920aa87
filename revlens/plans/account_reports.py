"""Reports as account managers order them: for a period and their sellers, from the raw
exports if need be, and as the month's mails.

A period report holds each seller's summary and its daily rows in one table.  Both come from
one grouping-sets aggregate over the same per-channel sums, so the log is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import formatting as fmt
from revlens.functions.metrics import DEFAULT_PRODUCT, derived
from revlens.functions.periods import month_name, month_start
from revlens.operators.benchmark import channel_rollup, measured_and_control, measured_vs_control
from revlens.plans.publish import publish_raw_logs
from revlens.plans.quality import PARSE_LEGACY_LOGS_SQL
from revlens.plans.uplift import UPLIFT_COLUMNS
from revlens.session import scratch_path
from revlens.sinks.writers import stable, write_with_empty_partitions
from revlens.sources.auction_log import CURRENT_LINES_SQL, current_clean_lines, read_curated_lines
from revlens.sources.registry import SELLER_ARMS_SQL, mailed_sellers, name_or_id, product_channels, registered
from revlens.sources.tables import Scope, Tables

PERIOD_METRICS = ("uplift_cur", "uplift_perc", "rpm", "rpm_bc", "cpm")


def period_report(lines: DataFrame, arms: DataFrame, metrics: tuple[str, ...] = PERIOD_METRICS) -> DataFrame:
    """Per seller with measured lines the summary (``date`` null), and one row for each day with control lines.

    ``lines`` are current and clean; ``arms`` names the sellers reported on.  Lines without a day count in
    the summary alone.
    """
    joined = channel_rollup(lines, ["date"]).join(arms, ["seller_id", "channel"])
    sums = joined.groupingSets([["seller_id", "date"], ["seller_id"]], "seller_id", "date").agg(
        *measured_and_control(), (F.grouping("date") == 1).alias("is_summary"))
    return (sums.filter(F.col("is_summary") | (F.col("has_control") & F.col("date").isNotNull()))
            .select("seller_id", "date", "revenue", *[derived(m) for m in metrics]))


def chosen_sellers(sellers: DataFrame, tam: str | None = None, ids: tuple[str, ...] = ()) -> DataFrame:
    """Sellers to be mailed, of one account manager if ``tam`` is given, and among ``ids`` unless it is empty."""
    out = mailed_sellers(sellers)
    if tam is not None:
        out = out.filter(F.col("tam") == tam)
    return out.filter(F.col("seller_id").isin(*ids)) if ids else out


def _ordered(spark: SparkSession, root: str, start: str, end: str, tam: str | None,
             ids: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """The chosen sellers and their period report; only their log lines of the period leave the scan."""
    t = Tables(spark, root, Scope(start, end))
    sellers = chosen_sellers(t.sellers, tam, ids)
    lines = current_clean_lines(registered(t.auction_rows, sellers), UPLIFT_COLUMNS)
    return sellers, period_report(lines, product_channels(sellers, t.products))


def run_seller_period_report(spark: SparkSession, root: str, start: str = "2024-02-01", end: str = "2024-02-29",
                             tam: str | None = "dana", sellers: tuple[str, ...] = ()) -> DataFrame:
    """Summary and daily uplift of one account manager's sellers between two days, both included."""
    return _ordered(spark, root, start, end, tam, sellers)[1]


def publish_seller_period_report(spark: SparkSession, root: str, out: str, start: str, end: str,
                                 tam: str | None = None, sellers: tuple[str, ...] = ()) -> None:
    """Write the summary and the daily table of each chosen seller, one folder per seller.

    A seller without lines in the period gets empty tables.  Sellers not chosen keep theirs.
    """
    chosen, report = _ordered(spark, root, start, end, tam, sellers)
    report = stable(report)
    summary = report.filter("date IS NULL").drop("date")
    for name, table in (("summary", summary), ("daily", report.filter("date IS NOT NULL"))):
        write_with_empty_partitions(table, f"{out.rstrip('/')}/{name}", ["seller_id"], chosen)


def run_report_from_raw_logs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """From raw log exports to every registered seller's uplift: load them into the curated log, then report from it.

    ``store`` is the curated table's folder; a new one under the shared folder is taken without it.  Files
    loaded before are replaced, so running again stores no line twice.
    """
    store = store or scratch_path(spark, "curated-log")
    publish_raw_logs(spark, root, store)
    t = Tables(spark, root)
    return period_report(read_curated_lines(spark, store), product_channels(t.sellers, t.products),
                         ("uplift_cur", "uplift_perc"))


# ------------------------------------------------------------ mails

def uplift_mailing(lines: DataFrame, sellers: DataFrame, products: DataFrame, month: str) -> DataFrame:
    """One mail per seller with an address and measured lines: recipients, subject, message, attachment choice.

    ``lines`` are the current, clean lines of ``month`` (yyyy-MM), with their currency.
    """
    addresses = F.array_sort(F.array_distinct(F.filter("email", lambda a: a.isNotNull())))
    mailed = (mailed_sellers(sellers).withColumn("recipients", addresses).filter(F.size("recipients") > 0)
              .withColumn("product", F.coalesce("product", F.lit(DEFAULT_PRODUCT))))
    pretty = F.broadcast(products.select("product", F.col("pretty_name").alias("product_name")))
    symbol = fmt.only_value("currency").alias("symbol")
    sums = measured_vs_control(channel_rollup(lines, ["currency"]), product_channels(mailed, products), [],
                               extra_aggs=[symbol])
    mails = (sums.join(mailed, "seller_id").join(pretty, "product", "left")
             .withColumn("product_name", F.coalesce("product_name", "product")))
    first = month_start(F.lit(month))
    subject = F.concat_ws(" - ", name_or_id(), F.lit("Uplift Report"), "product_name",
                          F.date_format(first, "MMMM yyyy"))
    message = F.concat(F.lit("In "), month_name(first), F.lit(", a "), fmt.percent(derived("uplift_perc")),
                       F.lit(" uplift on "), F.col("product_name"), F.lit(" accounts for "),
                       fmt.money(derived("uplift_cur"), F.col("symbol")), F.lit(" of additional revenue."))
    return mails.select("seller_id", "recipients", F.col("tam").alias("reply_to"), subject.alias("subject"),
                        message.alias("message"), F.coalesce("attach_file", F.lit(True)).alias("attach_file"))


def run_uplift_mailing(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """The uplift mails of one month (yyyy-MM), for whatever program sends them."""
    t = Tables(spark, root, Scope.of_month(month))
    lines = current_clean_lines(t.auction_rows, (*UPLIFT_COLUMNS, "currency"))
    return uplift_mailing(lines, t.sellers, t.products, month)


def publish_uplift_mailing(spark: SparkSession, root: str, out: str, month: str) -> None:
    """Write the month's mails under ``month=<yyyy-MM>``; a rerun replaces them, even by none."""
    mails = stable(run_uplift_mailing(spark, root, month).withColumn("month", F.lit(month)))
    write_with_empty_partitions(mails, out, ["month"], spark.createDataFrame([(month,)], "month string"))


# ------------------------------------------------------------ checking SQL (DuckDB)

_PERIOD_SUMS_SQL = """
g AS (SELECT seller_id, date, grouping(date) = 1 AS is_summary,
             sum(revenue) AS R, sum(ad_requests)::BIGINT AS Q, sum(imps)::BIGINT AS I,
             sum(revenue) FILTER (WHERE is_control) AS Rb, sum(ad_requests) FILTER (WHERE is_control)::BIGINT AS Qb,
             bool_or(is_control) AS has_control
      FROM measured GROUP BY GROUPING SETS ((seller_id, date), (seller_id)))
SELECT seller_id, date, R AS revenue, R - Q * Rb / nullif(Qb, 0) AS uplift_cur,
       R * Qb / nullif(Rb * Q, 0) - 1 AS uplift_perc"""
_PERIOD_ROWS_SQL = " FROM g WHERE is_summary OR (has_control AND date IS NOT NULL)"

SELLER_PERIOD_REPORT_SQL = "WITH " + CURRENT_LINES_SQL.replace(
    "FROM auction_rows", "FROM (SELECT * FROM auction_rows WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29')"
) + "," + SELLER_ARMS_SQL + """,
measured AS (
    SELECT l.*, a.is_control FROM lines l JOIN arms a USING (seller_id, channel) JOIN sellers s USING (seller_id)
    WHERE s.tam = 'dana' AND coalesce(s.send_mail, true)),""" + _PERIOD_SUMS_SQL + """,
       1000 * R / nullif(Q, 0) AS rpm, 1000 * Rb / nullif(Qb, 0) AS rpm_bc, 1000 * R / nullif(I, 0) AS cpm""" + _PERIOD_ROWS_SQL

REPORT_FROM_RAW_LOGS_SQL = "WITH parsed AS (" + PARSE_LEGACY_LOGS_SQL + ")," + SELLER_ARMS_SQL + """,
lines AS (
    SELECT * REPLACE (lower(trim(channel)) AS channel),
           CASE WHEN estimated_revenue < 60 THEN imps * ad_e_cpm / 1000 ELSE estimated_revenue END AS revenue
    FROM parsed),
measured AS (SELECT l.*, a.is_control FROM lines l JOIN arms a USING (seller_id, channel)),""" + (
    _PERIOD_SUMS_SQL + _PERIOD_ROWS_SQL)

UPLIFT_MAILING_SQL = "WITH " + CURRENT_LINES_SQL.replace(
    "FROM auction_rows", "FROM (SELECT * FROM auction_rows WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')"
) + "," + SELLER_ARMS_SQL + """,
g AS (
    SELECT seller_id, sum(revenue) AS R, sum(ad_requests) AS Q, sum(revenue) FILTER (WHERE is_control) AS Rb,
           sum(ad_requests) FILTER (WHERE is_control) AS Qb,
           CASE WHEN count(DISTINCT currency) = 1 THEN min(currency) ELSE '' END AS symbol
    FROM lines JOIN arms USING (seller_id, channel) GROUP BY seller_id),
u AS (
    SELECT r.*, symbol, R - Q * Rb / nullif(Qb, 0) AS cur, R * Qb / nullif(Rb * Q, 0) - 1 AS perc,
           coalesce(p.pretty_name, product_or_default) AS pretty,
           CASE WHEN trim(coalesce(seller_name, '')) = '' THEN seller_id ELSE seller_name END AS name,
           list_sort(list_distinct(list_filter(email, lambda a: a IS NOT NULL))) AS recipients
    FROM g JOIN reg r USING (seller_id) LEFT JOIN products p ON p.product = product_or_default
    WHERE coalesce(send_mail, true))
SELECT seller_id, recipients, tam AS reply_to, name || ' - Uplift Report - ' || pretty || ' - March 2024' AS subject,
       'In March, a ' || CASE WHEN perc IS NULL THEN '' ELSE format('{:.1f}', 100 * perc) || '%' END
           || ' uplift on ' || pretty || ' accounts for '
           || CASE WHEN cur IS NULL THEN '' ELSE symbol || format('{:,.2f}', cur) END || ' of additional revenue.' AS message,
       coalesce(attach_file, true) AS attach_file
FROM u WHERE len(recipients) > 0"""

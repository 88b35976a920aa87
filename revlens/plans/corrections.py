"""Reports that went out before their logs were complete.

Log files arrive late or are delivered again with other figures.  Every file is seen in two
views, as of the day its month's report was sent and as of now; one aggregate chooses both
deliveries, and one aggregate sums both views, so the log isn't read once for each view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.metrics import uplift_cur
from revlens.functions.periods import month_label
from revlens.sources.auction_log import clean_lines, copies_together
from revlens.sources.registry import SELLER_ARMS_SQL, product_channels, registered
from revlens.sources.tables import EVERYTHING, Scope, Tables

# A month's report is sent on this day of the next month, at midnight UTC.
SENDING_DAY = 2
VIEWS = ("sent", "now")


def loaded_before_sending(sending_day: int = SENDING_DAY) -> Column:
    """True for a log line that was loaded when the report of its month was sent."""
    sent_on = F.unix_date(F.date_add(F.last_day("date"), sending_day)).cast("bigint")
    return F.unix_micros("loaded_at") < sent_on * F.lit(86_400_000_000)


def deliveries_in_views(rows: DataFrame) -> DataFrame:
    """Per file, the delivery that counted when the report was sent (null if none) and the one that counts now.

    ``rows`` have a ``month`` and ``was_loaded``.  The latest load time wins, ties go to the larger delivery id.
    """
    per_delivery = rows.groupBy("seller_id", "month", "source_file", "delivery_id").agg(
        F.max("loaded_at").alias("now"), F.max(F.when(F.col("was_loaded"), F.col("loaded_at"))).alias("sent"))
    latest = [F.max_by("delivery_id", F.when(F.col(v).isNotNull(), F.struct(v, "delivery_id"))).alias(f"{v}_delivery")
              for v in VIEWS]
    return per_delivery.groupBy("seller_id", "month", "source_file").agg(*latest)


def report_corrections(rows: DataFrame, sellers: DataFrame, products: DataFrame,
                       sending_day: int = SENDING_DAY) -> DataFrame:
    """Per seller and month whose files changed since the report was sent: how many did, and revenue and uplift then and now.

    A file delivered again with equal content counts as changed.  Only lines of such seller-months
    are summed.  Figures are null in a view without measured lines.
    """
    log = rows
    rows = (registered(rows, sellers).withColumn("month", month_label("date"))
            .withColumn("was_loaded", loaded_before_sending(sending_day)))
    files = deliveries_in_views(rows)
    changed = (files.groupBy("seller_id", "month")
               .agg(F.count_if(~F.col("sent_delivery").eqNullSafe(F.col("now_delivery"))).alias("n_changed_files"))
               .filter("n_changed_files > 0"))
    picks = files.join(changed, ["seller_id", "month"], "left_semi").drop("seller_id")
    lines = (rows.select("seller_id", "month", "channel", "ad_requests", "imps", "ad_e_cpm", "estimated_revenue",
                         "source_file", "delivery_id", "line_no", "was_loaded")
             .join(picks, ["source_file", "month"])
             .withColumn("in_now", F.col("delivery_id") == F.col("now_delivery"))
             .withColumn("in_sent", F.col("was_loaded") & F.coalesce(F.col("delivery_id") == F.col("sent_delivery"), F.lit(False)))
             .filter("in_now OR in_sent"))
    rollup = (clean_lines(copies_together(lines, log).distinct()).groupBy("seller_id", "month", "channel", "in_now", "in_sent")
              .agg(F.sum("revenue").alias("revenue"), F.sum("ad_requests").alias("ad_requests")))
    arms = product_channels(sellers, products)
    sums = rollup.join(arms, ["seller_id", "channel"]).groupBy("seller_id", "month").agg(*[
        F.sum(F.when(F.col(f"in_{view}") & (F.col("is_control") | F.lit(not control)), F.col(measure)))
        .alias(f"{view}_{measure}{'_bc' if control else ''}")
        for view in VIEWS for measure in ("revenue", "ad_requests") for control in (False, True)])

    def uplift(view: str) -> Column:
        return uplift_cur(*[f"{view}_{c}" for c in ("revenue", "ad_requests", "revenue_bc", "ad_requests_bc")])

    return (changed.join(sums, ["seller_id", "month"], "left")
            .select("seller_id", "month", "n_changed_files", "sent_revenue", F.col("now_revenue").alias("revenue"),
                    uplift("sent").alias("sent_uplift_cur"), uplift("now").alias("uplift_cur")))


def run_report_corrections(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    """Monthly seller reports to be corrected, with the figures then and now."""
    t = Tables(spark, root, scope)
    return report_corrections(t.auction_rows, t.sellers, t.products)


# Checking SQL (DuckDB)
REPORT_CORRECTIONS_SQL = "WITH " + SELLER_ARMS_SQL + """,
r AS (
    SELECT *, strftime(date, '%Y-%m') AS month,
           epoch_us(loaded_at) < epoch_us((date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 1 DAY)::TIMESTAMP) AS early
    FROM auction_rows WHERE seller_id IN (SELECT seller_id FROM sellers)),
d AS (
    SELECT seller_id, month, source_file,
           arg_max(delivery_id, (loaded_at, delivery_id)) AS now_d,
           arg_max(delivery_id, (loaded_at, delivery_id)) FILTER (WHERE early) AS sent_d
    FROM r GROUP BY ALL),
c AS (
    SELECT seller_id, month, count(*) AS n_changed_files FROM d WHERE sent_d IS DISTINCT FROM now_d GROUP BY ALL),
v AS (
    SELECT DISTINCT r.*, delivery_id = now_d AS in_now, early AND delivery_id IS NOT DISTINCT FROM sent_d AS in_sent
    FROM r JOIN d USING (seller_id, month, source_file)),
m AS (
    SELECT v.seller_id, month, in_now, in_sent, ad_requests, is_control,
           CASE WHEN estimated_revenue < 60 THEN imps * ad_e_cpm / 1000 ELSE estimated_revenue END AS revenue
    FROM v JOIN arms a ON a.seller_id = v.seller_id AND a.channel = lower(trim(v.channel))),
s AS (
    SELECT seller_id, month,
           sum(revenue) FILTER (WHERE in_sent) AS R0, sum(ad_requests) FILTER (WHERE in_sent) AS Q0,
           sum(revenue) FILTER (WHERE in_sent AND is_control) AS Rb0,
           sum(ad_requests) FILTER (WHERE in_sent AND is_control) AS Qb0,
           sum(revenue) FILTER (WHERE in_now) AS R1, sum(ad_requests) FILTER (WHERE in_now) AS Q1,
           sum(revenue) FILTER (WHERE in_now AND is_control) AS Rb1,
           sum(ad_requests) FILTER (WHERE in_now AND is_control) AS Qb1
    FROM m GROUP BY ALL)
SELECT seller_id, month, n_changed_files, R0 AS sent_revenue, R1 AS revenue,
       R0 - Q0 * Rb0 / nullif(Qb0, 0) AS sent_uplift_cur, R1 - Q1 * Rb1 / nullif(Qb1, 0) AS uplift_cur
FROM c LEFT JOIN s USING (seller_id, month)"""

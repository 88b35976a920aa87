"""One log history from both generations: daily logs, and the older exports for seller-days without any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.quality import PARSE_LEGACY_LOGS_SQL
from revlens.sinks.writers import write_partitions
from revlens.sources.auction_log import CURATED_AUCTION_LOG_SQL, CURATED_COLUMNS, curate_auction_log, curate_parsed_lines
from revlens.sources.legacy_logs import parse_log_lines
from revlens.sources.tables import Tables


def log_history(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Curated lines with their ``origin``: ``daily``, or ``legacy`` on seller-days that have no daily log.

    Parsed lines of files whose path holds no date are left out.
    """
    covered = rows.select("seller_id", "date").distinct()
    legacy = curate_parsed_lines(parsed).filter(F.col("date").isNotNull()).join(covered, ["seller_id", "date"], "left_anti")
    parts = {"daily": curate_auction_log(rows), "legacy": legacy}
    daily, legacy = (part.select(F.lit(origin).alias("origin"), *CURATED_COLUMNS) for origin, part in parts.items())
    return daily.unionByName(legacy)


def run_legacy_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every log line on record, whichever generation of logs holds it."""
    t = Tables(spark, root)
    return log_history(t.auction_rows, parse_log_lines(t.log_lines, t.column_catalog))


def publish_log_history(spark: SparkSession, root: str, out: str) -> None:
    """Write the history by seller and day; a daily log that arrives later replaces the day's older lines."""
    write_partitions(run_legacy_history_backfill(spark, root), out, ["seller_id", "date"])


# Checking SQL (DuckDB)
LEGACY_HISTORY_BACKFILL_SQL = "WITH daily AS (" + CURATED_AUCTION_LOG_SQL + "), parsed AS (" + PARSE_LEGACY_LOGS_SQL + """)
SELECT 'daily' AS origin, * FROM daily
UNION ALL
SELECT 'legacy', seller_id, date, lower(trim(channel)), site, device, country, buyer, ad_requests, imps, ad_e_cpm,
       CASE WHEN estimated_revenue < 60 THEN imps * ad_e_cpm / 1000 ELSE estimated_revenue END, currency, source_file, line_no, NULL
FROM parsed WHERE date IS NOT NULL AND (seller_id, date) NOT IN (SELECT DISTINCT seller_id, date FROM auction_rows)"""

"""The delivered auction log: from raw deliveries to current, clean lines.

A daily log file (``source_file``) may be delivered several times; each
delivery has its own ``delivery_id`` and load time.  Only the latest delivery of
a file is current, and a line replayed inside one delivery counts once.

Plan shape: the deliveries of a file are compared in an aggregate over
``(source_file, delivery_id)`` that Spark partially aggregates before its
shuffle, so only one row per delivery moves.  Its result, the ids of superseded
deliveries, is broadcast to filter the lines where they are read.  Replayed
copies are then removed by a hash ``distinct`` after the only shuffle of whole
lines.  That is keyed on the line's identity, which spreads even a file holding
a third of the data over every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.metrics import normalized_channel, repaired_revenue


TASK_LINES = 500_000  # log lines that one task compares, at most on average


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per source_file: the delivery with the latest load time.

    Ties on load time go to the larger delivery id.
    """
    per_delivery = (rows.groupBy("source_file", "delivery_id")
                    .agg(F.max("loaded_at").alias("loaded_at")))
    return (per_delivery.groupBy("source_file")
            .agg(F.max_by("delivery_id", F.struct("loaded_at", "delivery_id")).alias("delivery_id"),
                 F.max("loaded_at").alias("loaded_at")))


def superseded_deliveries(rows: DataFrame) -> DataFrame:
    """Ids of the deliveries that are the latest one of no file: only redelivered files have any."""
    files = (rows.groupBy("source_file", "delivery_id").agg(F.max("loaded_at").alias("loaded_at"))
             .groupBy("source_file")
             .agg(F.max_by("delivery_id", F.struct("loaded_at", "delivery_id")).alias("latest"),
                  F.collect_set("delivery_id").alias("delivered")))
    return (files.select("latest", F.explode("delivered").alias("delivery_id"))
            .groupBy("delivery_id").agg(F.bool_or(F.col("delivery_id") == F.col("latest")).alias("is_latest"))
            .filter(~F.col("is_latest")).select("delivery_id"))


def latest_rows(rows: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """The rows of each file's latest delivery, replayed lines included.

    ``deliveries`` names the deliveries of ``rows`` (source_file, delivery_id,
    loaded_at), if they are known already.
    """
    superseded = superseded_deliveries(rows if deliveries is None else deliveries)
    return rows.filter(F.col("delivery_id").isNotNull()).join(F.broadcast(superseded), "delivery_id", "left_anti")


def copies_together(lines: DataFrame, log: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Shuffle log lines so that replayed copies of a line meet in one task.

    Lines hardly ever repeat, so looking for copies before the shuffle would
    only hold all lines of an input split in memory.  The number of tasks grows
    with ``log``, the table that the lines come from, so that the lines one task
    holds do not.  ``n_lines`` is its number of rows, if known already; counting a
    stored table reads only its file footers.  A stated number of tasks also keeps
    Spark from merging partitions again: lines compress so well that one of the
    usual size holds millions.
    """
    n_lines = log.count() if n_lines is None else n_lines
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_lines // TASK_LINES))
    return lines.repartition(tasks, "delivery_id", "line_no")


def current_rows(rows: DataFrame, columns: Sequence[str] | None = None,
                 deliveries: DataFrame | None = None, n_lines: int | None = None) -> DataFrame:
    """Lines of each file's latest delivery, each (delivery_id, line_no) once.

    ``columns`` names the log columns the caller needs (all when omitted).
    ``deliveries`` (see ``latest_rows``) and ``n_lines``, the number of rows, are
    found from ``rows`` when omitted.  For a stored table that is cheap, since it
    reads few columns and file footers.
    Replayed lines are exact copies, so they are removed with a hash-based
    ``distinct`` over those columns plus the line identity, which keeps the
    aggregation on Spark's hash path (a ``dropDuplicates`` carrying string
    payloads would fall back to sort-based aggregation).
    """
    kept = latest_rows(rows, deliveries)
    if columns is not None:
        wanted = list(dict.fromkeys([*columns, "delivery_id", "line_no"]))
        kept = kept.select(*wanted)
    return copies_together(kept, rows, n_lines).distinct()


def clean_lines(rows: DataFrame, revenue_mode: str = "threshold") -> DataFrame:
    """Normalise the channel and derive line revenue (repair below 60 by default)."""
    out = rows
    if "channel" in rows.columns:
        out = out.withColumn("channel", normalized_channel("channel"))
    if "estimated_revenue" in rows.columns:
        out = out.withColumn("revenue", repaired_revenue(mode=revenue_mode))
    return out


# Log columns most reports read.
REPORT_COLUMNS = ("seller_id", "date", "channel", "site", "device", "country", "buyer",
                  "ad_requests", "imps", "ad_e_cpm", "estimated_revenue", "currency")


def current_clean_lines(rows: DataFrame, columns: Sequence[str] | None = REPORT_COLUMNS,
                        revenue_mode: str = "threshold") -> DataFrame:
    """Current lines with a normalised channel and line revenue."""
    return clean_lines(current_rows(rows, columns), revenue_mode)


CURATED_COLUMNS = [
    "seller_id", "date", "channel", "site", "device", "country", "buyer", "ad_requests",
    "imps", "ad_e_cpm", "revenue", "currency", "source_file", "line_no", "delivery_id",
]


def curate_auction_log(rows: DataFrame) -> DataFrame:
    """The curated daily fact table: one row per current log line."""
    needed = [c for c in CURATED_COLUMNS if c != "revenue"] + ["estimated_revenue"]
    return current_clean_lines(rows, needed).select(*CURATED_COLUMNS)


def curate_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Lines of raw log exports in the shape of the curated table.  They know no deliveries."""
    return clean_lines(parsed).withColumn("delivery_id", F.lit(None).cast("bigint")).select(*CURATED_COLUMNS)


# Checking SQL (DuckDB) of the current, clean lines, as common table
# expressions ``latest``, ``cur`` and ``lines`` over a view ``auction_rows``;
# the report checks build on it.
CURRENT_LINES_SQL = """
latest AS (
    SELECT delivery_id FROM (
        SELECT source_file, delivery_id,
               row_number() OVER (PARTITION BY source_file
                                  ORDER BY max(loaded_at) DESC, delivery_id DESC) AS rn
        FROM auction_rows GROUP BY source_file, delivery_id)
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT ON (delivery_id, line_no) *
    FROM auction_rows WHERE delivery_id IN (SELECT delivery_id FROM latest)),
lines AS (
    SELECT * REPLACE (lower(trim(channel)) AS channel),
           CASE WHEN estimated_revenue < 60 THEN imps * ad_e_cpm / 1000
                ELSE estimated_revenue END AS revenue
    FROM cur)"""

CURATED_AUCTION_LOG_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT seller_id, date, channel, site, device, country, buyer, ad_requests, imps, ad_e_cpm,
       revenue, currency, source_file, line_no, delivery_id
FROM lines"""


# Stored schema of the published curated table (partition columns last).
CURATED_SCHEMA = (
    "channel string, site string, device string, country string, buyer string, ad_requests bigint, "
    "imps bigint, ad_e_cpm double, revenue double, currency string, source_file string, line_no int, "
    "delivery_id bigint, seller_id string, date date")


def read_curated_lines(spark, path: str) -> DataFrame:
    """Current clean lines from the published curated table.

    Reports run from it skip the per-delivery selection and the removal of
    replays, which the publishing job did once; filters on seller and day
    prune its partition folders.  Rows that only name a file held back are left out.
    """
    return spark.read.schema(CURATED_SCHEMA).option("basePath", path).parquet(path).filter("line_no IS NOT NULL")

"""Continuous ingestion of delivered auction log rows.

Deliveries land as Parquet files; Structured Streaming picks up new files and
hands each micro-batch to ``foreachBatch``, which upserts by log file:

* the curated table holds, per log file, only the lines of its latest
  delivery (latest load time, ties to the larger delivery id), once each;
* the table is partitioned by day, so the number of folders grows with the days
  on record, not with the sellers;
* a batch touches some days; their partitions are re-read, merged with the
  batch, reduced to the current lines again and rewritten with dynamic
  partition overwrite.  The merge is order-free (the latest delivery wins
  whatever the arrival order), so replaying a batch after a restart rewrites
  the same partitions: the checkpoint plus idempotent writes give
  exactly-once results;
* dynamic overwrite stages the new files and replaces partitions only when the
  job commits, so the merge reads the old files while it writes the new ones.

``uplift_daily_upsert`` keeps the daily uplift table in step the same way,
recomputing only the seller-days a batch touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.periods import whole_days_between
from revlens.sinks.writers import read_partitions, stable, table_exists, write_partitions
from revlens.session import scratch_path
from revlens.plans.uplift import UPLIFT_DAILY_SQL
from revlens.sources.auction_log import CURATED_AUCTION_LOG_SQL, clean_lines, current_rows
from revlens.sources.registry import product_channels
from revlens.sources.tables import SCHEMAS, Tables, table_path
from revlens.operators.benchmark import uplift_table
from revlens.functions.metrics import derived

# Columns kept in the stored table of current lines: the curated columns plus
# what the next merge needs (reported revenue and load time).
STORED_COLUMNS = ["seller_id", "date", "channel", "site", "device", "country", "buyer", "ad_requests",
                  "imps", "ad_e_cpm", "estimated_revenue", "revenue", "currency", "source_file",
                  "line_no", "delivery_id", "loaded_at"]
# Those that daily uplift needs.
UPLIFT_LINE_COLUMNS = ["seller_id", "date", "channel", "ad_requests", "imps", "revenue", "source_file",
                       "line_no", "delivery_id", "loaded_at"]
STREAM_COLUMNS = ["seller_id", "date", "channel", "ad_requests", "imps", "revenue", "source_file",
                  "line_no", "delivery_id"]
SELLER_DAY = ["seller_id", "date"]
PARTITIONS = ["date"]  # of both stored tables
STORED_SCHEMA = (
    "channel string, site string, device string, country string, buyer string, ad_requests bigint, "
    "imps bigint, ad_e_cpm double, estimated_revenue double, revenue double, currency string, "
    "source_file string, line_no int, delivery_id bigint, loaded_at timestamp, seller_id string, date date")


# Files per micro-batch: bounds the days one merge touches.
FILES_PER_TRIGGER = 1000


def stream_source(spark: SparkSession, root: str, name: str = "auction_rows",
                  files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a stored table, read with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_trigger or FILES_PER_TRIGGER)
    # A glob lets the source watch a single-file table as well as a folder of deliveries.
    return reader.parquet(table_path(root, name) + "*")


def deliveries_of(rows: DataFrame) -> DataFrame:
    """One row for each delivery of a log file: seller, day, load time and number of lines."""
    return rows.groupBy(*SELLER_DAY, "source_file", "delivery_id").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_lines"))


def touched_partitions(spark: SparkSession, table: str, touched: DataFrame, schema: str) -> DataFrame:
    """Rows of ``table`` that match ``touched`` (days or seller-days), reading only the partitions of its days.

    The days of a micro-batch are few, so they are listed as literals, which
    Spark turns into static partition pruning; the semi join then keeps exactly
    the touched rows.
    """
    days = sorted(r["date"] for r in touched.select("date").distinct().collect())
    rows = read_partitions(spark, table, schema).filter(F.col("date").isin(days))
    return rows if touched.columns == PARTITIONS else rows.join(F.broadcast(touched), touched.columns, "left_semi")


def upsert_current_lines(batch: DataFrame, table: str, columns: Sequence[str] = STORED_COLUMNS) -> DataFrame:
    """Merge one batch of clean lines into the stored current lines; return the touched seller-days.

    Each look at a micro-batch reads its files again with all their columns, so
    one pass lists its deliveries, which tell what else the merge has to know.
    """
    spark = batch.sparkSession
    deliveries = stable(deliveries_of(batch))
    touched = deliveries.select(*SELLER_DAY).distinct()
    merged = batch.select(*columns)
    if table_exists(spark, table):
        existing = touched_partitions(spark, table, touched.select(*PARTITIONS), STORED_SCHEMA)
        merged = merged.unionByName(existing.select(*columns))
        deliveries = stable(deliveries.unionByName(deliveries_of(existing)))
    n_lines = deliveries.agg(F.sum("n_lines")).first()[0] or 0
    write_partitions(current_rows(merged, columns, deliveries, n_lines), table, PARTITIONS)
    return touched


def read_current_lines(spark: SparkSession, table: str) -> DataFrame:
    return read_partitions(spark, table, STORED_SCHEMA)


def run_ingest(spark: SparkSession, source: DataFrame, table: str, checkpoint: str,
               on_batch=None, columns: Sequence[str] = STORED_COLUMNS) -> None:
    """Run the ingestion stream over everything available now, then stop.

    ``on_batch(touched_seller_days, batch_id)`` runs after each merge.  Only
    ``columns`` are read and stored: a micro-batch can't leave out columns later.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_current_lines(batch, table, columns)
        if on_batch is not None:
            on_batch(touched, batch_id)

    q = (clean_lines(source).select(*columns).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def streaming_auction_ingest(spark: SparkSession, root: str, table: str | None = None,
                             checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Ingest ``<root>/auction_rows`` as a stream and return the curated current lines."""
    table = table or scratch_path(spark, "current-lines")
    checkpoint = checkpoint or scratch_path(spark, "current-lines-checkpoint")
    run_ingest(spark, stream_source(spark, root, files_per_trigger=files_per_trigger), table, checkpoint)
    return read_current_lines(spark, table).select(*STREAM_COLUMNS)


# ------------------------------------------------------------ daily uplift upsert

UPLIFT_COLUMNS = ["seller_id", "date", "revenue", "uplift_cur", "uplift_perc", "rpm", "cpm"]
UPLIFT_SCHEMA = ("seller_id string, revenue double, uplift_cur double, uplift_perc double, rpm double, "
                 "cpm double, date date")


def recompute_uplift(scope: DataFrame, arms: DataFrame) -> DataFrame:
    """Daily uplift of the given current lines (the touched seller-days' partitions)."""
    t = uplift_table(scope, arms, ["date"])
    return t.select("seller_id", "date", "revenue", derived("uplift_cur"), derived("uplift_perc"),
                    derived("rpm"), derived("cpm"))


def merge_uplift(fresh: DataFrame, touched: DataFrame, table: str) -> None:
    """Replace the touched seller-days in the uplift table (partitioned by date).

    Rows of untouched sellers on the same dates are carried over; touched
    seller-days that no longer have control rows simply disappear.
    """
    spark = fresh.sparkSession
    dates = touched.select("date").distinct()
    if table_exists(spark, table):
        kept = (touched_partitions(spark, table, dates, UPLIFT_SCHEMA)
                .join(F.broadcast(touched), SELLER_DAY, "left_anti"))
        out = fresh.unionByName(kept.select(*UPLIFT_COLUMNS))
    else:
        out = fresh
    out = stable(out)
    write_partitions(out, table, PARTITIONS)
    # A date whose every seller-day dropped out keeps no rows: rewrite it empty.
    emptied = [r[0] for r in dates.join(out.select("date").distinct(), "date", "left_anti").collect()]
    for d in emptied:
        out.limit(0).drop("date").write.mode("overwrite").parquet(f"{table.rstrip('/')}/date={d}")


def uplift_daily_upsert(spark: SparkSession, root: str, lines_table: str | None = None,
                        uplift_table_path: str | None = None, checkpoint: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily uplift of all registered sellers current as deliveries arrive.

    ``lines_table`` holds the current lines with the columns that uplift needs.
    """
    t = Tables(spark, root)
    arms = product_channels(t.sellers, t.products)
    lines_table = lines_table or scratch_path(spark, "current-lines")
    uplift_path = uplift_table_path or scratch_path(spark, "uplift-daily")
    checkpoint = checkpoint or scratch_path(spark, "uplift-daily-checkpoint")

    def refresh(touched: DataFrame, batch_id: int) -> None:
        scope = touched_partitions(spark, lines_table, touched, STORED_SCHEMA)
        merge_uplift(recompute_uplift(scope, arms), touched, uplift_path)

    run_ingest(spark, stream_source(spark, root, files_per_trigger=files_per_trigger), lines_table,
               checkpoint, on_batch=refresh, columns=UPLIFT_LINE_COLUMNS)
    if not table_exists(spark, uplift_path):
        return spark.createDataFrame([], UPLIFT_SCHEMA).select(*UPLIFT_COLUMNS)
    return read_partitions(spark, uplift_path, UPLIFT_SCHEMA).select(*UPLIFT_COLUMNS)


# ------------------------------------------------------------ delivery monitoring

HOURLY_SCHEMA = ("window_start timestamp, source_file string, delivery_id bigint, seller_id string, "
                 "n_rows bigint, max_lag_days int, batch_id bigint")


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per clock hour of load time and delivery: rows and the largest lag in whole days."""
    return (batch.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start"),
                          "source_file", "delivery_id", "seller_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.max(whole_days_between("date", "loaded_at")).cast("int").alias("max_lag_days")))


def delivery_volume_hourly(spark: SparkSession, root: str, table: str | None = None,
                           checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of arriving lines, files, deliveries and sellers, as a monitoring stream.

    Each micro-batch appends its per-hour, per-delivery partial counts under
    its own batch folder (rewritten whole if the batch is replayed), so late
    rows of any hour are counted whenever they arrive; the hourly view sums
    the partials.
    """
    table = table or scratch_path(spark, "delivery-volume")
    checkpoint = checkpoint or scratch_path(spark, "delivery-volume-checkpoint")

    def append(batch: DataFrame, batch_id: int) -> None:
        hourly_partials(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)

    q = (stream_source(spark, root, files_per_trigger=files_per_trigger).writeStream
         .foreachBatch(append).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return hourly_view(read_partitions(spark, table, HOURLY_SCHEMA))


def hourly_view(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start").agg(
        F.sum("n_rows").alias("n_rows"), F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("delivery_id").alias("n_deliveries"),
        F.count_distinct("seller_id").alias("n_sellers"), F.max("max_lag_days").alias("max_lag_days"))


# ------------------------------------------------------------ table level

def run_streaming_auction_ingest(spark: SparkSession, root: str) -> DataFrame:
    return streaming_auction_ingest(spark, root)


def run_uplift_daily_upsert(spark: SparkSession, root: str) -> DataFrame:
    return uplift_daily_upsert(spark, root)


def run_delivery_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    return delivery_volume_hourly(spark, root)



# Checking SQL (DuckDB): final tables of the streams over ``auction_rows``.
STREAMING_AUCTION_INGEST_SQL = ("SELECT " + ", ".join(STREAM_COLUMNS) + " FROM ("
                                + CURATED_AUCTION_LOG_SQL + ")")
UPLIFT_DAILY_UPSERT_SQL = "SELECT " + ", ".join(UPLIFT_COLUMNS) + " FROM (" + UPLIFT_DAILY_SQL + ")"

DELIVERY_VOLUME_HOURLY_SQL = """
SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS n_rows,
       count(DISTINCT source_file) AS n_files, count(DISTINCT delivery_id) AS n_deliveries,
       count(DISTINCT seller_id) AS n_sellers,
       max(floor((epoch(loaded_at) - epoch(date::TIMESTAMP)) / 86400))::INT AS max_lag_days
FROM auction_rows GROUP BY ALL"""

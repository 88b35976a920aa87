"""Publishing jobs: write the curated tables and the per-seller and per-program
report tables that the reports are sent from.

All writers replace only the partitions of their run (dynamic partition
overwrite), so reruns are idempotent and runs for a period, a subset of sellers
or a month leave the rest untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.market import curate_market_month, figures_from_rows, newsletter_cube, top_from_rows
from revlens.plans.quality import hold_back_failed, validate_auction_files
from revlens.functions.metrics import derived
from revlens.operators.benchmark import channel_rollup, measured_vs_control
from revlens.plans.uplift import DAILY_METRICS, UPLIFT_COLUMNS
from revlens.sinks.writers import (
    read_partitions, stable, table_exists, write_partitions, write_with_empty_partitions,
)
from revlens.sources.registry import mailed_sellers, name_or_id, product_channels, seller_registry
from revlens.sources.auction_log import CURATED_SCHEMA, curate_auction_log, curate_parsed_lines, current_clean_lines
from revlens.sources.legacy_logs import parse_log_lines, rejected_log_lines
from revlens.sources.market import report_months
from revlens.sources.tables import EVERYTHING, Scope, Tables


def publish_curated_auction_log(spark: SparkSession, root: str, out: str, validation_out: str | None = None,
                                hold_back: bool = True, scope: Scope = EVERYTHING) -> DataFrame:
    """Write the curated auction log partitioned by seller and day.

    With ``hold_back`` files failing validation are left out; the validation
    results are written too when ``validation_out`` is given.  A rerun
    replaces each seller-day partition it covers, never appending twice.

    A file held back leaves one row with its name and no line number, so a
    seller-day whose only file now fails replaces what an earlier run published.
    ``read_curated_lines`` leaves these rows out.
    """
    rows = Tables(spark, root, scope).auction_rows
    curated = curate_auction_log(rows)
    if hold_back or validation_out:
        validation = validate_auction_files(rows)
        if validation_out:
            write_partitions(validation, validation_out, ["date"])
        if hold_back:
            curated = hold_back_failed(curated, validation)
            held = validation.filter(~F.col("passed")).select("seller_id", "date", "source_file")
            write_partitions(curated.unionByName(held, allowMissingColumns=True), out, ["seller_id", "date"])
            return curated
    write_partitions(curated, out, ["seller_id", "date"])
    return curated


def publish_legacy_logs(spark: SparkSession, root: str, out: str, quarantine_out: str) -> DataFrame:
    """Write the parsed legacy log rows by seller and day, and the rejected lines to a quarantine table.

    Unknown header columns never reach the canonical table; rejected lines
    keep their raw text and reason so they can be inspected or replayed.
    """
    t = Tables(spark, root)
    parsed = parse_log_lines(t.log_lines, t.column_catalog)
    write_partitions(parsed, out, ["seller_id", "date"])
    rejected = rejected_log_lines(t.log_lines).withColumn("seller_id", F.split("source_file", "/")[1])
    write_partitions(rejected, quarantine_out, ["seller_id"])
    return parsed


def publish_raw_logs(spark: SparkSession, root: str, out: str) -> None:
    """Parse the raw log exports under ``root`` and load them, cleaned, into the curated table ``out``.

    Only the seller-days that the exports touch are written: lines of their other files stay, and a
    file loaded before is replaced, so loading it again stores no line twice.
    """
    t = Tables(spark, root)
    lines = curate_parsed_lines(parse_log_lines(t.log_lines, t.column_catalog))
    if table_exists(spark, out):
        days = lines.select(F.struct("seller_id", "date").alias("loaded_day")).distinct()
        files = lines.select("source_file").distinct()
        table = read_partitions(spark, out, CURATED_SCHEMA)
        stored = (table.join(days, F.struct("seller_id", "date").eqNullSafe(F.col("loaded_day")), "left_semi")
                  .join(files, "source_file", "left_anti"))
        lines = stable(stored.unionByName(lines))
    write_partitions(lines, out, ["seller_id", "date"])


def publish_market_months(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the labelled monthly market rollup partitioned by program and month."""
    t = Tables(spark, root)
    monthly = curate_market_month(t.market_rows, t.programs, t.label_maps)
    write_partitions(monthly, out, ["program_id", "month"])
    return monthly


def publish_market_months_from_landing(spark: SparkSession, landing_root: str, root: str, months: list[str],
                                       out: str) -> DataFrame:
    """Write the labelled monthly rollup of the given months, reading each month's own version folder only.

    A rerun for some months replaces only those program-month partitions.
    """
    from revlens.sources.market import scan_market_months
    t = Tables(spark, root)
    rows = scan_market_months(spark, landing_root, t.programs, months)
    monthly = curate_market_month(rows, t.programs, t.label_maps)
    write_partitions(monthly, out, ["program_id", "month"])
    return monthly


def publish_newsletter_tables(spark: SparkSession, root: str, out: str, month: str | None = None) -> None:
    """Write figures, top brands and top buyers per program and current month, or for ``month`` (yyyy-MM).

    Every registered program's current month gets all three tables, empty
    ones included, and a rerun overwrites only those program-months.  The
    three tables are roll-ups of one small checkpointed cube, so the market
    rows are read once.
    """
    t = Tables(spark, root)
    months = report_months(t.market_rows, month).select("program_id", F.col("current_month").alias("month"))
    expected = t.programs.select("program_id").join(months, "program_id")
    cube = stable(newsletter_cube(t.market_rows, t.programs, month))
    tables = {
        "figures": figures_from_rows(cube, t.label_maps),
        "top_brands": top_from_rows(cube, t.label_maps, "brand_id"),
        "top_buyers": top_from_rows(cube, t.label_maps, "buyer_id"),
    }
    for name, df in tables.items():
        with_month = df.join(months, "program_id")
        write_with_empty_partitions(with_month, f"{out.rstrip('/')}/{name}", ["program_id", "month"], expected)


def publish_seller_reports(spark: SparkSession, root: str, out: str, run: str | None = None,
                           scope: Scope = EVERYTHING) -> DataFrame:
    """Write every mailed seller's daily uplift table and period summary, one folder per seller.

    One job serves all sellers.  Sellers without rows still get empty tables
    with the full schema.  ``run`` names a run, such as the month it reports: its
    sellers are recorded under ``<out>/written`` once both tables are complete,
    and the same run started again writes only sellers not recorded yet.  Another
    run writes all sellers anew.  Returns the sellers written (seller_id).
    """
    t = Tables(spark, root, scope)
    sellers = mailed_sellers(t.sellers)
    daily_dir, summary_dir, written_dir = (f"{out.rstrip('/')}/{name}" for name in ("daily", "summary", "written"))
    if run is not None and table_exists(spark, written_dir):
        written = spark.read.schema("seller_id string, run string").parquet(written_dir)
        sellers = sellers.join(written.filter(F.col("run") == run), "seller_id", "left_anti")
    sellers = stable(sellers)
    # Both tables are roll-ups of one checkpointed per-channel daily aggregate,
    # so the log is read and de-duplicated once.
    lines = current_clean_lines(t.auction_rows, UPLIFT_COLUMNS)
    rollup = stable(channel_rollup(lines, ["date"]))
    arms = product_channels(sellers, t.products)
    names = sellers.select("seller_id", name_or_id().alias("seller_name"))
    per_day = measured_vs_control(rollup, arms, ["date"]).filter("has_control")
    daily = (per_day.join(names, "seller_id")
             .select("seller_id", "seller_name", "date", "revenue", *[derived(m) for m in DAILY_METRICS]))
    period = measured_vs_control(rollup.drop("date"), arms, [])
    summary = (period.join(seller_registry(sellers, t.products).select("seller_id", "product"), "seller_id")
               .select("seller_id", "product", "revenue", derived("uplift_cur"), derived("uplift_perc")))
    expected = sellers.select("seller_id")
    write_with_empty_partitions(daily, daily_dir, ["seller_id"], expected)
    write_with_empty_partitions(summary, summary_dir, ["seller_id"], expected)
    if run is not None:
        expected.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(written_dir)
    return expected

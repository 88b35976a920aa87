"""The market newsletter of every month on record, so that an earlier one can be issued again.

A dataset version belongs to one month and holds that month and the one before.  So the version
tells what a stored row is for: read under its own month's version it is a current row, under the
next version the base of the next month.  Every row is read and summed once for the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.metrics import cpm, safe_div
from revlens.functions.periods import month_label, program_version
from revlens.sinks.writers import stable, write_with_empty_partitions
from revlens.sources.market import REQUIRED_DIMENSIONS, drop_incomplete, label_dictionary
from revlens.sources.tables import Tables

MEASURES = ("revenue_resold", "impressions_resold", "revenue_deal")
DEAL_CHANNEL = "Deal"
HIDDEN_LABEL = "Unknown"


def newsletter_month_rows(market_rows: DataFrame, programs: DataFrame, program_id: str | None = None,
                          month: str | None = None) -> DataFrame:
    """Complete, distinct market rows with the ``month`` whose newsletter they serve and whether they are ``is_current`` there."""
    first = F.broadcast(programs.select("program_id", "first_version_id", "first_version_date"))
    later = F.col("version") - program_version("first_version_id", "first_version_date", "day")
    rows = drop_incomplete(market_rows)
    if program_id is not None:
        rows = rows.filter(F.col("program_id") == program_id)
    if month is not None:
        start = F.to_date(F.lit(f"{month}-01"))
        rows = rows.filter(F.col("day").between(F.add_months(start, -1), F.last_day(start)))
    rows = rows.join(first, "program_id").withColumn("later", later).filter("later IN (0, 1)")
    rows = rows.select(*market_rows.columns, "later").distinct()
    rows = (rows.withColumn("month", month_label(F.add_months(F.trunc("day", "month"), F.col("later"))))
            .withColumn("is_current", F.col("later") == 0))
    return rows.filter(F.col("month") == month) if month is not None else rows


def newsletter_history(market_rows: DataFrame, programs: DataFrame, label_maps: DataFrame, top: int = 5,
                       program_id: str | None = None, month: str | None = None) -> DataFrame:
    """Per program and month: evolution of revenue, impressions, CPM and deals, deal coverage, top brands and buyers.

    Sums by sales channel, brand and buyer come from one grouping-sets aggregate, so that one join labels
    all three.  A missing or zero base gives null.
    """
    rows = newsletter_month_rows(market_rows, programs, program_id, month)
    current = F.col("is_current")
    sums = [F.sum(F.when(current, F.col(m))).alias(m) for m in MEASURES]
    sums += [F.sum(F.when(~current, F.col(m))).alias(f"{m}_base") for m in MEASURES]
    sums.append(F.count_if(current).alias("n_current"))
    keys = ["program_id", "month"]
    cells = rows.groupingSets([[*keys, d] for d in REQUIRED_DIMENSIONS], *keys, *REQUIRED_DIMENSIONS).agg(*sums)
    dimension = F.coalesce(*[F.when(F.col(d).isNotNull(), F.lit(d)) for d in REQUIRED_DIMENSIONS])
    cells = cells.withColumn("dimension", dimension).withColumn("qualified_id", F.coalesce(*REQUIRED_DIMENSIONS))
    labels = label_dictionary(label_maps).select("dimension", "qualified_id", "label")
    members = (cells.join(labels, ["dimension", "qualified_id"], "left")
               .groupBy(*keys, "dimension", F.coalesce("label", "qualified_id").alias("label"))
               .agg(*[F.sum(c).alias(c) for c in cells.columns if c.startswith(MEASURES) or c == "n_current"]))
    # each row has one sales channel, so the channels add up to the month
    deals = F.when((F.col("label") == DEAL_CHANNEL) & (F.col("n_current") > 0), F.col("revenue_resold"))
    months = (members.filter(F.col("dimension") == "sales_channel").groupBy(*keys)
              .agg(*[F.sum(c).alias(c) for m in MEASURES for c in (m, f"{m}_base")],
                   F.sum(deals).alias("in_deals"), F.sum("n_current").alias("n_current"))
              .filter("n_current > 0"))
    order = Window.partitionBy(*keys, "dimension").orderBy(F.col("revenue_deal").desc_nulls_last(), "label")
    ranked = (members.filter((F.col("dimension") != "sales_channel") & (F.col("n_current") > 0)
                             & (F.col("label") != HIDDEN_LABEL))
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))

    def names(dim: str):
        own = F.array_sort(F.collect_list(F.when(F.col("dimension") == dim, F.struct("rank", "label"))))
        return F.transform(own, lambda x: x["label"])

    tops = ranked.groupBy(*keys).agg(names("brand_id").alias("top_brands"), names("buyer_id").alias("top_buyers"))
    months = (months.withColumn("cpm", cpm("revenue_resold", "impressions_resold"))
              .withColumn("cpm_base", cpm("revenue_resold_base", "impressions_resold_base")))

    def evolution(m: str):
        return safe_div(F.col(m) - F.col(f"{m}_base"), F.col(f"{m}_base"))

    none = F.array().cast("array<string>")
    return months.join(tops, keys, "left").select(
        *keys, evolution("revenue_resold").alias("revenue_evolution"),
        evolution("impressions_resold").alias("imps_evolution"), evolution("cpm").alias("cpm_evolution"),
        evolution("revenue_deal").alias("deal_evolution"), safe_div("in_deals", "revenue_resold").alias("deal_coverage"),
        F.coalesce("top_brands", none).alias("top_brands"), F.coalesce("top_buyers", none).alias("top_buyers"))


def run_market_newsletter_backfill(spark: SparkSession, root: str, month: str | None = None,
                                   program: str | None = None) -> DataFrame:
    """The newsletter of every program and month on record, or of one month (yyyy-MM), one program or both."""
    t = Tables(spark, root)
    return newsletter_history(t.market_rows, t.programs, t.label_maps, program_id=program, month=month)


def publish_market_newsletters(spark: SparkSession, root: str, out: str, month: str | None = None,
                               program: str | None = None) -> None:
    """Write the newsletters by program and month.  A run replaces only the program-months it covers."""
    table = stable(run_market_newsletter_backfill(spark, root, month, program))
    covered = table
    if month is not None:
        covered = Tables(spark, root).programs.withColumn("month", F.lit(month))
        covered = covered.filter(F.col("program_id") == program) if program is not None else covered
    write_with_empty_partitions(table, out, ["program_id", "month"], covered)


# Checking SQL (DuckDB)
MARKET_NEWSLETTER_BACKFILL_SQL = """
WITH months AS (
    SELECT DISTINCT program_id, date_trunc('month', day)::DATE AS m FROM market_rows),
want AS (
    SELECT program_id, m, first_version_id + datediff('month', first_version_date, m) AS version
    FROM months JOIN programs USING (program_id)),
r AS (
    SELECT DISTINCT w.m, date_trunc('month', x.day) = w.m AS cur, x.*
    FROM market_rows x JOIN want w ON w.program_id = x.program_id AND w.version = x.version
         AND date_trunc('month', x.day) IN (w.m, w.m - INTERVAL 1 MONTH)
    WHERE buyer_id IS NOT NULL AND brand_id IS NOT NULL AND sales_channel IS NOT NULL),
lab AS (
    SELECT d.dimension, CASE WHEN map_type = 'house' THEN 'house-' || id ELSE platform_code || '-' || id END AS qid,
           min(trim(label)) AS label
    FROM label_maps l JOIN (SELECT unnest(['buyer_id', 'brand_id', 'sales_channel']) AS dimension) d
         ON l.map_type = 'house' OR l.dimension = d.dimension
    WHERE trim(label) <> '' GROUP BY ALL),
n AS (
    SELECT r.*, coalesce(a.label, buyer_id) AS buyer, coalesce(b.label, brand_id) AS brand, coalesce(c.label, sales_channel) AS channel
    FROM r LEFT JOIN lab a ON a.dimension = 'buyer_id' AND a.qid = buyer_id
           LEFT JOIN lab b ON b.dimension = 'brand_id' AND b.qid = brand_id
           LEFT JOIN lab c ON c.dimension = 'sales_channel' AND c.qid = r.sales_channel),
t AS (
    SELECT program_id, m, sum(revenue_resold) FILTER (WHERE cur) AS r1, sum(revenue_resold) FILTER (WHERE NOT cur) AS r0,
           sum(impressions_resold) FILTER (WHERE cur) AS i1, sum(impressions_resold) FILTER (WHERE NOT cur) AS i0,
           sum(revenue_deal) FILTER (WHERE cur) AS d1, sum(revenue_deal) FILTER (WHERE NOT cur) AS d0,
           sum(revenue_resold) FILTER (WHERE cur AND channel = 'Deal') AS deals
    FROM n GROUP BY ALL HAVING bool_or(cur)),
br AS (
    SELECT program_id, m, list(brand ORDER BY d DESC, brand)[1:5] AS top_brands
    FROM (SELECT program_id, m, brand, sum(revenue_deal) AS d FROM n WHERE cur AND brand <> 'Unknown' GROUP BY ALL) GROUP BY ALL),
bu AS (
    SELECT program_id, m, list(buyer ORDER BY d DESC, buyer)[1:5] AS top_buyers
    FROM (SELECT program_id, m, buyer, sum(revenue_deal) AS d FROM n WHERE cur AND buyer <> 'Unknown' GROUP BY ALL) GROUP BY ALL)
SELECT program_id, strftime(m, '%Y-%m') AS month, (r1 - r0) / nullif(r0, 0) AS revenue_evolution,
       (i1 - i0) / nullif(i0, 0) AS imps_evolution,
       (r1 / nullif(i1, 0) - r0 / nullif(i0, 0)) / nullif(r0 / nullif(i0, 0), 0) AS cpm_evolution,
       (d1 - d0) / nullif(d0, 0) AS deal_evolution, deals / nullif(r1, 0) AS deal_coverage,
       coalesce(top_brands, []) AS top_brands, coalesce(top_buyers, []) AS top_buyers
FROM t LEFT JOIN br USING (program_id, m) LEFT JOIN bu USING (program_id, m)"""

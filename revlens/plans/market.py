"""Market newsletter reports: monthly revenue, volume and price movement, shares
and top brands and buyers, for every program in one job.

Facts are de-duplicated, narrowed to the version each month must read and
pre-aggregated by raw ids before labelling, so the label joins and windows see
a small table.  Programs are a fixed registry of a few rows and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.metrics import cpm, safe_div
from revlens.functions.periods import month_label, month_name, month_start, program_version
from revlens.operators.compare import with_share_of_total
from revlens.sources.market import (
    DIMENSIONS, LABELLED_NAMES, REQUIRED_DIMENSIONS, apply_labels, drop_incomplete, label_dictionary,
    month_own_version, newsletter_rows, report_months, usable_labels,
)
from revlens.sources.tables import Tables

MEASURES = ["revenue_resold", "revenue_deal", "impressions_resold"]


def _sums(*names: str):
    return [F.sum(m).alias(m) for m in (names or MEASURES)]


def _rename_labelled(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({k: v for k, v in LABELLED_NAMES.items() if k in df.columns and k != v})


# ------------------------------------------------------------ dictionaries and versions

def label_conflicts(label_maps: DataFrame) -> DataFrame:
    """Label-map ids carrying more than one distinct (trimmed, non-empty) label."""
    trimmed = F.trim("label")
    usable = F.when(trimmed != "", trimmed)
    g = (label_maps.groupBy("map_type", "platform_code", "dimension", "id")
         .agg(F.array_sort(F.collect_set(usable)).alias("labels"), F.count(F.lit(1)).alias("n_rows")))
    return (g.filter(F.size("labels") >= 2)
            .select("map_type", "platform_code", "dimension", "id", "labels",
                    F.col("labels")[0].alias("chosen"), "n_rows"))


def program_versions(market_rows: DataFrame, programs: DataFrame) -> DataFrame:
    """Per program and month with data: the version its reports read and whether it exists."""
    progs = F.broadcast(programs.select("program_id", "first_version_id", "first_version_date"))
    months = market_rows.select("program_id", month_label("day").alias("month"), "version")
    per_month = (months.groupBy("program_id", "month").agg(F.lit(1).alias("_x"))
                 .join(progs, "program_id")
                 .select("program_id", "month",
                         program_version("first_version_id", "first_version_date",
                                         month_start("month")).alias("version")))
    have = market_rows.select("program_id", "version").distinct().withColumn("present", F.lit(True))
    return (per_month.join(have, ["program_id", "version"], "left")
            .select("program_id", "month", "version", F.coalesce("present", F.lit(False)).alias("present")))


def report_period_labels(market_rows: DataFrame) -> DataFrame:
    """Printable labels of each program's report months."""
    months = market_rows.groupBy("program_id", month_label("day").alias("month")).agg(F.min("day").alias("_d"))
    return months.select(
        "program_id", "month", month_name("_d").alias("month_name"),
        F.date_format("_d", "yyyy").alias("year"),
        month_start("month").alias("first_day"), F.last_day("_d").alias("last_day"))


# ------------------------------------------------------------ curated and labelled facts

def label_dimensions(market_rows: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Every usable market row with its five dimension ids replaced by labels."""
    rows = drop_incomplete(market_rows)
    out = _rename_labelled(apply_labels(rows, label_dictionary(label_maps)))
    return out.select("program_id", "version", "day", "buyer", "brand", "sales_channel", "device_type",
                      "format", "revenue_resold", "revenue_deal", "impressions_resold")


def curate_market_month(market_rows: DataFrame, programs: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Per program and month, labelled monthly sums from the month's own version.

    Rows are pre-aggregated by raw ids, labelled, then summed again by label,
    because several ids may share one label.
    """
    rows = drop_incomplete(month_own_version(market_rows, programs, distinct=True))
    keys = ["program_id", "month", "buyer_id", "brand_id", "sales_channel"]
    pre = rows.groupBy(*keys).agg(*_sums())
    labelled = _rename_labelled(apply_labels(pre, label_dictionary(label_maps),
                                             {d: d for d in REQUIRED_DIMENSIONS}))
    return (labelled.groupBy("program_id", "month", "buyer", "brand", "sales_channel")
            .agg(*_sums()))


def unlabelled_ids(market_rows: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Dimension ids no label map resolves, with the rows and revenue they carry."""
    stacked = market_rows.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("qualified_id"))
                            for d in DIMENSIONS])).alias("d"), "revenue_resold")
    per_value = (stacked.filter(F.col("d.qualified_id").isNotNull())
                 .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.qualified_id").alias("qualified_id"))
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("revenue_resold").alias("revenue_resold")))
    known = usable_labels(label_maps).select("dimension", "qualified_id").distinct()
    return per_value.join(known, ["dimension", "qualified_id"], "left_anti")


def brand_share_by_month(market_rows: DataFrame, programs: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Each brand's share of the program-month's resold revenue, from the month's own version."""
    rows = drop_incomplete(month_own_version(market_rows, programs, distinct=True))
    pre = rows.groupBy("program_id", "month", "brand_id").agg(*_sums("revenue_resold"))
    labelled = apply_labels(pre, label_dictionary(label_maps), {"brand_id": "brand_id"})
    g = (labelled.groupBy("program_id", "month", F.col("brand_id").alias("brand"))
         .agg(*_sums("revenue_resold")))
    # Few, large partitions (one per program-month): totals by aggregate and join.
    return with_share_of_total(g, "revenue_resold", ["program_id", "month"], "share")


def buyer_segment_vs_all(market_rows: DataFrame, programs: DataFrame, label_maps: DataFrame, text: str) -> DataFrame:
    """Per program, the current month's resold revenue of buyers whose label contains ``text``, next to an ALL row."""
    rows = newsletter_rows(market_rows, programs).filter("is_current")
    pre = rows.groupBy("program_id", "buyer_id").agg(*_sums("revenue_resold"))
    labelled = apply_labels(pre, label_dictionary(label_maps), {"buyer_id": "buyer_id"})
    everyone = F.lit("ALL")
    tags = F.when(F.contains("buyer_id", F.lit(text)), F.array(everyone, F.col("buyer_id"))).otherwise(F.array(everyone))
    return (labelled.withColumn("buyer", F.explode(tags)).groupBy("program_id", "buyer")
            .agg(*_sums("revenue_resold")))


def approx_distinct_brands(market_rows: DataFrame, programs: DataFrame, log_entries: int = 15) -> DataFrame:
    """Per program and month, a distinct count of brand ids (exact when small) and the exact row count."""
    rows = month_own_version(market_rows.select("program_id", "version", "day", "brand_id"), programs)
    return (rows.groupBy("program_id", "month")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("brand_id", log_entries)).alias("brands"), F.count(F.lit(1)).alias("n_rows")))


# ------------------------------------------------------------ quality views

def market_version_diff(market_rows: DataFrame) -> DataFrame:
    """Program-days stored under several versions, compared with the highest version."""
    g = (market_rows.distinct().groupBy("program_id", "day", "version")
         .agg(F.count(F.lit(1)).alias("n_rows"), *_sums("revenue_resold", "impressions_resold")))
    pd_ = Window.partitionBy("program_id", "day")
    g = (g.withColumn("_n_versions", F.count(F.lit(1)).over(pd_))
         .withColumn("_latest", F.max_by("revenue_resold", "version").over(pd_)))
    return (g.filter(F.col("_n_versions") >= 2)
            .select("program_id", "day", "version", "n_rows", "revenue_resold", "impressions_resold",
                    (F.col("revenue_resold") - F.col("_latest")).alias("revenue_vs_latest")))


def market_row_audit(market_rows: DataFrame) -> DataFrame:
    """Row counts, exact repeats and missing dimension values per program, version and day."""
    cols = market_rows.columns
    copies = market_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    nulls = {"buyer_id": "null_buyer", "brand_id": "null_brand", "sales_channel": "null_sales_channel",
             "device_type": "null_device_type", "format": "null_format"}
    return copies.groupBy("program_id", "version", "day").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("_copies")).otherwise(F.lit(0))).alias(n)
          for c, n in nulls.items()])


# ------------------------------------------------------------ newsletter

def _channel_month_sums(rows: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Newsletter rows summed by program, month and labelled sales channel."""
    pre = rows.groupBy("program_id", "month", "is_current", "sales_channel").agg(*_sums())
    labelled = apply_labels(pre, label_dictionary(label_maps), {"sales_channel": "sales_channel"})
    return labelled.groupBy("program_id", "month", "is_current", "sales_channel").agg(*_sums())


def newsletter_cube(market_rows: DataFrame, programs: DataFrame, month: str | None = None) -> DataFrame:
    """Newsletter rows summed by program, month and the three raw dimension ids.

    Every newsletter table is a roll-up of this small table, so a job writing
    several of them computes it once (and may checkpoint it).
    """
    rows = newsletter_rows(market_rows, programs, month)
    return rows.groupBy("program_id", "month", "is_current", "current_month", "sales_channel", "brand_id",
                        "buyer_id").agg(*_sums())


def market_figures(market_rows: DataFrame, programs: DataFrame, label_maps: DataFrame,
                   month: str | None = None) -> DataFrame:
    """Per program and current-month sales channel (plus a total row): revenue, CPM,
    evolution against the base month and revenue share."""
    return figures_from_rows(newsletter_rows(market_rows, programs, month), label_maps)


def figures_from_rows(rows: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Market figures from newsletter rows (or from ``newsletter_cube``)."""
    cells = _channel_month_sums(rows, label_maps)
    sets = cells.groupingSets([["program_id", "is_current", "sales_channel"], ["program_id", "is_current"]],
                              "program_id", "is_current", "sales_channel")
    totals = sets.agg(*_sums(), (F.grouping("sales_channel") == 1).alias("is_total"))

    def at(flag, m):
        return F.max(F.when(F.col("is_current") == flag, F.col(m)))

    wide = totals.groupBy("program_id", "sales_channel", "is_total").agg(
        *[at(True, m).alias(f"{m}_cur") for m in MEASURES],
        *[at(False, m).alias(f"{m}_base") for m in MEASURES],
        F.max(F.col("is_current").cast("int")).alias("_has_current"))
    wide = (wide.filter(F.col("_has_current") == 1)
            .withColumn("cpm_cur", cpm("revenue_resold_cur", "impressions_resold_cur"))
            .withColumn("cpm_base", cpm("revenue_resold_base", "impressions_resold_base")))

    def evo(cur, base):
        return safe_div(F.col(cur) - F.col(base), F.col(base))

    total_rev = F.max(F.when(F.col("is_total"), F.col("revenue_resold_cur"))).over(Window.partitionBy("program_id"))
    return wide.select(
        "program_id", "sales_channel", "is_total",
        F.col("revenue_resold_cur").alias("revenue_resold"),
        F.col("cpm_cur").alias("cpm_resold"),
        evo("revenue_resold_cur", "revenue_resold_base").alias("revenue_evolution"),
        evo("impressions_resold_cur", "impressions_resold_base").alias("imps_evolution"),
        evo("cpm_cur", "cpm_base").alias("cpm_evolution"),
        evo("revenue_deal_cur", "revenue_deal_base").alias("deal_evolution"),
        safe_div(F.col("revenue_resold_cur"), total_rev).alias("share"))


def top_by_deal_share(market_rows: DataFrame, programs: DataFrame, label_maps: DataFrame,
                      dim: str, k: int = 5, hidden: str = "Unknown", month: str | None = None) -> DataFrame:
    """Per program, the ``k`` members of ``dim`` with the largest deal revenue as a share
    of the current month's resold revenue.  The member labelled ``hidden`` is never
    listed but stays in the denominator."""
    return top_from_rows(newsletter_rows(market_rows, programs, month), label_maps, dim, k, hidden)


def top_from_rows(rows: DataFrame, label_maps: DataFrame, dim: str, k: int = 5,
                  hidden: str = "Unknown") -> DataFrame:
    """The top-k deal-share table from newsletter rows (or from ``newsletter_cube``)."""
    name = LABELLED_NAMES[dim]
    rows = rows.filter("is_current")
    pre = rows.groupBy("program_id", dim).agg(*_sums("revenue_deal", "revenue_resold"))
    labelled = apply_labels(pre, label_dictionary(label_maps), {dim: dim})
    g = labelled.groupBy("program_id", F.col(dim).alias(name)).agg(*_sums("revenue_deal", "revenue_resold"))
    g = with_share_of_total(g, "revenue_deal", ["program_id"], "deal_share", denominator="revenue_resold")
    order = Window.partitionBy("program_id").orderBy(F.col("deal_share").desc_nulls_last(), F.col(name).asc())
    ranked = (g.filter(F.col(name) != F.lit(hidden))
              .withColumn("rank", F.row_number().over(order)))
    return ranked.filter(F.col("rank") <= k).select("program_id", "rank", name, "revenue_deal", "deal_share")


def period_summary(market_rows: DataFrame, programs: DataFrame, month: str | None = None) -> DataFrame:
    """Per program and headline metric: base and current month values and change in percent."""
    rows = newsletter_rows(market_rows, programs, month)
    g = rows.groupBy("program_id").agg(
        *[F.sum(F.when(F.col("is_current"), F.col(m))).alias(f"{m}_cur") for m in MEASURES],
        *[F.sum(F.when(~F.col("is_current"), F.col(m))).alias(f"{m}_base") for m in MEASURES])
    g = (g.withColumn("cpm_cur", cpm("revenue_resold_cur", "impressions_resold_cur"))
         .withColumn("cpm_base", cpm("revenue_resold_base", "impressions_resold_base")))
    metrics = ["revenue_resold", "impressions_resold", "revenue_deal", "cpm"]
    stacked = g.select("program_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_base").cast("double").alias("base"),
                 F.col(f"{m}_cur").cast("double").alias("current")) for m in metrics])).alias("s"))
    out = stacked.select("program_id", "s.metric", "s.base", "s.current")
    return out.withColumn("change_pct", safe_div(F.lit(100) * (F.col("current") - F.col("base")), F.col("base")))


def market_margins_pivot(market_rows: DataFrame, programs: DataFrame, label_maps: DataFrame,
                         month: str | None = None) -> DataFrame:
    """Sales channel by month cells with channel totals, month totals and a grand total."""
    cells = _channel_month_sums(newsletter_rows(market_rows, programs, month), label_maps)
    keys = ["program_id", "sales_channel", "month"]
    sets = [keys, ["program_id", "month"], ["program_id", "sales_channel"], ["program_id"]]
    g = cells.groupingSets(sets, *keys).agg(
        *_sums("revenue_resold", "impressions_resold"),
        (F.grouping("sales_channel") == 1).alias("channel_total"),
        (F.grouping("month") == 1).alias("month_total"))
    return g.select("program_id", "sales_channel", "month", "channel_total", "month_total",
                    "revenue_resold", "impressions_resold",
                    cpm("revenue_resold", "impressions_resold").alias("cpm"))


def newsletter_summary(figures: DataFrame, brands: DataFrame, buyers: DataFrame,
                       months: DataFrame) -> DataFrame:
    """One row per program with current-month data: headline figures and rank-1 brand and buyer."""
    total = figures.filter("is_total").select("program_id", "revenue_resold", "cpm_resold",
                                              "revenue_evolution", "cpm_evolution")
    top_brand = brands.filter(F.col("rank") == 1).select("program_id", F.col("brand").alias("top_brand"))
    top_buyer = buyers.filter(F.col("rank") == 1).select("program_id", F.col("buyer").alias("top_buyer"))
    return (total.join(months.select("program_id", F.col("current_month").alias("month")), "program_id")
            .join(top_brand, "program_id", "left").join(top_buyer, "program_id", "left")
            .select("program_id", "month", "revenue_resold", "cpm_resold", "revenue_evolution",
                    "cpm_evolution", "top_brand", "top_buyer"))


# ------------------------------------------------------------ table level

def run_label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return label_dictionary(Tables(spark, root).label_maps)


def run_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return label_conflicts(Tables(spark, root).label_maps)


def run_program_version(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return program_versions(t.market_rows, t.programs)


def run_report_period_labels(spark: SparkSession, root: str) -> DataFrame:
    return report_period_labels(Tables(spark, root).market_rows)


def run_label_dimensions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return label_dimensions(t.market_rows, t.label_maps)


def run_curate_market_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curate_market_month(t.market_rows, t.programs, t.label_maps)


def run_unlabelled_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unlabelled_ids(t.market_rows, t.label_maps)


def run_brand_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_share_by_month(t.market_rows, t.programs, t.label_maps)


def run_buyer_segment_vs_all(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return buyer_segment_vs_all(t.market_rows, t.programs, t.label_maps, "Tri")


def run_approx_distinct_brands(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_distinct_brands(t.market_rows, t.programs)


def run_market_version_diff(spark: SparkSession, root: str) -> DataFrame:
    return market_version_diff(Tables(spark, root).market_rows)


def run_market_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return market_row_audit(Tables(spark, root).market_rows)


def run_market_figures(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return market_figures(t.market_rows, t.programs, t.label_maps, month=month)


def run_top_brands_by_deal_share(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return top_by_deal_share(t.market_rows, t.programs, t.label_maps, "brand_id", month=month)


def run_top_buyers_by_deal_share(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return top_by_deal_share(t.market_rows, t.programs, t.label_maps, "buyer_id", month=month)


def run_period_summary(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return period_summary(t.market_rows, t.programs, month=month)


def run_market_margins_pivot(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return market_margins_pivot(t.market_rows, t.programs, t.label_maps, month=month)


def run_market_newsletter_tables(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    figures = market_figures(t.market_rows, t.programs, t.label_maps, month=month)
    brands = top_by_deal_share(t.market_rows, t.programs, t.label_maps, "brand_id", month=month)
    buyers = top_by_deal_share(t.market_rows, t.programs, t.label_maps, "buyer_id", month=month)
    return newsletter_summary(figures, brands, buyers, report_months(t.market_rows, month))


# ------------------------------------------------------------ checking SQL
# DuckDB statements of what each report returns, over views named after the
# tables.  Tests compare the Spark reports with them.

_DICT_SQL = """
usable AS (
    SELECT d.dimension,
           CASE WHEN map_type = 'house' THEN 'house-' || id ELSE platform_code || '-' || id END
               AS qualified_id,
           trim(label) AS label
    FROM label_maps,
         (SELECT unnest(['buyer_id', 'brand_id', 'sales_channel', 'device_type', 'format'])
          AS dimension) d
    WHERE trim(label) <> '' AND (map_type = 'house' OR label_maps.dimension = d.dimension)),
dict AS (
    SELECT dimension, qualified_id, min(label) AS label, count(DISTINCT label) AS n_labels
    FROM usable WHERE qualified_id IS NOT NULL GROUP BY ALL)"""

_VERSION_SQL = ("p.first_version_id + 12 * (year({d}) - year(p.first_version_date))"
                " + month({d}) - month(p.first_version_date)")

_OWN_VERSION_SQL = """
v AS (
    SELECT r.*, strftime(r.day, '%Y-%m') AS month
    FROM (SELECT DISTINCT * FROM market_rows) r JOIN programs p USING (program_id)
    WHERE r.version = """ + _VERSION_SQL.format(d="r.day") + """
      AND buyer_id IS NOT NULL AND brand_id IS NOT NULL AND sales_channel IS NOT NULL)"""

_NEWSLETTER_SQL = """
nm AS (SELECT program_id, CAST(strftime(max(day), '%Y-%m') || '-01' AS DATE) AS cur_d
       FROM market_rows GROUP BY program_id),
nw AS (SELECT nm.program_id, strftime(cur_d, '%Y-%m') AS cur_m,
              strftime(cur_d - INTERVAL 1 MONTH, '%Y-%m') AS base_m,
              """ + _VERSION_SQL.format(d="cur_d") + """ AS want_v
       FROM nm JOIN programs p USING (program_id)),
nr AS (SELECT r.*, strftime(r.day, '%Y-%m') AS month, strftime(r.day, '%Y-%m') = nw.cur_m AS is_current
       FROM (SELECT DISTINCT * FROM market_rows) r JOIN nw USING (program_id)
       WHERE r.version = nw.want_v AND strftime(r.day, '%Y-%m') IN (nw.cur_m, nw.base_m)
         AND buyer_id IS NOT NULL AND brand_id IS NOT NULL AND sales_channel IS NOT NULL)"""


def _label_join(src: str, column: str, alias: str, out: str) -> str:
    return (f"LEFT JOIN dict {alias} ON {alias}.dimension = '{column}' "
            f"AND {alias}.qualified_id = {src}.{column}")


LABEL_DICTIONARY_SQL = "WITH " + _DICT_SQL + " SELECT * FROM dict"

LABEL_CONFLICTS_SQL = """
SELECT * FROM (
    SELECT map_type, platform_code, dimension, id,
           list_sort(list_distinct(list(nullif(trim(label), '')))) AS labels,
           list_sort(list_distinct(list(nullif(trim(label), ''))))[1] AS chosen,
           count(*) AS n_rows
    FROM label_maps GROUP BY ALL)
WHERE len(labels) >= 2"""

PROGRAM_VERSION_SQL = """
WITH m AS (SELECT DISTINCT program_id, CAST(strftime(day, '%Y-%m') || '-01' AS DATE) AS d
           FROM market_rows),
mv AS (SELECT m.program_id, strftime(d, '%Y-%m') AS month,
              (""" + _VERSION_SQL.format(d="d") + """)::INT AS version
       FROM m JOIN programs p USING (program_id))
SELECT program_id, month, version,
       EXISTS (SELECT 1 FROM market_rows r WHERE r.program_id = mv.program_id
                                          AND r.version = mv.version) AS present
FROM mv"""

REPORT_PERIOD_LABELS_SQL = """
SELECT program_id, strftime(d, '%Y-%m') AS month, strftime(d, '%B') AS month_name,
       strftime(d, '%Y') AS year, d AS first_day, last_day(d) AS last_day
FROM (SELECT DISTINCT program_id, CAST(date_trunc('month', day) AS DATE) AS d FROM market_rows)"""

LABEL_DIMENSIONS_SQL = "WITH " + _DICT_SQL + """
SELECT r.program_id, r.version, r.day,
       coalesce(b.label, r.buyer_id) AS buyer, coalesce(br.label, r.brand_id) AS brand,
       coalesce(s.label, r.sales_channel) AS sales_channel,
       coalesce(dt.label, r.device_type) AS device_type, coalesce(f.label, r.format) AS format,
       r.revenue_resold, r.revenue_deal, r.impressions_resold
FROM market_rows r
""" + "\n".join([_label_join("r", "buyer_id", "b", "buyer"), _label_join("r", "brand_id", "br", "brand"),
                 _label_join("r", "sales_channel", "s", "sc"), _label_join("r", "device_type", "dt", "dt"),
                 _label_join("r", "format", "f", "f")]) + """
WHERE r.buyer_id IS NOT NULL AND r.brand_id IS NOT NULL AND r.sales_channel IS NOT NULL"""

CURATE_MARKET_MONTH_SQL = "WITH " + _DICT_SQL + "," + _OWN_VERSION_SQL + """
SELECT v.program_id, v.month, coalesce(b.label, v.buyer_id) AS buyer,
       coalesce(br.label, v.brand_id) AS brand, coalesce(s.label, v.sales_channel) AS sales_channel,
       sum(revenue_resold) AS revenue_resold, sum(revenue_deal) AS revenue_deal,
       sum(impressions_resold)::BIGINT AS impressions_resold
FROM v
""" + "\n".join([_label_join("v", "buyer_id", "b", "buyer"), _label_join("v", "brand_id", "br", "brand"),
                 _label_join("v", "sales_channel", "s", "sc")]) + """
GROUP BY ALL"""

UNLABELLED_IDS_SQL = "WITH " + _DICT_SQL + """,
s AS (SELECT 'buyer_id' AS dimension, buyer_id AS qualified_id, revenue_resold FROM market_rows
      UNION ALL SELECT 'brand_id', brand_id, revenue_resold FROM market_rows
      UNION ALL SELECT 'sales_channel', sales_channel, revenue_resold FROM market_rows
      UNION ALL SELECT 'device_type', device_type, revenue_resold FROM market_rows
      UNION ALL SELECT 'format', format, revenue_resold FROM market_rows)
SELECT dimension, qualified_id, count(*) AS n_rows, sum(revenue_resold) AS revenue_resold
FROM s
WHERE qualified_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.dimension = s.dimension
                                           AND u.qualified_id = s.qualified_id)
GROUP BY ALL"""

BRAND_SHARE_BY_MONTH_SQL = "WITH " + _DICT_SQL + "," + _OWN_VERSION_SQL + """,
g AS (SELECT v.program_id, v.month, coalesce(br.label, v.brand_id) AS brand,
             sum(revenue_resold) AS revenue_resold
      FROM v """ + _label_join("v", "brand_id", "br", "brand") + """ GROUP BY ALL)
SELECT *, revenue_resold / nullif(sum(revenue_resold) OVER (PARTITION BY program_id, month), 0) AS share
FROM g"""

MARKET_VERSION_DIFF_SQL = """
WITH g AS (SELECT program_id, day, version, count(*) AS n_rows, sum(revenue_resold) AS revenue_resold,
                  sum(impressions_resold)::BIGINT AS impressions_resold
           FROM (SELECT DISTINCT * FROM market_rows) GROUP BY ALL),
w AS (SELECT *, count(*) OVER (PARTITION BY program_id, day) AS nv,
             last_value(revenue_resold) OVER (PARTITION BY program_id, day ORDER BY version
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest
      FROM g)
SELECT program_id, day, version, n_rows, revenue_resold, impressions_resold,
       revenue_resold - latest AS revenue_vs_latest
FROM w WHERE nv >= 2"""

MARKET_ROW_AUDIT_SQL = """
SELECT program_id, version, day, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM market_rows d
                              WHERE d.program_id = m.program_id AND d.version = m.version
                                AND d.day = m.day)) AS n_distinct,
       count(*) FILTER (WHERE buyer_id IS NULL) AS null_buyer,
       count(*) FILTER (WHERE brand_id IS NULL) AS null_brand,
       count(*) FILTER (WHERE sales_channel IS NULL) AS null_sales_channel,
       count(*) FILTER (WHERE device_type IS NULL) AS null_device_type,
       count(*) FILTER (WHERE format IS NULL) AS null_format
FROM market_rows m GROUP BY program_id, version, day"""

_SC_LABELLED_SQL = "WITH " + _DICT_SQL + "," + _NEWSLETTER_SQL + """,
lab AS (SELECT nr.*, coalesce(s.label, nr.sales_channel) AS sc
        FROM nr """ + _label_join("nr", "sales_channel", "s", "sc") + ")"

MARKET_FIGURES_SQL = _SC_LABELLED_SQL + """,
cells AS (
    SELECT program_id, is_current, sc, false AS is_total, sum(revenue_resold) AS rev,
           sum(impressions_resold)::BIGINT AS imps, sum(revenue_deal) AS deal
    FROM lab GROUP BY ALL
    UNION ALL
    SELECT program_id, is_current, NULL, true, sum(revenue_resold), sum(impressions_resold)::BIGINT,
           sum(revenue_deal)
    FROM lab GROUP BY program_id, is_current),
w AS (
    SELECT program_id, sc, is_total,
           max(rev) FILTER (WHERE is_current) AS rc, max(rev) FILTER (WHERE NOT is_current) AS rb,
           max(imps) FILTER (WHERE is_current) AS ic, max(imps) FILTER (WHERE NOT is_current) AS ib,
           max(deal) FILTER (WHERE is_current) AS dc, max(deal) FILTER (WHERE NOT is_current) AS db
    FROM cells GROUP BY program_id, sc, is_total HAVING bool_or(is_current)),
c AS (SELECT *, 1000 * rc / nullif(ic, 0) AS cc, 1000 * rb / nullif(ib, 0) AS cb FROM w)
SELECT program_id, sc AS sales_channel, is_total, rc AS revenue_resold, cc AS cpm_resold,
       (rc - rb) / nullif(rb, 0) AS revenue_evolution, (ic - ib) / nullif(ib, 0) AS imps_evolution,
       (cc - cb) / nullif(cb, 0) AS cpm_evolution, (dc - db) / nullif(db, 0) AS deal_evolution,
       rc / nullif(max(CASE WHEN is_total THEN rc END) OVER (PARTITION BY program_id), 0) AS share
FROM c"""

_TOP_SQL = "WITH " + _DICT_SQL + "," + _NEWSLETTER_SQL + """,
lab AS (SELECT nr.*, coalesce(x.label, nr.{col}) AS {name}
        FROM nr LEFT JOIN dict x ON x.dimension = '{col}' AND x.qualified_id = nr.{col}
        WHERE is_current),
g AS (SELECT program_id, {name}, sum(revenue_deal) AS revenue_deal, sum(revenue_resold) AS rr
      FROM lab GROUP BY ALL),
s AS (SELECT *, revenue_deal / nullif(sum(rr) OVER (PARTITION BY program_id), 0) AS deal_share FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY program_id
                                   ORDER BY deal_share DESC NULLS LAST, {name} ASC)::INT AS rank
      FROM s WHERE {name} <> 'Unknown')
SELECT program_id, rank, {name}, revenue_deal, deal_share FROM r WHERE rank <= 5"""

TOP_BRANDS_BY_DEAL_SHARE_SQL = _TOP_SQL.format(col="brand_id", name="brand")
TOP_BUYERS_BY_DEAL_SHARE_SQL = _TOP_SQL.format(col="buyer_id", name="buyer")

PERIOD_SUMMARY_SQL = "WITH " + _NEWSLETTER_SQL + """,
g AS (SELECT program_id,
             sum(revenue_resold) FILTER (WHERE is_current) AS rc,
             sum(revenue_resold) FILTER (WHERE NOT is_current) AS rb,
             sum(impressions_resold) FILTER (WHERE is_current)::DOUBLE AS ic,
             sum(impressions_resold) FILTER (WHERE NOT is_current)::DOUBLE AS ib,
             sum(revenue_deal) FILTER (WHERE is_current) AS dc,
             sum(revenue_deal) FILTER (WHERE NOT is_current) AS db
      FROM nr GROUP BY program_id),
c AS (SELECT *, 1000 * rc / nullif(ic, 0) AS cc, 1000 * rb / nullif(ib, 0) AS cb FROM g),
s AS (SELECT program_id, 'revenue_resold' AS metric, rb AS base, rc AS current FROM c
      UNION ALL SELECT program_id, 'impressions_resold', ib, ic FROM c
      UNION ALL SELECT program_id, 'revenue_deal', db, dc FROM c
      UNION ALL SELECT program_id, 'cpm', cb, cc FROM c)
SELECT *, 100 * (current - base) / nullif(base, 0) AS change_pct FROM s"""

MARKET_MARGINS_PIVOT_SQL = _SC_LABELLED_SQL + """
SELECT program_id, sc AS sales_channel, month, grouping(sc) = 1 AS channel_total,
       grouping(month) = 1 AS month_total, sum(revenue_resold) AS revenue_resold,
       sum(impressions_resold)::BIGINT AS impressions_resold,
       1000 * sum(revenue_resold) / nullif(sum(impressions_resold), 0) AS cpm
FROM lab
GROUP BY GROUPING SETS ((program_id, sc, month), (program_id, month), (program_id, sc), (program_id))"""

MARKET_NEWSLETTER_TABLES_SQL = """
WITH f AS (""" + MARKET_FIGURES_SQL + """),
b AS (""" + TOP_BRANDS_BY_DEAL_SHARE_SQL + """),
u AS (""" + TOP_BUYERS_BY_DEAL_SHARE_SQL + """),
nm AS (SELECT program_id, strftime(max(day), '%Y-%m') AS month FROM market_rows GROUP BY program_id)
SELECT f.program_id, nm.month, f.revenue_resold, f.cpm_resold, f.revenue_evolution, f.cpm_evolution,
       (SELECT brand FROM b WHERE b.program_id = f.program_id AND rank = 1) AS top_brand,
       (SELECT buyer FROM u WHERE u.program_id = f.program_id AND rank = 1) AS top_buyer
FROM f JOIN nm USING (program_id) WHERE f.is_total"""


# ------------------------------------------------------------ added reports

def brand_month_comparison(market_rows: DataFrame, programs: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Per program and brand, base- and current-month resold revenue with totals, the brand's
    evolution and each month's share of the brand's two-month revenue (share across months)."""
    from revlens.operators.summarize import summarize
    rows = newsletter_rows(market_rows, programs)
    pre = rows.groupBy("program_id", "month", "is_current", "brand_id").agg(*_sums("revenue_resold"))
    labelled = apply_labels(pre, label_dictionary(label_maps), {"brand_id": "brand_id"})
    base = labelled.select("program_id", F.col("brand_id").alias("brand"), "month",
                           F.when(F.col("is_current"), F.lit("current")).otherwise(F.lit("base")).alias("period"),
                           "revenue_resold")
    t = summarize(base, keys=["brand"], groups=["period"], values={"revenue_resold": "sum"}, margins=True,
                  shares=[("revenue_resold", "groups", None)],
                  evolutions=[("revenue_resold", "base")], by=["program_id"])
    return t.select("program_id", "brand", "period", "key_total", "group_total", "revenue_resold",
                    F.col("revenue_resold_share_of_voice").alias("share_of_brand"),
                    F.col("revenue_resold_evolution").alias("evolution"))


def run_brand_month_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_month_comparison(t.market_rows, t.programs, t.label_maps)


BRAND_MONTH_COMPARISON_SQL = "WITH " + _DICT_SQL + "," + _NEWSLETTER_SQL + """,
lab AS (SELECT nr.program_id, coalesce(x.label, nr.brand_id) AS brand,
               CASE WHEN is_current THEN 'current' ELSE 'base' END AS period, revenue_resold
        FROM nr LEFT JOIN dict x ON x.dimension = 'brand_id' AND x.qualified_id = nr.brand_id),
g AS (SELECT program_id, brand, period, grouping(brand) = 1 AS key_total, grouping(period) = 1 AS group_total,
             sum(revenue_resold) AS revenue_resold
      FROM lab GROUP BY GROUPING SETS ((program_id, brand, period), (program_id, period),
                                       (program_id, brand), (program_id))),
s AS (SELECT *, revenue_resold / nullif(sum(CASE WHEN NOT group_total THEN revenue_resold END)
                 OVER (PARTITION BY program_id, key_total, brand), 0) AS share_of_brand,
             max(CASE WHEN period = 'base' AND NOT group_total THEN revenue_resold END)
                 OVER (PARTITION BY program_id, key_total, brand) AS b
      FROM g)
SELECT program_id, brand, period, key_total, group_total, revenue_resold, share_of_brand,
       CASE WHEN group_total THEN NULL WHEN period = 'base' THEN 0 ELSE (revenue_resold - b) / nullif(b, 0) END AS evolution
FROM s"""


BUYER_SEGMENT_VS_ALL_SQL = """
WITH last AS (SELECT program_id, date_trunc('month', max(day)) AS month FROM market_rows GROUP BY 1),
want AS (
  SELECT l.program_id, l.month, p.first_version_id + date_diff('month', date_trunc('month', p.first_version_date), l.month) AS version
  FROM last l JOIN programs p USING (program_id)),
cur AS (
  SELECT DISTINCT m.* FROM market_rows m JOIN want w
  ON m.program_id = w.program_id AND m.version = w.version AND date_trunc('month', m.day) = w.month
  WHERE m.buyer_id IS NOT NULL AND m.brand_id IS NOT NULL AND m.sales_channel IS NOT NULL),
names AS (
  SELECT CASE map_type WHEN 'house' THEN 'house' ELSE platform_code END || '-' || id AS buyer_id, min(trim(label)) AS label
  FROM label_maps WHERE trim(label) <> '' AND (map_type = 'house' OR dimension = 'buyer_id') GROUP BY 1),
named AS (SELECT program_id, coalesce(label, buyer_id) AS buyer, revenue_resold FROM cur LEFT JOIN names USING (buyer_id))
SELECT program_id, buyer, sum(revenue_resold) AS revenue_resold FROM named WHERE contains(buyer, 'Tri') GROUP BY 1, 2
UNION ALL
SELECT program_id, 'ALL', sum(revenue_resold) FROM named GROUP BY 1
"""

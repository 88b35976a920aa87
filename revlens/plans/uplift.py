"""Uplift reports: how much more each seller earned than its control arm predicts.

Every report here starts from the current, clean log lines and the sellers'
arms and runs as one Spark job for all sellers at once.  The shared recipe is
``operators.benchmark``: pre-aggregate by channel, join the small arms table,
then take measured and control sums in one conditional aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import formatting as fmt
from revlens.functions.metrics import ARMS, CONTROL_ARM, PREFIXES, derived, rpm
from revlens.functions.periods import iso_week_start, month_label
from revlens.operators.benchmark import channel_rollup, measured_vs_control, uplift_table
from revlens.sources.auction_log import CURRENT_LINES_SQL, current_clean_lines
from revlens.sources.registry import SELLER_ARMS_SQL, mailed_sellers, name_or_id, product_channels, seller_registry
from revlens.sources.tables import EVERYTHING, Scope, Tables

DAILY_METRICS = ["baseline_revenue", "uplift_cur", "uplift_perc", "rpm", "rpm_bc",
                 "cpm", "cpm_bc", "fill_rate", "fill_rate_bc"]


# Log columns the uplift reports read; reports add their own dimensions.
UPLIFT_COLUMNS = ("seller_id", "date", "channel", "ad_requests", "imps", "ad_e_cpm", "estimated_revenue")


class UpliftInputs:
    """Current lines and the registered sellers' arms of one table root."""

    def __init__(self, spark: SparkSession, root: str, extra_columns: tuple[str, ...] = (),
                 scope: Scope = EVERYTHING):
        t = Tables(spark, root, scope)
        self.sellers = t.sellers
        self.products = t.products
        self.lines = current_clean_lines(t.auction_rows, UPLIFT_COLUMNS + tuple(extra_columns))
        self.arms = product_channels(self.sellers, self.products)

    @classmethod
    def from_lines(cls, lines: DataFrame, sellers: DataFrame, products: DataFrame) -> "UpliftInputs":
        """Inputs from lines already current and clean, such as the published curated table."""
        self = cls.__new__(cls)
        self.sellers, self.products, self.lines = sellers, products, lines
        self.arms = product_channels(sellers, products)
        return self


# ---------------------------------------------------------------- DataFrame level

def uplift_summary(lines: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Period revenue and uplift per registered seller (not the sum of daily uplift)."""
    arms = product_channels(sellers, products)
    t = uplift_table(lines, arms, [], require_control=False)
    reg = seller_registry(sellers, products).select("seller_id", "product")
    return (t.join(reg, "seller_id")
            .select("seller_id", "product", "revenue", derived("uplift_cur"), derived("uplift_perc")))


def uplift_daily(lines: DataFrame, arms: DataFrame) -> DataFrame:
    """Per seller and day with control rows: revenue and the nine uplift metrics."""
    t = uplift_table(lines, arms, ["date"])
    return t.select("seller_id", "date", "revenue", *[derived(m) for m in DAILY_METRICS])


def all_product_arms(sellers: DataFrame) -> DataFrame:
    """Every registered seller with all three products' channels, tagged by prefix."""
    chans = [(p, a) for p in PREFIXES for a in ARMS]
    grid = F.explode(F.array(*[F.struct(F.lit(p).alias("prefix"), F.lit(a).alias("arm")) for p, a in chans]))
    return (sellers.select("seller_id", grid.alias("pa"))
            .select("seller_id", "pa.prefix", "pa.arm",
                    F.concat_ws("_", "pa.prefix", "pa.arm").alias("channel"),
                    (F.col("pa.arm") == CONTROL_ARM).alias("is_control")))


def uplift_by_product(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and channel prefix, whatever the registered product."""
    t = measured_vs_control(channel_rollup(lines, []), all_product_arms(sellers), ["prefix"])
    return t.select("seller_id", "prefix", "revenue", derived("uplift_cur"), derived("uplift_perc"))


def uplift_daily_pooled(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and day, all products and their control arms pooled together."""
    arms = all_product_arms(sellers).drop("prefix", "arm")
    t = uplift_table(lines, arms, ["date"])
    return t.select("seller_id", "date", "revenue", *[derived(m) for m in DAILY_METRICS])


def uplift_by_arm(lines: DataFrame, arms: DataFrame) -> DataFrame:
    """Each experiment arm alone against the seller's control over the whole period."""
    per_arm = measured_vs_control(channel_rollup(lines, []), arms, ["arm"])
    seller = Window.partitionBy("seller_id")
    ctrl = F.col("arm") == CONTROL_ARM
    with_ctrl = (per_arm
                 .withColumn("revenue_bc", F.max(F.when(ctrl, F.col("revenue"))).over(seller))
                 .withColumn("ad_requests_bc", F.max(F.when(ctrl, F.col("ad_requests"))).over(seller)))
    return (with_ctrl.filter(~ctrl)
            .select("seller_id", "arm", "revenue", "ad_requests", rpm().alias("rpm"),
                    derived("uplift_cur"), derived("uplift_perc")))


def uplift_by_dimension(lines: DataFrame, arms: DataFrame, dim: str, with_share: bool = False) -> DataFrame:
    """Per seller and member of ``dim`` (nulls left out) against that member's control."""
    t = uplift_table(lines.filter(F.col(dim).isNotNull()), arms, [dim], require_control=False)
    cols = ["seller_id", dim, "revenue", derived("uplift_cur"), derived("uplift_perc")]
    if with_share:
        seller_rev = F.sum("revenue").over(Window.partitionBy("seller_id"))
        t = t.withColumn("share", F.try_divide(F.col("revenue"), seller_rev))
        cols.append("share")
    return t.filter("has_control").select(*cols)


def uplift_weekly(lines: DataFrame, arms: DataFrame) -> DataFrame:
    """Per seller and ISO week (its Monday), ratios recomputed from the week's sums."""
    t = uplift_table(lines.withColumn("week", iso_week_start("date")), arms, ["week"])
    return t.select("seller_id", "week", "revenue", derived("uplift_cur"), derived("uplift_perc"))


def seller_month_summary(lines: DataFrame, arms: DataFrame) -> DataFrame:
    """Per seller and month: revenue, requests, impressions, RPM and uplift."""
    t = uplift_table(lines.withColumn("month", month_label("date")), arms, ["month"], require_control=False)
    return t.select("seller_id", "month", "revenue", "ad_requests", "imps", derived("rpm"),
                    derived("uplift_cur"), derived("uplift_perc"))


def control_gaps(lines: DataFrame, arms: DataFrame) -> DataFrame:
    """Seller-days with measured traffic but no control rows (absent from the daily series)."""
    t = uplift_table(lines, arms, ["date"], require_control=False)
    return t.filter(~F.col("has_control")).select("seller_id", "date", "revenue", "ad_requests", "n_rows")


def report_tables(lines: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Daily uplift tables of every seller to be mailed, with the display name."""
    mailed = mailed_sellers(sellers)
    daily = uplift_daily(lines, product_channels(mailed, products))
    names = mailed.select("seller_id", name_or_id().alias("seller_name"))
    return daily.join(names, "seller_id").select("seller_id", "seller_name", *daily.columns[1:])


def kpi_messages(lines: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """One headline per seller: period uplift in money and percent, and a tone."""
    arms = product_channels(sellers, products)
    rollup = channel_rollup(lines, ["currency"])
    t = measured_vs_control(rollup, arms, [], extra_aggs=[fmt.only_value("currency").alias("symbol")])
    names = sellers.select("seller_id", name_or_id().alias("seller_name"))
    t = t.join(names, "seller_id").select("seller_id", "seller_name", "symbol",
                                          derived("uplift_cur"), derived("uplift_perc"))
    message = F.concat(F.lit("Uplift for "), F.col("seller_name"), F.lit(": "),
                       fmt.money("uplift_cur", F.col("symbol")), F.lit(" ("),
                       fmt.percent("uplift_perc"), F.lit(")"))
    tone = F.when(F.col("uplift_cur") > 0, F.lit("good")).otherwise(F.lit("bad"))
    return t.select("seller_id", message.alias("message"), tone.alias("tone"))


def format_report_table(lines: DataFrame, arms: DataFrame) -> DataFrame:
    """The daily uplift table as display strings."""
    t = uplift_table(lines, arms, ["date"])
    symbols = lines.groupBy("seller_id").agg(fmt.only_value("currency").alias("symbol"))
    t = t.join(symbols, "seller_id")
    sym = F.col("symbol")
    return t.select(
        "seller_id", "date",
        fmt.money("revenue", sym).alias("revenue"),
        fmt.money(derived("uplift_cur"), sym).alias("uplift_cur"),
        fmt.percent(derived("uplift_perc")).alias("uplift_perc"),
        fmt.money(derived("rpm"), sym).alias("rpm"),
        fmt.count("ad_requests").alias("ad_requests"),
    )


# ------------------------------------------------------------------- table level

def run_uplift_summary(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return uplift_summary(i.lines, i.sellers, i.products)


def run_uplift_daily(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return uplift_daily(i.lines, i.arms)


def run_uplift_by_product(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return uplift_by_product(i.lines, i.sellers)


def run_uplift_daily_pooled(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return uplift_daily_pooled(i.lines, i.sellers)


def run_uplift_by_arm(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return uplift_by_arm(i.lines, i.arms)


def run_uplift_by_device(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, ("device",), scope=scope)
    return uplift_by_dimension(i.lines, i.arms, "device", with_share=True)


def run_uplift_by_country(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, ("country",), scope=scope)
    return uplift_by_dimension(i.lines, i.arms, "country")


def run_uplift_weekly(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return uplift_weekly(i.lines, i.arms)


def run_seller_month_summary(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return seller_month_summary(i.lines, i.arms)


def run_control_gaps(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return control_gaps(i.lines, i.arms)


def run_all_sellers_report_tables(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, scope=scope)
    return report_tables(i.lines, i.sellers, i.products)


def run_kpi_messages(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, ("currency",), scope=scope)
    return kpi_messages(i.lines, i.sellers, i.products)


def run_format_report_table(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    i = UpliftInputs(spark, root, ("currency",), scope=scope)
    return format_report_table(i.lines, i.arms)



# ------------------------------------------------------------ checking SQL
# DuckDB statements of what each report returns, over views named after the
# tables.  Tests compare the Spark reports with them.

MEASURED_LINES_SQL = ("WITH " + CURRENT_LINES_SQL + "," + SELLER_ARMS_SQL + """,
m AS (SELECT l.*, a.arm, a.is_control FROM lines l JOIN arms a USING (seller_id, channel))""")

_SUMS_SQL = """
    sum(revenue) AS R, sum(ad_requests)::BIGINT AS Q, sum(imps)::BIGINT AS I,
    sum(revenue) FILTER (WHERE is_control) AS Rb,
    sum(ad_requests) FILTER (WHERE is_control)::BIGINT AS Qb,
    sum(imps) FILTER (WHERE is_control)::BIGINT AS Ib,
    count(*) AS n_rows, bool_or(is_control) AS has_control"""

_UPLIFT_SQL = "R - Q * Rb / nullif(Qb, 0) AS uplift_cur, R * Qb / nullif(Rb * Q, 0) - 1 AS uplift_perc"

_DAILY_SQL = """R AS revenue, Q * Rb / nullif(Qb, 0) AS baseline_revenue, """ + _UPLIFT_SQL + """,
    1000 * R / nullif(Q, 0) AS rpm, 1000 * Rb / nullif(Qb, 0) AS rpm_bc,
    1000 * R / nullif(I, 0) AS cpm, 1000 * Rb / nullif(Ib, 0) AS cpm_bc,
    I / nullif(Q, 0) AS fill_rate, Ib / nullif(Qb, 0) AS fill_rate_bc"""

UPLIFT_SUMMARY_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, """ + _SUMS_SQL + """ FROM m GROUP BY seller_id)
SELECT g.seller_id, r.product_or_default AS product, R AS revenue, """ + _UPLIFT_SQL + """
FROM g JOIN reg r USING (seller_id)"""

UPLIFT_DAILY_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, date, """ + _SUMS_SQL + """ FROM m GROUP BY seller_id, date)
SELECT seller_id, date, """ + _DAILY_SQL + """ FROM g WHERE has_control"""

_POOLED_SQL = ("WITH " + CURRENT_LINES_SQL + """,
m AS (SELECT l.*, split_part(channel, '_', 2) = 'bc' AS is_control,
             split_part(channel, '_', 1) AS prefix
      FROM lines l
      WHERE seller_id IN (SELECT seller_id FROM sellers)
        AND split_part(channel, '_', 1) IN ('ad', 'ada', 'adg')
        AND channel = split_part(channel, '_', 1) || '_' || split_part(channel, '_', 2)
        AND split_part(channel, '_', 2) IN ('opt', 'ex0', 'ex1', 'ex2', 'ex3', 'ex4', 'ex5',
                                            'ex6', 'ex7', 'ex8', 'bc'))""")

UPLIFT_BY_PRODUCT_SQL = _POOLED_SQL + """,
g AS (SELECT seller_id, prefix, """ + _SUMS_SQL + """ FROM m GROUP BY seller_id, prefix)
SELECT seller_id, prefix, R AS revenue, """ + _UPLIFT_SQL + " FROM g"

UPLIFT_DAILY_POOLED_SQL = _POOLED_SQL + """,
g AS (SELECT seller_id, date, """ + _SUMS_SQL + """ FROM m GROUP BY seller_id, date)
SELECT seller_id, date, """ + _DAILY_SQL + " FROM g WHERE has_control"

UPLIFT_BY_ARM_SQL = MEASURED_LINES_SQL + """,
c AS (SELECT seller_id, sum(revenue) AS Rb, sum(ad_requests)::BIGINT AS Qb
      FROM m WHERE is_control GROUP BY seller_id),
g AS (SELECT seller_id, arm, sum(revenue) AS R, sum(ad_requests)::BIGINT AS Q
      FROM m WHERE NOT is_control GROUP BY seller_id, arm)
SELECT seller_id, arm, R AS revenue, Q AS ad_requests, 1000 * R / nullif(Q, 0) AS rpm, """ + _UPLIFT_SQL + """
FROM g LEFT JOIN c USING (seller_id)"""

UPLIFT_BY_DEVICE_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, device, """ + _SUMS_SQL + """
      FROM m WHERE device IS NOT NULL GROUP BY seller_id, device),
s AS (SELECT *, R / nullif(sum(R) OVER (PARTITION BY seller_id), 0) AS share FROM g)
SELECT seller_id, device, R AS revenue, """ + _UPLIFT_SQL + """, share FROM s WHERE has_control"""

UPLIFT_BY_COUNTRY_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, country, """ + _SUMS_SQL + """
      FROM m WHERE country IS NOT NULL GROUP BY seller_id, country)
SELECT seller_id, country, R AS revenue, """ + _UPLIFT_SQL + " FROM g WHERE has_control"

UPLIFT_WEEKLY_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, date_trunc('week', date)::DATE AS week, """ + _SUMS_SQL + """
      FROM m GROUP BY seller_id, week)
SELECT seller_id, week, R AS revenue, """ + _UPLIFT_SQL + " FROM g WHERE has_control"

SELLER_MONTH_SUMMARY_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, strftime(date, '%Y-%m') AS month, """ + _SUMS_SQL + """
      FROM m GROUP BY seller_id, month)
SELECT seller_id, month, R AS revenue, Q AS ad_requests, I AS imps, 1000 * R / nullif(Q, 0) AS rpm,
       """ + _UPLIFT_SQL + " FROM g"

CONTROL_GAPS_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, date, """ + _SUMS_SQL + """ FROM m GROUP BY seller_id, date)
SELECT seller_id, date, R AS revenue, Q AS ad_requests, n_rows FROM g WHERE NOT has_control"""

ALL_SELLERS_REPORT_TABLES_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, date, """ + _SUMS_SQL + """ FROM m GROUP BY seller_id, date)
SELECT g.seller_id,
       CASE WHEN r.seller_name IS NULL OR trim(r.seller_name) = '' THEN r.seller_id
            ELSE r.seller_name END AS seller_name,
       date, """ + _DAILY_SQL + """
FROM g JOIN reg r USING (seller_id)
WHERE has_control AND coalesce(r.send_mail, true)"""

_SYMBOL_SQL = """CASE WHEN count(DISTINCT currency) = 1 THEN min(currency) ELSE '' END"""


def _money_sql(v: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN '' ELSE symbol || format('{{:,.2f}}', {v}) END"


def _percent_sql(v: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN '' ELSE format('{{:.1f}}', 100 * {v}) || '%' END"


KPI_MESSAGES_SQL = MEASURED_LINES_SQL + """,
g AS (SELECT seller_id, """ + _SUMS_SQL + ", " + _SYMBOL_SQL + """ AS symbol FROM m GROUP BY seller_id),
u AS (SELECT g.seller_id, symbol,
             CASE WHEN r.seller_name IS NULL OR trim(r.seller_name) = '' THEN r.seller_id
                  ELSE r.seller_name END AS seller_name, """ + _UPLIFT_SQL + """
      FROM g JOIN reg r USING (seller_id))
SELECT seller_id,
       'Uplift for ' || seller_name || ': ' || """ + _money_sql("uplift_cur") + """ || ' ('
           || """ + _percent_sql("uplift_perc") + """ || ')' AS message,
       CASE WHEN uplift_cur > 0 THEN 'good' ELSE 'bad' END AS tone
FROM u"""

FORMAT_REPORT_TABLE_SQL = MEASURED_LINES_SQL + """,
s AS (SELECT seller_id, """ + _SYMBOL_SQL + """ AS symbol FROM lines GROUP BY seller_id),
g AS (SELECT seller_id, date, """ + _SUMS_SQL + """ FROM m GROUP BY seller_id, date),
u AS (SELECT g.*, s.symbol, """ + _UPLIFT_SQL + """, 1000 * R / nullif(Q, 0) AS rpm
      FROM g JOIN s USING (seller_id) WHERE has_control)
SELECT seller_id, date, """ + _money_sql("R") + """ AS revenue, """ + _money_sql("uplift_cur") + """ AS uplift_cur,
       """ + _percent_sql("uplift_perc") + """ AS uplift_perc, """ + _money_sql("rpm") + """ AS rpm,
       CASE WHEN Q IS NULL THEN '' ELSE format('{:,.0f}', Q::DOUBLE) END AS ad_requests
FROM u"""


# ------------------------------------------------------------ added reports

def run_uplift_by_site(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    """Per seller and site, uplift against the same site's control arm and the site's revenue share."""
    i = UpliftInputs(spark, root, ("site",), scope=scope)
    return uplift_by_dimension(i.lines, i.arms, "site", with_share=True)


UPLIFT_BY_SITE_SQL = UPLIFT_BY_DEVICE_SQL.replace("device", "site")

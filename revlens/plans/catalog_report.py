"""Every calculated metric of the column catalog, so that a new metric needs only a catalog entry.

A formula may use sums of log columns, other metrics, and either of them over the control arm (name
with ``_bc`` added).  Formulas are put in order of their needs and become one chain of columns over the
sums per seller and day, which come from a single aggregate.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from revlens.functions.stored import null_on_zero_division
from revlens.operators.benchmark import channel_rollup, measured_vs_control
from revlens.plans.uplift import MEASURED_LINES_SQL
from revlens.sources.auction_log import current_clean_lines
from revlens.sources.registry import product_channels
from revlens.sources.tables import EVERYTHING, Scope, Tables

CONTROL_SUFFIX = "_bc"
NAME = re.compile(r"(?<![\w.])[A-Za-z_]\w*")


class Formulas:
    """Catalog formulas in the order they can be computed.

    ``steps`` maps a column to its SQL expression over sums and earlier steps; ``metrics`` maps each metric
    to its column, ``missing`` each metric left out to the fields it lacks.
    """

    def __init__(self, catalog: Iterable[Row], log_columns: Iterable[str]):
        self.entries = {r["name"]: (r["calc"], r["required_fields"] or []) for r in catalog if r["kind"] == "calculated"}
        self.log_columns = set(log_columns)
        self.steps: dict[str, str] = {}
        self.sums: set[str] = set()
        self.needs_control: set[str] = set()
        self.missing: dict[str, list[str]] = {}
        self.metrics = {name: column for name in sorted(self.entries) if (column := self._column(name, False, ()))}

    def _column(self, name: str, control: bool, asked_by: tuple[str, ...]) -> str | None:
        """The column holding a field's value over measured or control lines; None if it can't be computed."""
        if name not in self.log_columns and name not in self.entries and name.endswith(CONTROL_SUFFIX):
            name, control = name.removesuffix(CONTROL_SUFFIX), True
        column = f"{name}{CONTROL_SUFFIX if control else ''}"
        if name in self.log_columns:
            self.sums.add(name)
            if control:
                self.needs_control.add(column)
            return column
        if name not in self.entries or name in asked_by:
            return None
        step = f"metric {column}"
        if step in self.steps:
            return step
        calc, required = self.entries[name]
        fields = {f: self._column(f, control, (*asked_by, name)) for f in dict.fromkeys([*required, *NAME.findall(calc or "")])}
        lacking = sorted(f for f, found in fields.items() if found is None)
        if lacking or not required or not calc:
            self.missing.setdefault(name, lacking)
            return None
        self.steps[step] = NAME.sub(lambda m: f"`{fields[m[0]]}`", calc)
        if control or self.needs_control & set(fields.values()):
            self.needs_control.add(step)
        return step


def log_fields(lines: DataFrame) -> list[str]:
    """Columns that a formula may use: the numeric ones."""
    return [f.name for f in lines.schema if isinstance(f.dataType, NumericType)]


def catalog_report(lines: DataFrame, arms: DataFrame, formulas: Formulas) -> DataFrame:
    """Per registered seller, day with measured lines and metric, its value (null after a null field or zero divisor).

    A metric that needs control values has rows only on days with control lines.
    """
    measures = sorted(formulas.sums)
    sums = measured_vs_control(channel_rollup(lines, ["date"], measures), arms, ["date"], measures)
    out = sums.select("seller_id", "date", "has_control",
                      *[F.col(m + s).cast("double").alias(m + s) for m in measures for s in ("", CONTROL_SUFFIX)])
    with null_on_zero_division(lines.sparkSession):
        for column, calc in formulas.steps.items():
            out = out.withColumn(column, F.expr(calc).cast("double"))
        cells = [F.struct(F.lit(name).alias("metric"), F.col(f"`{column}`").alias("value"),
                          F.lit(column in formulas.needs_control).alias("needs_control"))
                 for name, column in formulas.metrics.items()]
        cells = F.array(*cells) if cells else F.array().cast("array<struct<metric string, value double, needs_control boolean>>")
        return (out.select("seller_id", "date", "has_control", F.explode(cells).alias("m"))
                .filter(F.col("has_control") | ~F.col("m.needs_control")).select("seller_id", "date", "m.metric", "m.value"))


def _formulas(t: Tables) -> Formulas:
    # the catalog is a fixed table of a few dozen entries
    return Formulas(t.column_catalog.collect(), [*log_fields(t.auction_rows), "revenue"])


def run_catalog_report(spark: SparkSession, root: str, scope: Scope = EVERYTHING) -> DataFrame:
    """Every metric that the catalog defines, for each registered seller and day."""
    t = Tables(spark, root, scope)
    formulas = _formulas(t)
    columns = [*(formulas.sums - {"revenue"}), "seller_id", "date", "channel", "imps", "ad_e_cpm", "estimated_revenue"]
    return catalog_report(current_clean_lines(t.auction_rows, columns), product_channels(t.sellers, t.products), formulas)


def run_catalog_metrics_left_out(spark: SparkSession, root: str) -> DataFrame:
    """Catalog metrics that the log can't give, with the fields they lack (none if fields or formula aren't stated)."""
    missing = _formulas(Tables(spark, root)).missing
    return spark.createDataFrame(sorted(missing.items()), "metric string, missing_fields array<string>")


# Checking SQL (DuckDB) for the metrics that ship with the catalog, on top of the daily sums
CATALOG_REPORT_SQL = MEASURED_LINES_SQL + """,
g AS (
    SELECT seller_id, date, sum(revenue) AS R, sum(ad_requests) AS Q, sum(imps) AS I, sum(won_imps) AS W, sum(bids) AS B,
           sum(revenue) FILTER (WHERE is_control) AS Rb, sum(ad_requests) FILTER (WHERE is_control) AS Qb,
           bool_or(is_control) AS has_control
    FROM m GROUP BY seller_id, date)
SELECT seller_id, date, 'rpm' AS metric, 1000 * R / nullif(Q, 0) AS value FROM g
UNION ALL SELECT seller_id, date, 'cpm', 1000 * R / nullif(I, 0) FROM g
UNION ALL SELECT seller_id, date, 'fill_rate', I / nullif(Q, 0) FROM g
UNION ALL SELECT seller_id, date, 'win_rate', W / nullif(B, 0) FROM g
UNION ALL SELECT seller_id, date, 'uplift_cur', R - Q * Rb / nullif(Qb, 0) FROM g WHERE has_control
UNION ALL SELECT seller_id, date, 'uplift_perc', R * Qb / nullif(Rb * Q, 0) - 1 FROM g WHERE has_control"""

"""Display headers for result tables.

Result columns carry canonical names (``revenue``, ``rpm_bc``,
``revenue_share_of_voice``...).  For presentation they get the catalog's
display name, a currency or percent suffix from the column's semantic type, a
``Total`` prefix for totals, the endings ``benchmark``, ``share of voice`` and
``evolution`` for derived columns, and per-report overrides.  The catalog is a
small fixed configuration table; only column names and labels reach the
driver, never data rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.reporting import channel_daily_metrics
from revlens.sources.auction_log import current_clean_lines
from revlens.sources.tables import Tables

# Endings of derived column names: (suffix in the name, words added to the label, semantic type or None to inherit).
DERIVED_ENDINGS = [
    ("_share_of_voice", " share of voice", "perc"),
    ("_evolution", " evolution", "perc"),
    ("_bc", " benchmark", None),
]
TOTAL_PREFIX = "total_"


def catalog_labels(catalog: DataFrame) -> dict[str, tuple[str, str]]:
    """name -> (display name, semantic type) from the column catalog."""
    return {r["name"]: (r["pretty_name"], r["type"]) for r in
            catalog.select("name", "pretty_name", "type").collect()}


def display_name(name: str, labels: Mapping[str, tuple[str, str]], currency: str | None) -> str:
    """The display name of one canonical column name."""
    prefix = ""
    base = name
    if base.startswith(TOTAL_PREFIX):
        prefix, base = "Total ", base[len(TOTAL_PREFIX):]
    ending, kind = "", None
    for suffix, words, etype in DERIVED_ENDINGS:
        if base.endswith(suffix) and base[: -len(suffix)] in labels:
            base, ending, kind = base[: -len(suffix)], words, etype
            break
    if base not in labels:
        return name
    label, btype = labels[base]
    kind = kind or btype
    unit = ""
    if kind == "amount" and currency:
        unit = f" ({currency})"
    elif kind == "perc":
        unit = " (%)"
    return f"{prefix}{label}{ending}{unit}"


def with_display_headers(df: DataFrame, labels: Mapping[str, tuple[str, str]], currency: str | None = None,
                         overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Rename every column to its display name; per-report ``overrides`` win.

    The currency suffix is left off when ``currency`` is None (mixed currencies).
    Two columns ending with the same display name are an error.
    """
    overrides = dict(overrides or {})
    names = {c: overrides.get(c, display_name(c, labels, currency)) for c in df.columns}
    seen = {}
    for c, n in names.items():
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {c!r} would both be shown as {n!r}")
        seen[n] = c
    return df.withColumnsRenamed(names)


def single_currency(lines: DataFrame) -> str | None:
    """The one currency of the lines, or None when they mix currencies (a scalar aggregate)."""
    r = lines.agg(F.count_distinct("currency").alias("n"), F.min("currency").alias("c")).first()
    return r["c"] if r["n"] == 1 else None


def run_display_headers(spark: SparkSession, root: str) -> DataFrame:
    """The daily channel metrics under their display headers."""
    t = Tables(spark, root)
    lines = current_clean_lines(t.auction_rows, ["seller_id", "date", "channel", "ad_requests", "imps",
                                                 "ad_e_cpm", "estimated_revenue", "currency"])
    return with_display_headers(channel_daily_metrics(lines), catalog_labels(t.column_catalog),
                                single_currency(lines), {"n_rows": "Rows"})

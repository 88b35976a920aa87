"""Readers for the stored tables, always with an explicit schema.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reading with a
declared schema keeps ids as strings, timestamps as instants and integer widths
fixed, whatever a writer inferred, and lets Spark prune columns and push filters
into the scan.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the tables the jobs read (DDL strings, in stored order).
SCHEMAS = {
    "auction_rows": (
        "seller_id string, date date, channel string, site string, device string, "
        "country string, buyer string, ad_requests bigint, imps bigint, ad_e_cpm double, "
        "estimated_revenue double, bids bigint, won_imps bigint, currency string, "
        "source_file string, line_no int, delivery_id bigint, loaded_at timestamp"
    ),
    "auction_files": (
        "delivery_id bigint, path string, seller_id string, date date, file_name string, "
        "size_bytes bigint, header string, delivered_at timestamp"
    ),
    "log_lines": "source_file string, line_no int, line string",
    "market_rows": (
        "program_id string, version int, day date, buyer_id string, brand_id string, "
        "sales_channel string, device_type string, format string, revenue_resold double, "
        "revenue_deal double, impressions_resold bigint, source_file string"
    ),
    "label_maps": "map_type string, platform_code string, dimension string, id string, label string",
    "sellers": (
        "seller_id string, seller_name string, tam string, product string, email array<string>, "
        "custom_filter string, attach_file boolean, send_mail boolean"
    ),
    "programs": (
        "program_id string, name string, first_version_id int, first_version_date date, "
        "pretty_name string"
    ),
    "products": "product string, channel string, pretty_name string",
    "column_catalog": (
        "name string, kind string, ext_names array<string>, pretty_name string, type string, "
        "calc string, required_fields array<string>"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Scope:
    """What a report covers: days ``start`` to ``end`` (yyyy-MM-dd, both included) and chosen sellers.

    What is left out is not limited.  A log file holds one day of one seller, so
    the limits apply at the scan, before the latest delivery of a file is chosen.
    """

    start: str | None = None
    end: str | None = None
    sellers: tuple[str, ...] = ()

    @classmethod
    def of_month(cls, month: str) -> "Scope":
        """The days of one month (yyyy-MM)."""
        first = date.fromisoformat(f"{month}-01")
        return cls(first.isoformat(), first.replace(day=monthrange(first.year, first.month)[1]).isoformat())

    def of(self, rows: DataFrame) -> DataFrame:
        """The rows in scope, by whichever of ``date`` and ``seller_id`` the table has."""
        if "date" in rows.columns and self.start:
            rows = rows.filter(F.col("date") >= F.lit(self.start).cast("date"))
        if "date" in rows.columns and self.end:
            rows = rows.filter(F.col("date") <= F.lit(self.end).cast("date"))
        if "seller_id" in rows.columns and self.sellers:
            rows = rows.filter(F.col("seller_id").isin(*self.sellers))
        return rows


EVERYTHING = Scope()


class Tables:
    """Lazy accessors for the tables under one root folder, limited to a scope."""

    def __init__(self, spark: SparkSession, root: str, scope: Scope = EVERYTHING):
        self.spark = spark
        self.root = root
        self.scope = scope

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.scope.of(read_table(self.spark, self.root, name))
        raise AttributeError(name)

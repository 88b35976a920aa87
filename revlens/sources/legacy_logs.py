"""Tab-separated log exports parsed by each file's own header.

Files of different sellers and days carry their columns in different orders,
with the currency inside amount headers (``Estimated revenue (€)``) and now
and then an unknown column.  Instead of applying one header to every file by
position (Spark's CSV reader does that), each line is split on tabs and its
fields are picked by the positions its own file's header gives for every
canonical column.  Headers are one row per file, so the per-file position maps
are small; they are joined to the lines, and extraction is plain built-in
array and string functions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.text_files import numbered_lines

# Canonical columns of the parsed log, with their semantic type.
CANONICAL = [
    ("channel", "string"), ("ad_requests", "int"), ("imps", "int"), ("ad_e_cpm", "amount"),
    ("estimated_revenue", "amount"), ("site", "string"), ("device", "string"),
    ("country", "string"), ("buyer", "string"),
]
# Plain decimal numbers; anything else in a numeric field (n/a, 1,234) is null.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
REVENUE_HEADER_PREFIX = "Estimated revenue ("


def split_tabs(c: str) -> F.Column:
    return F.split(F.col(c), "\t", -1)


def header_positions(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per file: the header's field count, each canonical column's 1-based position and the currency.

    A header field maps to the catalog column whose external names contain it
    exactly; unknown fields are ignored.  The catalog is a fixed table of a
    few dozen rows and is broadcast.
    """
    headers = lines.filter(F.col("line_no") == 1).select("source_file", split_tabs("line").alias("fields"))
    names = F.broadcast(catalog.select("name", F.explode("ext_names").alias("field")).distinct())
    fields = headers.select("source_file", F.posexplode("fields").alias("pos", "field"))
    mapped = (fields.join(names, "field")
              .groupBy("source_file", "name").agg(F.min("pos").alias("pos")))
    positions = (mapped.groupBy("source_file")
                 .agg(F.map_from_entries(F.collect_list(F.struct("name", F.col("pos") + 1))).alias("positions")))
    revenue_field = F.try_element_at(
        F.filter("fields", lambda x: x.startswith(REVENUE_HEADER_PREFIX) & x.endswith(")")), F.lit(1))
    currency = F.regexp_extract(revenue_field, r"^Estimated revenue \((.*)\)$", 1)
    head = headers.select("source_file", F.size("fields").alias("header_count"), currency.alias("currency"))
    return head.join(positions, "source_file", "left")


def _typed(raw: F.Column, kind: str) -> F.Column:
    if kind == "int":
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
    if kind == "amount":
        return F.when(raw.rlike(AMOUNT_PATTERN), raw.try_cast("double"))
    return raw


def _with_fields(lines: DataFrame, heads: DataFrame) -> DataFrame:
    data = lines.filter(F.col("line_no") > 1)
    field_count = F.when(F.col("line") == "", F.lit(0)).otherwise(F.size(split_tabs("line")))
    return (data.join(heads, "source_file")
            .withColumn("fields", split_tabs("line"))
            .withColumn("field_count", field_count))


def parse_log_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Canonical typed rows of ``(source_file, line_no, line)`` log lines.

    Line 1 of a file is its header.  Blank lines and lines with more fields
    than the header are left out (see ``rejected_log_lines``); shorter lines
    get nulls for missing trailing fields; empty fields are null.
    """
    rows = _with_fields(lines, header_positions(lines, catalog))
    kept = rows.filter((F.col("field_count") > 0) & (F.col("field_count") <= F.col("header_count")))
    cols = []
    for name, kind in CANONICAL:
        pos = F.coalesce(F.element_at("positions", F.lit(name)), F.lit(0))
        raw = F.when(pos > 0, F.try_element_at("fields", pos))
        raw = F.when(raw != "", raw)
        cols.append(_typed(raw, kind).alias(name))
    path = F.split("source_file", "/")
    return kept.select(
        "source_file", "line_no",
        F.element_at(path, 2).alias("seller_id"),
        F.try_to_date(F.element_at(path, 3), "yyyy-MM-dd").alias("date"),
        *cols, "currency")


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Data lines rejected by the parser, with the reason, kept for inspection or replay."""
    heads = (lines.filter(F.col("line_no") == 1)
             .select("source_file", F.size(split_tabs("line")).alias("header_count")))
    rows = _with_fields(lines, heads)
    reason = (F.when(F.col("field_count") == 0, F.lit("blank"))
              .when(F.col("field_count") > F.col("header_count"), F.lit("too_many_fields")))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", F.col("field_count").cast("int"),
                    F.col("header_count").cast("int"), "line"))


def read_log_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """``(source_file, line_no, line)`` of tab-separated log files of any size under a glob.

    ``source_file`` is the path from the first segment that follows
    ``root``-relative layouts (``<kind>/<seller>/<date>/...``).
    """
    parts = F.split("file_path", "/")
    rel = F.array_join(F.slice(parts, F.size(parts) - 5, 6), "/")
    return numbered_lines(spark, path_glob).select(rel.alias("source_file"), F.col("line_no").cast("int").alias("line_no"), "line")

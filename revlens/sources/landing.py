"""Readers for the log landing area laid out as
``<root>/<seller_id>/<yyyy-MM-dd>/rtb/auctions/<file>``.

The layout is positional, not ``name=value``, so Spark's partition discovery
does not apply; sellers and days are selected with brace globs built from the
requested range (a missing day simply matches nothing), and the seller and day
of every row come from the file path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.legacy_logs import parse_log_lines, read_log_files
from revlens.sources.text_files import numbered_lines

SUCCESS_MARKER = "_SUCCESS"
PARSED_SCHEMA = (
    "source_file string, line_no int, seller_id string, date date, channel string, ad_requests bigint, "
    "imps bigint, ad_e_cpm double, estimated_revenue double, site string, device string, country string, "
    "buyer string, currency string")


def days_between(start: dt.date, end: dt.date) -> list[str]:
    """Every day of an inclusive range as ISO text; a reversed range gives none."""
    n = (end - start).days + 1
    return [(start + dt.timedelta(days=i)).isoformat() for i in range(max(n, 0))]


def daily_log_glob(root: str, start: dt.date, end: dt.date, sellers: Sequence[str] | None = None,
                   file_name: str = "*") -> str | None:
    """Brace glob of the daily log files of some sellers (all when None) over a date range."""
    days = days_between(start, end)
    if not days or (sellers is not None and not sellers):
        return None
    seller_part = "*" if sellers is None else "{" + ",".join(sellers) + "}"
    return f"{root.rstrip('/')}/{seller_part}/{{{','.join(days)}}}/rtb/auctions/{file_name}"


def scan_daily_logs(spark: SparkSession, root: str, catalog: DataFrame, start: dt.date, end: dt.date,
                    sellers: Sequence[str] | None = None, file_name: str = "*") -> DataFrame:
    """Headed tab-separated daily logs of a date range as canonical typed rows.

    Each file is parsed by its own header (see ``legacy_logs``), so column
    order and currency may differ between files.  No matching file gives an
    empty table with the full schema.
    """
    glob = daily_log_glob(root, start, end, sellers, file_name)
    if glob is None:
        return spark.createDataFrame([], PARSED_SCHEMA)
    try:
        lines = read_log_files(spark, glob)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PARSED_SCHEMA)
    return parse_log_lines(lines, catalog)


def list_landing_files(spark: SparkSession, root: str, suffix: str | None = None,
                       contains: str | None = None) -> DataFrame:
    """Data files under ``root`` with size and modification time, completion markers left out.

    Only file metadata is read: the binary file source skips file contents
    when the content column is not selected.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    files = reader.load(root).select("path", F.col("length").alias("size_bytes"),
                                     F.col("modificationTime").alias("modified_at"))
    name = F.element_at(F.split("path", "/"), -1)
    files = files.withColumn("file_name", name).filter(F.col("file_name") != SUCCESS_MARKER)
    if contains:
        files = files.filter(F.col("path").contains(contains))
    return files


def path_columns(df: DataFrame, names: dict[str, int], path: F.Column | None = None) -> DataFrame:
    """Add columns taken from path segments counted from the end (1 = file name).

    Counting from the end keeps the extraction right wherever the root lies.
    ``date`` is parsed as a date; other names stay text.
    """
    parts = F.split(path if path is not None else F.col("_metadata.file_path"), "/")
    out = df
    for name, from_end in names.items():
        value = F.element_at(parts, -from_end)
        out = out.withColumn(name, F.to_date(value) if name == "date" else value)
    return out


# Positions from the end of ``<seller_id>/<yyyy-MM-dd>/rtb/auctions/<file>``.
DAILY_LOG_PATH = {"seller_id": 5, "date": 4, "file_name": 1}


def seller_day_grid(sellers: DataFrame, start: F.Column, end: F.Column) -> DataFrame:
    """Every seller with every day of an inclusive range, generated per seller.

    ``start`` and ``end`` are date columns or scalar subqueries; a reversed
    range gives no rows for that seller.
    """
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return sellers.select("seller_id", F.explode(days).alias("date"))


def scan_mixed_files(spark: SparkSession, paths: Sequence[str], fmt: str = "csv", sep: str = ",",
                     header: bool = True) -> DataFrame:
    """Many files read as one table, aligned by column name.

    Parquet files are merged by name with schema merging.  Each line of a
    delimited file is parsed by the file's own header line, and the
    union of all header names becomes the columns (text).  A quoted field may hold
    the separator; an empty field and a column that a file lacks are null.
    Only the distinct header lines reach the driver.
    """
    if fmt == "parquet":
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    lines = numbered_lines(spark, paths).withColumnRenamed("file_path", "source_file")
    # no line has more fields than parts between separators
    width = F.max(F.size(F.split("line", "\\Q" + sep + "\\E", -1)))
    n = (lines if not header else lines.filter(F.col("line_no") == 1)).agg(width).first()[0] or 0
    parsed = F.from_csv("line", ", ".join(f"_{i} string" for i in range(max(n, 1))), {"sep": sep})
    fields = F.array(*[parsed[f"_{i}"] for i in range(max(n, 1))])
    if not header:
        used = lines.agg(F.max(F.array_max(F.transform(fields, lambda x, i: F.when(x.isNotNull(), i + 1))))).first()[0] or 0
        cols = [f"_c{i}" for i in range(used)]
        return lines.select("source_file", "line_no",
                            *[F.try_element_at(fields, F.lit(i + 1)).alias(c) for i, c in enumerate(cols)])
    heads = lines.filter(F.col("line_no") == 1).select("source_file", fields.alias("names"))
    names = []
    for (hdr,) in heads.select("names").distinct().collect():
        for n in hdr:
            if n is not None and n not in names:
                names.append(n)
    body = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).join(heads, "source_file")
    cols = []
    for n in names:
        pos = F.array_position("names", F.lit(n)).cast("int")
        cols.append(F.when(pos > 0, F.try_element_at(fields, pos)).alias(n))
    return body.select("source_file", "line_no", *cols)


def scan_logs_by_header(spark: SparkSession, files: DataFrame, catalog: DataFrame,
                        path_names: dict[str, int] | None = None) -> DataFrame:
    """Headed tab-separated log files read line by line, aligned by name.

    ``files`` lists ``path`` and the file's ``header`` line (the delivery
    manifest has both).  Files are grouped by header and each group is one
    read whose columns are that header's fields in order, so reordered
    headers never swap values and a large file is split over many tasks.
    Lines with more fields than the header are left out, even if the extra ones
    are empty; shorter lines get nulls; blank lines are skipped.  Fields map to
    canonical columns through the catalog (unknown ones are dropped), numbers that are not plain decimals
    become null, the currency comes from the revenue header, and seller and
    day come from the path.  Only the distinct headers and their path lists
    reach the driver.
    """
    from revlens.sources.catalog import Catalog
    from revlens.sources.legacy_logs import AMOUNT_PATTERN, CANONICAL, INTEGER_PATTERN, REVENUE_HEADER_PREFIX

    cat = Catalog(catalog)
    groups = (files.filter(F.col("header").isNotNull())
              .groupBy("header").agg(F.collect_list("path").alias("paths")).collect())
    kinds = dict(CANONICAL)
    frames = []
    for g in groups:
        fields = g["header"].split("\t")
        lines = spark.read.text(g["paths"]).filter(~F.col("value").isin("", g["header"]))
        df = (lines.select(F.col("_metadata.file_path").alias("path"), F.split("value", "\t", -1).alias("fields"))
              .filter(F.size("fields") <= len(fields)))
        cols, taken = [], set()
        for i, field in enumerate(fields):
            name = cat.canonical(field)
            if name in kinds and name not in taken:
                taken.add(name)
                raw = F.nullif(F.try_element_at("fields", F.lit(i + 1)), F.lit(""))
                if kinds[name] == "int":
                    raw = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
                elif kinds[name] == "amount":
                    raw = F.when(raw.rlike(AMOUNT_PATTERN), raw.try_cast("double"))
                cols.append(raw.alias(name))
        rev = next((f for f in fields if f.startswith(REVENUE_HEADER_PREFIX) and f.endswith(")")), None)
        currency = F.lit(rev[len(REVENUE_HEADER_PREFIX):-1] if rev else None).cast("string")
        df = df.select("path", *cols, currency.alias("currency"))
        frames.append(path_columns(df, path_names or DAILY_LOG_PATH, F.col("path")))
    if not frames:
        cols = ", ".join(f"{n} {'bigint' if k == 'int' else 'double' if k == 'amount' else 'string'}"
                         for n, k in CANONICAL)
        return spark.createDataFrame([], f"path string, {cols}, currency string, seller_id string, "
                                         "date date, file_name string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

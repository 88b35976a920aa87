"""Market metrics: dataset versions, label dictionaries and labelling.

A program's market dataset is republished every month under a new version
folder, and the same day can appear under two versions with different figures.
A report ending in month m reads version ``first_version_id + months since
first_version_date``.  Dimension ids are qualified: ``house-<n>`` resolves
through the house map (shared by all dimensions), ``<platform>-<n>`` through
that platform's map for the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.periods import month_label, previous_month, program_version

# The five labelled dimensions of market rows.
DIMENSIONS = ["buyer_id", "brand_id", "sales_channel", "device_type", "format"]
# Dimensions whose null makes a market row unusable for reports.
REQUIRED_DIMENSIONS = ["buyer_id", "brand_id", "sales_channel"]
# Output names of the labelled dimensions.
LABELLED_NAMES = {"buyer_id": "buyer", "brand_id": "brand", "sales_channel": "sales_channel",
                  "device_type": "device_type", "format": "format"}
HOUSE_PREFIX = "house"
MARKET_FOLDER = "market_watch_metrics"


def qualified_id(map_type: str = "map_type", platform: str = "platform_code", ident: str = "id"):
    """``house-<id>`` for house rows, ``<platform>-<id>`` for platform rows."""
    return F.when(F.col(map_type) == HOUSE_PREFIX, F.concat(F.lit(HOUSE_PREFIX + "-"), F.col(ident))) \
        .otherwise(F.concat(F.col(platform), F.lit("-"), F.col(ident)))


def usable_labels(label_maps: DataFrame) -> DataFrame:
    """Label rows with a trimmed, non-empty label, the house map fanned out to every dimension.

    Columns: dimension, qualified_id, label.
    """
    labelled = (label_maps.withColumn("label", F.trim("label"))
                .filter(F.col("label").isNotNull() & (F.col("label") != "")))
    dims = F.when(F.col("map_type") == HOUSE_PREFIX, F.array(*[F.lit(d) for d in DIMENSIONS])) \
        .otherwise(F.array(F.col("dimension")))
    return (labelled.select(F.explode(dims).alias("dimension"), qualified_id().alias("qualified_id"), "label")
            .filter(F.col("dimension").isNotNull() & F.col("qualified_id").isNotNull()))


def label_dictionary(label_maps: DataFrame) -> DataFrame:
    """One label per dimension and qualified id: the smallest label (binary order).

    The distinct labels of an id are few, so they are collected as a set (a
    hash-based aggregate) and the smallest is taken from it, which also gives
    their count without a separate distinct-count pass.
    """
    labels = (usable_labels(label_maps).groupBy("dimension", "qualified_id")
              .agg(F.collect_set("label").alias("_labels")))
    return labels.select("dimension", "qualified_id", F.array_min("_labels").alias("label"),
                         F.size("_labels").cast("bigint").alias("n_labels"))


def apply_labels(df: DataFrame, dictionary: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Replace each dimension id by its label, keeping unmatched ids and every row.

    ``columns`` maps a column of ``df`` to its dimension (default: the five
    market dimensions under their own names).  Each dimension is one left join
    against its slice of the dictionary; Spark broadcasts the slice when its
    measured size allows, so the facts are never shuffled for labelling.
    """
    columns = columns or {d: d for d in DIMENSIONS if d in df.columns}
    out = df
    for col, dim in columns.items():
        slice_ = dictionary.filter(F.col("dimension") == dim).select(
            F.col("qualified_id").alias("_qid"), F.col("label").alias("_label"))
        out = (out.join(slice_, out[col] == slice_["_qid"], "left")
               .withColumn(col, F.coalesce(F.col("_label"), F.col(col)))
               .drop("_qid", "_label"))
    return out


def with_month_version(rows: DataFrame, programs: DataFrame) -> DataFrame:
    """Add ``month`` and ``month_version``, the version that month's reports read.

    ``programs`` is a fixed registry of a few rows, so it is broadcast.
    """
    progs = F.broadcast(programs.select("program_id", "first_version_id", "first_version_date"))
    return (rows.join(progs, "program_id")
            .withColumn("month", month_label("day"))
            .withColumn("month_version", program_version("first_version_id", "first_version_date", "day"))
            .drop("first_version_id", "first_version_date"))


def month_own_version(rows: DataFrame, programs: DataFrame, distinct: bool = False) -> DataFrame:
    """Rows of each month read from that month's own dataset version.

    With ``distinct`` identical rows count once; the version filter runs
    first, so restated copies under other versions never reach the shuffle.
    """
    cols = rows.columns
    picked = (with_month_version(rows, programs)
              .filter(F.col("version") == F.col("month_version"))
              .drop("month_version"))
    if distinct:
        picked = picked.select(*cols).distinct().withColumn("month", month_label("day"))
    return picked


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows lacking a buyer, brand or sales channel."""
    cond = F.lit(True)
    for d in REQUIRED_DIMENSIONS:
        cond = cond & F.col(d).isNotNull()
    return rows.filter(cond)


def report_months(rows: DataFrame, month: str | None = None) -> DataFrame:
    """Per program: the current month (of its latest day, any version) and the base month before it.

    With ``month`` (yyyy-MM) that month is the current one, for the programs that have rows in it.
    """
    if month:
        first = F.to_date(F.lit(f"{month}-01"))
        rows = rows.filter(F.col("day").between(first, F.last_day(first)))
    return (rows.groupBy("program_id").agg(F.max("day").alias("_last_day"))
            .select("program_id", month_label("_last_day").alias("current_month"))
            .withColumn("base_month", previous_month("current_month")))


def newsletter_rows(rows: DataFrame, programs: DataFrame, month: str | None = None) -> DataFrame:
    """Rows of the base and current month, both read from the current month's version.

    The current month is each program's latest, or ``month`` to run an earlier one again.

    Identical rows count once and rows without buyer, brand or sales channel
    are dropped.  Adds ``month`` and ``is_current``.  The per-program months
    are one row per program, so they are broadcast.
    """
    months = F.broadcast(report_months(rows, month))
    progs = F.broadcast(programs.select("program_id", "first_version_id", "first_version_date"))
    wanted = (months.join(progs, "program_id")
              .withColumn("want_version", program_version("first_version_id", "first_version_date",
                                                         F.to_date(F.concat("current_month", F.lit("-01")))))
              .select("program_id", "current_month", "base_month", "want_version"))
    cols = rows.columns
    # Select the two months and the version first; only those rows are then
    # de-duplicated, so the rest of the history never reaches a shuffle.
    picked = (drop_incomplete(rows)
              .withColumn("month", month_label("day"))
              .join(F.broadcast(wanted), "program_id")
              .filter((F.col("version") == F.col("want_version"))
                      & F.col("month").isin(F.col("current_month"), F.col("base_month")))
              .select(*cols, "current_month", "base_month")
              .distinct())
    return (picked.withColumn("month", month_label("day"))
            .withColumn("is_current", F.col("month") == F.col("current_month")))


def month_folder_glob(root: str, program_id: str, version: int, month: str) -> str:
    """Folder glob of one month of one dataset version in the landing layout."""
    yyyy, mm = month.split("-")
    return f"{root.rstrip('/')}/{program_id}/{version:02d}/{yyyy}/{mm}/*/{MARKET_FOLDER}"


MARKET_FILE_SCHEMA = ("buyer_id string, brand_id string, sales_channel string, device_type string, "
                      "format string, revenue_resold double, revenue_deal double, impressions_resold bigint")


def scan_market_month(spark: SparkSession, root: str, program_id: str, version: int, month: str) -> DataFrame:
    """Read one month of one version from the landing layout, only that version's folders.

    Layout: ``<root>/<program>/<vv>/<yyyy>/<MM>/<dd>/market_watch_metrics/*.parquet``.
    The program, version and day come from the path, counted from its end so
    the root may move.
    """
    df = spark.read.schema(MARKET_FILE_SCHEMA).parquet(month_folder_glob(root, program_id, version, month))
    parts = F.split(F.col("_metadata.file_path"), "/")
    n = F.size(parts)
    day = F.to_date(F.concat_ws("-", F.element_at(parts, n - 4), F.element_at(parts, n - 3),
                                F.element_at(parts, n - 2)))
    return df.select(
        F.element_at(parts, n - 6).alias("program_id"),
        F.element_at(parts, n - 5).cast("int").alias("version"),
        day.alias("day"),
        *[F.col(c) for c in ["buyer_id", "brand_id", "sales_channel", "device_type", "format",
                             "revenue_resold", "revenue_deal", "impressions_resold"]],
        F.col("_metadata.file_path").alias("source_file"))


LABEL_FILE_SCHEMA = "id string, label string"


def scan_label_map_files(spark: SparkSession, house_path: str, platform_root: str) -> DataFrame:
    """Read the label maps from their files: one house map and per-platform, per-dimension maps.

    Maps are headerless ``id,label`` CSV.  Platform maps lie at
    ``<platform_root>/platform_code=<p>/dimension=<d>/*.csv`` and get both
    values from partition discovery (kept as text).  The result has the
    stored label-map columns: map_type, platform_code, dimension, id, label.
    """
    house = (spark.read.schema(LABEL_FILE_SCHEMA).csv(house_path)
             .select(F.lit(HOUSE_PREFIX).alias("map_type"), F.lit(None).cast("string").alias("platform_code"),
                     F.lit(None).cast("string").alias("dimension"), "id", "label"))
    platform = (spark.read.schema(LABEL_FILE_SCHEMA + ", platform_code string, dimension string")
                .option("basePath", platform_root).csv(platform_root)
                .select(F.lit("platform").alias("map_type"), "platform_code", "dimension", "id", "label"))
    return house.unionByName(platform)


def month_versions(programs: DataFrame, months: list[str]) -> list[tuple[str, int, str]]:
    """(program, version, month) for every program and requested 'yyyy-MM' month.

    Programs are a fixed registry of a few rows, read to the driver.
    """
    out = []
    for p in programs.select("program_id", "first_version_id", "first_version_date").collect():
        first = p["first_version_date"]
        for m in months:
            y, mo = (int(x) for x in m.split("-"))
            out.append((p["program_id"], p["first_version_id"] + 12 * (y - first.year) + mo - first.month, m))
    return out


def scan_market_months(spark: SparkSession, root: str, programs: DataFrame, months: list[str]) -> DataFrame:
    """Read, for each program and month, only the folders of the version that month must read.

    All months are one read over the matching folder globs; a program-month
    with no folder contributes no rows.  Only the folder listing runs on the
    driver.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    globs = []
    for program_id, version, month in month_versions(programs, months):
        g = month_folder_glob(root, program_id, version, month)
        path = jvm.org.apache.hadoop.fs.Path(g)
        found = path.getFileSystem(conf).globStatus(path)
        if found is not None and len(found) > 0:
            globs.append(g)
    if not globs:
        from revlens.sources.tables import SCHEMAS
        return spark.createDataFrame([], SCHEMAS["market_rows"])
    df = spark.read.schema(MARKET_FILE_SCHEMA).parquet(*globs)
    parts = F.split(F.col("_metadata.file_path"), "/")
    n = F.size(parts)
    day = F.to_date(F.concat_ws("-", F.element_at(parts, n - 4), F.element_at(parts, n - 3),
                                F.element_at(parts, n - 2)))
    return df.select(
        F.element_at(parts, n - 6).alias("program_id"),
        F.element_at(parts, n - 5).cast("int").alias("version"),
        day.alias("day"),
        *[F.col(c) for c in ["buyer_id", "brand_id", "sales_channel", "device_type", "format",
                             "revenue_resold", "revenue_deal", "impressions_resold"]],
        F.col("_metadata.file_path").alias("source_file"))

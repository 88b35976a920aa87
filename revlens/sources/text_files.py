"""Lines of text files with their numbers, for files of any size.

Spark reads a large file in splits, each by another task, and a task knows only the order within its own
splits.  The lines of each split are counted first; running sums over a file's splits then turn a line's
place in its split into its number in the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(file_path, line_no, line)`` of text files, folders or globs; line numbers start at 1.

    Lines end with a line feed, with or without a carriage return before it.  An empty file has no lines.
    Only one row per split is joined back to the lines.
    """
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"), F.regexp_replace("value", "\r$", "").alias("line"))
    splits = lines.groupBy("file_path", "split_start").agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    number = F.col("lines_before") + F.col("place") - F.col("first_place") + 1
    return lines.join(splits, ["file_path", "split_start"]).select("file_path", number.alias("line_no"), "line")

"""Table writers with idempotent partition replacement.

Every writer replaces only the partitions present in the data it is given
(dynamic partition overwrite), so a rerun over the same input rewrites the
same partitions instead of appending a second copy, and a run for a subset of
sellers or months leaves the others alone.  Spark's commit protocol stages the
files and moves whole partitions at job commit, so a stopped run leaves every
partition either as it was or fully replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.session import scratch_path, shared_dir


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for.

    Rows are rebalanced on the partition columns first, so each partition is
    written by one task (one file instead of one per task) while adaptive
    execution splits a partition too large for one task.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def read_partitions(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a partitioned table written by ``write_partitions``."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    This cuts the lineage before a table is rewritten from data that was read
    from it, and lets lost executors be replaced without recomputing inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _partition_path(spark: SparkSession, path: str, values: Sequence[tuple[str, object]]) -> str:
    """Folder of one partition, with special characters and nulls written as Spark writes them."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return "/".join([path.rstrip("/")] + [
        names.getPartitionPathString(c, None if v is None else str(v)) for c, v in values])


def write_with_empty_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                                expected: DataFrame, fmt: str = "parquet") -> None:
    """Write ``df`` by dynamic partition overwrite, and give every expected partition a table.

    ``expected`` lists the partition values the run covers; those without rows
    get a folder holding an empty file with the full schema, so readers of a
    covered partition always find a table.  All partitions are written by one
    job, in which an empty one holds a single row of nulls; its file is then
    replaced by a copy of one empty file.  Only the distinct missing
    partition values (bounded by the run's scope) reach the driver.
    """
    spark, keys = df.sparkSession, list(partition_by)
    present = df.select(F.struct(*keys).alias("present")).distinct()
    missing = (expected.select(*keys).distinct()
               .join(present, F.struct(*keys).eqNullSafe(F.col("present")), "left_anti").collect())
    schema = StructType([f for f in df.schema if f.name in keys])
    placeholders = spark.createDataFrame([tuple(row[f.name] for f in schema) for row in missing], schema)
    write_partitions(df.unionByName(placeholders, allowMissingColumns=True) if missing else df, path, keys, fmt)
    if missing:
        template = scratch_path(spark, "empty-table")
        df.limit(0).drop(*keys).coalesce(1).write.format(fmt).save(template)
        _replace_files(spark, template, [_partition_path(spark, path, [(c, row[c]) for c in keys]) for row in missing])


def _replace_files(spark: SparkSession, template: str, folders: Sequence[str]) -> None:
    """Overwrite every data file in ``folders`` by the one data file in ``template``."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()

    def data_files(folder: str):
        where = hadoop.Path(folder)
        fs = where.getFileSystem(conf)
        return fs, [f.getPath() for f in fs.listStatus(where) if not f.getPath().getName().startswith(("_", "."))]

    source, (empty,) = data_files(template)
    for folder in folders:
        target, files = data_files(folder)
        for file in files:
            hadoop.FileUtil.copy(source, empty, target, file, False, True, conf)

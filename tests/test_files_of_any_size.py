"""Line numbers over file splits, and writing empty partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.operators.compare import evolution
from revlens.operators.filters import with_stored_filter
from revlens.sinks.writers import write_with_empty_partitions
from revlens.sources.landing import scan_mixed_files
from revlens.sources.text_files import numbered_lines


SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "10"}


def test_lines_keep_their_numbers_when_a_file_is_split(spark, tmp_path):
    want = set()
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        lines = ["x,y"] + [f"{i}," + "v" * (i % 40) if i % 7 else "" for i in range(1, 3000)] + ["last,"]
        (tmp_path / name).write_bytes((end.join(lines) + (end if name == "a.csv" else "")).encode())
        want |= {(name, i, line) for i, line in enumerate(lines, 1)}
    before = {key: spark.conf.get(key) for key in SMALL_SPLITS}
    for key, value in SMALL_SPLITS.items():
        spark.conf.set(key, value)
    try:
        lines = numbered_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).select("value").rdd.getNumPartitions() > 10
        got = [(r["file_path"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in lines.collect()]
        assert len(got) == len(want) and set(got) == want
        table = scan_mixed_files(spark, [str(tmp_path)])
        assert table.filter("x = 'last'").agg(F.min("line_no"), F.max("line_no")).first()[:] == (3001, 3001)
        assert table.columns == ["source_file", "line_no", "x", "y"] and table.filter("x <> 'last' AND x <> string(line_no - 1)").isEmpty()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_empty_partitions_take_no_jobs_of_their_own(spark, tmp_path):
    def jobs(n: int) -> int:
        group = f"write {n}"
        spark.sparkContext.setJobGroup(group, group)
        wanted = spark.range(n).select(F.col("id").cast("string").alias("k"))
        write_with_empty_partitions(spark.createDataFrame([("0", 1, "a"), (None, 2, "b")], "k string, v int, w string"), str(tmp_path / str(n)), ["k"], wanted)
        spark.sparkContext.setJobGroup("tests", "tests")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(40) == jobs(3)
    out = tmp_path / "40"
    assert sorted(r[0] for r in spark.read.parquet(str(out)).select("v").collect()) == [1, 2]
    empty = spark.read.parquet(str(out / "k=39"))
    assert empty.columns == ["v", "w"] and empty.isEmpty()
    assert len(list(out.glob("k=*"))) == 41


def test_a_stored_filter_that_divides_by_zero_drops_the_row(spark):
    rows = spark.createDataFrame([(1, 2), (1, 0), (0, 5)], "imps int, ad_requests int").withColumn("custom_filter", F.lit("imps / ad_requests > 0.1"))
    assert [tuple(r)[:2] for r in with_stored_filter(rows, rows, "custom_filter", "keep").filter("keep").collect()] == [(1, 2)]


def test_the_base_row_has_not_moved(spark):
    rows = spark.createDataFrame([("a", 0, 0.0), ("a", 1, 5.0), ("b", 0, 2.0), ("b", 1, 3.0)], "k string, month int, v double")
    got = rows.withColumn("e", evolution("v", ["k"], F.col("month") == 0)).orderBy("k", "month").collect()
    assert [r["e"] for r in got] == [0.0, None, 0.0, 0.5]

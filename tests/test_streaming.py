"""Streaming ingestion and the daily uplift upsert, fed out of order and restarted.

Deliveries are replayed as separate files, newest first, so later deliveries
arrive before the ones they replace; the final tables must equal the batch
results over the whole input.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from views import data_dir, duck
from revlens.plans import uplift as U
from revlens.sources.auction_log import CURATED_AUCTION_LOG_SQL, clean_lines
from revlens.sources.tables import Tables
from revlens.streaming import ingest as S


def _landing(spark, root, chunks, only=None, out=None):
    """A table root whose auction rows arrive as ``chunks`` files, newest deliveries first.

    ``only`` picks which chunks (by index, oldest first) to write now, so a
    test can deliver the rest later into the same ``out`` folder.
    """
    out = out or tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    t = Tables(spark, root)
    rows = t.auction_rows
    bounds = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) / chunks
    for i in reversed(range(chunks)):
        if only is not None and i not in only:
            continue
        start, end = lo + step * i, lo + step * (i + 1)
        part = rows.filter((F.col("loaded_at") >= start) & ((F.col("loaded_at") < end) if i < chunks - 1 else F.lit(True)))
        part.coalesce(1).write.mode("append").parquet(f"{out}/auction_rows.parquet")
    for name in ["sellers", "products"]:
        getattr(t, name).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def landing(spark):
    return _landing(spark, data_dir("sf0.001"), 4)


def _curated_sql():
    cols = ", ".join(S.STREAM_COLUMNS)
    return f"SELECT {cols} FROM ({CURATED_AUCTION_LOG_SQL})"


def test_ingest_out_of_order_equals_batch(spark, landing):
    got = S.streaming_auction_ingest(spark, landing, files_per_trigger=1)
    assert_same(got, duck(data_dir("sf0.001")), _curated_sql())


def test_stored_lines_have_one_folder_for_each_day(spark, landing):
    table = tempfile.mkdtemp(prefix="ingest-", dir="/tmp") + "/table"
    got = S.streaming_auction_ingest(spark, landing, table=table, files_per_trigger=2)
    folders = [f for f in os.listdir(table) if "=" in f]
    assert len(folders) == got.select("date").distinct().count() < got.select("seller_id", "date").distinct().count()
    assert not [f for day in folders for f in os.listdir(f"{table}/{day}") if "=" in f]


def test_ingest_restart_resumes_without_loss_or_duplicates(spark):
    root = data_dir("sf0.001")
    # The newest deliveries land first and the job stops; the older ones land
    # while it is down, and the restarted job resumes from its checkpoint.
    landing = _landing(spark, root, 4, only={2, 3})
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    table, ckpt = f"{work}/table", f"{work}/checkpoint"
    S.streaming_auction_ingest(spark, landing, table=table, checkpoint=ckpt, files_per_trigger=1)
    _landing(spark, root, 4, only={0, 1}, out=landing)
    resumed = S.streaming_auction_ingest(spark, landing, table=table, checkpoint=ckpt, files_per_trigger=1)
    assert_same(resumed, duck(root), _curated_sql())
    # A further restart with nothing new leaves the table as it is.
    again = S.streaming_auction_ingest(spark, landing, table=table, checkpoint=ckpt, files_per_trigger=1)
    assert_same(again, duck(root), _curated_sql())


def test_uplift_upsert_equals_batch(spark, landing):
    got = S.uplift_daily_upsert(spark, landing, files_per_trigger=1)
    cols = ", ".join(S.UPLIFT_COLUMNS)
    assert_same(got, duck(data_dir("sf0.001")), f"SELECT {cols} FROM ({U.UPLIFT_DAILY_SQL})")


def test_a_merge_reads_its_micro_batch_twice(spark):
    seen = spark.sparkContext.accumulator(0)

    def watched(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    rows = clean_lines(Tables(spark, data_dir("sf0.001")).auction_rows)
    table = tempfile.mkdtemp(prefix="ingest-", dir="/tmp") + "/table"
    S.upsert_current_lines(rows.mapInArrow(watched, rows.schema), table)
    assert seen.value == 2 * rows.count()


def test_uplift_upsert_stores_only_what_uplift_needs(spark, landing):
    table = tempfile.mkdtemp(prefix="ingest-", dir="/tmp") + "/table"
    S.uplift_daily_upsert(spark, landing, lines_table=table)
    assert sorted(spark.read.parquet(table).columns) == sorted(S.UPLIFT_LINE_COLUMNS)


def test_delivery_volume_counts_every_row(spark, landing):
    got = S.delivery_volume_hourly(spark, landing, files_per_trigger=2)
    assert_same(got, duck(data_dir("sf0.001")), S.DELIVERY_VOLUME_HOURLY_SQL)

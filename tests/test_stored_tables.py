"""Jobs that keep tables between runs: loaded files, snapshot series and quarantines."""

from __future__ import annotations
from pyspark.sql import functions as F

from ladderlake.operators import snapshots, updates
from ladderlake.plans import book, feeds, jobs
from ladderlake.sources.tables import read_table
from tests.compare import assert_same, spark_bag


def test_snapshots_join_the_series_once(spark, odd, tmp_path):
    expected = spark_bag(book.snapshot_levels(spark, odd))
    for _ in range(2):
        assert_same(spark_bag(jobs.append_snapshot_series(spark, odd, f"{tmp_path}/series")), expected)
    rejected = snapshots.snapshot_quarantine(snapshots.parse_snapshots(read_table(spark, odd, "book_snapshots")))
    assert_same(spark_bag(spark.read.parquet(f"{tmp_path}/series/quarantine")), spark_bag(rejected))


def test_rejects_are_written(spark, odd, tmp_path):
    bad = spark_bag(feeds.quarantine_messages(spark, odd))
    assert_same(spark_bag(jobs.store_message_quarantine(spark, odd, f"{tmp_path}/messages")), bad)
    assert_same(spark_bag(spark.read.parquet(f"{tmp_path}/messages")), bad)
    typed = jobs.store_update_quarantine(spark, odd, f"{tmp_path}/updates").count()
    untyped = spark.read.parquet(f"{tmp_path}/updates")
    assert typed + untyped.count() == read_table(spark, odd, "depth_files").count()
    assert untyped.where(F.col("reason").isNull()).count() == 0
    assert_same(spark_bag(untyped), spark_bag(updates.update_quarantine(read_table(spark, odd, "depth_files"))))

"""Jobs that write accept input which leaves some or all of their outputs empty; long levels stay fast."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from ladderlake.operators.history import version_chain
from ladderlake.plans import book, jobs
from ladderlake.sources.tables import read_table

TABLES = ["market_messages", "depth_files", "level_history", "book_levels", "ticker_thresholds"]


def copied(spark, odd, tmp_path, **changed):
    for name in TABLES:
        df = read_table(spark, odd, name)
        changed.get(name, lambda x: x)(df).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_depth_messages_only(spark, odd, tmp_path):
    root = copied(spark, odd, tmp_path, market_messages=lambda df: df.where(F.col("value").contains("@depth")))
    feeds = {r["feed"] for r in jobs.ingest_feed_tables(spark, root).collect()}
    assert "depth" in feeds and not feeds & {"trade", "agg_trade", "funding"}
    assert jobs.large_event_exports(spark, root).count() == 0


def test_no_rows_at_all(spark, odd, tmp_path):
    root = copied(spark, odd, tmp_path, market_messages=lambda df: df.limit(0), depth_files=lambda df: df.limit(0))
    assert jobs.ingest_feed_tables(spark, root).count() == 0
    assert jobs.load_update_files(spark, root).count() == read_table(spark, root, "level_history").count()


@pytest.mark.parametrize("chunk", [1_000_000, 30_000])
def test_a_level_with_many_updates_takes_time_in_proportion(spark, chunk):
    rows = spark.range(200_000).select(
        F.lit("BTCUSDT").alias("ticker"), F.lit("ASK").alias("side"), F.lit(1).cast("decimal(18,8)").alias("price"),
        (F.col("id") + 1).alias("last_update_id"), F.floor(F.col("id") / 3).cast("decimal(18,8)").alias("quantity"),
        F.timestamp_seconds("id").alias("from_ts"), (F.col("id") == 0).alias("is_seed"))
    began = time.time()
    got = version_chain(rows, target_rows=chunk)
    ends = got.agg(F.count("*"), F.sum((F.unix_seconds("scd_to_date") - F.unix_seconds("from_ts") == 3).cast("int"))).first()
    assert tuple(ends) == (66_667, 66_666)
    assert time.time() - began < 60


def test_default_instant_does_not_depend_on_the_machines_zone(spark, odd, monkeypatch):
    want = sorted(map(str, book.book_as_of(spark, odd).collect()))
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert book.book_as_of(spark, odd).count() == len(want)
    finally:
        monkeypatch.undo()
        time.tzset()

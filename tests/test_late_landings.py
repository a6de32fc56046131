"""Streams take messages that land hours late and skip copies of old ones; the messages are made up for the test."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta

import pytest

from ladderlake.operators import messages
from ladderlake.plans.jobs import large_events
from ladderlake.streaming import feeds as feed_stream
from ladderlake.streaming.landed import first_landings
from ladderlake.streaming.sampling import run_count_batches_stream

SCHEMA = "value string, recv_ts timestamp, recv_seq long, conn_id long"


def trade(seq: int, hour: int) -> tuple:
    data = {"E": seq, "T": seq, "a": seq, "p": "10", "q": "5", "m": False}
    text = json.dumps({"stream": "ab@aggTrade", "data": data})
    return text, datetime(2024, 1, 1) + timedelta(hours=hour), seq, 1


# (recv_seq, hour) per landed file: hour 10 lands after hour 13; rows 1 and 4 land again, and row 7 twice at once.
FILES = [[(1, 12), (2, 13)], [(3, 13), (4, 10), (1, 12)], [(5, 9), (4, 10), (6, 14)], [(7, 13), (7, 13), (2, 13), (8, 8)]]


@pytest.fixture(scope="module")
def landed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in FILES:
        spark.createDataFrame([trade(*r) for r in rows], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    return folder, spark.read.parquet(f"{folder}/landing"), spark.createDataFrame([("AB", 1.0)], "ticker string, min_val_usd double")


def test_feeds_lose_and_double_nothing(spark, landed):
    folder, _, thresholds = landed
    feed_stream.run_feed_stream(spark, f"{folder}/landing", thresholds, f"{folder}/feeds", f"{folder}/c1", 1)
    counts = feed_stream.feed_stream_counts(spark, f"{folder}/feeds").where("feed = 'agg_trade'").collect()
    assert {r.batch_start.hour: r.row_count for r in counts} == {8: 1, 9: 1, 10: 1, 12: 1, 13: 3, 14: 1}


def test_alerts_equal_the_batch_events(spark, landed):
    folder, table, thresholds = landed
    feed_stream.run_alert_stream(spark, f"{folder}/landing", thresholds, f"{folder}/alerts", f"{folder}/c2", 1)
    want = large_events(messages.classify_messages(table, thresholds), thresholds)
    got = spark.read.parquet(f"{folder}/alerts/events").select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and want.count() == 8


def test_taken_sequence_numbers_are_not_broadcast(spark, tmp_path):
    def batch(*seqs):
        return spark.createDataFrame([(s, datetime(2026, 3, 1, 5)) for s in seqs], "recv_seq long, recv_ts timestamp")

    first_landings(batch(1, 2), f"{tmp_path}/log", 0)
    new = first_landings(batch(2, 3), f"{tmp_path}/log", 1)
    assert "BroadcastHashJoin" not in new._jdf.queryExecution().sparkPlan().toString()
    assert [r.recv_seq for r in new.collect()] == [3]

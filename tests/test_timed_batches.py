"""Batches that close by count or time, over runs with an idle feed and a restart; the messages are made up for the test."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from ladderlake.streaming import batches

SCHEMA = "value string, recv_ts timestamp, recv_seq long, conn_id long"
T0 = datetime(2024, 1, 1)
WAIT = 10


def mark(ticker, seq, minute):
    data = {"E": 1, "s": ticker, "p": "1", "i": "1", "r": "0", "T": 1}
    return json.dumps({"stream": f"{ticker}@markPrice", "data": data}), T0 + timedelta(minutes=minute), seq, 1


def clock(minute):
    return (T0 + timedelta(minutes=minute)).replace(tzinfo=timezone.utc)


@pytest.fixture
def stream(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    thresholds = spark.createDataFrame([("AB", 1.0), ("CD", 1.0)], "ticker string, min_val_usd double")

    def run(files, now, n=3):
        for rows in files:
            spark.createDataFrame([mark(*r) for r in rows], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        batches.run_timed_batches(spark, f"{folder}/landing", thresholds, f"{folder}/out", f"{folder}/checkpoint", n, WAIT,
                                  clock(now), max_files_per_trigger=1)
        rows = batches.closed_batches(spark, f"{folder}/out").collect()
        assert len({(r.ticker, r.batch_no) for r in rows}) == len(rows)
        return {(r.ticker, r.batch_no): (r.first_recv_seq, r.last_recv_seq, r.messages, r.closed_by,
                                         (r.closed_ts - T0).total_seconds() / 60) for r in rows}

    run.folder = folder
    return run


def test_an_idle_feed_is_handed_on_by_time_alone(spark, stream):
    assert stream([[("ab", 1, 0), ("ab", 2, 1), ("cd", 3, 2)]], now=9) == {}
    first = {("AB", 0): (1, 2, 2, "time", 10)}
    assert stream([], now=11) == first  # nothing landed
    assert stream([], now=11) == first
    later = stream([[("ab", 4, 11), ("cd", 5, 11)], [("ab", 6, 12), ("ab", 7, 12), ("ab", 8, 13)]], now=14)
    assert later == first | {("CD", 0): (3, 5, 2, "time", 12), ("AB", 1): (4, 7, 3, "count", 12)}
    assert stream([], now=60) == later | {("AB", 2): (8, 8, 1, "time", 23)}
    assert sorted(r.recv_seq for r in batches.batched_messages(spark, stream.folder + "/out").collect()) == list(range(1, 9))


def expected(rows, n):
    """The rule read literally, message by message."""
    out, opened = {}, {}
    for ticker, seq, minute in sorted(rows, key=lambda r: r[1]):
        batch = opened.get(ticker)
        if batch is None or batch["m"] == n or minute >= batch["start"] + WAIT:
            batch = opened[ticker] = {"no": batch["no"] + 1 if batch else 0, "start": minute, "first": seq, "m": 0}
        batch["m"] += 1
        full = batch["m"] == n
        out[ticker.upper(), batch["no"]] = (batch["first"], seq, batch["m"], "count" if full else "time",
                                            minute if full else batch["start"] + WAIT)
    return out


def test_files_and_restarts_change_nothing(stream):
    rng, rows, minute = random.Random(2), [], 0
    for seq in range(120):
        minute += rng.choice([0, 0, 1, 1, 2, 9])
        rows.append((rng.choice(["ab", "ab", "cd"]), seq, minute - rng.choice([0, 0, 0, 4])))
    cuts = [0, 30, 31, 70, 120]
    files = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
    stream(files[:2], now=min(r[2] for r in rows[31:]), n=5)
    assert stream([*files[2:], rows[:3]], now=minute + WAIT, n=5) == expected(rows, 5)  # three copies land again

"""Trusted times, cancelled quantity and the cost of market orders against plain models (all rows invented)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ladderlake.operators import liquidity


def at(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def trusted(messages, snapshots):
    """The rule read literally, for one ticker; messages: {u: (pu, event_ms)}."""
    found = []
    for uid, start in snapshots:
        order = sorted(messages)
        end = messages[order[-1]][1]
        for i, u in enumerate(order):
            pu = messages[u][0]
            if pu not in messages and pu > uid:
                end = messages[order[i - 1]][1] if i else None
                break
        if end is not None and end > start:
            found.append((start, end))
    merged = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return {(at(a), at(b)) for a, b in merged}


@pytest.mark.parametrize("seed", range(4))
def test_the_book_is_trusted_from_snapshots_to_losses(spark, seed):
    rng = random.Random(seed)
    messages, u = {}, 100
    for i in range(60):
        pu = u + (rng.choice([3, 7]) if rng.random() < 0.2 else 0)
        u = pu + rng.randint(1, 5)
        messages[u] = (pu, 1000 * i + rng.choice([0, 0, -2500]))
    snapshots = [(uid, rng.randint(0, 60_000)) for uid in rng.sample(range(90, u + 20), 12)]
    rows = [(c, "AB", 2 * i + c, k, pu, ms) for i, (k, (pu, ms)) in enumerate(messages.items()) for c in (0, 1)]
    chained = spark.createDataFrame(rows, "conn_id long, ticker string, recv_seq long, u_id long, pu long, event_ms long")
    held = spark.createDataFrame([("AB", a, at(b)) for a, b in snapshots] + [("NO", 1, at(5))],
                                 "ticker string, last_update_id long, snapshot_ts timestamp")
    for target_rows in (4, 1_000_000):
        got = liquidity.trusted_intervals(chained, held, target_rows).collect()
        assert {(r.trusted_from, r.trusted_to) for r in got} == trusted(messages, snapshots)
        assert all(r.ticker == "AB" for r in got)


def test_what_left_the_book_was_traded_or_cancelled(spark):
    rng = random.Random(5)
    versions, trades = [], []
    for side in ("BID", "ASK"):
        for price in (10, 11):
            clock = 0
            for uid in range(40):
                clock += rng.choice([-200_000, 0, 300_000, 900_000])
                versions.append(("AB", side, Decimal(price), Decimal(rng.randint(0, 9)), uid, at(10_000_000 + clock)))
    for i in range(150):
        trades.append(("AB", rng.choice(["BUY", "SELL"]), Decimal(rng.choice([10, 11, 12])), Decimal(rng.randint(1, 3)),
                       at(10_000_000 + rng.randrange(0, 12_000_000, 100_000))))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for before, v in zip(versions, versions[1:]):
        if before[:3] != v[:3] or v[3] >= before[3]:
            continue
        removed, taker = before[3] - v[3], "SELL" if v[1] == "BID" else "BUY"
        traded = min(removed, sum(t[3] for t in trades if t[1] == taker and t[2] == v[2] and before[5] < t[4] <= v[5]))
        row = want[v[1], v[5].replace(minute=0, second=0, microsecond=0)]
        for i, x in enumerate((1, removed, traded, removed - traded)):
            row[i] += x
    v = spark.createDataFrame(versions, "ticker string, side string, price decimal(18,8), quantity decimal(18,8),"
                                        " last_update_id long, scd_from_date timestamp")
    t = spark.createDataFrame(trades, "ticker string, side string, price decimal(18,8), quantity decimal(18,8), trade_ts timestamp")
    for target_rows in (3, 1_000_000):
        got = liquidity.cancelled_by_hour(v, t, target_rows).collect()
        assert {(r.side, r.hour_start): [r.falls, r.removed_qty, r.traded_qty, r.cancelled_qty] for r in got} == dict(want)

"""Message classifying, routing and feed tables against a plain-Python reading of the rules, on the dirty tables."""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq

from ladderlake.plans import feeds

ROUTES = ["depth", "trade", "aggTrade", "kline", "forceOrder", "markPrice"]
NUM = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def fits(x) -> bool:
    if not isinstance(x, str) or not NUM.fullmatch(x):
        return False
    d = Decimal(x)
    return d == d.quantize(Decimal("0.00000001")) and abs(d) < Decimal(10) ** 10


def python_classify(root: str):
    rows = pq.read_table(f"{root}/market_messages.parquet").to_pylist()
    tickers = set(pq.read_table(f"{root}/ticker_thresholds.parquet").column("ticker").to_pylist())
    seen, out = set(), {}
    for r in rows:
        if r["recv_seq"] in seen:
            continue
        seen.add(r["recv_seq"])
        v = r["value"]
        if v is None:
            out[r["recv_seq"]] = ("null_value", None, None)
            continue
        try:
            o = json.loads(v)
            ok = isinstance(o, dict) and isinstance(o.get("stream"), str) and isinstance(o.get("data"), dict)
        except ValueError:
            ok = False
        if not ok or v.startswith("﻿"):
            out[r["recv_seq"]] = ("bad_json", None, None)
            continue
        s = o["stream"]
        if "@" not in s:
            out[r["recv_seq"]] = ("no_feed", None, None)
            continue
        ticker, token = s.split("@", 1)[0].upper(), s.split("@", 1)[1]
        if ticker not in tickers:
            out[r["recv_seq"]] = ("unknown_ticker", None, None)
            continue
        feed = next((f for f in ROUTES if f in token), None)
        d = o["data"]
        bad = False
        if feed == "depth":
            bad = not all(isinstance(d.get(k), list) for k in "ba") or any(
                not (isinstance(x, list) and len(x) == 2 and fits(x[0]) and fits(x[1])) for k in "ba" for x in d[k])
        out[r["recv_seq"]] = ("bad_field" if bad else None, ticker, feed)
    return out


def test_quarantine_and_routes_match_python_reading(spark, odd):
    want = python_classify(odd)
    q = {r.recv_seq: r.reason for r in feeds.quarantine_messages(spark, odd).collect()}
    assert q == {k: v[0] for k, v in want.items() if v[0] is not None}
    routed = {r.recv_seq: (r.ticker, r.feed) for r in feeds.route_messages(spark, odd).collect()}
    assert routed == {k: (v[1], v[2]) for k, v in want.items() if v[0] is None and v[2] is not None}


def test_depth_levels_count_every_listed_level(spark, odd):
    want = python_classify(odd)
    rows = pq.read_table(f"{odd}/market_messages.parquet").to_pylist()
    expected = Counter()
    done = set()
    for r in rows:
        seq = r["recv_seq"]
        if seq in done or want.get(seq, ("x",))[0] is not None or want[seq][2] != "depth":
            continue
        done.add(seq)
        d = json.loads(r["value"])["data"]
        expected["BID"] += len(d["b"])
        expected["ASK"] += len(d["a"])
    got = Counter(r.side for r in feeds.depth_levels(spark, odd).select("side").collect())
    assert got == expected


def test_trade_side_notional_and_ids(spark, odd):
    for r in feeds.trade_rows(spark, odd).limit(200).collect():
        assert r.side in ("BUY", "SELL")
        assert abs(r.val_usd - float(r.price) * float(r.quantity)) <= 1e-9 * max(1.0, r.val_usd)
        assert (r.trade_id is None) == (r.feed == "aggTrade")
        assert (r.agg_trade_id is None) == (r.feed == "trade")


def test_threshold_edges(spark, odd):
    for r in feeds.large_trades(spark, odd).collect():
        assert r.val_usd >= r.min_val_usd
    for r in feeds.large_liquidations(spark, odd).collect():
        assert r.val_usd > r.min_val_usd

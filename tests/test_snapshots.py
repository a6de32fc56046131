"""Snapshot flattening, seeding and spreads against a plain-Python reading, on the dirty tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from ladderlake.plans import book

FIT = re.compile(r"-?0*[0-9]{1,10}(\.[0-9]{1,8}0*)?")


def python_snapshots(root):
    out = {}
    for r in pq.read_table(f"{root}/book_snapshots.parquet").to_pylist():
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("lastUpdateId"), int):
            continue
        sides = [body.get("bids"), body.get("asks")]
        if not all(isinstance(s, list) and all(isinstance(x, list) and len(x) == 2 and all(
                isinstance(v, str) and FIT.fullmatch(v) for v in x) for x in s) for s in sides):
            continue
        local = dt.datetime.strptime(r["fetched_at"], "%Y-%m-%d %H:%M:%S,%f").replace(tzinfo=ZoneInfo("America/New_York"))
        ts = local.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out[(r["ticker"].upper(), ts, body["lastUpdateId"])] = body
    return out


def test_spreads_and_levels(spark, odd):
    snaps = python_snapshots(odd)
    got = {(r.ticker, r.snapshot_ts, r.last_update_id): r for r in book.snapshot_spreads(spark, odd).collect()}
    assert set(got) == set(snaps)
    for key, body in snaps.items():
        bids = [Decimal(p) for p, q in body["bids"] if Decimal(q) > 0]
        asks = [Decimal(p) for p, q in body["asks"] if Decimal(q) > 0]
        r = got[key]
        assert r.best_bid == (max(bids) if bids else None)
        assert r.best_ask == (min(asks) if asks else None)
        assert (r.bid_levels, r.ask_levels) == (len(body["bids"]), len(body["asks"]))
        assert r.bid_qty == sum((Decimal(q) for _, q in body["bids"]), Decimal(0))
    n_levels = sum(len(b["bids"]) + len(b["asks"]) for b in snaps.values())
    assert book.snapshot_levels(spark, odd).count() == n_levels


def test_seed_book_takes_each_tickers_first_snapshot(spark, odd):
    snaps = python_snapshots(odd)
    first = {}
    for (ticker, ts, uid), body in snaps.items():
        if ticker not in first or (uid, ts) < first[ticker][:2]:
            first[ticker] = (uid, ts, body)
    want = set()
    for ticker, (uid, ts, body) in first.items():
        for side, ladder in (("BID", body["bids"]), ("ASK", body["asks"])):
            seen = set()
            for p, q in ladder:
                if Decimal(p) in seen:
                    continue
                seen.add(Decimal(p))
                want.add((ticker, side, p, q, uid, ts))
    got = {(r.ticker, r.side, r.price_text, r.quantity_text, r.last_update_id, r.recv_ts)
           for r in book.seed_book(spark, odd).collect()}
    assert got == want

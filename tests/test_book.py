"""Book upserts on the hand-worked case: one ticker, side ASK, invented prices and ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

T0 = dt.datetime(2026, 3, 1)


def t(n):
    return T0 + dt.timedelta(seconds=n)


def d(x):
    return Decimal(str(x)).quantize(Decimal("0.00000001"))


def level(price, qty, uid, ts, name=None):
    return ("TSTUSDT", "ASK", str(price), str(qty), d(price), d(qty), ts, ts, uid) + ((name,) if name else ())


def test_book_from_depth_feed_applies_rows_in_landing_order(spark, odd):
    from ladderlake.plans import book as book_plans
    from ladderlake.plans import feeds

    seed = {(r.ticker, r.side, r.price): r for r in book_plans.seed_book(spark, odd).collect()}
    last = dict(seed)
    rows = sorted(feeds.depth_levels(spark, odd).collect(), key=lambda r: (r.recv_seq, r.level_no))
    for r in rows:
        last[(r.ticker, r.side, r.price)] = r
    want = {(k, v.quantity_text, v.last_update_id) for k, v in last.items()}
    got = {((r.ticker, r.side, r.price), r.quantity_text, r.last_update_id)
           for r in book_plans.book_from_depth_feed(spark, odd).collect()}
    assert got == want

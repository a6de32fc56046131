"""The history rule: a hand-worked golden case and a sequential model of the rule.

Inputs are small rows built here (one ticker, side ASK, invented prices and ids).
The chain is also run with tiny chunks so that chunk borders are exercised.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ladderlake.operators import history
from ladderlake.schemas import BOOK_LEVELS, LEVEL_HISTORY

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def t(n: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=n)


def d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.00000001"))


def seed_row(price, qty, uid, start, end=OPEN, ticker="TSTUSDT", side="ASK"):
    return (ticker, side, f"{price}", f"{qty}", d(price), d(qty), start, None, uid, start, end)


def update_row(price, qty, uid, ts, ticker="TSTUSDT", side="ASK"):
    return (ticker, side, f"{price}", f"{qty}", d(price), d(qty), ts, ts, uid)


def as_versions(df):
    return sorted((float(r.price), float(r.quantity), r.last_update_id, r.scd_from_date, r.scd_to_date)
                  for r in df.collect())


def test_golden_case(spark):
    seeds = spark.createDataFrame([seed_row(10, 1, 100, t(0)), seed_row(11, 2, 100, t(0)),
                                   seed_row(13, 4, 100, t(0))], LEVEL_HISTORY)
    file1 = [update_row(11, 9, 99, t(-1)), update_row(12, 5, 99, t(-1)), update_row(10, 1, 101, t(1)),
             update_row(10, 3, 102, t(2)), update_row(10, 0, 103, t(3)), update_row(10, 0, 110, t(5))]
    ups = spark.createDataFrame(file1, BOOK_LEVELS)
    got = as_versions(history.merge_history(seeds, ups))
    want = sorted([
        (10.0, 1.0, 100, t(0), t(2)), (10.0, 3.0, 102, t(2), t(3)), (10.0, 0.0, 103, t(3), OPEN),
        (11.0, 2.0, 100, t(0), OPEN), (12.0, 5.0, 99, t(-1), OPEN), (13.0, 4.0, 100, t(0), OPEN),
    ])
    assert got == want

    # Merging the late file closes id 103 at t4 and leaves id 105 open.
    after1 = history.merge_history(seeds, ups)
    late = spark.createDataFrame([update_row(10, 7, 105, t(4))], BOOK_LEVELS)
    got2 = [v for v in as_versions(history.merge_history(after1, late)) if v[0] == 10.0]
    assert got2 == sorted([(10.0, 1.0, 100, t(0), t(2)), (10.0, 3.0, 102, t(2), t(3)),
                           (10.0, 0.0, 103, t(3), t(4)), (10.0, 7.0, 105, t(4), OPEN)])

    # A rebuild over both files closes id 105 at t5 and leaves id 110 open at quantity 0.
    both = spark.createDataFrame(file1 + [update_row(10, 7, 105, t(4))], BOOK_LEVELS)
    got3 = [v for v in as_versions(history.merge_history(seeds, both)) if v[0] == 10.0]
    assert got3 == sorted([(10.0, 1.0, 100, t(0), t(2)), (10.0, 3.0, 102, t(2), t(3)),
                           (10.0, 0.0, 103, t(3), t(4)), (10.0, 7.0, 105, t(4), t(5)),
                           (10.0, 0.0, 110, t(5), OPEN)])


def sequential_model(seeds: dict, updates: dict) -> list:
    """Walk each level's updates one by one, as the rule is stated."""
    out = []
    for level in set(seeds) | set(updates):
        kept = []
        if level in seeds:
            uid, qty, start = seeds[level]
            kept.append([uid, qty, start, OPEN])
        for uid, qty, ts in sorted(updates.get(level, [])):
            if level in seeds and uid <= seeds[level][0]:
                continue
            if kept and kept[-1][1] == qty:
                continue
            if kept:
                kept[-1][3] = ts
            kept.append([uid, qty, ts, OPEN])
        for uid, qty, start, end in kept:
            out.append((float(level), float(qty), uid, start, end))
    return sorted(out)


@pytest.mark.parametrize("target_rows", [1_000_000, 3])
def test_matches_sequential_model(spark, target_rows):
    rng = random.Random(7)
    seeds, updates = {}, {}
    for level in range(40):
        price = 100 + level
        if rng.random() < 0.7:
            seeds[price] = (rng.randint(40, 60), rng.randint(0, 3), t(0))
        n = rng.choice([0, 1, 2, 5, 30])
        ids = rng.sample(range(1, 200), n)
        updates[price] = [(i, rng.randint(0, 3), t(i + rng.choice([0, 0, 0.5]))) for i in ids]
    seed_df = spark.createDataFrame([seed_row(p, q, u, s) for p, (u, q, s) in seeds.items()], LEVEL_HISTORY)
    up_df = spark.createDataFrame([update_row(p, q, u, ts) for p, rows in updates.items() for u, q, ts in rows],
                                  BOOK_LEVELS)
    got = as_versions(history.build_history(seed_df, up_df, target_rows=target_rows))
    assert got == sequential_model(seeds, updates)


def test_same_price_on_two_sides_and_tickers_is_independent(spark):
    ups = spark.createDataFrame([
        update_row(10, 1, 1, t(1), side="ASK"), update_row(10, 2, 1, t(1), side="BID"),
        update_row(10, 3, 1, t(1), ticker="OTHUSDT"), update_row(10, 4, 2, t(2), side="BID"),
    ], BOOK_LEVELS)
    seeds = spark.createDataFrame([], LEVEL_HISTORY)
    rows = history.build_history(seeds, ups).collect()
    assert len(rows) == 4
    bid = sorted((r.last_update_id, r.scd_to_date) for r in rows if r.side == "BID" and r.ticker == "TSTUSDT")
    assert bid == [(1, t(2)), (2, OPEN)]


def test_two_changes_in_one_millisecond_keep_a_zero_length_version(spark):
    ups = spark.createDataFrame([update_row(10, 1, 1, t(1)), update_row(10, 2, 2, t(1)), update_row(10, 3, 3, t(2))],
                                BOOK_LEVELS)
    rows = sorted((r.last_update_id, r.scd_from_date, r.scd_to_date)
                  for r in history.build_history(spark.createDataFrame([], LEVEL_HISTORY), ups).collect())
    assert rows[0] == (1, t(1), t(1))


def test_merge_counts_and_closed_and_new_versions(spark):
    seeds = spark.createDataFrame([seed_row(10, 1, 100, t(0)), seed_row(11, 2, 100, t(0))], LEVEL_HISTORY)
    ups = spark.createDataFrame([update_row(10, 1, 101, t(1)), update_row(10, 3, 102, t(2)), update_row(10, 0, 103, t(3)),
                                 update_row(11, 2, 104, t(4)), update_row(12, 5, 90, t(5))], BOOK_LEVELS)
    merged = history.merge_batch(seeds, ups)
    closed = sorted((float(r.price), r.last_update_id, r.scd_to_date) for r in history.closed_versions(merged).collect())
    assert closed == [(10.0, 100, t(2))]
    opened = sorted((float(r.price), r.last_update_id) for r in history.opened_versions(merged).collect())
    assert opened == [(10.0, 102), (10.0, 103), (12.0, 90)]
    counts = sorted(tuple(r) for r in history.merge_counts(merged).collect())
    assert counts == [("TSTUSDT", "ASK", 90, 1, 0), ("TSTUSDT", "ASK", 102, 1, 1), ("TSTUSDT", "ASK", 103, 1, 0)]


def test_backfill_stores_its_rows_once(spark, monkeypatch):
    stored = []
    rows = spark.createDataFrame([update_row(10, n, n, t(n)) for n in range(1, 4)], BOOK_LEVELS)

    def materialize(df):
        stored.append(df)
        return df

    monkeypatch.setattr(history, "materialize", materialize)
    corrected = history.backfill_history(spark.createDataFrame([], LEVEL_HISTORY), rows)
    assert len(stored) == 1 and corrected.count() == 3

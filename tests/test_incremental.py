"""The incremental file load equals applying the update files one at a time, on the dirty tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from ladderlake.plans.jobs import bag_difference
from ladderlake.sources.tables import read_table

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
FIELDS = ["ticker", "side", "price_text", "quantity_text", "price", "quantity", "recv_ts", "event_ts",
          "last_update_id", "scd_from_date", "scd_to_date"]


def file_by_file(history_rows, update_rows):
    """Walk each ticker's files in name order, merging one file at a time: all versions, and counts for each file."""
    opened = defaultdict(list)
    rest = []
    for r in history_rows:
        if r["scd_to_date"] == OPEN:
            opened[(r["ticker"], r["side"], r["price"])].append(r)
        else:
            rest.append(r)
    state = {}
    for level, rows in opened.items():
        rows.sort(key=lambda r: (-r["last_update_id"], -r["recv_ts"].timestamp(), -r["scd_from_date"].timestamp(),
                                 r["quantity_text"], r["price_text"]))
        state[level] = dict(rows[0])
        rest.extend(rows[1:])
    files = defaultdict(lambda: defaultdict(list))
    for u in update_rows:
        files[(u["ticker"], u["file_name"])][(u["ticker"], u["side"], u["price"])].append(u)
    out, counts = list(rest), {}
    for key in sorted(files):
        opened_by, closed_by = 0, 0
        for level, rows in files[key].items():
            for u in sorted(rows, key=lambda r: r["last_update_id"]):
                cur = state.get(level)
                if cur is not None and (u["last_update_id"] <= cur["last_update_id"] or u["quantity"] == cur["quantity"]):
                    continue
                opened_by += 1
                if cur is not None:
                    closed_by += 1
                    cur["scd_to_date"] = u["event_ts"]
                    out.append(cur)
                new = {f: u[f] for f in FIELDS if f in u}
                new["scd_from_date"], new["scd_to_date"] = u["event_ts"], OPEN
                state[level] = new
        counts[key] = (sum(len(rows) for rows in files[key].values()), opened_by, closed_by)
    out.extend(state.values())
    return Counter(tuple(r[f] for f in FIELDS) for r in out), counts


def test_bag_difference_counts_copies_and_nulls_in_one_pass(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "c")], "n int, t string")
    right = spark.createDataFrame([(1, "a"), (2, None), (4, None), (4, None)], "n int, t string")
    got = bag_difference(left, right, "left", "right")
    assert Counter(tuple(r) for r in got.collect()) == {(1, "a", "left"): 2, (3, "c", "left"): 1, (4, None, "right"): 2}
    assert got._jdf.queryExecution().sparkPlan().toString().count("Scan") == 2

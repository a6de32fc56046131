"""Update-file typing, receive stamps and wall clocks on small rows built here (invented values)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from ladderlake.operators import updates
from ladderlake.schemas import DEPTH_FILES


def files(spark, rows):
    return spark.createDataFrame(rows, DEPTH_FILES)


def row(side="BID", price="10.5", qty="1", stamp="2026-03-05 09:15:50.500000", uid=1, ms=None, name="l2_TSTUSDT_20260305_0900_c00.feather"):
    return (name, "TSTUSDT", side, price, qty, stamp, uid, ms)


def test_sides_prices_and_quarantine(spark):
    df = files(spark, [row(), row(side="bid"), row(side="BID "), row(side=None), row(price="１２"),
                       row(price="1.123456789"), row(price="68012.10000000"), row(qty=None), row(price="abc")])
    good = updates.normalized_update_rows(df).collect()
    assert sorted(r.side for r in good) == ["BID", "BID", "BID"]
    bad = sorted(r.reason for r in updates.update_quarantine(df).collect())
    assert bad == ["bad_price", "bad_price", "bad_price", "bad_side", "bad_side", "null_quantity"]


def test_receive_stamps_round_half_to_even_in_new_york(spark):
    df = files(spark, [row(stamp="2026-03-05 09:15:50.500000"), row(stamp="2026-03-05 09:15:51.500000|EST-0500"),
                       row(stamp="2026-03-09 09:15:51,500"), row(stamp="not a time")])
    got = {r.recv_stamp: r.recv_ts for r in updates.receive_times(df).collect()}
    assert got["2026-03-05 09:15:50.500000"] == dt.datetime(2026, 3, 5, 14, 15, 50)
    assert got["2026-03-05 09:15:51.500000|EST-0500"] == dt.datetime(2026, 3, 5, 14, 15, 52)
    assert got["2026-03-09 09:15:51,500"] == dt.datetime(2026, 3, 9, 13, 15, 52)
    assert got["not a time"] is None


def test_local_event_times_follow_daylight_saving(spark):
    df = files(spark, [row(ms=1772953200000), row(ms=1772949600000)])  # 2026-03-08 07:00 and 06:00 UTC
    got = {r.event_ms: (r.ts_e_est, r.ts_e_cet) for r in updates.local_event_times(df).collect()}
    assert got[1772953200000][0] == "2026-03-08 03:00:00.000000"
    assert got[1772949600000][0] == "2026-03-08 01:00:00.000000"
    assert got[1772949600000][1] == "2026-03-08 07:00:00.000000"


def test_update_rows_keep_first_file_and_numeric_levels(spark):
    df = files(spark, [
        row(price="68012.1", uid=5, name="l2_TSTUSDT_20260305_0900_c00.feather"),
        row(price="68012.10000000", uid=5, qty="2", name="l2_TSTUSDT_20260305_1000_c00.feather"),
        row(price="68012.1", uid=5, name="l2_TSTUSDT_20260305_0900_c00.feather"),
        row(price="1", uid=6, name="l2_OTHER_20260305_0900_c00.feather"),
    ])
    got = updates.update_rows(df).collect()
    assert [(r.file_name, r.quantity_text) for r in got] == [("l2_TSTUSDT_20260305_0900_c00.feather", "1")]


def below_last_shuffle(df) -> str:
    """What happens to the rows between the scan and the first shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_update_rows_are_not_sorted_before_they_are_dealt_out(spark):
    rows = updates.update_rows(files(spark, [row(price="1.5", qty=str(n), uid=n % 7, name=f"l2_TSTUSDT_20260305_{n:04d}_c00.feather") for n in range(20)]))
    assert "Sort" not in below_last_shuffle(rows) and rows.count() == 7


def test_copies_of_landed_rows_are_counted_after_one_shuffle(spark):
    landed = files(spark, [row(price="1.5", qty=str(n), uid=n % 7, name=f"l2_TSTUSDT_20260305_{n:04d}_c00.feather") for n in range(20)])
    rows = updates.dedupe_update_rows(landed.unionByName(landed.where("quantity < 3")))
    assert "HashAggregate" not in below_last_shuffle(rows)
    assert Counter((r.copies, r.resent) for r in rows.collect()) == {(2, True): 3, (1, True): 17}

"""Book and history kept by a stream of update files, with rows sent again after a restart (all files made up)."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from ladderlake.operators import history
from ladderlake.schemas import BOOK_LEVELS, DEPTH_FILES, LEVEL_HISTORY
from ladderlake.streaming import book


def row(hour, price, quantity, uid):
    stamp = f"2024-01-01 {hour:02d}:00:00.000000"
    return f"l2_AB_20240101_{hour:02d}00_1.feather", "AB", "bid", price, quantity, stamp, uid, 1_704_067_200_000 + uid


def test_rows_sent_again_change_neither_book_nor_history(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    book.init_state(spark, f"{folder}/state", spark.createDataFrame([], BOOK_LEVELS), spark.createDataFrame([], LEVEL_HISTORY))

    def land(*rows):
        spark.createDataFrame(rows, DEPTH_FILES).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        book.run_book_stream(spark, f"{folder}/landing", f"{folder}/state", f"{folder}/checkpoint", 1)

    land(row(1, "10", "1", 5), row(1, "10.0", "2", 7), row(1, "11", "4", 7))
    land(row(2, "10", "3", 9))
    land(row(3, "10.00", "8", 7), row(3, "11", "4", 7), row(3, "12", "1", 7))  # only the last one is new
    levels = {(r.price, r.quantity, r.last_update_id) for r in book.read_state_book(spark, f"{folder}/state").collect()}
    assert levels == {(Decimal(10), Decimal(3), 9), (Decimal(11), Decimal(4), 7), (Decimal(12), Decimal(1), 7)}
    versions = sorted((r.price, r.last_update_id, r.quantity) for r in book.read_state_history(spark, f"{folder}/state").collect())
    assert versions == [(10, 5, 1), (10, 7, 2), (10, 9, 3), (11, 7, 4), (12, 7, 1)]


def test_stored_rows_are_not_stored_again_to_be_merged(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    book.init_state(spark, folder, spark.createDataFrame([], BOOK_LEVELS), spark.createDataFrame([], LEVEL_HISTORY))
    copied = []
    monkeypatch.setattr(history, "materialize", lambda df: copied.append(df) or df)
    book.merge_into_state(spark, folder, spark.createDataFrame([row(1, "10", "1", 5), row(1, "10", "2", 7)], DEPTH_FILES), 0)
    assert sorted(r.last_update_id for r in book.read_state_history(spark, folder).collect()) == [5, 7]
    assert not copied

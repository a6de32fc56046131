"""Declared schemas of the stored tables and of the main outputs.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ladderlake.settings import PRICE_TYPE

S, L, D, TS, B, DEC = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType(), PRICE_TYPE


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TICKER_THRESHOLDS = _struct(("ticker", S), ("min_val_usd", D))

MARKET_MESSAGES = _struct(("value", S), ("recv_ts", TS), ("recv_seq", L), ("conn_id", L))

BOOK_SNAPSHOTS = _struct(("ticker", S), ("fetched_at", S), ("body", S))

DEPTH_FILES = _struct(
    ("file_name", S), ("ticker", S), ("side", S), ("price", S), ("quantity", S),
    ("recv_stamp", S), ("last_update_id", L), ("event_ms", L),
)

BOOK_LEVELS = _struct(
    ("ticker", S), ("side", S), ("price_text", S), ("quantity_text", S), ("price", DEC), ("quantity", DEC),
    ("recv_ts", TS), ("event_ts", TS), ("last_update_id", L),
)

LEVEL_HISTORY = T.StructType(BOOK_LEVELS.fields + [T.StructField("scd_from_date", TS), T.StructField("scd_to_date", TS)])

RUN_LOGS = _struct(("ts", TS), ("level", S), ("version", S), ("message", S))

TABLES = {
    "ticker_thresholds": TICKER_THRESHOLDS,
    "market_messages": MARKET_MESSAGES,
    "book_snapshots": BOOK_SNAPSHOTS,
    "depth_files": DEPTH_FILES,
    "level_history": LEVEL_HISTORY,
    "book_levels": BOOK_LEVELS,
    "run_logs": RUN_LOGS,
}

BOOK_COLUMNS = [f.name for f in BOOK_LEVELS.fields]
HISTORY_COLUMNS = [f.name for f in LEVEL_HISTORY.fields]
LEVEL_KEY = ["ticker", "side", "price"]

"""Row comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["ticker_thresholds", "market_messages", "book_snapshots", "depth_files", "level_history",
          "book_levels", "run_logs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag([tuple(r) for r in df.collect()])


def duck_bag(root: str, sql: str) -> Counter:
    return bag(duck(root).execute(sql).fetchall())


def assert_same(left: Counter, right: Counter) -> None:
    only_l, only_r = left - right, right - left
    assert not only_l and not only_r, (
        f"{sum(only_l.values())} rows only in Spark, {sum(only_r.values())} only in SQL; "
        f"e.g. {list(only_l)[:2]} / {list(only_r)[:2]}"
    )

"""Landed depth-update files: typing, side split, de-duplication and load order.

``depth_files`` holds the rows of landed update files, one file per ticker and
receive hour, named ``l2_<TICKER>_<yyyyMMdd>_<HHmm>_c<NN>.feather``.  Name order
is load order, and Spark compares strings byte-wise, so ordering by
``file_name`` within a ticker is the loader's order.

Each row carries a price level's new quantity (a replacement, not a delta).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions.numbers import plain_decimal
from ladderlake.functions.times import BERLIN, NEW_YORK, from_epoch_ms, receive_stamp, receive_stamp_exact, wall_clock_text

LANDED_COLUMNS = ["file_name", "ticker", "side", "price", "quantity", "recv_stamp", "last_update_id", "event_ms"]
# Landed rows that one task compares with each other.
ROWS_PER_TASK = 200_000
NORMALIZED_COLUMNS = [
    "file_name", "ticker", "side", "price_text", "quantity_text", "price", "quantity", "last_update_id",
    "recv_ts", "event_ts",
]


def in_load_set(files: DataFrame) -> DataFrame:
    """Rows of files named ``l2_<ticker>_*.feather`` for their own ticker; other files are not loaded."""
    prefix = F.concat(F.lit("l2_"), F.col("ticker"), F.lit("_"))
    return files.where(F.col("file_name").startswith(prefix) & F.col("file_name").endswith(".feather"))


def typed_updates(files: DataFrame) -> DataFrame:
    """Type every landed row and name why it cannot be typed (``reason`` null when it can).

    ``side`` must upper-case to exactly ASK or BID (no trimming); price and
    quantity must be plain ASCII decimals that fit decimal(18,8).  ``recv_ts`` is
    the receive stamp rounded to the second; ``event_ts`` is ``event_ms``, else
    ``recv_ts`` for old-layout files without event times.
    """
    # Each value is worked out in a step of its own and named by the next one: one step with all of them parses texts
    # twice and grows too long for Java to compile.
    typed = files.select(*LANDED_COLUMNS, F.upper(F.col("side")).alias("side_norm"), plain_decimal("price").alias("price_num"),
                         plain_decimal("quantity").alias("quantity_num"))
    typed = typed.select("*", receive_stamp("recv_stamp").alias("recv_ts"))
    reason = (
        F.when(~F.coalesce(F.col("side_norm").isin("ASK", "BID"), F.lit(False)), F.lit("bad_side"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("price_num").isNull(), F.lit("bad_price"))
        .when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("quantity_num").isNull(), F.lit("bad_quantity"))
    )
    return typed.select(
        *LANDED_COLUMNS, "side_norm", F.col("price").alias("price_text"), F.col("quantity").alias("quantity_text"),
        "price_num", "quantity_num", "recv_ts", F.coalesce(from_epoch_ms("event_ms"), "recv_ts").alias("event_ts"),
        reason.alias("reason"),
    )


def normalized_update_rows(files: DataFrame) -> DataFrame:
    """Typed update rows in fixed column order; untypeable rows are left out (see :func:`update_quarantine`)."""
    return usable_rows(typed_updates(files))


def usable_rows(typed: DataFrame) -> DataFrame:
    """The rows of :func:`typed_updates` that could be typed, in fixed column order."""
    return typed.where(F.col("reason").isNull()).select(
        "file_name", "ticker", F.col("side_norm").alias("side"), "price_text", "quantity_text",
        F.col("price_num").alias("price"), F.col("quantity_num").alias("quantity"),
        "last_update_id", "recv_ts", "event_ts",
    )


def update_quarantine(files: DataFrame) -> DataFrame:
    """Landed rows that cannot be typed, with their reason."""
    return unusable_rows(typed_updates(files))


def unusable_rows(typed: DataFrame) -> DataFrame:
    """The rows of :func:`typed_updates` that could not be typed, as they landed, with their reason."""
    return typed.where(F.col("reason").isNotNull()).select(*LANDED_COLUMNS, "reason")


def update_rows(files: DataFrame) -> DataFrame:
    """The update rows that book and history maintenance apply.

    Rows of loaded files only, typed, and for each level (ticker, side, numeric
    price) and update id only the first in load order (file name, then receive
    time).  Rows repeated in every column share their level and id, so the same
    single ranking also counts them once; no separate de-duplication shuffle is
    needed.  The ranking key is a level and id, so partitions stay small even
    for hot levels.  Repeats are rare, so rows are dealt out before they are
    ranked: looking for them in each part of a file first would sort it in vain.
    """
    return first_copies(normalized_update_rows(in_load_set(files)))


def first_copies(rows: DataFrame, deal_by: tuple[str, ...] = (), apart: tuple[str, ...] = ()) -> DataFrame:
    """For each level and update id of normalized rows, the first in load order (see :func:`update_rows`).

    Rows that differ in ``apart`` are not copies.  ``deal_by`` names fewer columns to deal rows out by, where the next
    step needs them so.
    """
    key = ["ticker", "side", "price", "last_update_id"]
    rows = rows.repartition(*(deal_by or key))
    w = Window.partitionBy(*key, *apart).orderBy(
        "file_name", "recv_ts", "quantity", "price_text", "quantity_text"
    )
    return rows.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def split_sides(files: DataFrame) -> DataFrame:
    """Rows per file and upper-cased side (ASK or BID), with the file's rows that neither set took."""
    side = F.upper(F.col("side"))
    kept = F.coalesce(side.isin("ASK", "BID"), F.lit(False))
    per_file = files.groupBy("file_name").agg(
        F.count_if(F.col("side").isNotNull() & (side == "ASK")).alias("ask_rows"),
        F.count_if(F.col("side").isNotNull() & (side == "BID")).alias("bid_rows"),
        F.count_if(~kept).alias("dropped_count"),
    )
    stacked = per_file.select(
        "file_name", "dropped_count",
        F.explode(F.array(
            F.struct(F.lit("ASK").alias("side_norm"), F.col("ask_rows").alias("row_count")),
            F.struct(F.lit("BID").alias("side_norm"), F.col("bid_rows").alias("row_count")),
        )).alias("s"),
    )
    return stacked.select("file_name", "s.side_norm", "s.row_count", "dropped_count").where(F.col("row_count") > 0)


def dedupe_update_rows(files: DataFrame) -> DataFrame:
    """Distinct rows per file with their landing count, flagging re-sent updates.

    ``resent`` is true when another distinct row has the same ticker, upper-cased
    side, numeric price and update id (a re-send with another stamp or file).
    The window key is a level and id, so it never gathers a large group.  Copies
    share it too: rows are dealt out by it once, before anything is held in memory,
    to so many tasks that each holds about ``ROWS_PER_TASK`` however many rows there are.
    """
    key = ["ticker", "_side", "_price", "last_update_id"]
    keyed = files.select(*LANDED_COLUMNS, F.upper(F.col("side")).alias("_side"), plain_decimal("price").alias("_price"))
    tasks = max(1, -(-files.count() // ROWS_PER_TASK))
    keyed = keyed.repartition(tasks, *key).groupBy(*LANDED_COLUMNS, "_side", "_price").agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy(*key)
    resent = (
        F.col("ticker").isNotNull() & F.col("_side").isNotNull() & F.col("_price").isNotNull()
        & (F.count(F.lit(1)).over(w) > 1)
    )
    return keyed.select(*LANDED_COLUMNS, "copies", resent.alias("resent"))


def update_file_manifest(files: DataFrame) -> DataFrame:
    """Loaded files per ticker in load order, with id range and a late flag.

    A file is late when its smallest id is below the largest id of a file loaded
    before it.  The running maximum is a window over per-file summaries (one row
    per file), so it stays small whatever the row count.
    """
    per_file = in_load_set(files).groupBy("ticker", "file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("last_update_id").alias("min_update_id"),
        F.max("last_update_id").alias("max_update_id"),
    )
    w = Window.partitionBy("ticker").orderBy("file_name")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select(
        "ticker", "file_name",
        F.row_number().over(w).cast("int").alias("load_order"),
        "row_count", "min_update_id", "max_update_id",
        F.coalesce(F.col("min_update_id") < F.max("max_update_id").over(earlier), F.lit(False)).alias("late"),
    )


def receive_times(files: DataFrame) -> DataFrame:
    """Each distinct receive stamp as an exact instant and rounded to the second."""
    stamps = files.select("recv_stamp").distinct()
    exact = receive_stamp_exact("recv_stamp")
    return stamps.select("recv_stamp", exact.alias("recv_ts_exact"), receive_stamp("recv_stamp").alias("recv_ts"))


def local_event_times(files: DataFrame) -> DataFrame:
    """Each distinct event time with New York and Berlin wall-clock text (display only)."""
    ev = files.select("event_ms").where(F.col("event_ms").isNotNull()).distinct()
    ts = from_epoch_ms("event_ms")
    return ev.select(
        "event_ms", ts.alias("event_ts"),
        wall_clock_text(ts, NEW_YORK).alias("ts_e_est"),
        wall_clock_text(ts, BERLIN).alias("ts_e_cet"),
    )

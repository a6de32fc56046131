"""Order-book snapshot responses: validation, flattening, seeding and spreads.

A snapshot row is ``(ticker, fetched_at, body)`` where ``body`` is the exchange
response ``{"lastUpdateId", "E", "T", "bids": [[p, q] ...], "asks": [...]}`` and
``fetched_at`` is New York wall clock ``yyyy-MM-dd HH:mm:ss,SSS``.  Per-snapshot
figures (spreads, level counts) are computed on the level arrays in place, so
they need no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions.numbers import ladder_fits, plain_decimal
from ladderlake.functions.times import NEW_YORK, fetched_at_instant, zone_labelled_stamp, zone_offset_minutes
from ladderlake.functions.wire import field, is_object, parse_json
from ladderlake.schemas import BOOK_COLUMNS
from ladderlake.settings import open_end

SNAPSHOT_KEY = ["ticker", "snapshot_ts", "last_update_id"]


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per distinct snapshot with its level arrays and a ``reason`` when invalid.

    Valid: ``body`` is a JSON object with an integer ``lastUpdateId`` and lists
    ``bids`` and ``asks`` of [price, quantity] strings that fit decimal(18,8), and
    ``fetched_at`` parses.  Rows identical in every column, or equal after the
    ticker is upper-cased, count once.
    """
    p = snapshots.select(
        F.upper(F.col("ticker")).alias("ticker"), "fetched_at", "body",
        fetched_at_instant("fetched_at").alias("snapshot_ts"),
        parse_json("body").alias("_v"),
    )
    p = p.select(
        "ticker", "fetched_at", "body", "snapshot_ts",
        field("_v", "$.lastUpdateId", "bigint").alias("last_update_id"),
        field("_v", "$.bids", "array<array<string>>").alias("bids"),
        field("_v", "$.asks", "array<array<string>>").alias("asks"),
        is_object("_v").alias("_json_ok"),
    )
    reason = (
        F.when(~F.col("_json_ok"), F.lit("bad_json"))
        .when(F.col("snapshot_ts").isNull(), F.lit("bad_fetched_at"))
        .when(F.col("last_update_id").isNull(), F.lit("bad_last_update_id"))
        .when(~ladder_fits(F.col("bids")) | ~ladder_fits(F.col("asks")), F.lit("bad_levels"))
    )
    p = p.withColumn("reason", reason).drop("_json_ok")
    return p.dropDuplicates(["ticker", "fetched_at", "body"])


def valid_snapshots(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason", "body")


def snapshot_quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid snapshot rows with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("ticker", "fetched_at", "reason", "body")


def file_levels(rows: DataFrame) -> DataFrame:
    """Levels of snapshot files (see ``sources.feather``) like those of :func:`snapshot_levels`.

    ``level_no`` counts through the whole file.  Rows without a side, id or readable time or number are left out.
    """
    typed = rows.select(
        F.upper("ticker").alias("ticker"), fetched_at_instant("recv_stamp").alias("snapshot_ts"), "last_update_id",
        F.upper("side").alias("side"), F.col("row_no").alias("level_no"), F.col("price").alias("price_text"),
        F.col("quantity").alias("quantity_text"), plain_decimal("price", True).alias("price"),
        plain_decimal("quantity", True).alias("quantity"))
    return typed.where(F.col("side").isin("BID", "ASK") & F.col("snapshot_ts").isNotNull() & F.col("last_update_id").isNotNull()
                       & F.col("price").isNotNull() & F.col("quantity").isNotNull())


def _levels(ladder: Column, side: str) -> Column:
    return F.transform(
        ladder,
        lambda x, i: F.struct(
            F.lit(side).alias("side"), i.cast("int").alias("level_no"),
            F.get(x, 0).alias("price_text"), F.get(x, 1).alias("quantity_text"),
        ),
    )


def snapshot_levels(valid: DataFrame) -> DataFrame:
    """One row per level of every valid snapshot (bids, then asks)."""
    e = valid.select(*SNAPSHOT_KEY, F.inline(F.concat(_levels(F.col("bids"), "BID"), _levels(F.col("asks"), "ASK"))))
    return e.select(
        *SNAPSHOT_KEY, "side", "level_no", "price_text", "quantity_text",
        plain_decimal("price_text", True).alias("price"),
        plain_decimal("quantity_text", True).alias("quantity"),
    )


def seed_snapshots(valid: DataFrame) -> DataFrame:
    """Per ticker, the rows of the valid snapshot with the smallest update id (then the earliest fetch).

    ``valid`` may hold snapshots or their levels.
    """
    first = valid.groupBy("ticker").agg(F.min(F.struct("last_update_id", "snapshot_ts")).alias("_s"))
    first = first.select("ticker", F.col("_s.last_update_id").alias("last_update_id"),
                         F.col("_s.snapshot_ts").alias("snapshot_ts"))
    return valid.join(first, SNAPSHOT_KEY, "left_semi")


def seed_book(valid: DataFrame) -> DataFrame:
    """The current book seeded from each ticker's first valid snapshot."""
    return seed_book_levels(snapshot_levels(seed_snapshots(valid)))


def seed_book_levels(levels: DataFrame) -> DataFrame:
    """The levels of one snapshot per ticker as a book; a price listed twice on one side keeps its first entry."""
    w = Window.partitionBy("ticker", "side", "price").orderBy("level_no")
    first = levels.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    return first.select(
        "ticker", "side", "price_text", "quantity_text", "price", "quantity",
        F.col("snapshot_ts").alias("recv_ts"), F.lit(None).cast("timestamp").alias("event_ts"), "last_update_id",
    )


def seed_history(book: DataFrame) -> DataFrame:
    """One open version per seeded level, starting at the snapshot time."""
    return book.select(*BOOK_COLUMNS, F.col("recv_ts").alias("scd_from_date"), open_end().alias("scd_to_date"))


def snapshot_spreads(valid: DataFrame) -> DataFrame:
    """Best bid and ask, spread, and depth per side of every valid snapshot."""
    def prices_with_qty(ladder: Column) -> Column:
        non_empty = F.filter(ladder, lambda x: plain_decimal(F.get(x, 1), True) > 0)
        return F.transform(non_empty, lambda x: plain_decimal(F.get(x, 0), True))

    def total_qty(ladder: Column) -> Column:
        return F.aggregate(
            ladder, F.lit(0).cast("decimal(38,8)"),
            lambda acc, x: (acc + plain_decimal(F.get(x, 1), True)).cast("decimal(38,8)"),
        )

    best_bid = F.array_max(prices_with_qty(F.col("bids")))
    best_ask = F.array_min(prices_with_qty(F.col("asks")))
    return valid.select(
        *SNAPSHOT_KEY,
        best_bid.alias("best_bid"), best_ask.alias("best_ask"),
        (best_ask - best_bid).cast("decimal(18,8)").alias("spread"),
        F.size("bids").cast("bigint").alias("bid_levels"),
        F.size("asks").cast("bigint").alias("ask_levels"),
        total_qty(F.col("bids")).alias("bid_qty"),
        total_qty(F.col("asks")).alias("ask_qty"),
    )


def snapshot_times_localized(snapshots: DataFrame) -> DataFrame:
    """Fetch instant and a zone-labelled New York stamp per distinct (ticker, fetched_at)."""
    d = snapshots.select(F.upper(F.col("ticker")).alias("ticker"), "fetched_at").distinct()
    ts = fetched_at_instant("fetched_at")
    return d.select(
        "ticker", "fetched_at", ts.alias("snapshot_ts"),
        zone_labelled_stamp(ts, NEW_YORK).alias("stamp_est"),
        zone_offset_minutes(ts, NEW_YORK).alias("offset_minutes"),
    )

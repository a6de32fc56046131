"""Typed feed tables built from classified messages (see ``operators.messages``).

Every function takes the output of ``classify_messages`` and keeps only good
messages of its feed.  They are stateless projections, so the same code runs on
batch and streaming frames.  Re-sent copies (same value, new ``recv_seq``) give
their own rows; copies of one landing were already collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.functions.numbers import plain_decimal
from ladderlake.functions.times import from_epoch_ms
from ladderlake.operators.joins import broadcast_if_small
from ladderlake.operators.messages import good


def _feed(classified: DataFrame, *feeds: str) -> DataFrame:
    return good(classified).where(F.col("feed").isin(*feeds))


def _side_rows(ladder: Column, side: str) -> Column:
    return F.transform(
        ladder,
        lambda x, i: F.struct(
            F.lit(side).alias("side"),
            i.cast("int").alias("level_no"),
            F.get(x, 0).alias("price_text"),
            F.get(x, 1).alias("quantity_text"),
        ),
    )


def depth_levels(classified: DataFrame) -> DataFrame:
    """One row per changed price level of each depth message (bids, then asks).

    ``last_update_id`` is the message's final update id ``u``; ``event_ts`` is ``E``.
    An empty side gives no rows; zero quantities are kept.
    """
    d = _feed(classified, "depth")
    levels = F.concat(_side_rows(F.col("depth.bids"), "BID"), _side_rows(F.col("depth.asks"), "ASK"))
    exploded = d.select(
        "recv_seq", "ticker", "recv_ts",
        F.col("depth.last_id").alias("last_update_id"),
        from_epoch_ms("depth.event_ms").alias("event_ts"),
        F.inline(levels),
    )
    return exploded.select(
        "recv_seq", "side", "level_no", "ticker", "price_text", "quantity_text",
        plain_decimal("price_text", True).alias("price"),
        plain_decimal("quantity_text", True).alias("quantity"),
        "last_update_id", "event_ts", "recv_ts",
    )


def trade_rows(classified: DataFrame) -> DataFrame:
    """Trades and aggregate trades with side and notional.

    ``side`` is SELL when the buyer is the maker; ``val_usd = p * q`` in double
    precision from the wire text.  A plain trade's ``a`` is an order id and is not
    kept: ``trade_id`` comes from ``t`` and ``agg_trade_id`` from an aggregate's ``a``.
    """
    present = [f for f in ("trade", "aggTrade") if f in classified.columns]
    d = _feed(classified, *present)
    f = F.col(present[0]) if len(present) == 1 else F.coalesce(F.col("trade"), F.col("aggTrade"))
    d = d.select("recv_seq", "feed", "ticker", "recv_ts", f.alias("f"))
    return d.select(
        "recv_seq", "feed", "ticker",
        F.when(F.col("f.maker"), F.lit("SELL")).otherwise(F.lit("BUY")).alias("side"),
        plain_decimal("f.price", True).alias("price"),
        plain_decimal("f.qty", True).alias("quantity"),
        (F.col("f.price").try_cast("double") * F.col("f.qty").try_cast("double")).alias("val_usd"),
        from_epoch_ms("f.event_ms").alias("event_ts"),
        from_epoch_ms("f.trade_ms").alias("trade_ts"),
        F.when(F.col("feed") == "trade", F.col("f.id")).alias("trade_id"),
        F.when(F.col("feed") == "aggTrade", F.col("f.id")).alias("agg_trade_id"),
        "recv_ts",
    )


def with_threshold(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's ``min_val_usd``; tickers without a threshold are dropped."""
    th = broadcast_if_small(thresholds.select("ticker", "min_val_usd"))
    return rows.join(th, "ticker", "inner")


def large_trades(trades: DataFrame, thresholds: DataFrame, inclusive: bool = True) -> DataFrame:
    """Aggregate trades whose notional reaches the ticker's threshold (inclusive by default)."""
    agg = trades.where(F.col("feed") == "aggTrade")
    j = with_threshold(agg, thresholds)
    cond = (F.col("val_usd") >= F.col("min_val_usd")) if inclusive else (F.col("val_usd") > F.col("min_val_usd"))
    return j.where(cond).select(
        "recv_seq", "ticker", "side", "price", "quantity", "val_usd", "event_ts", "agg_trade_id",
        "min_val_usd", "recv_ts",
    )


def kline_rows(classified: DataFrame) -> DataFrame:
    """Candle messages as OHLCV rows, one per message; in-progress updates are kept."""
    d = _feed(classified, "kline")
    return d.select(
        "recv_seq", "ticker",
        F.col("kline.interval").alias("interval"),
        from_epoch_ms("kline.open_ms").alias("open_ts"),
        from_epoch_ms("kline.close_ms").alias("close_ts"),
        *[F.col(f"kline.{c}").alias(c) for c in ["open", "high", "low", "close", "volume", "trade_count", "is_closed"]],
        from_epoch_ms("kline.event_ms").alias("event_ts"),
        "recv_ts",
    )


def liquidation_rows(classified: DataFrame) -> DataFrame:
    """Forced orders as liquidations: notional of the filled quantity.

    ``liq_type`` is S_LIQ when the forced order's side is exactly SELL, else
    L_LIQ: the label names the order's side.
    """
    d = _feed(classified, "forceOrder")
    o = "forceOrder"
    return d.select(
        "recv_seq", "ticker",
        F.col(f"{o}.side").alias("side"),
        F.when(F.col(f"{o}.side") == "SELL", F.lit("S_LIQ")).otherwise(F.lit("L_LIQ")).alias("liq_type"),
        F.col(f"{o}.price").alias("price"),
        F.col(f"{o}.quantity").alias("quantity"),
        F.col(f"{o}.filled_qty").alias("quantity_filled"),
        (F.col(f"{o}.price") * F.col(f"{o}.filled_qty")).alias("val_usd"),
        from_epoch_ms(f"{o}.order_ms").alias("event_ts"),
        "recv_ts",
    )


def force_order_rows(classified: DataFrame) -> DataFrame:
    """Every field of each forced order, with the order time as update id."""
    d = _feed(classified, "forceOrder")
    o = "forceOrder"
    wide = ["symbol", "side", "order_type", "time_in_force", "status", "quantity", "price", "avg_price",
            "last_filled_qty", "filled_qty"]
    return d.select(
        "recv_seq", "ticker",
        *[F.col(f"{o}.{c}").alias(c) for c in wide],
        (F.col(f"{o}.price") * F.col(f"{o}.filled_qty")).alias("val_usd"),
        F.col(f"{o}.order_ms").alias("last_update_id"),
        from_epoch_ms(f"{o}.event_ms").alias("event_ts"),
        "recv_ts",
    )


def large_liquidations(liquidations: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Liquidations whose filled notional is strictly above the ticker's threshold."""
    j = with_threshold(liquidations, thresholds)
    return j.where(F.col("val_usd") > F.col("min_val_usd")).select(
        "recv_seq", "ticker", "side", "liq_type", "price", "quantity_filled", "val_usd", "min_val_usd",
        "event_ts", "recv_ts",
    )


def funding_rates(classified: DataFrame) -> DataFrame:
    """Mark-price messages as funding rows: mark and index price, funding rate."""
    d = _feed(classified, "markPrice")
    m = "markPrice"
    return d.select(
        "recv_seq", "ticker",
        *[F.col(f"{m}.{c}").alias(c) for c in ["symbol", "mark_price", "index_price", "funding_rate"]],
        from_epoch_ms(f"{m}.next_funding_ms").alias("next_funding_ts"),
        from_epoch_ms(f"{m}.event_ms").alias("event_ts"),
        "recv_ts",
    )


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Bag union of feed frames by column name; columns missing from a frame are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

"""Feed jobs over landed market messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators import feeds, messages
from ladderlake.settings import use_utc
from ladderlake.sources.tables import read_table


def classified_messages(spark: SparkSession, root: str, wanted: list[str] | None = None,
                    distinct: bool = True) -> DataFrame:
    """Landed messages of ``root`` parsed, routed and classified (see ``operators.messages``).

    ``distinct=False`` skips dropping copies of one landing, for jobs whose own
    de-duplication by a finer key (a trade id, an update id) already drops them.
    """
    use_utc(spark)
    return messages.classify_messages(
        read_table(spark, root, "market_messages"), read_table(spark, root, "ticker_thresholds"), wanted, distinct
    )


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Bad landed messages with the first reason that applies."""
    return messages.quarantine(classified_messages(spark, root))


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Good messages labelled with their feed."""
    return messages.routed(classified_messages(spark, root))


def message_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every routed message and how late it landed."""
    return messages.event_times(classified_messages(spark, root)).drop("ticker")


def depth_levels(spark: SparkSession, root: str) -> DataFrame:
    """The depth feed table: one row per changed level."""
    return feeds.depth_levels(classified_messages(spark, root, ["depth"]))


def trade_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trades and aggregate trades with side and notional."""
    return feeds.trade_rows(classified_messages(spark, root, ["trade", "aggTrade"]))


def large_trades(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate trades at or above the ticker's threshold."""
    trades = feeds.trade_rows(classified_messages(spark, root, ["aggTrade"]))
    return feeds.large_trades(trades, read_table(spark, root, "ticker_thresholds"))


def kline_rows(spark: SparkSession, root: str) -> DataFrame:
    """Candle messages as OHLCV rows."""
    return feeds.kline_rows(classified_messages(spark, root, ["kline"]))


def liquidation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Forced orders as liquidation rows."""
    return feeds.liquidation_rows(classified_messages(spark, root, ["forceOrder"]))


def force_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Forced orders in wide form."""
    return feeds.force_order_rows(classified_messages(spark, root, ["forceOrder"]))


def large_liquidations(spark: SparkSession, root: str) -> DataFrame:
    """Liquidations strictly above the ticker's threshold."""
    liq = feeds.liquidation_rows(classified_messages(spark, root, ["forceOrder"]))
    return feeds.large_liquidations(liq, read_table(spark, root, "ticker_thresholds"))


def funding_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mark-price messages as funding rows."""
    return feeds.funding_rates(classified_messages(spark, root, ["markPrice"]))

"""Market aggregate jobs and message batching over landed market messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlake.operators import feeds, market, messages, sampling
from ladderlake.plans.feeds import classified_messages
from ladderlake.sources.tables import read_table


def trade_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV candles per ticker from trades."""
    return market.trade_candles(feeds.trade_rows(classified_messages(spark, root, ["trade"], distinct=False)))


def closed_klines(spark: SparkSession, root: str) -> DataFrame:
    """One final bar per ticker, interval and open time."""
    return market.closed_klines(feeds.kline_rows(classified_messages(spark, root, ["kline"])))


def lost_trades_by_candle(spark: SparkSession, root: str) -> DataFrame:
    """Final candles whose trades were not all received."""
    klines = feeds.kline_rows(classified_messages(spark, root, ["kline"], distinct=False))
    # each feed is read for itself: parsing both at once makes more code than Spark can compile
    return market.lost_trades_by_candle(klines, feeds.trade_rows(classified_messages(spark, root, ["trade"], distinct=False)))


def vwap_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly VWAP per ticker from aggregate trades."""
    return market.vwap_by_hour(feeds.trade_rows(classified_messages(spark, root, ["aggTrade"], distinct=False)))


def trade_flow_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly buy and sell notional per ticker."""
    return market.trade_flow_by_hour(feeds.trade_rows(classified_messages(spark, root, ["aggTrade"], distinct=False)))


def liquidation_summary_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Liquidations per ticker, hour and type; identical messages count once."""
    classified = market.distinct_values(messages.good(classified_messages(spark, root, ["forceOrder"], distinct=False)))
    return market.liquidation_summary_by_hour(feeds.liquidation_rows(classified))


def funding_rate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Funding rates per ticker and funding period; identical messages count once."""
    classified = market.distinct_values(messages.good(classified_messages(spark, root, ["markPrice"], distinct=False)))
    return market.funding_rate_summary(feeds.funding_rates(classified))


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate notional quantiles of aggregate trades per ticker."""
    trades = feeds.trade_rows(classified_messages(spark, root, ["aggTrade"], distinct=False))
    return market.trade_size_quantiles(trades, read_table(spark, root, "ticker_thresholds"))


def message_lateness_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """How late messages land per feed and ticker."""
    return market.lateness_by_feed(messages.event_times(classified_messages(spark, root)))


def feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and feed-table rows per hourly batch and feed."""
    return market.feed_counts(classified_messages(spark, root))


def count_batches(spark: SparkSession, root: str, n: int = 120) -> DataFrame:
    """Complete batches of ``n`` messages per ticker and feed."""
    return sampling.count_batches(messages.routed(classified_messages(spark, root)), n)


def sample_depth_bucket(spark: SparkSession, root: str, every_seconds: int = 300) -> DataFrame:
    """First depth message per ticker and receive-time bucket."""
    return sampling.sample_depth_bucket(messages.routed(classified_messages(spark, root, ["depth"], distinct=False)),
                                        every_seconds)


def depth_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Breaks in each connection's depth-update chain."""
    return sampling.depth_sequence_gaps(classified_messages(spark, root, ["depth"], distinct=False))


def sample_depth_min_gap(spark: SparkSession, root: str, every_seconds: int = 300) -> DataFrame:
    """Depth messages kept when at least ``every_seconds`` passed since the ticker's last kept one."""
    return sampling.sample_depth_min_gap(messages.routed(classified_messages(spark, root, ["depth"])), every_seconds)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what some of the aggregates above return; tests compare the jobs with it.
# Good messages: one row per landing, valid envelope, '@' in the stream, a known
# ticker; the feed is the first case-sensitive match on the stream token.
GOOD_MESSAGES_SQL = r"""
WITH landed AS (SELECT DISTINCT ON (recv_seq) * FROM market_messages),
env AS (
  SELECT recv_seq, recv_ts, value, json_extract_string(value, '$.stream') AS stream
  FROM landed
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.stream') = 'VARCHAR' AND json_type(value, '$.data') = 'OBJECT'),
routed AS (
  SELECT e.*, upper(split_part(stream, '@', 1)) AS ticker,
         CASE WHEN token LIKE '%depth%' THEN 'depth' WHEN token LIKE '%trade%' THEN 'trade'
              WHEN token LIKE '%aggTrade%' THEN 'aggTrade' WHEN token LIKE '%kline%' THEN 'kline'
              WHEN token LIKE '%forceOrder%' THEN 'forceOrder' WHEN token LIKE '%markPrice%' THEN 'markPrice' END AS feed
  FROM (SELECT *, substr(stream, strpos(stream, '@') + 1) AS token FROM env WHERE strpos(stream, '@') > 0) e),
good AS (SELECT r.* FROM routed r JOIN ticker_thresholds t ON r.ticker = t.ticker),
agg_trades AS (
  SELECT * FROM (
    SELECT recv_seq, ticker,
           CAST(json_extract_string(value, '$.data.p') AS DECIMAL(18,8)) AS price,
           CAST(json_extract_string(value, '$.data.q') AS DECIMAL(18,8)) AS quantity,
           CAST(json_extract_string(value, '$.data.p') AS DOUBLE) * CAST(json_extract_string(value, '$.data.q') AS DOUBLE) AS val_usd,
           CAST(json_extract(value, '$.data.m') AS BOOLEAN) AS maker,
           CAST(json_extract(value, '$.data.T') AS BIGINT) AS trade_ms,
           CAST(json_extract(value, '$.data.a') AS BIGINT) AS agg_trade_id,
           row_number() OVER (PARTITION BY ticker, CAST(json_extract(value, '$.data.a') AS BIGINT) ORDER BY recv_seq) AS k
    FROM good WHERE feed = 'aggTrade') WHERE k = 1)
"""

VWAP_BY_HOUR_SQL = GOOD_MESSAGES_SQL + """
SELECT ticker, to_timestamp((trade_ms // 3600000) * 3600) AS hour_start,
       CASE WHEN sum(quantity) <> 0
            THEN CAST(sum(CAST(CAST(price AS DECIMAL(38,8)) * 100000000 AS HUGEINT)
                              * CAST(CAST(quantity AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) AS DOUBLE)
                 / 1e16 / CAST(sum(quantity) AS DOUBLE) END AS vwap,
       CAST(sum(quantity) AS DOUBLE) AS volume, count(*) AS trades
FROM agg_trades GROUP BY ticker, trade_ms // 3600000
"""

TRADE_FLOW_BY_HOUR_SQL = GOOD_MESSAGES_SQL + """
SELECT ticker, to_timestamp((trade_ms // 3600000) * 3600) AS hour_start,
       coalesce(sum(val_usd) FILTER (WHERE NOT maker), 0) AS buy_usd,
       coalesce(sum(val_usd) FILTER (WHERE maker), 0) AS sell_usd,
       count(*) FILTER (WHERE NOT maker) AS buy_trades, count(*) FILTER (WHERE maker) AS sell_trades,
       CASE WHEN coalesce(sum(val_usd), 0) <> 0
            THEN (coalesce(sum(val_usd) FILTER (WHERE NOT maker), 0) - coalesce(sum(val_usd) FILTER (WHERE maker), 0))
                 / sum(val_usd) END AS imbalance
FROM agg_trades GROUP BY ticker, trade_ms // 3600000
"""

CLOSED_KLINES_SQL = GOOD_MESSAGES_SQL + """
, k AS (
  SELECT recv_seq, ticker, json_extract_string(value, '$.data.k.i') AS interval,
         CAST(json_extract(value, '$.data.k.t') AS BIGINT) AS open_ms, CAST(json_extract(value, '$.data.k.T') AS BIGINT) AS close_ms,
         CAST(json_extract_string(value, '$.data.k.o') AS DOUBLE) AS open, CAST(json_extract_string(value, '$.data.k.h') AS DOUBLE) AS high,
         CAST(json_extract_string(value, '$.data.k.l') AS DOUBLE) AS low, CAST(json_extract_string(value, '$.data.k.c') AS DOUBLE) AS close,
         CAST(json_extract_string(value, '$.data.k.v') AS DOUBLE) AS volume, CAST(json_extract(value, '$.data.k.n') AS BIGINT) AS trade_count,
         CAST(json_extract(value, '$.data.k.x') AS BOOLEAN) AS is_closed, CAST(json_extract(value, '$.data.E') AS BIGINT) AS event_ms
  FROM good WHERE feed = 'kline')
SELECT ticker, interval, make_timestamp(open_ms * 1000) AS open_ts,
       make_timestamp(arg_max(close_ms, (event_ms, recv_seq)) * 1000) AS close_ts,
       arg_max(open, (event_ms, recv_seq)) AS open, arg_max(high, (event_ms, recv_seq)) AS high,
       arg_max(low, (event_ms, recv_seq)) AS low, arg_max(close, (event_ms, recv_seq)) AS close,
       arg_max(volume, (event_ms, recv_seq)) AS volume, arg_max(trade_count, (event_ms, recv_seq)) AS trade_count,
       count(*) AS updates, bool_or(is_closed) AS is_final
FROM k GROUP BY ticker, interval, open_ms
"""

TRADE_CANDLES_SQL = GOOD_MESSAGES_SQL + """
, trades AS (
  SELECT * FROM (
    SELECT recv_seq, ticker,
           CAST(json_extract_string(value, '$.data.p') AS DECIMAL(18,8)) AS price,
           CAST(json_extract_string(value, '$.data.q') AS DECIMAL(18,8)) AS quantity,
           CAST(json_extract_string(value, '$.data.p') AS DOUBLE) * CAST(json_extract_string(value, '$.data.q') AS DOUBLE) AS val_usd,
           CAST(json_extract(value, '$.data.T') AS BIGINT) AS trade_ms,
           CAST(json_extract(value, '$.data.t') AS BIGINT) AS trade_id,
           row_number() OVER (PARTITION BY ticker, CAST(json_extract(value, '$.data.t') AS BIGINT) ORDER BY recv_seq) AS k
    FROM good WHERE feed = 'trade') WHERE k = 1)
SELECT ticker, to_timestamp((trade_ms // 3600000) * 3600) AS hour_start,
       arg_min(price, (trade_ms, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ms, trade_id)) AS close, CAST(sum(quantity) AS DECIMAL(38,8)) AS volume,
       sum(val_usd) AS notional, count(*) AS trades
FROM trades GROUP BY ticker, trade_ms // 3600000
"""

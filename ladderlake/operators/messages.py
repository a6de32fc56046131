"""Landed raw messages: de-duplication, envelope parsing, quarantine and routing.

A landed message is ``value`` (a JSON envelope ``{"stream": "<ticker>@<feed>",
"data": {...}}``) with ``recv_ts``, ``recv_seq`` and ``conn_id``.  The envelope is
parsed once into a VARIANT; fields are read with case-sensitive paths, because
the wire uses keys that differ only by case (``e``/``E``, ``u``/``U`` ...).

Each message is classified once.  The first reason that applies wins:

``null_value``      value is null
``bad_json``        not one JSON object with a string ``stream`` and an object ``data``
``no_feed``         the stream has no ``@``
``unknown_ticker``  the ticker is not in the thresholds table
``bad_field``       a field its feed requires is missing, has another JSON type or does not parse

Good messages are routed by the stream token after the first ``@`` with
case-sensitive substring tests, first match wins (so ``aggTrade`` is not a
``trade``).  Typed fields for each feed are extracted in the same pass and kept
in one struct column per feed, so later operators never re-parse JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.functions.numbers import fits_decimal, ladder_fits, to_double
from ladderlake.functions.times import from_epoch_ms
from ladderlake.functions.wire import field, is_object, parse_json
from ladderlake.operators.joins import broadcast_if_small

# Route tests in order: (substring of the stream token, feed).
ROUTES = [
    ("depth", "depth"),
    ("trade", "trade"),
    ("aggTrade", "aggTrade"),
    ("kline", "kline"),
    ("forceOrder", "forceOrder"),
    ("markPrice", "markPrice"),
]
FEEDS = [feed for _, feed in ROUTES]


def distinct_landed(messages: DataFrame) -> DataFrame:
    """Count each landed row of a table or micro-batch once.

    Rows equal in ``recv_seq`` are copies of one landing, so de-duplicating on the
    sequence alone is exact; the shuffle is keyed on a unique, evenly spread id.
    Re-sent messages (same value, new ``recv_seq``) stay separate.
    """
    return messages.dropDuplicates(["recv_seq"])


def prefilter(messages: DataFrame, feeds: list[str] | None) -> DataFrame:
    """Cheap text filter that keeps a superset of the messages routed to ``feeds``.

    Parsing JSON dominates the cost of the feed jobs, so messages that cannot
    route to a wanted feed are dropped before parsing and before the shuffle.
    """
    if not feeds:
        return messages
    tokens = {tok for tok, feed in ROUTES if feed in feeds}
    cond = None
    for tok in sorted(tokens):
        c = F.instr(F.col("value"), tok) > 0
        cond = c if cond is None else (cond | c)
    return messages.where(cond)


def _get(path: str, dtype: str) -> Column:
    return field("_v", path, dtype)


def _feed_fields() -> dict[str, tuple[Column, Callable[[Column], Column]]]:
    """Per feed: (struct of its typed fields, test that its required fields parsed)."""
    depth = F.struct(
        _get("$.data.E", "bigint").alias("event_ms"),
        _get("$.data.u", "bigint").alias("last_id"),
        _get("$.data.U", "bigint").alias("first_id"),
        _get("$.data.pu", "bigint").alias("prev_id"),
        _get("$.data.b", "array<array<string>>").alias("bids"),
        _get("$.data.a", "array<array<string>>").alias("asks"),
    )
    def depth_ok(d: Column) -> Column:
        return d["event_ms"].isNotNull() & d["last_id"].isNotNull() & ladder_fits(d["bids"]) & ladder_fits(d["asks"])

    def trade_struct(id_key: str) -> Column:
        return F.struct(
            _get("$.data.p", "string").alias("price"),
            _get("$.data.q", "string").alias("qty"),
            _get("$.data.E", "bigint").alias("event_ms"),
            _get("$.data.T", "bigint").alias("trade_ms"),
            _get("$.data.m", "boolean").alias("maker"),
            _get(f"$.data.{id_key}", "bigint").alias("id"),
        )

    def trade_ok(s: Column) -> Column:
        return (
            fits_decimal(s["price"], True) & fits_decimal(s["qty"], True) & s["event_ms"].isNotNull()
            & s["trade_ms"].isNotNull() & s["maker"].isNotNull() & s["id"].isNotNull()
        )

    trade, agg = trade_struct("t"), trade_struct("a")

    kline = F.struct(
        _get("$.data.E", "bigint").alias("event_ms"),
        _get("$.data.k.t", "bigint").alias("open_ms"),
        _get("$.data.k.T", "bigint").alias("close_ms"),
        _get("$.data.k.n", "bigint").alias("trade_count"),
        _get("$.data.k.i", "string").alias("interval"),
        to_double(_get("$.data.k.o", "string")).alias("open"),
        to_double(_get("$.data.k.h", "string")).alias("high"),
        to_double(_get("$.data.k.l", "string")).alias("low"),
        to_double(_get("$.data.k.c", "string")).alias("close"),
        to_double(_get("$.data.k.v", "string")).alias("volume"),
        _get("$.data.k.x", "boolean").alias("is_closed"),
    )
    def kline_ok(k: Column) -> Column:
        ok = None
        for name in ["open_ms", "close_ms", "trade_count", "interval", "open", "high", "low", "close", "volume",
                     "is_closed"]:
            ok = k[name].isNotNull() if ok is None else ok & k[name].isNotNull()
        return ok

    force = F.struct(
        _get("$.data.E", "bigint").alias("event_ms"),
        _get("$.data.o.s", "string").alias("symbol"),
        _get("$.data.o.S", "string").alias("side"),
        _get("$.data.o.o", "string").alias("order_type"),
        _get("$.data.o.f", "string").alias("time_in_force"),
        _get("$.data.o.X", "string").alias("status"),
        to_double(_get("$.data.o.q", "string")).alias("quantity"),
        to_double(_get("$.data.o.p", "string")).alias("price"),
        to_double(_get("$.data.o.ap", "string")).alias("avg_price"),
        to_double(_get("$.data.o.l", "string")).alias("last_filled_qty"),
        to_double(_get("$.data.o.z", "string")).alias("filled_qty"),
        _get("$.data.o.T", "bigint").alias("order_ms"),
    )
    def force_ok(o: Column) -> Column:
        return (
            o["side"].isNotNull() & o["price"].isNotNull() & o["quantity"].isNotNull()
            & o["filled_qty"].isNotNull() & o["order_ms"].isNotNull()
        )

    mark = F.struct(
        _get("$.data.E", "bigint").alias("event_ms"),
        _get("$.data.s", "string").alias("symbol"),
        to_double(_get("$.data.p", "string")).alias("mark_price"),
        to_double(_get("$.data.i", "string")).alias("index_price"),
        to_double(_get("$.data.r", "string")).alias("funding_rate"),
        _get("$.data.T", "bigint").alias("next_funding_ms"),
    )
    def mark_ok(m: Column) -> Column:
        return (
            m["event_ms"].isNotNull() & m["symbol"].isNotNull() & m["mark_price"].isNotNull()
            & m["index_price"].isNotNull() & m["funding_rate"].isNotNull()
        )
    return {
        "depth": (depth, depth_ok),
        "trade": (trade, trade_ok),
        "aggTrade": (agg, trade_ok),
        "kline": (kline, kline_ok),
        "forceOrder": (force, force_ok),
        "markPrice": (mark, mark_ok),
    }


def _settled(**columns: Column) -> Column:
    """Columns that are worked out once for each message, also when a later step filters on them.

    A filter on a plain column is moved down to the scan together with all that the column is made of, so every
    message would be parsed again, once for each place that names it.  Spark doesn't move filters below a generated column.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def route_of(token: Column) -> Column:
    """Feed label of a stream token: first case-sensitive substring match of ``ROUTES``."""
    expr = None
    for tok, feed in ROUTES:
        expr = F.when(token.contains(tok), F.lit(feed)) if expr is None else expr.when(token.contains(tok), F.lit(feed))
    return expr


def classify_messages(messages: DataFrame, thresholds: DataFrame, feeds: list[str] | None = None,
                   distinct: bool = True) -> DataFrame:
    """Parse, route and classify landed messages.

    Returns one row per distinct landed message (restricted to those that could
    route to ``feeds`` when given) with ``recv_seq, recv_ts, conn_id, value,
    stream, ticker, feed, min_val_usd, reason`` (null when good), ``data_E`` and
    ``data_T`` (for event times) and one struct of typed fields per wanted feed.
    """
    wanted = feeds or FEEDS
    df = prefilter(messages, feeds)
    df = df.withColumn("_v", parse_json("value"))
    stream = _get("$.stream", "string")
    envelope_ok = is_object("_v", "$.data") & stream.isNotNull()
    df = df.select(
        "recv_seq", "recv_ts", "conn_id", "value", "_v",
        F.when(envelope_ok, stream).alias("stream"),
        F.isnull(F.col("value")).alias("_null"),
        envelope_ok.alias("_envelope_ok"),
    )
    at = F.instr(F.col("stream"), "@")
    routes = df.select(
        "*",
        F.when(at > 0, F.upper(F.substring_index(F.col("stream"), "@", 1))).alias("_ticker"),
        F.when(at > 0, route_of(F.expr("substring(stream, instr(stream, '@') + 1)"))).alias("_feed"),
    )
    df = routes.select(*df.columns, _settled(ticker=F.col("_ticker"), feed=F.col("_feed")))
    th = broadcast_if_small(thresholds.select("ticker", "min_val_usd"))
    df = df.join(th, "ticker", "left")
    fields = _feed_fields()
    df = df.select(
        "recv_seq", "recv_ts", "conn_id", "value", "stream", "ticker", "feed", "min_val_usd", "_null",
        "_envelope_ok",
        _get("$.data.E", "bigint").alias("data_E"),
        _get("$.data.T", "bigint").alias("data_T"),
        *[F.when(F.col("feed") == f, fields[f][0]).alias(f) for f in wanted],
    )
    field_bad = None
    for f in wanted:
        c = (F.col("feed") == f) & ~F.coalesce(fields[f][1](F.col(f)), F.lit(False))
        field_bad = c if field_bad is None else field_bad | c
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(~F.col("_envelope_ok"), F.lit("bad_json"))
        .when(F.instr(F.col("stream"), "@") == 0, F.lit("no_feed"))
        .when(F.col("min_val_usd").isNull(), F.lit("unknown_ticker"))
        .when(F.coalesce(field_bad, F.lit(False)), F.lit("bad_field"))
    )
    df = df.select("*", _settled(reason=reason))
    out = df.select(
        "recv_seq", "recv_ts", "conn_id", "value", "stream", "ticker", "feed", "min_val_usd",
        "reason", "data_E", "data_T", *wanted,
    )
    # Copies of one landing are identical, so they can be dropped after extraction:
    # the shuffle then carries only the columns a caller keeps, not the raw JSON.
    if distinct:
        out = distinct_landed(out)
    return out


def quarantine(classified: DataFrame) -> DataFrame:
    """The bad messages, one row each: ``recv_seq, recv_ts, reason, value``."""
    return classified.where(F.col("reason").isNotNull()).select("recv_seq", "recv_ts", "reason", "value")


def good(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def routed(classified: DataFrame) -> DataFrame:
    """Good messages with a feed: ``recv_seq, recv_ts, ticker, feed, stream``."""
    return good(classified).where(F.col("feed").isNotNull()).select("recv_seq", "recv_ts", "ticker", "feed", "stream")


def event_times(classified: DataFrame) -> DataFrame:
    """Event time of each routed message: ``E``, else ``T``, else the receive time."""
    g = good(classified).where(F.col("feed").isNotNull())
    event_ts = (
        F.when(F.col("data_E").isNotNull(), from_epoch_ms("data_E"))
        .when(F.col("data_T").isNotNull(), from_epoch_ms("data_T"))
        .otherwise(F.col("recv_ts"))
    )
    source = (
        F.when(F.col("data_E").isNotNull(), F.lit("E"))
        .when(F.col("data_T").isNotNull(), F.lit("T"))
        .otherwise(F.lit("recv"))
    )
    g = g.select("recv_seq", "feed", "ticker", "recv_ts", event_ts.alias("event_ts"), source.alias("time_source"))
    lateness = F.floor((F.unix_micros("recv_ts") - F.unix_micros("event_ts")) / F.lit(1000)).cast("bigint")
    return g.select("recv_seq", "feed", "ticker", "event_ts", "time_source", lateness.alias("lateness_ms"))

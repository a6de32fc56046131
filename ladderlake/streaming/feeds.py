"""Streaming feed ingestion, large-event alerts and one-minute trade candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.operators import feeds, market, messages
from ladderlake.plans.jobs import feed_table_counts, large_events, write_feed_tables
from ladderlake.settings import use_utc
from ladderlake.sources import sinks
from ladderlake.sources.tables import stream_table
from ladderlake.streaming.landed import first_landings, run_batches


def landed_messages(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed message files as a stream (copies are dropped by ``classify_messages``)."""
    use_utc(spark)
    return stream_table(spark, landing, "market_messages", max_files_per_trigger)


def run_feed_stream(spark: SparkSession, landing: str, thresholds: DataFrame, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Ingest landed messages into feed tables until the landed files are used up.

    Every micro-batch writes its outputs under ``epoch=<batch id>``, overwriting
    that folder, so a retried batch replaces its own output and never doubles
    it; the checkpoint records the batch only after the writes returned.  Empty
    micro-batches write nothing.  A message counts however late it lands, and
    copies of earlier landings are left out (see ``streaming.landed``).
    """
    th = thresholds.cache()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new = first_landings(batch, f"{out}/landed", batch_id)
        classified = messages.classify_messages(new, th, distinct=False).persist()  # parsed once for all outputs
        try:
            write_feed_tables(classified, th, f"{out}/epoch={batch_id}")
        finally:
            classified.unpersist()

    run_batches(landed_messages(spark, landing, max_files_per_trigger), write_batch, checkpoint)


def feed_stream_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows written per feed, ticker and hourly batch over all micro-batches of a feed stream."""
    parts = []
    if not sinks.path_exists(spark, out):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("epoch="):
            parts.append(feed_table_counts(spark, f"{out}/{name}"))
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    return allc.groupBy("feed", "ticker", "batch_start").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def run_alert_stream(spark: SparkSession, landing: str, thresholds: DataFrame, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Write large aggregate trades and large liquidations as messages land, each exactly once however late it lands.

    Each micro-batch owns the folder ``epoch=<batch id>`` under ``out/events``; a retry replaces it.
    """
    th = thresholds.cache()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wanted = messages.prefilter(batch, ["aggTrade", "forceOrder"])
        new = first_landings(wanted, f"{out}/landed", batch_id)
        events = large_events(messages.classify_messages(new, th, ["aggTrade", "forceOrder"]), th)
        sinks.write_plain(events, f"{out}/events/epoch={batch_id}")

    run_batches(landed_messages(spark, landing, max_files_per_trigger), write_batch, checkpoint)


def run_candle_stream(spark: SparkSession, landing: str, thresholds: DataFrame, out: str, checkpoint: str,
                      lateness: str = "2 minutes", max_files_per_trigger: int | None = None) -> None:
    """One-minute trade candles in event time; trades later than the watermark are dropped.

    A trade counts once per (ticker, trade id) within the watermark, which also
    drops copies of one landing.  Candles
    are appended when the watermark passes their minute, so each is final.
    """
    classified = messages.classify_messages(landed_messages(spark, landing, max_files_per_trigger), thresholds, ["trade"],
                                     distinct=False)
    trades = feeds.trade_rows(classified).where(F.col("feed") == "trade")
    trades = trades.withWatermark("trade_ts", lateness).dropDuplicatesWithinWatermark(["ticker", "trade_id"])
    candles = market.minute_candles(trades)
    q = (candles.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()

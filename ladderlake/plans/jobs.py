"""Jobs that write tables: feed ingestion, exports, initial and incremental loads.

Every job writes under a fresh run folder inside the shared folder named by
``spark.checkpoint.dir`` (see ``settings.run_dir``) and returns what it wrote,
read back from storage, so the returned rows prove the writes.  Intermediate
results that several outputs share are written once and read back, which cuts
the lineage and lets a lost executor recompute from storage instead of from
the raw input.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ladderlake
from ladderlake.functions.times import floor_time, hour_start
from ladderlake.operators import feeds, history, messages, snapshots, updates
from ladderlake.plans import loads
from ladderlake.plans.book import _TYPED_UPDATES, _read, merge_level_history, update_rows
from ladderlake.plans.feeds import classified_messages
from ladderlake.schemas import BOOK_COLUMNS, LEVEL_KEY
from ladderlake.settings import run_dir, use_utc
from ladderlake.sources import sinks

FEED_OUTPUTS = ["depth", "trade", "agg_trade", "large_trade", "kline", "liquidation", "force_order",
                "large_liquidation", "funding", "quarantine"]


# ---- feed ingestion -----------------------------------------------------------------------------

def feed_tables(classified: DataFrame, thresholds: DataFrame) -> dict[str, DataFrame]:
    """Every feed output of a classified batch, keyed by output name."""
    trades = feeds.trade_rows(classified)
    liq = feeds.liquidation_rows(classified)
    return {
        "depth": feeds.depth_levels(classified),
        "trade": trades.where(F.col("feed") == "trade"),
        "agg_trade": trades.where(F.col("feed") == "aggTrade"),
        "large_trade": feeds.large_trades(trades, thresholds),
        "kline": feeds.kline_rows(classified),
        "liquidation": liq,
        "force_order": feeds.force_order_rows(classified),
        "large_liquidation": feeds.large_liquidations(liq, thresholds),
        "funding": feeds.funding_rates(classified),
        "quarantine": messages.quarantine(classified),
    }


def write_feed_tables(classified: DataFrame, thresholds: DataFrame, out: str, mode: str = "overwrite",
                      concurrent_writes: int = 4) -> None:
    """Write each feed per ticker and hourly receive batch; empty feeds and batches write nothing.

    The feed writes are independent Spark jobs over the same classified input, so a
    few are submitted at once to keep the executors busy while others commit.
    """
    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        tagged = df.withColumn("batch_start", hour_start("recv_ts")).withColumn(
            "writer_version", F.lit(ladderlake.__version__)
        )
        parts = ["batch"] if name == "quarantine" else ["ticker", "batch"]
        sinks.write_partitioned(tagged.withColumn("batch", F.date_format("batch_start", "yyyyMMddHH")),
                                f"{out}/{name}", parts, mode, bounded_values=True)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        list(pool.map(write, feed_tables(classified, thresholds).items()))


def feed_table_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows written per feed, ticker and hourly batch, read back from ``out``."""
    counts = None
    for name in FEED_OUTPUTS:
        df = sinks.read_written(spark, f"{out}/{name}")
        if df is None:
            continue
        # Grouping by the folder columns only lets the scan count rows from file footers.
        ticker = F.lit(None).cast("string") if name == "quarantine" else F.col("ticker")
        c = df.groupBy(ticker.alias("ticker"), F.col("batch").cast("string").alias("batch")).agg(
            F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(name).alias("feed"), "ticker",
                     F.to_timestamp("batch", "yyyyMMddHH").alias("batch_start"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        return spark.createDataFrame([], "feed string, ticker string, batch_start timestamp, row_count bigint")
    return counts


def ingest_feed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land raw messages into typed feed tables and a quarantine; return rows written per output."""
    use_utc(spark)
    run = run_dir(spark, "feed_tables")
    classified = classified_messages(spark, root)
    sinks.write_plain(classified, f"{run}/_classified")
    classified = sinks.read_written(spark, f"{run}/_classified")
    write_feed_tables(classified, _read(spark, root, "ticker_thresholds"), f"{run}/feeds")
    return feed_table_counts(spark, f"{run}/feeds")


# ---- tables kept beside their rejects ------------------------------------------------------------

def store_message_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the bad landed messages with their reasons to ``out`` (a fresh run folder by default) and return them."""
    out = out or run_dir(spark, "message_quarantine")
    bad = messages.quarantine(classified_messages(spark, root))
    sinks.write_plain(bad, out)
    return sinks.read_written(spark, out, like=bad)


def store_update_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Return the typed rows of the landed update files; write those without a type to ``out`` with their reasons."""
    files = _read(spark, root, "depth_files")
    sinks.write_plain(updates.update_quarantine(files), out or run_dir(spark, "update_quarantine"))
    return updates.normalized_update_rows(files)


def append_snapshot_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the levels of every valid snapshot to the series in ``out`` and return the whole series.

    Snapshots that the series already holds are not added again.  Invalid ones go to
    ``out``/quarantine, which holds those of the latest run.
    """
    out = out or run_dir(spark, "snapshot_series")
    parsed = snapshots.parse_snapshots(_read(spark, root, "book_snapshots"))
    sinks.write_plain(snapshots.snapshot_quarantine(parsed), f"{out}/quarantine")
    levels = snapshots.snapshot_levels(snapshots.valid_snapshots(parsed))
    stored = sinks.read_written(spark, f"{out}/levels", like=levels)
    known = stored.select(*snapshots.SNAPSHOT_KEY).distinct()
    sinks.write_plain(levels.join(known, snapshots.SNAPSHOT_KEY, "left_anti").select(*levels.columns),
                      f"{out}/levels", "append")
    return sinks.read_written(spark, f"{out}/levels", like=levels)


# ---- large events -------------------------------------------------------------------------------

def large_events(classified: DataFrame, thresholds: DataFrame, window_seconds: int = 7200) -> DataFrame:
    """Large trades and large liquidations in one shape, with their receive window."""
    trades = feeds.large_trades(feeds.trade_rows(classified), thresholds).select(
        F.lit("trade").alias("kind"), "recv_seq", "recv_ts", "ticker", "side", F.col("price").cast("double"),
        "val_usd", "event_ts",
    )
    liq = feeds.large_liquidations(feeds.liquidation_rows(classified), thresholds).select(
        F.lit("liquidation").alias("kind"), "recv_seq", "recv_ts", "ticker", "side", "price", "val_usd", "event_ts",
    )
    both = trades.unionByName(liq)
    return both.select("kind", "recv_seq", floor_time("recv_ts", window_seconds).alias("window_start"), "ticker",
                       "side", "price", "val_usd", "event_ts")


def large_event_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export large trades and liquidations per 120-minute receive window and kind."""
    use_utc(spark)
    run = run_dir(spark, "large_events")
    classified = classified_messages(spark, root, ["aggTrade", "forceOrder"])
    ev = large_events(classified, _read(spark, root, "ticker_thresholds"))
    sinks.write_partitioned(ev.withColumn("window", F.date_format("window_start", "yyyyMMddHHmm")), run,
                            ["kind", "window"], bounded_values=True)
    return sinks.read_written(spark, run, like=ev).select("kind", "recv_seq", "window_start", "ticker", "side", "price",
                                                  "val_usd", "event_ts")


# ---- initial load -------------------------------------------------------------------------------

def seed_book_and_history(spark: SparkSession, root: str) -> DataFrame:
    """Initial load: store each ticker's first valid snapshot as the book and as open versions."""
    use_utc(spark)
    run = run_dir(spark, "seed")
    parsed = snapshots.parse_snapshots(_read(spark, root, "book_snapshots"))
    sinks.write_plain(snapshots.snapshot_quarantine(parsed), f"{run}/quarantine")
    book = snapshots.seed_book(snapshots.valid_snapshots(parsed))
    sinks.write_plain(book, f"{run}/book")
    book = sinks.read_written(spark, f"{run}/book")
    sinks.write_history(snapshots.seed_history(book), f"{run}/history", "overwrite")
    return sinks.read_history(spark, f"{run}/history")


def store_and_reload_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write book (replace) and history (append, by start date), read both back and check counts."""
    use_utc(spark)
    run = run_dir(spark, "store")
    book, hist = _read(spark, root, "book_levels"), _read(spark, root, "level_history")
    sinks.write_plain(book, f"{run}/book", "overwrite")
    sinks.write_history(hist, f"{run}/history", "append")
    book_back, hist_back = sinks.read_written(spark, f"{run}/book"), sinks.read_history(spark, f"{run}/history")
    for name, a, b in (("book", book, book_back), ("history", hist, hist_back)):
        if a.count() != b.count():
            raise RuntimeError(f"{name} read back with a different row count")
    return hist_back


def export_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export flattened snapshots as CSV with a header, one file set per ticker and snapshot."""
    use_utc(spark)
    run = run_dir(spark, "snapshot_csv")
    levels = snapshots.snapshot_levels(snapshots.valid_snapshots(
        snapshots.parse_snapshots(_read(spark, root, "book_snapshots"))))
    out = levels.select(
        "ticker", "side", "price_text", "quantity_text", F.col("last_update_id").cast("string").alias("last_update_id"),
        F.date_format("snapshot_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("snapshot_ts"),
    )
    sinks.write_csv(out, run, ["ticker", "last_update_id"])
    back = sinks.read_csv(spark, run, out.columns)
    return back.select("ticker", "side", "price_text", "quantity_text",
                       F.col("last_update_id").cast("bigint").alias("last_update_id"), "snapshot_ts")


def export_tables_to_database(spark: SparkSession, root: str, url: str, properties: dict | None = None,
                              book_table: str = "l2_book", history_table: str = "l2_history") -> DataFrame:
    """Bulk-load book and history into relational tables through JDBC.

    The target tables carry primary keys (ticker, side, price) and (ticker, side,
    price, last_update_id), so rows that repeat a key are held back and
    returned instead of failing the load.  The database is the caller's.
    """
    use_utc(spark)
    book, hist = _read(spark, root, "book_levels"), _read(spark, root, "level_history")
    book_ok, book_bad = _split_key_repeats(book, LEVEL_KEY)
    hist_ok, hist_bad = _split_key_repeats(hist, LEVEL_KEY + ["last_update_id"])
    props = dict(properties or {})
    book_ok.write.jdbc(url, book_table, mode="append", properties=props)
    hist_ok.write.jdbc(url, history_table, mode="append", properties=props)
    return book_bad.select(F.lit(book_table).alias("table_name"), *BOOK_COLUMNS).unionByName(
        hist_bad.select(F.lit(history_table).alias("table_name"), *BOOK_COLUMNS)
    )


def _split_key_repeats(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    j = df.join(counts, key)
    return j.where(F.col("_n") == 1).drop("_n"), j.where(F.col("_n") > 1).drop("_n")


# ---- incremental load ---------------------------------------------------------------------------

def load_update_files(spark: SparkSession, root: str, out: str | None = None,
                      previous: str | None = None) -> DataFrame:
    """Incremental load of the update files, in name order, into the stored book and history; returns the history.

    The load leaves its state in the folder ``out`` (a fresh run folder by default).  With ``previous``, the ``out`` of
    an earlier load, it goes on from there and takes only files that are not loaded yet (see ``plans.loads``).
    """
    out = out or run_dir(use_utc(spark), "update_load")
    loads.load_files(spark, _read(spark, root, "depth_files"), out, previous,
                     _read(spark, root, "book_levels"), _read(spark, root, "level_history"))
    return loads.loaded_history(spark, out)


def incremental_vs_batch_history_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows where file-by-file loading and a one-batch merge of the same files disagree (bag difference)."""
    return bag_difference(load_update_files(spark, root), merge_level_history(spark, root), "incremental_only", "batch_only")


def bag_difference(left: DataFrame, right: DataFrame, left_only: str, right_only: str) -> DataFrame:
    """Rows that one side has more often than the other, as often as it has them more, with ``origin`` naming that side.

    Each side is read once, and its rows are dealt out once.
    """
    both = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    more = both.repartition(*left.columns).groupBy(*left.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    origin = F.when(F.col("_n") > 0, left_only).otherwise(right_only)
    return more.select(*left.columns, origin.alias("origin"), F.explode(F.sequence(F.lit(1), F.abs("_n").cast("int"))).alias("_copy")).drop("_copy")


def backfill_late_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the stored history with all update files inserted where they belong, late ones included.

    The incremental load leaves out updates that arrive after later ones; this job corrects the history from time to time.
    """
    out = out or run_dir(use_utc(spark), "backfill")
    corrected = history.backfill_history(_read(spark, root, "level_history"), update_rows(spark, root))
    sinks.write_history(corrected, out, "overwrite", notes=("source",))
    return sinks.read_history(spark, out, notes=("source",)).select(
        *LEVEL_KEY, "quantity", "last_update_id", "source", "scd_from_date", "scd_to_date")


# Reference SQL (DuckDB, tables registered as views under their names); tests compare the job above with it.
BACKFILL_LATE_UPDATES_SQL = _TYPED_UPDATES + """
, upd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, side, price, last_update_id
                                 ORDER BY file_name, recv_ts, quantity, price_text, quantity_text) AS k
    FROM typed WHERE starts_with(file_name, 'l2_' || ticker || '_') AND ends_with(file_name, '.feather'))
  WHERE k = 1),
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, side, price, last_update_id
                                 ORDER BY recv_ts DESC, quantity DESC, scd_from_date DESC) AS k
    FROM level_history) WHERE k = 1),
chain AS (
  SELECT ticker, side, price, quantity, last_update_id, 'stored' AS source, scd_from_date FROM stored
  UNION ALL
  SELECT ticker, side, price, quantity, last_update_id, 'update', event_ts FROM upd u
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.ticker = u.ticker AND s.side = u.side AND s.price = u.price
                    AND (s.last_update_id = u.last_update_id OR (s.event_ts IS NULL AND s.last_update_id > u.last_update_id)))),
marked AS (SELECT *, lag(quantity) OVER (PARTITION BY ticker, side, price ORDER BY last_update_id) AS before FROM chain)
SELECT ticker, side, price, quantity, last_update_id, source, scd_from_date,
       coalesce(lead(scd_from_date) OVER (PARTITION BY ticker, side, price ORDER BY last_update_id),
                CAST(make_timestamp(253402300799999999) AS TIMESTAMPTZ)) AS scd_to_date
FROM marked WHERE before IS NULL OR quantity <> before
"""

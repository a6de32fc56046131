"""Book and history jobs over update files, snapshots and the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake.operators import book as book_ops
from ladderlake.operators import feeds, history, minutes, resync, snapshots, updates
from ladderlake.plans.feeds import classified_messages
from ladderlake.schemas import BOOK_COLUMNS, HISTORY_COLUMNS, LEVEL_KEY
from ladderlake.settings import use_utc
from ladderlake.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


# ---- update files -------------------------------------------------------------------------------

def normalized_update_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the landed update files."""
    return updates.normalized_update_rows(_read(spark, root, "depth_files"))


def receive_times(spark: SparkSession, root: str) -> DataFrame:
    """Receive stamps parsed and rounded to the second."""
    return updates.receive_times(_read(spark, root, "depth_files"))


def local_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event times with New York and Berlin wall-clock text."""
    return updates.local_event_times(_read(spark, root, "depth_files"))


def split_sides(spark: SparkSession, root: str) -> DataFrame:
    """Ask and bid row counts per file, with the rows neither side took."""
    return updates.split_sides(_read(spark, root, "depth_files"))


def dedupe_update_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct update rows per file with copies and a re-sent flag."""
    return updates.dedupe_update_rows(_read(spark, root, "depth_files"))


def update_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Update files per ticker in load order."""
    return updates.update_file_manifest(_read(spark, root, "depth_files"))


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    """The update rows that book and history maintenance apply."""
    return updates.update_rows(_read(spark, root, "depth_files"))


# ---- snapshots ----------------------------------------------------------------------------------

def valid_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.valid_snapshots(snapshots.parse_snapshots(_read(spark, root, "book_snapshots")))


def snapshot_levels(spark: SparkSession, root: str) -> DataFrame:
    """One row per level of every valid snapshot."""
    return snapshots.snapshot_levels(valid_snapshots(spark, root))


def seed_book(spark: SparkSession, root: str) -> DataFrame:
    """The book seeded from each ticker's first valid snapshot."""
    return snapshots.seed_book(valid_snapshots(spark, root))


def seed_history(spark: SparkSession, root: str) -> DataFrame:
    """One open version per level of each ticker's first valid snapshot."""
    return snapshots.seed_history(seed_book(spark, root))


def snapshot_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Best quotes and depth of every valid snapshot."""
    return snapshots.snapshot_spreads(valid_snapshots(spark, root))


def snapshot_times_localized(spark: SparkSession, root: str) -> DataFrame:
    """Fetch instants with zone-labelled New York stamps."""
    return snapshots.snapshot_times_localized(_read(spark, root, "book_snapshots"))


# ---- book ---------------------------------------------------------------------------------------

def upsert_book(spark: SparkSession, root: str, skip_stale: bool = False) -> DataFrame:
    """The stored book with every update file applied."""
    return book_ops.upsert_book(_read(spark, root, "book_levels"), update_rows(spark, root), skip_stale)


def top_of_book(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Best ``n`` non-empty levels per ticker and side of the stored book."""
    return book_ops.top_of_book(_read(spark, root, "book_levels"), n)


def book_as_of(spark: SparkSession, root: str, at: datetime | str | None = None,
               drop_empty: bool = False) -> DataFrame:
    """The book at instant ``at`` from the stored history (default: the latest version start)."""
    h = _read(spark, root, "level_history")
    if at is None:
        # as a number: a local datetime would depend on the time zone of the machine
        at = F.timestamp_micros(F.lit(h.agg(F.unix_micros(F.max("scd_from_date"))).first()[0]))
    return book_ops.book_as_of(h, at, drop_empty)


def depth_feed_updates(spark: SparkSession, root: str) -> DataFrame:
    """Depth feed rows as update rows: one row per level and id, the earliest landed."""
    levels = feeds.depth_levels(classified_messages(spark, root, ["depth"], distinct=False))
    w = Window.partitionBy("ticker", "side", "price", "last_update_id").orderBy("recv_seq", "level_no")
    return levels.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")


def book_from_depth_feed(spark: SparkSession, root: str) -> DataFrame:
    """The book after applying the whole depth feed to each ticker's first snapshot."""
    levels = feeds.depth_levels(classified_messages(spark, root, ["depth"], distinct=False))
    return book_ops.book_from_feed(seed_book(spark, root), levels)


# ---- history ------------------------------------------------------------------------------------

def merge_level_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with all update files merged as one batch."""
    return history.merge_history(_read(spark, root, "level_history"), update_rows(spark, root))


def _merged(spark: SparkSession, root: str) -> DataFrame:
    seeds, _ = history.choose_open_seeds(_read(spark, root, "level_history"))
    return history.merge_batch(seeds, update_rows(spark, root))


def close_versions(spark: SparkSession, root: str) -> DataFrame:
    """Stored open versions that the batch of update files closes, with their new end."""
    return history.closed_versions(_merged(spark, root)).select(*HISTORY_COLUMNS)


def new_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions that the batch of update files opens."""
    return history.opened_versions(_merged(spark, root)).select(*HISTORY_COLUMNS)


def merge_stats(spark: SparkSession, root: str) -> DataFrame:
    """Versions opened and closed per ticker, side and update id by the batch merge."""
    return history.merge_counts(_merged(spark, root))


def build_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version rebuilt from the first snapshots and all update files."""
    return history.build_history(seed_history(spark, root), update_rows(spark, root))


def history_from_depth_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every version built from the first snapshots and the depth feed."""
    ups = depth_feed_updates(spark, root).select(*BOOK_COLUMNS)
    return history.build_history(seed_history(spark, root), ups)


def resync_book_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version built from the depth feed, with levels corrected, added and emptied by every later snapshot."""
    levels = feeds.depth_levels(classified_messages(spark, root, ["depth"], distinct=False))
    return resync.resync_history(levels, valid_snapshots(spark, root))


def stale_updates(spark: SparkSession, root: str) -> DataFrame:
    """Update rows whose id is not above their level's open stored version."""
    seeds, _ = history.choose_open_seeds(_read(spark, root, "level_history"))
    open_ids = seeds.select(*LEVEL_KEY, F.col("last_update_id").alias("open_update_id"))
    j = update_rows(spark, root).join(open_ids, LEVEL_KEY, "inner")
    return j.where(F.col("last_update_id") <= F.col("open_update_id")).select(
        "file_name", "ticker", "side", "price", "last_update_id", "open_update_id", "quantity"
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what some of the jobs above return; tests compare the jobs with it.
TOP_OF_BOOK_SQL = """
WITH lv AS (
  SELECT * FROM (SELECT ticker, side, price, quantity, last_update_id,
                        row_number() OVER (PARTITION BY ticker, side, price
                                           ORDER BY last_update_id DESC, recv_ts DESC) AS rn
                 FROM book_levels) WHERE rn = 1 AND quantity > 0)
SELECT ticker, side, CAST(pos AS INTEGER) AS rank, price, quantity, last_update_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, side
                               ORDER BY CASE WHEN side = 'BID' THEN -price ELSE price END) AS pos
  FROM lv) WHERE pos <= 20
"""

SPLIT_SIDES_SQL = """
WITH f AS (
  SELECT file_name,
         count(*) FILTER (WHERE upper(side) = 'ASK') AS ask_rows,
         count(*) FILTER (WHERE upper(side) = 'BID') AS bid_rows,
         count(*) FILTER (WHERE side IS NULL OR upper(side) NOT IN ('ASK', 'BID')) AS dropped_count
  FROM depth_files GROUP BY file_name)
SELECT file_name, 'ASK' AS side_norm, ask_rows AS row_count, dropped_count FROM f WHERE ask_rows > 0
UNION ALL
SELECT file_name, 'BID' AS side_norm, bid_rows AS row_count, dropped_count FROM f WHERE bid_rows > 0
"""

UPDATE_FILE_MANIFEST_SQL = """
WITH f AS (
  SELECT ticker, file_name, count(*) AS row_count, min(last_update_id) AS min_update_id,
         max(last_update_id) AS max_update_id
  FROM depth_files
  WHERE starts_with(file_name, 'l2_' || ticker || '_') AND ends_with(file_name, '.feather')
  GROUP BY ticker, file_name)
SELECT ticker, file_name, CAST(row_number() OVER w AS INTEGER) AS load_order, row_count, min_update_id,
       max_update_id,
       coalesce(min_update_id < max(max_update_id) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                false) AS late
FROM f WINDOW w AS (PARTITION BY ticker ORDER BY file_name)
"""


def book_snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Levels where a later exchange snapshot disagrees with the book maintained from the depth feed.

    For every valid snapshot but each ticker's seed, each listed level is looked
    up as of the snapshot's update id in the history built from the depth feed
    (the version with the greatest id not above it).  The lookup is an ordered
    as-of per level, split into chunks so a hot level is not one task.
    """
    from ladderlake.operators.sequence import with_last_reference

    valid = valid_snapshots(spark, root)
    seeds = snapshots.seed_snapshots(valid).select("ticker", F.col("last_update_id").alias("_seed_id")).distinct()
    later = valid.join(seeds, "ticker").where(F.col("last_update_id") != F.col("_seed_id")).drop("_seed_id")
    levels = snapshots.snapshot_levels(later)
    w = Window.partitionBy("ticker", "last_update_id", "side", "price").orderBy("snapshot_ts", "level_no")
    levels = levels.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    probes = levels.select(*LEVEL_KEY, "last_update_id", F.col("quantity").alias("snapshot_quantity"),
                           F.lit(1).alias("_rank"), F.lit(None).cast("decimal(18,8)").alias("_vq"))
    versions = history_from_depth_feed(spark, root).select(
        *LEVEL_KEY, "last_update_id", F.lit(None).cast("decimal(18,8)").alias("snapshot_quantity"),
        F.lit(0).alias("_rank"), F.col("quantity").alias("_vq"))
    both = probes.unionByName(versions)
    looked = with_last_reference(both, LEVEL_KEY, ["last_update_id", "_rank"], F.col("_rank") == 0,
                                 ["last_update_id", "_vq"], F.col("last_update_id"))
    p = looked.where(F.col("_rank") == 1)
    diff = p.where(F.col("_no_ref") | (F.col("_ref._vq") != F.col("snapshot_quantity")))
    return diff.select(
        "ticker", F.col("last_update_id").alias("snapshot_update_id"), "side", "price", "snapshot_quantity",
        F.when(~F.col("_no_ref"), F.col("_ref._vq")).alias("book_quantity"),
        F.when(~F.col("_no_ref"), F.col("_ref.last_update_id")).alias("book_update_id"),
    )


def best_quotes_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Best bid, best ask and spread of each ticker at every minute of the stored history."""
    return minutes.best_quotes_by_minute(_read(spark, root, "level_history"))


def book_depth_by_minute(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Summed quantity of the ``n`` best levels per side, ticker and minute, from the stored history."""
    return minutes.book_depth_by_minute(_read(spark, root, "level_history"), n)


def market_order_cost(spark: SparkSession, root: str) -> DataFrame:
    """What an order of the ticker's large-trade size would have paid or got at every minute of the stored history."""
    return minutes.market_order_cost(_read(spark, root, "level_history"), _read(spark, root, "ticker_thresholds"))


LOCAL_EVENT_TIMES_SQL = """
SELECT event_ms, make_timestamp(event_ms * 1000) AS event_ts,
       strftime(timezone('America/New_York', CAST(make_timestamp(event_ms * 1000) AS TIMESTAMPTZ)),
                '%Y-%m-%d %H:%M:%S.%f') AS ts_e_est,
       strftime(timezone('Europe/Berlin', CAST(make_timestamp(event_ms * 1000) AS TIMESTAMPTZ)),
                '%Y-%m-%d %H:%M:%S.%f') AS ts_e_cet
FROM (SELECT DISTINCT event_ms FROM depth_files WHERE event_ms IS NOT NULL)
"""

RECEIVE_TIMES_SQL = r"""
WITH s AS (SELECT DISTINCT recv_stamp, split_part(recv_stamp, '|', 1) AS body FROM depth_files),
t AS (
  SELECT recv_stamp,
         CASE WHEN regexp_full_match(body, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
                THEN strptime(body, '%Y-%m-%d %H:%M:%S.%f')
              WHEN regexp_full_match(body, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}')
                THEN strptime(replace(body, ',', '.') || '000', '%Y-%m-%d %H:%M:%S.%f')
         END AS local_ts
  FROM s)
SELECT recv_stamp, timezone('America/New_York', local_ts) AS recv_ts_exact,
       to_timestamp(CAST(round_even(epoch_us(timezone('America/New_York', local_ts)) / 1000000.0, 0) AS BIGINT))
         AS recv_ts
FROM t
"""

# Typed update rows: shared by the reference SQL of the update-file jobs.
_TYPED_UPDATES = r"""
WITH t AS (
  SELECT *, split_part(recv_stamp, '|', 1) AS body FROM depth_files
  WHERE upper(side) IN ('ASK', 'BID')
    AND regexp_full_match(price, '0*[0-9]{1,10}(\.[0-9]{1,8}0*)?')
    AND regexp_full_match(quantity, '0*[0-9]{1,10}(\.[0-9]{1,8}0*)?')),
l AS (
  SELECT *,
         CASE WHEN regexp_full_match(body, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
                THEN strptime(body, '%Y-%m-%d %H:%M:%S.%f')
              WHEN regexp_full_match(body, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}')
                THEN strptime(replace(body, ',', '.') || '000', '%Y-%m-%d %H:%M:%S.%f')
         END AS local_ts
  FROM t),
r AS (
  SELECT *, to_timestamp(CAST(round_even(epoch_us(timezone('America/New_York', local_ts)) / 1000000.0, 0) AS BIGINT))
              AS recv_ts_r
  FROM l),
typed AS (
  SELECT file_name, ticker, upper(side) AS side, price AS price_text, quantity AS quantity_text,
         CAST(price AS DECIMAL(18,8)) AS price, CAST(quantity AS DECIMAL(18,8)) AS quantity, last_update_id,
         recv_ts_r AS recv_ts, coalesce(make_timestamp(event_ms * 1000), recv_ts_r) AS event_ts
  FROM r)
"""

NORMALIZED_UPDATE_ROWS_SQL = _TYPED_UPDATES + """
SELECT * FROM typed
"""

LEVEL_UPDATE_COUNTS_SQL = _TYPED_UPDATES + """
, upd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, side, price, last_update_id
                                 ORDER BY file_name, recv_ts, quantity, price_text, quantity_text) AS k
    FROM typed WHERE starts_with(file_name, 'l2_' || ticker || '_') AND ends_with(file_name, '.feather'))
  WHERE k = 1),
lv AS (
  SELECT ticker, side, price, count(*) AS updates, count(*) FILTER (WHERE quantity = 0) AS zero_updates,
         min(last_update_id) AS first_update_id, max(last_update_id) AS last_update_id
  FROM upd GROUP BY ticker, side, price)
SELECT ticker, side, price, updates, zero_updates, first_update_id, last_update_id,
       updates / sum(updates) OVER (PARTITION BY ticker) AS share
FROM lv
"""

UPSERT_BOOK_SQL = _TYPED_UPDATES + """
, upd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, side, price, last_update_id
                                 ORDER BY file_name, recv_ts, quantity, price_text, quantity_text) AS k
    FROM typed WHERE starts_with(file_name, 'l2_' || ticker || '_') AND ends_with(file_name, '.feather'))
  WHERE k = 1),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, side, price ORDER BY file_name DESC, last_update_id DESC) AS rn
    FROM upd) WHERE rn = 1)
SELECT ticker, side, price_text, quantity_text, price, quantity, recv_ts, event_ts, last_update_id FROM last
UNION ALL
SELECT b.ticker, b.side, b.price_text, b.quantity_text, b.price, b.quantity, b.recv_ts, b.event_ts, b.last_update_id
FROM book_levels b
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.ticker = b.ticker AND l.side = b.side AND l.price = b.price)
"""

MERGE_LEVEL_HISTORY_SQL = _TYPED_UPDATES + """
, upd AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, side, price, last_update_id
                                 ORDER BY file_name, recv_ts, quantity, price_text, quantity_text) AS k
    FROM typed WHERE starts_with(file_name, 'l2_' || ticker || '_') AND ends_with(file_name, '.feather'))
  WHERE k = 1),
opened AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, side, price
                               ORDER BY last_update_id DESC, recv_ts DESC, scd_from_date DESC, quantity_text, price_text) AS rk
  FROM level_history WHERE epoch_us(scd_to_date) = 253402300799999999),
seeds AS (SELECT * EXCLUDE (rk) FROM opened WHERE rk = 1),
rest AS (
  SELECT * EXCLUDE (rk) FROM opened WHERE rk > 1
  UNION ALL SELECT * FROM level_history WHERE epoch_us(scd_to_date) <> 253402300799999999),
chain AS (
  SELECT ticker, side, price_text, quantity_text, price, quantity, recv_ts, event_ts, last_update_id, scd_from_date
  FROM seeds
  UNION ALL
  SELECT u.ticker, u.side, u.price_text, u.quantity_text, u.price, u.quantity, u.recv_ts, u.event_ts, u.last_update_id,
         u.event_ts
  FROM upd u LEFT JOIN seeds s ON u.ticker = s.ticker AND u.side = s.side AND u.price = s.price
  WHERE s.ticker IS NULL OR u.last_update_id > s.last_update_id),
k AS (SELECT *, lag(quantity) OVER (PARTITION BY ticker, side, price ORDER BY last_update_id) AS prev_q FROM chain),
kept AS (SELECT * FROM k WHERE prev_q IS NULL OR quantity <> prev_q),
v AS (SELECT *, lead(scd_from_date) OVER (PARTITION BY ticker, side, price ORDER BY last_update_id) AS nxt FROM kept)
SELECT ticker, side, price_text, quantity_text, price, quantity, recv_ts, event_ts, last_update_id, scd_from_date,
       coalesce(nxt, CAST(make_timestamp(253402300799999999) AS TIMESTAMPTZ)) AS scd_to_date
FROM v
UNION ALL
SELECT ticker, side, price_text, quantity_text, price, quantity, recv_ts, event_ts, last_update_id, scd_from_date,
       scd_to_date FROM rest
"""

# The history rule as plain windows with a seed flag: the basis of the close and open listings.
_MERGE_CHAIN = _TYPED_UPDATES + """
, upd AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, side, price, last_update_id
                                 ORDER BY file_name, recv_ts, quantity, price_text, quantity_text) AS k
    FROM typed WHERE starts_with(file_name, 'l2_' || ticker || '_') AND ends_with(file_name, '.feather'))
  WHERE k = 1),
opened AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, side, price
                               ORDER BY last_update_id DESC, recv_ts DESC, scd_from_date DESC, quantity_text, price_text) AS rk
  FROM level_history WHERE epoch_us(scd_to_date) = 253402300799999999),
seeds AS (SELECT * EXCLUDE (rk) FROM opened WHERE rk = 1),
chain AS (
  SELECT ticker, side, price_text, quantity_text, price, quantity, recv_ts, event_ts, last_update_id, scd_from_date,
         true AS is_seed
  FROM seeds
  UNION ALL
  SELECT u.ticker, u.side, u.price_text, u.quantity_text, u.price, u.quantity, u.recv_ts, u.event_ts, u.last_update_id,
         u.event_ts, false
  FROM upd u LEFT JOIN seeds s ON u.ticker = s.ticker AND u.side = s.side AND u.price = s.price
  WHERE s.ticker IS NULL OR u.last_update_id > s.last_update_id),
k AS (SELECT *, lag(quantity) OVER (PARTITION BY ticker, side, price ORDER BY last_update_id) AS prev_q FROM chain),
kept AS (SELECT * FROM k WHERE prev_q IS NULL OR quantity <> prev_q),
v AS (SELECT *, lead(scd_from_date) OVER (PARTITION BY ticker, side, price ORDER BY last_update_id) AS nxt FROM kept)
"""

CLOSE_VERSIONS_SQL = _MERGE_CHAIN + """
SELECT ticker, side, price_text, quantity_text, price, quantity, recv_ts, event_ts, last_update_id, scd_from_date,
       nxt AS scd_to_date
FROM v WHERE is_seed AND nxt IS NOT NULL
"""

NEW_VERSIONS_SQL = _MERGE_CHAIN + """
SELECT ticker, side, price_text, quantity_text, price, quantity, recv_ts, event_ts, last_update_id, scd_from_date,
       coalesce(nxt, CAST(make_timestamp(253402300799999999) AS TIMESTAMPTZ)) AS scd_to_date
FROM v WHERE NOT is_seed
"""

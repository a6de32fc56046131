"""Book and history maintenance as a restartable stream of landed update files.

State lives in a folder with one sub-folder per committed micro-batch:

``book/epoch=N``    the full current book after batch N
``open/epoch=N``    one open version per level after batch N
``closed/epoch=N``  versions that batch N closed (append-only history)
``_staged/epoch=N`` the update rows that batch N applied; later batches skip them when they are sent again
``log/epoch=N``     versions opened and closed per file of batch N
``_commits/epoch=N`` written last: batch N is published

Epoch -1 holds the stored tables the stream starts from.  A batch reads the
last published epoch before it and writes its own folders with overwrite, so a
retried batch produces the same folders again and changes nothing.  Nothing is
ever written into a folder the same batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ladderlake
from ladderlake.operators import book as book_ops
from ladderlake.operators import history, updates
from ladderlake.schemas import BOOK_COLUMNS, HISTORY_COLUMNS, LEVEL_KEY
from ladderlake.settings import open_end, use_utc
from ladderlake.sources import sinks
from ladderlake.sources.tables import stream_table


def _epochs(spark: SparkSession, state: str) -> list[int]:
    path = f"{state}/_commits"
    if not sinks.path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p)
                  if s.getPath().getName().startswith("epoch="))


def _commit(spark: SparkSession, state: str, epoch: int) -> None:
    spark.range(1).select(F.lit(epoch).alias("epoch"), F.current_timestamp().alias("committed_at")).write.mode(
        "overwrite").parquet(f"{state}/_commits/epoch={epoch}")


def init_state(spark: SparkSession, state: str, book: DataFrame, stored_history: DataFrame) -> None:
    """Publish the starting book and history as epoch -1 (once; later calls do nothing)."""
    if -1 in _epochs(spark, state):
        return
    seeds, rest = history.choose_open_seeds(stored_history)
    sinks.write_plain(book.select(*BOOK_COLUMNS), f"{state}/book/epoch=-1")
    sinks.write_plain(seeds.select(*HISTORY_COLUMNS), f"{state}/open/epoch=-1")
    sinks.write_plain(rest.select(*HISTORY_COLUMNS), f"{state}/closed/epoch=-1")
    _commit(spark, state, -1)


def merge_into_state(spark: SparkSession, state: str, files: DataFrame, epoch: int) -> None:
    """Merge one batch of landed update-file rows into the state as ``epoch``."""
    before = [e for e in _epochs(spark, state) if e < epoch]
    prev = before[-1]
    book = spark.read.parquet(f"{state}/book/epoch={prev}")
    current = spark.read.parquet(f"{state}/open/epoch={prev}")
    rows = _not_applied(spark, state, before, files, updates.update_rows(files))
    sinks.write_plain(rows, f"{state}/_staged/epoch={epoch}")
    rows = spark.read.parquet(f"{state}/_staged/epoch={epoch}")
    touched = rows.select(*LEVEL_KEY).distinct()
    merged = history.merge_batch(current.join(touched, LEVEL_KEY, "left_semi"), rows.select(*BOOK_COLUMNS),
                                 stored_input=True)
    sinks.write_plain(merged, f"{state}/_merged/epoch={epoch}")
    merged = spark.read.parquet(f"{state}/_merged/epoch={epoch}")
    is_open = F.col("scd_to_date") == open_end()
    untouched = current.join(touched, LEVEL_KEY, "left_anti").select(*HISTORY_COLUMNS)
    sinks.write_plain(merged.where(~is_open).select(*HISTORY_COLUMNS), f"{state}/closed/epoch={epoch}")
    sinks.write_plain(untouched.unionByName(merged.where(is_open).select(*HISTORY_COLUMNS)),
                      f"{state}/open/epoch={epoch}")
    sinks.write_plain(book_ops.upsert_book(book, rows), f"{state}/book/epoch={epoch}")
    log = rows.groupBy("ticker", "file_name").agg(F.count(F.lit(1)).alias("rows")).select(
        F.current_timestamp().alias("ts"), F.lit("INFO").alias("level"), F.lit(ladderlake.__version__).alias("version"),
        F.format_string("Merged %d update rows (%s) %s in batch %d", "rows", "ticker", "file_name", F.lit(epoch))
        .alias("message"))
    sinks.write_plain(log, f"{state}/log/epoch={epoch}")
    _commit(spark, state, epoch)


def _not_applied(spark: SparkSession, state: str, before: list[int], files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose level and update id came in no earlier micro-batch: a re-sent one changes nothing.

    Of the earlier rows only those within the batch's range of ids are read.
    """
    staged = [path for e in before if sinks.path_exists(spark, path := f"{state}/_staged/epoch={e}")]
    if not staged:
        return rows
    low, high = files.agg(F.min("last_update_id"), F.max("last_update_id")).first()
    seen = spark.read.parquet(*staged).where(F.col("last_update_id").between(F.lit(low), F.lit(high)))
    key = [*LEVEL_KEY, "last_update_id"]
    return rows.join(seen.select(*key), key, "left_anti")


def read_state_history(spark: SparkSession, state: str) -> DataFrame:
    """The published history: closed versions of every published epoch plus the latest open set."""
    epochs = _epochs(spark, state)
    last = epochs[-1]
    closed = spark.read.parquet(*[f"{state}/closed/epoch={e}" for e in epochs])
    return closed.select(*HISTORY_COLUMNS).unionByName(
        spark.read.parquet(f"{state}/open/epoch={last}").select(*HISTORY_COLUMNS))


def read_state_book(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/book/epoch={_epochs(spark, state)[-1]}").select(*BOOK_COLUMNS)


def run_book_stream(spark: SparkSession, landing: str, state: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Merge landed update files into the state, one micro-batch at a time, until caught up."""
    use_utc(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_into_state(spark, state, batch, batch_id)

    q = (stream_table(spark, landing, "depth_files", max_files_per_trigger).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()




"""Batches of landed messages that close after ``n`` messages or a waiting time, whichever comes first.

Per ticker and feed, a batch opens with its first message and takes each next one, in order of ``recv_seq``, until it holds
``n`` or a message was received ``wait`` or more after the first.  A feed that falls silent would keep its last batch open
for ever, so each run also closes the batches whose time is over when it has read all that landed.

Three tables grow under the output folder, each micro-batch in a folder of its own that a retry replaces:

* ``messages``: every message once, with its batch;
* ``batches``: one row for each closed batch; readers take the messages of these;
* ``last``: the last batch of each ticker and feed, the only state that the next micro-batch needs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.operators import messages
from ladderlake.sources import sinks
from ladderlake.streaming.feeds import landed_messages
from ladderlake.streaming.landed import first_landings, run_batches

GROUP = ["ticker", "feed"]
BATCH = [*GROUP, "batch_no"]
LAST = ("ticker string, feed string, batch_no long, first_recv_seq long, last_recv_seq long, first_us long, last_us long,"
        " messages long, closed boolean")
CLOSED = ("ticker string, feed string, batch_no long, first_recv_seq long, last_recv_seq long, messages long,"
          " closed_by string, closed_ts timestamp")


def _numbered(n: int, wait_us: int):
    """Give each message its batch; a task holds the sequence numbers and times of one feed's messages in a micro-batch."""
    def cut(new, last):
        import numpy as np

        new = new.sort_values("recv_seq")
        us, number = new["recv_us"].to_numpy(), np.empty(len(new), np.int64)
        at, batch, held, opened = 0, -1, n, 0
        if len(last):
            row = last.iloc[0]
            batch, opened = int(row["batch_no"]), int(row["first_us"])
            held = n if row["closed"] else int(row["messages"])
        while at < len(us):
            if held >= n:
                batch, held, opened = batch + 1, 0, us[at]
            late = np.flatnonzero(us[at:at + n - held] >= opened + wait_us)
            to = at + int(late[0]) if len(late) else min(at + n - held, len(us))
            number[at:to] = batch
            held = n if len(late) else held + to - at
            at = to
        return new.assign(batch_no=number)[[*BATCH, "recv_seq", "recv_us"]]
    return cut


def _last_batches(spark: SparkSession, out: str, epoch: int) -> DataFrame:
    """The last batch of each ticker and feed after a micro-batch, and whether it is closed by now."""
    if epoch < 0:
        return spark.createDataFrame([], LAST)
    closed = spark.read.schema(CLOSED).parquet(f"{out}/batches/epoch={epoch}").select(*BATCH, F.lit(True).alias("_closed"))
    return (spark.read.schema(LAST).parquet(f"{out}/last/epoch={epoch}").join(closed, BATCH, "left")
            .withColumn("closed", F.col("closed") | F.col("_closed").isNotNull()).drop("_closed"))


def _as_closed(batches: DataFrame, n: int, wait_us: int) -> DataFrame:
    full = F.col("messages") >= n
    return batches.select(
        *BATCH, "first_recv_seq", "last_recv_seq", "messages", F.when(full, "count").otherwise("time").alias("closed_by"),
        F.timestamp_micros(F.when(full, F.col("last_us")).otherwise(F.col("first_us") + wait_us)).alias("closed_ts"))


def run_timed_batches(spark: SparkSession, landing: str, thresholds: DataFrame, out: str, checkpoint: str, n: int = 120,
                      wait_minutes: float = 120, now: datetime | None = None, max_files_per_trigger: int | None = None) -> None:
    """Add landed messages to their batches until the landed files are used up, then close those whose time is over.

    now: an instant (UTC if it has no zone) up to which all received messages have landed; by default the current time.
    Call this again and again, also while nothing lands: batches then close by time alone.  A message that lands
    after its batch was closed opens or joins the next one.
    """
    wait_us = round(wait_minutes * 60_000_000)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        new = first_landings(batch, f"{out}/landed", epoch)
        routed = messages.routed(messages.classify_messages(new, thresholds, distinct=False)).select(
            *GROUP, "recv_seq", F.unix_micros("recv_ts").alias("recv_us"))
        last = _last_batches(spark, out, epoch - 1)
        numbered = routed.groupBy(*GROUP).cogroup(last.groupBy(*GROUP)).applyInPandas(
            _numbered(n, wait_us), "ticker string, feed string, batch_no long, recv_seq long, recv_us long")
        sinks.write_plain(numbered, f"{out}/messages/epoch={epoch}")
        stored = spark.read.schema(numbered.schema).parquet(f"{out}/messages/epoch={epoch}")
        ends = lambda f: f(F.struct("recv_seq", "recv_us"))
        grown = stored.groupBy(*BATCH).agg(ends(F.min).alias("a"), ends(F.max).alias("b"), F.count(F.lit(1)).alias("messages")).select(
            *BATCH, F.col("a.recv_seq").alias("first_recv_seq"), F.col("b.recv_seq").alias("last_recv_seq"),
            F.col("a.recv_us").alias("first_us"), F.col("b.recv_us").alias("last_us"), "messages", F.lit(False).alias("closed"))
        # a batch goes on where the last micro-batch left it: its first message stays the first
        joined = last.withColumn("_old", F.lit(0)).unionByName(grown.withColumn("_old", F.lit(1))).groupBy(*BATCH).agg(
            F.min("first_recv_seq").alias("first_recv_seq"), F.max("last_recv_seq").alias("last_recv_seq"),
            F.min_by("first_us", "_old").alias("first_us"), F.max_by("last_us", "_old").alias("last_us"),
            F.sum("messages").alias("messages"), F.bool_or("closed").alias("closed"))
        newest = joined.groupBy(*GROUP).agg(F.max("batch_no").alias("_newest"))
        joined = joined.join(newest, GROUP)
        done = joined.where(~F.col("closed") & ((F.col("messages") >= n) | (F.col("batch_no") < F.col("_newest"))))
        sinks.write_plain(_as_closed(done, n, wait_us), f"{out}/batches/epoch={epoch}")
        sinks.write_plain(joined.where("batch_no = _newest").drop("_newest"), f"{out}/last/epoch={epoch}")

    run_batches(landed_messages(spark, landing, max_files_per_trigger), write_batch, checkpoint)
    epoch = max(sinks.epochs(spark, f"{out}/last"), default=None)
    if epoch is not None:
        now = F.current_timestamp() if now is None else F.lit(now)
        over = _last_batches(spark, out, epoch).where(~F.col("closed") & (F.col("first_us") + wait_us <= F.unix_micros(now)))
        sinks.write_plain(_as_closed(over, n, wait_us), f"{out}/batches/epoch={epoch}", "append")


def closed_batches(spark: SparkSession, out: str) -> DataFrame:
    """Every batch that is closed so far."""
    return spark.read.schema(f"{CLOSED}, epoch long").parquet(f"{out}/batches").drop("epoch")


def batched_messages(spark: SparkSession, out: str) -> DataFrame:
    """``recv_seq`` of every message in a closed batch."""
    stored = spark.read.schema("ticker string, feed string, batch_no long, recv_seq long, epoch long").parquet(f"{out}/messages")
    return stored.drop("epoch").join(closed_batches(spark, out).select(*BATCH), BATCH, "left_semi")

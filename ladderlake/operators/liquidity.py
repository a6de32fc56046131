"""How far the collected book can be trusted, and where the quantity that left it went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions.times import from_epoch_ms, hour_start
from ladderlake.operators.sequence import TARGET_ROWS_PER_CHUNK, with_neighbours, with_running_max, with_running_sum
from ladderlake.schemas import LEVEL_KEY
from ladderlake.settings import materialize


def trusted_intervals(chained: DataFrame, snapshots: DataFrame, target_rows: int = TARGET_ROWS_PER_CHUNK) -> DataFrame:
    """Times at which each ticker's book is complete: from a snapshot until the next lost depth message.

    chained: depth messages as ``sampling.chained_messages`` gives them; connections are taken together,
    as one may have what another lost.  snapshots: ``ticker, last_update_id, snapshot_ts``, one per id.

    A message is torn if no message ends at its ``pu``.  A snapshot holds until the message before the first
    torn one whose ``pu`` is above the snapshot's id.  That one is found with a running maximum over torn
    messages and snapshots in falling order of ``pu`` and id.
    """
    once = chained.groupBy("ticker", "u_id").agg(F.min(F.struct("recv_seq", "pu", "event_ms")).alias("_m")).select(
        "ticker", "u_id", "_m.pu", "_m.event_ms")
    once = materialize(with_neighbours(once, ["ticker"], ["u_id"], ["u_id", "event_ms"], F.col("u_id"), target_rows).select(
        "ticker", "u_id", "pu", "event_ms", F.col("_prev.event_ms").alias("before_ms")))
    torn = once.join(once.select("ticker", F.col("u_id").alias("pu")), ["ticker", "pu"], "left_anti")
    last = once.groupBy("ticker").agg(F.max_by("event_ms", "u_id").alias("last_ms"))
    places = torn.select("ticker", (-F.col("pu")).alias("at"), F.lit(1).alias("rank"),
                         F.struct((-F.col("u_id")).alias("u"), "before_ms").alias("loss")).unionByName(
        snapshots.select("ticker", (-F.col("last_update_id")).alias("at"), F.lit(0).alias("rank"), "snapshot_ts"),
        allowMissingColumns=True)
    found = with_running_max(places, ["ticker"], ["at", "rank"], F.col("loss"), F.col("at"), target_rows)
    end = F.when(F.col("_before").isNull(), F.col("last_ms")).otherwise(F.col("_before.before_ms"))
    held = found.where("rank = 0").join(last, "ticker").select("ticker", F.col("snapshot_ts").alias("trusted_from"),
                                                               from_epoch_ms(end).alias("trusted_to"))
    # intervals with one end lie in the longest of them
    longest = held.where("trusted_to > trusted_from").groupBy("ticker", "trusted_to").agg(F.min("trusted_from").alias("trusted_from"))
    return merged_intervals(materialize(longest), target_rows)


def merged_intervals(intervals: DataFrame, target_rows: int = TARGET_ROWS_PER_CHUNK) -> DataFrame:
    """Join a ticker's intervals (``trusted_from``, ``trusted_to``) that overlap or touch."""
    start = F.unix_micros("trusted_from")
    reached = with_running_max(intervals, ["ticker"], ["trusted_from", "trusted_to"], F.col("trusted_to"), start, target_rows)
    first = reached.where(F.col("_before").isNull() | (F.col("trusted_from") > F.col("_before"))).select(
        "ticker", "trusted_from", F.col("_before").alias("reached"))
    # what is reached before the next interval begins is where this one ends
    parted = with_neighbours(first, ["ticker"], ["trusted_from"], ["trusted_from", "reached"], start, target_rows)
    ends = intervals.groupBy("ticker").agg(F.max("trusted_to").alias("_end"))
    return parted.join(ends, "ticker").select(
        "ticker", "trusted_from", F.coalesce(F.col("_next.reached"), F.col("_end")).alias("trusted_to"))


def cancelled_by_hour(versions: DataFrame, trades: DataFrame, target_rows: int = TARGET_ROWS_PER_CHUNK) -> DataFrame:
    """How much of the quantity that left the book was traded and how much was cancelled, per ticker, side and hour.

    versions: a level history; trades: aggregate trades, each once.  A fall is a version with less quantity
    than the one before it.  Trades of its level between the two count towards it, up to what was removed;
    the rest was cancelled.  The quantity traded in between is the difference of two running sums,
    so falls and trades are never paired.
    """
    columns = ["last_update_id", "quantity", "scd_from_date"]
    ordered = with_neighbours(versions.select(*LEVEL_KEY, *columns), LEVEL_KEY, ["last_update_id"], columns,
                              F.col("last_update_id"), target_rows)
    falls = ordered.where(F.col("quantity") < F.col("_prev.quantity")).select(
        *LEVEL_KEY, "last_update_id", (F.col("_prev.quantity") - F.col("quantity")).alias("removed"),
        F.col("scd_from_date").alias("time"),
        F.inline(F.array(F.struct(F.col("_prev.scd_from_date").alias("at"), F.lit(-1).alias("sign")),
                         F.struct(F.col("scd_from_date").alias("at"), F.lit(1).alias("sign")))))
    taken = trades.select("ticker", F.when(F.col("side") == "SELL", "BID").otherwise("ASK").alias("side"), "price",
                          F.col("trade_ts").alias("at"), F.lit(0).alias("sign"), F.col("quantity").alias("traded"))
    rows = falls.withColumn("look", F.lit(1)).unionByName(taken.withColumn("look", F.lit(0)), allowMissingColumns=True)
    summed = with_running_sum(rows, LEVEL_KEY, ["at", "look"], F.col("traded"), F.unix_micros("at"), target_rows)
    between = F.sum(F.coalesce("_before", F.lit(0).cast("decimal(38,8)")) * F.col("sign")).cast("decimal(38,8)")
    per_fall = summed.where("look = 1").groupBy(*LEVEL_KEY, "last_update_id", "removed", "time").agg(between.alias("_between"))
    # a version may begin before the one that it follows: then nothing lies between them
    traded = F.least("removed", F.greatest("_between", F.lit(0).cast("decimal(38,8)")))
    total = lambda c: F.sum(c).cast("decimal(38,8)")
    return per_fall.withColumn("traded", traded).groupBy("ticker", "side", hour_start("time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("falls"), total("removed").alias("removed_qty"), total("traded").alias("traded_qty"),
        total(F.col("removed") - F.col("traded")).alias("cancelled_qty"))

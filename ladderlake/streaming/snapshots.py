"""The series of full books as a restartable stream of landed snapshot responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.operators import snapshots
from ladderlake.settings import use_utc
from ladderlake.sources import sinks
from ladderlake.sources.tables import stream_table


def run_snapshot_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Append each newly landed valid snapshot's levels and figures; quarantine invalid ones.

    A snapshot row is remembered (by ticker, fetch time and body) so that a copy
    landing in a later micro-batch is not appended again; the state holds one
    key per snapshot, a few per ticker and hour.
    """
    use_utc(spark)
    s = stream_table(spark, landing, "book_snapshots", max_files_per_trigger)
    s = s.withColumn("ticker", F.upper(F.col("ticker"))).dropDuplicates(["ticker", "fetched_at", "body"])

    def append(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = snapshots.parse_snapshots(batch)
        sinks.write_plain(snapshots.snapshot_quarantine(parsed), f"{out}/quarantine/epoch={batch_id}")
        valid = snapshots.valid_snapshots(parsed)
        sinks.write_plain(snapshots.snapshot_levels(valid), f"{out}/levels/epoch={batch_id}")
        sinks.write_plain(snapshots.snapshot_spreads(valid), f"{out}/figures/epoch={batch_id}")

    q = (s.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def snapshot_series(spark: SparkSession, out: str) -> DataFrame:
    """One row per appended snapshot with its level counts."""
    fig = spark.read.parquet(f"{out}/figures")
    return fig.select("ticker", "snapshot_ts", "last_update_id", "bid_levels", "ask_levels")

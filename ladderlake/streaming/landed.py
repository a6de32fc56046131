"""Each landed message once, however late it or a copy of it lands.

Copies of one landing share ``recv_seq`` and ``recv_ts``.  So instead of state that grows for
ever, or expires and then drops late messages, a stream notes the sequence numbers it has
taken by receive hour, and looks for a batch's messages only in the hours that the batch has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.sources import sinks

SEEN = "recv_seq long, hour string, epoch long"


def first_landings(batch: DataFrame, log: str, batch_id: int) -> DataFrame:
    """The messages of a micro-batch that no earlier batch had, without copies; ``log`` notes them.

    A retried batch replaces its own notes and doesn't look at them.
    """
    spark = batch.sparkSession
    hour = F.coalesce(F.date_format("recv_ts", "yyyyMMddHH"), F.lit("none"))
    rows = batch.dropDuplicates(["recv_seq"]).withColumn("hour", hour)
    hours = [r.hour for r in batch.select(hour.alias("hour")).distinct().collect()]
    earlier = [p for h in hours if sinks.path_exists(spark, p := f"{log}/hour={h}")]
    if earlier:
        seen = spark.read.schema(SEEN).option("basePath", log).parquet(*earlier).where(F.col("epoch") < batch_id)
        # sequence numbers take little room in files but much in memory, so Spark must not broadcast them for their size there
        rows = rows.join(seen.select("recv_seq").hint("merge"), "recv_seq", "left_anti")
    notes = rows.select("recv_seq", "hour", F.lit(batch_id).cast("long").alias("epoch"))
    (notes.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", "epoch").parquet(log))
    return rows.select(batch.columns)


def run_batches(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand each micro-batch to ``write_batch`` until the landed files are used up."""
    (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())

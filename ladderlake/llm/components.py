"""Connected components of an edge table, by alternating star rounds; no component is ever gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours, and for the latter the node too, on its lowest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("id"), F.col("id").alias("low"))) if larger else edges
    lowest = both.withColumn("root", F.least("id", F.min("low").over(Window.partitionBy("id"))))
    if larger:
        out = lowest.where("low > id").select(F.col("low").alias("id"), F.col("root").alias("low"))
    else:
        out = lowest.select(F.explode(F.array("id", "low")).alias("id"), F.col("root").alias("low"))
    return out.where("id > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and the lowest id of its component, ``low``, for every node of ``edges`` (id, low; id > low) but the lowest.

    Large-star and small-star rounds in turn; the number of rounds grows with the
    logarithm of a component's size.
    """
    state = F.struct(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("id", "low")), F.lit(0)))
    now, seen = stored(edges.select("id", "low").distinct()), None
    while (mark := now.agg(state.alias("s")).first()["s"]) != seen:
        seen = mark
        now = stored(_stars(_stars(now, larger=True), larger=False))
    return now

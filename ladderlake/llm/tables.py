"""Helpers shared by the operators: tables written once, and joins of whole documents with small facts about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.settings import run_dir

# Ids that are broadcast to thin out documents before a join: 16 MB of longs at most.
MAX_BROADCAST_IDS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and go on from there.

    Later steps then reread a finished table, so a lost executor costs only the tasks that it ran.
    """
    path = run_dir(df.sparkSession, "llm")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def having(docs: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is among ``ids`` (``left_anti``: is not).

    ``ids`` is broadcast only while a count shows that it is small; beyond that both sides are shuffled.
    """
    few = ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, key, how)


def with_facts(docs: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join that shuffles only the documents which have facts, as long as their ids can be broadcast."""
    return having(docs, facts.select(key), key).join(facts.hint("shuffle_merge"), key)


def beside(docs: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left join of documents with small facts (a list each at most), which are broadcast only while they are few and short."""
    lists = [c for c, kind in facts.dtypes if kind.startswith("array")]
    length = sum((F.size(c) for c in lists), F.lit(1))
    rows, values = facts.agg(F.count("*"), F.coalesce(F.sum(length), F.lit(0))).first()
    small = rows <= MAX_BROADCAST_IDS and values <= 4 * MAX_BROADCAST_IDS
    return docs.join(F.broadcast(facts) if small else facts, key, "left")


def first_by_hash(df: DataFrame, by: str, rows: int) -> DataFrame:
    """The ``rows`` rows whose ``by`` has the smallest hashes: a bounded sample that doesn't depend on partitions.

    A share of the hashes is cut off first, so that about twice as many rows are sorted, not so many from each partition.
    """
    share = 2 * rows / max(df.count(), 1)
    if share < 1:
        df = df.where(F.xxhash64(by) < int((share - 0.5) * (1 << 64)))
    return df.orderBy(F.xxhash64(by), by).limit(rows)

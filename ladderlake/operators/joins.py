"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is broadcast by an explicit hint.  Larger
# ones go through a shuffle join; adaptive execution may still broadcast them at
# run time when their measured size is below its own threshold.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check runs a count that stops reading after ``max_rows + 1`` rows, so it
    costs little even when the table turns out to be large.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

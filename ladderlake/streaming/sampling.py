"""Streaming forms of message batching and min-gap depth throttling.

Both keep a small state per group in ``applyInPandasWithState``:

* count batches: per (ticker, feed) the next batch number and the messages of
  the incomplete batch (fewer than ``n``), so a batch is emitted exactly once,
  when its ``n``-th message lands;
* min-gap throttle: per ticker the receive time of the last kept message and
  the number kept so far.

Messages must land in ``recv_seq`` order across micro-batches (as landing files
do); within a micro-batch they are sorted.  Their receive times may go back.
Copies of one landing repeat its ``recv_seq``, so each group also remembers the
highest one that it has taken and skips all up to it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ladderlake.operators import messages

BATCH_OUT = "ticker string, feed string, batch_no bigint, first_recv_seq bigint, last_recv_seq bigint, " \
            "first_recv_us bigint, last_recv_us bigint"
BATCH_STATE = "next_batch bigint, pending string, last_seq bigint"
GAP_OUT = "ticker string, recv_seq bigint, recv_us bigint, kept_no bigint"
GAP_STATE = "last_kept_us bigint, kept bigint, last_seq bigint"


def _new_rows(pdfs, last_seq: int | None) -> set[tuple[int, int]]:
    """(recv_seq, recv_us) of each message after ``last_seq``, without copies."""
    rows = {row for pdf in pdfs for row in zip(pdf["recv_seq"].tolist(), pdf["recv_us"].tolist())}
    return rows if last_seq is None else {row for row in rows if row[0] > last_seq}


def count_batches_stream(classified_stream: DataFrame, n: int = 120) -> DataFrame:
    """Complete batches of ``n`` routed messages per (ticker, feed), emitted as they fill."""
    routed = messages.routed(classified_stream).select(
        "ticker", "feed", "recv_seq", F.unix_micros("recv_ts").alias("recv_us"))

    def cut(key, pdfs, state):
        import pandas as pd

        ticker, feed = key
        if state.exists:
            next_batch, pending, last_seq = state.get
            rows = [tuple(x) for x in json.loads(pending)]
        else:
            next_batch, rows, last_seq = 0, [], None
        landed = _new_rows(pdfs, last_seq)
        rows.extend(sorted(landed))
        last_seq = rows[-1][0] if landed else last_seq
        out = []
        while len(rows) >= n:
            chunk, rows = rows[:n], rows[n:]
            out.append((ticker, feed, next_batch, chunk[0][0], chunk[-1][0], chunk[0][1], chunk[-1][1]))
            next_batch += 1
        state.update((next_batch, json.dumps(rows), last_seq))
        cols = ["ticker", "feed", "batch_no", "first_recv_seq", "last_recv_seq", "first_recv_us", "last_recv_us"]
        yield pd.DataFrame(out, columns=cols)

    batches = routed.groupBy("ticker", "feed").applyInPandasWithState(
        cut, BATCH_OUT, BATCH_STATE, "append", GroupStateTimeout.NoTimeout)
    return batches.select(
        "ticker", "feed", "batch_no", "first_recv_seq", "last_recv_seq",
        F.timestamp_micros("first_recv_us").alias("first_recv_ts"),
        F.timestamp_micros("last_recv_us").alias("last_recv_ts"),
    )


def sample_depth_min_gap_stream(classified_stream: DataFrame, every_seconds: int = 300) -> DataFrame:
    """Depth messages kept when at least ``every_seconds`` passed since the ticker's last kept one."""
    every = int(every_seconds) * 1_000_000
    depth = messages.routed(classified_stream).where(F.col("feed") == "depth").select(
        "ticker", "recv_seq", F.unix_micros("recv_ts").alias("recv_us"))

    def throttle(key, pdfs, state):
        import pandas as pd

        (ticker,) = key
        last, kept, last_seq = state.get if state.exists else (None, 0, None)
        landed = pd.concat(list(pdfs))[["recv_us", "recv_seq"]].drop_duplicates()
        if last_seq is not None:
            landed = landed[landed["recv_seq"] > last_seq]
        landed = landed.sort_values(["recv_us", "recv_seq"])
        times, seqs, out = landed["recv_us"].to_numpy(), landed["recv_seq"].to_numpy(), []
        # times are in order, so each search goes straight to the next kept message, past all that lie too close
        at = 0 if last is None else int(times.searchsorted(last + every))
        while at < len(times):
            last, kept = int(times[at]), kept + 1
            out.append((ticker, int(seqs[at]), last, kept))
            at = max(at + 1, int(times.searchsorted(last + every)))
        if last is not None:
            state.update((last, kept, int(seqs.max()) if len(seqs) else last_seq))
        yield pd.DataFrame(out, columns=["ticker", "recv_seq", "recv_us", "kept_no"])

    kept = depth.groupBy("ticker").applyInPandasWithState(
        throttle, GAP_OUT, GAP_STATE, "append", GroupStateTimeout.NoTimeout)
    return kept.select("ticker", "recv_seq", F.timestamp_micros("recv_us").alias("recv_ts"), "kept_no")


def _run(df: DataFrame, out: str, checkpoint: str) -> None:
    q = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def run_count_batches_stream(spark, landing: str, thresholds: DataFrame, out: str, checkpoint: str, n: int = 120,
                             max_files_per_trigger: int | None = None) -> None:
    """Append complete message batches as landed messages arrive, until the landed files are used up."""
    from ladderlake.streaming.feeds import landed_messages

    classified = messages.classify_messages(landed_messages(spark, landing, max_files_per_trigger), thresholds,
                                            distinct=False)
    _run(count_batches_stream(classified, n), out, checkpoint)


def run_min_gap_stream(spark, landing: str, thresholds: DataFrame, out: str, checkpoint: str,
                       every_seconds: int = 300, max_files_per_trigger: int | None = None) -> None:
    """Append throttled depth messages as landed messages arrive, until the landed files are used up."""
    from ladderlake.streaming.feeds import landed_messages

    classified = messages.classify_messages(landed_messages(spark, landing, max_files_per_trigger), thresholds,
                                            ["depth"], distinct=False)
    _run(sample_depth_min_gap_stream(classified, every_seconds), out, checkpoint)

"""Interleaving of sources by target weights, after proportionate-fair (Pfair) scheduling.

Documents of a source go out in blocks.  If slots could be divided, every source would get
exactly its weight of each slot until it runs out, and the others would then share its part by
their weights.  Block j of a source is released in the slot in which that exact share passes
j blocks and due in the one in which it reaches j + 1; each slot takes the released block that
is due first.  So after any number of slots every source is less than one block away from its
exact share, however long the order is.  Every document is placed exactly once.

Which block is due first depends on all slots before, so one task deals out the slots.  It
sees sources and blocks, never documents.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.tables import stored

BLOCK = 16
ROWS_PER_RANGE = 5_000
#: Slots of one source that are handed on in one row.
CHUNK = 64


def order(blocks: list[int], weights: list[float]) -> Iterator[int]:
    """The source of each slot, by its place in ``blocks`` (number of blocks) and ``weights``."""
    ratios = [float(w).as_integer_ratio() for w in weights]
    scale = max((d for _, d in ratios), default=1)
    weights = [n * (scale // d) for n, d in ratios]  # whole numbers in the same proportions, so that shares are exact
    ends = sorted((n / w, n, w) for n, w in zip(blocks, weights))
    times = [t for t, _, _ in ends]
    gone = [0, *accumulate(n for _, n, _ in ends)]
    rates = [sum(weights) - w for w in (0, *accumulate(w for _, _, w in ends))]

    def reached(k: int, j: int) -> tuple[int, int]:
        """The slots after which the exact share of source k is j blocks, rounded down and up."""
        at = bisect_left(times, j / weights[k])
        slots, rest = divmod(rates[at] * j, weights[k])
        return gone[at] + slots, gone[at] + slots + (rest > 0)

    # block j of source k, when it is due, and when the next one is released
    ready = [(due, k, 0, after) for k, n in enumerate(blocks) if n for after, due in [reached(k, 1)]]
    heapq.heapify(ready)
    later: list[tuple[int, int, int]] = []
    for slot in range(gone[-1]):
        while later and (later[0][0] <= slot or not ready):
            _, k, j = heapq.heappop(later)
            after, due = reached(k, j + 1)
            heapq.heappush(ready, (due, k, j, after))
        _, k, j, after = heapq.heappop(ready)
        yield k
        if j + 1 < blocks[k]:
            heapq.heappush(later, (after, k, j + 1))


def _timetable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns: source, blocks, weight, for all sources.  The slots of each source's blocks, CHUNK blocks in a row."""
    rows = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    held, chunk, out = [array("q") for _ in rows], [0] * len(rows), []

    def batch() -> pa.RecordBatch:
        columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.list_(pa.int64())))]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, ["_source", "_chunk", "_slots"])

    def hand_on(k: int) -> None:
        out.append((rows[k][0], chunk[k], held[k]))
        held[k], chunk[k] = array("q"), chunk[k] + 1

    for slot, k in enumerate(order([r[1] for r in rows], [r[2] for r in rows])):
        held[k].append(slot)
        if len(held[k]) == CHUNK:
            hand_on(k)
            if len(out) == 1_000:
                yield batch()
    for k in range(len(rows)):
        if held[k]:
            hand_on(k)
            if len(out) == 1_000:
                yield batch()
    yield batch()


def interleave(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5, id_col: str = "doc_id",
               source_col: str = "source", block: int = BLOCK) -> DataFrame:
    """Add ``slot`` (of the document's block) and ``position`` (of the document) in the mixed order.

    weights: target share of each source, over all sources of ``docs``; without them, the
    number of its documents to the power ``flatten``.  Within a source documents are ordered
    by a hash of their id.  Documents without a source are one source of their own, ''.
    Positions rise with slots; a source's last block may be short and leave positions free.
    Columns ``slot`` and ``position`` that ``docs`` has already are replaced; repeated rows each get a place.
    """
    kept = [c for c in docs.columns if c.lower() not in ("slot", "position")]
    docs = docs.select(kept)
    docs = (docs.withColumn("_source", F.coalesce(F.col(source_col).cast("string"), F.lit("")))
            .withColumn("_order", F.shiftrightunsigned(F.xxhash64(id_col), 1)))
    ranges = docs.select("_source", "_order").count() // ROWS_PER_RANGE + 1
    docs = docs.withColumn("_range", F.expr(f"_order div {(1 << 63) // (ranges + 1)}"))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(docs.groupBy("_source", "_range").agg(F.count("*").alias("_n")))
    sizes = counts.groupBy("_source").agg(F.sum("_n").alias("_size"))
    if weights:
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "_source string, _weight double")
        sizes = stored(sizes.join(given, "_source", "left"))
        if missing := [r[0] for r in sizes.where("coalesce(_weight, 0) <= 0").select("_source").limit(5).collect()]:
            raise ValueError(f"sources without a weight above 0: {missing}")
    else:
        sizes = sizes.withColumn("_weight", F.pow("_size", F.lit(float(flatten))))
    sources = sizes.select("_source", F.expr(f"(_size + {block - 1}) div {block}").alias("_blocks"), "_weight")

    timetable = sources.repartition(1).mapInArrow(_timetable, "_source string, _chunk long, _slots array<long>")
    # each range of documents gets the slots of its own blocks, so documents are dealt out only once
    ranges = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .withColumn("_first", F.expr(f"_before div {block}"))
              .withColumn("_last", F.expr(f"(_before + _n - 1) div {block}"))
              .withColumn("_chunk", F.explode(F.expr(f"sequence(_first div {CHUNK}, _last div {CHUNK})"))))
    slots = (ranges.join(timetable, ["_source", "_chunk"]).groupBy("_source", "_range", "_before", "_first", "_last")
             .agg(F.array_sort(F.collect_list(F.struct("_chunk", "_slots"))).alias("_chunks"))
             .select("_source", "_range", "_before", "_first", F.slice(
                 F.flatten("_chunks._slots"), (F.col("_first") % CHUNK + 1).cast("int"),
                 (F.col("_last") - F.col("_first") + 1).cast("int")).alias("_slots")))
    place = F.row_number().over(Window.partitionBy("_source", "_range").orderBy("_order", id_col)) - 1
    return (docs.withColumn("_place", place).join(slots, ["_source", "_range"])
            .withColumn("_nth", F.col("_before") + F.col("_place"))
            .withColumn("slot", F.get("_slots", F.expr(f"cast(_nth div {block} - _first as int)")))
            .select(*kept, "slot", (F.col("slot") * block + F.col("_nth") % block).alias("position")))

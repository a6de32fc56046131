"""Exact inner-product searches: integer vectors, their slices by direction, and the meeting of queries with slices.

Vectors are sorted by the nearest of a few hundred centres and cut into slices of bounded size.  Each query goes
to every slice, and a task holds one slice while the queries of that slice stream through it.  So vectors are
shuffled once however many queries there are, no task holds all queries, and a direction that most vectors share
fills several slices.

A query first meets the slice of its own direction.  The scores found there are the bar for all other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderlake.llm.tables import stored

#: Rows whose directions are clustered to find the centres.  They only decide which vectors lie together.
SAMPLE = 16_384
CENTRES = 256
#: Most vectors of one slice, and the fewest for which it is worth cutting one more.
MOST, FEWEST = 131_072, 4_096
#: Scaled components stay below this, so that scores fit 64 bits.
LARGEST = 1 << 26
NONE = -(1 << 62)

FOUND = T.ArrayType(T.StructType([T.StructField("target", T.IntegerType()), T.StructField("score", T.LongType()),
                                  T.StructField("id", T.LongType())]))
_FOUND = pa.struct([("target", pa.int32()), ("score", pa.int64()), ("id", pa.int64())])

Walk = Callable[["Slice", pa.RecordBatch], "Best"]


def integer_vectors(rows: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """Replace ``vector`` by ``v``, each component times ``scale``, rounded down.

    Rows without a vector, or with a component that is null, not finite or beyond 2**26 once scaled, are left out.
    """
    scaled = F.col(vector).cast("array<double>")
    bad = F.exists(scaled, lambda x: F.coalesce(F.isnan(x) | (F.abs(x * scale) >= LARGEST), F.lit(True)))
    whole = F.transform(scaled, lambda x: F.floor(x * scale).cast("int"))
    return rows.where(F.col(vector).isNotNull() & ~bad).withColumn("v", whole).drop(*({vector} - {"v"}))


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    width = max(width, int(sizes.max(initial=0)))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths; a vector of zeros has no direction and stays as it is."""
    length = np.sqrt((vectors.astype(float) ** 2).sum(1))
    return vectors / np.where(length > 0, length, 1)[:, None], length


def centres_of(rows: DataFrame, total: int) -> np.ndarray:
    """Directions of clusters among a sample of at most ``SAMPLE`` vectors, drawn by a hash of their ids."""
    share = min(1.0, 1.2 * SAMPLE / max(total, 1))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("v").limit(SAMPLE)
    found = matrix(drawn.toArrow()["v"].combine_chunks(), 1)
    sample = units(found)[0] if len(found) else np.zeros((1, 1))
    centres = sample[:CENTRES]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sums.any(1)[:, None], units(sums)[0], centres)
    return centres


def with_cell(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cell``, the number of the centre nearest to ``v`` in direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = matrix(b.column("v"), centres.shape[1])[:, :centres.shape[1]]
            yield b.append_column("cell", pa.array((v @ centres.T).argmax(1).astype(np.int32)))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("cell", T.IntegerType())]))


def sliced(rows: DataFrame, centres: np.ndarray, total: int) -> DataFrame:
    """Store ``rows`` ordered by cell and cut into slices; the column ``slice`` counts from 0."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-total // MOST), min(2 * cores, -(-total // FEWEST)), 1)
    ordered = with_cell(rows, centres).repartitionByRange(parts, "cell", F.xxhash64("id", "v"))
    return stored(ordered.withColumn("slice", F.spark_partition_id()))


class Slice:
    """One slice's vectors, ids and, if there are any, labels, ordered by cell."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(batches)
        order = np.lexsort((table["id"].to_numpy(), table["cell"].to_numpy()))
        self.ids = table["id"].to_numpy()[order]
        self.labels = table["label"].to_numpy()[order] if "label" in table.column_names else None
        self.vectors = matrix(table["v"].combine_chunks())[order]
        self.kept: dict = {}  # what a walk works out once for the slice

    def both(self, queries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The queries' and the slice's vectors, equally long, in the fastest type that sums their products exactly."""
        q = matrix(queries, self.vectors.shape[1])
        if q.shape[1] > self.vectors.shape[1]:
            self.vectors = np.pad(self.vectors, ((0, 0), (0, q.shape[1] - self.vectors.shape[1])))
            self.kept.clear()
        most = int(np.abs(q.astype(np.int64)).sum(1).max(initial=0)) * int(np.abs(self.vectors).max(initial=0))
        kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
        if self.kept.get("kind") != kind:
            self.kept = {"kind": kind, "vectors": self.vectors.astype(kind)}
        return q.astype(kind), self.kept["vectors"]


class Best:
    """The ``k`` best candidates of each entry: highest score first, then smallest id.

    An entry takes scores from its ``floor`` to its ``ceiling`` only.  ``bar`` is the least score that could still
    get in.  Several entries may belong to one query; ``owner`` tells which.
    """

    def __init__(self, k: int, owner: np.ndarray, own_ids: np.ndarray, floor: np.ndarray, ceiling: np.ndarray | None = None) -> None:
        self.k, self.owner, self.own_ids, self.ceiling = k, owner, own_ids, ceiling
        self.bar = floor.astype(np.int64)
        self.scores = np.full((len(owner), k), NONE, np.int64)
        self.ids = np.zeros((len(owner), k), np.int64)

    def add(self, entries: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray | None = None) -> None:
        """Offer candidates: ``scores`` has a row for each of ``entries`` and a column for each of ``ids``."""
        fits = scores >= self.bar[entries, None]
        if self.ceiling is not None:
            fits &= scores <= self.ceiling[entries, None]
        if allowed is not None:
            fits &= allowed
        some = np.flatnonzero(fits.any(1))
        entries, fits = entries[some], fits[some] & (ids != self.own_ids[entries[some], None])
        if not len(some):
            return
        columns = np.flatnonzero(fits.any(0))
        fits, ids = fits[:, columns], ids[columns]
        new = np.where(fits, scores[np.ix_(some, columns)], NONE).astype(np.int64)
        new = np.concatenate([self.scores[entries], new], 1)
        names = np.concatenate([self.ids[entries], np.broadcast_to(ids, (len(some), len(ids)))], 1)
        first = np.lexsort((names, -new))[:, :self.k]
        self.scores[entries] = np.take_along_axis(new, first, 1)
        self.ids[entries] = np.take_along_axis(names, first, 1)
        self.bar[entries] = np.maximum(self.bar[entries], self.scores[entries, -1])

    def lists(self, queries: int) -> pa.Array:
        """For each query the list of all that its entries hold; ``target`` numbers a query's entries from 0."""
        entry, at = np.nonzero(self.scores > NONE)
        target = np.arange(len(self.owner)) - np.searchsorted(self.owner, self.owner)
        offsets = np.searchsorted(self.owner[entry], np.arange(queries + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays(
            [pa.array(target[entry].astype(np.int32)), pa.array(self.scores[entry, at]), pa.array(self.ids[entry, at])],
            fields=list(_FOUND))
        return pa.ListArray.from_arrays(pa.array(offsets), values)


def met(slices: DataFrame, queries: DataFrame, walk: Walk) -> DataFrame:
    """Add ``found`` to each query: what ``walk`` finds for it in the slice that its column ``slice`` names.

    Every partition holds whole slices, each followed by its queries in the order of their cells.
    """
    count = slices.agg(F.coalesce(F.max("slice") + 1, F.lit(1))).first()[0]
    rows = (slices.withColumn("is_query", F.lit(False))
            .unionByName(queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True))
    rows = rows.repartitionById(count, F.col("slice")).sortWithinPartitions("slice", "is_query", "cell")
    names = queries.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, whole = None, [], None
        for batch in batches:
            number, asks = batch.column("slice").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(number)]):
                part = batch.slice(a, b - a)
                if b > a and number[a] != at:
                    at, held, whole = number[a], [], None
                if b > a and not asks[a]:
                    held.append(part)
                elif b > a:
                    part = part.select(names)
                    if held:
                        whole, held = Slice(held), []
                    found = (walk(whole, part).lists(len(part)) if whole else
                             pa.array([[]] * len(part), pa.list_(_FOUND)))
                    yield part.append_column("found", found)

    return rows.mapInArrow(run, T.StructType([*queries.schema.fields, T.StructField("found", FOUND)]))


def at_home(slices: DataFrame, queries: DataFrame) -> DataFrame:
    """Give each query the ``slice`` where its cell's vectors lie; of several, one by a hash of its id."""
    homes = slices.groupBy("cell").agg(F.min("slice").alias("_low"), F.max("slice").alias("_high"))  # CENTRES rows at most
    chosen = F.col("_low") + F.pmod(F.xxhash64("id"), F.col("_high") - F.col("_low") + 1).cast("int")
    return (queries.join(F.broadcast(homes), "cell", "left")
            .withColumn("slice", F.coalesce(chosen, F.lit(0))).drop("_low", "_high"))


def elsewhere(slices: DataFrame, queries: DataFrame) -> DataFrame:
    """Repeat each query for every slice but the one in its column ``slice``; without the column, for every slice."""
    last = slices.agg(F.coalesce(F.max("slice"), F.lit(0))).first()[0]
    every = F.sequence(F.lit(0), F.lit(last))
    if "slice" in queries.columns:
        every = F.array_remove(every, F.col("slice"))
    return queries.withColumn("slice", F.explode(every))


def best_everywhere(slices: DataFrame, queries: DataFrame, walk: Walk, k: int) -> DataFrame:
    """One row for each query and each of its ``k`` best candidates: the query's columns, ``rank``, ``id_found``, ``score``.

    ``walk`` reads the column ``floor``, the least score worth finding.
    """
    first = stored(met(slices, at_home(slices, queries).withColumn("floor", F.lit(NONE)), walk))
    bar = F.coalesce(F.try_element_at("found", F.lit(k))["score"], F.lit(NONE))
    rest = met(slices, elsewhere(slices, first.withColumn("floor", bar).drop("found")), walk)
    return ranked(first.unionByName(rest), ["id"], k)


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best of what the slices found for each combination of ``keys`` (``target`` may be one)."""
    each = found.select("*", F.explode("found").alias("_f")).withColumn("target", F.col("_f.target"))
    each = each.withColumn("score", F.col("_f.score")).withColumn("id_found", F.col("_f.id")).drop("_f", "found", "slice", "floor")
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id_found")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

"""Exact similarity join of word n-gram sets with signature trees.

Two documents are linked when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Exact copies of a set are joined first.  The rest takes three steps:

1. *Where can partners be?*  Two linked sets of at most ``hi`` n-grams differ in at most
   d = 2 hi (1 - t) / (1 + t) of them.  Cut the range of n-gram names into d + 1 parts, and
   at least one part is equal in both sets.  Spark groups sets by their parts; sets without
   company are done.
2. *Clusters.*  Sets that share parts, directly or through others, form a cluster.  A large
   one is dealt out as pairs of blocks whose size ranges allow links.
3. *Signature trees.*  Each set has a bitmap of its n-grams, each node of the tree the OR of
   its children's bitmaps and their range of sizes.  Node pairs are walked from the top and
   dropped when the most overlap that their bitmaps allow is too small, or when their sets
   are joined already.  What is left is counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.components import components
from ladderlake.llm.tables import having, stored
from ladderlake.llm.words import FOLDED, STEP, Words, lists, mixed, runs_of, slices, whole, words_of

# What one side of a tree task may hold: n-grams, with SET_WEIGHT for each set besides.
BLOCK_WEIGHT = 2_000_000
SET_WEIGHT = 500
FANOUT = 16
SKETCH = 64
#: Sets of one part that are compared by their minimum hashes in one task; more are put into one cluster unseen.
COMPARED = 50_000

_TURNS = np.random.default_rng(7).integers(0, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams, sorted; a text of fewer than n words has all of them as its only n-gram."""
    grams = runs_of(words.hash, n)
    short = [runs_of(words.hash, k) ^ np.uint64(k) for k in range(1, n)]
    for a, b in zip(words.first[:-1], words.first[1:]):
        own = grams[a:b - n + 1] if b - a >= n else short[b - a - 1][a:a + 1] if b > a else grams[:0]
        own = np.sort(own)
        yield own[np.append(True, own[1:] != own[:-1])[:len(own)]]


@lru_cache(maxsize=8)
def size_classes(percent: int) -> list[tuple[int, int, int]]:
    """Classes of set sizes: smallest size, number of parts, and how many empty parts a set may leave out.

    The next class begins beyond the partners of this one's smallest sets' largest
    partners, so partners are in the same class or in neighbouring ones.  With 2 x more
    parts than needed, each side may leave out x empty parts and one common part remains.
    """
    classes, low = [], 1
    while low < 1 << 40:
        above = low * 100 // percent * 100 // percent + 1
        differ = 2 * (above - 1) * (100 - percent) // (100 + percent)
        left_out = 1 + int(2 * differ * math.exp(-low / (differ + 1))) if differ else 0
        classes.append((low, differ + 1 + 2 * left_out, left_out))
        low = above
    return classes


def part_names(grams: np.ndarray, percent: int) -> np.ndarray:
    """The names of a set's parts, for its own size class and for the next one if larger partners may be there."""
    classes = size_classes(percent)
    own = int(np.searchsorted([c[0] for c in classes], len(grams), "right")) - 1
    out = []
    for at in (own, own + 1):
        low, parts, left_out = classes[at]
        if at > own and 100 * len(grams) < percent * low:
            break
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums = np.zeros(parts, np.uint64)
        sums[part[begins].astype(np.int64)] = np.add.reduceat(mixed(grams.copy()), begins)
        use = np.ones(parts, bool)
        use[np.setdiff1d(np.arange(parts), part[begins].astype(np.int64))[:left_out]] = False
        place = np.arange(parts, dtype=np.uint64) + np.uint64(at << 32)
        out.append(mixed(sums * STEP + mixed(place))[use])
    return np.concatenate(out)


def sketch(grams: np.ndarray) -> bytes:
    """One byte of each of 64 minimum hashes."""
    least = np.full(SKETCH, (1 << 64) - 1, np.uint64)
    for at in range(0, len(grams), 8192):
        np.minimum(least, (grams[at:at + 8192] * _TURNS[:, None]).min(1), out=least)
    return (mixed(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def _alike(percent: int, exact: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Columns: part, id, sketch, sorted by part.  Join the sets of each part whose sketches allow a link; all if ``exact``."""
    share = percent / 100
    bar = 0 if exact else max(0, int(SKETCH * share - 7 * math.sqrt(SKETCH * share * (1 - share))))

    def group(ids: np.ndarray, maps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        if len(ids) > COMPARED:
            return [(ids, np.full(len(ids), ids[0]))]
        own = np.arange(len(ids))
        for i in range(len(ids)):
            other = np.flatnonzero(own != own[i])
            if not len(other):
                break
            near = np.unique(own[other[(maps[other] == maps[i]).sum(1) >= bar]])
            own[np.isin(own, near)] = own[i]
        return [(ids, ids[own])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []  # the last part's rows: more of them may follow
        joined = False  # whether that part has had too many rows to compare: then one stands for all, those to come too

        def links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            a, b = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))
            pair = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)])[:, a != b], axis=1)
            return pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], ["id", "low"])

        for b in batches:
            part, ids = b.column(0).to_numpy(), b.column(1).to_numpy()
            maps = np.frombuffer(b"".join(b.column(2).to_pylist()), np.uint8).reshape(-1, SKETCH)
            if held:
                part, ids, maps = (np.concatenate(x) for x in zip(held, (part, ids, maps)))
            out = []
            if joined:
                more = int(np.append(part != part[0], True).argmax())
                out.append((ids[:more], np.full(more, ids[0])))
                part, ids, maps = (np.concatenate((x[:1], x[more:])) for x in (part, ids, maps))
            cuts = np.flatnonzero(np.append(True, np.diff(part) != 0)[:len(part)])
            sizes = np.diff(np.append(cuts, len(part)))
            twos = cuts[:-1][sizes[:-1] == 2]
            twos = twos[(maps[twos] == maps[twos + 1]).sum(1) >= bar]
            out.append((ids[twos], ids[twos + 1]))
            for at, n in zip(cuts[:-1][sizes[:-1] > 2], sizes[:-1][sizes[:-1] > 2]):
                out += group(ids[at:at + n], maps[at:at + n])
            rest = cuts[-1] if len(cuts) else 0
            joined = joined and rest == 0
            if len(part) - rest > COMPARED:
                joined = True
                out += group(ids[rest:], maps[rest:])
                held = [part[rest:rest + 1], ids[rest:rest + 1], maps[rest:rest + 1]]
            else:
                held = [part[rest:], ids[rest:], maps[rest:]]
            yield links(out)
        if held:
            yield links(group(held[1], held[2]))
    return run


def _described(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            size, one, two, parts, sketches = [], [], [], [], []
            for grams in ngram_sets(words_of(b.column(1), FOLDED), n):
                size.append(len(grams))
                one.append(int(mixed(grams.copy()).sum().view(np.int64)))
                two.append(int(mixed(grams ^ STEP).sum().view(np.int64)))
                parts.append(part_names(grams, percent) if len(grams) else grams)
                sketches.append(sketch(grams))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 lists(np.concatenate(parts).view(np.int64), np.array([len(x) for x in parts])),
                 pa.array(sketches, pa.binary())], ["id", "size", "one", "two", "parts", "sketch"])
    return run


class _Tree:
    """Signature tree over sets: ``levels[0]`` are the sets, each of ``height`` more levels joins FANOUT nodes."""

    def __init__(self, sets: list[np.ndarray], bits: int, height: int) -> None:
        sizes = np.array([len(s) for s in sets])
        maps = np.zeros((len(sets), bits), bool)
        for i, s in enumerate(sets):
            maps[i, (s & np.uint64(bits - 1)).astype(np.int64)] = True
        maps = np.packbits(maps, axis=1).view(np.uint64)
        # bits, smallest and largest size, most n-grams that share a bit with another
        self.levels = [(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(1, dtype=np.int64))]
        for _ in range(height):
            maps, low, high, extra = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))


def _possible(a: tuple, b: tuple, at: slice, to: slice, percent: int) -> np.ndarray:
    """Which pairs of nodes may hold a link, by the most overlap and the sizes that they allow."""
    common = np.bitwise_count(a[0][at][:, None] & b[0][to][None]).sum(2, dtype=np.int64)
    most = common + np.minimum(a[3][at][:, None], b[3][to][None])
    fits = (100 + percent) * most >= percent * (a[1][at][:, None] + b[1][to][None])
    return (fits & (100 * a[2][at][:, None] >= percent * b[1][to][None])
            & (100 * b[2][to][None] >= percent * a[1][at][:, None]))


def linked(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """Join sets whose similarity reaches ``percent``; the result numbers each set's group by one of its members.

    ``sides``: 0 and 1 where only links between the two sides are asked for, else all 0.
    """
    group = np.arange(len(sets))
    order = np.lexsort(([int(s[0]) for s in sets], sides))  # near copies mostly share their lowest n-gram
    halves = [order[sides[order] == k] for k in range(int(sides.max()) + 1)]
    bits = max(64, 1 << (16 * int(np.median([len(s) for s in sets]))).bit_length())
    height = 1
    while FANOUT ** height < max(map(len, halves)):
        height += 1
    trees = [_Tree([sets[i] for i in half], bits, height) for half in halves]
    a, b, mine, theirs = trees[0], trees[-1], halves[0], halves[-1]
    todo = [(height - 1, 0, 0)]  # pairs of nodes whose children, on this level, are looked at
    while todo:
        level, i, j = todo.pop()
        at, to = slice(i * FANOUT, (i + 1) * FANOUT), slice(j * FANOUT, (j + 1) * FANOUT)
        may = _possible(a.levels[level], b.levels[level], at, to, percent)
        if level:
            todo += [(level - 1, i * FANOUT + x, j * FANOUT + y) for x, y in np.argwhere(may)
                     if a is not b or i * FANOUT + x <= j * FANOUT + y]
            continue
        left, right = mine[at], theirs[to]
        may &= group[left][:, None] != group[right][None]
        while may.any():
            x, y = np.unravel_index(int(may.argmax()), may.shape)
            p, q = left[x], right[y]
            both = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
            if 100 * both >= percent * (len(sets[p]) + len(sets[q]) - both):
                group[group == group[q]] = group[p]
                may &= group[left][:, None] != group[right][None]
            else:
                may[x, y] = False
    return group


def _solved(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Columns: id, text, task, side; rows come sorted by task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets, sides = None, [], [], []

        def links() -> pa.RecordBatch:
            out = []
            if len(ids) > 1:
                group = linked(sets, np.array(sides), percent)
                low = {}
                for i, g in zip(ids, group):
                    low[g] = min(i, low.get(g, i))
                out = [(i, low[g]) for i, g in zip(ids, group) if i != low[g]]
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["id", "low"])

        for b in slices(batches, 1):
            rows = zip(b.column(0).to_pylist(), b.column(2).to_pylist(), b.column(3).to_pylist(),
                       ngram_sets(words_of(b.column(1), FOLDED), n))
            for i, unit, side, grams in rows:
                if unit != task:
                    yield links()
                    task, ids, sets, sides = unit, [], [], []
                ids.append(i)
                sets.append(grams)
                sides.append(side)
        yield links()
    return run


def _tasks(clusters: DataFrame, percent: int) -> DataFrame:
    """Deal clusters (id, low, size) out to tree tasks: id, task, side."""
    order = Window.partitionBy("low").orderBy("size", "id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("size") + SET_WEIGHT).over(order), F.lit(0))
    members = stored(clusters.withColumn("block", F.floor(before / BLOCK_WEIGHT)))
    blocks = members.groupBy("low", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = (a.join(b, F.expr(f"a.low = b.low and a.block <= b.block and 100 * a.most >= {percent} * b.least"))
             .select(F.xxhash64("a.low", "a.block", "b.block").alias("task"), F.col("a.low").alias("low"),
                     F.expr("if(a.block = b.block, array(struct(a.block, 0 as side)),"
                            " array(struct(a.block, 0 as side), struct(b.block, 1 as side)))").alias("both")))
    return (members.join(pairs.select("task", "low", F.inline("both")), ["low", "block"])
            .select("id", "task", "side"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    percent: int = 80, exact: bool = False) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per document: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to.  Words are parted by ASCII
    white space, A-Z as a-z.  A text of fewer than n words has one n-gram, its words;
    documents without words, or with a null text, are linked with nothing.  Ids are whole
    numbers; documents without an id are never partners and have no ``component_id``.

    Minimum hashes first thin out the sets that share a part, and lose a link about once in 10^9.  With
    ``exact`` all of them go on to the signature trees: no link is lost, and common parts cost more.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(_described(n, percent), "id long, size long, one long, two long, parts array<long>, sketch binary"))
    same = ["size", "one", "two"]
    firsts = stored(sets.where("size > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first")))
    single = sets.join(firsts, same).where("id = first")
    by_part = Window.partitionBy("part")
    shared = stored(single.select("id", F.explode("parts").alias("part"))
                    .withColumn("low", F.min("id").over(by_part)).withColumn("high", F.max("id").over(by_part))
                    .where("low < high").select("part", "id"))
    alike = (shared.join(single.select("id", "sketch"), "id").select("part", "id", "sketch")
             .repartition("part").sortWithinPartitions("part").mapInArrow(_alike(percent, exact), "id long, low long"))
    near = components(alike)
    members = near.unionByName(near.select(F.col("low").alias("id"), "low").distinct())
    sized = members.join(firsts.select(F.col("first").alias("id"), "size"), "id")
    tasks = stored(_tasks(sized, percent))
    compared = (having(texts, tasks.select("id").distinct(), "id").join(tasks.hint("shuffle_merge"), "id")
                .select("id", "text", "task", "side"))
    links = (compared.repartition("task").sortWithinPartitions("task", "side", "id")
             .mapInArrow(_solved(n, percent), "id long, low long"))
    groups = components(links)
    return (sets.select("id", *same).join(firsts, same, "left")
            .join(groups.select(F.col("id").alias("first"), "low"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("low", "first", "id").alias("component_id")))

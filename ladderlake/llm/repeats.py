"""Removal of passages that already stand in an earlier document, found by recompression.

Recompression shortens every text in rounds.  In each round a symbol's name says
whether it is a left or a right half, and a left half followed by a right half
becomes one new symbol named after both.  Names are hashes of what they stand for,
so every task gives equal passages equal names without asking another.  (Two equal
neighbours are always the same kind of half: runs of one word stay as they are, as a
repeat may begin anywhere inside a run.)  Whether two symbols are joined depends on
the few words around them only, so a repeated passage is cut alike in every
document, but for its outermost words.

1. Every window of ``window`` words picks the symbol with the smallest name among those
   whose cut it determines itself.  Equal windows pick the same symbol.
2. Spark groups the picked symbols; those in one document only are dropped.
3. Windows around shared symbols are compared by two independent names of all their words, 128 bits
   together, again grouped by Spark, and give way to the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.tables import beside, having, stored, with_facts
from ladderlake.llm.words import PLAIN_AGAIN, STEP, Words, buffers, lists, mixed, runs_of, slices, whole, words_of

_NONE = np.uint64((1 << 64) - 1)


def rounds_for(window: int) -> int:
    """Most rounds after which every window still holds a whole symbol that it determines.

    After r rounds a symbol has up to 2^r words and depends on 2^r - 1 words on either side.
    """
    r = 0
    while 4 * 2 ** (r + 1) - 3 <= window:
        r += 1
    return r


def symbols(words: Words, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each symbol after ``rounds`` rounds."""
    row, start, name = words.rows(), np.arange(len(words.hash)), words.hash
    for r in range(rounds):
        right = (name >> np.uint64(7 + r)) & np.uint64(1) == 1
        pair = ~right[:-1] & right[1:] & (row[start[:-1]] == row[start[1:]])
        name = name.copy()
        name[:-1][pair] = mixed(name[:-1][pair] * STEP + name[1:][pair])
        keep = np.append(True, ~pair)[:len(name)]
        start, name = start[keep], name[keep]
    return start, np.diff(np.append(start, len(words.hash)))


def _lowest(a: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    out, have = a, 1
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:len(out) - step], out[step:]), have + step
    return out


def picked_symbols(words: Words, window: int) -> np.ndarray:
    """For the window from each word on: the name of its symbol with the words that it depends on."""
    rounds = rounds_for(window)
    start, length = symbols(words, rounds)
    around = 2 ** rounds - 1
    total = len(words.hash)
    out = np.full(max(total - window + 1, 0), _NONE)
    for size in range(1, 2 ** rounds + 1):
        names = runs_of(words.hash, size + 2 * around)
        at = start[length == size] - around  # where the words that matter begin
        at = at[(at >= 0) & (at < len(names))]
        here = np.full(total, _NONE)
        here[at] = names[at]
        best = _lowest(here, window - 2 * around - size + 1)
        np.minimum(out, best[:len(out)], out=out)
    return out


def _named(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            words = words_of(b.column(1))
            ok = whole(words.first, window)
            name, row = picked_symbols(words, window)[ok], words.rows()[:len(ok)][ok]
            new = np.ones(len(name), bool)
            new[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[new].view(np.int64)), b.column(0).take(pa.array(row[new]))], ["name", "id"])
    return run


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            words = words_of(b.column(1))
            row, ok = words.rows(), whole(words.first, window)
            picked = picked_symbols(words, window).view(np.int64)
            shared = np.zeros(len(ok), bool)
            for i, names in enumerate(b.column(2)):
                at = slice(words.first[i], min(words.first[i + 1], len(ok)))
                shared[at] = np.isin(picked[at], names.values.to_numpy())
            at, passage = np.flatnonzero(shared & ok), runs_of(words.hash, window)
            again = runs_of(words_of(b.column(1), PLAIN_AGAIN).hash, window)
            at = at[np.lexsort((again[at], passage[at], row[at]))]  # one line for a passage that a document repeats
            new = np.flatnonzero(np.append(True, (np.diff(passage[at]) != 0) | (np.diff(again[at]) != 0) | (np.diff(row[at]) != 0))[:len(at)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(passage[at[new]].view(np.int64)), pa.array(again[at[new]].view(np.int64)), b.column(0).take(pa.array(row[at[new]])),
                 lists((at - words.first[row[at]]).astype(np.int32), np.diff(np.append(new, len(at))))],
                ["passage", "again", "id", "at"])
    return run


def _ranges(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Starts of removed windows become a flat list of word ranges: from, to, from, to ..."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for starts in b.column(1):
                s = np.sort(starts.values.to_numpy())
                cut = np.flatnonzero(np.diff(s) > window)
                out.append(np.column_stack((s[np.append(0, cut + 1)], s[np.append(cut, len(s) - 1)] + window)).ravel())
            counts = np.array([len(x) for x in out], np.int64)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), lists(np.concatenate(out or [[]]).astype(np.int32), counts)], ["id", "removed"])
    return run


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            words = words_of(b.column(1))
            data, offsets = buffers(b.column(1))
            counts = np.diff(words.first)
            gone, texts = np.zeros(len(counts), np.int64), b.column(1).to_pylist()
            for i, ranges in enumerate(b.column(2)):
                if not ranges.is_valid or counts[i] < window:
                    continue
                start = np.append(words.start[words.first[i]:words.first[i + 1]], offsets[i + 1])
                kept, at = [], int(offsets[i])
                for lo, hi in np.minimum(ranges.values.to_numpy(), counts[i]).reshape(-1, 2):
                    kept.append(data[at:start[lo]])
                    at = start[hi]
                    gone[i] += hi - lo
                texts[i] = np.concatenate([*kept, data[at:offsets[i + 1]]]).tobytes().decode()
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(texts, pa.string()), pa.array(counts), pa.array(gone)],
                ["id", "kept_text", "n_words", "n_removed"])
    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts in a document with a smaller id.

    Returns one row per document: the id, ``kept_text`` (the text without the cut words,
    each with the white space after it), ``n_words`` and ``n_removed``.  Words are parted
    by ASCII white space and compared as they are; windows are judged on the given
    texts.  A null text stays null and has no words; texts shorter than ``window`` stay
    whole; documents without an id are returned as they are.  Ids name documents: a row
    that repeats an id and its text gets the same result, one that repeats an id with
    another text shares its removals.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    known = texts.where("id is not null and text is not null")
    digests = stored(known.select("id", F.sha2("text", 256).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"))
    copies = stored(digests.join(firsts, "digest").where("id > first").select("id").distinct())
    originals = having(known, copies, "id", "left_anti")

    by_name = Window.partitionBy("name")
    shared = stored(
        originals.mapInArrow(_named(window), f"name long, id {kind}")
        .withColumn("low", F.min("id").over(by_name)).withColumn("high", F.max("id").over(by_name))
        .where("low < high").groupBy("id").agg(F.collect_list("name").alias("names")))
    repeated = (
        with_facts(originals, shared, "id").select("id", "text", "names")
        .mapInArrow(_windows(window), f"passage long, again long, id {kind}, at array<int>")
        .withColumn("low", F.min("id").over(Window.partitionBy("passage", "again"))).where("low < id")
        .groupBy("id").agg(F.flatten(F.collect_list("at")).alias("starts"))
        .mapInArrow(_ranges(window), f"id {kind}, removed array<int>"))
    whole_text = copies.select("id", F.array(F.lit(0), F.lit(2**31 - 1)).alias("removed"))
    return (
        beside(texts, stored(repeated.unionByName(whole_text)), "id").select("id", "text", "removed")
        .mapInArrow(_cut(window), f"id {kind}, kept_text string, n_words long, n_removed long")
        .withColumnRenamed("id", id_col))

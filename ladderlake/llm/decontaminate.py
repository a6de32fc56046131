"""Benchmark passages in training documents, found by spaced seeds so that exchanged words don't hide them.

A seed is a fixed mask over a few neighbouring words: it names the words at its set
positions and ignores the others.  Documents and benchmark items that share a seed are
laid over each other there, and the longest stretch in which most words agree is measured.
Exchanged words near its ends can make that stretch too short; then the whole overlap is
searched for a range that is long enough and agrees in four words of five.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.tables import stored, with_facts
from ladderlake.llm.words import ALPHANUMERIC, STEP, lists, mixed, runs_of, slices, whole, words_of

# Masks of 11 words that look at 7; a substitution must hit all of them to hide a place.
MASKS = ("11101001011", "11010010111", "10111001101", "11001110011")
# Shortest stretch that counts; a shorter item must be there as a whole.
LEAST_WORDS = 13
# Words that must agree before a stretch is evidence that a text was copied; fewer stand in any text.
EVIDENT_WORDS = 8
# What an exchanged word costs against one that agrees, when a stretch is measured.
MISMATCH = 2
# Words of five that must agree where exchanged words near the ends count, too.
AGREEING = 4

_FILTER_BITS = 24


def _seeds(h: np.ndarray, mask: str) -> np.ndarray:
    n = max(len(h) - len(mask) + 1, 0)
    out = np.full(n, int(mask, 2), np.uint64)
    for j, used in enumerate(mask):
        if used == "1":
            out *= STEP
            out += h[j:n + j]
    return mixed(out)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's words and seeds; one shorter than the masks gets a seed of all its words."""
    for b in slices(batches, 1):
        words = words_of(b.column(1), ALPHANUMERIC)
        out = []
        for i in range(b.num_rows):
            h = words.hash[words.first[i]:words.first[i + 1]]
            masks = MASKS if len(h) >= len(MASKS[0]) else ["1" * len(h)] if len(h) else []
            for mask in masks:
                seeds = _seeds(h, mask)
                out.append((i, len(mask), seeds, np.arange(len(seeds)), h))
        yield pa.RecordBatch.from_arrays(
            [b.column(0).take(pa.array([x[0] for x in out], pa.int64())), pa.array([x[1] for x in out], pa.int32()),
             lists(np.concatenate([x[2] for x in out] or [words.hash[:0]]).view(np.int64), np.array([len(x[2]) for x in out], int)),
             lists(np.concatenate([x[4] for x in out] or [words.hash[:0]]).view(np.int64), np.array([len(x[4]) for x in out], int))],
            ["item", "span", "seeds", "words"])


def _slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _document_seeds(taken: np.ndarray, short: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Seeds of documents that may be an item's, by a bitmap of fixed size; Spark joins what passes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may = np.unpackbits(taken).astype(bool)
        for b in slices(batches, 1):
            words = words_of(b.column(1), ALPHANUMERIC)
            row = words.rows()
            for mask in [*MASKS, *("1" * n for n in short)]:
                seeds = _seeds(words.hash, mask)
                at = np.flatnonzero(may[_slots(seeds)])
                at = at[row[at] == row[at + len(mask) - 1]]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(row[at])), pa.array(seeds[at].view(np.int64)),
                     pa.array(at - words.first[row[at]])], ["id", "seed", "at"])
    return run


def longest_stretch(same: np.ndarray) -> tuple[int, int]:
    """The range with the highest sum of 1 for a word that agrees and -MISMATCH for one that doesn't."""
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -MISMATCH))))
    lowest = np.minimum.accumulate(total)
    end = int((total - lowest).argmax())
    return int(total[:end + 1].argmin()), end


def longest_alike(same: np.ndarray) -> tuple[int, int]:
    """The longest range in which AGREEING words of five agree, or more."""
    total = np.concatenate(([0], np.cumsum(np.where(same, 5 - AGREEING, -AGREEING))))
    # a range agrees enough if the total doesn't fall over it; the highest total from each place on never rises
    highest = np.maximum.accumulate(total[::-1])[::-1]
    ends = np.searchsorted(-highest, -total, "right") - 1
    start = int((ends - np.arange(len(total))).argmax())
    return start, int(ends[start])


def passage(same: np.ndarray, least: int) -> tuple[int, int] | None:
    """The range of an overlap that counts as a passage of ``least`` words or more, if there is one."""
    for start, end in (longest_stretch(same), longest_alike(same)):
        if end - start >= least:
            return start, end
    return None


def best_passages(own: np.ndarray, item: np.ndarray, shifts: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and number of agreeing words of each passage that a text shares with an item.

    Each shift lays the item elsewhere over the text.  Where passages overlap, the one with the most agreeing words stays.
    """
    found = []
    for shift in shifts:
        lo, hi = max(0, -shift), min(len(item), len(own) - shift)
        same = own[lo + shift:hi + shift] == item[lo:hi]
        if at := passage(same, min(LEAST_WORDS, len(item))):
            found.append((-int(same[at[0]:at[1]].sum()), lo + shift + at[0], at[1] - at[0]))
    covered, out = np.zeros(len(own), bool), []
    for same, start, length in sorted(found):
        if not covered[start:start + length].any():
            covered[start:start + length] = True
            out.append((start, length, -same))
    return out


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns: id, text, hits (item, shifts, words)."""
    for b in slices(batches, 1):
        words, out = words_of(b.column(1), ALPHANUMERIC), []
        for i, hits in enumerate(b.column(2).to_pylist()):
            own = words.hash[words.first[i]:words.first[i + 1]].view(np.int64)
            for hit in hits:
                passages = best_passages(own, np.array(hit["words"], np.int64), hit["shifts"])
                out += [(i, hit["item"], *found, len(hit["words"])) for found in passages]
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [b.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], b.schema.field(2).type.value_type.field("item").type),
             *(pa.array(c, pa.int64()) for c in columns[2:])],
            ["id", "item", "first_word", "n_words", "n_same", "item_words"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every stretch of a document that stands in a benchmark item, too, even with some words exchanged.

    Returns the document's id, the item's id as ``item_id``, ``first_word`` and ``n_words`` of
    the stretch, ``n_same`` (words that agree), ``item_words`` and ``evident``: false for hits
    of items so short that texts have them by chance.  Case and punctuation don't matter.
    A stretch has 13 words at least, or the whole item where that is shorter;
    exchanged words count as part of it, also near its ends, while four of five words agree.
    Of overlapping stretches that a document shares with one item, the one with the most
    agreeing words is returned, so texts of repeated words give no row for each way to lay them
    over each other.
    Null and empty texts overlap with nothing, rows without an id are left out, and repeated
    items count once for each id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    item_kind, kind = items.schema["item"].dataType.simpleString(), texts.schema["id"].dataType.simpleString()
    seeded = stored(items.where("item is not null and text is not null").distinct()
                    .mapInArrow(_item_seeds, f"item {item_kind}, span int, seeds array<long>, words array<long>"))
    short = [r[0] for r in seeded.where(f"span < {len(MASKS[0])}").select("span").distinct().collect()]
    seeded = seeded.withColumn("version", F.xxhash64("words"))  # an item's id may stand beside several texts
    # Of a seed that an item repeats, the first place is enough to lay the item over a text.
    seeds = (seeded.select("item", "version", F.posexplode("seeds").alias("place", "seed"))
             .groupBy("item", "version", "seed").agg(F.min("place").alias("place")))
    # 2^24 slots at most, whatever the size of the benchmark: a fuller bitmap only lets more seeds through to the join
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - _FILTER_BITS).cast("int").alias("slot")).distinct()
    taken = np.zeros(1 << _FILTER_BITS, bool)
    taken[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    found = (texts.mapInArrow(_document_seeds(np.packbits(taken), short), f"id {kind}, seed long, at long")
             .join(seeds, "seed")
             .groupBy("id", "item", "version").agg(F.collect_set(F.col("at") - F.col("place")).alias("shifts"))
             .join(seeded.select("item", "version", "words").dropDuplicates(["item", "version"]), ["item", "version"])
             .groupBy("id").agg(F.collect_list(F.struct("item", "shifts", "words")).alias("hits")))
    return (with_facts(texts, stored(found), "id").select("id", "text", "hits")
            .mapInArrow(_verified, f"id {kind}, item {item_kind}, first_word long, n_words long, n_same long, item_words long")
            .distinct().withColumn("evident", F.col("n_same") >= EVIDENT_WORDS).withColumnsRenamed({"id": id_col, "item": "item_id"}))

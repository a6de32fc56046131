"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams of one to three letters, in order.  A
document's n-grams are ranked likewise, and its language is the one whose profile has them
least out of place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.words import slices
from ladderlake.operators.joins import broadcast_if_small

UNDETERMINED = "und"
PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 2_000

_SLICE_BYTES = 1 << 19
_PIECE_CHARS = 1 << 19
_SLICE_ROWS = 500  # each needs a count for every n-gram of the profiles


class Profiles(NamedTuple):
    """languages, the most frequent first; grams: all profiles' n-grams; ranks: of each language and n-gram."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: 1 if it is no letter, else one more than its lower case."""
    out = np.ones(0x110000, np.int64)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            low = c.lower()
            out[ord(c)] = ord(low if len(low) == 1 else c) + 1
    return out


def _in_pieces(texts: list[str], size: int = _PIECE_CHARS) -> Iterator[tuple[list[str], np.ndarray]]:
    """The texts, long ones cut between words (their n-grams stay the same), and the text that each piece belongs to.

    A run of letters without a break is never cut.
    """
    short = [i for i, t in enumerate(texts) if len(t) <= size]
    if short:
        yield [texts[i] for i in short], np.array(short)
    for i in sorted(set(range(len(texts))).difference(short)):
        text, at = texts[i], 0
        while at < len(text):
            to = min(at + size, len(text))
            while to < len(text) and text[to].isalpha():
                to += 1
            yield [text[at:to]], np.array([i])
            at = to


def _grams(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """N-grams by length, the text of each, and whether a text has a letter; between words stands one mark."""
    sizes = np.array([len(t) + 2 for t in texts])
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes, row = _letters()[codes], np.repeat(np.arange(len(texts)), sizes)
    keep = codes != 1
    has_letter = np.bincount(row[keep], minlength=len(texts)) > 0
    keep[1:] |= keep[:-1]  # the first mark after a word stays
    keep[0] = True
    codes, row = codes[keep], row[keep]
    letter, same = codes != 1, row[1:] == row[:-1]
    two = same & (letter[1:] | letter[:-1])
    three = same[1:] & same[:-1] & letter[1:-1]
    pair = codes[:-1] << 21 | codes[1:]
    return ([codes[letter], pair[two], (pair[:-1] << 21 | codes[2:])[three]],
            [row[letter], row[:-1][two], row[:-2][three]], has_letter)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, 1, _SLICE_BYTES, _SLICE_ROWS):
        languages = np.array(b.column(0).to_pylist(), object)
        for language in set(languages):
            texts = [t for t, own in zip(b.column(1).to_pylist(), languages == language) if own]
            for some, _ in _in_pieces(texts):
                gram, n = np.unique(np.concatenate(_grams(some)[0]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE, per_language: int = SAMPLE_PER_LANGUAGE) -> Profiles:
    """Profiles from about ``per_language`` documents of each language, or all where it has fewer.

    A document is taken if the hash of its id lies in its language's share, so no language is
    sorted or gathered to pick them.  Rows without an id, a text or a language teach nothing.
    Profiles have ``size`` n-grams, so what reaches the driver is bounded by the number of languages.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where("text is not null and lang is not null and id is not null")
    share = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    taken = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53)) < F.col("share")
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (known.join(broadcast_if_small(share), "lang").where(taken).select("lang", "text")
            .mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(top)).where(f"rank <= {size}").collect())
    total: dict[str, int] = {}
    for r in rows:
        total[r["lang"]] = total.get(r["lang"], 0) + r["n"]
    languages = sorted(total, key=lambda x: (-total[x], x))
    grams = np.unique(np.array([r["gram"] for r in rows], np.int64))
    ranks = np.full((len(languages), len(grams)), size, np.int32)
    for r in rows:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"] - 1
    return Profiles(languages, grams, ranks)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.int64(0x5E3779B97F4A7C15) >> np.int64(47)) & np.int64(0xFFFF)


def nearest(texts: list[str], profiles: Profiles) -> tuple[list[str], np.ndarray]:
    """Each text's language and how far from fully out of place its n-grams are, 0 to 1."""
    known = len(profiles.grams)
    order = np.argsort(_slot(profiles.grams), kind="stable")
    slots = _slot(profiles.grams)[order]
    first = np.searchsorted(slots, np.arange(1 << 16)).clip(max=known - 1)
    deepest = int(np.bincount(slots).max())
    counts, has_letter = np.zeros(len(texts) * known, np.int64), np.zeros(len(texts), bool)
    for some, owner in _in_pieces(texts):
        grams, rows, letters = _grams(some)
        has_letter[owner] |= letters
        for gram, row in zip(grams, rows):
            row, at = owner[row], first[_slot(gram)]
            for _ in range(deepest):
                found = order[at]
                hit = profiles.grams[found] == gram
                counts += np.bincount(row[hit] * known + found[hit], minlength=len(counts))
                gram, row, at = gram[~hit], row[~hit], (at[~hit] + 1).clip(max=known - 1)
                if deepest > 1:
                    more = slots[at] == _slot(gram)
                    gram, row, at = gram[more], row[more], at[more]
    counts = counts.reshape(len(texts), known)
    size = int(profiles.ranks.max())
    ranked = np.argsort(-counts, axis=1, kind="stable")[:, :size]
    used = np.take_along_axis(counts, ranked, 1) > 0
    place = np.arange(ranked.shape[1])
    away = np.stack([(np.abs(ranks[ranked] - place) * used).sum(1) for ranks in profiles.ranks], 1)
    best = away.argmin(1)
    score = 1 - away[np.arange(len(texts)), best] / np.maximum(used.sum(1) * size, 1)
    names = [profiles.languages[i] if ok else UNDETERMINED for i, ok in zip(best, has_letter)]
    return names, np.where(has_letter & used.any(1), score.clip(0, 1), 0.0)


def _predicted(profiles: Profiles) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1, _SLICE_BYTES, _SLICE_ROWS):
            names, score = nearest(b.column(1).fill_null("").to_pylist(), profiles)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(names, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1, higher is surer) of every whole text.

    Texts that are null or have no letter, and all texts where nothing was learned, are
    ``und`` with score 0.  Ties go to the language with more training text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not profiles.languages:
        out = texts.select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        kind = texts.schema["id"].dataType.simpleString()
        out = texts.mapInArrow(_predicted(profiles), f"id {kind}, lang_pred string, score double")
    return out.withColumnRenamed("id", id_col)

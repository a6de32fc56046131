"""Licence notices in documents, found by a positional index of the notices' rarest words.

The index keeps where each word stands in each notice.  Documents are searched for the
notices' words with the highest inverse document frequency only; a hit lays the notice over
the document at one relative position.  There its key phrase must stand word for word, and
the share of the notice's words that agree, weighted by rarity, is its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.words import ALPHANUMERIC, slices, words_of

# Phrases that are labels by themselves.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Opening words of common licence notices, and the phrase that each must have.
NOTICES = (
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "permission to use copy modify and or distribute this software"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
)


class Notice(NamedTuple):
    """words: hashes of the notice; key: where its key phrase begins and ends; rare: the place looked up in documents."""

    label: str
    base: bool
    words: np.ndarray
    weight: np.ndarray
    key: tuple[int, int]
    rare: int


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), ALPHANUMERIC).hash


def vocabulary() -> np.ndarray:
    """Every word of the notices and phrases, sorted."""
    return np.unique(np.concatenate([_hashes(x) for x in [*PHRASES.values(), *(n[1] for n in NOTICES)]]))


class _Lookup:
    """Which of a few words each of many words is; most are ruled out by one look at their last bits."""

    def __init__(self, words: np.ndarray) -> None:
        self.words, self.may = np.sort(words), np.zeros(1 << 16, bool)
        self.may[(words & np.uint64(0xFFFF)).astype(np.int64)] = True

    def places(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.may[(h & np.uint64(0xFFFF)).astype(np.int64)])
        which = np.searchsorted(self.words, h[at]).clip(max=len(self.words) - 1)
        hit = self.words[which] == h[at]
        return at[hit], which[hit]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = vocabulary()
    lookup, total = _Lookup(known), np.zeros(len(known) + 1, np.int64)
    for b in slices(batches, 0):
        words = words_of(b.column(0), ALPHANUMERIC)
        at, which = lookup.places(words.hash)
        pairs = np.unique(words.rows()[at] * len(known) + which)
        total[:-1] += np.bincount(pairs % len(known), minlength=len(known))
        total[-1] += b.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])


def notice_index(texts: DataFrame) -> list[Notice]:
    """The notices with each word's inverse document frequency over all of ``texts`` (one column)."""
    counts = dict(texts.mapInArrow(_frequencies, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    known = vocabulary()
    idf = np.array([np.log((counts.get(len(known), 0) + 1) / (counts.get(i, 0) + 1)) + 1e-3 for i in range(len(known))])
    out = []
    for label, text, key in [*((k, v, v) for k, v in PHRASES.items()), *NOTICES]:
        words, phrase = _hashes(text), _hashes(key)
        begins = next(i for i in range(len(words)) if np.array_equal(words[i:i + len(phrase)], phrase))
        weight = idf[np.searchsorted(known, words)]
        rare = begins + int(weight[begins:begins + len(phrase)].argmax())
        out.append(Notice(label, label in PHRASES, words, weight / weight.sum(), (begins, begins + len(phrase)), rare))
    return out


def _scanned(index: list[Notice]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    rare = np.unique(np.array([n.words[n.rare] for n in index]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(rare)
        for b in slices(batches, 1):
            words = words_of(b.column(1), ALPHANUMERIC)
            rows, first, last = words.rows(), words.first[:-1], words.first[1:]
            hits, which = lookup.places(words.hash)
            n_base, low, high = np.zeros(b.num_rows, np.int64), np.full(b.num_rows, 1 << 60), np.full(b.num_rows, -1)
            labels: list[set] = [set() for _ in range(b.num_rows)]
            bases: list[set] = [set() for _ in range(b.num_rows)]
            score = np.zeros(b.num_rows)
            for notice in index:
                begin = hits[rare[which] == notice.words[notice.rare]] - notice.rare  # where the notice would begin
                row = rows[begin + notice.rare]
                agree = np.zeros((len(begin), len(notice.words)), bool)
                for j, word in enumerate(notice.words):
                    at = begin + j
                    inside = (at >= first[row]) & (at < last[row])
                    agree[inside, j] = words.hash[at[inside]] == word
                found = agree[:, slice(*notice.key)].all(1)
                begin, row, agree = begin[found], row[found], agree[found]
                np.maximum.at(score, row, (agree @ notice.weight).clip(0, 1))
                for r in row:
                    labels[r].add(notice.label)
                    if notice.base:
                        bases[r].add(notice.label)
                if notice.base:
                    n_base += np.bincount(row, minlength=b.num_rows)
                    np.minimum.at(low, row, begin - first[row])
                    np.maximum.at(high, row, begin - first[row])
            none = high < 0
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(last - first), pa.array(n_base), pa.array(low, mask=none), pa.array(high, mask=none),
                 pa.array([",".join(sorted(x)) for x in bases]), pa.array([",".join(sorted(x)) for x in labels]),
                 pa.array(score)],
                ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    return run


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every whole text.

    Words are runs of ASCII letters and digits and of all other characters, A-Z as a-z.
    ``n_base`` counts the places of the phrases in ``PHRASES``; ``first_word`` and
    ``last_word`` are the lowest and highest word at which one begins, null without any.
    ``base_labels`` has their labels, ``labels`` those of whole notices, too; both are sorted
    and comma-joined.  ``score`` is the best agreement with a notice, 0 without any.  A null
    text has no words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(_scanned(notice_index(texts.select("text"))),
                             f"id {kind}, n_words long, n_base long, first_word long, last_word long,"
                             " base_labels string, labels string, score double")
            .withColumnRenamed("id", id_col))

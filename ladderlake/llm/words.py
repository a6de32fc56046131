"""Words of whole Arrow string columns as 64-bit hashes, found and hashed with numpy.

A word is a run of bytes of one class (``Alphabet``), so UTF-8 text is split
exactly without decoding it.  Texts are worked on in pieces of bounded size that
are cut between words, so one very long text needs no more memory per byte than
many short ones.

Names are 64-bit: among n different word runs about n * n / 2^65 pairs share a
name by chance (0.0005 pairs for 130 million runs).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at once, and bytes of text handed on at once by ``slices``.
PIECE_BYTES = 1 << 18
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2_000

STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, and one less is twice an even number's half: few low bits are lost
_MASK = (1 << 64) - 1


class Alphabet(NamedTuple):
    """inside: whether a byte belongs to words; value: its 64-bit value, 0 for separators."""

    inside: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes, fold_case: bool, seed: int = 20260301) -> Alphabet:
    """Every byte outside ``separators`` belongs to words; ``fold_case`` makes A-Z equal a-z.

    Names by alphabets of different seeds have nothing to do with each other.
    """
    value = np.random.default_rng(seed).integers(1, _MASK, 256, dtype=np.uint64)
    if fold_case:
        value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    value[~inside] = 0
    return Alphabet(inside, value)


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PLAIN = alphabet(WHITE_SPACE, fold_case=False)
PLAIN_AGAIN = alphabet(WHITE_SPACE, fold_case=False, seed=20260302)
FOLDED = alphabet(WHITE_SPACE, fold_case=True)
#: Letters and digits only; everything outside ASCII counts as a letter.
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


class Words(NamedTuple):
    """hash: each word's name; start: its first byte in the column's data; first: each text's first word, and the total."""

    hash: np.ndarray
    start: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole word (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
    tables = []
    for base in (STEP, inverse):
        t = np.full(size, base, np.uint64)
        t[0] = 1
        tables.append(np.multiply.accumulate(t))
    return tables[0], tables[1]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offset in them; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def words_of(texts: pa.Array, letters: Alphabet = PLAIN) -> Words:
    """Every word of every text, in order."""
    data, offsets = buffers(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    hashes, starts, size = [], [], PIECE_BYTES
    while at < end:
        piece = data[at:min(at + size, end)]
        inside = letters.inside[piece]
        if at + size < end:
            gap = np.flatnonzero(~inside[::-1][:65536])
            gap = gap if len(gap) else np.flatnonzero(~inside[::-1])
            if not len(gap):  # one word longer than the piece
                size *= 2
                continue
            piece = piece[:len(piece) - gap[0]]
            inside = inside[:len(piece)]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        lo, hi = np.searchsorted(offsets, (at, at + len(piece)))
        cuts = offsets[lo:hi] - at
        begins[cuts] = inside[cuts]
        s = np.flatnonzero(begins)
        if len(s):
            up, down = _powers(max(size, PIECE_BYTES))
            value = letters.value[piece]
            value *= up[:len(piece)]
            hashes.append(mixed(np.add.reduceat(value, s) * down[s]))
            starts.append(s + at)
        at += len(piece)
        size = PIECE_BYTES
    h = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    s = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(h, s, np.searchsorted(s, offsets))


def runs_of(h: np.ndarray, k: int) -> np.ndarray:
    """The name of the k consecutive words from each position on (also across texts; see ``whole``)."""
    n = max(len(h) - k + 1, 0)
    out = h[:n].copy()
    for j in range(1, k):
        out *= STEP
        out += h[j:n + j]
    return mixed(out)


def whole(first: np.ndarray, k: int) -> np.ndarray:
    """Whether the k words from each position on lie in one text; as long as ``runs_of``."""
    total = int(first[-1])
    ok = np.ones(total, bool)
    ends = first[1:]
    for j in range(1, k):
        at = ends - j
        ok[at[at >= first[:-1]]] = False
    return ok[:max(total - k + 1, 0)]


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = SLICE_BYTES,
           rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and ``most`` bytes of text (column ``text``); a longer text comes alone."""
    for batch in batches:
        _, offsets = buffers(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = min(at + rows, max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1))
            yield batch.slice(at, to - at)
            at = to


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """``values`` as a column of lists with ``counts`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(values))

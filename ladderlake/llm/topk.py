"""Exact top-k search by blocks of documents.

Vectors are lists of weighted terms: each component is one.  Neighbouring documents form blocks, and a block
knows every term's greatest and least weight in it.  Weighted by the query, their sum bounds the score of any
document of the block.  A query takes blocks by falling bound, scores their documents through the block's
forward index (one row of weights for each document), and stops when the next bound is below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.tables import stored
from ladderlake.llm.vectors import Best, Slice, best_everywhere, centres_of, integer_vectors, sliced, with_cell

#: Documents of one block, and queries that walk the blocks together.
BLOCK = 256
TOGETHER = 2_048


def _walk(k: int):
    def walk(docs: Slice, queries: pa.RecordBatch) -> Best:
        q, weights = docs.both(queries.column("v"))
        starts = np.arange(0, len(weights), BLOCK)
        if "most" not in docs.kept:
            docs.kept["most"], docs.kept["least"] = (f.reduceat(weights, starts) for f in (np.maximum, np.minimum))
        best = Best(k, np.arange(len(q)), queries.column("id").to_numpy(), queries.column("floor").to_numpy())
        for a in range(0, len(q), TOGETHER):
            some = q[a:a + TOGETHER]
            bounds = np.maximum(some, 0) @ docs.kept["most"].T + np.minimum(some, 0) @ docs.kept["least"].T
            order = np.argsort(-bounds, 1, kind="stable")
            live, done, wave = np.arange(len(some)), 0, 1
            while len(live) and done < len(starts):
                blocks = order[live, done:done + wave]
                use = bounds[live[:, None], blocks] >= best.bar[a + live, None]
                who, at = np.nonzero(use)
                by_block = np.argsort(blocks[who, at], kind="stable")
                who, at = who[by_block], blocks[who, at][by_block]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at)) + 1):
                    if len(part):
                        rows, first = live[who[part]], starts[at[part[0]]]
                        best.add(a + rows, some[rows] @ weights[first:first + BLOCK].T, docs.ids[first:first + BLOCK])
                live, done, wave = live[use[:, -1]], done + wave, 2 * wave
        return best

    return walk


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The ``k`` rows with the greatest inner product for each query, exactly; equal scores go by the smaller id.

    Both tables have an integer column ``key`` and an array column ``vector``; other columns are ignored.
    Components count as integers, ``floor(scale * x)``.  A query never finds rows of its own id.  With fewer than
    ``k`` others, it gets all of them.  Rows with a null id, a null vector or a component that is null or not finite
    take no part.  A shorter vector counts as filled up with zeros.  Of queries with the same id, the one with the
    least vector asks; repeated rows among the candidates each take a place.  Empty tables give no rows.

    Returns ``query_id``, ``rank`` (from 1), the found row's ``key`` and ``score``.
    """
    def taking_part(df: DataFrame) -> DataFrame:
        named = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("x"))
        return integer_vectors(named, "x", scale)

    docs = taking_part(rows)
    total = docs.count()
    centres = centres_of(docs, total)
    slices = sliced(docs, centres, total)
    asked = stored(with_cell(taking_part(queries).groupBy("id").agg(F.min("v").alias("v")), centres))
    found = best_everywhere(slices, asked, _walk(k), k)
    return found.select(F.col("id").alias("query_id"), "rank", F.col("id_found").alias(key), "score")

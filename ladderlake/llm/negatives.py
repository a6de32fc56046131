"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors of similar direction form clusters.  A cluster lies within an angle w of its centre.  A candidate at angle
a from that centre is at least a - w away from every member, so |candidate| cos(a - w) bounds its score with any
member of length one.  Candidates are sorted by this bound once for the cluster, and all members walk the same
list.  A member stops when the next bound can't reach what it still needs: then its result is certain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.tables import stored
from ladderlake.llm.vectors import (Best, Slice, best_everywhere, centres_of, elsewhere, integer_vectors, met, ranked,
                                    sliced, units, with_cell)

#: Anchors that walk a list together, and how far they go at first and at most before they look at the bound again.
TOGETHER = 1_024
STRIDES = (256, 4_096)
#: Rounding errors of angles, as a share of the vectors' lengths.
SLACK = 1e-6


def _shared_list(docs: Slice, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slice's rows by falling bound, these bounds for a member of length one, and the members' lengths."""
    if "units" not in docs.kept:
        docs.kept["units"] = units(docs.vectors)
    directions, lengths = docs.kept["units"]
    own, own_lengths = units(members)
    centre = units(own.sum(0)[None])[0][0]
    widest = np.arccos(np.clip(own[own_lengths > 0] @ centre, -1, 1)).max(initial=0)
    angles = np.arccos(np.clip(directions @ centre, -1, 1))
    bounds = lengths * (np.cos(np.maximum(angles - widest, 0)) + SLACK)
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order], own_lengths


def _walk(k: int, same_label: bool):
    """Find each anchor's ``k`` best rows of its own label, or of other labels for each of its ``targets``."""
    def walk(docs: Slice, anchors: pa.RecordBatch) -> Best:
        q, vectors = docs.both(anchors.column("v"))
        labels, ids = anchors.column("label").to_numpy(), anchors.column("id").to_numpy()
        if same_label:
            best = Best(k, np.arange(len(q)), ids, anchors.column("floor").to_numpy())
        else:
            targets = anchors.column("targets")
            owner = np.repeat(np.arange(len(q)), np.diff(targets.offsets.to_numpy()))
            low, high = (targets.flatten().field(name).to_numpy() for name in ("low", "high"))
            best = Best(k, owner, ids[owner], low, high)
        cells = anchors.column("cell").to_numpy()
        starts = np.flatnonzero(np.append(True, np.diff(cells) != 0))
        for a, b in zip(starts, [*starts[1:], len(q)]):
            for c in range(a, b, TOGETHER):
                members = np.arange(c, min(c + TOGETHER, b))
                order, bounds, lengths = _shared_list(docs, q[members])
                entries = np.flatnonzero((best.owner >= members[0]) & (best.owner <= members[-1]))
                at, stride = 0, STRIDES[0]
                while at < len(order):
                    entries = entries[bounds[at] * lengths[best.owner[entries] - c] >= best.bar[entries]]
                    if not len(entries):
                        break
                    rows = order[at:at + stride]
                    walkers, place = np.unique(best.owner[entries], return_inverse=True)
                    allowed = (docs.labels[rows] == labels[walkers, None]) == same_label
                    scores = q[walkers] @ vectors[rows].T
                    best.add(entries, scores[place], docs.ids[rows], allowed[place])
                    at, stride = at + stride, min(2 * stride, STRIDES[1])
        return best

    return walk


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``: the best ``negatives`` that don't outscore the positive.

    ``anchor`` tells which rows of ``rows`` are anchors.  Scores are inner products of components ``floor(scale * x)``,
    and equal scores go by the smaller id.  Positives are the anchor's best other rows of the same label; negatives
    have another label and a score of at least ``percent`` % of the positive's and at most all of it.  Where there
    are fewer, all are returned; an anchor or positive without any gives no rows, and a positive of negative score
    has none.  Rows with a null id, label or vector, or with a component that is null or not finite, take no part.
    Of anchors with the same id, the one with the least label and vector counts; repeated rows among the candidates
    each take a place.  Other columns are ignored, and empty tables give no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    whole = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    docs = integer_vectors(whole.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector).alias("x")), "x", scale)
    total = docs.count()
    centres = centres_of(docs, total)
    slices = sliced(docs, centres, total)
    asked = slices.where("anchor").groupBy("id").agg(F.min(F.struct("label", "v", "cell")).alias("_a"))
    asked = stored(asked.select("id", "_a.*"))
    slices = slices.drop("anchor")

    good = best_everywhere(slices, asked, _walk(positives, True), positives)
    low = F.expr(f"(score * {int(percent)} + 99) div 100")  # rounded up; above the score where that is negative
    target = F.struct("rank", low.alias("low"), F.col("score").alias("high"), F.col("id_found").alias("positive"))
    wanted = stored(good.groupBy("id", "label", "cell", "v").agg(F.sort_array(F.collect_list(target)).alias("targets")))
    bad = ranked(met(slices, elsewhere(slices, wanted), _walk(negatives, False)), ["id", "target"], negatives)
    positive = F.get("targets", F.col("target"))
    return bad.select(F.col("id").alias("anchor_id"), positive["positive"].alias("positive_id"), "rank",
                      F.col("id_found").alias("negative_id"), positive["high"].alias("positive_score"),
                      F.col("score").alias("negative_score"))

"""Vector searches and the filter audit against brute force, on small rows made up here."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ladderlake.llm import negatives, queries, topk, vectors
from ladderlake.llm.filter_audit import audit_filters, path_counts, with_earlier_copy
from ladderlake.llm.negatives import hard_negatives
from ladderlake.llm.topk import top_k

SCHEMA = "vec_id long, embedding array<double>, label int, id int, v string, score int, slice int"


def made_up_vectors() -> list:
    """Two crowded directions, some noise, equal and repeated rows, zeros, short and unusable vectors."""
    rng = random.Random(3)
    around = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(2)]
    rows = []
    for i in range(240):
        base, spread = (around[i % 2], 0.05) if i % 3 else ([0] * 6, 1)
        rows.append((i, [x + rng.gauss(0, spread) for x in base], rng.randrange(3)))
    rows += [(300 + i, rows[7][1], i % 3) for i in range(12)] + [rows[20], rows[21], rows[21]]
    rows += [(400, [0.0] * 6, 1), (401, [1.0, 2.0], 2), (402, [], 0), (403, None, 1), (404, [1.0, None], 1), (410, [3e5, 1.0], 1),
             (405, [math.nan] * 6, 0), (406, [math.inf, 1.0], 2), (407, [1.0] * 6, None), (None, [1.0] * 6, 1), (408, [1e9], 1)]
    return rows


@pytest.fixture(scope="module")
def made_up():
    return made_up_vectors()


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    monkeypatch.setattr(vectors, "FEWEST", 40)
    monkeypatch.setattr(topk, "BLOCK", 8)
    monkeypatch.setattr(topk, "TOGETHER", 7)
    monkeypatch.setattr(negatives, "TOGETHER", 5)
    monkeypatch.setattr(negatives, "STRIDES", (4, 16))


def usable(rows: list) -> list:
    """Id, padded integer vector and label of each row that takes part."""
    fine = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and abs(x) < 2**18 or x == 3e5 for x in r[1])]
    return [(i, [math.floor(256 * x) for x in v] + [0] * (6 - len(v)), label) for i, v, label in fine
            if not any(math.isnan(x) for x in v) and all(abs(256 * x) < vectors.LARGEST for x in v)]


def best(rows: list, i: int, v: list, k: int, fits=lambda label, score: True) -> list:
    scored = [(-sum(a * b for a, b in zip(v, w)), j) for j, w, label in rows
              if j != i and fits(label, sum(a * b for a, b in zip(v, w)))]
    return [(j, -s) for s, j in sorted(scored)[:k]]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "clash", 2, 3) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("k", [1, 5, 300])
def test_top_k_equals_all_products(spark, made_up, k):
    rows, ok = table(spark, made_up), usable(made_up)
    asking = {i: v for i, v, _ in ok if i % 10 == 0}
    want = [(i, rank + 1, *hit) for i, v in asking.items() for rank, hit in enumerate(best(ok, i, v, k))]
    got = top_k(rows, rows.where("vec_id % 10 = 0"), k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_hard_negatives_equal_all_products(spark, made_up):
    ok = [r for r in usable(made_up) if r[2] is not None]
    want = []
    for i, v, label in {r[0]: r for r in ok if r[0] % 10 == 0}.values():
        for j, high in best(ok, i, v, 4, lambda x, s: x == label):
            near = best(ok, i, v, 3, lambda x, s: x != label and 80 * high <= 100 * s <= 100 * high)
            want += [(i, j, rank + 1, n, high, s) for rank, (n, s) in enumerate(near)]
    got = hard_negatives(table(spark, made_up), F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_searches_of_empty_tables_find_nothing(spark, made_up):
    rows = table(spark, made_up)
    assert top_k(rows.limit(0), rows).count() == top_k(rows, rows.limit(0)).count() == 0
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == hard_negatives(rows, F.lit(False)).count() == 0


def test_most_blocks_are_passed_over_when_vectors_are_crowded():
    rng = np.random.default_rng(1)
    around = rng.normal(size=(16, 32)) * 50
    cells = np.repeat(np.arange(16), 64)
    v = np.floor(around[cells] + rng.normal(size=(1024, 32))).astype(np.int32)
    columns = {"id": np.arange(1024), "cell": cells.astype(np.int32), "v": list(v), "floor": np.full(1024, vectors.NONE)}
    batch = pa.RecordBatch.from_pydict(columns)
    seen = []

    class Counting(vectors.Best):
        def add(self, entries, scores, ids, allowed=None):
            seen.append(scores.size)
            super().add(entries, scores, ids, allowed)

    original, topk.Best = topk.Best, Counting
    try:
        found = topk._walk(3)(vectors.Slice([batch]), batch)
    finally:
        topk.Best = original
    products = v.astype(int) @ v.astype(int).T
    np.fill_diagonal(products, vectors.NONE)
    assert (found.scores == -np.sort(-products, 1)[:, :3]).all()
    assert sum(seen) < products.size / 4


def test_every_order_of_filters_equals_applying_them(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["x", "y", None]), *[rng.choice([True, False, False, None]) for _ in range(5)]) for _ in range(200)]
    docs = spark.createDataFrame([*rows, rows[0]], "part string, a boolean, b boolean, c boolean, good boolean, state boolean")
    got = audit_filters(docs, {x: F.col(x) for x in "abc"}, F.col("part"), {"good_lost": F.col("good")})
    rows.append(rows[0])
    want = {}
    for part in ("x", "y", None):
        total = dict.fromkeys("abc", 0)
        for order in itertools.permutations("abc"):
            left = own = [r for r in rows if r[0] == part]
            for step, name in enumerate(order):
                f = "abc".index(name) + 1
                hit, failing = [r for r in left if r[f]], [r for r in own if r[f]]
                left = [r for r in left if not r[f]]
                total[name] += len(hit)
                want[part, "".join(order), step + 1] = [
                    len(left), len(hit), len(failing) - len(hit), sum(sum(map(bool, r[1:4])) == 1 for r in failing),
                    sum(bool(r[4]) for r in hit)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(total[order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == want
    assert audit_filters(docs.limit(0), {"a": F.col("a")}, F.col("part"), {}).count() == 0
    assert sum(orders for _, f, orders in path_counts(5) if f == 0) == math.factorial(5)
    with pytest.raises(ValueError):
        audit_filters(docs, {}, F.col("part"), {})


def test_earlier_copies(spark):
    rows = spark.createDataFrame([(3, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "a"), (None, "c"), (5, None), (6, None)], "id int, d string")
    got = [tuple(r) for r in with_earlier_copy(rows, "id", "d").where("has_earlier_copy").select("id", "d").collect()]
    assert got == [(3, "a")]


def test_whole_table_searches(spark, tmp_path, made_up):
    table(spark, made_up).select("vec_id", "embedding", "label").write.parquet(f"{tmp_path}/embeddings.parquet")
    ok = usable(made_up)
    want = [(i, rank + 1, *hit) for i, v in {i: v for i, v, _ in ok if i % 50 == 0}.items()
            for rank, hit in enumerate(best(ok, i, v, 5))]
    assert sorted(map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect())) == sorted(want)
    ids = {r.anchor_id for r in queries.negatives_of_anchors(spark, str(tmp_path)).collect()}
    assert ids <= {0, 100, 200, 300, 400}


def test_filters_of_whole_documents(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(100))
    docs = [(1, long, "en"), (2, long, "en"), (3, None, None), (4, "", ""), (5, "a a | A", "en"), (6, long + " Z" * 300, "de")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1, 0), (5, 0, 1), (5, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    assert len(got) == 3 * 600
    assert got["en", "ABCDE", 1] == (2, 1, 0, 0, 0, 1, 30)
    assert got["en", "ABCDE", 5] == (1, 1, 0, 1, 1, 0, 120)
    assert got["en", "ABCDE", 4][:4] == (2, 0, 1, 0)
    assert got["", "EABCD", 1] == (1, 1, 0, 0, 0, 0, 60) and got["", "EABCD", 2] == (0, 1, 1, 1, 0, 0, 180)
    assert got["de", "BCADE", 2][:4] == (0, 0, 1, 0)

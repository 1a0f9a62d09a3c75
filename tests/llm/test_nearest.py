import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import nearest
from footfall.llm.nearest import nearest_neighbours


def plain(ids, vectors, k):
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score.round(12))) if j != i][:k]
        out[int(ids[i])] = [int(ids[j]) for j in order]
    return out


def search(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0, **options).toPandas()
    assert (found.groupby("query_id")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1)))).all()
    return {int(q): g.sort_values("rank").vec_id.tolist() for q, g in found.groupby("query_id")}


def test_recall_with_clusters_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 64)
    make = np.random.default_rng(5)
    x = make.normal(size=(1500, 24)).astype(np.float32)
    x[:500] = x[0] + 0.1 * x[:500]
    got = search(spark, [(i, v.tolist(), "x") for i, v in enumerate(x)], k=10)
    want = plain(np.arange(len(x)), x.astype(float), 10)
    assert got.keys() == want.keys()
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * sum(map(len, want.values()))


@pytest.mark.parametrize("block", [4096, 8])
def test_isolated_vectors_find_their_neighbours_too(spark, monkeypatch, block):
    # Small blocks make buckets of two axes.
    monkeypatch.setattr(nearest, "BLOCK", block)
    make = np.random.default_rng(3)
    centres = make.normal(size=(30, 32))
    x = centres[np.arange(3000) % 30] + 0.15 * make.normal(size=(3000, 32))
    alone = np.arange(0, 3000, 100)
    x[alone] = make.normal(size=(len(alone), 32))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    got = search(spark, [(i, v.tolist(), "x") for i, v in enumerate(x)])
    want = plain(np.arange(len(x)), x.astype(float), 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())

    def recall(queries):
        return np.mean([len(set(got[q]) & set(want[q])) / 20 for q in queries])

    assert recall(want) >= 0.9 and recall(alone.tolist()) >= 0.9


def test_scores_are_inner_products_of_vectors_of_any_length(spark):
    x = np.random.default_rng(9).normal(size=(300, 8)) * np.linspace(0.5, 2, 300)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=5).toPandas()
    want = plain(np.arange(300), x, 5)
    assert np.allclose(found.score, (x[found.query_id] * x[found.vec_id]).sum(axis=1), rtol=1e-12)
    hits = sum(len(set(g.vec_id) & set(want[q])) for q, g in found.groupby("query_id"))
    assert len(found) == 75 and hits >= 68


def test_few_and_odd_vectors(spark):
    one = [1.0, 0.0, 0.0]
    rows = [(20, one, "x"), (3, one, "x"), (2, one, None), (2, one, None), (1, [0.5, 0.5, 0.0], "x"), (40, [-1.0, 0.0, 0.0], "x"),
            (5, None, "x"), (6, [0.0] * 3, "x"), (7, [1.0, None, 0.0], "x"), (8, [float("nan"), 1.0, 0.0], "x"),
            (60, [float("inf"), 1.0, 0.0], "x"), (9, [1.0], "x"), (None, one, "x")]
    assert search(spark, rows) == {20: [2, 3, 1, 40], 40: [1, 2, 3, 20]}
    assert search(spark, rows[1:4]) == {} and search(spark, []) == {} and search(spark, rows[:1]) == {}

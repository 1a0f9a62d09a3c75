"""The junk lines here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from footfall.llm.quality import fit_quality, line_features, marginals, quality_scorer


def test_marginals_equal_a_sum_over_all_labellings():
    make = np.random.default_rng(2)
    bounds, link = np.array([0, 1, 5, 8]), make.normal(size=(2, 2))
    good = make.normal(size=8)
    got, pairs, later = marginals(good, bounds, link)
    for a, b in zip(bounds, bounds[1:]):
        total, line, pair = 0.0, np.zeros(b - a), np.zeros((b - a, 2, 2))
        for code in range(2 ** (b - a)):
            y = [(code >> t) & 1 for t in range(b - a)]
            p = np.exp(sum(y * good[a:b]) + sum(link[i, j] for i, j in zip(y, y[1:])))
            total, line = total + p, line + p * np.array(y)
            for t in range(1, b - a):
                pair[t, y[t - 1], y[t]] += p
        assert np.allclose(got[a:b], line / total)
        assert np.allclose(pairs[np.isin(later, range(a + 1, b))], pair[1:] / total)


def test_every_document_has_lines():
    texts = pa.array(["", None, "a\nb", "", "c\n", "\n\n", ""])
    ((places, rows, lengths),) = line_features(texts)
    assert places.tolist() == [0, 1, 2, 4, 5, 6, 8] and lengths.tolist() == [0, 0, 2, 1, 0, 2, 1, 1, 0]
    assert len(rows) == 9


def text(good, pick):
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(60)]
    lines = [" ".join(words[i:i + 10]) for i in range(0, 60, 10)]
    if not good:
        lines[1:] = [line.upper() + "!!! $$$" for line in lines[1:]]
    return "\n".join(lines)


def test_held_out_documents_are_told_apart(spark):
    pick = random.Random(4)
    rows = [(i, text(i % 3 > 0, pick), "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0)) for i in range(150)] * 2 + [(0, 1), (None, 1), (3, None), (9999, 1)],
        "doc_id long, quality int")
    model = fit_quality(docs.select("doc_id", "text"), labels)
    scored = docs.withColumn("score", quality_scorer(spark, model)("text")).filter("doc_id >= 150").collect()
    assert len(scored) == 150
    assert np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 3 > 0) for r in scored]) > 0.97


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "\n\n"), (None, "x " * 100_000)], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r[0] for r in docs.select(quality_scorer(spark, model)("text")).collect()]
    assert scores == [0.5] * 4
    assert docs.limit(0).select(quality_scorer(spark, model)("text")).count() == 0

import random

import pytest

from footfall.llm import near_duplicates as nd


def plain(docs, width, percent):
    """Component of each id by comparing all pairs."""
    sets, up = {}, {i: i for i, _ in docs}
    for i, text in docs:
        words = (text or "").lower().split()
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()

    def find(i):
        while up[i] != i:
            i = up[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                up[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def corpus():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    docs = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "one two"), (6, "One  TWO"), (7, "w0 " * 9000)]
    for group in range(12):
        base = [pick.choice(words) for _ in range(pick.randint(5, 80))]
        for _ in range(pick.randint(1, 25)):
            copy = [pick.choice(words) if pick.random() < 0.05 else w for w in base]
            docs.append((len(docs), " ".join(copy)))
    return docs


@pytest.mark.parametrize("width,block", [(2, 2048), (5, 2048), (2, 5)])
def test_components_equal_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(nd, "BLOCK_CLASSES", block)
    docs = corpus()
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, class string, n int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in nd.near_duplicates(rows, width).collect()}
    assert got == plain(docs, width, 80)


def test_odd_rows(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (5, "x y z"), (2, "x y z"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in nd.near_duplicates(docs).collect())
    assert got == [(-1, -1, True), (-1, -1, True), (2, 2, True), (5, 2, False), (5, 5, True), (5, 5, True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0

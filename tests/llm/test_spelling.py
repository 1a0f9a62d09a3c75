import random
from collections import Counter

import pytest

from footfall.llm import spelling


def plain_variants(counts):
    """Tries every word with one letter inserted, deleted or replaced."""
    letters, out = sorted({c for w in counts for c in w}), {}
    for w, n in counts.items():
        near = {w[:i] + x + w[i:] for i in range(len(w) + 1) for x in letters}
        near |= {w[:i] + x + w[i + 1:] for i in range(len(w)) for x in ["", *letters]}
        near = [x for x in near if x in counts and x != w]
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        out[w] = (form if form and counts[form] >= 5 * n else None, n, len(near))
    return out


def made_up_words(seed):
    """Words of few letters invented for the test, so that many are near."""
    rng = random.Random(seed)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))): rng.choice([5, 6, 30, 200]) for _ in range(700)}
    return counts | {"x" * 3000: 5, "x" * 2999 + "y": 40, "rare😀s": 5, "rare😀": 9, "short": 50}


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 40])
def test_variants_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    counts = made_up_words(block)
    words = spark.createDataFrame([(w, "more") for w, n in counts.items() for _ in range(n)] + [("unseen", ""), (None, "")], "word string, n string")
    rows = {r.word: r for r in spelling.spelling_variants(words).collect()}
    want = plain_variants({w: n for w, n in counts.items() if len(w) >= 6})
    assert {w: (r.form, r.n, r.n_near) for w, r in rows.items()} == want
    for r in rows.values():
        end = r.word
        while want[end][0]:
            end = want[end][0]
        assert r.root == end and r.form_n == (counts[r.form] if r.form else None)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string"), more_frequent=1)


def test_runs_of_letters(spark):
    text = "Élan ELANEN's straße-bahnen 12abcdef34 short übermäßig\nÀB" + "c" * 5000
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = Counter(r.word for r in spelling.letter_runs(docs).collect())
    # Only A to Z change to lower case.
    assert got == Counter(["elanen", "straße", "bahnen", "abcdef", "übermäßig", "Àb" + "c" * 5000])

import re

from footfall.llm.decontamination import is_contaminated, n_hit, with_benchmark_hits, without_spans

LONG = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
ITEMS = [(1, LONG), (2, "Short item"), (3, ""), (4, None), (None, "filler"), (2, "Short item")]
DOCS = [
    (1, "é — " + LONG.upper().replace(" ", "_  ") + "! the end"),
    (2, "one two three four five six seven eight nine ten eleven twelve"),
    (3, "a short\nitem, a short item"),
    (4, "short"), (4, "item"),
    (5, ""), (6, None),
    (7, "filler " * 30_000 + LONG),
    (8, "one two three four five six seven eight nine ten eleven twelve thirteen short item"),
]


def plain(text):
    """Words, hit words and items of a text, by looking everywhere."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = split.findall((text or "").lower())
    hit, items = set(), set()
    for name, item in ITEMS:
        item = split.findall((item or "").lower())
        if name is None or not item:
            continue
        n = min(13, len(item))
        for a in range(len(item) - n + 1):
            for k in range(len(words) - n + 1):
                if words[k] == item[a] and words[k:k + n] == item[a:a + n]:
                    hit.update(range(k, k + n))
                    items.add(str(name))
    return len(words), len(hit), sorted(items)


def test_hits_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(*d, i) for i, d in enumerate(DOCS)], "doc_id long, text string, row int")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    for size in (64_000_000, 40):
        found = with_benchmark_hits(docs, bench, "h", set_bytes=size)
        for r in found.select("row", "h.n_words", n_hit("h"), "h.items", is_contaminated("h")).collect():
            n, hit, items = plain(DOCS[r[0]][1])
            assert (r[1], r[2], r[3], r[4]) == (n, hit, items, hit > 0 and 20 * hit >= n), DOCS[r[0]][1][:80]


def test_spans_are_cut(spark):
    docs = spark.createDataFrame([("é a short item, b",), ("none",), (None,)], "text string")
    found = with_benchmark_hits(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), "h")
    assert [r[0] for r in found.select(without_spans(found["text"], "h")).collect()] == ["é a , b", "none", None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame(DOCS[:2], "doc_id long, text string")
    assert [r[0] for r in with_benchmark_hits(docs, none, "h").select(n_hit("h")).collect()] == [0, 0]
    assert with_benchmark_hits(none, none, "h").count() == 0

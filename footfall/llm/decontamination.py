"""Benchmark passages in training documents.

A benchmark item is found where 13 of its words in a row, or the whole of a
shorter item, occur in a document.  The windows of the benchmark are a small
hash set that every task gets; documents are scanned once, and every hit is
confirmed on the words themselves.  A benchmark beyond the size of one such set
is scanned for in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from footfall.llm.storage import parts, stored, table
from footfall.llm.words import WORD_LIKE, chained, words

WINDOW_WORDS = 13
# Benchmark text, in bytes, whose windows one hash set holds.
SET_BYTES = 64_000_000
FILTER_BITS = 22

HITS = "struct<n_words:bigint,spans:array<struct<word:bigint,until:bigint,start:bigint,end:bigint>>,items:array<string>>"


class WindowSet:
    """The windows of some benchmark items by length and hash."""

    def __init__(self, items: list[tuple[str, str]]):
        self.by_length: dict[int, dict[int, dict[bytes, list[str]]]] = {}
        for found in words(pa.array([text for _, text in items], pa.string()), WORD_LIKE):
            for i in range(found.last - found.first):
                a, b = found.bounds[i], found.bounds[i + 1]
                n = min(WINDOW_WORDS, b - a)
                for k, h in enumerate(chained(found.hashes[a:b], n) if n else ()):
                    passage = self.passage(found, a + k, n)
                    names = self.by_length.setdefault(int(n), {}).setdefault(int(h), {}).setdefault(passage, [])
                    names.append(items[found.first + i][0])
        self.filters = {}
        for n, known in self.by_length.items():
            self.filters[n] = np.zeros(1 << FILTER_BITS, dtype=bool)
            self.filters[n][np.fromiter(known, np.uint64, len(known)) >> np.uint64(64 - FILTER_BITS)] = True

    @staticmethod
    def passage(found, first: int, n: int) -> bytes:
        return b" ".join(found.text[found.starts[k]:found.ends[k]].tobytes() for k in range(first, first + n))

    def hits(self, found) -> Iterator[tuple[int, int, list[str]]]:
        """``(first word, number of words, items)`` of every window in a block."""
        for n, known in self.by_length.items():
            seen = chained(found.hashes, n)
            for k in np.flatnonzero(self.filters[n][seen >> np.uint64(64 - FILTER_BITS)]).tolist():
                passages = known.get(int(seen[k]))
                if passages and (items := passages.get(self.passage(found, k, n))):
                    yield k, n, items


def _scanner(spark: SparkSession, items: list[tuple[str, str]]):
    known = spark.sparkContext.broadcast(WindowSet(items))

    @arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for found in words(texts, WORD_LIKE):
                counts = np.diff(found.bounds)
                rows = [{"n_words": int(n), "spans": [], "items": []} for n in counts]
                for k, n, items in sorted(known.value.hits(found)):
                    doc = int(np.searchsorted(found.bounds, k, side="right")) - 1
                    if k + n > found.bounds[doc + 1]:
                        continue
                    row, first = rows[doc], k - int(found.bounds[doc])
                    row["items"].extend(items)
                    spans = row["spans"]
                    if spans and spans[-1]["until"] >= first:
                        spans[-1]["until"] = max(spans[-1]["until"], first + n)
                    else:
                        spans.append({"word": first, "until": first + n})
                for doc, row in enumerate(rows):
                    if row["spans"]:
                        # Bytes to characters: all but those that continue one.
                        at = found.places[doc]
                        before = np.cumsum((found.text[at:found.places[doc + 1]] & 0xC0) != 0x80)
                        for s in row["spans"]:
                            w = found.bounds[doc]
                            s["start"] = int(before[found.starts[w + s["word"]] - at]) - 1
                            s["end"] = int(before[found.ends[w + s["until"] - 1] - at - 1])
                        row["items"] = sorted(set(row["items"]))
                out += rows
            yield pa.array(out, _hits_type())

    return scan


def _hits_type() -> pa.DataType:
    span = pa.struct([(k, pa.int64()) for k in ("word", "until", "start", "end")])
    return pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, into: str, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text",
                        set_bytes: int = SET_BYTES) -> DataFrame:
    """``docs`` with a column ``into``: ``(n_words, spans, items)``.

    ``spans`` are the stretches that benchmark windows cover, in words and in
    characters; ``items`` the ids, as text, of the items found.  Words are
    letters, digits and all beyond ASCII, in lower case.  Null and empty texts
    have no words.  Items without an id or without words are never found;
    repeated ids count once.  An empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    passes = parts(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0, set_bytes)
    for i in range(passes):
        some = items.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == i) if passes > 1 else items
        hits = _scanner(spark, [tuple(r) for r in some.collect()]).asNondeterministic()(F.col(text_col))
        if i == 0:
            docs = docs.withColumn(into, hits)
        else:
            docs = stored(docs, "scanned").withColumn("__more", hits).withColumn(into, F.struct(
                F.col(f"{into}.n_words").alias("n_words"),
                F.concat(f"{into}.spans", "__more.spans").alias("spans"),
                F.array_sort(F.array_union(f"{into}.items", "__more.items")).alias("items"),
            )).drop("__more")
    return docs


def n_hit(hits: str) -> Column:
    """Words that any window covers."""
    each = F.transform(F.col(f"{hits}.spans"), lambda s: F.sequence(s["word"], s["until"] - 1))
    return F.size(F.array_distinct(F.flatten(each))).cast("long")


def is_contaminated(hits: str, one_in: int = 20) -> Column:
    """Whether benchmark windows cover at least one in ``one_in`` words."""
    return (n_hit(hits) > 0) & (one_in * n_hit(hits) >= F.col(f"{hits}.n_words"))


def without_spans(text: Column, hits: str) -> Column:
    """``text`` without the stretches that benchmark windows cover."""
    spans = F.array_sort(F.transform(F.col(f"{hits}.spans"), lambda s: F.struct(s["start"], s["end"])))
    kept = F.aggregate(
        spans, F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), F.greatest(
                s["start"] - done["at"], F.lit(0)).cast("int"))).alias("kept"),
            F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["kept"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))),
    )
    return F.when(F.size(spans) > 0, kept).otherwise(text)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, table(spark, data_dir, "benchmark"), "hits")
    return found.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), n_hit("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated("hits").alias("contaminated"),
    )

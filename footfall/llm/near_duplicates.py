"""Near-duplicate documents by MinHash signatures and exact confirmation.

1. A document's shingles become a signature of coordinates.  Documents with the
   same shingles form one class and count once from there on.
2. Similar classes agree on many coordinates.  If two agree on at least ``MATCHES``
   of them, they share one of the first ``COORDINATES - MATCHES + 1`` in any order
   common to all.  So each class is posted under its rarest coordinate values
   only, and values that nobody shares are skipped.
3. Under each value, agreeing coordinates are counted.  Classes that are already
   connected are skipped, so a group costs links in proportion to its size.
4. The groups so found hold every link.  Within them full shingle sets are
   compared, and what is similar enough is linked.

Groups too large for one task are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.llm.storage import in_parts, parts, stored, table
from footfall.llm.words import NOT_SPACE, chained, mixed, words
from footfall.operators.graph import connected_components
from footfall.operators.joins import join_dimension

COORDINATES = 48
# At a similarity of 0.8 about one pair in 100,000 agrees on fewer.
MATCHES = 26
PREFIX = COORDINATES - MATCHES + 1

# Sizes of one comparison: classes under a value or in a group, and shingles.
BLOCK_CLASSES = 2048
BLOCK_SHINGLES = 2_000_000
PART_ROWS = 100_000

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Per block of documents, the distinct shingles of each as sorted hashes.
    Fewer words than ``width`` make one shingle, none make none."""
    for found in words(texts, NOT_SPACE):
        bounds = found.bounds.tolist()
        yield [
            np.unique(chained(found.hashes[a:b], min(width, b - a))) if b > a else found.hashes[:0]
            for a, b in zip(bounds, bounds[1:])
        ]


def class_of(shingles: np.ndarray) -> int:
    """A number for a set of shingles; equal sets have the same."""
    total = mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mixed(np.array([total]))[0].astype(np.int64))


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, class, n, signature)``; class and signature are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in shingle_sets(batch["text"], width):
                sizes = np.array([len(s) for s in sets])
                full = [s for s in sets if len(s)]
                if full:
                    flat, bounds = np.concatenate(full), np.cumsum([0, *sizes[sizes > 0][:-1]])
                    least = np.stack([np.minimum.reduceat((flat ^ (flat >> np.uint64(31))) * seed, bounds)
                                      for seed in _SEEDS], axis=1)
                    # The upper halves tell coordinates apart well enough.
                    coordinates = iter((least >> np.uint64(32)).astype(np.uint32))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(done, len(sets)),
                    "class": pa.array([class_of(s) if len(s) else None for s in sets], pa.int64()),
                    "n": pa.array(sizes, pa.int64()),
                    "signature": pa.array([next(coordinates).tobytes() if len(s) else None for s in sets], pa.binary()),
                })
                done += len(sets)

    return docs.mapInArrow(sign, "doc_id long, class long, n long, signature binary")


def _postings(classes: DataFrame) -> DataFrame:
    """``(value, n_posted, place, class, signature)`` for the prefix of every class,
    without values that one class has alone.  A class with any has one at PREFIX."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
            values = mixed((values.astype(np.uint64) << np.uint64(8)) + np.arange(COORDINATES, dtype=np.uint64))
            yield pa.record_batch({
                "value": pa.array(values.ravel().view(np.int64)),
                "class": pa.array(np.repeat(np.array(batch["class"]), COORDINATES)),
            })

    values = classes.select("class", "signature").mapInArrow(post, "value long, class long")
    shared = values.groupBy("value").agg(F.count("*").alias("n_posted")).filter("n_posted > 1")
    mine = Window.partitionBy("class")
    # Values of one class alone come first in the order, without being posted.
    place = F.row_number().over(mine.orderBy("n_posted", "value")) + COORDINATES - F.count("*").over(mine)
    prefix = values.join(shared, "value").withColumn("place", place).filter(F.col("place") <= PREFIX)
    return prefix.join(classes.select("class", "signature"), "class").select(
        "value", "n_posted", "place", "class", "signature")


def _in_blocks(rows: DataFrame, n_blocks) -> DataFrame:
    """Deals the rows of a key into blocks, and sends each to every pair of
    blocks (``i``, ``j``) that it belongs to."""
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return rows.withColumn("blocks", n_blocks.cast("long")).withColumn("block", block).withColumn(
        "other", other).withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop(
        "blocks", "block", "other")


class Groups:
    """Rows joined into groups, each known by its first row."""

    def __init__(self, n: int):
        self.first = np.arange(n)

    def find(self, i: int) -> int:
        while self.first[i] != i:
            self.first[i] = i = self.first[self.first[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.first[max(i, j)] = min(i, j)

    def flatten(self) -> np.ndarray:
        while (self.first != (up := self.first[self.first])).any():
            self.first = up
        return self.first


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run begins, with
    the end."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.append(np.flatnonzero(new), len(order))


def _agreeing(rows: pa.Table) -> pa.Table:
    """Links between classes under the same value that agree on enough coordinates."""
    order, runs = _runs(*(np.array(rows[k]) for k in ("value", "i", "j")))
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)[order]
    run_end = np.repeat(runs[1:], np.diff(runs))
    # Known groups stay one here, whatever the value their classes met under.
    names, node = np.unique(np.array(rows["known"])[order], return_inverse=True)
    groups, left = Groups(len(names)), np.arange(len(order))
    for apart in range(1, int(np.diff(runs).max())):
        left = left[left + apart < run_end[left]]
        of = groups.flatten()
        a = left[of[node[left]] != of[node[left + apart]]]
        agree = (signatures[a] == signatures[a + apart]).sum(axis=1) >= MATCHES
        for x in a[agree].tolist():
            groups.join(int(node[x]), int(node[x + apart]))
    return _links(names, names[groups.flatten()])


def _met(posted: DataFrame) -> DataFrame:
    """Links (a, b) between the ``known`` groups of classes that are similar."""
    rows = _in_blocks(posted, F.ceil(F.col("n_posted") / BLOCK_CLASSES))
    return in_parts(rows, parts(posted.count(), PART_ROWS), ["value", "i", "j"], _agreeing, "a long, b long")


def _similar_classes(posted: DataFrame) -> DataFrame:
    """``(class, group)`` of every class that is similar to another.

    Classes first meet under one value each, the most common of their prefix.
    That joins most of a large group, which then counts as one for the rest.
    """
    first = connected_components(_met(posted.filter(F.col("place") == PREFIX).withColumn("known", F.col("class"))), "a", "b")
    joined = posted.join(first, F.col("class") == F.col("vertex"), "left").withColumn(
        "known", F.coalesce("component", "class")).drop("vertex", "component")
    return connected_components(first.toDF("a", "b").union(_met(joined)), "a", "b").toDF("class", "group")


def _links(a: np.ndarray, b: np.ndarray) -> pa.Table:
    apart = a != b
    return pa.table({"a": pa.array(a[apart], pa.int64()), "b": pa.array(b[apart], pa.int64())})


def _similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set that each of ``sets`` is linked with, directly or through others."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    _, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common, width = np.zeros((n, n), dtype=np.float32), max(256, (1 << 23) // n)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    group = np.arange(n)
    while True:
        least = np.where(linked, group[None, :], n).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == group).all():
            return group
        group = least


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents whose sets of ``width``-word shingles overlap by at least
    ``percent`` of their union are linked; ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document that has it.  Words are
    what stands between white space, A-Z in lower case.  Texts without words,
    and rows without an id, are linked with nothing and kept.  Rows that share
    an id are one document to ``kept``.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(docs, width), "signatures")
    classes = stored(
        signed.filter("class is not null and doc_id is not null").groupBy("class", "n").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("signature").alias("signature")),
        "classes",
    )
    posted = stored(_postings(classes), "postings")
    members = stored(_similar_classes(posted).join(classes.select("class", "n", "least_id"), "class"), "groups")
    sizes = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("n_blocks"))
    members = members.join(sizes, "group").select("class", "group", "n_blocks", F.col("least_id").alias("of"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in shingle_sets(batch["text"], width):
                rows = batch.slice(done, len(sets))
                done += len(sets)
                # An id may have other texts too.
                right = [i for i, c in enumerate(rows["class"].to_pylist()) if len(sets[i]) and class_of(sets[i]) == c]
                yield pa.record_batch({
                    **{k: rows[k].take(pa.array(right, pa.int64())) for k in ("class", "group", "n_blocks")},
                    "shingles": pa.array([sets[i].tobytes() for i in right], pa.binary()),
                })

    texts = join_dimension(docs, members, F.col("doc_id") == F.col("of")).select("class", "group", "n_blocks", "text")
    sets = texts.mapInArrow(with_sets, "class long, group long, n_blocks long, shingles binary")
    sets = _in_blocks(sets, F.col("n_blocks"))

    def linked(rows: pa.Table) -> pa.Table:
        order, runs = _runs(*(np.array(rows[k]) for k in ("group", "i", "j")))
        classes, shingles = np.array(rows["class"])[order], rows["shingles"].take(pa.array(order)).to_pylist()
        first = np.concatenate([
            a + _similar_groups([np.frombuffer(s, np.uint64) for s in shingles[a:b]], percent)
            for a, b in zip(runs[:-1].tolist(), runs[1:].tolist())
        ])
        return _links(classes, classes[first])

    total = members.join(classes.select("class", "n"), "class").agg(F.sum(F.col("n") * F.col("n_blocks"))).first()[0]
    links = in_parts(sets, parts(total or 0, BLOCK_SHINGLES), ["group", "i", "j"], linked, "a long, b long")
    component = connected_components(links, "a", "b")
    joined = (
        component.join(classes, component["vertex"] == classes["class"])
        .select("class", "component", "least_id")
    )
    smallest = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    alone = classes.filter("copies > 1").join(joined, "class", "left_anti")
    known = joined.join(smallest, "component").select("class", "component_id").union(alone.select("class", "least_id"))
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "class", "n").join(known, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of words."""
    return near_duplicates(table(spark, data_dir, "documents"), width=2)

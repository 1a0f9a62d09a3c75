"""Approximate nearest neighbours by cross-polytope hashing.

Pseudo-rotations (random signs and fast Hadamard transforms, three times) turn
each unit vector; its bucket is the signed axis it then lies nearest to.  A query
looks into the buckets of the axes it lies nearest to itself, in several tables
with rotations of their own, and ranks what it finds by exact inner products.

How many buckets that takes depends on how near the neighbours are, and on nothing
else.  So each query first looks into a few buckets.  The last of the neighbours
found there bounds how far the true ones can be, and with that how many buckets it
has to look into: one in a dense cluster is done, an isolated one searches on.

In large tables buckets are also made of several axes, so that they stay small; a
query takes whichever kind leaves it less to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.llm.storage import stored, table

NEIGHBOURS = 20
TABLES = 4
RECALL = 0.96
# Buckets per table that every query looks into first.
FIRST_LOOK = 4
# Most buckets of several axes that a query looks into per table; one that would need
# more takes buckets of one axis, of which it can search all.
FINE_LOOK = 1024
# Cosines are told apart in steps of one part in this many.
COSINE_STEPS = 50
# Vectors, and queries, that one comparison takes at most on average.
BLOCK = 4096

HITS = "query_id long, hits array<struct<score:double,vec_id:bigint>>"


def _vectors(column: pa.Array, dim: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, dim)


class Rotations:
    """Buckets of unit vectors in every table; those of level ``n`` are made of ``n`` axes."""

    def __init__(self, dim: int, tables: int = TABLES, levels: int = 1, seed: int = 7):
        self.dim, self.width, self.tables, self.levels = dim, 1 << max(1, (dim - 1).bit_length()), tables, levels
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, levels, 3, self.width))

    def buckets(self, level: int) -> int:
        return (2 * self.width) ** level

    def _turned(self, x: np.ndarray, signs: np.ndarray) -> np.ndarray:
        for flips in signs:
            x = x * flips
            step = 1
            while step < self.width:
                pair = x.reshape(len(x), -1, 2, step)
                x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2)
                x = x.reshape(len(x), self.width)
                step *= 2
            x = x / math.sqrt(self.width)
        return x

    def axes(self, vectors: np.ndarray, table: int, level: int) -> list[np.ndarray]:
        """How near each vector lies to each signed axis, by rotation."""
        x = np.zeros((len(vectors), self.width))
        x[:, :self.dim] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = [self._turned(x, signs) for signs in self.signs[table, :level]]
        return [np.concatenate([t, -t], axis=1) for t in turned]

    def bucket(self, vectors: np.ndarray, table: int, level: int) -> np.ndarray:
        out = np.zeros(len(vectors), dtype=np.int64)
        for near in self.axes(vectors, table, level):
            out = out * near.shape[1] + near.argmax(axis=1)
        return out

    def nearest_buckets(self, vectors: np.ndarray, table: int, level: int, n: int) -> np.ndarray:
        """The ``n`` buckets that each vector lies nearest to, nearest first."""
        score, at = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), dtype=np.int64)
        for near in self.axes(vectors, table, level):
            # The best sums are made of the best parts, so only those go on.
            score = (score[:, :, None] + near[:, None, :]).reshape(len(vectors), -1)
            at = (at[:, :, None] * near.shape[1] + np.arange(near.shape[1])).reshape(len(vectors), -1)
            order = np.argsort(-score, axis=1, kind="stable")[:, :n]
            score, at = np.take_along_axis(score, order, axis=1), np.take_along_axis(at, order, axis=1)
        return at


@dataclass(frozen=True)
class Look:
    """Which buckets a query looks into: those from ``skip`` to ``stop`` by nearness,
    of one level, in the first ``tables`` tables."""

    level: int
    skip: int
    stop: int
    tables: int


def _buckets_needed(rotations: Rotations, level: int, recall: float, pairs: int = 512) -> np.ndarray:
    """Per step of the cosine, the buckets per table that hold a neighbour at that
    cosine with probability ``recall``; infinite if there are too many.  Rotations are
    random, so this holds for any data; it is measured on random pairs."""
    make = np.random.default_rng(11)
    x, aside = make.normal(size=(2, pairs, rotations.dim))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    most = rotations.buckets(1) if level == 1 else FINE_LOOK
    near = [np.concatenate([rotations.nearest_buckets(part, t, level, most) for part in np.array_split(x, 32)])
            for t in range(rotations.tables)]
    needed = np.full(COSINE_STEPS, np.inf)
    for step in range(1, COSINE_STEPS):
        cosine = step / COSINE_STEPS
        y, rank = cosine * x + math.sqrt(1 - cosine ** 2) * aside, np.full(pairs, np.inf)
        for t, buckets in enumerate(near):
            same = buckets == rotations.bucket(y, t, level)[:, None]
            rank = np.minimum(rank, np.where(same.any(axis=1), same.argmax(axis=1) + 1, np.inf))
        needed[step] = np.quantile(rank, recall, method="higher")
    return needed


def further_looks(rotations: Rotations, recall: float) -> list[Look | None]:
    """Per step of the cosine of a query's last neighbour, where it looks after its
    first look; None if it has seen enough."""
    levels = range(1, rotations.levels + 1)
    needed = np.array([_buckets_needed(rotations, level, recall) for level in levels])
    share = needed / np.array([[rotations.buckets(level)] for level in levels])
    looks: list[Look | None] = []
    for step in range(COSINE_STEPS):
        if needed[-1, step] <= FIRST_LOOK:
            looks.append(None)
            continue
        level = int(share[:, step].argmin()) + 1
        if share[level - 1, step] * rotations.tables >= 1:
            # As much work as all buckets of one table, which hold every vector.
            looks.append(Look(1, 0, rotations.buckets(1), 1))
        else:
            seen = FIRST_LOOK if level == rotations.levels else 0
            looks.append(Look(level, seen, int(needed[level - 1, step]), rotations.tables))
    return looks


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, summed in the order of the components wherever a vector
    stands, so equal vectors tie exactly."""
    out = np.zeros((len(queries), len(vectors)))
    for q, v in zip(queries.T, vectors.T):
        out += q[:, None] * v[None, :]
    return out


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """For each query the ``k`` nearest of ``vectors``, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, hits = ids[order], np.ascontiguousarray(vectors[order]), []
    for a in range(0, len(queries), 256):
        score = products(queries[a:a + 256], vectors)
        for own, row in zip(query_ids[a:a + 256], score):
            row[ids == own] = -np.inf
            near = np.flatnonzero(row >= np.partition(row, -k)[-k]) if len(row) > k else np.arange(len(row))
            near = near[np.argsort(-row[near], kind="stable")][:k]
            hits.append([{"score": float(row[i]), "vec_id": int(ids[i])} for i in near if row[i] > -np.inf])
    kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "hits": pa.array(hits, kind)})


def _merged(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best of all its partial results."""
    ordered = F.array_sort(F.transform(
        F.flatten(F.collect_list("hits")), lambda h: F.struct(-h["score"], h["vec_id"], h["score"])))
    # Several tables may find the same vector; equal hits are neighbours by now.
    new = F.filter("hits", lambda h, i: ~h.eqNullSafe(F.get("hits", i - 1)))
    return found.groupBy("query_id").agg(ordered.alias("hits")).select("query_id", F.slice(new, 1, k).alias("hits"))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS, recall: float = RECALL,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that the condition
    ``is_query`` picks, its ``k`` nearest among all other ids, from rank 1.

    Nearest is the largest inner product, in double precision; ties go to the
    smaller id.  Vectors that are null, zero, of another length than most, or
    hold nulls or non-finite numbers take no part, nor do rows without an id.
    Equal repeated rows count once.

    Each neighbour is found with probability ``recall`` or more, however isolated the
    query is.  Where lengths differ much, queries look into more buckets, as a long
    vector can be the nearest from further aside.
    """
    spark = vectors.sparkSession
    values = F.col("v")
    usable = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                       F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .filter(F.col("id").isNotNull() & F.exists(values, lambda x: x != 0)
                & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
    )
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    common = usable.groupBy(F.size("v").alias("dim")).agg(
        F.count("*").alias("count"), F.max(length).alias("longest")).orderBy(F.desc("count"), "dim").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim, longest = common["dim"], common["longest"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.asarray(batch["v"].flatten(), dtype=np.float64).reshape(-1, dim)
            yield pa.record_batch({"id": batch["id"], "is_query": batch["is_query"],
                                   "vector": pa.array([v.tobytes() for v in flat], pa.binary())})

    rows = stored(
        usable.filter(F.size("v") == dim).mapInArrow(pack, "id long, is_query boolean, vector binary").distinct(),
        "vectors")
    # One more axis per bucket whenever buckets would outgrow a block.
    levels = 1
    while common["count"] > BLOCK * Rotations(dim).buckets(levels):
        levels += 1
    rotations = Rotations(dim, levels=levels)
    queries = rows.filter("is_query").select("id", "vector")
    first = Look(levels, 0, FIRST_LOOK, rotations.tables)
    found = stored(_search(rows, queries.withColumn("reach", F.lit(None).cast("double")), rotations, [first], 0.0, k),
                   "first-neighbours")
    # The last of k neighbours so far; a better one cannot be further aside.
    reach = found.select(F.col("query_id").alias("id"), F.get("hits", F.lit(k - 1))["score"].alias("reach"))
    further = _search(rows, queries.join(reach, "id", "left"), rotations, further_looks(rotations, recall), longest, k)
    return _merged(found.union(further), k).select("query_id", F.posexplode("hits").alias("at", "h")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "h.vec_id", "h.score")


def _search(rows: DataFrame, queries: DataFrame, rotations: Rotations, looks: list[Look | None], longest: float,
            k: int) -> DataFrame:
    """``(query_id, hits)``: the ``k`` best that each of ``queries`` finds with the look
    for its ``reach``, the inner product of its last neighbour so far (null: the first
    look); ``longest`` is the length of the longest vector."""
    dim, tables = rotations.dim, rotations.tables
    levels = sorted({look.level for look in looks if look})

    def key(bucket: np.ndarray, table: int, level: int) -> pa.Array:
        return pa.array((bucket * tables + table) * rotations.levels + level - 1, pa.int64())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch["vector"], dim)
            for level in levels if len(x) else ():
                for t in range(tables):
                    yield pa.record_batch({"place": key(rotations.bucket(x, t, level), t, level),
                                           "id": batch["id"], "vector": batch["vector"]})

    def seek(part: pa.RecordBatch, look: Look) -> Iterator[pa.RecordBatch]:
        # Sums of axis scores take 32 MB at most.
        size = max(1, (1 << 22) // (look.stop * 2 * rotations.width))
        for a in range(0, part.num_rows, size):
            some = part.slice(a, size)
            x = _vectors(some["vector"], dim)
            for t in range(look.tables):
                near = rotations.nearest_buckets(x, t, look.level, look.stop)[:, look.skip:]
                again = pa.array(np.repeat(np.arange(len(x)), near.shape[1]))
                yield pa.record_batch({"place": key(near.ravel(), t, look.level), "id": some["id"].take(again),
                                       "vector": some["vector"].take(again)})

    def seekers_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            reach = np.nan_to_num(batch["reach"].to_numpy(zero_copy_only=False).astype(float), nan=0.0)
            own = np.linalg.norm(_vectors(batch["vector"], dim), axis=1)
            cosine = reach / (own * longest) if longest else reach
            step = np.clip(cosine * COSINE_STEPS, 0, len(looks) - 1).astype(int)
            for look in {look for look in looks if look}:
                mine = np.isin(step, [i for i, other in enumerate(looks) if other == look])
                yield from seek(batch.filter(pa.array(mine)), look)

    kind = "place long, id long, vector binary"
    members, seekers = rows.select("id", "vector").mapInArrow(place, kind), queries.mapInArrow(seekers_of, kind)
    # Crowded buckets are compared block by block.
    sizes = members.groupBy("place").count().join(
        seekers.groupBy("place").agg(F.count("*").alias("seekers")), "place").select(
        "place", F.ceil(F.col("count") / BLOCK).cast("int").alias("m"),
        F.ceil(F.col("seekers") / BLOCK).cast("int").alias("s"))
    sizes = stored(sizes, "bucket-sizes")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return side.join(sizes, "place").withColumn(own, block).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("place", "m", "s", "id", "vector")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return best(np.empty(0, np.int64), np.empty((0, dim)), np.empty(0, np.int64), np.empty((0, dim)), k)
        return best(np.array(right["id"]), _vectors(right["vector"], dim),
                    np.array(left["id"]), _vectors(left["vector"], dim), k)

    keys = ("place", "m", "s")
    found = dealt(members, "m", "s").groupBy(*keys).cogroup(dealt(seekers, "s", "m").groupBy(*keys)).applyInArrow(
        compare, HITS)
    return _merged(found, k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth embedding."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)

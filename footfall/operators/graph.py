"""Graph algorithms over edge tables, as iterated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import config
from footfall.scratch import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)``: each vertex of an undirected edge table labelled
    with the smallest vertex of its component.

    Alternating stars: every vertex links its larger neighbours to its smallest
    one, then its smaller neighbours and itself likewise.  The number of links
    never grows, and after a logarithmic number of rounds every component is a
    star around its smallest vertex.  Runs until no link changes.  Edges with a
    null end are left out; a vertex linked only with itself is its own component.
    """
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna()
    # Stored with its loops, so that whatever finds the edges runs once.
    given = stored(given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    loops = given.filter("u = v").select(F.col("u").alias("vertex"))
    links = given.filter("u != v")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    before = state(links)
    while before[0]:
        both = links.union(links.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.union(least).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = links.select("v").union(loops.join(stars, "vertex", "left_anti")).distinct()
    return stars.union(roots.select("v", "v"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """``(node, rank)``: PageRank of a weighted directed graph.

    With ``W`` the out-weight-normalised matrix (rows of nodes without out
    edges are zero), the teleport and dangling terms add the same amount to
    every node, so the ranks are proportional to ``1' (I - dW)^-1``.  That sum
    of powers is built by repeated squaring, ``sum_{k<2^m} (dW)^k =
    prod_j (I + (dW)^(2^j))``, until the powers left weigh less than
    ``tolerance``.  Each step is a join and an aggregate over the sparse matrix,
    checkpointed to keep plans short.
    """
    spark = edges.sparkSession
    config.checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("i"), F.col(dst).alias("j"), F.col(weight).cast("double").alias("w"))
    out = e.groupBy("i").agg(F.sum("w").alias("out"))
    m = e.join(out, "i").select("i", "j", (F.col("w") / F.col("out")).alias("x")).checkpoint(eager=True)
    nodes = e.select(F.col("i").alias("n")).union(e.select(F.col("j").alias("n"))).distinct()
    v = nodes.select(F.col("n").alias("i"), F.lit(1.0).alias("x")).checkpoint(eager=True)
    coef = damping
    while coef > tolerance:
        vm = (
            v.withColumnRenamed("x", "vx").join(m, "i")
            .groupBy("j").agg(F.sum(F.col("vx") * F.col("x")).alias("add"))
        )
        v = (
            v.join(vm.withColumnRenamed("j", "i"), "i", "left")
            .select("i", (F.col("x") + F.lit(coef) * F.coalesce("add", F.lit(0.0))).alias("x"))
            .checkpoint(eager=True)
        )
        left = m.select("i", F.col("j").alias("k"), F.col("x").alias("x1"))
        right = m.select(F.col("i").alias("k"), "j", F.col("x").alias("x2"))
        m = (
            left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("x1") * F.col("x2")).alias("x"))
            .checkpoint(eager=True)
        )
        coef = coef * coef
    total = v.agg(F.sum("x")).first()[0]
    return v.select(F.col("i").alias("node"), (F.col("x") / F.lit(total)).alias("rank"))

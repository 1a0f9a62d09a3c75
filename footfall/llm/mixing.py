"""Mixing of document sources to target weights.

Every source has a weight and may supply its documents a few times at most.  Its
target, in words, sets how many copies of each of its documents are wanted: a whole
number and a fraction.  The whole copies are taken.  Fractions are rounded by pivotal
sampling: two documents trade words, one gaining what the other gives up, until the
fraction of one of them is 0 or 1.  A trade leaves the sum of words as it was, and
chance decides its direction such that every document keeps its expected copies.

Documents trade within blocks of a bounded size.  What is left open in each block,
one document at most, meets those of other blocks in the next round, so a source of
any size takes a few rounds and no task sees all of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import stored, table
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import with_position

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# No source supplies more than so many times its own words.
MOST_COPIES = 3
# Documents that trade with one another in one task, on average.
BLOCK_DOCUMENTS = 256
# Fractions nearer than this to 0 or 1 are rounding errors of whole numbers.
WHOLE = 1e-9
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with ``place``, from 0 in order of name
    (null last), and ``target``: the source's share, by weight, of the words of all
    sources, but at most ``most`` times its own.  What some can't supply is shared
    by weight among the others."""
    named = sources.withColumn("name", F.struct(F.col("source").isNull(), F.col("source")))
    placed = with_position(named, "name", "place").withColumn("place", F.col("place") - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    placed = stored(placed.drop("name").withColumn("weight", weight), "sources")
    full = F.col("source_size") * F.lit(float(most))
    total, free = placed.agg(F.sum("source_size"), F.sum("weight")).first()
    share, n_full = (total or 0) / (free or 1), 0
    while True:
        at_limit = full <= F.col("weight") * share
        n, used, free = placed.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, full)), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if n == n_full or not free:
            break
        share, n_full = (total - used) / free, n
    return placed.withColumn("target", F.least(full, F.col("weight") * share)).drop("weight")


def _trade(state: Column, other: Column) -> Column:
    """One step through a block: ``open`` is the document whose fraction is not
    settled yet, ``done`` are those that are."""

    def let(value: Column, then) -> Column:
        return F.transform(F.array(value), then)[0]

    def settle(now: Column) -> Column:
        """Moves words until one of both is whole."""
        a, b = now["a"], now["b"]
        up = F.least(a["size"] * (1 - a["part"]), b["size"] * b["part"])
        down = F.least(a["size"] * a["part"], b["size"] * (1 - b["part"]))
        chance = F.pmod(F.xxhash64(a["key"], b["key"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
        words = let(F.struct(up.alias("up"), down.alias("down"), chance.alias("chance")), lambda m: F.when(
            m["chance"] * (m["up"] + m["down"]) < m["down"], m["up"]).otherwise(-m["down"]))
        moved = let(words, lambda w: F.struct(
            a.withField("part", a["part"] + w / a["size"]).alias("a"),
            b.withField("part", b["part"] - w / b["size"]).alias("b")))
        return let(moved, lambda m: F.when(is_whole(m["b"]["part"]), m).otherwise(
            F.struct(m["b"].alias("a"), m["a"].alias("b"))))

    pair = F.struct(state["open"].alias("a"), other.alias("b"))
    # A document that is whole already doesn't trade; the other takes its place.
    after = let(pair, lambda p: F.when(
        is_whole(p["a"]["part"]), F.struct(p["b"].alias("a"), p["a"].alias("b"))).otherwise(settle(p)))
    return let(after, lambda p: F.struct(
        p["a"].alias("open"), F.concat(state["done"], F.array(p["b"])).alias("done")))


def is_whole(part: Column) -> Column:
    return (part < WHOLE) | (part > 1 - WHOLE)


def round_parts(parts: DataFrame, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``parts`` (place, key, size, part) with every fraction ``part`` rounded to 0
    or 1, such that the sum of ``size * part`` of each ``place`` stays within half of
    one document's size.  Keys are unique, sizes positive."""
    settled, left, turn = [], parts, 0
    while True:
        counts = left.groupBy("place").agg(F.ceil(F.count("*") / block).alias("n_blocks")).withColumnRenamed("place", "of")
        counts = stored(counts, "mix-blocks")
        most = counts.agg(F.max("n_blocks")).first()[0]
        if most is None:
            break
        spread = F.pmod(F.xxhash64("key", F.lit(turn)), F.col("n_blocks"))
        # Long documents first: short ones then settle what those leave open.
        document = F.struct((-F.col("size")).alias("order"), "key", "size", "part")
        blocks = join_dimension(left, counts, F.col("place") == F.col("of")).groupBy(
            "place", spread.alias("block")).agg(F.sort_array(F.collect_list(document)).alias("all"))
        nothing = F.slice("all", 1, 0)
        start = F.struct(F.get("all", F.lit(0)).alias("open"), nothing.alias("done"))
        rounded = F.aggregate(F.slice("all", F.lit(2), F.size("all")), start, _trade,
                              lambda s: F.concat(s["done"], F.array(s["open"])))
        after = stored(blocks.select("place", F.inline(rounded)).drop("order"), "mix-round")
        if most == 1:
            settled.append(after)
            break
        settled.append(after.filter(is_whole(F.col("part"))))
        left, turn = after.filter(~is_whole(F.col("part"))), turn + 1
    rounded = reduce(DataFrame.unionByName, settled) if settled else parts
    return rounded.withColumn("part", F.round("part"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``(doc_id, source, size, n_rows, source_size, target, copies)``: how many copies
    of each document the mix takes.

    ``size`` counts words, 0 for a null text.  Rows that agree in id, source and size
    are one document, given once with its ``n_rows`` and the copies of them all.
    Documents without words are never taken.  The same documents give the same mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
                   .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")), "document-sizes")
    words = F.sum(F.col("size") * F.col("n_rows")).alias("source_size")
    targets = stored(source_targets(sized.groupBy("source").agg(words), weights, most)
                     .withColumnRenamed("source", "named"), "source-targets")
    wanted = F.coalesce(F.try_divide("target", "source_size") * F.col("n_rows"), F.lit(0.0))
    placed = join_dimension(sized, targets, F.col("source").eqNullSafe(F.col("named"))).withColumn(
        "wanted", F.when(F.col("size") > 0, wanted).otherwise(0.0)).withColumn(
        "copies", F.floor(F.col("wanted") + WHOLE)).withColumn(
        "key", F.struct(F.col("doc_id").cast("string").alias("id"), F.col("size").alias("words")))
    part = F.col("wanted") - F.col("copies")
    parts = placed.select("place", "key", (F.col("size")).cast("double").alias("size"), part.alias("part"))
    up = round_parts(parts.filter(F.col("part") >= WHOLE), block).filter("part = 1").select(
        F.col("place").alias("up_place"), F.col("key").alias("up_key"))
    same = (F.col("place") == F.col("up_place")) & F.col("key").eqNullSafe(F.col("up_key"))
    return placed.join(up, same, "left").select(
        "doc_id", "source", "size", "n_rows", "source_size", "target",
        (F.col("copies") + F.col("up_place").isNotNull().cast("long")).alias("copies"))


def take_copies(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: rows of ``docs``, whose ids are unique, as often as ``mixed``
    takes them."""
    times = mixed.filter("copies > 0").select(F.col("doc_id").alias("__id"), F.col("copies").alias("__copies"))
    return docs.join(times, F.col(id_col).eqNullSafe(F.col("__id"))).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies"))).drop("__id", "__copies", "__copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that a mix of all sources takes from it."""
    mixed = mix_sources(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    row = F.explode(F.sequence(F.lit(1).cast("long"), "n_rows"))
    copies = F.expr("copies div n_rows") + (F.col("row") <= F.col("copies") % F.col("n_rows")).cast("long")
    return mixed.withColumn("row", row).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source")

import pytest
from pyspark.sql import functions as F

from footfall.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, key string"


def documents(spark, lengths_by_source, partitions=3):
    rows, i = [], 0
    for source, lengths in lengths_by_source.items():
        for n in lengths:
            rows.append((i, "word " * n, source, -1, "extra"))
            i += 1
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares the excess of full sources again and again until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = sum(sizes.values()), set(names), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if most * sizes[s] <= share * weight[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, None: 40}, {"a": 7}, {"a": 1, "b": 2, "é": 4, "z": 800, "": 3}, {"a": 0, "b": 0}])
def test_targets_equal_plain_sharing(spark, sizes):
    given = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(given).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_mix_keeps_to_its_targets(spark):
    docs = documents(spark, {"a": range(1, 120), "b": [3] * 400, "c": [50, 0, 7], None: [20, 30]})
    rows = mixing.mix_sources(docs, block=8).toPandas()
    assert len(rows) == 524 and (rows.copies <= 3 * rows.n_rows).all() and (rows[rows["size"] == 0].copies == 0).all()
    for _, source in rows.groupby("source", dropna=False):
        ratio = source.target.iloc[0] / source.source_size.iloc[0]
        taken = (source.copies * source["size"]).sum()
        assert abs(taken - source.target.iloc[0]) <= source["size"].max() / 2 + 1e-6
        assert (abs(source.copies - ratio)[source["size"] > 0] < 1).all()
    # Other partitions, the same mix.
    again = mixing.mix_sources(docs.repartition(7), block=8).toPandas()
    assert rows.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))


def test_every_document_keeps_its_expected_copies(spark):
    """Over many equal groups, long and short documents are rounded up as often as their fractions say."""
    parts = spark.range(4000).select(
        F.lit(0).cast("long").alias("place"), F.struct(F.col("id").cast("string").alias("id"), F.lit(0).cast("long").alias("words")).alias("key"),
        F.when(F.col("id") % 2 == 0, 1.0).otherwise(40.0).alias("size"), F.when(F.col("id") % 4 < 2, 0.25).otherwise(0.6).alias("part"))
    rounded = mixing.round_parts(parts, block=16).toPandas()
    kinds = rounded.key.map(lambda k: int(k["id"]) % 4)
    share = rounded.part.groupby(kinds).mean()
    assert set(rounded.part) == {0.0, 1.0} and len(rounded) == 4000
    assert list(share) == pytest.approx([0.25, 0.25, 0.6, 0.6], abs=0.06)


def test_repeated_and_odd_rows(spark):
    rows = [(1, "a b c", "x", 0, "")] * 500 + [(None, "a b", "x", 0, ""), (2, None, "x", 0, ""), (3, "", None, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = {(r.doc_id, r.source): r for r in mixing.mix_sources(docs).collect()}
    assert len(mixed) == 4 and mixed[1, "x"].n_rows == 500 and mixed[2, "x"].copies == mixed[3, None].copies == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_copies_make_the_mix(spark):
    docs = documents(spark, {"a": [5, 6, 7], "b": [100, 90]})
    mixed = mixing.mix_sources(docs)
    words = mixing.take_copies(docs, mixed).select(F.sum(F.regexp_count("text", F.lit("word")))).first()[0]
    assert words == mixed.select(F.sum(F.col("copies") * F.col("size"))).first()[0] > 0
    assert mixing.take_copies(docs, mixed).columns == docs.columns

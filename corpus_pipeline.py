"""From raw documents to packed training sequences.

Every stage is a function of ``(spark, docs, data_dir)`` that returns what it
keeps, with the columns of ``docs``; the last returns the packed pieces.
``run`` writes each stage's result as a table, which the next one reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontamination, near_duplicates, packing, quality, repeated_lines
from footfall.llm.storage import stored, table
from footfall.operators.joins import join_dimension
from footfall.sources.lines import evaluated


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines the quality model finds good enough; all, if there are no
    labels to fit one on."""
    labels = table(spark, data_dir, "labels").filter(~quality.is_held_out(F.col("doc_id")))
    model = quality.fit_quality(docs, labels)
    if not model.is_fitted:
        return docs
    score = quality.quality_scorer(spark, model)
    return docs.filter(score("text") >= quality.GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has.  One that lost lines was a
    copy and goes, if all it has left are short lines that earlier ones have too."""
    doc, place = F.xxhash64("doc_id", "text"), F.struct("doc_id", "__doc")
    keyed = docs.withColumn("__doc", doc)
    gone = repeated_lines.repeated_places(docs)

    def is_long(line: Column) -> Column:
        return F.length(line) >= repeated_lines.LEAST_CHARACTERS

    def short_lines(rows: DataFrame) -> DataFrame:
        lines = rows.select("doc_id", "__doc", F.explode(F.split("text", "\n", -1)).alias("line"))
        return lines.filter(~is_long(F.col("line")) & F.col("line").rlike(r"\S"))

    # Only long lines go, so documents that lost all of theirs are found by number, without
    # moving texts.
    n_long = keyed.select("__doc", F.size(F.filter(F.split("text", "\n", -1), is_long)).alias("n_long"))
    lost = gone.select(F.col("doc").alias("__bare"), F.size("gone").alias("n_gone"))
    bare = stored(n_long.join(lost, (F.col("__doc") == F.col("__bare")) & (F.col("n_long") == F.col("n_gone"))).select(
        "__bare").distinct(), "bare-documents")
    left = stored(short_lines(join_dimension(keyed, bare, F.col("__doc") == F.col("__bare"))).distinct(), "short-lines-left")
    wanted = left.select(F.col("line").alias("wanted")).distinct()
    firsts = join_dimension(short_lines(keyed), wanted, F.col("line") == F.col("wanted"))
    firsts = firsts.groupBy("line").agg(F.min(place).alias("first"))
    own = left.join(firsts, "line").filter(place.eqNullSafe(F.col("first"))).select(F.col("__doc").alias("__own"))
    dropped = bare.join(own.distinct(), F.col("__bare") == F.col("__own"), "left_anti")
    cut = repeated_lines.without_places(docs, gone, "__new").withColumn("__doc", doc)
    kept = join_dimension(cut, dropped, F.col("__doc") == F.col("__bare"), "left_anti")
    new = {"text": F.col("__new.text"), "n_chars": F.length("__new.text").cast("long")}
    return kept.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, an id for each text: the document's own, but for ids that
    several rows share.  Of those rows, each text stays once."""
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("__of")), "repeated-ids")
    plain = docs.withColumn("__row", F.col("doc_id"))
    if repeated.isEmpty():
        return plain
    same = F.col("doc_id").eqNullSafe(F.col("__of"))
    shared = join_dimension(docs, repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return join_dimension(plain, repeated, same, "left_anti").unionByName(
        shared.withColumn("__row", F.xxhash64("doc_id", "text")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = with_own_ids(docs)
    others = stored(near_duplicates.near_duplicates(rows, id_col="__row").filter(~F.col("kept")).select(
        F.col("doc_id").alias("__copy")).distinct(), "near-duplicates")
    return join_dimension(rows, others, F.col("__row") == F.col("__copy"), "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't largely consist of benchmark passages, without the passages
    that they have."""
    found = decontamination.with_benchmark_hits(docs, table(spark, data_dir, "benchmark"), "__hits")
    left = evaluated(found.filter(~decontamination.is_contaminated("__hits")), "__text",
                     decontamination.without_spans(F.col("text"), "__hits"))
    new = {"text": F.col("__text"), "n_chars": F.when(F.col("__text").eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(
        F.length("__text").cast("long"))}
    return left.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(stored(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]), "pieces"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

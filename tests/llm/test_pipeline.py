import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_stages_keep_columns_and_pass_on(spark, tables, request):
    folder = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert kept.columns == docs.columns
        now = kept.count()
        assert 0 < now <= before, name
        docs, before = kept, now
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_the_whole_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)


def test_without_labels_all_documents_stay(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = documents(spark, [(1, "Some text."), (2, None)])
    assert corpus_pipeline.keep_good(spark, docs, scratch_dir).count() == 2


def test_copies_are_found_without_moving_texts(spark, monkeypatch):
    plans, threshold = {}, "spark.sql.autoBroadcastJoinThreshold"
    stored = corpus_pipeline.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(corpus_pipeline, "stored", noted)
    line = "This line is long enough to be compared."
    docs = documents(spark, [(1, f"{line}\nshort"), (2, f"{line}\nshort"), (3, f"{line}\nits own"), (4, line), (5, None), (6, "short")])
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    finally:
        spark.conf.set(threshold, before)
    assert kept == {1: f"{line}\nshort", 3: "its own", 5: None, 6: "short"}
    assert "SortMergeJoin" not in plans["short-lines-left"]


def test_texts_that_share_an_id_are_judged_alone(spark):
    copied = " ".join(f"word{i}" for i in range(50))
    own = " ".join(f"other{i}" for i in range(50))
    docs = documents(spark, [(1, copied), (2, copied + " end"), (2, own), (2, own), (None, "No id."), (None, "None here.")])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    texts = [r.text for r in kept]
    assert len(texts) == len(set(texts)) == 4 and own in texts and len({copied, copied + " end"} & set(texts)) == 1


def test_no_benchmark_passage_is_left(spark, scratch_dir):
    passage = " ".join(f"question{i}" for i in range(13))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    long = " ".join(f"prose{i}" for i in range(600))
    docs = documents(spark, [(1, f"{long} {passage} The end."), (2, passage), (3, long), (4, None)])
    kept = {r.doc_id: r for r in corpus_pipeline.drop_contaminated(spark, docs, scratch_dir).collect()}
    assert set(kept) == {1, 3, 4} and kept[3].text == long and kept[4].text is None
    assert kept[1].text == f"{long}  The end." and kept[1].n_chars == len(kept[1].text)


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").filter(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0

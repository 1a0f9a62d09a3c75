import corpus_pipeline

LICENCE = "This text may be copied freely by everyone."


def test_documents_keep_short_lines_of_their_own(spark):
    rows = [
        (1, LICENCE + "\nthe end"), (2, "a short poem\nof few words\n" + LICENCE), (3, LICENCE + "\n\nthe end"),
        (4, LICENCE), (5, "the end"), (6, None), (7, "of few words\n" + LICENCE + "\n "),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [rows[0], (2, "a short poem\nof few words"), rows[4], rows[5]]

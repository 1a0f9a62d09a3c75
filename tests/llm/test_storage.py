import pyarrow as pa

from footfall.llm.storage import BATCH_BYTES, table


def test_python_gets_few_long_texts_at_once(spark, scratch_dir):
    spark.range(30).selectExpr("id", "repeat('x', 1000000) AS text").coalesce(1).write.parquet(f"{scratch_dir}/long.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": pa.array([batch.nbytes], pa.int64())})

    found = [r.bytes for r in table(spark, scratch_dir, "long").mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) > 30_000_000 and max(found) < BATCH_BYTES + 1_100_000

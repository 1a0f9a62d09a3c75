"""Erased devices leave no trace in the store, and its heat map follows."""

from pyspark.sql import functions as F

from footfall.operators import erasure
from footfall.operators import heatmap as hm
from footfall.sources import tables


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_erases_every_spelling_and_corrects_the_map(spark, odd, scratch_dir):
    seen, store = tables.sightings(spark, odd), f"{scratch_dir}/store"
    erasure.create_store(spark, store, seen)
    assert rows(erasure.stored_sightings(spark, store)) == rows(seen)
    assert rows(erasure.stored_cells(spark, store)) == rows(hm.heatmap(seen))

    some = [r["device"] for r in seen.filter("device != ''").select("device").distinct().orderBy("device").limit(40).collect()]
    asked = spark.createDataFrame([(f" {d.upper()} ",) for d in some + some] + [("",), (" ",), (None,), ("unknown",)], "device string")
    gone = {d.strip(" ").lower() for d in some}
    hit = F.coalesce(F.lower(F.trim("device")).isin(list(gone)), F.lit(False))
    assert erasure.erase_devices(spark, store, asked) == seen.filter(hit).count() > 0
    left = rows(erasure.stored_sightings(spark, store))
    assert left == rows(seen.filter(~hit))
    assert rows(erasure.stored_cells(spark, store)) == rows(hm.heatmap(seen.filter(~hit)))
    # No file of the store holds them, whatever readers leave out.
    assert not spark.read.parquet(f"{store}/sightings").filter(hit).count()
    assert erasure.erase_devices(spark, store, asked) == 0 and rows(erasure.stored_sightings(spark, store)) == left


def test_buckets_without_devices_vanish_and_a_stopped_call_is_finished(spark, scratch_dir, monkeypatch):
    t, store = 1435140000, f"{scratch_dir}/store"
    seen = spark.createDataFrame([(1, 1, t, "a", -50.0), (2, 1, t + 600, "a", -50.0), (3, 2, t + 600, "b", -50.0), (4, 1, 0, "a", -50.0)],
                                 tables.SIGHTINGS)
    erasure.create_store(spark, store, seen)

    def stop(*_):
        raise KeyboardInterrupt

    asked = spark.createDataFrame([("A",)], "device string")
    with monkeypatch.context() as m:
        m.setattr(erasure, "_count_again", stop)
        try:
            erasure.erase_devices(spark, store, asked)
        except KeyboardInterrupt:
            pass
    assert erasure.stored_cells(spark, store).count() == 3
    assert erasure.erase_devices(spark, store, asked) == 0
    assert rows(erasure.stored_cells(spark, store)) == [repr((2, t + 600, 1))]
    assert rows(erasure.stored_sightings(spark, store)) == [repr((3, 2, t + 600, "b", -50.0))]


def test_erasing_leaves_rows_where_they_are_stored(spark, scratch_dir, monkeypatch):
    t, store = 1435140000, f"{scratch_dir}/store"
    seen = spark.createDataFrame([(i, 1, t + 600 * (i % 2), "ab"[i // 2], -50.0) for i in range(4)], tables.SIGHTINGS)
    erasure.create_store(spark, store, seen)
    # Few requests need no rows dealt out again.
    monkeypatch.delattr(erasure, "_by_bucket")
    assert erasure.erase_devices(spark, store, spark.createDataFrame([("a",)], "device string")) == 2
    assert [r[0] for r in erasure.stored_sightings(spark, store).orderBy("record_id").collect()] == [2, 3]

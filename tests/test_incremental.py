"""Stores updated batch by batch end where a single run over all rows ends."""

import pytest
from pyspark.sql import functions as F

from footfall.operators import heatmap as hm
from footfall.operators import stays as st
from footfall.operators.sightings import device_times
from footfall.plans import incremental as inc
from footfall.sources import tables


def _split(spark, data_dir):
    s = tables.sightings(spark, data_dir)
    median = s.select("record_id").distinct().orderBy("record_id").collect()
    cut = median[(len(median) + 1) // 2 - 1][0]
    return s, s.filter(F.col("record_id") <= cut), s.filter(F.col("record_id") > cut)


def test_heatmap_store_merge(spark, odd, scratch_dir):
    whole, b1, b2 = _split(spark, odd)
    store = f"{scratch_dir}/store"
    inc.heatmap_store_create(spark, store, b1)
    for _ in range(2):
        inc.heatmap_store_merge(spark, store, b2, "second")
        got = sorted(map(tuple, inc.heatmap_store_cells(spark, store).collect()))
        assert got == sorted(map(tuple, hm.heatmap(whole).collect()))


def test_heatmap_store_starts_before_the_period(spark, odd, scratch_dir):
    whole = tables.sightings(spark, odd)
    store = f"{scratch_dir}/store"
    inc.heatmap_store_create(spark, store, whole.filter("ts < 1435140000"))
    assert inc.heatmap_store_cells(spark, store).count() == 0
    inc.heatmap_store_merge(spark, store, whole, "second")
    got = sorted(map(tuple, inc.heatmap_store_cells(spark, store).collect()))
    assert got == sorted(map(tuple, hm.heatmap(whole).collect()))


def test_stays_store_merge(spark, odd, scratch_dir):
    whole, b1, b2 = _split(spark, odd)
    store = f"{scratch_dir}/stays"
    inc.stays_store_create(spark, store, b1)
    assert inc.stays_store_merge(spark, store, b2) == 2
    got = sorted(map(tuple, inc.stays_current(spark, store).collect()))
    want = st.stays_documented(device_times(whole)).select("device", "start_ts", "end_ts", "duration_s")
    assert got == sorted(map(tuple, want.collect()))


def test_devices_merge_is_idempotent(spark, odd, scratch_dir):
    whole, b1, b2 = _split(spark, odd)
    store = f"{scratch_dir}/devices"
    inc.devices_store_create(spark, store, b1)
    first = inc.devices_store_merge(spark, store, b2, 2).count()
    assert inc.devices_store_merge(spark, store, b2, 2).count() == 0
    table = spark.read.parquet(store)
    assert table.count() == table.select("device").distinct().count()
    assert table.filter("first_batch = 2").count() == first


def test_stopped_heatmap_resumes(spark, sf0001, scratch_dir, monkeypatch):
    out, heatmap, ran = f"{scratch_dir}/cells", hm.heatmap, []

    def stopping(src, lo, hi):
        if len(ran) == 4:
            raise KeyboardInterrupt
        ran.append((lo, hi))
        return heatmap(src, lo, hi)

    monkeypatch.setattr(hm, "heatmap", stopping)
    with pytest.raises(KeyboardInterrupt):
        inc.heatmap_restartable(spark, sf0001, out, n_chunks=6)
    # Other ranges than before: none may be taken for another.
    monkeypatch.setattr(hm, "heatmap", lambda src, lo, hi: ran.append((lo, hi)) or heatmap(src, lo, hi))
    done = inc.heatmap_restartable(spark, sf0001, out, n_chunks=4)
    want = sorted(map(tuple, heatmap(tables.sightings(spark, sf0001)).collect()))
    assert sorted(map(tuple, done.collect())) == want and len(ran) == len(set(ran))
    n = len(ran)
    again = inc.heatmap_restartable(spark, sf0001, out, n_chunks=6)
    assert sorted(map(tuple, again.collect())) == want and len(ran) == n


def test_same_call_resumes(spark, sf0001, monkeypatch):
    first = inc.heatmap_restart(spark, sf0001).inputFiles()
    assert inc.heatmap_restart(spark, sf0001).inputFiles() == first

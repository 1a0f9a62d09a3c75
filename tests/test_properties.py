"""The window forms of the stay rules equal straightforward sequential
walks, on every short gap sequence built from the edge values."""

import itertools

from footfall.operators import stays as st
from footfall.sources.tables import SIGHTINGS

T0 = 1435140000
GAPS = [1, 60, 3600, 3601]


def walk_compat(times):
    d, out, prev = 0, [], None
    for t in times:
        if prev is not None:
            g = t - prev
            if g > 3600 and d > 0:
                out.append(d)
                d = 0
            else:
                d += g
        prev = t
    return out


def walk_documented(times):
    out, start, prev = [], None, None
    for t in times:
        if prev is None or t - prev > 3600:
            if start is not None:
                out.append(prev - start)
            start = t
        prev = t
    if start is not None:
        out.append(prev - start)
    return out


def test_stay_rules_match_sequential_walks(spark):
    seqs = [()]
    for n in range(1, 6):
        seqs.extend(itertools.product(GAPS, repeat=n))
    rows, expected_c, expected_d = [], {}, {}
    for i, gaps in enumerate(seqs):
        times = [T0]
        for g in gaps:
            times.append(times[-1] + g)
        dev = f"d{i}"
        rows.extend((0, 1, t, dev, -50.0) for t in times)
        rows.append((0, 2, times[-1], dev, -60.0))  # a second sensor at the same second
        expected_c[dev] = walk_compat(times)
        expected_d[dev] = walk_documented(times)
    times_df = spark.createDataFrame(rows, SIGHTINGS).select("device", "ts").distinct()
    got_c, got_d = {}, {}
    for r in st.stays_compat(times_df).orderBy("device", "stay_no").collect():
        got_c.setdefault(r.device, []).append(r.duration_s)
    for r in st.stays_documented(times_df).orderBy("device", "stay_no").collect():
        got_d.setdefault(r.device, []).append(r.duration_s)
    for dev in expected_c:
        assert got_c.get(dev, []) == expected_c[dev], dev
        assert got_d.get(dev, []) == expected_d[dev], dev


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from footfall.operators import heatmap as hm
    from footfall.sources import tables

    s = tables.sightings(spark, sf0001)
    a = sorted(map(tuple, hm.heatmap(s).collect()))
    b = sorted(map(tuple, hm.heatmap(s.repartition(7, "device").union(s.limit(0))).collect()))
    assert a == b


def test_repeated_rows_change_neither_devices_nor_stays(spark, sf0001):
    from footfall.operators.sightings import device_times, unique_devices
    from footfall.sources import tables

    s = tables.sightings(spark, sf0001)
    doubled = s.unionByName(s)
    assert unique_devices(s).count() == unique_devices(doubled).count()
    a = sorted(map(tuple, st.stays_compat(device_times(s)).collect()))
    b = sorted(map(tuple, st.stays_compat(device_times(doubled)).collect()))
    assert a == b

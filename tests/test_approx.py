"""Approximate queries stay within their error bounds of exact counts, and
the graph and model queries agree with direct computations."""

import pytest
from pyspark.sql import functions as F

from footfall.operators import graph as gr
from footfall.plans import advanced, analytics
from footfall.sources import tables
from tests.helpers import duck

IN_PERIOD = "ts IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200"


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_devices_per_cell_bounds(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    est = {(r.sensor_id, r.bucket_start): r.est_devices
           for r in advanced.approx_devices_per_cell(spark, data_dir).collect()}
    exact = dict(((s, b), n) for s, b, n in duck(data_dir).execute(
        f"SELECT sensor_id, ts - ts % 600, count(DISTINCT device) FROM sightings "
        f"WHERE sensor_id IS NOT NULL AND {IN_PERIOD} GROUP BY 1, 2").fetchall())
    assert set(est) == set(exact)
    close = sum(abs(est[k] - exact[k]) <= max(0.05 * exact[k], 2) for k in exact)
    assert close >= 0.99 * len(exact)
    assert all(abs(est[k] - exact[k]) <= max(0.15 * exact[k], 3) for k in exact)


def test_daily_devices_bounds(spark, sf001):
    est = {r.day: r.est_devices for r in advanced.approx_daily_unique_devices(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        f"SELECT (ts - 1435140000) // 86400, count(DISTINCT device) FROM sightings WHERE {IN_PERIOD} GROUP BY 1"
    ).fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= max(0.02 * exact[d], 2) for d in exact)


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_heavy_devices_bounds(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    got = {r.device: r.est_rows for r in advanced.approx_heavy_devices(spark, data_dir).collect()}
    con = duck(data_dir)
    n = con.execute(f"SELECT count(*) FROM sightings WHERE {IN_PERIOD}").fetchone()[0]
    counts = dict(con.execute(f"SELECT device, count(*) FROM sightings WHERE {IN_PERIOD} GROUP BY 1").fetchall())
    assert {d for d, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[d] >= 0.005 * n and abs(got[d] - counts[d]) <= 0.005 * n for d in got)


def test_stay_quantiles_are_durations_near_their_rank(spark, sf001):
    from footfall.operators import stays as st
    from footfall.operators.sightings import device_times

    durations = sorted(r.duration_s for r in st.stays_documented(
        device_times(tables.sightings(spark, sf001))).filter("duration_s > 0").collect())
    n = len(durations)
    for r in advanced.approx_stay_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, d in enumerate(durations) if d == r.duration_s]
        assert ranks and min(abs(k / n - r.quantile) for k in ranks) <= 0.01


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("h", "e")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in gr.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in parent}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 1, 2.0), (4, 1, 1.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r.node: r.rank for r in gr.pagerank(df).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    out = {a: sum(w for x, _, w in edges if x == a) for a in nodes}
    rank = {v: 1 / len(nodes) for v in nodes}
    for _ in range(500):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        rank = {b: 0.15 / len(nodes) + 0.85 * (sum(rank[a] * w / out[a] for a, x, w in edges if x == b)
                                                + dangling / len(nodes)) for b in nodes}
    assert got.keys() == rank.keys()
    assert all(abs(got[v] - rank[v]) < 1e-9 for v in nodes)
    assert abs(sum(got.values()) - 1) < 1e-12


def test_visitor_groups_cover_linked_devices(spark, sf001):
    pairs = analytics.co_presence_pairs(spark, sf001).collect()
    groups = {r.device: (r.group_id, r.group_size) for r in advanced.visitor_groups(spark, sf001).collect()}
    linked = {p.device_a for p in pairs} | {p.device_b for p in pairs}
    assert set(groups) == linked
    for p in pairs:
        assert groups[p.device_a][0] == groups[p.device_b][0]
    sizes = {}
    for g, _ in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert all(size == sizes[g] and g == min(d for d in groups if groups[d][0] == g)
               for g, size in groups.values())


def test_forecast_beats_baseline(spark, sf001, scratch_dir):
    import json

    out = advanced.occupancy_forecast(spark, sf001, f"{scratch_dir}/fc")
    assert out.filter(F.col("predicted") < 0).count() == 0
    metrics = json.loads(open(f"{scratch_dir}/fc/metrics").read())
    assert metrics["mae_model"] <= metrics["mae_baseline"]


def test_co_presence_split_of_hot_cells_changes_nothing(spark, sf001):
    from footfall.operators import heatmap as hm
    from footfall.operators import occupancy as oc

    assigned = hm.assignments(tables.sightings(spark, sf001))
    plain = sorted(map(tuple, oc.co_presence_pairs(assigned).collect()))
    split = sorted(map(tuple, oc.co_presence_pairs(assigned, block_devices=3).collect()))
    assert plain == split and plain

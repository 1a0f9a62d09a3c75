"""States, overlaps and audiences against plain searches."""

import random

import pandas as pd
import pytest

from footfall.operators import audiences as au
from footfall.operators import intervals as iv
from footfall.plans import audience
from footfall.sources import tables
from tests.test_plans import _plan


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_last_state_equals_plain_search(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(iv, "join_dimension", lambda a, b, on, how, real=iv.join_dimension: real(a, b, on, how, broadcast_rows))
    rng = random.Random(2)
    states = [(rng.choice([1, 2, None]), rng.randint(-500, 1200), i, f"s{i}") for i in range(80)]
    events = [(i, rng.choice([1, 1, 2, 3]), rng.randint(0, 1000)) for i in range(400)]
    found = iv.with_last_state(
        spark.createDataFrame(events, "id int, sensor int, ts long"),
        spark.createDataFrame(states, "sensor int, at long, rank long, state string"), "sensor", 0, 1000, 100)
    assert found.columns == ["id", "sensor", "ts", "state"]
    want = {i: max(((at, rank, s) for k, at, rank, s in states if k == sensor and at <= ts), default=(0, 0, None))[2] for i, sensor, ts in events}
    rows = found.collect()
    assert len(rows) == 400 and {r.id: r.state for r in rows} == want


def test_overlaps_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = [(rng.randint(1, 6), a, a + rng.randint(0, 300)) for a in (rng.randint(0, 900) for _ in range(60))] + [(7, 0, 900), (8, 900, 950)]
    found = iv.overlaps(spark.createDataFrame(rows, "k int, a long, b long"), "k", "a", "b", width=50)
    want = [(k, q, max(a, c), min(b, d)) for k, a, b in rows for q, c, d in rows if k < q and max(a, c) < min(b, d) and a < b and c < d]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_estimates_are_near_exact_counts(spark, sf001):
    seen = au.located_devices(tables.sightings(spark, sf001))
    rows = seen.toPandas()
    rows["day"] = (rows.ts - 1435140000) // 86400
    sets = rows.groupby(["day", "sensor_id"]).device.agg(set).to_dict()
    found = audience.visitors_by_area_set(spark, sf001).toPandas()
    assert len(found) == sum(d == e and a < b for d, a in sets for e, b in sets)
    for r in found.itertuples():
        a, b = sets[r.day, r.sensor_a], sets[r.day, r.sensor_b]
        for got, exact in ((r.est_both, a & b), (r.est_only_a, a - b), (r.est_only_b, b - a)):
            assert abs(got - len(exact)) <= max(2, 0.05 * len(a | b))
    sketches = au.hourly_sketches(seen)
    days = rows[rows.ts.between(1435140000, 1435226399)].groupby("sensor_id").device.agg(set)
    got = au.estimated_visitors(sketches, [1, 2], [3], 1435140000, 1435222800).first()[0]
    assert abs(got - len(days[1] & days[2] - days[3])) <= 2
    assert au.estimated_visitors(sketches, [1, 999]).first()[0] == 0


def test_large_sets_are_estimated(spark):
    """More devices than a sketch keeps."""
    seen = spark.range(120_000).selectExpr("cast(id % 3 as int) as sensor_id", "1435140000 + id % 7200 as ts", "cast(id div 4 as string) as device")
    exact = seen.toPandas().groupby("sensor_id").device.agg(set)
    got = au.estimated_visitors(au.hourly_sketches(seen), [0, 1], [2]).first()[0]
    assert abs(got - len(exact[0] & exact[1] - exact[2])) <= 0.05 * len(exact[0] | exact[1] | exact[2])


def test_coverage_equals_plain_choice(spark):
    rng = random.Random(8)
    rows = [(rng.choice([0, 1, 2, 3, 9]), 1435140000, rng.choice("ABCDEFab") * rng.randint(1, 3)) for _ in range(40)] + [(50, 1435140000, "a")]
    got = [tuple(r) for r in au.coverage_rank(spark.createDataFrame(rows, "sensor_id int, ts long, device string")).collect()]
    left, covered, want = pd.DataFrame(rows).groupby(0)[2].agg(lambda x: {d.lower() for d in x}).to_dict(), set(), []
    while left:
        best = min(left, key=lambda s: (-len(left[s] - covered), s))
        new = len(left[best] - covered)
        covered |= left.pop(best)
        want.append((best, len(want) + 1, new, len(covered)))
    assert got == want


def test_counts_at_every_level_read_sightings_once(spark, sf001):
    plan = _plan(audience.device_counts_at_every_level(spark, sf001))
    assert plan.count("FileScan") == 1 and "rssi" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_counts_at_every_level_hold_no_devices_of_a_level(spark, sf001):
    plan = _plan(audience.device_counts_at_every_level(spark, sf001))
    # Rows of devices are not repeated for each level.
    assert "Expand" not in plan


def test_device_counts_once_in_each_group(spark):
    t = 1435140000
    rows = [(1, t, "a"), (1, t + 1, "a"), (1, t + 3600, "a"), (2, t, "a"), (2, t + 86400, "a"), (2, t, "b")]
    found = au.counts_at_every_level(spark.createDataFrame(rows, "sensor_id int, ts long, device string"))
    assert {tuple(r) for r in found.collect()} == {
        ("sensor_hour", 1, None, t, 1, 2), ("sensor_hour", 1, None, t + 3600, 1, 1), ("sensor_hour", 2, None, t, 2, 2),
        ("sensor_hour", 2, None, t + 86400, 1, 1), ("sensor_day", 1, 0, None, 1, 3), ("sensor_day", 2, 0, None, 2, 2),
        ("sensor_day", 2, 1, None, 1, 1), ("sensor", 1, None, None, 1, 3), ("sensor", 2, None, None, 2, 3),
        ("hour", None, None, t, 2, 4), ("hour", None, None, t + 3600, 1, 1), ("hour", None, None, t + 86400, 1, 1),
        ("day", None, 0, None, 2, 5), ("day", None, 1, None, 1, 1), ("total", None, None, None, 2, 6)}

"""Smoothed areas, routes and signal shifts against plain searches, on made-up rows."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from footfall.operators import movement as mv
from footfall.plans import analytics, movement


@pytest.mark.parametrize("seed", range(40))
def test_areas_equal_trying_all_paths(seed):
    rng = random.Random(seed)
    times = sorted(rng.sample(range(0, 12000, 600), 5))
    scores = {(t, s): rng.choice([50, 100, 150, 220]) for t in times for s in (3, 7, 9) if rng.random() < 0.6 or s == 3}

    def total(path):
        moves = sum(a != b and u - t <= 3600 for a, b, t, u in zip(path, path[1:], times, times[1:]))
        return sum(scores.get(x, 0) for x in zip(times, path)) - 100 * moves

    names = sorted({s for _, s in scores})
    best = min(itertools.product(names, repeat=5), key=lambda path: (-total(path), path))
    rows = np.array([(t, s, v) for (t, s), v in scores.items()])
    found = mv.likeliest_areas(*rows.T, 100, 3600)
    assert (found[0].tolist(), tuple(found[1])) == (times, best)


def test_smoothing_removes_flicker(spark):
    rows = [("a", t * 600, s, score) for t in range(6) for s, score in ((1, 80.0), (2, 90.0 if t == 3 else 10.0))]
    rows += [("b", 0, 5, float("nan")), ("b", 0, 6, -3.0), ("c", 0, 8, float("inf")), ("c", 600, 9, 0.01), (None, 0, 4, 7.0)]
    scores = spark.createDataFrame(rows, "device string, bucket_start long, sensor_id int, score double")
    found = {(r.device, r.bucket_start): r.sensor_id for r in mv.smoothed_areas(scores.filter("device is not null")).collect()}
    assert found == {("a", t * 600): 1 for t in range(6)} | {("c", 600): 9}
    assert mv.smoothed_areas(scores.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_stretches_equal_trying_all_cuts(seed):
    rng = np.random.default_rng(seed)
    hours = [rng.normal(rng.choice([0, 6]), 1, rng.integers(1, 8)) for _ in range(8)]

    def price(cuts):
        parts = [np.concatenate(hours[a:b]) for a, b in zip((0, *cuts), (*cuts, 8))]
        return sum(((p - p.mean()) ** 2).sum() + 20 for p in parts)

    best = min((c for n in range(8) for c in itertools.combinations(range(1, 8), n)), key=price)
    sums = [np.array([f(h) for h in hours]) for f in (len, np.sum, lambda h: (h ** 2).sum())]
    assert [a for a, _ in mv.cheapest_stretches(*sums, 20)][1:] == list(best)


def test_planted_shift_is_found(spark):
    start = 1435140000
    rows = [(sensor, start + h * 3600 + i, -60.0 - 15 * (sensor == 1 and h >= 30) + i % 3)
            for sensor in (1, 2) for h in range(60) for i in range(20)]
    rows += [(1, start, None), (1, None, -5.0), (2, start, float("nan")), (2, start, float("inf")), (3, start - 1, -5.0)]
    found = movement.steady_signals(spark.createDataFrame(rows, "sensor_id int, ts long, rssi double")).toPandas()
    begins = [h for s, h in zip(found.sensor_id, found.start_hour) if s == 1]
    assert begins == [start - start % 3600, start + 30 * 3600 - start % 3600]
    assert list(found[found.sensor_id == 2].n_rows) == [1200] and set(found.sensor_id) == {1, 2}


def test_routes_equal_counting_all_parts(spark):
    rng = random.Random(5)
    rows, devices = [], defaultdict(set)
    for device in range(40):
        walk, t = [], 0
        for _ in range(15):
            t += rng.choice([600, 600, 600, 4200])
            rows.append((f"d{device}", t, rng.choice([0, 1, 1, 2, 3])))
        pieces, before = [], None
        for _, t, sensor in rows[-15:]:
            if sensor == 0:
                continue
            if before is None or t - before > 3600:
                pieces.append([])
            if not pieces[-1] or pieces[-1][-1] != sensor:
                pieces[-1].append(sensor)
            before = t
        for walk in pieces:
            for a, b in itertools.combinations(range(len(walk) + 1), 2):
                if b - a > 1:
                    devices[",".join(map(str, walk[a:b]))].add(device)
    steps = mv.walks(spark.createDataFrame(rows, "device string, bucket_start long, sensor_id int"))
    found = {r.route: r.n_devices for part in mv.frequent_routes(steps, 4) for r in part.collect()}
    assert found == {route: len(of) for route, of in devices.items() if len(of) >= 4} and max(map(len, found)) > 5


def test_routes_of_two_sensors_are_transitions(spark, sf0001):
    moves = {f"{r[0]},{r[1]}": r.n_devices for r in analytics.sensor_transitions(spark, sf0001).collect()}
    for r in movement.frequent_routes(spark, sf0001).collect():
        assert r.n_sensors == r.route.count(",") + 1 and (r.n_sensors > 2 or moves[r.route] == r.n_devices)


def test_areas_of_several_devices_are_those_of_each():
    rows = pd.DataFrame([("b", 600, 1, 900), ("a", 0, 2, 500), ("b", 0, 3, 100), ("a", 600, 2, 700), ("c", 0, 7, 1)],
                        columns=["device", "bucket_start", "sensor_id", "cents"])
    got = mv.areas_of_devices(rows, 10_000, 3600)
    assert sorted(got.itertuples(index=False, name=None)) == [
        ("a", 0, 2), ("a", 600, 2), ("b", 0, 1), ("b", 600, 1), ("c", 0, 7)]

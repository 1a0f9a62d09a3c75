"""How devices and sensors move: smoothed areas, routes, and shifts of signal level."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.operators.sightings import bucket_of
from footfall.scratch import stored

# What a change of area costs, in points of signal score.
MOVE_COST = 100.0
# A longer silence cuts a device's path.
PATH_GAP_S = 3600
# Scores that one task smooths at once, on average.
GROUP_SCORES = 500_000
# What another stretch must save in squared signal differences.
SHIFT_COST = 10_000.0


def likeliest_areas(buckets: np.ndarray, sensors: np.ndarray, cents: np.ndarray, cost: int, gap_s: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of one device and the sensor chosen for each, by the Viterbi
    algorithm: the best total is worked out from the end, so that the way forward can
    take the lowest sensor id wherever several are as good."""
    times, at = np.unique(buckets, return_inverse=True)
    names, which = np.unique(sensors, return_inverse=True)
    if len(names) == 1:
        return times, np.repeat(names, len(times))
    best = np.zeros((len(times), len(names)), dtype=np.int64)
    best[at, which] = cents
    linked = np.diff(times) <= gap_s
    for t in range(len(times) - 2, -1, -1):
        after = best[t + 1]
        best[t] += np.maximum(after, after.max() - cost) if linked[t] else after.max()
    chosen = np.empty(len(times), dtype=np.int64)
    for t in range(len(times)):
        total = best[t]
        if t and linked[t - 1]:
            total = total - cost * (np.arange(len(names)) != chosen[t - 1])
        chosen[t] = total.argmax()
    return times, names[chosen]


def areas_of_devices(rows: pd.DataFrame, cost: int, gap_s: int) -> pd.DataFrame:
    """``likeliest_areas`` of every device of ``rows``, in one table: most devices have
    so few scores that a table for each would take longer than their paths."""
    columns = [rows[c].to_numpy() for c in ("bucket_start", "sensor_id", "cents")]
    own = rows.groupby("device", sort=False).indices
    found = [likeliest_areas(*(c[at] for c in columns), cost, gap_s) for at in own.values()]
    times, sensors = (np.concatenate(x) for x in zip(*found))
    devices = np.repeat(np.array(list(own), dtype=object), [len(t) for t, _ in found])
    return pd.DataFrame({"device": devices, "bucket_start": times, "sensor_id": sensors})


def smoothed_areas(scores: DataFrame, move_cost: float = MOVE_COST, gap_s: int = PATH_GAP_S) -> DataFrame:
    """``(device, bucket_start, sensor_id)``: for each bucket of a device, the sensor of
    the path with the greatest total of scores, less ``move_cost`` for each change of
    sensor between buckets that begin at most ``gap_s`` apart.

    Only finite scores above zero count, in hundredths.  A device has at most one score
    per bucket and sensor, so its path fits a task; devices are dealt into groups."""
    cents = F.round(F.col("score") * 100).cast("long")
    usable = stored(scores.filter((F.col("score") > 0) & (F.col("score") < math.inf)).select(
        "device", "bucket_start", "sensor_id", cents.alias("cents")).filter("cents > 0"), "scores")
    n_groups = max(1, -(-usable.count() // GROUP_SCORES))
    cost = round(move_cost * 100)

    def paths(rows: pd.DataFrame) -> pd.DataFrame:
        return areas_of_devices(rows, cost, gap_s)

    group = F.pmod(F.xxhash64("device"), F.lit(n_groups)).alias("group")
    return usable.groupBy(group).applyInPandas(
        paths, "device string, bucket_start long, sensor_id int")


def hourly_signals(readings: DataFrame) -> DataFrame:
    """``(sensor_id, hour, n, total, squares)``: what the squared differences of any
    stretch of hours follow from."""
    return readings.groupBy("sensor_id", bucket_of("ts", 3600).alias("hour")).agg(
        F.count("*").alias("n"), F.sum("rssi").alias("total"), F.sum(F.col("rssi") * F.col("rssi")).alias("squares"))


def cheapest_stretches(n: np.ndarray, total: np.ndarray, squares: np.ndarray, cost: float) -> list[tuple[int, int]]:
    """Cuts consecutive hours into stretches ``(first, last)`` such that the squared
    differences from each stretch's mean, plus ``cost`` for each, are least: the best
    cut of the first hours is known when the next one is added."""
    n, total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares))
    least, cut = np.zeros(len(n)), np.zeros(len(n), dtype=np.int64)
    for end in range(1, len(n)):
        begins = np.arange(end)
        spread = squares[end] - squares[begins] - (total[end] - total[begins]) ** 2 / (n[end] - n[begins])
        costs = least[begins] + spread + cost
        cut[end] = costs.argmin()
        least[end] = costs[cut[end]]
    stretches, end = [], len(n) - 1
    while end:
        stretches.append((int(cut[end]), end - 1))
        end = int(cut[end])
    return stretches[::-1]


def signal_stretches(readings: DataFrame, cost: float = SHIFT_COST) -> DataFrame:
    """``(sensor_id, start_hour, end_hour, n_rows, mean_rssi)``: the stretches of time in
    which each sensor's signal level was steady.  Readings have a finite signal.  A
    sensor's hours are few, however many readings it has."""

    def cut(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour")
        # Measured from the mean, so that large sums don't swallow small differences.
        n, middle = hours["n"].to_numpy(), hours["total"].sum() / hours["n"].sum()
        total = hours["total"].to_numpy() - n * middle
        squares = hours["squares"].to_numpy() - 2 * middle * hours["total"].to_numpy() + n * middle ** 2
        rows = [(hours["sensor_id"].iloc[0], hours["hour"].iloc[a], hours["hour"].iloc[b], n[a:b + 1].sum(),
                 hours["total"].iloc[a:b + 1].sum() / n[a:b + 1].sum()) for a, b in cheapest_stretches(n, total, squares, cost)]
        return pd.DataFrame(rows, columns=["sensor_id", "start_hour", "end_hour", "n_rows", "mean_rssi"])

    return hourly_signals(readings).groupBy("sensor_id").applyInPandas(
        cut, "sensor_id int, start_hour long, end_hour long, n_rows long, mean_rssi double")


def walks(assignments: DataFrame, gap_s: int = PATH_GAP_S) -> DataFrame:
    """``(device, piece, step, sensor_id)``: the areas a device walked through in order,
    without repeats, cut where it was unseen for longer than ``gap_s``."""
    by_device = Window.partitionBy("device").orderBy("bucket_start")
    placed = assignments.filter(F.col("sensor_id") != config.FALLBACK_SENSOR).select(
        "device", "bucket_start", "sensor_id", F.lag("sensor_id").over(by_device).alias("before"),
        (F.col("bucket_start") - F.lag("bucket_start").over(by_device)).alias("gap"))
    new_piece = F.coalesce(F.col("gap") > gap_s, F.lit(True))
    steps = placed.withColumn("new_piece", new_piece).filter(F.col("new_piece") | (F.col("sensor_id") != F.col("before")))
    so_far = by_device.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("device", F.sum(F.col("new_piece").cast("int")).over(so_far).alias("piece"),
                        F.row_number().over(by_device).alias("step"), "sensor_id")


def frequent_routes(steps: DataFrame, least_devices: int) -> Iterator[DataFrame]:
    """``(route, n_sensors, n_devices)`` of the routes that at least ``least_devices``
    devices walked, for two sensors, then three, and so on until there are none.

    A route can only be frequent if it is so without its first and without its last
    sensor, so each round joins neighbouring places of the last round's routes."""
    sensor = F.col("sensor_id").cast("string")
    found = stored(steps.select("device", "piece", "step", sensor.alias("route"), sensor.alias("last")), "route-steps")
    n_sensors = 1
    while True:
        n_sensors += 1
        following = found.select("device", "piece", (F.col("step") - 1).alias("step"), F.col("last").alias("next"))
        longer = stored(found.join(following, ["device", "piece", "step"]).select(
            "device", "piece", "step", F.concat_ws(",", "route", "next").alias("route"), F.col("next").alias("last")), "routes")
        counts = longer.select("route", "device").distinct().groupBy("route").agg(F.count("*").alias("n_devices"))
        frequent = stored(counts.filter(F.col("n_devices") >= least_devices), "frequent-routes")
        if frequent.isEmpty():
            return
        yield frequent.select("route", F.lit(n_sensors).alias("n_sensors"), "n_devices")
        found = longer.join(frequent.select("route"), "route", "left_semi")

"""Who was where: counts of devices at several levels, and of those that several
sensors share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.operators.sightings import bucket_of, day_of, filter_period, non_null
from footfall.scratch import stored

HOUR_S = 3600
# A sketch keeps at most 2**13 hashes (64 KB); estimates are off by about 1% of the
# devices seen at any of the sensors they are about.
SKETCH_SIZE = 13


def located_devices(sightings: DataFrame, start: int = config.PERIOD_START, stop: int = config.PERIOD_STOP) -> DataFrame:
    """Sightings of the period that have sensor, time and device; the signal is not read."""
    return filter_period(non_null(sightings, ["sensor_id", "ts", "device"]), start, stop).select("sensor_id", "ts", "device")


def hourly_sketches(seen: DataFrame) -> DataFrame:
    """``(sensor_id, hour_start, sketch)``: a summary of each sensor's devices per hour."""
    return seen.groupBy("sensor_id", bucket_of("ts", HOUR_S).alias("hour_start")).agg(
        F.theta_sketch_agg("device", SKETCH_SIZE).alias("sketch"))


def estimated_visitors(sketches: DataFrame, visited: Sequence[int], not_visited: Sequence[int] = (),
                       start: int = config.PERIOD_START, stop: int = config.PERIOD_STOP) -> DataFrame:
    """``(n_devices)``: about how many devices were seen at every sensor in ``visited``
    and at none in ``not_visited``, in the hours that begin from ``start`` up to ``stop``."""
    if not visited:
        raise ValueError("name a visited sensor")

    def seen_at(sensors: Sequence[int]):
        return F.theta_union_agg(F.when(F.col("sensor_id").isin(*sensors), F.col("sketch")), SKETCH_SIZE)

    hours = sketches.filter(F.col("hour_start").between(bucket_of(F.lit(start), HOUR_S), F.lit(stop)))
    sets = hours.agg(*[seen_at([s]).alias(f"at_{i}") for i, s in enumerate(visited)], seen_at(not_visited or [None]).alias("not_at"))
    every = reduce(F.theta_intersection, [F.col(f"at_{i}") for i in range(len(visited))])
    left = F.theta_difference(every, F.col("not_at")) if not_visited else every
    return sets.select(F.coalesce(F.theta_sketch_estimate(left), F.lit(0)).alias("n_devices"))


def shared_by_day(sketches: DataFrame) -> DataFrame:
    """``(day, sensor_a, sensor_b, est_both, est_only_a, est_only_b)`` for every two
    sensors with devices on a day."""
    # The first hour may begin before the period does.
    day = F.greatest(day_of("hour_start"), F.lit(0))
    daily = stored(sketches.groupBy(day.alias("day"), "sensor_id").agg(
        F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch")), "daily-sketches")
    a, b = (daily.select("day", F.col("sensor_id").alias(f"sensor_{x}"), F.col("sketch").alias(x)) for x in "ab")

    def estimate(sketch):
        return F.theta_sketch_estimate(sketch).cast("bigint")

    return a.join(b, "day").filter("sensor_a < sensor_b").select(
        "day", "sensor_a", "sensor_b", estimate(F.theta_intersection("a", "b")).alias("est_both"),
        estimate(F.theta_difference("a", "b")).alias("est_only_a"), estimate(F.theta_difference("b", "a")).alias("est_only_b"))


def counts_at_every_level(seen: DataFrame) -> DataFrame:
    """``(level, sensor_id, day, hour_start, n_devices, n_rows)`` per sensor and hour,
    sensor and day, sensor, hour, day and in total, from one pass over ``seen``.

    A device counts once in each group, however many groups below it has: at the first of
    its sensors and hours there.  So one small table of sensors and hours has the counts of
    all levels, and no task holds the devices of a level."""
    hours = seen.groupBy("sensor_id", bucket_of("ts", HOUR_S).alias("hour_start"), "device").agg(F.count("*").alias("n"))
    # The period starts on a full hour, so no hour is in two days.
    # Partitions of a set number are not merged into fewer, whose sorts would need more memory.
    partitions = int(seen.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    visits = hours.withColumn("day", day_of("hour_start")).repartition(partitions, "device")

    def first(of: list[str], then: list[str]) -> Column:
        """1 on the first visit of each device to each group ``of``."""
        return (F.row_number().over(Window.partitionBy("device", *of).orderBy(*then)) == 1).cast("long")

    # Two orders of a device's visits serve all levels.
    counted = visits.select("*", first([], ["sensor_id", "day", "hour_start"]).alias("total"),
                            first(["sensor_id"], ["day", "hour_start"]).alias("sensor"),
                            first(["sensor_id", "day"], ["hour_start"]).alias("sensor_day"),
                            F.lit(1).cast("long").alias("sensor_hour"),
                            first(["day"], ["hour_start", "sensor_id"]).alias("day_"),
                            first(["day", "hour_start"], ["sensor_id"]).alias("hour"))
    levels = {"sensor_hour": ["sensor_id", "hour_start"], "sensor_day": ["sensor_id", "day"], "sensor": ["sensor_id"],
              "hour": ["hour_start"], "day": ["day"], "total": []}
    keys = ["sensor_id", "day", "hour_start"]
    new = {name: "day_" if name == "day" else name for name in levels}
    cells = counted.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in new.values()])
    types = {"sensor_id": "int", "day": "int", "hour_start": "bigint"}
    each = F.inline(F.array(*[F.struct(
        F.lit(name).alias("level"), *[(F.col(k) if k in of else F.lit(None).cast(types[k])).alias(k) for k in keys],
        F.col(new[name]).alias("devices"), F.col("n").alias("n")) for name, of in levels.items()]))
    return cells.select(each).groupBy("level", *keys).agg(F.sum("devices").alias("n_devices"), F.sum("n").alias("n_rows"))


def on_site(stays: DataFrame, start: int = config.PERIOD_START, stop: int = config.PERIOD_STOP,
            width_s: int = config.BUCKET_S) -> DataFrame:
    """``(bucket_start, n_present, n_arrived, n_left)`` for every bucket of the period,
    from stays ``(start_ts, end_ts)``.  Who leaves in a bucket is still present in it."""
    def move(ts: str, came: int):
        return F.struct(bucket_of(ts, width_s).alias("bucket_start"), F.lit(came).alias("came"), F.lit(1 - came).alias("went"))

    moves = F.inline(F.array(move("start_ts", 1), move("end_ts", 0)))
    counts = stays.select(moves).groupBy("bucket_start").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    first, last = (x - x % width_s for x in (start, stop))
    every = stays.sparkSession.range(first, last + 1, width_s).withColumnRenamed("id", "bucket_start")
    # One row per bucket of the period, whatever the number of stays.
    so_far = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    came, went = (F.coalesce(c, F.lit(0)) for c in ("came", "went"))
    return every.join(counts, "bucket_start", "left").select(
        "bucket_start", (F.sum(came).over(so_far) - F.sum(went).over(so_far) + went).alias("n_present"),
        came.alias("n_arrived"), went.alias("n_left"))


def coverage_rank(seen: DataFrame) -> DataFrame:
    """``(sensor_id, pick, n_new, n_covered)``: sensors in the order in which each adds
    the most devices that those before it don't cover, the lowest id on ties.  A device
    counts once, however its letters are written.

    Devices are first merged into counts per set of sensors, which each pick shortens."""
    device = F.translate("device", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = stored(seen.select("sensor_id", device.alias("device")).distinct().groupBy("device").agg(
        F.sort_array(F.collect_set("sensor_id")).alias("sensors")).groupBy("sensors").agg(F.count("*").alias("n")), "sensor-sets")
    left = {r[0] for r in sets.select(F.explode("sensors")).distinct().collect()}
    picks, covered = [], 0
    while left:
        open_sets = sets.filter(~F.arrays_overlap("sensors", F.array(*[F.lit(p[0]) for p in picks]))) if picks else sets
        best = open_sets.select(F.explode("sensors").alias("sensor_id"), "n").groupBy("sensor_id").agg(
            F.sum("n").alias("n")).orderBy(F.desc("n"), "sensor_id").first()
        # Once nothing is left to cover, the others follow in order.
        for sensor, n in [best] if best else [(s, 0) for s in sorted(left)]:
            covered += n
            picks.append((sensor, len(picks) + 1, n, covered))
            left.remove(sensor)
    return seen.sparkSession.createDataFrame(picks, "sensor_id int, pick int, n_new long, n_covered long")

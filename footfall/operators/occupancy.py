"""Occupancy analytics over sightings, assignments, cells and stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.operators.shared_cells import links_sharing, pairs_sharing
from footfall.operators.sightings import day_of, non_null, presence


def daily_unique_devices(sightings: DataFrame) -> DataFrame:
    """``(day, n_devices, n_rows)``: distinct devices and rows per festival day."""
    return (
        presence(sightings)
        .withColumn("day", day_of("ts"))
        .groupBy("day")
        .agg(F.count_distinct("device").alias("n_devices"), F.count(F.lit(1)).alias("n_rows"))
    )


def sensor_daily_reach(sightings: DataFrame) -> DataFrame:
    """``(sensor_id, day, n_devices, n_rows)`` counting every sighting."""
    return (
        presence(non_null(sightings, ["sensor_id"]))
        .withColumn("day", day_of("ts"))
        .groupBy("sensor_id", "day")
        .agg(F.count_distinct("device").alias("n_devices"), F.count(F.lit(1)).alias("n_rows"))
    )


def device_presence(sightings: DataFrame) -> DataFrame:
    """Per device: first and last time, rows, distinct times and sensors."""
    return presence(sightings).groupBy("device").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ts").alias("n_distinct_ts"),
        F.count_distinct("sensor_id").alias("n_sensors"),
    )


def rssi_profile(sightings: DataFrame) -> DataFrame:
    """``(sensor_id, n_readings, min_rssi, max_rssi, avg_rssi)`` over in-period
    readings with a non-NaN signal."""
    rows = non_null(sightings, ["sensor_id", "ts", "rssi"]).filter(
        F.col("ts").between(config.PERIOD_START, config.PERIOD_STOP) & ~F.isnan("rssi")
    )
    return rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("rssi").alias("min_rssi"),
        F.max("rssi").alias("max_rssi"),
        F.avg("rssi").alias("avg_rssi"),
    )


def sensor_outages(sightings: DataFrame, min_gap_s: int = 1800) -> DataFrame:
    """Silences over ``min_gap_s`` between consecutive distinct times of a
    sensor.  Times are made distinct first, so a sensor has at most one row
    per second of the period in its window."""
    times = (
        non_null(sightings, ["sensor_id", "ts"])
        .filter(F.col("ts").between(config.PERIOD_START, config.PERIOD_STOP))
        .select("sensor_id", "ts")
        .distinct()
    )
    w = Window.partitionBy("sensor_id").orderBy("ts")
    return (
        times.select("sensor_id", F.lag("ts").over(w).alias("gap_start"), F.col("ts").alias("gap_end"))
        .withColumn("gap_s", F.col("gap_end") - F.col("gap_start"))
        .filter(F.col("gap_s") > min_gap_s)
    )


def dwell_per_sensor(assignments: DataFrame) -> DataFrame:
    """``(device, sensor_id, n_buckets, dwell_s)`` from assignments."""
    return (
        assignments.groupBy("device", "sensor_id")
        .agg(F.count(F.lit(1)).alias("n_buckets"))
        .withColumn("dwell_s", F.col("n_buckets") * F.lit(config.BUCKET_S))
    )


def sensor_transitions(assignments: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    """Moves between consecutive non-zero assignments of a device at most
    ``max_gap_s`` apart with different sensors, counted per sensor pair.
    A device has at most one assignment per bucket, which bounds its window."""
    w = Window.partitionBy("device").orderBy("bucket_start")
    real = assignments.filter(F.col("sensor_id") != config.FALLBACK_SENSOR)
    moves = (
        real.select(
            "device",
            F.lag("sensor_id").over(w).alias("from_sensor"),
            F.col("sensor_id").alias("to_sensor"),
            (F.col("bucket_start") - F.lag("bucket_start").over(w)).alias("_gap"),
        )
        .filter(
            F.col("from_sensor").isNotNull()
            & (F.col("_gap") <= max_gap_s)
            & (F.col("from_sensor") != F.col("to_sensor"))
        )
    )
    return moves.groupBy("from_sensor", "to_sensor").agg(
        F.count(F.lit(1)).alias("n_moves"), F.count_distinct("device").alias("n_devices")
    )


def peak_buckets(cells: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest buckets of each sensor (ties: earlier bucket first)."""
    w = Window.partitionBy("sensor_id").orderBy(F.desc("n_devices"), F.asc("bucket_start"))
    return (
        cells.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("sensor_id", F.col("rank").cast("int"), "bucket_start", "n_devices")
    )


def crowd_peak_per_day(cells: DataFrame) -> DataFrame:
    """Busiest bucket of each festival day by devices across all sensors."""
    per_bucket = cells.groupBy("bucket_start").agg(F.sum("n_devices").alias("n_devices"))
    best = F.max(F.struct(F.col("n_devices"), (-F.col("bucket_start")).alias("neg_bucket")))
    return (
        per_bucket.withColumn("day", day_of("bucket_start"))
        .groupBy("day")
        .agg(best.alias("b"))
        .select(
            "day",
            (-F.col("b.neg_bucket")).alias("bucket_start"),
            F.col("b.n_devices").cast("bigint").alias("n_devices"),
        )
    )


def occupancy_change(cells: DataFrame) -> DataFrame:
    """Every bucket from a sensor's first to its last cell, empty ones as 0,
    with the previous bucket's value and the change.  Each sensor's range
    holds at most the period's number of buckets."""
    span = cells.groupBy("sensor_id").agg(
        F.min("bucket_start").alias("_lo"), F.max("bucket_start").alias("_hi")
    )
    grid = span.select(
        "sensor_id",
        F.explode(F.sequence("_lo", "_hi", F.lit(config.BUCKET_S).cast("bigint"))).alias("bucket_start"),
    )
    filled = grid.join(cells, ["sensor_id", "bucket_start"], "left").select(
        "sensor_id", "bucket_start", F.coalesce("n_devices", F.lit(0)).cast("bigint").alias("n_devices")
    )
    w = Window.partitionBy("sensor_id").orderBy("bucket_start")
    prev = F.coalesce(F.lag("n_devices").over(w), F.lit(0)).cast("bigint")
    return filled.select(
        "sensor_id", "bucket_start", "n_devices", prev.alias("prev_devices"),
        (F.col("n_devices") - prev).alias("delta"),
    )


def location_daily_occupancy(geo: DataFrame) -> DataFrame:
    """Per location and day: device-buckets, peak devices and geo rows."""
    return (
        geo.withColumn("day", day_of("bucket_start"))
        .groupBy("latitude", "longitude", "day")
        .agg(
            F.sum("n_devices").cast("bigint").alias("device_buckets"),
            F.max("n_devices").cast("bigint").alias("peak_devices"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def returning_visitors(stays: DataFrame) -> DataFrame:
    """Devices whose stays start on at least two festival days."""
    return (
        stays.withColumn("_day", day_of("start_ts"))
        .groupBy("device")
        .agg(
            F.count_distinct("_day").alias("n_days"),
            F.count(F.lit(1)).alias("n_stays"),
            F.sum("duration_s").cast("bigint").alias("total_s"),
        )
        .filter(F.col("n_days") >= 2)
    )


def stay_length_histogram(stays: DataFrame, width_s: int = config.BUCKET_S) -> DataFrame:
    """Stays per ``width_s`` bin of duration, with the devices behind them."""
    return (
        stays.withColumn("bin_start", F.col("duration_s") - F.pmod("duration_s", F.lit(width_s)))
        .groupBy("bin_start")
        .agg(F.count(F.lit(1)).alias("n_stays"), F.count_distinct("device").alias("n_devices"))
    )


def _real(assignments: DataFrame) -> DataFrame:
    return assignments.filter(F.col("sensor_id") != config.FALLBACK_SENSOR)


def co_presence_pairs(assignments: DataFrame, min_buckets: int = 3,
                      block_devices: int = 2048) -> DataFrame:
    """Unordered device pairs assigned to the same non-zero sensor in the same
    bucket in at least ``min_buckets`` buckets.

    Every two blocks of at least ``block_devices`` devices are compared in one task,
    and every pair is produced exactly once."""
    return pairs_sharing(_real(assignments), min_buckets, block_devices)


def co_presence_links(assignments: DataFrame, min_buckets: int = 3,
                      block_devices: int = 2048) -> DataFrame:
    """``(device, linked)``: links that connect the same devices as all
    ``co_presence_pairs``, without a row for each pair."""
    return links_sharing(_real(assignments), min_buckets, block_devices)


def entry_exit_sensors(assignments: DataFrame) -> DataFrame:
    """Where devices enter and leave: per sensor, the devices whose first
    (``n_entries``) or last (``n_exits``) non-zero assignment of the festival
    is there.  A device has one assignment per bucket, so its first and last
    are unique; the per-device step is a hash aggregate."""
    real = assignments.filter(F.col("sensor_id") != config.FALLBACK_SENSOR)
    ends = real.groupBy("device").agg(
        F.min_by("sensor_id", "bucket_start").alias("entry"),
        F.max_by("sensor_id", "bucket_start").alias("exit"),
    )
    return (
        ends.select(F.explode(F.array(
            F.struct(F.col("entry").alias("sensor_id"), F.lit(1).alias("e"), F.lit(0).alias("x")),
            F.struct(F.col("exit").alias("sensor_id"), F.lit(0).alias("e"), F.lit(1).alias("x")),
        )).alias("r"))
        .groupBy(F.col("r.sensor_id").alias("sensor_id"))
        .agg(F.sum("r.e").cast("bigint").alias("n_entries"), F.sum("r.x").cast("bigint").alias("n_exits"))
    )

"""The heat map: devices per sensor and 10-minute bucket.

Each device is counted once per bucket, at its strongest sensor.  A sensor's
score for a device and bucket is the sum of ``100 + rssi`` over its readings
(a sum, not a mean: repeated readings count again and readings below -100
subtract).  The highest score above zero wins, NaN never wins, ties go to the
lowest sensor id, and without a positive score the device goes to sensor 0.

Plan shape: a partial and final sum on (bucket, device, sensor), a max on
(bucket, device) and a count on (sensor, bucket) -- three shuffles, each
after a map-side aggregate, and none keyed by device alone, so one device
holding a large share of the rows is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import config
from footfall.operators.joins import join_dimension
from footfall.operators.sightings import bucket_of, readings


def sensor_scores(log: DataFrame, width_s: int = config.BUCKET_S,
                  offset: float = config.SIGNAL_OFFSET) -> DataFrame:
    """``(bucket_start, device, sensor_id, score, n_readings)`` from readings
    ``(sensor_id, ts, device, rssi)``."""
    return (
        log.select(
            bucket_of("ts", width_s).alias("bucket_start"),
            "device",
            "sensor_id",
            (F.lit(offset) + F.col("rssi")).alias("weight"),
        )
        .groupBy("bucket_start", "device", "sensor_id")
        .agg(F.sum("weight").alias("score"), F.count(F.lit(1)).alias("n_readings"))
    )


def strongest_sensor(scores: DataFrame, fallback: int = config.FALLBACK_SENSOR) -> DataFrame:
    """``(device, bucket_start, sensor_id)``: the winning sensor per device and
    bucket.  The maximum of ``(score, -sensor_id)`` over positive, non-NaN
    scores picks the highest score and, on a tie, the lowest sensor."""
    eligible = (F.col("score") > 0) & ~F.isnan("score")
    best = F.max(
        F.when(eligible, F.struct(F.col("score"), (-F.col("sensor_id").cast("bigint")).alias("neg_sensor")))
    )
    return (
        scores.groupBy("bucket_start", "device")
        .agg(best.alias("best"))
        .select(
            "device",
            "bucket_start",
            F.coalesce(-F.col("best.neg_sensor"), F.lit(fallback)).cast("int").alias("sensor_id"),
        )
    )


def cell_counts(assignments: DataFrame) -> DataFrame:
    """``(sensor_id, bucket_start, n_devices)`` from one row per assignment."""
    return assignments.groupBy("sensor_id", "bucket_start").agg(
        F.count(F.lit(1)).alias("n_devices")
    )


def assignments(sightings: DataFrame, start: int = config.PERIOD_START,
                stop: int = config.PERIOD_STOP, width_s: int = config.BUCKET_S) -> DataFrame:
    """Strongest-sensor assignments from raw sightings (null-field rows and
    out-of-period rows left out)."""
    return strongest_sensor(sensor_scores(readings(sightings, start, stop), width_s))


def heatmap(sightings: DataFrame, start: int = config.PERIOD_START,
            stop: int = config.PERIOD_STOP, width_s: int = config.BUCKET_S) -> DataFrame:
    """Heat map cells ``(sensor_id, bucket_start, n_devices)``."""
    return cell_counts(assignments(sightings, start, stop, width_s))


def attach_locations(cells: DataFrame, locations: DataFrame) -> DataFrame:
    """Place cells on the map: ``(latitude, longitude, bucket_start, n_devices)``.

    A cell matches every usable location row whose ``location_id`` equals the
    sensor id written in decimal, compared as text; a repeated id repeats the
    cell and an unmatched cell vanishes.  Locations are a dimension table
    broadcast behind a row-count check.
    """
    usable = locations.filter((F.col("latitude") != "") & (F.col("longitude") != "")).select(
        "location_id", "latitude", "longitude"
    )
    keyed = cells.withColumn("_sensor_text", F.col("sensor_id").cast("string"))
    joined = join_dimension(keyed, usable, F.col("_sensor_text") == F.col("location_id"))
    return joined.select("latitude", "longitude", "bucket_start", "n_devices")

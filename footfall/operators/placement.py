"""Where devices and stays are placed, and how well each sensor hears them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import config
from footfall.operators import heatmap as hm
from footfall.operators.joins import join_dimension
from footfall.operators.sightings import bucket_of, device_times, readings
from footfall.operators.stays import stays_documented

# A coordinate: an optional sign and digits with at most one decimal point.
COORDINATE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def cells_with_peak_signal(sightings: DataFrame) -> DataFrame:
    """Heat map cells with ``peak_rssi``, the strongest reading that the cell's
    own sensor reported in its bucket, whichever sensor the device was counted
    at.  NaN never counts; a sensor that reported nothing else has a null."""
    peaks = (
        readings(sightings)
        .filter(~F.isnan("rssi"))
        .groupBy("sensor_id", bucket_of("ts").alias("bucket_start"))
        .agg(F.max("rssi").alias("peak_rssi"))
    )
    return hm.heatmap(sightings).join(peaks, ["sensor_id", "bucket_start"], "left")


def stay_end_sensors(sightings: DataFrame) -> DataFrame:
    """``(start_sensor, end_sensor, n_stays, total_s)``: documented stays by the
    sensors that their device was assigned to when they began and ended, the
    fallback sensor where it had no complete reading then."""
    assigned = hm.assignments(sightings)
    placed = stays_documented(device_times(sightings))
    for end in ("start", "end"):
        at = assigned.select("device", F.col("bucket_start").alias("_bucket"), F.col("sensor_id").alias(f"_{end}"))
        placed = placed.withColumn("_bucket", bucket_of(f"{end}_ts")).join(at, ["device", "_bucket"], "left").drop("_bucket")
    sensors = [F.coalesce(f"_{end}", F.lit(config.FALLBACK_SENSOR)).alias(f"{end}_sensor") for end in ("start", "end")]
    return placed.groupBy(*sensors).agg(
        F.count(F.lit(1)).alias("n_stays"), F.sum("duration_s").cast("bigint").alias("total_s"))


def sensor_positions(locations: DataFrame) -> DataFrame:
    """``(location_id, latitude, longitude)``: the mean of each sensor's distinct
    coordinate pairs.  Coordinates that aren't plain decimals are left out."""
    numbers = [F.when(F.col(c).rlike(COORDINATE), F.col(c)).try_cast("double").alias(c) for c in ("latitude", "longitude")]
    return (
        locations.select("location_id", *numbers).dropna().distinct()
        .groupBy("location_id")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )


def device_positions(sightings: DataFrame, locations: DataFrame) -> DataFrame:
    """``(device, bucket_start, latitude, longitude, n_sensors)``: the mean
    position of all sensors that heard a device in a bucket, weighted by score.
    Only finite scores above zero, of sensors with a position, count."""
    score = F.col("score")
    heard = hm.sensor_scores(readings(sightings)).filter((score > 0) & (score < float("inf")))
    heard = heard.withColumn("_sensor_text", F.col("sensor_id").cast("string"))
    placed = join_dimension(heard, sensor_positions(locations), F.col("_sensor_text") == F.col("location_id"))

    def centre(of: str):
        # Rounding must not carry a position beyond the sensors it lies between.
        mean = F.sum(F.col(of) * score) / F.sum(score)
        return F.greatest(F.min(of), F.least(F.max(of), mean)).alias(of)

    return placed.groupBy("device", "bucket_start").agg(
        centre("latitude"), centre("longitude"), F.count(F.lit(1)).alias("n_sensors"))

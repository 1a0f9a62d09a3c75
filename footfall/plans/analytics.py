"""Analytics jobs built on the heat map, the assignments and the stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import heatmap as hm
from footfall.operators import occupancy as oc
from footfall.operators import quality as qa
from footfall.operators import stays as st
from footfall.operators.sightings import device_times
from footfall.plans.common import run_folder
from footfall.sources import tables


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return hm.heatmap(tables.sightings(spark, data_dir))


def _assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return hm.assignments(tables.sightings(spark, data_dir))


def _documented_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stays_documented(device_times(tables.sightings(spark, data_dir)))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat map with one-hour buckets and the same strongest-sensor rule."""
    return hm.heatmap(tables.sightings(spark, data_dir), width_s=3600)


def daily_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and rows per festival day."""
    return oc.daily_unique_devices(tables.sightings(spark, data_dir))


def sensor_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices each sensor detected per day, every sighting counted."""
    return oc.sensor_daily_reach(tables.sightings(spark, data_dir))


def peak_buckets_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest heat map buckets of each sensor."""
    return oc.peak_buckets(_cells(spark, data_dir), 3)


def device_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: first and last sighting, rows, distinct times, sensors."""
    return oc.device_presence(tables.sightings(spark, data_dir))


def sensor_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowd flows between sensors in consecutive assignments of a device."""
    return oc.sensor_transitions(_assignments(spark, data_dir))


def dwell_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each device spent at each sensor, in strongest-sensor buckets."""
    return oc.dwell_per_sensor(_assignments(spark, data_dir))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with stays starting on at least two festival days."""
    return oc.returning_visitors(_documented_stays(spark, data_dir))


def stay_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented stays per 10-minute bin of duration."""
    return oc.stay_length_histogram(_documented_stays(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than half an hour between a sensor's sightings."""
    return oc.sensor_outages(tables.sightings(spark, data_dir))


def rssi_profile_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean signal per sensor in the period."""
    return oc.rssi_profile(tables.sightings(spark, data_dir))


def crowd_peak_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest bucket of each festival day across all sensors."""
    return oc.crowd_peak_per_day(_cells(spark, data_dir))


def co_presence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device pairs sharing a sensor's area in at least three buckets."""
    return oc.co_presence_pairs(_assignments(spark, data_dir), 3)


def occupancy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket-to-bucket change of devices at each sensor, gaps as zero."""
    return oc.occupancy_change(_cells(spark, data_dir))


def location_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily device-buckets, peak and rows per map location."""
    locs = tables.sensor_locations(spark, data_dir)
    return oc.location_daily_occupancy(hm.attach_locations(_cells(spark, data_dir), locs))


def case_variant_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen under several spellings that differ only in case."""
    return qa.case_variant_devices(tables.sightings(spark, data_dir))


def sightings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor data quality counts of the sightings table."""
    return qa.sightings_quality(tables.sightings(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late sightings per sensor: time more than 10 minutes behind the latest
    time received before them."""
    return qa.late_arrivals(tables.sightings(spark, data_dir))


def export_sightings_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sightings row as a JSON object with all five members, nulls kept
    and non-finite signals written as null; written as JSON lines files."""
    from footfall.operators.semistructured import to_json_objects

    run = run_folder(spark, "export_sightings_json", out_dir)
    out = to_json_objects(tables.sightings(spark, data_dir), "record_id",
                          ["record_id", "sensor_id", "ts", "device", "rssi"])
    out.select(F.col("json").alias("value")).write.mode("errorifexists").text(f"{run}/json")
    return out


def entry_exit_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, how many devices were first and last placed there."""
    return oc.entry_exit_sensors(_assignments(spark, data_dir))

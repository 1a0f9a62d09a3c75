"""Reports on who visited what: overlaps of audiences, counts at every level, the crowd
on site, and how far fewer sensors would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audiences as au
from footfall.operators import stays as st
from footfall.operators.sightings import device_times
from footfall.plans.common import materialize, run_folder
from footfall.sources import tables


def visitors_by_area_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day and two sensors, about how many devices were seen at both or only at one.

    The hourly summaries stay in ``<run>/sketches``; ``audiences.estimated_visitors``
    answers other questions from them without reading sightings again."""
    run = run_folder(spark, "visitors_by_area_set", out_dir)
    seen = au.located_devices(tables.sightings(spark, data_dir))
    return au.shared_by_day(materialize(au.hourly_sketches(seen), f"{run}/sketches"))


def device_counts_at_every_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and sightings per sensor, hour and day, with every subtotal and the total."""
    return au.counts_at_every_level(au.located_devices(tables.sightings(spark, data_dir)))


def crowd_on_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors present, arriving and leaving in every 10 minutes, for crowd safety."""
    return au.on_site(st.stays_documented(device_times(tables.sightings(spark, data_dir))))


def sensor_coverage_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which order to keep sensors so that each adds the most devices."""
    return au.coverage_rank(au.located_devices(tables.sightings(spark, data_dir)))

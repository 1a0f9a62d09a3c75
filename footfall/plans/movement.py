"""Reports on how visitors move, and on sensors that were moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import heatmap as hm
from footfall.operators import movement as mv
from footfall.operators.sightings import filter_period, non_null
from footfall.scratch import stored
from footfall.sources import tables

# A route counts if this share of all devices, and two at least, walked it.
ROUTE_SHARE = 100
LEAST_DEVICES = 2


def smoothed_device_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each device really was in every 10 minutes, without the flicker between
    neighbouring sensors."""
    return mv.smoothed_areas(hm.sensor_scores(hm.readings(tables.sightings(spark, data_dir))))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes that at least one percent of devices walked, of any length."""
    assigned = stored(hm.assignments(tables.sightings(spark, data_dir)), "assignments")
    n_devices = assigned.select("device").distinct().count()
    found = list(mv.frequent_routes(mv.walks(assigned), max(LEAST_DEVICES, -(-n_devices // ROUTE_SHARE))))
    none = spark.createDataFrame([], "route string, n_sensors int, n_devices long")
    return reduce(DataFrame.unionByName, found, none)


def steady_signals(sightings: DataFrame) -> DataFrame:
    """Stretches of steady signal level per sensor; each after a sensor's first begins
    with a shift, as after it was moved, covered or damaged."""
    readings = sightings.filter(F.abs("rssi") < float("inf"))
    return mv.signal_stretches(filter_period(non_null(readings, ["sensor_id", "ts", "rssi"])).select("sensor_id", "ts", "rssi"))

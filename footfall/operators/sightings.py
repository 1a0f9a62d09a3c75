"""Filters and groupings over typed sightings ``(sensor_id, ts, device, rssi)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import config


def non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def period_filter(ts: Column | str = "ts", start: int = config.PERIOD_START,
                  stop: int = config.PERIOD_STOP) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.between(start, stop)


def filter_period(df: DataFrame, start: int = config.PERIOD_START,
                  stop: int = config.PERIOD_STOP, ts: str = "ts") -> DataFrame:
    """Keep ``start <= ts <= stop`` (both ends inclusive)."""
    return df.filter(period_filter(ts, start, stop))


def bucket_of(ts: Column | str, width_s: int = config.BUCKET_S) -> Column:
    """Epoch-aligned tumbling bucket labelled by its first second."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col - F.pmod(col, F.lit(width_s))


def day_of(ts: Column | str, start: int = config.PERIOD_START) -> Column:
    """Festival day of a time: 0 for the first 24 hours after ``start``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor((col - F.lit(start)) / F.lit(config.DAY_S)).cast("int")


def presence(sightings: DataFrame, start: int = config.PERIOD_START,
             stop: int = config.PERIOD_STOP) -> DataFrame:
    """In-period sightings with a device and a time: the input of the device
    and stay jobs, which read neither sensor nor signal."""
    return filter_period(non_null(sightings, ["ts", "device"]), start, stop)


def readings(sightings: DataFrame, start: int = config.PERIOD_START,
             stop: int = config.PERIOD_STOP) -> DataFrame:
    """In-period sightings with all four fields: the heat map's input."""
    cols = ["sensor_id", "ts", "device", "rssi"]
    return filter_period(non_null(sightings, cols), start, stop).select(*cols)


def unique_devices(sightings: DataFrame, start: int = config.PERIOD_START,
                   stop: int = config.PERIOD_STOP) -> DataFrame:
    """One row per device seen in the period, tagged ``is observed``."""
    return (
        presence(sightings, start, stop)
        .select("device")
        .distinct()
        .select("device", F.lit(config.OBSERVED).alias("status"))
    )


def distinct_sightings(sightings: DataFrame, start: int = config.PERIOD_START,
                       stop: int = config.PERIOD_STOP) -> DataFrame:
    """One row per (device, ts) with the rows and distinct sensors behind it.

    The grouping key includes the time, so a device seen all day is spread
    over many tasks, and repeated rows collapse in the map-side aggregate.
    """
    return (
        presence(sightings, start, stop)
        .groupBy("device", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("sensor_id").alias("n_sensors"),
        )
    )


def device_times(sightings: DataFrame, start: int = config.PERIOD_START,
                 stop: int = config.PERIOD_STOP) -> DataFrame:
    """Distinct in-period ``(device, ts)``: the input of every stay rule.

    A device has at most one row per second of the period, which bounds the
    per-device windows that follow.
    """
    return presence(sightings, start, stop).select("device", "ts").distinct()

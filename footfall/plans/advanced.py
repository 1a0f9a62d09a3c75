"""Approximate, graph and model jobs over the festival sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import approx as ap
from footfall.operators import graph as gr
from footfall.operators import heatmap as hm
from footfall.operators import models as md
from footfall.operators import occupancy as oc
from footfall.operators import stays as st
from footfall.operators.sightings import bucket_of, day_of, device_times, non_null, presence
from footfall.plans.common import materialize, run_folder, write_metrics
from footfall.sources import tables


def approx_devices_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per sensor and bucket, every sighting
    counted (HyperLogLog++, 2% relative standard deviation)."""
    rows = presence(non_null(tables.sightings(spark, data_dir), ["sensor_id"]))
    cells = rows.select("sensor_id", bucket_of("ts").alias("bucket_start"), "device")
    return ap.approx_distinct(cells, ["sensor_id", "bucket_start"], "device", 0.02)


def approx_daily_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per festival day (HyperLogLog++, 0.5%)."""
    rows = presence(tables.sightings(spark, data_dir)).select(day_of("ts").alias("day"), "device")
    return ap.approx_distinct(rows, ["day"], "device", 0.005)


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with at least 1% of all in-period sightings, in one pass."""
    rows = presence(tables.sightings(spark, data_dir)).select("device")
    return ap.heavy_hitters(rows, "device", share=0.01, error_share=0.001)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive stays."""
    stays = st.stays_documented(device_times(tables.sightings(spark, data_dir)))
    return ap.approx_quantiles(stays.filter(F.col("duration_s") > 0), "duration_s", [0.5, 0.9, 0.99])


def visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of devices linked by repeated co-presence: connected components
    of the graph of pairs sharing at least three buckets."""
    links = oc.co_presence_links(hm.assignments(tables.sightings(spark, data_dir)), 3)
    comps = gr.connected_components(links, "device", "linked")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("device"), F.col("component").alias("group_id"), "group_size"
    )


def sensor_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of the sensor movement graph."""
    moves = oc.sensor_transitions(hm.assignments(tables.sightings(spark, data_dir)))
    ranks = gr.pagerank(moves, "from_sensor", "to_sensor", "n_moves")
    return ranks.select(F.col("node").cast("int").alias("sensor_id"), "rank")


def occupancy_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every bucket of the third festival day per sensor from the
    first two; the model and baseline errors go to ``<run>/metrics``."""
    run = run_folder(spark, "occupancy_forecast", out_dir)
    cells = materialize(hm.heatmap(tables.sightings(spark, data_dir)), f"{run}/cells")
    forecast, metrics = md.forecast_occupancy(cells)
    out = materialize(forecast, f"{run}/forecast")
    write_metrics(spark, f"{run}/metrics", {**metrics, "backtest_mae": {
        str(k): v for k, v in metrics["backtest_mae"].items()}})
    return out


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors grouped by the shape of their daily occupancy profile."""
    return md.sensor_profiles(hm.heatmap(tables.sightings(spark, data_dir)))


def device_role_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed beacons, staff and visitors told apart by presence pattern."""
    return md.device_roles(tables.sightings(spark, data_dir))

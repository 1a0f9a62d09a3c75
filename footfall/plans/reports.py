"""Reports for planning and operating events: placement, comparison with earlier
outputs, several events side by side, and sightings that can be shared."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.config import Event
from footfall.functions import json as js
from footfall.operators import heatmap as hm
from footfall.operators import occupancy as oc
from footfall.operators import placement as pl
from footfall.operators import stays as st
from footfall.operators.joins import join_dimension
from footfall.operators.pseudonyms import keyed_pseudonym
from footfall.operators.sightings import device_times, unique_devices
from footfall.plans.common import materialize, run_folder, write_metrics
from footfall.plans.jobs import read_cell_files
from footfall.scratch import stored
from footfall.sources import lines as ln
from footfall.sources import tables


def cell_signal_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat map cells with their sensor's strongest reading, to spot sensors
    that are misplaced or failing."""
    return pl.cells_with_peak_signal(tables.sightings(spark, data_dir))


def stay_start_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor stays by the sensors where they began and ended."""
    return pl.stay_end_sensors(tables.sightings(spark, data_dir))


def device_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where on the map each device was in every bucket, from all sensors that
    heard it."""
    return pl.device_positions(tables.sightings(spark, data_dir), tables.sensor_locations(spark, data_dir))


def reconcile_heatmap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cells in which the computed heat map and earlier output files differ.

    Bad lines of the files go to ``<run>/lines/quarantine``; ``<run>/metrics``
    has the numbers of cells that agree and that differ."""
    run = run_folder(spark, "reconcile_heatmap", out_dir)
    stored = read_cell_files(spark, data_dir, f"{run}/lines").groupBy("sensor_id", "bucket_start").agg(
        F.sum("n_devices").cast("bigint").alias("stored_devices"))
    computed = hm.heatmap(tables.sightings(spark, data_dir)).withColumnRenamed("n_devices", "computed_devices")
    both = materialize(computed.join(stored, ["sensor_id", "bucket_start"], "full"), f"{run}/cells")
    differs = ~F.col("computed_devices").eqNullSafe(F.col("stored_devices"))
    counts = both.agg(F.count_if(~differs).alias("n_agreeing"), F.count_if(differs).alias("n_differing")).first()
    write_metrics(spark, f"{run}/metrics", counts.asDict())
    diff = F.coalesce("computed_devices", F.lit(0)) - F.coalesce("stored_devices", F.lit(0))
    return both.filter(differs).select(
        "sensor_id", "bucket_start", "computed_devices", "stored_devices", diff.cast("bigint").alias("diff"))


EVENTS = (
    Event("before", 1435111200, config.PERIOD_START - 1),
    config.FESTIVAL,
    Event("last_day", start=1435312800, bucket_s=900, stay_gap_s=1800),
    Event("after", config.PERIOD_STOP + 1, 1435428000),
)


def event_summary(sightings: DataFrame, event: Event) -> DataFrame:
    """Rows with one event's figures, each null where another row has it."""
    period = (event.start, event.stop)
    devices = unique_devices(sightings, *period).agg(F.count(F.lit(1)).alias("n_devices"))
    cells = hm.heatmap(sightings, *period, event.bucket_s).agg(
        F.count(F.lit(1)).alias("n_cells"), F.max("n_devices").alias("peak_devices"))
    stays = st.stay_stats(st.stays_documented(device_times(sightings, *period), event.stay_gap_s)).select(
        F.col("max_s").alias("max_stay_s"), F.col("avg_s").alias("avg_stay_s"))
    rows = devices.unionByName(cells, allowMissingColumns=True).unionByName(stays, allowMissingColumns=True)
    return rows.withColumn("event", F.lit(event.name))


def event_reports(spark: SparkSession, data_dir: str, events: Sequence[Event] = EVENTS) -> DataFrame:
    """Devices, cells, busiest cell and stay lengths of several events, which may
    overlap.  Event names must differ."""
    if len({e.name for e in events}) < len(events):
        raise ValueError("two events have the same name")
    sightings = tables.sightings(spark, data_dir)
    rows = reduce(DataFrame.unionByName, [event_summary(sightings, e) for e in events])
    counts = [F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_devices", "n_cells", "peak_devices")]
    return rows.groupBy("event").agg(*counts, *[F.max(c).alias(c) for c in ("max_stay_s", "avg_stay_s")])


def pseudonymised_sightings(spark: SparkSession, data_dir: str, key: bytes | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Sightings with a pseudonym in place of each device, written to
    ``<run>/table``.  Batches that share ``key`` fit each other; without one a
    random key is used and forgotten, and nothing can be linked to the result."""
    run = run_folder(spark, "pseudonymised_sightings", out_dir)
    pseudonym = keyed_pseudonym(F.col("device"), secrets.token_bytes(32) if key is None else key)
    return materialize(
        tables.sightings(spark, data_dir).select("record_id", "sensor_id", "ts", pseudonym.alias("pseudonym"), "rssi"),
        f"{run}/table")


def outage_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor outage with the last status message before it and the number
    of messages during it: a sensor that still reports is in a quiet place."""
    return diagnosed(oc.sensor_outages(tables.sightings(spark, data_dir)), tables.json_docs(spark, data_dir))


def diagnosed(outages: DataFrame, messages: DataFrame) -> DataFrame:
    """Outages with the sensor's messages.  A message meets at most two of them:
    the one it falls into and the next; later ones take over the last status."""
    of_sensor = Window.partitionBy("sensor_id").orderBy("gap_start")
    before = F.coalesce(F.lag("gap_start").over(of_sensor), F.lit(-(1 << 63)))
    outages = stored(outages.select("sensor_id", "gap_start", "gap_end", before.alias("after")), "outages")
    at = F.col("received_ts")
    near = join_dimension(
        messages.withColumnRenamed("sensor_id", "sender"), outages,
        (F.col("sender") == F.col("sensor_id")) & (at > F.col("after")) & (at < F.col("gap_end")))
    is_status = (at <= F.col("gap_start")) & js.is_valid_json(F.col("text")) & (js.kind_of_text(F.col("text")) == "object")
    found = near.groupBy("sensor_id", "gap_start").agg(
        F.count_if(at > F.col("gap_start")).alias("n"),
        F.max(F.when(is_status, F.struct("received_ts", "doc_id", "text"))).alias("status"))
    last = F.last("status", ignorenulls=True).over(of_sensor)
    value = js.parsed_value(F.col("last.text"))
    return outages.join(found, ["sensor_id", "gap_start"], "left").withColumn("last", last).select(
        "sensor_id", "gap_start", "gap_end", F.coalesce("n", F.lit(0)).alias("n_messages"), "last.doc_id",
        "last.received_ts", js.number_member(value, "$.battery").alias("battery"),
        js.boolean_member(value, "$.ok").alias("ok"))


def preflight_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every input file, the lines that the jobs would skip and those that
    would make them fail."""
    cells = ln.parse_cell_lines(tables.cell_lines(spark, data_dir))
    locations = ln.parse_locations(tables.sensor_locations(spark, data_dir))
    verdicts = {
        "log_lines": ln.parse_sensor_log(tables.log_lines(spark, data_dir)).select("file", "heatmap"),
        "cell_lines": cells.select(
            "file", F.when(ln.is_hidden(F.col("file")), ln.SKIPPED).otherwise(F.col("merge_status"))),
        "stay_lines": ln.parse_stay_lines(tables.stay_lines(spark, data_dir)).select("file", "status"),
        "sensor_locations": locations.select(
            F.lit("sensor_locations"), F.when(F.col("usable"), ln.KEPT).otherwise(ln.BAD)),
    }
    lines = reduce(DataFrame.union, [
        df.toDF("file", "verdict").select(F.lit(source).alias("source"), "file", "verdict")
        for source, df in verdicts.items()])
    n_bad = F.count_if(F.col("verdict") == ln.BAD)
    return lines.groupBy("source", "file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("verdict") == ln.SKIPPED).alias("n_skipped"),
        n_bad.alias("n_bad"), (n_bad > 0).alias("would_fail"))

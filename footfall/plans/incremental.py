"""Stored results kept current as new sightings arrive, and a restartable
heat map job.

Stores are Parquet folders on a shared file system:

* heat map store: ``scores`` of each batch and bucket, and the ``cells`` of all
  batches by bucket.  A merge writes its batch's scores and replaces the cells
  of exactly the buckets they touch (dynamic partition overwrite).  Merging a
  batch again, or after a stop midway, puts the same files in the same place.
* stay store: ``stays`` and ``touched`` partitioned by ``version``.  A merge
  writes new stays only for the devices its batch touches; the current table
  takes, per device, the stays of the latest version that touched it.
* device store: one append-only table; a merge inserts only new devices.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.operators import heatmap as hm
from footfall.operators import stays as st
from footfall.operators.sightings import device_times, presence, readings
from footfall.scratch import stored
from footfall.sources import tables
from footfall.sources.sinks import input_name, path_exists, rename_path, require_absent

# --------------------------------------------------------------- heat map store


SCORES = "device string, sensor_id int, score double, n_readings bigint, batch string, bucket_start bigint"
CELLS = "sensor_id int, n_devices bigint, bucket_start bigint"


def _replace(df: DataFrame, path: str, *partitions: str, spread: tuple[str, ...] = ()) -> None:
    """Write ``df``, replacing exactly the partitions that it has rows for.  Each is
    written by as many tasks as its size asks for, or by many that share its rows by the
    columns ``spread``."""
    dealt = df.repartition(*partitions, *spread) if spread else df.hint("rebalance", *partitions)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partitions).parquet(path)


def heatmap_store_create(spark: SparkSession, store: str, sightings: DataFrame, batch: str = "first") -> None:
    """Create a heat map store from a first batch of sightings, which may have
    no row in the period."""
    require_absent(spark, store)
    heatmap_store_merge(spark, store, sightings, batch)


def heatmap_store_merge(spark: SparkSession, store: str, sightings: DataFrame, batch: str) -> None:
    """Merge the new sightings of ``batch``: score them, and count again the
    buckets that they touch.  A batch that was merged before changes nothing."""
    new = stored(hm.sensor_scores(readings(sightings)).withColumn("batch", F.lit(batch)), "batch-scores")
    _replace(new, f"{store}/scores", "batch", "bucket_start")
    touched = new.select("bucket_start").distinct()
    scores = spark.read.schema(SCORES).parquet(f"{store}/scores").join(touched, "bucket_start", "left_semi")
    merged = scores.groupBy("bucket_start", "device", "sensor_id").agg(F.sum("score").alias("score"))
    _replace(hm.cell_counts(hm.strongest_sensor(merged)), f"{store}/cells", "bucket_start")


def heatmap_store_cells(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(CELLS).parquet(f"{store}/cells").select("sensor_id", "bucket_start", "n_devices")


# --------------------------------------------------------------- stay store


def stays_current(spark: SparkSession, store: str) -> DataFrame:
    """Current stays ``(device, start_ts, end_ts, duration_s)``."""
    stays = spark.read.parquet(f"{store}/stays")
    latest = spark.read.parquet(f"{store}/touched").groupBy("device").agg(
        F.max("version").alias("version")
    )
    return stays.join(latest, ["device", "version"]).select("device", "start_ts", "end_ts", "duration_s")


def _next_version(spark: SparkSession, store: str) -> int:
    return int(spark.read.parquet(f"{store}/touched").agg(F.max("version")).first()[0]) + 1


def _write_version(stays: DataFrame, devices: DataFrame, store: str, version: int) -> None:
    """Write a version whole.  It counts once its devices are there, so a stop in
    between leaves it unused, and the next merge replaces it."""
    v = F.lit(version).cast("int").alias("version")
    _replace(stays.select("device", "start_ts", "end_ts", "duration_s", v), f"{store}/stays", "version",
             spread=("device", "start_ts"))
    _replace(devices.select("device", v), f"{store}/touched", "version", spread=("device",))


def stays_store_create(spark: SparkSession, store: str, sightings: DataFrame) -> None:
    """Create a stay store (documented stays) from a first batch."""
    require_absent(spark, store)
    times = device_times(sightings)
    stays = st.stays_documented(times)
    _write_version(stays, times.select("device").distinct(), store, 1)


def merge_runs(runs: DataFrame, gap_s: int = config.STAY_GAP_S) -> DataFrame:
    """Merge per-device intervals ``(device, start_ts, end_ts)`` into maximal
    runs whose gaps are at most ``gap_s``.  Old stays are internally
    connected, so merging them with new single times gives exactly the stays
    of the combined times."""
    w = Window.partitionBy("device").orderBy("start_ts", "end_ts")
    reach = F.max("end_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select(
        "device", "start_ts", "end_ts",
        F.coalesce(F.col("start_ts") - reach > gap_s, F.lit(True)).cast("int").alias("_new"),
    )
    grouped = starts.select(
        "device", "start_ts", "end_ts",
        F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
    )
    return grouped.groupBy("device", "_run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    ).select("device", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_s"))


def stays_store_merge(spark: SparkSession, store: str, sightings: DataFrame) -> int:
    """Merge new sightings: recompute and rewrite the stays of touched devices
    only.  Returns the version written."""
    config.checkpoint_dir(spark)
    version = _next_version(spark, store)
    times = device_times(sightings).checkpoint(eager=True)
    devices = times.select("device").distinct()
    old = stays_current(spark, store).join(devices, "device", "left_semi").select(
        "device", "start_ts", "end_ts"
    )
    points = times.select("device", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"))
    merged = merge_runs(old.unionByName(points)).checkpoint(eager=True)
    _write_version(merged, devices, store, version)
    return version


# --------------------------------------------------------------- device store


def devices_store_create(spark: SparkSession, store: str, sightings: DataFrame) -> None:
    """Create the observed-device table from a first batch."""
    require_absent(spark, store)
    presence(sightings).select("device").distinct().select(
        "device", F.lit(config.OBSERVED).alias("status"), F.lit(1).alias("first_batch")
    ).write.parquet(store)


def devices_store_merge(spark: SparkSession, store: str, sightings: DataFrame, batch: int) -> DataFrame:
    """Insert the batch's devices not yet listed; rerunning inserts nothing."""
    config.checkpoint_dir(spark)
    listed = spark.read.parquet(store).select("device")
    new = (
        presence(sightings).select("device").distinct()
        .join(listed, "device", "left_anti")
        .select("device", F.lit(config.OBSERVED).alias("status"), F.lit(batch).alias("first_batch"))
        .checkpoint(eager=True)
    )
    new.write.mode("append").parquet(store)
    return new


# --------------------------------------------------------------- restartable heat map


def _chunk_bounds(start: int, stop: int, n_chunks: int, width_s: int) -> list[tuple[int, int]]:
    first = start - start % width_s
    n_buckets = (stop - first) // width_s + 1
    per = -(-n_buckets // n_chunks)
    out = []
    for i in range(0, n_buckets, per):
        lo = max(start, first + i * width_s)
        hi = min(stop, first + (i + per) * width_s - 1)
        out.append((lo, hi))
    return out


def _committed(spark: SparkSession, chunk_dir: str) -> str | None:
    """A completed attempt of a chunk, if any (Spark writes ``_SUCCESS`` last)."""
    if not path_exists(spark, chunk_dir):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(chunk_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        attempt = status.getPath().toString()
        if status.isDirectory() and path_exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
    return None


def heatmap_restartable(spark: SparkSession, data_dir: str, out_dir: str, n_chunks: int = 12) -> DataFrame:
    """The heat map job, safe to stop at any moment and run again.

    The period is cut into ``n_chunks`` ranges of whole buckets.  Each range
    is one Spark job writing to its own new attempt folder under
    ``<out_dir>._work``, in a folder named by the range's first and last second.
    It counts as done once an attempt has its ``_SUCCESS`` marker, so a rerun,
    with the same or another ``n_chunks``, takes over exactly the ranges that
    are its own and computes the rest.  Then the cells are written to a staging
    folder and published under ``out_dir`` by one rename.  A rerun on a
    published output returns it unchanged.
    """
    out_dir = out_dir.rstrip("/")
    if path_exists(spark, f"{out_dir}/_SUCCESS"):
        return spark.read.parquet(out_dir)
    work = f"{out_dir}._work"
    src = tables.sightings(spark, data_dir)
    done = []
    for lo, hi in _chunk_bounds(config.PERIOD_START, config.PERIOD_STOP, n_chunks, config.BUCKET_S):
        chunk_dir = f"{work}/from-{lo}-to-{hi}"
        attempt = _committed(spark, chunk_dir)
        if attempt is None:
            attempt = f"{chunk_dir}/attempt-{uuid.uuid4().hex[:12]}"
            hm.heatmap(src, lo, hi).write.parquet(attempt)
        done.append(attempt)
    staging = f"{work}/publish-{uuid.uuid4().hex[:12]}"
    spark.read.parquet(*done).write.parquet(staging)
    rename_path(spark, staging, out_dir)
    return spark.read.parquet(out_dir)


def heatmap_restart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the restartable heat map to completion.  Without ``out_dir`` its folder
    follows from the input, so the same call resumes a run that was stopped."""
    own = f"{config.output_root(spark)}/heatmap_restart/{input_name(spark, f'{data_dir}/sightings.parquet')}"
    return heatmap_restartable(spark, data_dir, out_dir or f"{own}/cells")

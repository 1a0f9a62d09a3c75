"""A store of sightings and their heat map from which devices can be erased.

Both are kept by 10-minute bucket, as Parquet folders: ``sightings`` and ``cells``.
Erasing devices replaces exactly the buckets that hold them, and no older copy of
these stays behind.  A bucket that loses its last row keeps one empty row instead,
since Spark replaces only partitions that it has rows for; readers leave it out.

A stop midway leaves whole buckets, some with and some without the devices.  The same
call finishes the work, as it looks for them anew and counts again every bucket whose
cells may still include them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import heatmap as hm
from footfall.operators.joins import fits_broadcast, join_dimension
from footfall.operators.sightings import bucket_of, period_filter
from footfall.sources import tables
from footfall.sources.sinks import path_exists, require_absent

# Rows outside the festival period, or without a time, share this partition.
OUTSIDE = -1
# Rows that one task writes at most on average.
TASK_ROWS = 4_000_000

SIGHTINGS = "record_id long, sensor_id int, ts long, device string, rssi double, erased boolean, bucket long"
CELLS = "sensor_id int, n_devices long, bucket long"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def same_device(device: Column) -> Column:
    """What all spellings of a device share: no spaces at the ends, A-Z as a-z."""
    return F.translate(F.trim(device), _UPPER, _LOWER)


def _by_bucket(df: DataFrame, rows: int) -> DataFrame:
    """``df`` dealt out by bucket, a crowded one to many tasks."""
    share = F.pmod(F.xxhash64(*[c for c in df.columns if c != "bucket"]), F.lit(1 + rows // TASK_ROWS))
    return df.repartition("bucket", share)


def _write(df: DataFrame, path: str) -> None:
    """Replace the buckets of ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def _count_again(spark: SparkSession, store: str, buckets: DataFrame) -> None:
    """Replace the heat map cells of ``buckets`` by those of the stored sightings."""
    within = F.broadcast(buckets.filter(F.col("bucket") != OUTSIDE))
    cells = hm.heatmap(stored_sightings(spark, store, within)).withColumnRenamed("bucket_start", "bucket").select(
        "sensor_id", "n_devices", "bucket")
    none = within.select(F.lit(None).cast("int").alias("sensor_id"), F.lit(0).cast("long").alias("n_devices"), "bucket")
    # One empty row for each bucket, so that one without devices is replaced too.
    cells.union(none).repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket").parquet(f"{store}/cells")


def create_store(spark: SparkSession, store: str, sightings: DataFrame) -> None:
    """Store ``sightings`` and their heat map under the new folder ``store``."""
    require_absent(spark, store)
    bucket = F.when(period_filter("ts"), bucket_of("ts")).otherwise(F.lit(OUTSIDE)).cast("long")
    kept = sightings.select(*tables.SIGHTINGS.names, F.lit(False).alias("erased"), bucket.alias("bucket"))
    _write(_by_bucket(kept, sightings.count()), f"{store}/sightings")
    _count_again(spark, store, kept.select("bucket").distinct())


def stored_sightings(spark: SparkSession, store: str, buckets: DataFrame | None = None) -> DataFrame:
    """The sightings of a store, or of some of its buckets."""
    rows = spark.read.schema(SIGHTINGS).parquet(f"{store}/sightings").filter("NOT erased")
    if buckets is not None:
        rows = rows.join(buckets, "bucket", "left_semi")
    return rows.select(*tables.SIGHTINGS.names)


def stored_cells(spark: SparkSession, store: str) -> DataFrame:
    """The heat map of a store."""
    cells = spark.read.schema(CELLS).parquet(f"{store}/cells").filter("n_devices > 0")
    return cells.select("sensor_id", F.col("bucket").alias("bucket_start"), "n_devices")


def erase_devices(spark: SparkSession, store: str, requests: DataFrame) -> int:
    """Erase the devices named in the column ``device`` of ``requests`` from a store, in
    any spelling, and correct its heat map.  Returns how many sightings were deleted.

    Null and empty requests, and those for unknown devices, erase nothing."""
    asked = requests.select(same_device(F.col("device")).alias("asked")).filter("asked != ''").distinct()
    rows = spark.read.schema(SIGHTINGS).parquet(f"{store}/sightings")
    match = same_device(F.col("device")) == F.col("asked")
    # At most one row per bucket of the period.
    hit = join_dimension(rows.filter("NOT erased"), asked, match, "left_semi").groupBy("bucket").count().collect()
    deleted = sum(r["count"] for r in hit)
    if hit:
        touched = spark.createDataFrame([(r["bucket"],) for r in hit], "bucket long")
        # The buckets to count again are noted first, for a call that has to finish this one.
        touched.write.mode("append").parquet(f"{store}/to-count")
        within = rows.filter(F.col("bucket").isin([r["bucket"] for r in hit]))
        left = join_dimension(within.filter("NOT erased"), asked, match, "left_anti")
        empty = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in tables.SIGHTINGS.fields],
                               F.lit(True).alias("erased"), "bucket")
        if not fits_broadcast(asked):
            left = _by_bucket(left, within.count())
        # Otherwise rows are still together as they were stored, by bucket.
        _write(left.union(empty.coalesce(1)), f"{store}/sightings")
    if path_exists(spark, f"{store}/to-count"):
        noted = spark.read.schema("bucket long").parquet(f"{store}/to-count").distinct().collect()
        if noted:
            _count_again(spark, store, spark.createDataFrame(noted, "bucket long"))
            spark.createDataFrame([], "bucket long").write.mode("overwrite").parquet(f"{store}/to-count")
    return deleted

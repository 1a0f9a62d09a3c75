"""What jobs write and read: no step twice, and no crowded partition through one task."""

import os
from glob import glob

from pyspark.sql import functions as F

from footfall.plans import advanced, analytics, incremental


def test_profiles_build_the_heat_map_once(spark, sf0001):
    read = advanced.sensor_profile_clusters(spark, sf0001).inputFiles()
    assert read and not any("sightings" in f for f in read)


def test_json_export_writes_only_its_lines(spark, sf0001, scratch_dir):
    out = analytics.export_sightings_json(spark, sf0001, f"{scratch_dir}/run")
    assert os.listdir(f"{scratch_dir}/run") == ["json"]
    written = spark.read.text(f"{scratch_dir}/run/json")
    assert sorted(r.value for r in written.collect()) == sorted(r.json for r in out.collect())


def test_crowded_bucket_is_written_by_many_tasks(spark, scratch_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 100_000, numPartitions=6).select(F.xxhash64("id").alias("x"), F.lit(600).alias("bucket_start"))
        incremental._replace(rows, f"{scratch_dir}/store", "bucket_start")
    finally:
        spark.conf.unset(size)
    assert len(glob(f"{scratch_dir}/store/bucket_start=600/*.parquet")) > 1
    assert spark.read.parquet(f"{scratch_dir}/store").distinct().count() == 100_000

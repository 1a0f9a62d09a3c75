"""Pairs of devices that meet again and again, against a plain count."""
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from footfall.operators import occupancy as oc
from footfall.operators.graph import connected_components


def test_meetings_are_not_shuffled(spark):
    # 600 devices in one place meet 179,700 times in each of four buckets.
    crowd = spark.range(600).select(F.format_string("d%03d", "id").alias("device"), F.lit(-7).alias("sensor_id"))
    visits = crowd.crossJoin(spark.range(0, 2400, 600).withColumnRenamed("id", "bucket_start"))
    pairs = oc.co_presence_pairs(visits, 3, block_devices=100)
    assert "Join" not in pairs._jdf.queryExecution().toString()
    assert pairs.filter("device_a < device_b AND n_buckets = 4").distinct().count() == 600 * 599 // 2 == pairs.count()
    links = oc.co_presence_links(visits, 3, block_devices=100)
    assert links.count() < 600 * 6
    assert connected_components(links, "device", "linked").filter("component = 'd000'").count() == 600

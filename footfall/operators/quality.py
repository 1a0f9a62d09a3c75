"""Data quality reports over the sightings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import config


def sightings_quality(sightings: DataFrame) -> DataFrame:
    """Per sensor (null its own group): missing fields, empty devices, NaN
    signals, out-of-period times and repeated rows.

    Rows are first grouped on all five columns (nulls equal, NaN equal), so
    repeats collapse in the map-side aggregate before the per-sensor sums.
    """
    cols = ["record_id", "sensor_id", "ts", "device", "rssi"]
    distinct = sightings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0)).cast("bigint")

    outside = F.col("ts").isNotNull() & ~F.col("ts").between(config.PERIOD_START, config.PERIOD_STOP)
    return distinct.groupBy("sensor_id").agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        weighted(F.col("ts").isNull()).alias("n_null_ts"),
        weighted(F.col("device").isNull()).alias("n_null_device"),
        weighted(F.col("device") == "").alias("n_empty_device"),
        weighted(F.col("rssi").isNull()).alias("n_null_rssi"),
        weighted(F.isnan("rssi")).alias("n_nan_rssi"),
        weighted(outside).alias("n_outside_period"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
    )


def case_variant_devices(sightings: DataFrame) -> DataFrame:
    """Devices reported under several spellings differing only in case."""
    rows = sightings.filter(F.col("device").isNotNull() & (F.col("device") != ""))
    spellings = rows.groupBy(F.lower("device").alias("device_lower"), "device").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        spellings.groupBy("device_lower")
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("_n").cast("bigint").alias("n_rows"))
        .filter(F.col("n_spellings") >= 2)
    )


def late_arrivals(sightings: DataFrame, tolerance_s: int = 600,
                  max_blocks: int = 1 << 20, min_block: int = 1 << 16) -> DataFrame:
    """Rows whose time lags the latest time received before them (smaller
    record_id) by more than ``tolerance_s``, counted per sensor.

    The running maximum over arrival order is computed in two levels: the
    record_id range is cut into at most ``max_blocks`` blocks, a block's
    carry-in is the maximum over all earlier blocks (a window over the small
    per-block table), and rows take the running maximum within their block.
    """
    rows = sightings.filter(F.col("ts").between(config.PERIOD_START, config.PERIOD_STOP))
    bounds = rows.agg(F.min("record_id").alias("lo"), F.max("record_id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        lo, width = 0, min_block
    else:
        lo = int(bounds["lo"])
        span = int(bounds["hi"]) - lo + 1
        width = max(min_block, -(-span // max_blocks))
    blocked = rows.withColumn("_block", F.floor((F.col("record_id") - F.lit(lo)) / F.lit(width)))
    per_block = blocked.groupBy("_block").agg(F.max("ts").alias("_block_max"))
    carry = per_block.select(
        "_block",
        F.max("_block_max")
        .over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    within = Window.partitionBy("_block").orderBy("record_id").rangeBetween(
        Window.unboundedPreceding, -1
    )
    high = F.greatest(F.max("ts").over(within), F.col("_carry"))
    scored = (
        blocked.join(F.broadcast(carry), "_block")
        .withColumn("_high", high)
        .withColumn("_lateness", F.col("_high") - F.col("ts"))
    )
    late = F.coalesce(F.col("_lateness") > tolerance_s, F.lit(False))
    return scored.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(late.cast("int")).cast("bigint").alias("n_late"),
        F.max(F.when(late, F.col("_lateness"))).cast("bigint").alias("max_lateness_s"),
    )

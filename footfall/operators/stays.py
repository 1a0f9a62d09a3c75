"""Visitor stays: runs of a device's sightings.

Two rules exist.  The documented rule splits a device's distinct sighting
times into maximal runs whose gaps are at most an hour; every run counts and
a lone sighting lasts 0 s.  The rule the project's stay job applies walks the
times with a running duration: a gap over an hour closes the stay only when
the running duration is positive, otherwise the gap is added, and the last
stay is never emitted.

Both are window computations partitioned by device after the times are made
distinct, so a device has at most one row per second of the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import config


def _by_device():
    return Window.partitionBy("device").orderBy("ts")


def sighting_gaps(times: DataFrame) -> DataFrame:
    """``(device, ts, gap_s)`` from distinct ``(device, ts)``; ``gap_s`` is the
    time since the device's previous sighting, null for its first."""
    return times.select("device", "ts", (F.col("ts") - F.lag("ts").over(_by_device())).alias("gap_s"))


def stays_documented(times: DataFrame, gap_s: int = config.STAY_GAP_S) -> DataFrame:
    """``(device, stay_no, start_ts, end_ts, duration_s)``: maximal runs of
    distinct times with gaps of at most ``gap_s``; a gap of exactly ``gap_s``
    does not split."""
    w = _by_device()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("ts") - F.lag("ts").over(w)
    starts = times.select("device", "ts", F.coalesce(gap > gap_s, F.lit(True)).alias("_new"))
    numbered = starts.select(
        "device", "ts", F.sum(F.col("_new").cast("int")).over(running).alias("stay_no")
    )
    return (
        numbered.groupBy("device", "stay_no")
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
        .select(
            "device",
            F.col("stay_no").cast("int").alias("stay_no"),
            "start_ts",
            "end_ts",
            (F.col("end_ts") - F.col("start_ts")).alias("duration_s"),
        )
    )


def stays_compat(times: DataFrame, gap_s: int = config.STAY_GAP_S) -> DataFrame:
    """``(device, stay_no, duration_s)`` under the running-duration rule.

    Closed form of the walk: the first time and every time after a long gap
    whose predecessor did not itself start a stay begin a stay.  Within a run
    of consecutive long gaps this is every other row, so a row starts a stay
    when its position in the run of long gaps is odd.  A stay lasts from its
    first to its last time, and the device's last stay is dropped.
    """
    w = _by_device()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("ts") - F.lag("ts").over(w)
    step1 = times.select(
        "device",
        "ts",
        F.coalesce(gap > gap_s, F.lit(True)).alias("_long"),
        F.row_number().over(w).alias("_rn"),
    )
    last_short = F.max(F.when(~F.col("_long"), F.col("_rn"))).over(running)
    step2 = step1.select(
        "device", "ts", (F.col("_rn") - F.coalesce(last_short, F.lit(0))).alias("_pos")
    )
    is_start = (F.col("_pos") % 2 == 1).cast("int")
    step3 = step2.select(
        "device",
        "ts",
        F.sum(is_start).over(running).alias("stay_no"),
        F.sum(is_start).over(Window.partitionBy("device")).alias("_n_stays"),
    )
    return (
        step3.filter(F.col("stay_no") < F.col("_n_stays"))
        .groupBy("device", "stay_no")
        .agg((F.max("ts") - F.min("ts")).alias("duration_s"))
        .select("device", F.col("stay_no").cast("int").alias("stay_no"), "duration_s")
    )


def stay_stats(stays: DataFrame) -> DataFrame:
    """``(n_stays, total_s, max_s, avg_s)`` over durations above zero; the
    mean is truncated and the sum is 64-bit.  No row when none is positive."""
    pos = stays.filter(F.col("duration_s") > 0)
    return (
        pos.agg(
            F.count(F.lit(1)).alias("n_stays"),
            F.sum("duration_s").cast("bigint").alias("total_s"),
            F.max("duration_s").cast("bigint").alias("max_s"),
        )
        .filter(F.col("n_stays") > 0)
        .select(
            "n_stays", "total_s", "max_s",
            F.expr("total_s div n_stays").cast("bigint").alias("avg_s"),
        )
    )


def stay_report(stats: DataFrame) -> DataFrame:
    """The two-line report ``(metric, seconds)``: maximum and average."""
    return stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("Maximum duration").alias("metric"), F.col("max_s").alias("seconds")),
                F.struct(F.lit("Average duration").alias("metric"), F.col("avg_s").alias("seconds")),
            )
        ).alias("r")
    ).select("r.metric", F.col("r.seconds").cast("bigint").alias("seconds"))

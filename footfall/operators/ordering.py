"""Total orders with consecutive positions, computed without a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import config


def with_position(df: DataFrame, order_col: str, pos_col: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order_col`` (byte order for strings) and add a 1-based
    consecutive position.

    The range sort is distributed.  The sorted result is checkpointed so its
    partitions are fixed; each partition's row count (one row per partition)
    gives its first position, and rows number themselves within their
    partition from ``monotonically_increasing_id``.  The result keeps the
    sorted partition order, so writing it yields files in position order.
    """
    config.checkpoint_dir(df.sparkSession)
    cols = df.columns
    sorted_df = (
        df.orderBy(order_col)
        .select(
            *cols,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint(eager=True)
    )
    # One row per partition of the sorted result, so this window is small.
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_offset"
        ),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return sorted_df.join(F.broadcast(offsets), "_pid", "left").select(
        *cols,
        (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint").alias(pos_col),
    ).sortWithinPartitions(order_col)
